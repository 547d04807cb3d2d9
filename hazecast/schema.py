"""Column names and table schemas for the air-quality dataset."""

WEATHER = ("temperature", "humidity", "wind_speed", "precipitation", "pressure")
POLLUTANTS = ("pm25", "pm10", "no2", "so2", "co", "o3")
MEASURES = (*WEATHER, *POLLUTANTS)
VALUE_COLUMNS = (*MEASURES, "aqi")

TARGET = "pm25"
NON_TARGET_MEASURES = tuple(name for name in MEASURES if name != TARGET)

LAGS = (1, 6, 24)
LAG_COLUMNS = tuple(f"{TARGET}_lag_{lag}" for lag in LAGS)

# Precipitation is used in cleaning and exploration, but is not a model feature.
SENSOR_FEATURES = tuple(name for name in NON_TARGET_MEASURES if name != "precipitation")
NUMERIC_FEATURES = (*SENSOR_FEATURES, *LAG_COLUMNS)
CYCLICAL_FEATURES = ("hour_sin", "hour_cos", "day_of_week_sin", "day_of_week_cos")
CALENDAR_FEATURES = ("is_weekend", *CYCLICAL_FEATURES)
BASE_FEATURES = (*NUMERIC_FEATURES, *CALENDAR_FEATURES)
LABEL_FEATURES = (*BASE_FEATURES, "district_code")

EXPLORATION_COLUMNS = (
    "district_code",
    *MEASURES,
    "day_of_week",
    "is_weekend",
    "hour",
    *LAG_COLUMNS,
)


def _double_columns_ddl(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in columns)


_READING_KEYS_DDL = "district string, obs_ts timestamp_ntz"
_VALUE_COLUMNS_DDL = f"{_double_columns_ddl(MEASURES)}, aqi string"

TABLE_SCHEMAS = {
    "air_readings": f"reading_id bigint, {_READING_KEYS_DDL}, {_VALUE_COLUMNS_DDL}",
    "sheet_rows": f"row_id bigint, district string, date_text string, time_text string, {_VALUE_COLUMNS_DDL}",
    "csv_lines": "line_id bigint, file_name string, line_text string",
    "reading_updates": f"update_id bigint, {_READING_KEYS_DDL}, {_VALUE_COLUMNS_DDL}, revised_at timestamp_ntz",
    "weather_feed": (
        f"message_id bigint, {_READING_KEYS_DDL}, {_double_columns_ddl(WEATHER)}, fetched_at timestamp_ntz"
    ),
    "pollutant_feed": (
        f"message_id bigint, {_READING_KEYS_DDL}, {_double_columns_ddl(POLLUTANTS)}, aqi string, "
        "fetched_at timestamp_ntz"
    ),
    "estimate_log": f"estimate_id bigint, model_name string, {_READING_KEYS_DDL}, estimate double",
    "model_trees": (
        "tree_id bigint, model_name string, split_features array<string>, "
        "thresholds array<double>, leaf_values array<double>"
    ),
}
