"""Feature engineering jobs: timestamps, lags, district encoding, splits and feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.numbers import fast_round
from hazecast.operators.cleaning import nans_to_nulls
from hazecast.operators.encoding import Dictionary, describe_indicators
from hazecast.operators.features import (
    add_row_lags,
    complete_series,
    series_by_district,
    build_training_examples,
)
from hazecast.operators.hourly import add_clock_lags
from hazecast.operators.joins import join_dimension
from hazecast.operators.series import Series
from hazecast.operators.split import split_by_time
from hazecast.operators.target_encoding import district_values, encode_by_history
from hazecast.operators.timestamps import (
    add_calendar_features,
    add_calendar_features_from_date_hour,
    get_malformed_time_rows,
    parse_times,
)
from hazecast.schema import (
    BASE_FEATURES,
    CALENDAR_FEATURES,
    CYCLICAL_FEATURES,
    LAG_COLUMNS,
    TARGET,
    VALUE_COLUMNS,
)
from hazecast.sources.inputs import read_input
from hazecast.sources.results import store
from hazecast.sources.scratch import resolve_output_folder, pin, temporary_pins
from hazecast.sources.small import create_small_dataframe

_READING_COLUMNS = ("reading_id", "district", "obs_ts")
_EXAMPLE_COLUMNS = ("district", "obs_ts", "split", TARGET, *BASE_FEATURES)


def parse_timestamps(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Return the parsed date, hour, timestamp, weekday and parse status of each sheet row.

    With ``strict``, the first malformed row raises a ValueError instead.
    """
    parsed = parse_times(read_input(spark, tables, "sheet_rows"), strict=strict)
    return add_calendar_features_from_date_hour(parsed).select(
        "row_id", "obs_date", "hour", "obs_ts", "day_of_week", "is_weekend", "status"
    )


def calendar_cyclical_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return the hour, weekday, weekend flag and sine/cosine encodings for each reading."""
    calendar = _round_cyclical(
        add_calendar_features(read_input(spark, tables, "air_readings"))
    )
    return calendar.select(
        "reading_id", "obs_date", "hour", "day_of_week", *CALENDAR_FEATURES
    )


def district_series(spark: SparkSession, tables: str) -> DataFrame:
    """Return each reading's row number within its district and its global sort position.

    The global position is the row number plus the row counts of all preceding districts,
    which avoids a global sort.
    """
    readings = read_input(spark, tables, "air_readings")
    has_district = F.isnotnull("district")
    counts = pin(readings.where(has_district).groupBy("district").count())
    offsets = (
        Series.of(counts, [], ["district"])
        .with_running_sum("count", "end", "overall")
        .rows.select(
            "district", "count", (F.col("end") - F.col("count")).alias("start")
        )
    )
    numbered = series_by_district(readings).where(has_district).with_row_numbers().rows
    return join_dimension(numbered, offsets, ["district"], size="count").select(
        *_READING_COLUMNS,
        (F.col("start") + F.col("row_num")).alias("sort_position"),
        "row_num",
        "n_rows",
    )


def lag_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return each reading with pm25 lagged by 1, 6 and 24 rows within its district."""
    readings = read_input(spark, tables, "air_readings").select(
        *_READING_COLUMNS, TARGET
    )
    return add_row_lags(nans_to_nulls(readings))


def clock_lag_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return each reading with pm25 lagged by exactly 1, 6 and 24 hours, regardless of gaps."""
    readings = read_input(spark, tables, "air_readings").select(
        *_READING_COLUMNS, TARGET
    )
    return add_clock_lags(readings).drop(TARGET)


def chronological_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split the complete readings by time, assigning each district's first 70% to training."""
    series = complete_series(read_input(spark, tables, "air_readings"))
    return split_by_time(series.drop(*VALUE_COLUMNS, *LAG_COLUMNS))


def label_encode_alphabet(spark: SparkSession, tables: str) -> DataFrame:
    """Label-encode the district of each complete reading, assigning codes alphabetically."""
    readings = pin(
        _load_complete_readings(spark, tables).select("reading_id", "district")
    )
    return (
        Dictionary.fit(readings)
        .encode(readings)
        .select("reading_id", "district", "district_code")
    )


def label_encode_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Build the district dictionary, assigning codes from 0 by descending complete-reading count."""
    return Dictionary.fit(
        _load_complete_readings(spark, tables), order="frequency"
    ).codes


def one_hot_encode(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """One-hot encode the district of each complete reading and summarize each sparse vector.

    Writes the tables ``encoded_readings`` and ``indicator_names``.
    """
    output = resolve_output_folder(spark, output, "one_hot_encode")
    readings = pin(_load_complete_readings(spark, tables))
    dictionary = Dictionary.fit(readings)
    encoded = store(
        dictionary.one_hot(readings).drop("district_code"), f"{output}/encoded_readings"
    )
    names = store(dictionary.indicator_names(), f"{output}/indicator_names")
    summary = encoded.withColumns(describe_indicators())
    return join_dimension(
        summary, names.toDF("hot_index", "hot_name"), ["hot_index"]
    ).select("reading_id", "n_indicators", "indicator_sum", "hot_index", "hot_name")


def encode_new_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each update's district with encoders fitted on the existing readings.

    Unseen districts get the code reserved for unknown values.
    """
    alphabetical_encoder = Dictionary.from_codes(
        Dictionary.fit(_load_complete_readings(spark, tables)).codes
    )
    frequency_encoder = alphabetical_encoder.reordered("frequency")
    updates = (
        read_input(spark, tables, "reading_updates")
        .select("update_id", "district")
        .distinct()
    )
    encoded = alphabetical_encoder.one_hot(updates).withColumnRenamed(
        "district_code", "alphabet_code"
    )
    return frequency_encoder.encode(encoded).select(
        "update_id",
        "district",
        "alphabet_code",
        F.col("district_code").alias("frequency_code"),
        describe_indicators()["hot_index"].alias("hot_index"),
    )


def district_target_encoding(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Target-encode districts as the mean of earlier training pm25, smoothed toward the global mean.

    Writes ``district_values``, which ``encode_new_rows`` uses to encode rows that arrive later.
    """
    examples = build_training_examples(read_input(spark, tables, "air_readings"))
    output = resolve_output_folder(spark, output, "district_target_encoding")
    encodings = store(district_values(examples), f"{output}/district_values")
    projected = examples.select("reading_id", "district", "split", "row_num", TARGET)
    encoded = encode_by_history(projected, encodings)
    return encoded.select(
        "reading_id", "district", "split", "n_history", "district_value"
    )


@temporary_pins()
def feature_table_label(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the feature table with districts label-encoded in frequency order.

    Writes the table ``features``, partitioned by ``split``, and ``district_dictionary``.
    """
    output = resolve_output_folder(spark, output, "feature_table_label")
    examples = build_training_examples(
        read_input(spark, tables, "air_readings"), finite=False
    )
    dictionary = Dictionary.fit(examples, order="frequency")
    store(dictionary.codes, f"{output}/district_dictionary")
    features = dictionary.encode(examples).select(
        "reading_id", *_EXAMPLE_COLUMNS, "district_code"
    )
    return store(_round_cyclical(features), f"{output}/features", ["split"])


@temporary_pins()
def feature_table_onehot(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the feature table with one-hot districts from rows with date and hour strings.

    Writes the table ``features``, partitioned by ``split``, with the indicators as one
    sparse vector, and the tables ``feature_names`` and ``malformed_rows``.
    """
    output = resolve_output_folder(spark, output, "feature_table_onehot")
    parsed = pin(parse_times(read_input(spark, tables, "sheet_rows")))
    store(get_malformed_time_rows(parsed), f"{output}/malformed_rows")
    examples = build_training_examples(
        parsed.drop("date_text", "time_text"), "row_id", finite=False
    )
    dictionary = Dictionary.fit(examples)
    base_names = create_small_dataframe(
        spark, enumerate(BASE_FEATURES), "position int, name string"
    )
    indicator_names = dictionary.indicator_names().withColumn(
        "position", F.col("position") + len(BASE_FEATURES)
    )
    store(base_names.unionByName(indicator_names), f"{output}/feature_names")
    features = _round_cyclical(dictionary.one_hot(examples)).select(
        "row_id", *_EXAMPLE_COLUMNS, "indicators"
    )
    stored = store(features, f"{output}/features", ["split"])
    return stored.withColumns(describe_indicators()).drop("indicators", "indicator_sum")


def _load_complete_readings(spark: SparkSession, tables: str) -> DataFrame:
    return complete_series(read_input(spark, tables, "air_readings")).rows


def _round_cyclical(df: DataFrame) -> DataFrame:
    """Round cyclical features to nine decimals so mathematically equal values match when stored."""
    return df.withColumns(
        {name: fast_round(F.col(name), 9) for name in CYCLICAL_FEATURES}
    )
