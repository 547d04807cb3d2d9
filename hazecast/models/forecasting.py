"""Forecasting of future hours; the other models estimate only the current hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import calendar_columns_from_timestamp, from_epoch_hour
from hazecast.models.trees import Ensemble
from hazecast.operators.cleaning import drop_incomplete
from hazecast.operators.hourly import (
    add_clock_offsets,
    get_latest_hourly_values,
    filter_valid_readings,
    add_epoch_hour,
)
from hazecast.operators.joins import join_dimension
from hazecast.operators.series import Series
from hazecast.operators.split import is_test, split_by_time
from hazecast.operators.timestamps import add_calendar_features
from hazecast.schema import (
    CALENDAR_FEATURES,
    LAG_COLUMNS,
    LAGS,
    SENSOR_FEATURES,
    TARGET,
)
from hazecast.sources.scratch import pin

HORIZON = 24


def forecast_recursively(
    readings: DataFrame, model: Ensemble, horizon: int = HORIZON
) -> DataFrame:
    """Forecast the hours after each district's last value, feeding forecasts back in as lags.

    A district needs a value in each of its last 24 hours. Only lag and calendar features are
    supplied; sensor features are treated as null. The recursion runs as an array ``aggregate``
    on a single row per district.
    """
    max_lag, origin = max(LAGS), F.col("origin")
    valid_df = add_epoch_hour(filter_valid_readings(readings))
    origins_df = pin(valid_df.groupBy("district").agg(F.max("hour_no").alias("origin")))
    recent_df = join_dimension(valid_df, origins_df, ["district"]).where(
        F.col("hour_no") > origin - max_lag
    )
    history_df = (
        get_latest_hourly_values(recent_df)
        .groupBy("district")
        .agg(
            F.max("hour_no").alias("origin"),
            F.sort_array(F.collect_list(F.struct("hour_no", TARGET)))[TARGET].alias(
                "history"
            ),
        )
        .where(F.size("history") == max_lag)
    )

    def build_calendar_struct(step):
        calendar = calendar_columns_from_timestamp(from_epoch_hour(origin + step))
        return F.struct(*(calendar[name].alias(name) for name in CALENDAR_FEATURES))

    prediction_sql = model.sql(
        {name: f"element_at(known, {-lag})" for name, lag in zip(LAG_COLUMNS, LAGS)}
        | {name: f"step.{name}" for name in CALENDAR_FEATURES}
    )
    values = F.expr(
        f"aggregate(steps, history, (known, step) -> array_append(known, {prediction_sql}))"
    )
    steps_ahead = F.col("index") + 1
    return (
        history_df.withColumn("history", F.col("history").cast("array<double>"))
        .withColumn(
            "steps",
            F.transform(F.sequence(F.lit(1), F.lit(horizon)), build_calendar_struct),
        )
        .select(
            "district", origin, F.slice(values, max_lag + 1, horizon).alias("forecasts")
        )
        .select(
            "district",
            origin,
            F.posexplode_outer("forecasts").alias("index", "forecast"),
        )
        .select(
            "district",
            steps_ahead.alias("horizon"),
            from_epoch_hour(origin + steps_ahead).alias("forecast_ts"),
            "forecast",
        )
    )


def build_horizon_examples(readings: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Build hourly examples whose ``actual`` is the pm25 ``horizon`` hours later, split by time.

    No feature uses data from after the example's hour. Training examples less than ``horizon``
    hours before a district's first test example are dropped to prevent leakage, since their
    labels fall in its test period.
    """
    offsets = {name: -lag for name, lag in zip(LAG_COLUMNS, LAGS)} | {"actual": horizon}
    hourly_df = add_clock_offsets(
        get_latest_hourly_values(readings, (TARGET, *SENSOR_FEATURES)), TARGET, offsets
    )
    complete_df = pin(drop_incomplete(hourly_df, finite=True))
    examples_df = split_by_time(Series.of(complete_df, ["district"], ["hour_no"]))
    test_start_df = (
        examples_df.where(is_test())
        .groupBy("district")
        .agg(F.min("hour_no").alias("first"))
    )
    purged_df = join_dimension(examples_df, pin(test_start_df), ["district"]).where(
        is_test() | (F.col("hour_no") <= F.col("first") - horizon)
    )
    hour_start = from_epoch_hour(F.col("hour_no"))
    return add_calendar_features(
        pin(purged_df.drop("first")).withColumn("hour_start", hour_start), "hour_start"
    )
