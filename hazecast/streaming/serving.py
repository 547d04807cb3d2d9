"""Streaming jobs that incrementally update features, predictions and error reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.clock import to_epoch_hour, hour_start, add_hours
from hazecast.functions.statistics import error_metrics
from hazecast.models.storage import load_model_from_table
from hazecast.models.trees import score
from hazecast.operators.cleaning import (
    is_complete,
    has_district_and_time,
    latest,
    nans_to_nulls,
)
from hazecast.operators.estimates import (
    join_estimates_to_actuals,
    filter_valid_estimates,
)
from hazecast.operators.hourly import add_clock_offsets
from hazecast.operators.lag_table import LagTable
from hazecast.operators.timestamps import add_calendar_features
from hazecast.schema import LAG_COLUMNS, LAGS, NUMERIC_FEATURES, SENSOR_FEATURES, TARGET
from hazecast.sources.inputs import read_input, stream_input
from hazecast.sources.scratch import resolve_output_folder, pin
from hazecast.sources.table import Table, day_partition, with_offset_days
from hazecast.streaming.runner import run_foreach_batch


def stream_lag_features(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain row-based lag features in ``lags``, correcting them for late-arriving readings."""
    output = resolve_output_folder(spark, output, "stream_lag_features")
    lag_table = LagTable(spark, f"{output}/lags", order=("obs_ts", "reading_id"))
    columns = ("reading_id", "district", "obs_ts", TARGET)
    readings_df = (
        stream_input(spark, tables, "air_readings")
        .where(has_district_and_time())
        .select(*columns)
    )
    stored_df = run_foreach_batch(
        lag_table.table,
        nans_to_nulls(readings_df),
        lambda batch_df, _: lag_table.upsert(batch_df),
        output,
        interval,
    )
    return stored_df.select(*columns, *LAG_COLUMNS)


def stream_score(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
    model_name: str = "onehot",
) -> DataFrame:
    """Score each district and clock hour with a saved model and upsert into ``predictions``.

    ``current_readings`` stores the last reading to arrive for each district and hour. Each
    micro-batch rescores the hours it contains and the hours whose lag features depend on them.
    """
    output = resolve_output_folder(spark, output, "stream_score")
    model = load_model_from_table(read_input(spark, tables, "model_trees"), model_name)
    keys = ["district", "hour_start"]
    readings_table = Table(
        spark, f"{output}/current_readings", keys, day_partition("hour_start")
    )
    predictions_table = Table(
        spark, f"{output}/predictions", keys, day_partition("hour_start")
    )
    keep_latest = partial(latest, keys=readings_table.layout, recency=["reading_id"])

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings_table.merge(batch_df, keep_latest, arrange=True)
        updated_days_df = pin(
            batch_df.select("district", F.col("hour_start").cast("date")).distinct()
        )
        partitions = with_offset_days(
            with_offset_days(readings_table.parts_of(updated_days_df), 1), -1
        )
        districts_df = updated_days_df.select("district").distinct()
        history_df = readings_table.read(partitions, mark="is_affected").join(
            districts_df, "district", "semi"
        )
        lagged_df = add_clock_offsets(
            history_df.withColumn("hour_no", to_epoch_hour(F.col("hour_start"))),
            TARGET,
            {name: -lag for name, lag in zip(LAG_COLUMNS, LAGS)},
            mark="is_affected",
        )
        scored_df = score(
            add_calendar_features(lagged_df.where("is_affected"), "hour_start"), model
        )
        prediction = F.when(
            is_complete(scored_df, NUMERIC_FEATURES), F.col("prediction")
        )
        predictions_df = scored_df.select(
            *keys, "reading_id", prediction.alias("prediction")
        )
        predictions_table.upsert(predictions_df, removed=F.isnull("prediction"))

    readings_df = (
        stream_input(spark, tables, "air_readings")
        .where(has_district_and_time())
        .withColumn("hour_start", hour_start(F.col("obs_ts")))
        .select(*keys, "reading_id", TARGET, *SENSOR_FEATURES)
    )
    return run_foreach_batch(
        predictions_table, readings_df, score_batch, output, interval
    )


def stream_daily_errors(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain error metrics per model and day in ``daily_errors`` as estimates arrive.

    ``estimates`` stores the deduplicated estimates. Each micro-batch recomputes the metrics for
    the days it contains by joining that table to the readings from those days only.
    """
    output = resolve_output_folder(spark, output, "stream_daily_errors")
    estimates_table = Table(
        spark, f"{output}/estimates", ["estimate_id", "obs_ts"], day_partition("obs_ts")
    )
    errors_table = Table(spark, f"{output}/daily_errors", ["model_name", "obs_date"])

    def update_daily_errors(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = pin(filter_valid_estimates(batch_df).distinct())
        estimates_table.upsert(valid_df)
        days = estimates_table.parts_of(valid_df)
        readings_df = _filter_by_days(read_input(spark, tables, "air_readings"), days)
        metrics = error_metrics(F.col("actual"), F.col("estimate"))
        metrics_df = (
            join_estimates_to_actuals(estimates_table.read(days), readings_df)
            .groupBy("model_name", F.col("obs_ts").cast("date").alias("obs_date"))
            .agg(
                *(metrics[name].alias(name) for name in ("n_scored", "mae", "rmse")),
                F.max(F.abs("error")).alias("max_abs_error"),
            )
        )
        errors_table.upsert(metrics_df)

    return run_foreach_batch(
        errors_table,
        stream_input(spark, tables, "estimate_log"),
        update_daily_errors,
        output,
        interval,
    )


def _filter_by_days(readings_df: DataFrame, days: list[str]) -> DataFrame:
    """Filter readings to ``days`` (must be sorted). The range predicate enables file skipping."""
    if not days:
        return readings_df.limit(0)
    in_range = F.col("obs_ts").between(
        add_hours(F.lit(days[0]), 0), add_hours(F.lit(days[-1]), 24)
    )
    return readings_df.where(in_range & day_partition("obs_ts").isin(days))
