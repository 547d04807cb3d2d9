"""Streaming ingestion of readings from CSV files, provider messages and revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.operators import revisions
from hazecast.operators.cleaning import has_district_and_time, nans_to_nulls
from hazecast.operators.revisions import READING_KEYS, UPDATE_ORDER_COLUMNS
from hazecast.schema import VALUE_COLUMNS
from hazecast.sources.csv_lines import (
    number_lines,
    split_valid_and_rejected_lines,
    stream_lines,
)
from hazecast.sources.inputs import stream_input
from hazecast.sources.scratch import resolve_output_folder, pin
from hazecast.sources.table import Table, day_partition
from hazecast.streaming.runner import run_foreach_batch


def stream_csv_files(
    spark: SparkSession, csv: str, output: str, interval: str | None = None
) -> DataFrame:
    """Ingest each file arriving in the ``csv`` folder into ``readings`` exactly once.

    Rejected lines go to ``quarantine`` with their file name and reason. Files must be placed in the
    folder atomically.
    """
    readings_table = Table(spark, f"{output}/readings")
    quarantine_table = Table(spark, f"{output}/quarantine")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = split_valid_and_rejected_lines(
            number_lines(batch_df, csv)
        )
        quarantine_table.append(rejected_df, batch_id)
        readings_table.append(valid_df.drop("line_id"), batch_id)

    return run_foreach_batch(
        readings_table, stream_lines(spark, csv), ingest_batch, output, interval
    )


def stream_assemble_collection(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``paired_hours``, the district-hours with a message from both providers.

    ``winning_messages`` holds each feed's latest message per district-hour, matched or not.
    Messages without a district or timestamp are quarantined in ``unplaced_messages``.
    """
    output = resolve_output_folder(spark, output, "stream_assemble_collection")
    quarantine_table = Table(spark, f"{output}/unplaced_messages")
    latest_table = Table(
        spark, f"{output}/winning_messages", READING_KEYS, day_partition("obs_ts")
    )
    paired_table = Table(
        spark, f"{output}/paired_hours", READING_KEYS, day_partition("obs_ts")
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(batch_df.where(~has_district_and_time()), batch_id)
        merged_df = latest_table.merge(
            revisions.winning_messages(batch_df), revisions.winning_messages
        )
        hourly_df = revisions.flatten_feed_messages(merged_df)
        paired_table.upsert(hourly_df.where(F.col("sources") == "both").drop("sources"))

    messages_df = revisions.union_feeds(
        stream_input(spark, tables, "weather_feed"),
        stream_input(spark, tables, "pollutant_feed"),
    )
    return run_foreach_batch(paired_table, messages_df, merge_batch, output, interval)


def stream_latest_updates(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``latest_updates``, the latest revision and version count of each reading.

    ``versions`` holds every distinct update, so redeliveries are deduplicated however late they
    arrive. Updates without a district or timestamp are quarantined in ``unplaced_updates``.
    """
    output = resolve_output_folder(spark, output, "stream_latest_updates")
    quarantine_table = Table(spark, f"{output}/unplaced_updates")
    versions_table = Table(
        spark,
        f"{output}/versions",
        (*READING_KEYS, "update_id"),
        day_partition("obs_ts"),
    )
    latest_table = Table(
        spark, f"{output}/latest_updates", READING_KEYS, day_partition("obs_ts")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(batch_df.where(~has_district_and_time()), batch_id)
        valid_df = pin(
            nans_to_nulls(batch_df.where(has_district_and_time())).distinct()
        )
        versions_table.upsert(valid_df)
        latest_update = F.max_by(
            F.struct("update_id", "revised_at", *VALUE_COLUMNS),
            F.struct(*UPDATE_ORDER_COLUMNS),
        )
        latest_df = (
            versions_table.matching(valid_df, READING_KEYS)
            .groupBy(*READING_KEYS)
            .agg(latest_update.alias("winner"), F.count("*").alias("n_versions"))
        )
        latest_table.upsert(latest_df.select(*READING_KEYS, "winner.*", "n_versions"))

    updates_df = stream_input(spark, tables, "reading_updates")
    return run_foreach_batch(latest_table, updates_df, upsert_batch, output, interval)
