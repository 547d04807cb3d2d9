"""Jobs that build and incrementally update the collection and lag tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.operators import revisions
from hazecast.operators.cleaning import has_district_and_time
from hazecast.operators.hourly import fill_short_gaps
from hazecast.operators.lag_table import LagTable
from hazecast.operators.revisions import READING_KEYS, UPDATE_ORDER_COLUMNS
from hazecast.schema import MEASURES, TARGET, VALUE_COLUMNS
from hazecast.sources.inputs import read_input
from hazecast.sources.results import store
from hazecast.sources.scratch import resolve_output_folder
from hazecast.sources.table import Table, day_partition


def assemble_collection(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge the weather and pollutant feeds into one reading per district and clock hour.

    Writes ``collection``. Messages missing a district or timestamp go to ``unplaced_messages``.
    """
    output = resolve_output_folder(spark, output, "assemble_collection")
    messages = revisions.union_feeds(
        read_input(spark, tables, "weather_feed"),
        read_input(spark, tables, "pollutant_feed"),
    )
    store(messages.where(~has_district_and_time()), f"{output}/unplaced_messages")
    hourly_df = revisions.flatten_feed_messages(revisions.winning_messages(messages))
    return store(
        hourly_df.select(*READING_KEYS, *VALUE_COLUMNS, "sources"),
        f"{output}/collection",
    )


def readings_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert revised and late readings into ``collection``, keyed by district and timestamp.

    The first run initializes the table from the readings. Each run then writes only updated rows
    and quarantines updates missing a district or timestamp in ``unplaced_updates``. Each row
    stores its revision, so duplicate or stale updates have no effect.
    """
    output = resolve_output_folder(spark, output, "readings_upsert")
    collection = Table(
        spark, f"{output}/collection", READING_KEYS, day_partition("obs_ts")
    )
    updates = read_input(spark, tables, "reading_updates")
    if not collection.version:
        deduplicate = partial(revisions.current_readings, keys=collection.layout)
        latest_readings = collection.arrange(
            read_input(spark, tables, "air_readings"), deduplicate
        )
        collection.upsert(
            latest_readings.unionByName(updates.limit(0), allowMissingColumns=True),
            arranged=True,
        )
    store(updates.where(~has_district_and_time()), f"{output}/unplaced_updates")
    latest_updates = revisions.get_latest_updates(updates).withColumn(
        "reading_id", F.lit(None).cast("bigint")
    )
    collection.merge(
        latest_updates.withColumn("is_update", F.lit(True)),
        revisions.apply_revisions,
        unread=VALUE_COLUMNS,
    )
    change_type = (
        F.when(F.isnull("update_id"), "kept")
        .when(F.isnull("reading_id"), "inserted")
        .otherwise("updated")
    )
    return collection.read().select(
        *READING_KEYS,
        *VALUE_COLUMNS,
        "reading_id",
        "update_id",
        change_type.alias("change_type"),
    )


def lag_refresh(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert revised and late readings into the ``lags`` table and return the changed rows.

    The first run initializes the table from the readings. Each row stores its revision, so
    duplicate or stale updates have no effect, regardless of which run receives them.
    """
    output = resolve_output_folder(spark, output, "lag_refresh")
    lags = LagTable(spark, f"{output}/lags", recency=UPDATE_ORDER_COLUMNS, unique=True)
    updates = read_input(spark, tables, "reading_updates")
    updates = updates.select(*READING_KEYS, TARGET, *UPDATE_ORDER_COLUMNS)
    if not lags.table.version:
        readings = read_input(spark, tables, "air_readings")
        latest_readings = revisions.current_readings(
            readings.select(*READING_KEYS, TARGET, "reading_id")
        )
        lags.upsert(
            updates.limit(0).unionByName(latest_readings.drop("reading_id"), True)
        )
    return lags.upsert(revisions.get_latest_updates(updates)).drop(
        *UPDATE_ORDER_COLUMNS
    )


def hourly_gap_fill(
    spark: SparkSession, tables: str, output: str | None = None, max_gap: int = 6
) -> DataFrame:
    """Write ``hourly``: one row per district and hour, with short gaps in each measure filled."""
    hourly_df = fill_short_gaps(
        read_input(spark, tables, "air_readings"), MEASURES, max_gap
    )
    return store(
        hourly_df, f"{resolve_output_folder(spark, output, 'hourly_gap_fill')}/hourly"
    )
