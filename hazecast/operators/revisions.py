"""Deduplicate provider messages and revised readings, keeping the latest version.

Every rule here takes a maximum, so applying it incrementally (previous result plus new rows) gives
the same result as applying it to all rows at once. The batch and streaming jobs share these rules.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import hour_start
from hazecast.operators.cleaning import has_district_and_time, latest, nans_to_nulls
from hazecast.schema import POLLUTANTS, VALUE_COLUMNS, WEATHER

READING_KEYS = ("district", "obs_ts")
UPDATE_ORDER_COLUMNS = ("revised_at", "update_id")

_FEED_VALUE_COLUMNS = {"weather": WEATHER, "pollutant": (*POLLUTANTS, "aqi")}


def current_readings(
    readings: DataFrame, keys: Sequence[str] = READING_KEYS
) -> DataFrame:
    """Return the last reading received per district and timestamp, converting NaN to null.

    ``keys`` may also include columns derived from those two, such as the day.
    """
    return latest(
        nans_to_nulls(readings.where(has_district_and_time())), keys, ["reading_id"]
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per district and timestamp, converting NaN to null.

    Ties on ``revised_at`` are broken by the highest ``update_id``.
    """
    return latest(
        nans_to_nulls(updates.where(has_district_and_time())),
        READING_KEYS,
        UPDATE_ORDER_COLUMNS,
    )


def apply_revisions(rows: DataFrame) -> DataFrame:
    """Merge stored rows and updates, returning one row per key where an update takes precedence.

    The key is district and timestamp. ``is_update`` is true for updates and null for stored rows,
    whose values are not needed. Any update supersedes an unrevised row and replaces all its values.
    The stored row's ``reading_id`` is preserved.
    """
    payload = F.struct(*VALUE_COLUMNS, "update_id", "revised_at", "is_update")
    return (
        rows.groupBy(*READING_KEYS)
        .agg(
            F.max("reading_id").alias("reading_id"),
            F.max_by(
                payload, F.struct(*UPDATE_ORDER_COLUMNS, F.isnull("is_update"))
            ).alias("winner"),
        )
        .select(*READING_KEYS, "reading_id", "winner.*")
        .where("is_update")
        .drop("is_update")
    )


def union_feeds(weather: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Union both feeds, nesting each message in a ``weather`` or ``pollutant`` struct."""

    def nest_messages(messages: DataFrame, feed: str) -> DataFrame:
        message = F.struct("fetched_at", "message_id", *_FEED_VALUE_COLUMNS[feed])
        return nans_to_nulls(messages).select(*READING_KEYS, message.alias(feed))

    return nest_messages(weather, "weather").unionByName(
        nest_messages(pollutants, "pollutant"), allowMissingColumns=True
    )


def winning_messages(messages: DataFrame) -> DataFrame:
    """Return each feed's latest message per district and clock hour.

    Ties on ``fetched_at`` are broken by the highest ``message_id``.
    """
    return (
        messages.where(has_district_and_time())
        .groupBy("district", hour_start(F.col("obs_ts")).alias("obs_ts"))
        .agg(*(F.max(feed).alias(feed) for feed in _FEED_VALUE_COLUMNS))
    )


def flatten_feed_messages(latest_messages: DataFrame) -> DataFrame:
    """Flatten the output of ``winning_messages`` into readings with ``sources`` and message ids."""
    sources = (
        F.when(F.isnull("pollutant"), "weather")
        .when(F.isnull("weather"), "pollutant")
        .otherwise("both")
    )
    return latest_messages.select(
        *READING_KEYS,
        *(
            F.col(f"{feed}.message_id").alias(f"{feed}_message_id")
            for feed in _FEED_VALUE_COLUMNS
        ),
        *(
            f"{feed}.{name}"
            for feed, columns in _FEED_VALUE_COLUMNS.items()
            for name in columns
        ),
        sources.alias("sources"),
    )
