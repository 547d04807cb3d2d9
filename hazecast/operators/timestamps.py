"""Parse and format timestamps, and derive calendar features from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import (
    calendar_columns,
    calendar_columns_from_timestamp,
    add_hours,
)
from hazecast.functions.parsing import (
    format_date,
    parse_date,
    parse_hour,
    parse_timestamp,
)


def add_calendar_features(df: DataFrame, timestamp_column: str = "obs_ts") -> DataFrame:
    """Add the date, hour, weekday, weekend flag and cyclical encodings of a timestamp."""
    return df.withColumns(calendar_columns_from_timestamp(F.col(timestamp_column)))


def add_calendar_features_from_date_hour(df: DataFrame) -> DataFrame:
    """Add calendar features from ``obs_date`` and ``hour``, so 24:00 keeps its original weekday."""
    return df.withColumns(calendar_columns(F.col("obs_date"), F.col("hour")))


def parse_times(
    df: DataFrame,
    full_timestamps: bool = False,
    strict: bool = False,
    id_column: str = "row_id",
) -> DataFrame:
    """Add ``obs_date``, ``hour``, ``obs_ts`` and ``status`` from ``date_text`` and ``time_text``.

    ``status`` is 'malformed' if either string is invalid, else 'missing' if either is null, else
    'ok'. With ``full_timestamps``, ``time_text`` may be a full timestamp instead of an hour.
    With ``strict``, malformed input raises a ValueError identifying the first malformed row.
    """
    date_text = F.col("date_text")
    time_text = F.col("time_text")
    date = F.col("obs_date")
    hour = F.col("hour")
    full_ts = F.col("_full")
    is_malformed = (date_text.isNotNull() & date.isNull()) | (
        time_text.isNotNull() & hour.isNull()
    )
    parsed_df = (
        df.withColumn(
            "_full", F.when(F.lit(full_timestamps), parse_timestamp(time_text, True))
        )
        .withColumn("obs_date", parse_date(date_text))
        .withColumn("hour", F.coalesce(F.hour(full_ts), parse_hour(time_text)))
        .withColumn(
            "obs_ts",
            F.when(date.isNotNull(), F.coalesce(full_ts, add_hours(date, hour))),
        )
        .withColumn(
            "status",
            F.when(is_malformed, "malformed")
            .when(F.isnull("obs_ts"), "missing")
            .otherwise("ok"),
        )
        .drop("_full")
    )
    if strict:
        malformed_row = (
            get_malformed_time_rows(parsed_df, id_column).orderBy(id_column).first()
        )
        if malformed_row is not None:
            raise ValueError(
                f"{id_column} {malformed_row[id_column]} has a malformed date or hour: "
                f"{malformed_row.date_text!r}, {malformed_row.time_text!r}"
            )
    return parsed_df


def get_malformed_time_rows(
    parsed_df: DataFrame, id_column: str = "row_id"
) -> DataFrame:
    """Return the rows from ``parse_times`` whose date or hour failed to parse."""
    malformed_df = parsed_df.where(F.col("status") == "malformed")
    return malformed_df.select(id_column, "district", "date_text", "time_text")


def format_times(df: DataFrame) -> DataFrame:
    """Format ``obs_ts`` as ``date_text`` (day/month/year) and ``time_text`` (full timestamp)."""
    obs_ts = F.col("obs_ts")
    return df.withColumns(
        {
            "date_text": F.when(obs_ts.isNotNull(), format_date(obs_ts)),
            "time_text": obs_ts.cast("string"),
        }
    )
