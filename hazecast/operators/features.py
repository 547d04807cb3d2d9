"""Feature engineering on raw readings: lags, cleaning, chronological split, calendar features."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hazecast.operators.cleaning import is_complete
from hazecast.operators.series import Series
from hazecast.operators.split import split_by_time
from hazecast.operators.timestamps import (
    add_calendar_features,
    add_calendar_features_from_date_hour,
)
from hazecast.schema import LAG_COLUMNS, LAGS, TARGET, VALUE_COLUMNS

NON_FEATURE_COLUMNS = (
    "reading_id",
    "row_id",
    "precipitation",
    "hour",
    "day_of_week",
    "row_num",
    "n_rows",
    "split_point",
)


def series_by_district(readings: DataFrame, row_id: str = "reading_id") -> Series:
    """Build one series per district, ordered by timestamp with ``row_id`` as the tiebreaker."""
    return Series.of(readings, ["district"], ["obs_ts", row_id])


def add_row_lags(readings: DataFrame, row_id: str = "reading_id") -> DataFrame:
    """Add the district's pm25 from 1, 6 and 24 rows earlier; null for rows without a district."""
    lagged = series_by_district(readings, row_id).with_lags(TARGET, LAGS).rows
    has_district = F.isnotnull("district")
    return lagged.withColumns(
        {name: F.when(has_district, F.col(name)) for name in LAG_COLUMNS}
    )


def complete_series(
    readings: DataFrame, row_id: str = "reading_id", finite: bool = False
) -> Series:
    """Add lags and drop readings with null or NaN values, or infinite ones if ``finite`` is set.

    Additional numeric feature columns are checked too. Lags are computed before filtering, so a
    dropped reading still contributes its pm25 to the lags of later rows.
    """
    # Validate before computing lags to keep validation-only columns out of the shuffle.
    required = dict.fromkeys(
        ("district", "obs_ts", *VALUE_COLUMNS, *feature_columns(readings))
    )
    has_required_values = is_complete(readings, list(required), finite)
    lagged = (
        series_by_district(
            readings.withColumn("is_complete", has_required_values), row_id
        )
        .where(F.isnotnull("district"))
        .with_lags(TARGET, LAGS)
    )
    complete = lagged.where(
        F.col("is_complete") & is_complete(lagged.rows, LAG_COLUMNS, finite)
    )
    return complete.drop("is_complete")


def split_examples(
    readings: DataFrame, row_id: str = "reading_id", finite: bool = False
) -> DataFrame:
    """Return the complete readings with all base features and their chronological split."""
    return _add_calendar_features(
        split_by_time(complete_series(readings, row_id, finite))
    )


def build_training_examples(
    readings: DataFrame, row_id: str = "reading_id", finite: bool = True
) -> DataFrame:
    """Build examples as in ``split_examples``, pinned for multiple passes by a model or encoder."""
    return _add_calendar_features(
        split_by_time(complete_series(readings, row_id, finite), pinned=True)
    )


def feature_columns(
    examples: DataFrame,
    target: str = TARGET,
    exclude: Collection[str] = NON_FEATURE_COLUMNS,
) -> tuple[str, ...]:
    """Return all numeric columns except ``target`` and ``exclude``, so new ones become features."""
    numeric = (
        field.name
        for field in examples.schema
        if isinstance(field.dataType, NumericType)
    )
    return tuple(name for name in numeric if name != target and name not in exclude)


def _add_calendar_features(df: DataFrame) -> DataFrame:
    """Add calendar features, using the original date and hour for rows parsed from text."""
    return (
        add_calendar_features_from_date_hour(df)
        if "obs_date" in df.columns
        else add_calendar_features(df)
    )
