"""Missing-value handling and deduplication."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.numbers import is_finite, nan_to_null


def is_complete(
    rows: DataFrame, columns: Sequence[str] | None = None, finite: bool = False
) -> Column:
    """Build a predicate for rows with no null or NaN in ``columns`` (default: all columns).

    If ``finite`` is set, infinite values are rejected too.
    """
    float_columns = _floating_columns(rows)

    def is_valid(name: str) -> Column:
        if name not in float_columns:
            return F.isnotnull(name)
        return is_finite(name) if finite else F.isnotnull(nan_to_null(name))

    checks = map(is_valid, rows.columns if columns is None else columns)
    return F.coalesce(reduce(operator.and_, checks), F.lit(False))


def drop_incomplete(
    rows: DataFrame, columns: Sequence[str] | None = None, finite: bool = False
) -> DataFrame:
    """Drop rows that fail the ``is_complete`` check."""
    return rows.where(is_complete(rows, columns, finite))


def nans_to_nulls(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return rows.withColumns(
        {name: nan_to_null(name) for name in _floating_columns(rows)}
    )


def has_district_and_time() -> Column:
    """Build a predicate for rows with a non-null district and timestamp."""
    return F.isnotnull("district") & F.isnotnull("obs_ts")


def latest(rows: DataFrame, keys: Sequence[str], recency: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``recency`` (nulls sort lowest).

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest_record = F.max_by(F.struct(*value_columns), F.struct(*recency)).alias(
        "winner"
    )
    return (
        rows.groupBy(*keys)
        .agg(latest_record)
        .select(*keys, "winner.*")
        .select(*rows.columns)
    )


def _floating_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype in ("float", "double")]
