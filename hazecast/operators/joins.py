"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from hazecast import settings
from hazecast.operators.skew import (
    build_hot_key_filter_from_counts,
    build_hot_key_filter,
)

_BYTES_PER_ROW = 64
_BYTES_PER_FIELD = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join (``inner`` or ``left``) to a lookup table of any size that has one row per key.

    Hot keys use a broadcast join against their few lookup rows; all other rows are shuffled. The
    join keys must have the same types on both sides. ``probe`` can replace ``df`` for hot key
    detection if it has the same keys and is cheaper to scan.
    """
    is_hot = build_hot_key_filter(df if probe is None else probe, keys)
    return _skew_join(df, lookup_df, list(keys), how, is_hot)


def join_dimension(
    df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Join like ``lookup_join``, broadcasting the stored or pinned dimension table if it fits.

    ``size`` optionally names a dimension column holding each key's row count in ``df``. It is used
    to detect hot keys without scanning ``df``, and is dropped from the result.
    """
    lookup_df = dimension_df if size is None else dimension_df.drop(size)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    if size is None:
        return lookup_join(df, dimension_df, keys, how)
    is_hot = build_hot_key_filter_from_counts(dimension_df, keys, size)
    return _skew_join(df, lookup_df, list(keys), how, is_hot)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the broadcast threshold."""
    return measure_hash_table_bytes(df) <= settings.get_broadcast_bytes(df.sparkSession)


def measure_hash_table_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` as a hash table, from its actual row count and value lengths."""
    row_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            # Each element of a nested value takes at least two characters as JSON.
            row_bytes += (
                _BYTES_PER_FIELD // 2 * F.octet_length(F.to_json(F.struct(field.name)))
            )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    is_hot: Column | None,
) -> DataFrame:
    if is_hot is None:
        return df.join(lookup_df, keys, how)
    hot_joined = df.where(is_hot).join(F.broadcast(lookup_df.where(is_hot)), keys, how)
    return df.where(~is_hot).join(lookup_df, keys, how).unionByName(hot_joined)
