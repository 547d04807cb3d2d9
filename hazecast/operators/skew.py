"""Detect skewed keys that have too many rows for one task.

A key is hot when it has more rows than an average shuffle partition. Hot keys are detected from a
sample whose size depends on the number of tasks, not on the data. The sample only affects how
rows are partitioned: results are exact regardless of which rows are sampled.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast import settings
from hazecast.functions.sql_text import quoted_name
from hazecast.sources.scratch import pin

# One task can sort this many rows in about the time that hot key detection takes.
_MIN_HOT_KEY_ROWS = 250_000
_MAX_TASKS = 16_384
_SAMPLES_PER_TASK = 1024
_MAX_SAMPLES = 64 * _MAX_TASKS
_SLICES_PER_TASK = 4
_FAN_OUT = 512
# Pre-aggregation is worth its shuffle at two or more rows per key; 1.5 allows for estimation error.
_MAX_ROWS_PER_KEY = 1.5

MAX_HOT_KEYS = 2 * _MAX_TASKS
MAX_SLICE_BOUNDARIES = MAX_HOT_KEYS * _SLICES_PER_TASK


def build_hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a filter matching up to ``MAX_HOT_KEYS`` hot keys, or None if there are none."""
    sample, sample_threshold = _sample_for_hot_keys(df)
    if sample is None:
        return None
    return _build_top_keys_filter(
        sample.groupBy(*keys).count(), keys, "count", sample_threshold
    )


def build_hot_key_filter_from_counts(
    counts: DataFrame, keys: Sequence[str], count_column: str
) -> Column | None:
    """Like ``build_hot_key_filter``, but use precomputed per-key row counts in ``count_column``."""
    total = counts.agg(F.sum(count_column)).first()[0] or 0
    return _build_top_keys_filter(
        counts, keys, count_column, _get_hot_key_threshold(counts.sparkSession, total)
    )


def estimate_duplicate_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[Column, float, int]:
    """Return a filter for keys worth pre-aggregating, their fraction, and the total row count.

    Keys are hashed into one bucket per shuffle partition. The filter matches buckets with far more
    rows than distinct keys, whether caused by one hot key or by many duplicate keys.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = _key_hash(keys)
    bucket = F.pmod(key_hash, min(n_partitions, _MAX_TASKS))
    bucket_stats = (
        df.select(bucket.alias("share"), key_hash.alias("key"))
        .groupBy("share")
        .agg(
            F.count("*").alias("n_rows"),
            F.approx_count_distinct("key", 0.1).alias("n_keys"),
        )
        .collect()
    )
    duplicate_buckets = [
        row.share for row in bucket_stats if row.n_rows > _MAX_ROWS_PER_KEY * row.n_keys
    ]
    n_rows = sum(row.n_rows for row in bucket_stats)
    return (
        bucket.isin(duplicate_buckets),
        len(duplicate_buckets) / max(1, len(bucket_stats)),
        n_rows,
    )


def repartition_by_range(df: DataFrame, order: Sequence[str], n_rows: int) -> DataFrame:
    """Range-partition ``df`` by ``order``, given an upper bound ``n_rows`` on its row count.

    Large inputs get extra partitions so that duplicates not flagged by ``estimate_duplicate_keys``
    do not increase task size. For small inputs, Spark remains free to coalesce small partitions.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if n_rows <= n_partitions * _MIN_HOT_KEY_ROWS:
        return df.repartitionByRange(*order)
    return df.repartitionByRange(math.ceil(n_partitions * _MAX_ROWS_PER_KEY), *order)


def slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_column: str
) -> tuple[DataFrame, Column | None]:
    """Split each hot key into consecutive ranges numbered in ``slice_column``; other keys get 0.

    Returns the sliced DataFrame and the hot key filter, or ``(df, None)`` if there are no hot keys.
    Boundaries are quantiles over all ``order`` columns, so rows sharing a timestamp are split too.
    """
    sample, sample_threshold = _sample_for_hot_keys(df)
    if sample is None:
        return df, None
    sort_fields = []
    for index, column in enumerate(order):
        sort_fields += [
            F.isnull(column).alias(f"null_{index}"),
            F.col(column).alias(f"value_{index}"),
        ]
    # Without keys the hash is always 0. A literal would turn the joins into nested loop joins.
    join_key = _key_hash(keys) if keys else F.pmod(_key_hash(order[:1]), 1)
    sort_key = F.struct(*sort_fields)
    nodes = pin(
        _build_boundary_tree(
            sample.select(join_key.alias("_key"), sort_key.alias("cut")),
            sample_threshold,
        )
    )
    levels = (
        nodes.groupBy("stride")
        .agg(F.max(F.size("_cuts")), F.collect_set("_key"))
        .collect()
    )
    if not levels:
        return df, None

    df = df.withColumn(slice_column, F.lit(0))
    for stride, max_boundaries, _ in sorted(levels, reverse=True):
        level_nodes = F.broadcast(nodes.where(F.col("stride") == stride).drop("stride"))
        df = df.join(
            level_nodes,
            (join_key == F.col("_key")) & (F.col(slice_column) == F.col("_first")),
            "left",
        )
        df = _count_boundaries_below(df, sort_key, max_boundaries)
        df = df.withColumn(slice_column, F.col(slice_column) + stride * F.col("_below"))
        df = df.drop("_key", "_first", "_cuts", "_below")
    return df, _key_hash_in(
        keys, {key_hash for _, _, hot_hashes in levels for key_hash in hot_hashes}
    )


def _build_boundary_tree(sample: DataFrame, sample_threshold: float) -> DataFrame:
    """Build a two-level search tree per hot key from at most ``MAX_SLICE_BOUNDARIES`` boundaries.

    The limit applies across all keys. A node holds every ``stride``-th boundary after slice
    ``_first``. Two levels keep the array joined to each row short, even with 100,000 slices per key.
    """
    key_window = Window.partitionBy("_key")
    samples_per_slice = math.ceil(sample_threshold / _SLICES_PER_TASK)
    boundary_index = (F.col("rank") / samples_per_slice).cast("int")
    stride = F.col("stride")
    offset_in_node = boundary_index % (stride * _FAN_OUT)
    return (
        sample.withColumn("size", F.count("*").over(key_window))
        .withColumn("rank", F.row_number().over(key_window.orderBy("cut")))
        .where(
            (F.col("size") > sample_threshold)
            & (F.col("rank") % samples_per_slice == 0)
        )
        .limit(MAX_SLICE_BOUNDARIES)
        .withColumn("stride", F.explode(F.lit([1, _FAN_OUT])))
        .where((boundary_index % stride == 0) & (offset_in_node > 0))
        .groupBy("stride", "_key", (boundary_index - offset_in_node).alias("_first"))
        .agg(F.sort_array(F.collect_list("cut")).alias("_cuts"))
    )


def _count_boundaries_below(
    df: DataFrame, sort_key: Column, max_boundaries: int
) -> DataFrame:
    """Add ``_below`` by a binary search of ``_cuts``, unrolled to stay in whole-stage codegen."""
    n_below = F.col("_below")
    df = df.withColumns(
        {"_below": F.lit(0), "_at": F.when(F.isnotnull("_cuts"), sort_key)}
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        is_past_boundary = F.get("_cuts", n_below + 2**bit - 1) < F.col("_at")
        df = df.withColumn(
            "_below", F.when(is_past_boundary, n_below + 2**bit).otherwise(n_below)
        )
    return df.drop("_at")


def _sample_for_hot_keys(df: DataFrame) -> tuple[DataFrame | None, float]:
    """Return a sample and its hot key count threshold; the sample is None if no key can be hot."""
    total = df.count()
    threshold = _get_hot_key_threshold(df.sparkSession, total)
    if total <= threshold:
        return None, 0.0
    fraction = min(1.0, _SAMPLES_PER_TASK / threshold, _MAX_SAMPLES / total)
    expected_count = fraction * threshold
    # Allow three standard deviations so that sampling error does not hide a key at the threshold.
    margin = 3 * math.sqrt(expected_count * (1 - fraction))
    return df.sample(fraction=fraction, seed=0), expected_count - margin


def _get_hot_key_threshold(spark: SparkSession, total: int) -> float:
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(n_partitions, spark.sparkContext.defaultParallelism)
    threshold = settings.get_hot_key_rows(spark) or max(
        _MIN_HOT_KEY_ROWS, total / n_tasks
    )
    return max(threshold, total / _MAX_TASKS)


def _build_top_keys_filter(
    counts: DataFrame, keys: Sequence[str], count_column: str, threshold: float
) -> Column | None:
    top_keys = (
        counts.where(F.col(count_column) > threshold)
        .orderBy(F.desc(count_column))
        .limit(MAX_HOT_KEYS)
    )
    hot_hashes = [
        key_hash for (key_hash,) in top_keys.select(_key_hash(keys)).collect()
    ]
    return _key_hash_in(keys, hot_hashes) if hot_hashes else None


def _key_hash(keys: Sequence[str]) -> Column:
    return F.expr(_key_hash_sql(keys))


def _key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    hash_literals = ", ".join(f"{key_hash}L" for key_hash in sorted(hashes))
    return F.expr(f"{_key_hash_sql(keys)} IN ({hash_literals})")


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted_name, keys))})" if keys else "0L"
