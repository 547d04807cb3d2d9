"""Shared Spark helpers for multi-pass operators."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.sources.scratch import pin

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def pin_and_clean_shuffle(
    df: DataFrame, pin_fn: Callable[[DataFrame], DataFrame] = pin
) -> DataFrame:
    """Pin a DataFrame and delete its upstream shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP) == "true":
        return pin_fn(df)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return pin_fn(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, "false")


def range_sort(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort and pin a DataFrame, adding a global zero-based ``position`` column.

    ``sort_cols`` must form a unique key. Range partitioning uses the full key, so a skewed value
    in the first column is spread across tasks. One count per partition is collected to the driver.
    """
    return range_sort_and_count(df, sort_cols, by=())[0]


def range_sort_and_count(
    df: DataFrame, sort_cols: Sequence[Column | str], by: Sequence[Column | str]
) -> tuple[DataFrame, Counter]:
    """Like ``range_sort``, but also return row counts grouped by ``by`` from the same pass.

    The ``by`` columns must be a prefix of the sort key and have low cardinality, because each
    group's count is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    pinned_df = pin_and_clean_shuffle(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )
    partition_col = F.shiftright("position", _ROW_BITS).cast("int")
    partition_sizes = Counter()
    group_counts = Counter()
    for partition_id, *group_key, count in (
        pinned_df.groupBy(partition_col, *by).count().collect()
    ):
        partition_sizes[partition_id] += count
        group_counts[tuple(group_key)] += count
    offsets = accumulate(
        (partition_sizes[i] for i in range(max(partition_sizes, default=0))), initial=0
    )
    position = (
        long_array_literal(offsets)[partition_col] + F.col("position") % 2**_ROW_BITS
    )
    return pinned_df.withColumn("position", position), group_counts


def long_array_literal(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal that is a single plan node regardless of its length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def task_count(spark: SparkSession, total_size: int = 0, size_per_task: int = 1) -> int:
    """Return the number of tasks needed for ``total_size``, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / size_per_task)
    )
