"""Exact ranks and order statistics, computed from value counts instead of sorting all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.operators.series import Series
from hazecast.sources.scratch import pin


def rank_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``ties``, ``last_rank`` and ``n_rows`` per column ``index`` and distinct ``value``.

    Values must be finite. Tied rows occupy consecutive 1-based ranks ending at ``last_rank``.
    """
    unpivoted = df.select(F.posexplode(F.array(*columns)).alias("index", "value"))
    counts = pin(unpivoted.groupBy("index", "value").agg(F.count("*").alias("ties")))
    series = Series.of(counts, ["index"], ["value"])
    return series.with_running_sum("ties", "last_rank", "n_rows").rows


def has_rank(rank: Column) -> Column:
    """Match the ``rank_distinct_values`` row that holds its column's ``rank``-th smallest value."""
    return rank.between(F.col("last_rank") - F.col("ties") + 1, F.col("last_rank"))
