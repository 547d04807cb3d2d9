"""Bin edges used as candidate split thresholds. A value goes in the first bin with ``value <= edge``."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.matrices import double_array
from hazecast.functions.sql_text import double_literal

MAX_BINS = 255
MAX_INTEGER_EDGES = 1_000_000

_SIGNIFICANT_BITS = 15
_QUANTILE_ACCURACY = 2000


class TooManyEdgesError(ValueError):
    """Raised when there are too many candidate thresholds to fit in histograms."""


def quantile_edges(
    rows: DataFrame,
    features: Sequence[str],
    subsets: Sequence[Column],
    max_bins: int = MAX_BINS,
) -> list[dict[str, np.ndarray]]:
    """Compute edges for up to ``max_bins`` equal-frequency bins per subset and feature.

    Values are quantized to 15 significant bits before counting. This bounds the size of the
    aggregate and, unlike a quantile sketch, gives the same edges regardless of partitioning.
    Low-cardinality features get one bin per value.
    """
    value = F.col("value")
    # Veltkamp splitting keeps the leading bits of a double in three operations.
    scaled = value * float(2 ** (53 - _SIGNIFICANT_BITS) + 1)
    # Pre-hash the key, as Spark's aggregation hashes doubles with many trailing zero bits poorly.
    cell_hash = F.xxhash64(scaled - (scaled - value))
    cells_df = (
        _unpivot_features(rows, features, subsets)
        .groupBy("subsets", "feature", cell_hash.alias("cell"))
        .agg(F.count("*").alias("size"), F.max(value).alias("edge"))
    )
    feature_window = Window.partitionBy("subset", "feature")
    count = F.col("size")
    cum_count = F.col("through")
    total = F.col("total")
    is_bin_edge = F.floor(cum_count * max_bins / total) > F.floor(
        (cum_count - count) * max_bins / total
    )
    edges_df = (
        _explode_subsets(cells_df, len(subsets))
        .groupBy("subset", "feature", "cell")
        .agg(F.sum(count).alias("size"), F.max("edge").alias("edge"))
        .withColumns(
            {
                "through": F.sum(count).over(feature_window.orderBy("edge")),
                "total": F.sum(count).over(feature_window),
                "n_cells": F.count("*").over(feature_window),
            }
        )
        .where((cum_count < total) & (is_bin_edge | (F.col("n_cells") <= max_bins)))
    )
    return _collect_edges(
        edges_df, features, len(subsets), len(subsets) * len(features) * max_bins
    )


def integer_edges(
    rows: DataFrame, features: Sequence[str], subsets: Sequence[Column]
) -> list[dict[str, np.ndarray]]:
    """Like ``quantile_edges``, but return every integer threshold that gives a distinct split.

    Raises ``TooManyEdgesError`` above ``MAX_INTEGER_EDGES``; ``exhaustive`` handles that case.
    """
    ceiling = ceil_as_double(F.col("value"))
    cells_df = _unpivot_features(rows, features, subsets).select(
        "subsets", "feature", ceiling.alias("edge")
    )
    edges_df = _explode_subsets(cells_df.distinct(), len(subsets)).select(
        "subset", "feature", "edge"
    )
    return _collect_edges(
        edges_df.distinct(), features, len(subsets), MAX_INTEGER_EDGES
    )


def ceil_as_double(value: Column) -> Column:
    """Return the ceiling as a double. Unlike ``F.ceil``, this is correct beyond the bigint range."""
    rounded = F.rint(value)
    return F.when(rounded < value, rounded + 1).otherwise(rounded + 0.0)


def approx_quantile_edges(
    rows: DataFrame, features: Sequence[str], bins: int = MAX_BINS
) -> DataFrame:
    """Return a DataFrame of approximate quantile edges with a rank error of at most 0.05%."""
    quantiles_sql = ", ".join(
        double_literal(edge_no / bins) for edge_no in range(1, bins)
    )
    quantiles = F.expr(f"array({quantiles_sql})")
    return (
        rows.unpivot([], list(features), "feature", "value")
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("value", quantiles, _QUANTILE_ACCURACY).alias("edges"),
        )
        .select("feature", "n_rows", F.posexplode("edges").alias("index", "edge"))
        .select("feature", (F.col("index") + 1).alias("edge_no"), "n_rows", "edge")
    )


def _unpivot_features(
    rows: DataFrame, features: Sequence[str], subsets: Sequence[Column]
) -> DataFrame:
    """Unpivot to one row per value, with the feature index and a subset membership bitmask."""
    bitmask = sum(
        F.when(subset, 1 << index).otherwise(0) for index, subset in enumerate(subsets)
    )
    flagged_df = rows.withColumn("subsets", bitmask).where(F.col("subsets") > 0)
    return flagged_df.select(
        "subsets", F.posexplode(double_array(features)).alias("feature", "value")
    )


def _explode_subsets(cells: DataFrame, n_subsets: int) -> DataFrame:
    """Explode aggregated cells to one row per subset, so shared rows are only aggregated once."""
    exploded_df = cells.withColumn("subset", F.explode(F.lit(list(range(n_subsets)))))
    return exploded_df.where(F.bit_get("subsets", "subset") == 1).repartition(
        "subset", "feature"
    )


def _collect_edges(
    edges_df: DataFrame, features: Sequence[str], n_subsets: int, limit: int
) -> list[dict[str, np.ndarray]]:
    table = edges_df.select("subset", "feature", "edge").limit(limit + 1).toArrow()
    if len(table) > limit:
        raise TooManyEdgesError(f"more than {limit} candidate thresholds")
    subset_ids, feature_ids, edges = (column.to_numpy() for column in table.columns)
    return [
        {
            name: np.sort(
                edges[(subset_ids == subset_id) & (feature_ids == feature_id)]
            )
            for feature_id, name in enumerate(features)
        }
        for subset_id in range(n_subsets)
    ]
