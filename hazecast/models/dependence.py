"""Exact partial dependence for shallow tree models (Friedman 2001), in one scan for all models.

A tree's prediction depends only on which split conditions a row satisfies, so rows are counted by
that decision pattern (at most 128 patterns for a tree of depth 3). Fixing a feature's value then
just overrides its split decisions in each pattern, so rows are never rescored per feature or value.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.matrices import double_array, to_matrix
from hazecast.models.trees import Ensemble, Tree
from hazecast.operators.ranks import has_rank, rank_distinct_values
from hazecast.sources.small import create_small_dataframe

_DECILES = list(range(1, 10))
_SCHEMA = (
    "model_name string, feature string, decile int, n_rows bigint, feature_value double, "
    "mean_prediction double"
)


def decile_dependence(
    df: DataFrame, models: Mapping[str, Ensemble], features: Sequence[str]
) -> DataFrame:
    """Return each model's mean prediction with each feature fixed at each of its exact deciles.

    Features must be finite. ``df`` is scanned twice, so it should be pinned.
    """
    grid = (
        rank_distinct_values(df, features)
        .withColumn("decile", F.explode(F.lit(_DECILES)))
        .where(has_rank(F.ceil(F.col("decile") * F.col("n_rows") / 10)))
        .select("index", "decile", "n_rows", "value")
        .collect()
    )
    results = []
    pattern_counts = iter(
        _count_decision_patterns(df, list(models.values())) if grid else ()
    )
    for name, model in models.items():
        tree_patterns = list(zip(model.trees, islice(pattern_counts, len(model.trees))))
        for index, decile, n_rows, value in grid:
            total = sum(
                _sum_tree_predictions(tree, *counts, features[index], value)
                for tree, counts in tree_patterns
            )
            mean = model.base + total / n_rows
            results.append((name, features[index], decile, n_rows, value, mean))
    return create_small_dataframe(df.sparkSession, results, _SCHEMA)


def _count_decision_patterns(
    df: DataFrame, models: Sequence[Ensemble]
) -> list[np.ndarray]:
    """Return the observed decision patterns and their row counts for each tree.

    A pattern is a bitmask with a bit set for each node where the row would go left. Patterns are
    counted per Arrow batch, because a single Spark expression over all split conditions is too
    large for the JIT compiler and would duplicate every row for every tree.
    """
    input_indices, conditions_by_tree = {}, []
    for model in models:
        inputs = model.inputs()
        for tree in model.trees:
            splits = (
                (node, tree.split_at(node)) for node in range(len(tree.thresholds))
            )
            conditions_by_tree.append(
                [
                    (
                        1 << node,
                        input_indices.setdefault(inputs[split[0]], len(input_indices)),
                        split[1],
                    )
                    for node, split in splits
                    if split and split[0] in inputs
                ]
            )

    def count_tree_patterns(
        matrix: np.ndarray, conditions: list
    ) -> tuple[np.ndarray, np.ndarray]:
        dtype = np.min_scalar_type(sum(bit for bit, _, _ in conditions))
        patterns = np.zeros(matrix.shape[1], dtype)
        for bit, input_index, threshold in conditions:
            patterns |= (matrix[input_index] <= threshold).view(np.uint8) * dtype.type(
                bit
            )
        if dtype != np.uint8:
            return np.unique(patterns.astype(np.int64), return_counts=True)
        counts = np.bincount(patterns)
        return np.flatnonzero(counts), counts[counts > 0]

    def count_batch_patterns(batches):
        for batch in batches:
            matrix = to_matrix(batch["values"])
            patterns, counts = zip(
                *(
                    count_tree_patterns(matrix, conditions)
                    for conditions in conditions_by_tree
                )
            )
            tree_ids = np.repeat(np.arange(len(counts)), list(map(len, counts)))
            columns = [tree_ids, np.concatenate(patterns), np.concatenate(counts)]
            yield pa.record_batch(columns, ["tree", "pattern", "size"])

    if not conditions_by_tree:
        return []
    values_df = df.select(
        double_array(map(F.expr, input_indices or ["0"])).alias("values")
    )
    counts_df = values_df.mapInArrow(
        count_batch_patterns, "tree bigint, pattern bigint, size bigint"
    )
    counts_by_tree = defaultdict(list)
    for tree, *entry in sorted(
        counts_df.groupBy("tree", "pattern").sum("size").collect()
    ):
        counts_by_tree[tree].append(entry)
    return [np.array(entries).T for entries in counts_by_tree.values()]


def _sum_tree_predictions(
    tree: Tree, patterns: np.ndarray, counts: np.ndarray, feature: str, value: float
) -> float:
    """Sum the tree's predictions over the counted rows, with ``feature`` fixed at ``value``."""
    for node, split_feature in enumerate(tree.split_features):
        if split_feature == feature and tree.split_at(node):
            patterns = (
                patterns & ~(1 << node) | (value <= tree.thresholds[node]) << node
            )
    nodes = np.zeros(len(patterns), int)
    while nodes[0] < len(tree.thresholds):
        nodes = 2 * nodes + 2 - (patterns >> nodes & 1)
    return float(np.take(tree.leaf_values, nodes - len(tree.thresholds)) @ counts)
