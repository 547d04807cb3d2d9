"""Feature importance for tree models: split gains and exact Shapley values."""

from collections import Counter
from collections.abc import Iterator, Sequence
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.matrices import double_array, from_matrix, to_matrix
from hazecast.functions.numbers import snap_to_zero
from hazecast.models.trees import Ensemble, Tree
from hazecast.sources.small import create_small_dataframe

# A leaf's path conditions, keyed by feature index: lower bound < value <= upper bound.
Bounds = dict[int, tuple[float, float]]


def split_importance(spark: SparkSession, model: Ensemble) -> DataFrame:
    """Return each feature's split count and share of the total squared error reduction."""
    split_counts, gains = Counter(), Counter()
    for tree in model.trees:
        for feature, gain in zip(tree.split_features, tree.gains):
            if feature is not None:
                split_counts[feature] += 1
                gains[feature] += gain
    total_gain = gains.total() or 1.0
    rows = [
        (name, split_counts[name], gains[name] / total_gain)
        for name in dict.fromkeys([*model.features, *model.split_names])
    ]
    return create_small_dataframe(
        spark, rows, "feature string, n_splits int, gain_share double"
    )


def add_contributions(df: DataFrame, model: Ensemble) -> DataFrame:
    """Add ``contributions``: each row's Shapley values, in the order of ``model.inputs()``.

    Features in a coalition use the row's values; all others use their mean over ``df``.
    Features must be finite. ``df`` is scanned twice, so materialise it with ``pin`` first.
    """
    inputs = model.inputs()
    if not inputs:
        return df.withColumn("contributions", F.array().cast("array<double>"))
    columns = list(map(F.expr, inputs.values()))
    means = [mean or 0.0 for mean in df.agg(*map(F.avg, columns)).first()]
    leaf_tables = []
    for tree in model.trees:
        for bounds, value in _iter_leaves(tree, list(inputs), {}):
            mean_in_bounds = [
                low < means[idx] <= high for idx, (low, high) in bounds.items()
            ]
            leaf_tables.append((bounds, value * _shapley_table(mean_in_bounds)))

    @F.arrow_udf("array<double>")
    def compute_contributions(features: pa.Array) -> pa.Array:
        values = to_matrix(features)
        contributions = np.zeros(values.shape)
        for bounds, table in leaf_tables:
            bitmask = np.zeros(len(features), np.uint8)
            for bit, (idx, (low, high)) in enumerate(bounds.items()):
                bitmask += ((values[idx] > low) & (values[idx] <= high)).view(
                    np.uint8
                ) * (1 << bit)
            bitmask = bitmask.astype(np.intp)
            for idx, shapley_values in zip(bounds, table):
                contributions[idx] += shapley_values.take(bitmask)
        return from_matrix(contributions)

    return df.withColumn("contributions", compute_contributions(double_array(columns)))


def mean_contributions(df: DataFrame, model: Ensemble) -> DataFrame:
    """Return the mean and mean absolute Shapley value of each feature used in a split.

    Unknown features contribute 0. The means are null if ``df`` is empty.
    """
    positions = {name: index for index, name in enumerate(model.inputs())}
    summaries = []
    for name in model.split_names:
        value = (
            F.col("contributions")[positions[name]] if name in positions else F.lit(0.0)
        )
        summaries.append(F.struct(F.lit(name), F.avg(value), F.avg(F.abs(value))))
    stats = F.array(*summaries).cast(
        "array<struct<feature: string, signed: double, size: double>>"
    )
    return (
        add_contributions(df, model)
        .agg(stats.alias("summaries"))
        .select(F.inline("summaries"))
        .select(
            "feature",
            snap_to_zero(F.col("signed")).alias("mean_contribution"),
            snap_to_zero(F.col("size")).alias("mean_abs_contribution"),
        )
    )


def _iter_leaves(
    tree: Tree, features: list[str], bounds: Bounds, node: int = 0
) -> Iterator[tuple[Bounds, float]]:
    """Yield the path conditions and value of each leaf below ``node``."""
    first_leaf = len(tree.thresholds)
    if node >= first_leaf:
        yield bounds, tree.leaf_values[node - first_leaf]
        return
    split = tree.split_at(node)
    if split is not None and split[0] in features:
        idx = features.index(split[0])
        threshold = split[1]
        low, high = bounds.get(idx, (-np.inf, np.inf))
        yield from _iter_leaves(
            tree, features, bounds | {idx: (low, min(high, threshold))}, 2 * node + 1
        )
        bounds = bounds | {idx: (max(low, threshold), high)}
    yield from _iter_leaves(tree, features, bounds, 2 * node + 2)


def _shapley_table(mean_in_bounds: Sequence[bool]) -> np.ndarray:
    """Build the Shapley value lookup table for a leaf with value 1.

    The table is indexed by condition and by the bitmask of conditions that a row satisfies.

    A coalition reaches the leaf if it includes every feature whose condition only the row
    satisfies (required), and none whose condition only the mean satisfies (excluded). A feature
    has a marginal contribution when it is the last required or the first excluded one to be added.
    """
    n_conditions = len(mean_in_bounds)
    table = np.zeros((n_conditions, 2**n_conditions))
    for bitmask in range(2**n_conditions):
        required = [bit for bit in range(n_conditions) if not mean_in_bounds[bit]]
        excluded = [bit for bit in range(n_conditions) if not bitmask >> bit & 1]
        if set(required) & set(excluded):
            continue
        weight = (
            factorial(len(required))
            * factorial(len(excluded))
            / factorial(len(required + excluded))
        )
        for bit in required:
            table[bit, bitmask] = weight / len(required)
        for bit in excluded:
            table[bit, bitmask] = -weight / len(excluded)
    return table
