"""Tree ensembles and their compilation to a single Spark expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.sql_text import (
    balanced_sum,
    double_literal,
    quoted_name,
    string_literal,
)
from hazecast.schema import BASE_FEATURES

_LEAVES_PER_METHOD = 64


@dataclass(frozen=True)
class Tree:
    """A full binary tree in heap order: node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    A row goes left if its feature is at most the threshold, and right otherwise. It also goes
    right if the feature or threshold is null, NaN or unknown, which is how a node without a split
    is encoded. ``gains`` (squared error reduction per node) and ``leaf_rows`` are training
    statistics.
    """

    split_features: tuple[str | None, ...]
    thresholds: tuple[float | None, ...]
    leaf_values: tuple[float, ...]
    gains: tuple[float, ...] = ()
    leaf_rows: tuple[int, ...] = ()

    @classmethod
    def padded(
        cls,
        depth: int,
        split_features: Sequence,
        thresholds: Sequence,
        leaf_values: Sequence,
    ) -> "Tree":
        """Build a tree of the given depth from stored arrays; missing or null leaves become 0."""

        def pad_or_truncate(values: Sequence, size: int) -> tuple:
            return (*values, *[None] * size)[:size]

        n_leaves = 2**depth
        return cls(
            pad_or_truncate(split_features, n_leaves - 1),
            pad_or_truncate(thresholds, n_leaves - 1),
            tuple(
                0.0 if value is None else value
                for value in pad_or_truncate(leaf_values, n_leaves)
            ),
        )

    def split_at(self, node: int) -> tuple[str, float] | None:
        """Return the node's feature and threshold, or None if it sends every row right."""
        feature = self.split_features[node]
        threshold = self.thresholds[node]
        if feature is None or threshold is None or math.isnan(threshold):
            return None
        return feature, threshold


@dataclass(frozen=True)
class Ensemble:
    """An additive model: a base score plus the sum of the tree predictions.

    Trees can split on the columns in ``features`` and on one-hot indicators named
    ``<category>=<value>``, which are 1 where the ``category`` column equals that exact string and
    0 otherwise.
    """

    trees: tuple[Tree, ...]
    base: float = 0.0
    features: tuple[str, ...] = BASE_FEATURES
    category: str | None = "district"

    @property
    def split_names(self) -> list[str]:
        """The distinct split feature names across all trees, including unknown features."""
        return sorted(
            {name for tree in self.trees for name in tree.split_features} - {None}
        )

    def transform(self, df: DataFrame, output_column: str = "prediction") -> DataFrame:
        """Add the prediction to every row."""
        return df.withColumn(output_column, self.prediction())

    def prediction(self) -> Column:
        """Build a prediction column that runs as JVM code, with no shuffle, broadcast or Python."""
        inputs = self.inputs()
        tree_exprs = [_tree_to_sql(tree, inputs) for tree in self.trees]
        max_leaves = max((len(tree.leaf_values) for tree in self.trees), default=1)
        size = max(1, _LEAVES_PER_METHOD // max_leaves)
        groups = [
            balanced_sum(tree_exprs[i : i + size])
            for i in range(0, len(tree_exprs), size)
        ]
        # Subexpression elimination moves a repeated expression into its own method. Without it, all
        # trees share one method that is too large to JIT-compile, and scoring is 40 times slower.
        method_exprs = [f"greatest({group}, {group})" for group in groups]
        return F.expr(balanced_sum([double_literal(self.base), *method_exprs]))

    def sql(self, feature_exprs: Mapping[str, str]) -> str:
        """Build the prediction SQL from per-feature SQL; unmapped features are treated as null."""
        inputs = self.inputs(feature_exprs)
        return balanced_sum(
            [
                double_literal(self.base),
                *(_tree_to_sql(tree, inputs) for tree in self.trees),
            ]
        )

    def inputs(self, feature_exprs: Mapping[str, str] | None = None) -> dict[str, str]:
        """Map each known feature in ``split_names`` to its SQL expression."""
        if feature_exprs is None:
            feature_exprs = {name: quoted_name(name) for name in self.features}
        inputs = {}
        for name in self.split_names:
            if name in feature_exprs:
                inputs[name] = feature_exprs[name]
            elif self.category and name.startswith(f"{self.category}="):
                value = string_literal(name.removeprefix(f"{self.category}="))
                inputs[name] = f"if({quoted_name(self.category)} = {value}, 1D, 0D)"
        return inputs


def score(df: DataFrame, model: Ensemble | None) -> DataFrame:
    """Add a ``prediction`` column. The result is empty if ``model`` is None."""
    return Ensemble(()).transform(df).limit(0) if model is None else model.transform(df)


def score_with_models(df: DataFrame, models: Mapping[str, Ensemble]) -> DataFrame:
    """Return one row per input row and model, with ``model_name`` and ``prediction``."""
    columns = {f"_prediction_{index}": name for index, name in enumerate(models)}
    scored = df.withColumns(
        {column: models[name].prediction() for column, name in columns.items()}
    )
    prediction_structs = [
        F.struct(F.lit(name), F.col(column).alias("value"))
        for column, name in columns.items()
    ]
    predictions = F.array(*prediction_structs).cast(
        "array<struct<model_name: string, prediction: double>>"
    )
    return scored.select(*df.columns, F.inline(predictions))


def _tree_to_sql(tree: Tree, inputs: Mapping[str, str], node: int = 0) -> str:
    first_leaf = len(tree.thresholds)
    if node >= first_leaf:
        return double_literal(tree.leaf_values[node - first_leaf])
    split = tree.split_at(node)
    right = _tree_to_sql(tree, inputs, 2 * node + 2)
    if split is None or split[0] not in inputs:
        return right
    left = _tree_to_sql(tree, inputs, 2 * node + 1)
    return f"if({inputs[split[0]]} <= {double_literal(split[1])}, {left}, {right})"
