"""Exact greedy boosting that evaluates every integer threshold, regardless of cardinality.

Sensor values span a few thousand integers, which the histogram trainer uses as bins. If there are
too many for histograms, the same trees are built using shuffles and running sums.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hazecast.functions.statistics import error_metrics
from hazecast.models.binning import TooManyEdgesError, integer_edges, ceil_as_double
from hazecast.models.boosting import Booster, FitSpec, TrainingResult, boost
from hazecast.models.histograms import GAIN_NOISE_FLOOR, TIE_TOLERANCE
from hazecast.models.trees import Ensemble, Tree
from hazecast.operators.series import Series
from hazecast.schema import TARGET
from hazecast.sources.scratch import pin, temporary_pins


def train_exact_greedy(
    df: DataFrame, features: Sequence[str], is_train: Column, n_trees: int = 50
) -> TrainingResult | None:
    """Train unregularized trees sequentially, validating on the rows where ``is_train`` is false.

    Ties in split gain are broken by feature order, then by lowest threshold.
    """
    spec = FitSpec(is_train, Booster(n_trees), tuple(features), watch=~is_train)
    try:
        return boost(df, spec, binning=integer_edges)
    except TooManyEdgesError:
        return _train_with_shuffles(df, spec)


def _train_with_shuffles(df: DataFrame, spec: FitSpec) -> TrainingResult:
    train_df = df.where(spec.train)
    subsets = (spec.train, spec.watch)

    def compute_rmse(model: Ensemble) -> Row:
        predictions = (F.when(subset, F.col("prediction")) for subset in subsets)
        rmse = (
            error_metrics(F.col(TARGET), prediction)["rmse"]
            for prediction in predictions
        )
        return model.transform(df).agg(*rmse).first()

    model = Ensemble((), train_df.agg(F.avg(TARGET)).first()[0], spec.features, None)
    rmse_history = [compute_rmse(model)]
    for _ in range(spec.booster.n_trees):
        with temporary_pins():
            residuals_df = train_df.withColumn(
                "residual", F.col(TARGET) - model.prediction()
            )
            model = replace(model, trees=(*model.trees, _grow_tree(residuals_df, spec)))
        rmse_history.append(compute_rmse(model))
    return TrainingResult(
        model, *df.agg(*map(F.count_if, subsets)).first(), *zip(*rmse_history)
    )


def _grow_tree(residuals_df: DataFrame, spec: FitSpec) -> Tree:
    def assign_nodes(tree: Tree) -> DataFrame:
        """Add a ``node`` column by scoring a copy of the tree with leaf indices as leaf values."""
        indexed_tree = replace(tree, leaf_values=tuple(range(len(tree.thresholds) + 1)))
        node = (
            Ensemble((indexed_tree,), features=spec.features).prediction().cast("int")
        )
        return residuals_df.withColumn("node", node)

    tree = Tree((), (), ())
    for level in range(spec.booster.max_depth):
        best_splits = _find_best_splits(assign_nodes(tree), spec)
        features, thresholds = zip(
            *(best_splits.get(node, (None, None)) for node in range(2**level))
        )
        tree = Tree(tree.split_features + features, tree.thresholds + thresholds, ())
    leaf_value = F.avg("residual") * spec.booster.learning_rate
    values_by_leaf = dict(assign_nodes(tree).groupBy("node").agg(leaf_value).collect())
    leaves = range(2**spec.booster.max_depth)
    return replace(
        tree, leaf_values=tuple(values_by_leaf.get(leaf, 0.0) for leaf in leaves)
    )


def _find_best_splits(df: DataFrame, spec: FitSpec) -> dict[int, tuple[str, float]]:
    edges = F.array(*(ceil_as_double(F.col(name)) for name in spec.features))
    histogram_df = pin(
        df.select("node", "residual", F.posexplode(edges).alias("feature", "edge"))
        .groupBy("node", "feature", "edge")
        .agg(F.sum("residual").alias("residual"), F.count("*").alias("size"))
    )
    left_sum, total_sum, n_left, n_rows = map(
        F.col, ("left", "total", "n_left", "n_rows")
    )
    parent_score = total_sum**2 / n_rows
    gain = (
        left_sum**2 / n_left
        + F.try_divide((total_sum - left_sum) ** 2, n_rows - n_left)
        - parent_score
    )
    candidates_df = pin(
        Series.of(histogram_df, ["node", "feature"], ["edge"])
        .with_running_sum("residual", "left", "total")
        .with_running_sum("size", "n_left", "n_rows")
        .rows.where(F.least(n_left, n_rows - n_left) >= spec.booster.min_leaf_rows)
        .where(gain > GAIN_NOISE_FLOOR * parent_score)
        .select("node", "feature", "edge", gain.alias("gain"))
    )
    max_gain_per_node_df = F.broadcast(
        candidates_df.groupBy("node").agg(F.max("gain").alias("best"))
    )
    best_splits_df = (
        candidates_df.join(max_gain_per_node_df, "node")
        .where(F.col("gain") >= F.col("best") * (1 - TIE_TOLERANCE))
        .groupBy("node")
        .agg(F.min(F.struct("feature", "edge")))
    )
    return {
        node: (spec.features[split.feature], split.edge)
        for node, split in best_splits_df.collect()
    }
