"""Tests for distributed boosting: parity with a brute-force trainer and tree invariants."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazecast import settings
from hazecast.models import binning, boosting, histograms, passes
from hazecast.models.binning import MAX_BINS, quantile_edges
from hazecast.models.boosting import (
    BOOSTER_FAMILIES,
    Booster,
    EarlyStopping,
    FitSpec,
    boost,
    train_models,
)
from hazecast.models.exhaustive import train_exact_greedy
from hazecast.operators.encoding import Dictionary
from hazecast.plans.training import boost_loss_curve
from hazecast.sources.scratch import pin
from hazecast.sources.small import create_small_dataframe
from tests.helpers import configured, indicators, find_leaf

FEATURES = ("x", "y", "flag")
FAST_BOOSTERS = {
    name: replace(booster, n_trees=4, learning_rate=0.5)
    for name, booster in BOOSTER_FAMILIES.items()
}


def brute_force_predictions(left_masks, label, is_train, booster):
    """Return predictions after 0, 1, ... trees, trying each split in ``left_masks`` at every node."""
    predictions = [np.full(len(label), label[is_train].mean())]
    for _ in range(booster.n_trees):
        residual, node = label - predictions[-1], np.zeros(len(label), int)

        def score(mask):
            return (mask @ residual) ** 2 / np.maximum(
                mask.sum(axis=-1) + booster.l2, 1
            )

        for level in range(booster.max_depth):
            gains = []
            for index in range(2**level):
                node_mask = is_train & (node == index)
                left = left_masks & node_mask
                right = ~left_masks & node_mask
                is_valid_split = (
                    np.minimum(left.sum(axis=1), right.sum(axis=1))
                    >= booster.min_leaf_rows
                )
                gain = score(left) + score(right) - score(node_mask)
                gains.append(gain if booster.symmetric else gain * is_valid_split)
            right_mask = np.ones(len(label), bool)
            for index, node_gain in enumerate(gains):
                gain = sum(gains) if booster.symmetric else node_gain
                if gain.max() > 1e-9:
                    best_split = np.argmax(gain >= gain.max() * (1 - 1e-9))
                    right_mask[(node == index) & left_masks[best_split]] = False
            node = 2 * node + right_mask
        leaves = pd.Series(residual[is_train]).groupby(node[is_train])
        leaf_values = (
            booster.learning_rate * leaves.sum() / (leaves.size() + booster.l2)
        )
        predictions.append(
            predictions[-1] + leaf_values.reindex(node, fill_value=0).to_numpy()
        )
    return predictions


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(5)
    data = pd.DataFrame(
        {
            "id": range(600),
            "district": rng.choice(["", "a", "A", "it's", "z\\", "\u00e9"], 600),
            "x": rng.integers(-50, 50, 600) / 4,
            "y": rng.choice([-999.0, -0.0, 0.0, 0.5, 7.0, 1e9], 600),
            "flag": rng.integers(0, 2, 600),
            "train": rng.random(600) < 0.7,
        }
    )
    effects = 9 * (data.district == "it's") - 6 * (data.district == "") * data.flag
    return data.assign(
        pm25=data.x.abs() + 4 * (data.y > 0.2) + effects + rng.normal(size=600)
    )


@pytest.fixture(scope="module")
def rows(spark, data):
    return pin(spark.createDataFrame(data))


def train_families(rows, **overrides):
    is_train = F.col("train")
    specs = {
        name: FitSpec(
            is_train,
            replace(booster, **overrides),
            FEATURES,
            indicators=True,
            watch=~is_train,
        )
        for name, booster in FAST_BOOSTERS.items()
    }
    return train_models(rows, specs, Dictionary.fit(rows))


def assert_same_models(actual, expected):
    for name, result in actual.items():
        for tree, expected_tree in zip(
            result.model.trees, expected[name].model.trees, strict=True
        ):
            assert (tree.split_features, tree.thresholds) == (
                expected_tree.split_features,
                expected_tree.thresholds,
            )
            assert tree.leaf_values == pytest.approx(expected_tree.leaf_values)


@pytest.fixture(scope="module")
def families(rows):
    return train_families(rows)


def test_single_tree_matches_known_values(spark):
    df = create_small_dataframe(
        spark, [(0, 0, 0), (0, 1, 2), (1, 0, 10), (1, 1, 12)], "a int, b int, pm25 int"
    )
    leaf_value_by_l2 = {0: 0.25, 1: 1 / 6, 3: 0.1}
    specs = {
        l2: FitSpec(F.lit(True), Booster(1, 0.05, 1, 1, l2), ("b", "a"))
        for l2 in leaf_value_by_l2
    }
    for l2, trained in train_models(df, specs).items():
        (tree,) = trained.model.trees
        assert (trained.model.base, tree.split_features) == (6, ("a",))
        assert tree.leaf_values == pytest.approx(
            (-leaf_value_by_l2[l2], leaf_value_by_l2[l2])
        )
        assert (tree.gains, tree.leaf_rows) == ((100,), (2, 2))


@pytest.mark.parametrize(("depth", "folded_trees"), [(3, 16), (5, 2)])
def test_all_families_match_brute_force_with_explicit_indicators(
    data, rows, depth, folded_trees, monkeypatch
):
    monkeypatch.setattr(boosting, "_FOLDED_TREES", folded_trees)
    left_masks = [
        data[name] <= edge
        for name in FEATURES
        for edge in np.unique(data[name][data.train])
    ]
    left_masks += [data.district != name for name in sorted(set(data.district))]
    label = data.pm25.to_numpy()
    is_train = data.train.to_numpy()
    for name, trained in train_families(rows, max_depth=depth).items():
        booster = replace(FAST_BOOSTERS[name], max_depth=depth)
        expected = brute_force_predictions(
            np.array(left_masks), label, is_train, booster
        )
        scored_pdf = trained.model.transform(rows).orderBy("id").toPandas()
        np.testing.assert_allclose(scored_pdf.prediction, expected[-1])
        validation_rmse = [
            np.sqrt(np.mean((prediction - label)[~is_train] ** 2))
            for prediction in expected
        ]
        np.testing.assert_allclose(trained.watched_rmse, validation_rmse)
        assert "district=it's" in trained.model.split_names


@pytest.mark.parametrize("name", FAST_BOOSTERS)
def test_trees_have_exact_leaf_values_and_reduce_rmse(data, families, name):
    booster = FAST_BOOSTERS[name]
    trained = families[name]
    train_pdf = data[data.train]
    records = [
        row | indicators(trained.model, row["district"])
        for row in train_pdf.to_dict("records")
    ]
    residual = train_pdf.pm25.to_numpy() - train_pdf.pm25.mean()
    for tree, rmse in zip(trained.model.trees, trained.train_rmse[1:], strict=True):
        leaf_ids = np.array([find_leaf(tree, row) for row in records])
        sizes = np.bincount(leaf_ids, minlength=8)
        sums = np.bincount(leaf_ids, residual, 8)
        assert tree.leaf_rows == tuple(sizes)
        assert sizes[sizes > 0].min() >= booster.min_leaf_rows
        np.testing.assert_allclose(
            tree.leaf_values, 0.5 * sums / np.maximum(sizes + booster.l2, 1)
        )
        residual = residual - np.take(tree.leaf_values, leaf_ids)
        assert rmse == pytest.approx(np.sqrt(np.mean(residual**2)))
    assert len(trained.model.trees) == booster.n_trees
    assert np.all(np.diff(trained.train_rmse) < 0)


def test_symmetric_trees_have_one_split_per_level(families):
    for tree in families["symmetric"].model.trees:
        splits = list(zip(tree.split_features, tree.thresholds))
        assert len(set(splits[1:3])) == len(set(splits[3:7])) == 1


def test_models_are_independent_of_partitioning_and_holdout_rows(rows, families):
    corrupted_columns = {
        name: F.when(F.col("train"), F.col(name)).otherwise(3.3)
        for name in ("x", "pm25")
    }
    assert_same_models(
        train_families(rows.repartition(5).withColumns(corrupted_columns)), families
    )


def test_training_recovers_from_cache_eviction(spark, rows, families, monkeypatch):
    original_run = passes.BinnedRows.run

    def run_after_eviction(binned, requests):
        spark.catalog.clearCache()
        binned._blocks.unpersist(blocking=True)
        # Each pass applies only the most recent trees, regardless of ensemble size.
        assert all(len(request.finished) < 2 for request in requests.values())
        return original_run(binned, requests)

    monkeypatch.setattr(boosting, "_FOLDED_TREES", 2)
    monkeypatch.setattr(passes.BinnedRows, "run", run_after_eviction)
    assert_same_models(train_families(rows), families)


def test_sharded_shuffle_merge_of_histograms_gives_same_models(
    spark, rows, families, monkeypatch
):
    monkeypatch.setattr(boosting, "_CODES_PER_SHARD", 2)
    monkeypatch.setattr(passes, "_FAN_IN", 2)
    monkeypatch.setattr(passes, "_BLOCK_ROWS", 30)
    monkeypatch.setattr(passes, "_MOST_TASK_ROWS", 120)
    with configured(spark, {settings.HISTOGRAM_BYTES: 0, settings.BROADCAST_BYTES: 0}):
        assert_same_models(train_families(rows.orderBy("district")), families)


def test_quantile_bins_are_balanced_and_separate_rare_values(spark):
    df = spark.range(51_000).select(
        F.sqrt("id").alias("many"), (F.col("id") == 7).alias("rare")
    )
    (edges,) = quantile_edges(df, ["many", "rare"], [F.lit(True)])
    sizes = np.bincount(edges["many"].searchsorted(np.sqrt(np.arange(51_000))))
    assert len(sizes) == MAX_BINS
    assert 190 <= sizes.min() <= sizes.max() <= 210
    assert edges["rare"].tolist() == [0]


def test_constant_target_gives_no_splits(rows):
    spec = FitSpec(F.lit(True), FAST_BOOSTERS["histogram"], FEATURES)
    assert boost(rows.withColumn("pm25", F.lit(0.1)), spec).model.split_names == []


def test_rejects_null_features(rows):
    df_with_null = rows.withColumn("x", F.when(F.col("id") != 9, F.col("x")))
    with pytest.raises(Exception, match="finite features"):
        boost(df_with_null, FitSpec(F.lit(True), FAST_BOOSTERS["histogram"], FEATURES))


@pytest.mark.parametrize("change", [{"max_depth": 0}, {"learning_rate": 0}, {"l2": -1}])
def test_rejects_invalid_hyperparameters(change):
    with pytest.raises(ValueError):
        Booster(**change)


def test_early_stopping_measures_improvement_over_five_trees():
    early_stopping = EarlyStopping()
    assert not early_stopping.is_reached([10.0] * 5)
    assert early_stopping.is_reached([10, 1, 1, 1, 1, 9.95])
    assert not early_stopping.is_reached([10, 1, 1, 1, 1, 9.85])


def test_exceeding_max_integer_edges_gives_same_trees(rows, monkeypatch):
    expected = train_exact_greedy(rows, FEATURES, F.col("train"), n_trees=2)
    monkeypatch.setattr(binning, "MAX_INTEGER_EDGES", 10)
    trained = train_exact_greedy(rows, FEATURES, F.col("train"), n_trees=2)
    assert_same_models({0: trained}, {0: expected})
    assert (trained.n_train, trained.n_watched) == (
        expected.n_train,
        expected.n_watched,
    )
    assert trained.train_rmse == pytest.approx(expected.train_rmse)
    assert trained.watched_rmse == pytest.approx(expected.watched_rmse)


@pytest.fixture
def collected(monkeypatch):
    """Record the histograms collected for each pass and model."""
    recorded, original_payloads = [], passes._payloads

    def record_payloads(partials):
        by_model = original_payloads(partials)
        recorded.extend(
            [passes.Histogram(*part) for part in parts] for parts in by_model.values()
        )
        return by_model

    monkeypatch.setattr(passes, "_payloads", record_payloads)
    return recorded


def test_task_histograms_are_merged_on_executors(
    rows, families, collected, monkeypatch
):
    monkeypatch.setattr(passes, "_UNMERGED_BYTES", 0)
    monkeypatch.setattr(passes, "_BLOCK_ROWS", 30)
    monkeypatch.setattr(passes, "_MOST_TASK_ROWS", 120)
    assert_same_models(train_families(rows), families)
    assert {len(parts) for parts in collected} == {1}


def test_non_root_levels_aggregate_at_most_half_of_rows(rows, collected):
    boost(rows, FitSpec(F.lit(True), Booster(n_trees=1), FEATURES))
    _, root_count, *level_counts, _ = (
        sum(part.totals[1].sum() for part in parts) for parts in collected
    )
    assert root_count == 600 and len(level_counts) == 2
    assert all(0 < n_rows <= 300 for n_rows in level_counts)


def test_residuals_are_materialized_only_after_several_rewrites(
    rows, families, monkeypatch
):
    materialized_dfs = []

    def record_pin(*args, **kwargs):
        materialized_dfs.append(pin(*args, **kwargs))
        return materialized_dfs[-1]

    monkeypatch.setattr(passes, "pin", record_pin)
    monkeypatch.setattr(passes, "_MOST_REWRITES", 2)
    monkeypatch.setattr(boosting, "_FOLDED_TREES", 1)
    assert_same_models(train_families(rows), families)
    assert len(materialized_dfs) == 2


def test_later_tree_roots_aggregate_at_most_half_of_rows(rows, collected):
    boost(rows, FitSpec(F.lit(True), Booster(n_trees=3, max_depth=2), FEATURES))
    _, root_count, *later_counts, _ = (
        sum(part.totals[1].sum() for part in parts) for parts in collected
    )
    assert root_count == 600 and len(later_counts) == 5
    assert all(0 < n_rows <= 300 for n_rows in later_counts)


def test_trees_after_perfect_fit_do_not_split_on_rounding_errors(rows):
    step_target_df = rows.withColumn("pm25", F.col("flag") * 1e6 / 3)
    trained = boost(step_target_df, FitSpec(F.lit(True), Booster(3, 1.0, 2), FEATURES))
    assert trained.model.split_names == ["flag"]
    assert trained.train_rmse[1:] == pytest.approx([0, 0, 0], abs=1e-7)


def test_blocks_are_evenly_distributed_across_partitions(spark):
    rebalanced_df = passes._rebalance_blocks(spark.range(35, numPartitions=11), 7)
    assert sorted(row.id for row in rebalanced_df.collect()) == list(range(35))
    assert [
        size
        for _, size in rebalanced_df.groupBy(F.spark_partition_id()).count().collect()
    ] == [5] * 7


def test_low_cardinality_features_are_bundled():
    rng = np.random.default_rng(1)
    bin_counts = (255, 14, 2, 14, 7, 4)
    columns = [
        (rng.integers(0, n_bins, 900).astype(np.uint8), n_bins) for n_bins in bin_counts
    ]
    bundles = list(histograms._bundle_features(columns))
    assert [shape for _, shape in bundles] == [[255], [14, 2, 14], [7, 4]]
    decoded = [
        bins
        for joint_bins, shape in bundles
        for bins in np.unravel_index(joint_bins, shape)
    ]
    np.testing.assert_array_equal(decoded, [values for values, _ in columns])
