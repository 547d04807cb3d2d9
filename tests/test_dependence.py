"""Tests for partial dependence: parity with row-by-row scoring and Spark job count."""

import uuid

import numpy as np
import pytest

from hazecast.models.dependence import decile_dependence
from hazecast.models.trees import Ensemble, Tree
from hazecast.sources.scratch import pin
from hazecast.sources.small import create_small_dataframe
from tests.helpers import indicators, predict


def test_models_of_any_depth_share_one_scan(spark):
    rng = np.random.default_rng(3)
    feature_names = ["x", "y", "x", "district=a", "unknown", None]

    def make_tree(depth):
        n_leaves = 2**depth
        features = tuple(
            feature_names[i]
            for i in rng.integers(len(feature_names), size=n_leaves - 1)
        )
        return Tree(
            features, rng.random(n_leaves - 1).tolist(), rng.random(n_leaves).tolist()
        )

    def run_and_count_jobs(models):
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        dependence_df = decile_dependence(df, models, ["x", "y"])
        sc.setLocalProperty("spark.jobGroup.id", None)
        return dependence_df.collect(), len(
            sc.statusTracker().getJobIdsForGroup(job_group)
        )

    data = [(["a", "b", None][i % 3], *rng.random(2).tolist()) for i in range(40)]
    df = pin(create_small_dataframe(spark, data, "district string, x double, y double"))
    models = {
        str(depth): Ensemble((make_tree(depth), make_tree(3)), 2.0, ("x", "y"))
        for depth in (1, 3, 5)
    }
    models = {"empty": Ensemble((), 1.0), **models}
    actual, n_jobs = run_and_count_jobs(models)
    assert n_jobs == run_and_count_jobs({"3": models["3"]})[1]
    assert len(actual) == 4 * 2 * 9
    for row in actual:
        model, override = models[row.model_name], {row.feature: row.feature_value}
        predictions = [
            predict(model, {"x": x, "y": y} | indicators(model, d) | override)
            for d, x, y in data
        ]
        assert row.mean_prediction == pytest.approx(np.mean(predictions))
