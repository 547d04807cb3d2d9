"""Test scoring, persistence, explanations, forecasts and linear models against plain Python."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from hazecast.models.boosting import Booster
from hazecast.models.estimators import BoostedTreesRegressor
from hazecast.models.storage import (
    encode_with_saved_dictionary,
    load_model,
    load_models_from_table,
    save_model,
)
from hazecast.models.trees import Ensemble, Tree
from hazecast.operators.encoding import Dictionary
from hazecast.operators.features import build_training_examples
from hazecast.plans.baselines import district_lag_regressions, ridge_baseline
from hazecast.plans.scoring import (
    feature_contributions,
    partial_dependence,
    recursive_forecast,
)
from hazecast.schema import BASE_FEATURES
from hazecast.sources.inputs import read_input
from hazecast.sources.small import create_small_dataframe
from tests.helpers import indicators, find_leaf, predict


def test_missing_values_take_right_branch(spark):
    model = Ensemble((Tree(("x",), (math.inf,), (1.0, 2.0)),), 10.0, ("x",))
    df = create_small_dataframe(spark, zip([0.0, math.inf, math.nan, None]), "x double")
    assert [row.prediction for row in model.transform(df).collect()] == [11, 11, 12, 12]


def test_scoring_codegen_stays_below_jit_method_size_limit(
    spark, sample_tables, capsys
):
    model = load_models_from_table(read_input(spark, sample_tables, "model_trees"))[
        "symmetric"
    ]
    columns = {
        name: F.when(F.col("id") > 0, F.rand(i)) for i, name in enumerate(BASE_FEATURES)
    }
    model.transform(spark.range(10).withColumns(columns)).explain("codegen")
    method_sizes = [
        int(part.split(";")[0])
        for part in capsys.readouterr().out.split("maxMethodCodeSize:")[1:]
    ]
    assert 0 < max(method_sizes) < 8000


def test_saved_model_includes_encoding_dictionary(spark, tmp_path):
    train_df = create_small_dataframe(spark, zip("bab"), "district string")
    tree = Tree(
        ("district_code", None, "district=a"), (0.0, None, 0.5), (0.0, 0.1, 1 / 3, 7.0)
    )
    model = Ensemble((tree,), math.pi, ("district_code",))
    save_model(spark, Ensemble(()), str(tmp_path))
    save_model(spark, model, str(tmp_path), Dictionary.fit(train_df, order="frequency"))
    loaded = load_model(spark, str(tmp_path))
    assert loaded == model
    encoded_df = encode_with_saved_dictionary(
        create_small_dataframe(spark, zip("abc"), "district string"),
        loaded,
        str(tmp_path),
    )
    scores = {
        row.district: row.prediction - math.pi
        for row in loaded.transform(encoded_df).collect()
    }
    assert scores == pytest.approx({"a": 7, "b": 0.1, "c": 1 / 3})


def brute_force_shapley(tree, row, means):
    features = sorted(set(tree.split_features) & set(row))
    subset_values = {
        frozenset(subset): tree.leaf_values[
            find_leaf(tree, means | {name: row[name] for name in subset})
        ]
        for size in range(len(features) + 1)
        for subset in combinations(features, size)
    }
    return {
        name: sum(
            (subset_values[subset | {name}] - value)
            / len(features)
            / math.comb(len(features) - 1, len(subset))
            for subset, value in subset_values.items()
            if name not in subset
        )
        for name in features
    }


def fit_reference_ridge(features, label, penalty):
    """Return the ridge intercept and weights, augmenting the design matrix with penalty rows."""
    n_features = features.shape[1]
    design = np.block(
        [
            [np.ones((len(label), 1)), features],
            [np.zeros((n_features, 1)), penalty**0.5 * np.eye(n_features)],
        ]
    )
    solution = np.linalg.lstsq(design, np.append(label, np.zeros(n_features)))[0]
    return solution[0], solution[1:]


def test_booster_pipeline_can_be_saved_and_tuned(spark, sample_tables, tmp_path):
    examples = build_training_examples(read_input(spark, sample_tables, "air_readings"))
    booster = BoostedTreesRegressor(Booster(n_trees=2, l2=1.5), category="district")
    Pipeline(stages=[booster]).save(f"{tmp_path}/pipeline")
    pipeline = Pipeline.load(f"{tmp_path}/pipeline")
    fitted = pipeline.fit(examples, {pipeline.getStages()[0].max_depth: 1})
    fitted.save(f"{tmp_path}/model")
    (model,) = PipelineModel.load(f"{tmp_path}/model").stages
    assert (
        model.ensemble == fitted.stages[0].ensemble and model.getOrDefault("l2") == 1.5
    )
    deeper_model = model.train_further(examples, n_trees=1, max_depth=2)
    assert [len(tree.leaf_values) for tree in deeper_model.ensemble.trees] == [2, 2, 4]
    assert (
        model.getOrDefault("max_depth"),
        deeper_model.getOrDefault("max_depth"),
    ) == (1, 2)
