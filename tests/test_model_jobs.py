"""Tests for training jobs: data splits, held-out accuracy and saved outputs."""

import inspect

import numpy as np
import pytest

from hazecast.models.storage import load_model
from hazecast.plans import baselines, experiments, features, training
from hazecast.schema import BASE_FEATURES, LABEL_FEATURES
from hazecast.sql import get_job_sql
from tests.compare import run_sql
from tests.helpers import expected_examples, predict, make_ramp_readings, write_tables


@pytest.fixture(scope="module")
def examples(sample_tables):
    return expected_examples(sample_tables)


@pytest.fixture(scope="module")
def train(examples):
    return examples[examples.split == "train"]


@pytest.fixture(scope="module")
def test(examples):
    return examples[examples.split == "test"]


def parametrize_jobs(*jobs):
    """Parametrize a test so that ``result`` holds each job's result on the sample tables."""
    return pytest.mark.parametrize("job", jobs)


@pytest.fixture
def output(tmp_path_factory, job):
    return tmp_path_factory.getbasetemp() / job.__name__


@pytest.fixture
def result(request, spark, sample_tables, started_cases, job, output):
    """Return the job's result. Jobs mostly wait, so the first test starts them all concurrently."""
    pool, futures = started_cases
    for item in request.session.items:
        if (
            item.module is request.module
            and "job" in item.fixturenames
            and item not in futures
        ):
            item_job = item.callspec.params["job"]
            has_output = "output" in inspect.signature(item_job).parameters
            kwargs = (
                {"output": str(output.with_name(item_job.__name__))}
                if has_output
                else {}
            )
            futures[item] = pool.submit(item_job, spark, sample_tables, **kwargs)
    return futures[request.node].result()


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def assert_beats_mean_baseline(row, train, test, max_ratio=0.6):
    assert (row.n_train, row.n_test) == (len(train), len(test))
    assert row.baseline_rmse == pytest.approx(rmse(test.pm25 - train.pm25.mean()))
    assert row.mae <= row.rmse <= max_ratio * row.baseline_rmse


@parametrize_jobs(
    training.boost_histogram, training.boost_regularized, training.boost_symmetric
)
def test_boosters_score_every_example(spark, result, output, examples, train, test):
    scored = result.toPandas().set_index("reading_id")
    assert scored.split.to_dict() == examples.set_index("reading_id").split.to_dict()
    held_out = scored[scored.split == "test"]
    assert rmse(held_out.prediction - held_out.pm25) <= 0.6 * rmse(
        test.pm25 - train.pm25.mean()
    )
    model = load_model(spark, f"{output}/model")
    assert model.base == pytest.approx(train.pm25.mean())
    assert [sum(tree.leaf_rows) for tree in model.trees] == [len(train)] * 50


@parametrize_jobs(baselines.forest_model)
def test_forest_predictions_stay_within_training_range(result, train, test):
    scored = result.toPandas()
    assert sorted(scored.reading_id) == sorted(test.reading_id)
    assert scored.prediction.between(train.pm25.min(), train.pm25.max()).all()
    assert rmse(scored.prediction - scored.pm25) <= 0.6 * rmse(
        test.pm25 - train.pm25.mean()
    )


@parametrize_jobs(training.boost_feature_importance)
def test_lag_1_and_pm10_dominate_feature_importance(result):
    report = result.toPandas().set_index("feature")
    assert list(report.index) == list(LABEL_FEATURES)
    assert 50 <= report.n_splits.sum() <= 350
    assert report.gain_share.sum() == pytest.approx(1)
    assert report.gain_share[["pm25_lag_1", "pm10"]].sum() > 0.7


@parametrize_jobs(experiments.encoding_comparison_job)
def test_both_encodings_use_same_split(spark, result, output, examples, train, test):
    rows = result.collect()
    feature_counts = {"onehot": 17 + examples.district.nunique(), "label": 18}
    assert {row.encoding: row.n_features for row in rows} == feature_counts
    for row in rows:
        assert_beats_mean_baseline(row, train, test)
        assert row.r2 == pytest.approx(1 - row.rmse**2 / test.pm25.var(ddof=0))
    stored = spark.read.parquet(f"{output}/comparison").collect()
    assert {row.rmse for row in stored} == {round(row.rmse, 2) for row in rows}


@parametrize_jobs(experiments.correlation_feature_selection)
def test_features_are_selected_on_training_rows(result, train, test):
    abs_corr = train[list(BASE_FEATURES)].corrwith(train.pm25).abs()
    ranked = list(abs_corr.sort_values(ascending=False).index)
    rows = result.collect()
    assert {row.n_features: row.features.split(",") for row in rows} == {
        8: ranked[:8],
        17: ranked,
    }
    for row in rows:
        assert_beats_mean_baseline(row, train, test)


@parametrize_jobs(experiments.feature_group_ablation)
def test_ablating_lags_or_pollutants_increases_rmse_most(result, train, test):
    rows = result.orderBy("rmse").collect()
    assert {row.left_out for row in rows[:3]} == {"nothing", "weather", "calendar"}
    assert {row.left_out for row in rows[3:]} == {"lags", "pollutants"}
    for row in rows:
        assert_beats_mean_baseline(row, train, test)


@parametrize_jobs(experiments.rolling_origin_backtest)
def test_backtest_periods_are_consecutive(result, examples):
    rows = result.collect()
    assert [row.train_percent for row in rows] == [70, 80, 90]
    for row in rows:
        is_train = examples.row_num <= examples.n_rows * row.train_percent // 100
        in_fold = examples.row_num <= examples.n_rows * (row.train_percent + 10) // 100
        assert_beats_mean_baseline(
            row, examples[is_train], examples[in_fold & ~is_train], 0.7
        )


@parametrize_jobs(experiments.held_out_district_validation)
def test_held_out_districts_are_excluded_from_training(result, examples):
    rows = result.collect()
    assert [row.fold for row in rows] == [0, 1, 2]
    for row in rows:
        districts = sorted(set(examples.district))[row.fold :: 3]
        is_held_out = examples.district.isin(districts)
        assert row.n_test_districts == len(districts)
        assert_beats_mean_baseline(
            row, examples[~is_held_out], examples[is_held_out], 0.7
        )


@parametrize_jobs(experiments.boost_early_stopping)
def test_training_stops_at_first_validation_plateau(spark, result, output, train, test):
    (row,) = result.collect()
    curve_df = spark.read.parquet(f"{output}/validation_curve")
    curve = [value for _, value in sorted(curve_df.collect())]
    plateau_rounds = [n for n in range(5, len(curve)) if curve[n] > 0.99 * curve[n - 5]]
    assert plateau_rounds == [row.n_trees] == [len(curve) - 1]
    assert (row.validation_rmse, row.earlier_validation_rmse) == (curve[-1], curve[-6])
    n_fit = (train.row_num <= train.split_point * 4 // 5).sum()
    assert (row.n_fit, row.n_validation, row.n_test) == (
        n_fit,
        len(train) - n_fit,
        len(test),
    )
    assert row.baseline_rmse == pytest.approx(rmse(test.pm25 - train.pm25.mean()))
    assert row.rmse <= 0.6 * row.baseline_rmse


@parametrize_jobs(experiments.hyperparameter_search)
def test_only_best_hyperparameters_are_evaluated_on_test_set(
    spark, result, output, train, test
):
    rows = result.collect()
    best, *others = sorted(rows, key=lambda row: row.validation_rmse)
    assert {row[:2] for row in rows} == {(3, 0.05), (3, 0.1), (5, 0.05), (5, 0.1)}
    assert [(row.choice_rank, row.rmse) for row in others] == [
        (2, None),
        (3, None),
        (4, None),
    ]
    model = load_model(spark, f"{output}/model")
    validation = train[train.row_num > train.split_point * 4 // 5]
    for split_df, reported_rmse in (
        (validation, best.validation_rmse),
        (test, best.rmse),
    ):
        errors = [
            predict(model, row) - row["pm25"] for row in split_df.to_dict("records")
        ]
        assert reported_rmse == pytest.approx(rmse(errors))
    assert best.rmse <= 0.6 * best.baseline_rmse


def test_day_ahead_model_beats_mean_baseline_on_daily_cycle(spark, tmp_path):
    levels = np.random.default_rng(1).normal(
        30 + 20 * np.sin(np.arange(900) * np.pi / 12)
    )
    readings = [
        row | {"pm25": level} for row, level in zip(make_ramp_readings(900), levels)
    ]
    df = training.day_ahead_model(
        spark, write_tables(tmp_path, air_readings=readings)
    ).toPandas()
    assert rmse(df.forecast - df.actual) < 0.2 * rmse(df.actual - levels.mean())


@parametrize_jobs(training.continue_training_job)
def test_continued_training_preserves_saved_trees(spark, result, output, train, test):
    df = result.toPandas()
    old_errors, new_errors = (
        df.pm25 - df[f"{name}_prediction"] for name in ("saved", "continued")
    )
    is_train = df.split != "test"
    is_early = train.row_num <= train.split_point * 4 // 5
    assert set(df.reading_id[df.split == "early"]) == set(train.reading_id[is_early])
    assert old_errors[df.split == "early"].mean() == pytest.approx(0, abs=1e-6)
    assert new_errors[is_train].mean() == pytest.approx(
        0.95**50 * old_errors[is_train].mean(), abs=1e-6
    )
    assert rmse(new_errors[is_train]) < rmse(old_errors[is_train])
    assert rmse(new_errors[~is_train]) < 0.6 * rmse(test.pm25 - train.pm25.mean())
    saved, continued = (
        load_model(spark, output / name) for name in ("model", "continued_model")
    )
    assert (continued.trees[:50], continued.base, len(continued.trees)) == (
        saved.trees,
        saved.base,
        100,
    )


@parametrize_jobs(training.prediction_intervals)
def test_prediction_intervals_are_calibrated_on_validation_errors(
    spark, result, output, test
):
    df = result.toPandas()
    errors = (df.pm25 - df.prediction).abs()
    validation_errors = sorted(errors[df.split == "validation"])
    margin = validation_errors[-(-9 * (len(validation_errors) + 1) // 10) - 1]
    assert set(df.reading_id[df.split == "test"]) == set(test.reading_id)
    assert (df.upper_bound == df.prediction + margin).all()
    assert (df.covered == (errors <= margin)).all()
    coverage = df.groupby("split").covered.mean()
    np.testing.assert_allclose(df.coverage, coverage[df.split])
    report = spark.read.parquet(f"{output}/coverage").where("split = 'test'").first()
    assert (
        report[1:] == pytest.approx((margin, coverage["test"]))
        and 0.7 < report.coverage < 0.99
    )


@parametrize_jobs(experiments.lag_kind_comparison)
def test_row_and_clock_lags_are_compared_on_same_rows(sample_tables, result, examples):
    clock_lags = (
        run_sql(get_job_sql(features.clock_lag_features), sample_tables)
        .to_pandas()
        .dropna()
    )
    df = examples.merge(clock_lags).sort_values(["obs_ts", "reading_id"])
    series = df.groupby("district").pm25
    is_train = series.cumcount() < (series.transform("size") * 0.7).astype(int)
    lags_differ = np.any(
        [df[f"pm25_lag_{k}"] != df[f"pm25_lag_{k}h"] for k in (1, 6, 24)], axis=0
    )
    metrics = {row[:2]: row for row in result.collect()}
    for kind in ("row", "clock"):
        assert_beats_mean_baseline(metrics[kind, "all"], df[is_train], df[~is_train])
        assert_beats_mean_baseline(
            metrics[kind, "differing"], df[is_train], df[~is_train & lags_differ]
        )
    assert metrics["row", "all"].rmse != metrics["clock", "all"].rmse
