"""Jobs that train a single booster on the training period."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.models.boosting import Booster, FitSpec, boost, make_booster
from hazecast.models.estimators import BoostedTreesModel, BoostedTreesRegressor
from hazecast.models.exhaustive import train_exact_greedy
from hazecast.models.explain import split_importance
from hazecast.models.forecasting import build_horizon_examples
from hazecast.models.intervals import add_intervals, half_width
from hazecast.models.storage import encode_with_saved_dictionary, load_model
from hazecast.models.trees import Ensemble, score
from hazecast.operators.encoding import Dictionary
from hazecast.operators.features import split_examples, build_training_examples
from hazecast.operators.split import is_fit, is_test, is_train, is_validation
from hazecast.schema import BASE_FEATURES, LABEL_FEATURES, NUMERIC_FEATURES, TARGET
from hazecast.sources.inputs import read_input
from hazecast.sources.results import publishing, store
from hazecast.sources.scratch import resolve_output_folder, pin, temporary_pins
from hazecast.sources.small import create_small_dataframe

_TEST_ROW_COLUMNS = ("reading_id", "district", "obs_ts", TARGET)


def train_model(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    family: str = "histogram",
    n_trees: int = 50,
    learning_rate: float = 0.05,
    max_depth: int = 3,
) -> DataFrame:
    """Train a booster on the base features and one-hot districts, then score train and test rows.

    ``family`` is 'histogram', 'regularized' or 'symmetric'. The trees, feature order, district
    dictionary and hyperparameters are saved under ``model``.
    """
    booster = make_booster(
        family, n_trees=n_trees, learning_rate=learning_rate, max_depth=max_depth
    )
    examples = build_training_examples(read_input(spark, tables, "air_readings"))
    path = f"{resolve_output_folder(spark, output, family)}/model"
    model = _train_and_save(examples.where(is_train()), booster, path)
    return score(examples, model).select("reading_id", "split", TARGET, "prediction")


def train_model_further(
    spark: SparkSession,
    tables: str,
    model: str,
    output: str | None = None,
    n_trees: int | None = None,
    learning_rate: float | None = None,
    max_depth: int | None = None,
) -> DataFrame:
    """Add trees to the saved ``model`` on the current training data, then score train and test rows.

    Omitted hyperparameters keep their saved values. The new model is saved to ``<output>/model``.
    """
    params = {
        "n_trees": n_trees,
        "learning_rate": learning_rate,
        "max_depth": max_depth,
    }
    overrides = {name: value for name, value in params.items() if value is not None}
    examples = build_training_examples(read_input(spark, tables, "air_readings"))
    path = f"{resolve_output_folder(spark, output, 'continued')}/model"
    continued_model = _continue_and_save(
        examples.where(is_train()), model, path, **overrides
    )
    return continued_model.transform(examples).select(
        "reading_id", "split", TARGET, "prediction"
    )


def continue_training_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save a model fitted on the early training rows, then reload and warm-start it on all of them.

    Writes ``model`` and ``continued_model``. Use ``train_model`` and ``train_model_further`` to
    run the two steps as separate jobs.
    """
    output = resolve_output_folder(spark, output, "continue_training")
    examples = build_training_examples(read_input(spark, tables, "air_readings"))
    saved_model = continued_model = _train_and_save(
        examples.where(is_fit()), Booster(), f"{output}/model"
    )
    if saved_model:
        paths = f"{output}/model", f"{output}/continued_model"
        continued_model = _continue_and_save(examples.where(is_train()), *paths)
    split = (
        F.when(is_fit(), "early")
        .when(is_train(), "later")
        .otherwise("test")
        .alias("split")
    )
    scored = score(examples, saved_model).withColumnRenamed(
        "prediction", "saved_prediction"
    )
    scored = score(scored, continued_model).withColumnRenamed(
        "prediction", "continued_prediction"
    )
    return scored.select(
        "reading_id", split, TARGET, "saved_prediction", "continued_prediction"
    )


def prediction_intervals(
    spark: SparkSession, tables: str, output: str | None = None, percent: int = 90
) -> DataFrame:
    """Compute prediction intervals calibrated to cover ``percent`` of the validation residuals.

    Returns the validation and test rows. Writes ``model``, and ``coverage`` with the interval
    half-width and the empirical coverage of each split.
    """
    output = resolve_output_folder(spark, output, "prediction_intervals")
    examples = build_training_examples(read_input(spark, tables, "air_readings"))
    model = _train_and_save(examples.where(is_fit()), Booster(), f"{output}/model")
    split = F.when(is_validation(), "validation").otherwise("test").alias("split")
    scored = score(examples.where(~is_fit()), model)
    scored = pin(
        scored.select("reading_id", "district", "obs_ts", split, TARGET, "prediction")
    )
    margin = half_width(scored.where(~is_test()), percent)
    intervals = add_intervals(scored, margin)
    coverage = F.avg(F.col("covered").cast("double")).alias("coverage")
    report = intervals.groupBy("split").agg(
        F.lit(margin).cast("double").alias("half_width"), coverage
    )
    coverage_by_split = F.broadcast(
        store(report, f"{output}/coverage").select("split", "coverage")
    )
    return intervals.join(coverage_by_split, "split").select(
        *intervals.columns, "coverage"
    )


@temporary_pins()
def score_test_period(
    spark: SparkSession, tables: str, model: str, output: str | None = None
) -> DataFrame:
    """Score the test period with the model saved at path ``model`` and write ``predictions``."""
    examples = split_examples(read_input(spark, tables, "air_readings"), finite=True)
    scored = _score_with_saved_model(examples.where(is_test()), model, "prediction")
    output = resolve_output_folder(spark, output, "score_test_period")
    return store(
        scored.select(*_TEST_ROW_COLUMNS, "prediction"), f"{output}/predictions"
    )


@temporary_pins()
def train_save_reload_score(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train and save a model, then score the test period with the in-memory and reloaded copies.

    Writes ``model`` and ``predictions``. Use ``train_model`` and ``score_test_period`` to run the
    two steps as separate jobs.
    """
    output = resolve_output_folder(spark, output, "train_save_reload_score")
    examples = build_training_examples(read_input(spark, tables, "air_readings"))
    dictionary = Dictionary.fit(examples)
    model = _train_and_save(
        examples.where(is_train()), Booster(), f"{output}/model", dictionary
    )
    scored = score(examples.where(is_test()), model)
    if model is None:
        scored = scored.withColumn("reloaded_prediction", scored.prediction)
    else:
        scored = _score_with_saved_model(
            scored, f"{output}/model", "reloaded_prediction"
        )
    return store(
        scored.select(*_TEST_ROW_COLUMNS, "prediction", "reloaded_prediction"),
        f"{output}/predictions",
    )


def boost_histogram(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run ``train_model`` with no L2 penalty and at least 20 rows per leaf."""
    return train_model(spark, tables, output, "histogram")


def boost_regularized(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run ``train_model`` with an L2 penalty of 1 on splits and leaves."""
    return train_model(spark, tables, output, "regularized")


def boost_symmetric(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run ``train_model`` with symmetric trees (one split per level) and an L2 penalty of 3."""
    return train_model(spark, tables, output, "symmetric")


@temporary_pins()
def boost_loss_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Return the training and test RMSE after each tree to diagnose under- or overfitting.

    The split search evaluates every integer threshold of the numeric features, so any exact
    implementation produces the same curve.
    """
    examples = build_training_examples(read_input(spark, tables, "air_readings"))
    result = train_exact_greedy(examples, NUMERIC_FEATURES, is_train())
    curve = zip(count(), result.train_rmse, result.watched_rmse) if result else []
    return create_small_dataframe(
        spark, curve, "n_trees int, train_rmse double, test_rmse double"
    )


@temporary_pins()
def boost_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Train a booster and return each feature's split count and share of the total gain.

    Districts are label-encoded in frequency order.
    """
    examples = build_training_examples(read_input(spark, tables, "air_readings"))
    dictionary = Dictionary.fit(examples, order="frequency")
    result = boost(examples, FitSpec(is_train(), features=LABEL_FEATURES), dictionary)
    return split_importance(
        spark, result.model if result else Ensemble((), features=LABEL_FEATURES)
    )


def day_ahead_model(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast test-period pm25 24 hours ahead, using only data available at forecast time."""
    examples = build_horizon_examples(read_input(spark, tables, "air_readings"))
    result = boost(
        examples, FitSpec(is_train(), features=(*BASE_FEATURES, TARGET)), label="actual"
    )
    scored = score(examples.where(is_test()), result.model if result else None)
    return scored.select(
        "district", "hour_start", TARGET, "actual", scored.prediction.alias("forecast")
    )


def _train_and_save(
    train_df: DataFrame,
    booster: Booster,
    path: str,
    dictionary: Dictionary | None = None,
) -> Ensemble | None:
    if train_df.isEmpty():
        return None
    regressor = BoostedTreesRegressor(booster, category="district")
    model = (
        regressor.fit_with(train_df, dictionary)
        if dictionary
        else regressor.fit(train_df)
    )
    return _save_model(train_df.sparkSession, model, path)


def _continue_and_save(
    train_df: DataFrame, model_path: str, output_path: str, **overrides
) -> Ensemble:
    model = BoostedTreesModel.load(model_path).train_further(train_df, **overrides)
    return _save_model(train_df.sparkSession, model, output_path)


def _save_model(spark: SparkSession, model: BoostedTreesModel, path: str) -> Ensemble:
    with publishing(spark, path) as staging_path:
        model.save(staging_path)
    return model.ensemble


def _score_with_saved_model(
    df: DataFrame, path: str, prediction_column: str
) -> DataFrame:
    model = load_model(df.sparkSession, path)
    return model.transform(
        encode_with_saved_dictionary(df, model, path), prediction_column
    )
