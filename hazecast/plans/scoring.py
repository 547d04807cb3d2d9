"""Batch scoring jobs that apply the saved models in ``model_trees`` to the readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.statistics import error_metrics
from hazecast.models.dependence import decile_dependence
from hazecast.models.explain import mean_contributions
from hazecast.models.forecasting import forecast_recursively
from hazecast.models.storage import load_model_from_table, load_models_from_table
from hazecast.models.trees import Ensemble, score, score_with_models
from hazecast.operators.cleaning import (
    drop_incomplete,
    is_complete,
    has_district_and_time,
)
from hazecast.operators.features import (
    add_row_lags,
    split_examples,
    build_training_examples,
)
from hazecast.operators.metrics import first_rows, measure_errors, rank_models
from hazecast.operators.split import is_test, is_train
from hazecast.operators.timestamps import add_calendar_features
from hazecast.schema import NUMERIC_FEATURES, TARGET
from hazecast.sources.inputs import read_input
from hazecast.sources.results import store
from hazecast.sources.scratch import resolve_output_folder, temporary_pins


def score_saved_models(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score every complete reading with each saved model and write ``predictions``."""
    output = resolve_output_folder(spark, output, "score_saved_models")
    scored = score_with_models(
        split_examples(read_input(spark, tables, "air_readings")),
        load_models_from_table(read_input(spark, tables, "model_trees")),
    )
    return store(
        scored.select(
            "reading_id", "model_name", "district", "obs_ts", TARGET, "prediction"
        ),
        f"{output}/predictions",
    )


def train_test_r2(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each saved model's R-squared on the training and test periods."""
    scored = score_with_models(
        split_examples(read_input(spark, tables, "air_readings"), finite=True),
        load_models_from_table(read_input(spark, tables, "model_trees")),
    )
    train_metrics, test_metrics = (
        error_metrics(F.col(TARGET), F.when(split_filter, F.col("prediction")))
        for split_filter in (is_train(), is_test())
    )
    return scored.groupBy("model_name").agg(
        train_metrics["n_scored"].alias("n_train"),
        test_metrics["n_scored"].alias("n_test"),
        train_metrics["r2"].alias("train_r2"),
        test_metrics["r2"].alias("test_r2"),
    )


def saved_model_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the saved models by test error for model selection."""
    examples = split_examples(read_input(spark, tables, "air_readings"), finite=True)
    models = load_models_from_table(read_input(spark, tables, "model_trees"))
    scored = score_with_models(examples.where(is_test()), models)
    report = measure_errors(scored, TARGET, "prediction", ["model_name"]).drop("mse")
    return rank_models(
        report.withColumnRenamed("n_scored", "n_test"), "model_name", digits=6
    )


def estimate_missing_pm25(
    spark: SparkSession, tables: str, model_name: str = "onehot"
) -> DataFrame:
    """Impute missing or non-finite pm25 with a saved model, for readings that have all features."""
    model = load_model_from_table(read_input(spark, tables, "model_trees"), model_name)
    readings = add_row_lags(read_input(spark, tables, "air_readings"))
    missing_target = readings.where(
        has_district_and_time() & ~is_complete(readings, [TARGET], finite=True)
    )
    scored = score(
        add_calendar_features(
            drop_incomplete(missing_target, NUMERIC_FEATURES, finite=True)
        ),
        model,
    )
    return scored.select(
        "reading_id", "district", "obs_ts", F.col("prediction").alias("estimate")
    )


def prediction_trace(
    spark: SparkSession, tables: str, model_name: str = "onehot"
) -> DataFrame:
    """Return actual and predicted pm25 for the first 100 test rows, for use in a line chart."""
    model = load_model_from_table(read_input(spark, tables, "model_trees"), model_name)
    return build_prediction_trace(
        split_examples(read_input(spark, tables, "air_readings")), model
    )


def feature_contributions(
    spark: SparkSession, tables: str, model_name: str = "onehot"
) -> DataFrame:
    """Compute feature contributions to a saved model's predictions as mean Shapley values."""
    model = load_model_from_table(read_input(spark, tables, "model_trees"), model_name)
    examples = build_training_examples(read_input(spark, tables, "air_readings"))
    return mean_contributions(examples, model or Ensemble(()))


@temporary_pins()
def partial_dependence(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each saved model's partial dependence at the deciles of each numeric feature."""
    examples = build_training_examples(read_input(spark, tables, "air_readings"))
    models = load_models_from_table(read_input(spark, tables, "model_trees"))
    return decile_dependence(examples, models, NUMERIC_FEATURES)


def recursive_forecast(
    spark: SparkSession, tables: str, model_name: str = "lags_only"
) -> DataFrame:
    """Forecast each district's next 24 hours, feeding a saved model's predictions back as lags."""
    model = load_model_from_table(read_input(spark, tables, "model_trees"), model_name)
    forecasts = forecast_recursively(
        read_input(spark, tables, "air_readings"), model or Ensemble(())
    )
    return forecasts if model else forecasts.limit(0)


def build_prediction_trace(
    examples: DataFrame, model: Ensemble | None, id_column: str = "reading_id"
) -> DataFrame:
    """Return ``actual`` and ``prediction`` for the first 100 test rows by district and time."""
    trace_rows = first_rows(
        examples.where(is_test()), ["district", "obs_ts", id_column]
    )
    return score(trace_rows, model).select(
        "trace_position",
        id_column,
        "district",
        "obs_ts",
        F.col(TARGET).alias("actual"),
        "prediction",
    )
