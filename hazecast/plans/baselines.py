"""Baseline models, evaluated on the same split to measure the improvement from boosting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.numbers import snap_to_zero
from hazecast.models.forest import random_forest
from hazecast.models.linear import fit_ridge, fit_ridge_per_group, group_prediction
from hazecast.models.trees import score
from hazecast.operators.features import split_examples, build_training_examples
from hazecast.operators.joins import join_dimension
from hazecast.operators.metrics import measure_errors
from hazecast.operators.split import is_test, is_train
from hazecast.schema import BASE_FEATURES, LAG_COLUMNS, LAGS, TARGET
from hazecast.sources.inputs import read_input
from hazecast.sources.results import store
from hazecast.sources.scratch import resolve_output_folder, pin


def persistence_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-district test errors of using lagged pm25 as a naive benchmark forecast."""
    examples = split_examples(read_input(spark, tables, "air_readings"), finite=True)
    lag_predictions = [
        F.struct(F.lit(lag).alias("lag_rows"), F.col(name).alias("guess"))
        for lag, name in zip(LAGS, LAG_COLUMNS)
    ]
    scored_df = examples.where(is_test()).select(
        "district", TARGET, F.inline(F.array(*lag_predictions))
    )
    metrics = measure_errors(scored_df, TARGET, "guess", ["district", "lag_rows"])
    return metrics.withColumnRenamed("n_scored", "n_test").drop("mse")


def ridge_baseline(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit a ridge regression, write its ``coefficients`` and return training and test errors."""
    output = resolve_output_folder(spark, output, "ridge_baseline")
    examples = build_training_examples(read_input(spark, tables, "air_readings"))
    model = fit_ridge(examples.where(is_train()), BASE_FEATURES, TARGET)
    if model is None:
        scored_df = score(examples, None)
    else:
        store(model.coefficients(spark), f"{output}/coefficients")
        scored_df = examples.withColumn("prediction", model.prediction())
    metrics = measure_errors(scored_df, TARGET, "prediction", ["split"])
    return metrics.withColumnRenamed("n_scored", "n_rows").drop("mse")


def forest_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a random forest (50 trees, depth 6) and return its predictions for the test period."""
    examples = build_training_examples(read_input(spark, tables, "air_readings"))
    train_df = examples.where(is_train())
    test_df = examples.where(is_test())
    scored_df = (
        score(test_df, None)
        if train_df.isEmpty()
        else random_forest().fit(train_df).transform(test_df)
    )
    return scored_df.select("reading_id", "district", "obs_ts", TARGET, "prediction")


def district_lag_regressions(
    spark: SparkSession, tables: str, min_train_rows: int = 10
) -> DataFrame:
    """Fit a ridge regression per district on the three lags; return coefficients and test RMSE."""
    examples = split_examples(read_input(spark, tables, "air_readings"), finite=True)
    eligible_df = pin(
        examples.where(F.col("split_point") >= min_train_rows).select(
            "district", "split", TARGET, *LAG_COLUMNS
        )
    )
    models = pin(
        fit_ridge_per_group(
            eligible_df.where(is_train()), ["district"], LAG_COLUMNS, TARGET
        )
    )
    scored_df = join_dimension(
        eligible_df.where(is_test()), models, ["district"]
    ).withColumn("prediction", group_prediction(LAG_COLUMNS))
    metrics = measure_errors(scored_df, TARGET, "prediction", ["district"])
    return models.join(metrics, "district").select(
        "district",
        F.col("n_rows").alias("n_train"),
        F.col("n_scored").alias("n_test"),
        snap_to_zero(F.col("intercept")).alias("intercept"),
        *(
            snap_to_zero(F.col("weights")[index]).alias(f"weight_{lag}")
            for index, lag in enumerate(LAGS)
        ),
        snap_to_zero(F.col("rmse")).alias("rmse"),
    )
