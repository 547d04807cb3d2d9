"""Jobs that evaluate logged model estimates against actual readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.operators import estimates
from hazecast.operators.metrics import measure_errors, rank_models, rounded
from hazecast.sources.inputs import read_input


def regression_metrics(
    spark: SparkSession, tables: str, digits: int | None = None
) -> DataFrame:
    """Compute MAE, MSE, RMSE and R-squared per model, optionally rounded to ``digits``."""
    metrics = measure_errors(
        _read_matched_estimates(spark, tables), "actual", "estimate", ["model_name"]
    )
    return metrics if digits is None else rounded(metrics, digits)


def district_model_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the models within each district to support model selection."""
    metrics = measure_errors(
        _read_matched_estimates(spark, tables),
        "actual",
        "estimate",
        ["district", "model_name"],
    )
    return rank_models(metrics.drop("mse"), "model_name", ["district"], digits=6)


def paired_model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each pair of models on shared timestamps only, so coverage cannot bias the result."""
    return estimates.compare_on_shared_times(_read_matched_estimates(spark, tables))


def error_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model's errors by hour of day, weekday and pollution level."""
    return estimates.errors_by_bucket(_read_matched_estimates(spark, tables))


def exceedance_skill(spark: SparkSession, tables: str) -> DataFrame:
    """Report each model's hits, misses and false alarms for hourly pollution exceedances."""
    return estimates.exceedance_counts(_read_matched_estimates(spark, tables))


def worst_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten largest errors per model and district."""
    return estimates.largest_errors(_read_matched_estimates(spark, tables)).select(
        "model_name",
        "district",
        "error_rank",
        "estimate_id",
        "obs_ts",
        "actual",
        "estimate",
        F.col("error").alias("signed_error"),
    )


def approx_error_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each model's median and tail errors, which the mean error does not capture."""
    return estimates.error_percentiles(_read_matched_estimates(spark, tables))


def _read_matched_estimates(spark: SparkSession, tables: str) -> DataFrame:
    return estimates.join_estimates_to_actuals(
        read_input(spark, tables, "estimate_log"),
        read_input(spark, tables, "air_readings"),
    )
