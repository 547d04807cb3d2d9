"""Exploratory reports on pm25 correlations and train/test distribution shift."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.models.binning import approx_quantile_edges
from hazecast.operators import correlation, summaries
from hazecast.operators.cleaning import drop_incomplete
from hazecast.operators.encoding import Dictionary
from hazecast.operators.features import complete_series, split_examples
from hazecast.operators.hourly import autocorrelation, get_latest_hourly_values
from hazecast.operators.split import is_train
from hazecast.operators.timestamps import add_calendar_features
from hazecast.schema import (
    BASE_FEATURES,
    EXPLORATION_COLUMNS,
    MEASURES,
    NUMERIC_FEATURES,
    NON_TARGET_MEASURES,
    TARGET,
)
from hazecast.sources.inputs import read_input
from hazecast.sources.scratch import pin


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the Pearson correlation matrix for a heatmap.

    Covers the district code, measures, calendar features and lags.
    """
    series = complete_series(read_input(spark, tables, "air_readings"), finite=True)
    features = add_calendar_features(pin(series.rows.drop("reading_id", "aqi")))
    return correlation.pearson_matrix(
        Dictionary.fit(features).encode(features), EXPLORATION_COLUMNS
    )


def target_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the columns of ``correlation_matrix`` by their correlation with pm25."""
    return correlation.rank_by_correlation(correlation_matrix(spark, tables), TARGET)


def district_target_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Correlate each measure with pm25 per district, exposing effects that pooling would hide."""
    readings = read_input(spark, tables, "air_readings").dropna(subset=["district"])
    return correlation.correlations_by_group(
        readings, ["district"], TARGET, NON_TARGET_MEASURES
    )


def rank_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each measure's Spearman correlation with pm25.

    Rank correlation is robust to outliers and sentinel values.
    """
    measures = read_input(spark, tables, "air_readings").select(*MEASURES)
    return correlation.spearman_correlations(
        drop_incomplete(measures, finite=True), TARGET, NON_TARGET_MEASURES
    )


def lag_autocorrelation(
    spark: SparkSession, tables: str, max_lag: int = 48
) -> DataFrame:
    """Compute the autocorrelation of pm25 at each hourly lag to guide lag selection."""
    return autocorrelation(
        get_latest_hourly_values(read_input(spark, tables, "air_readings")),
        TARGET,
        max_lag,
    )


def weekday_hour_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate pm25 by district, weekday and hour.

    Shows the seasonality that the calendar features encode.
    """
    return summaries.compute_weekly_profile(read_input(spark, tables, "air_readings"))


def split_feature_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Measure drift in the target and each feature between the training and test periods."""
    return summaries.compare_periods(
        _read_finite_examples(spark, tables), (TARGET, *BASE_FEATURES)
    )


def split_overlap_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each district's split cutoff and how much pooled training data falls after it."""
    return summaries.compute_period_overlap(
        split_examples(read_input(spark, tables, "air_readings"))
    )


def approx_bin_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate edges of 255 quantile bins per numeric feature on the training data."""
    train_df = _read_finite_examples(spark, tables).where(is_train())
    return approx_quantile_edges(train_df, NUMERIC_FEATURES).withColumnRenamed(
        "n_rows", "n_train"
    )


def _read_finite_examples(spark: SparkSession, tables: str) -> DataFrame:
    return split_examples(read_input(spark, tables, "air_readings"), finite=True)
