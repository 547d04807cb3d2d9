"""Tests for correlations, error metrics and sketches."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from hazecast.models.binning import approx_quantile_edges
from hazecast.operators.estimates import (
    compare_on_shared_times,
    join_estimates_to_actuals,
)
from hazecast.operators.hourly import autocorrelation
from hazecast.plans.evaluation import approx_error_quantiles, regression_metrics
from hazecast.plans.exploration import approx_bin_edges
from hazecast.plans.quality import approx_daily_district_counts
from hazecast.sources.small import create_small_dataframe


def assert_is_quantile(values, estimate, probability):
    values = np.asarray(values)
    assert estimate in values
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_regression_metrics_can_be_rounded(spark, sample_tables):
    exact = regression_metrics(spark, sample_tables).orderBy("model_name").toPandas()
    rounded = (
        regression_metrics(spark, sample_tables, digits=2)
        .orderBy("model_name")
        .toPandas()
    )
    pd.testing.assert_frame_equal(rounded, exact.round(2))


def test_autocorrelation_pairs_hours_across_blocks_but_not_across_districts(spark):
    rng = np.random.default_rng(1)
    series = np.where(
        rng.random((2, 3000)) < 0.8, rng.normal(size=(2, 3000)).cumsum(axis=1), np.nan
    )
    rows = [
        (str(d), int(h) - 900, series[d, h]) for d, h in np.argwhere(~np.isnan(series))
    ]
    hourly_df = create_small_dataframe(
        spark, rows, "district string, hour_no bigint, value double"
    )
    for lag, n_pairs, corr in autocorrelation(hourly_df, "value", 48).collect():
        pairs = pd.DataFrame(
            {"x": series[:, lag:].ravel(), "y": series[:, :-lag].ravel()}
        ).dropna()
        assert (n_pairs, corr) == (len(pairs), pytest.approx(pairs.x.corr(pairs.y)))


def test_bin_edges_remain_accurate_after_sketch_compression(spark):
    df = spark.range(400_000).select(
        (F.xxhash64("id") % 10**9).cast("double").alias("x")
    )
    values = df.toArrow()["x"].to_numpy()
    for row in approx_quantile_edges(df, ["x"]).collect():
        assert_is_quantile(values, row.edge, row.edge_no / 255)
