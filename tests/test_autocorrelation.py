"""Tests for the per-task memory usage of autocorrelation."""

import numpy as np
import pandas as pd
import pytest

from hazecast.operators import hourly
from hazecast.sources.small import create_small_dataframe
from tests.helpers import configured


def test_pairs_hours_across_batches_without_exceeding_batch_size(spark, monkeypatch):
    original_covariances = hourly.sample_covariances

    def covariances_with_batch_limit(rows, observe):
        def observe_with_size_check(batches):
            for lag, pairs in observe(batches):
                if pairs.shape[1] > 20:
                    raise MemoryError(f"{pairs.shape[1]} pairs at once")
                yield lag, pairs

        return original_covariances(rows, observe_with_size_check)

    monkeypatch.setattr(hourly, "sample_covariances", covariances_with_batch_limit)
    hours = [*range(600, 800), 847, 896, *range(2000, 2100)]
    values = pd.Series(np.random.default_rng(2).normal(size=len(hours)), hours)
    rows = [("a", hour, value) for hour, value in values.items()]
    series_df = create_small_dataframe(
        spark, rows, "district string, hour_no bigint, value double"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        actual = hourly.autocorrelation(series_df, "value", 48).collect()
    assert len(actual) == 48
    for lag, n_pairs, corr in actual:
        current, lagged = values.align(values.set_axis(values.index + lag), "inner")
        assert (n_pairs, corr) == (len(current), pytest.approx(current.corr(lagged)))
