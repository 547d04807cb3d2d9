"""Tests for selecting the latest hours as the holdout set for a retrained model."""

import pytest

from hazecast.sources.small import create_small_dataframe
from hazecast.streaming import refresh
from tests.helpers import get_physical_plan

HOURS = {
    "dense": [*range(-30, 9), 8, 8],
    "sparse": list(range(5, 4000, 100)),
    "short": [23, 24],
}


@pytest.mark.parametrize("count", [1, 24])
def test_selects_latest_hours_without_shuffling_by_hour(spark, count):
    rows = [(district, hour) for district, hours in HOURS.items() for hour in hours]
    df = create_small_dataframe(
        spark, rows, "district string, hour_no bigint"
    ).repartition(2)
    latest_df = refresh._get_latest_hours(df, count)
    expected = [
        (district, hour)
        for district, hours in HOURS.items()
        for hour in sorted(set(hours))[-count:]
    ]
    assert sorted(map(tuple, latest_df.collect())) == sorted(expected)
    shuffles = [
        line
        for line in get_physical_plan(latest_df).splitlines()
        if "Exchange hash" in line
    ]
    assert shuffles and not any("hour_no" in line for line in shuffles)
