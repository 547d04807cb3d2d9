"""Tests for the physical plan of clock (time-based) lags."""

from hazecast import settings
from hazecast.operators.hourly import add_clock_lags
from hazecast.sources.scratch import pin
from tests.compare import assert_same_rows
from tests.helpers import (
    configured,
    get_physical_plan,
    make_ramp_readings,
    make_readings_df,
)


def test_clock_lags_use_one_shuffle_without_skew(spark):
    rows = [row for row in make_ramp_readings(800) if row["reading_id"] % 7]
    overrides = [{"pm25": -1.0}, {"pm25": None}, {"district": None}, {"obs_ts": None}]
    rows += [
        row | overrides[i % 4]
        for i, row in enumerate(make_ramp_readings(800, first_id=1000)[::5])
    ]
    readings_df = pin(make_readings_df(spark, rows))
    lagged_df = add_clock_lags(readings_df)
    plan = get_physical_plan(lagged_df)
    assert plan.count("Exchange") == 1 and "Join" not in plan
    with configured(spark, {settings.HOT_KEY_ROWS: 100}):
        hot_key_df = add_clock_lags(readings_df)
    assert "Join" in get_physical_plan(hot_key_df)
    assert_same_rows(lagged_df, hot_key_df)
