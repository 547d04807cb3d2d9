"""Tests for reports on small inputs with hand-computed expected results."""

import math

import pytest

from hazecast.plans import collection, evaluation, exploration, quality, scoring
from tests.helpers import hours, make_ramp_readings, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: sorted(
        job(spark, write_tables(tmp_path, **tables)).collect()
    )


def make_readings(**columns: list) -> list[dict]:
    """Return rows from ``make_ramp_readings`` with the given columns overridden."""
    overrides = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return [
        row | override
        for row, override in zip(make_ramp_readings(len(overrides)), overrides)
    ]


def make_estimates(*values: float) -> list[dict]:
    rows = zip(make_ramp_readings(len(values)), values)
    return [
        r | {"estimate_id": r["reading_id"], "model_name": "m", "estimate": v}
        for r, v in rows
    ]


def make_stump_model(
    name: str, threshold: float, left_value: float, right_value: float
) -> dict:
    """Return a stump predicting ``left_value`` if ``pm25_lag_1 <= threshold``, else ``right_value``."""
    splits = {"split_features": ["pm25_lag_1"], "thresholds": [threshold]}
    return {
        "tree_id": 1,
        "model_name": name,
        "leaf_values": [left_value] * 4 + [right_value] * 4,
        **splits,
    }


def test_hourly_gaps(run):
    rows = make_readings(obs_ts=list(map(hours, [0.5, 0.9, 2, 3, 70.2])))
    gaps = run(quality.hourly_gaps, air_readings=rows)
    assert gaps == [("a", hours(1), hours(1), 1), ("a", hours(4), hours(69), 66)]


def test_fills_only_gaps_up_to_six_hours(run):
    sparse_readings = make_readings(
        obs_ts=list(map(hours, [0, 0.5, 7, 15])), pm25=[7, math.nan, 21, 0]
    )
    rows = run(collection.hourly_gap_fill, air_readings=sparse_readings)
    assert [row.pm25 for row in rows] == pytest.approx(
        [7, 9, 11, 13, 15, 17, 19, 21, 0]
    )
    assert [row[-2:] for row in rows] == [(2, 0), *[(0, 11)] * 6, (1, 0), (1, 0)]


def test_cleaning_loss_report(run):
    rows = make_ramp_readings(35)
    rows[26]["pm25"], rows[29]["aqi"], rows[34]["obs_ts"] = math.nan, None, None
    assert run(quality.cleaning_loss_report, air_readings=rows) == [
        ("a", 35, 1, 24, 1, 2, 1, 6)
    ]


def test_lag_alignment(run):
    rows = make_readings(obs_ts=list(map(hours, [0, 1, 1, 3.5, 4, 5, 6])))
    assert run(quality.lag_alignment_audit, air_readings=rows) == [
        ("a", 1, 6, 3, 2, 1, 2.5),
        ("a", 6, 1, 1, 0, 0, 6),
        ("a", 24, 0, 0, 0, 0, None),
    ]


def test_split_overlap(run):
    assert run(
        exploration.split_overlap_report,
        air_readings=make_ramp_readings(34) + make_ramp_readings(44, "b", 100),
    ) == [
        ("a", 7, 3, hours(30), hours(31), 6),
        ("b", 14, 6, hours(37), hours(38), 0),
    ]


def test_rank_correlations(run):
    rows = make_readings(
        pm10=[1, 2, 3, 1e9], co=[9, 4, 1, -999], o3=[5, 5, 6, 6], no2=[1, 3, 2, 4]
    )
    report = run(exploration.rank_correlations, air_readings=rows)
    actual = {row.feature: row.spearman for row in report}
    expected = dict.fromkeys(actual) | {"pm10": 1, "co": -1, "o3": 0.8**0.5, "no2": 0.8}
    assert actual == pytest.approx(expected)


def test_error_breakdown(run):
    tables = {
        "air_readings": make_readings(pm25=[24, 25, 49]),
        "estimate_log": make_estimates(25, 28, 45),
    }
    actual = {row[1:3]: row[3:] for row in run(evaluation.error_breakdown, **tables)}
    assert actual["level", 1] == pytest.approx((2, -0.5, 3.5, 12.5**0.5))
    assert actual["day_of_week", 3] == pytest.approx((3, 0, 8 / 3, (26 / 3) ** 0.5))
    assert (actual["hour", 2], len(actual)) == ((1, -4, 4, 4), 6)


def test_exceedance_skill(run):
    rows = make_readings(pm25=[10, 25, 60, 30])
    estimates = make_estimates(25, 24, 50, 55)
    assert run(
        evaluation.exceedance_skill, air_readings=rows, estimate_log=estimates
    ) == [
        ("m", 25, 4, 2, 1, 1, 2 / 3, 1 / 3),
        ("m", 50, 4, 1, 0, 1, 1, 0.5),
        ("m", 100, 4, 0, 0, 0, None, None),
    ]


def test_imputes_missing_pm25_only_when_features_are_complete(run):
    rows = make_ramp_readings(30)
    for i in (10, 25, 26, 29):
        rows[i]["pm25"] = None
    trees = [make_stump_model("onehot", 24, 5, 7)]
    actual = run(scoring.estimate_missing_pm25, air_readings=rows, model_trees=trees)
    assert [(row.reading_id, row.estimate) for row in actual] == [(25, 5), (29, 7)]


def test_saved_models_are_ranked_on_the_test_period(run):
    trees = [make_stump_model("flat", 0, 0, 30), make_stump_model("step", 30, 31, 33)]
    flat_metrics, step_metrics = run(
        scoring.saved_model_ranking,
        air_readings=make_ramp_readings(34),
        model_trees=trees,
    )
    assert flat_metrics[1:] == pytest.approx((3, 2, (14 / 3) ** 0.5, -6, 2))
    assert step_metrics[1:] == pytest.approx((3, 1 / 3, (1 / 3) ** 0.5, 0.5, 1))
