"""Test that streaming jobs match batch results regardless of arrival order or failures."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from hazecast.sources.table import Table
from hazecast.streaming import collection, serving
from hazecast.streaming.refresh import serving_model, stream_model_refresh
from tests.helpers import hours, make_ramp_readings, write_tables

STREAMED_TABLES = {
    collection.stream_assemble_collection: ("weather_feed", "pollutant_feed"),
    collection.stream_latest_updates: ("reading_updates",),
    serving.stream_lag_features: ("air_readings",),
    serving.stream_score: ("air_readings",),
    serving.stream_daily_errors: ("estimate_log",),
}


def run_with_injected_failure(run_stream, after_commits: int) -> None:
    """Run a stream and inject a failure after ``after_commits`` table commits."""
    original_commit, commits = Table._commit, []

    def failing_commit(table, *args):
        original_commit(table, *args)
        commits.append(table)
        if len(commits) == after_commits:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_commit", failing_commit)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            run_stream()


def test_candidate_is_promoted_only_if_it_beats_serving_model(spark, tmp_path):
    rng = random.Random(4)
    output = f"{tmp_path}/output"
    readings = make_ramp_readings(400)
    for row in readings:
        row["pm10"] = rng.uniform(0, 100)
        row["pm25"] = row["pm10"] / 2
    # Degrade the next candidate with a second district that is corrupt until its last 24 hours.
    corrupt_readings = [
        row | {"pm10": 50.0, "pm25": 25.0}
        for row in make_ramp_readings(300, "broken", 1000)
    ]
    for row in corrupt_readings[:-24]:
        row["pm25"] = rng.uniform(-1e5, 1e5)
    zero_prediction_tree = {"tree_id": 1, "model_name": "onehot"} | dict.fromkeys(
        ("split_features", "thresholds", "leaf_values"), []
    )
    tables = write_tables(
        tmp_path, air_readings=readings[:10], model_trees=[zero_prediction_tree]
    )

    def run_refresh():
        return stream_model_refresh(spark, tables, output, n_trees=10)

    run_refresh()
    assert serving_model(spark, output) is None
    write_tables(tmp_path, air_readings=readings[10:])
    run_with_injected_failure(run_refresh, after_commits=2)
    run_refresh()
    promoted_model = serving_model(spark, output)
    write_tables(tmp_path, air_readings=corrupt_readings)
    decisions = run_refresh().orderBy("batch_id").collect()

    outcomes = [
        (row.n_train, row.n_held_out, row.promoted, row.serving_model)
        for row in decisions
    ]
    assert outcomes == [
        (0, 0, False, "onehot"),
        (352, 24, True, "batch-1"),
        (604, 48, False, "batch-1"),
    ]
    assert (
        decisions[2].serving_rmse
        < 2 * decisions[1].candidate_rmse
        < decisions[2].candidate_rmse
    )
    assert decisions[1].trained_until == hours(375)
    assert serving_model(spark, output) == promoted_model


def test_history_days_limits_training_window(spark, tmp_path):
    tables = write_tables(
        tmp_path, air_readings=make_ramp_readings(400), model_trees=[]
    )
    (decision,) = stream_model_refresh(
        spark, tables, history_days=5, n_trees=1
    ).collect()
    assert (decision.n_train, decision.n_held_out) == (5 * 24 - 24, 24)
    assert (decision.serving_rmse, decision.promoted) == (None, True)


def test_outlier_timestamp_does_not_shrink_holdout_window(spark, tmp_path):
    readings = [
        *make_ramp_readings(100),
        make_ramp_readings(1, first_id=100)[0] | {"obs_ts": hours(90_000)},
    ]
    tables = write_tables(tmp_path, air_readings=readings, model_trees=[])
    (decision,) = stream_model_refresh(
        spark, tables, min_held_out=25, n_trees=1
    ).collect()
    assert (decision.n_train, decision.n_held_out, decision.promoted) == (53, 24, False)


def test_stream_without_input_returns_empty_table(spark, tmp_path):
    (tmp_path / "reading_updates.parquet").mkdir()
    result = collection.stream_latest_updates(spark, str(tmp_path))
    assert (result.count(), result.columns[-1]) == (0, "n_versions")


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    first, second = (
        {**row, "update_id": row["reading_id"]} for row in make_ramp_readings(2)
    )
    tables = write_tables(tmp_path / "tables", reading_updates=[first])
    collection.stream_latest_updates(spark, tables, f"{tmp_path}/output")
    existing_files = set(tmp_path.glob("tables/*/*"))
    write_tables(tmp_path / "tables", reading_updates=[second])
    (late_file,) = set(tmp_path.glob("tables/*/*")) - existing_files
    os.utime(late_file, (1e9, 1e9))
    assert (
        collection.stream_latest_updates(spark, tables, f"{tmp_path}/output").count()
        == 2
    )
