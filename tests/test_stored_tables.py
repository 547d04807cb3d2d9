"""Tests for table storage, scratch space and jobs that update tables in place."""

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.operators.lag_table import LagTable
from hazecast.plans.collection import lag_refresh, readings_upsert
from hazecast.sources.results import store
from hazecast.sources.scratch import pin, get_shared_folder, temporary_pins
from hazecast.sources.small import create_small_dataframe
from hazecast.sources.table import MAX_FOLDERS_PER_PARTITION, Table, day_partition
from tests.compare import assert_same_rows
from tests.helpers import hours, make_ramp_readings, write_tables


def values(spark, pm25_by_key: dict[tuple[str, int], float | None]) -> DataFrame:
    rows = [
        (district, hours(hour), value)
        for (district, hour), value in pm25_by_key.items()
    ]
    return create_small_dataframe(
        spark, rows, "district string, obs_ts timestamp_ntz, pm25 double"
    )


def count_rows_on_disk(table_dir: Path) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in table_dir.glob("data-*/*/*.parquet")
    )


def make_failing_df(spark) -> DataFrame:
    return spark.range(100).where(F.assert_true(F.col("id") < 99, "lost").isNull())


def test_result_is_readable_as_parquet_after_rerun_or_failure(spark, tmp_path):
    for n_rows in (5, 3):
        store(spark.range(n_rows), f"{tmp_path}/result")
    with pytest.raises(Exception, match="lost"):
        store(make_failing_df(spark), f"{tmp_path}/result")
    assert (
        spark.read.parquet(f"{tmp_path}/result", recursiveFileLookup=True).count() == 3
    )
    (backup_dir,) = tmp_path.glob("_result.before-*")
    assert pq.read_table(backup_dir).num_rows == 5


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        store(spark.range(1), str(tmp_path))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        table.upsert(make_failing_df(spark))
    assert (table.version, table.read().count()) == (1, 3)


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id in (0, 1, 1, 0):
        Table(spark, str(tmp_path)).append(spark.range(5), batch_id)
    assert Table(spark, str(tmp_path)).read().count() == 10


def test_small_upserts_write_incrementally_with_bounded_storage_overhead(
    spark, tmp_path
):
    (tmp_path / "data-of-someone-else").mkdir()
    table = Table(spark, str(tmp_path), ["district", "obs_ts"], day_partition("obs_ts"))
    readings = {
        (str(district), hour): district / 7
        for district in range(3000)
        for hour in (1, 25)
    }
    table.upsert(values(spark, readings))
    for batch_id in range(20):
        update = {(str(batch_id % 7), 25): None if batch_id % 3 else -1.0 * batch_id}
        table.upsert(values(spark, update), removed=F.isnull("pm25"))
        readings |= update
        assert count_rows_on_disk(tmp_path) <= 6000 + 20
    expected_df = values(spark, readings).dropna()
    assert_same_rows(Table(spark, str(tmp_path)).read(), expected_df)
    assert len(list(tmp_path.glob("data-0*"))) <= 2 * MAX_FOLDERS_PER_PARTITION + 2
    assert sum(file.stat().st_size for file in tmp_path.glob("_commits/*.json")) < 2000
    assert (tmp_path / "data-of-someone-else").exists()


def test_appended_batches_are_compacted(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in range(20):
        table.append(spark.range(5, numPartitions=1), batch_id)
    assert table.read().count() == 100 <= count_rows_on_disk(tmp_path) <= 200
    assert len(list(tmp_path.glob("data-*"))) <= 2 * MAX_FOLDERS_PER_PARTITION + 2


def test_temporary_pins_use_shared_folder_and_are_deleted_on_exit(spark):
    with temporary_pins():
        path = Path(pin(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert path.exists()
        assert path.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
    assert not path.parent.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_incremental_lag_updates_match_full_rebuild(spark, tmp_path):
    rng, lag_table, readings = random.Random(2), LagTable(spark, str(tmp_path)), {}
    hour_spans = {"dense": 300, "sparse": 7000, "late": 100}

    def rebuild_lags():
        rows = set()
        for district in hour_spans:
            series = sorted(
                (hour, value)
                for (name, hour), value in readings.items()
                if name == district
            )
            for i, (hour, value) in enumerate(series):
                lag_values = (series[i - k][1] if i >= k else None for k in (1, 6, 24))
                rows.add((district, hours(hour), value, *lag_values))
        return rows

    for batch_sizes in ((260, 60, 0), (2, 1, 0), (1, 2, 30), (0, 0, 0), (3, 1, 1)):
        batch = {
            (district, hour): rng.choice([None, *[rng.random()] * 5])
            for (district, span), size in zip(hour_spans.items(), batch_sizes)
            for hour in rng.sample(range(span), size)
        }
        previous_rows = rebuild_lags()
        readings |= batch
        changed_rows = lag_table.upsert(values(spark, batch)).collect()
        assert {row[:-1] for row in changed_rows} == rebuild_lags() - previous_rows
        stored_rows = lag_table.table.read().collect()
        assert (set(map(tuple, stored_rows)), len(stored_rows)) == (
            rebuild_lags(),
            len(readings),
        )


def test_lag_upsert_writes_only_changed_rows(spark, tmp_path):
    lag_table = LagTable(spark, str(tmp_path))
    lag_table.upsert(values(spark, {("a", hour): float(hour) for hour in range(240)}))
    assert lag_table.upsert(values(spark, {("a", 100): -1.0})).count() == 4
    assert count_rows_on_disk(tmp_path) == 244


def test_lags_match_merged_readings_after_out_of_order_updates(spark, tmp_path):
    # Each tuple is (observation hour, revision hour, pm25). The first update leaves pm25 unchanged.
    runs = [
        [(2, 9, 2.0), (5, 9, 10.0)],
        [(2, 8, 77.0), (5, 8, 20.0), (7, 1, 30.0)],
        [(7, 2, 40.0)],
    ]
    for run_id, run in enumerate(runs):
        updates = [
            make_ramp_readings(9)[hour]
            | {
                "update_id": 10 * run_id + hour,
                "revised_at": hours(revision_hour),
                "pm25": pm25,
            }
            for hour, revision_hour, pm25 in run
        ]
        tables = write_tables(
            tmp_path / str(run_id),
            air_readings=make_ramp_readings(9),
            reading_updates=updates,
        )
        changed_df = lag_refresh(spark, tables, f"{tmp_path}/out")
        merged_df = readings_upsert(spark, tables, f"{tmp_path}/out")
        assert changed_df.count() == 2
    expected = [0, 1, 2, 3, 4, 10, 6, 40, 8]
    lags_df = Table(spark, f"{tmp_path}/out/lags").read().orderBy("obs_ts")
    assert [row.pm25 for row in merged_df.orderBy("obs_ts").collect()] == expected
    assert lags_df.select("pm25", "pm25_lag_1").collect() == list(
        zip(expected, [None, *expected])
    )


def test_stale_update_in_later_run_is_ignored(spark, tmp_path):
    for update_id, revised_at in ((1, hours(9)), (2, hours(8))):
        update = {
            **make_ramp_readings(1)[0],
            "update_id": update_id,
            "revised_at": revised_at,
            "pm25": 10.0 * update_id,
        }
        tables = write_tables(
            tmp_path / str(update_id),
            air_readings=make_ramp_readings(1),
            reading_updates=[update],
        )
        merged_df = readings_upsert(spark, tables, f"{tmp_path}/out")
    assert merged_df.select("pm25", "reading_id", "update_id").collect() == [(10, 0, 1)]
