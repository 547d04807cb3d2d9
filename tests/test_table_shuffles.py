"""Test that table update jobs minimize the number of shuffles per row."""

import math

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from hazecast import settings
from hazecast.plans.collection import lag_refresh, readings_upsert
from hazecast.sources.table import Table, day_partition
from hazecast.sql import get_job_sql
from hazecast.streaming.serving import stream_score
from tests.compare import assert_same_rows, run_sql
from tests.helpers import (
    configured,
    hours,
    get_physical_plan,
    make_ramp_readings,
    make_readings_df,
    write_tables,
)


def get_shuffle_schemas(df: DataFrame) -> list[str]:
    """Return the schema of each shuffle in the physical plan of ``df``."""

    def collect_schemas(node) -> list[str]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return collect_schemas(node.executedPlan())
        node_schemas = (
            [node.schema().catalogString()] if node.nodeName() == "Exchange" else []
        )
        children = map(node.children().apply, range(node.children().size()))
        return node_schemas + [
            schema for child in children for schema in collect_schemas(child)
        ]

    return collect_schemas(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Record the shuffle schemas of every Parquet write, with automatic broadcasts disabled."""
    schemas = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, *args):
        schemas.extend(get_shuffle_schemas(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield schemas


def test_arrange_deduplicates_before_partitioning_when_all_keys_repeat(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["district", "obs_ts"], day_partition("obs_ts"))
    df = make_readings_df(spark, make_ramp_readings(200) * 3).select(*table.keys)
    arranged_df = table.arrange(df, lambda df: df.distinct())
    assert "rangepartitioning" not in get_physical_plan(arranged_df)
    table.upsert(arranged_df, arranged=True)
    assert_same_rows(table.read(), df.distinct())
    assert len(list(tmp_path.glob("data-*/*/*.parquet"))) == len(table.parts)


def test_arrange_limits_file_count_and_preaggregates_hot_key(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["district", "obs_ts"], day_partition("obs_ts"))
    df = make_readings_df(
        spark, make_ramp_readings(960) + make_ramp_readings(1) * 240
    ).select(*table.keys)
    df = df.withColumns(
        dict.fromkeys(("n_rows", "n_combined"), F.lit(1).cast("bigint"))
    )

    def aggregate_counts(df: DataFrame) -> DataFrame:
        counts = F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_combined")
        return df.groupBy(*table.layout).agg(*counts)

    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        table.upsert(table.arrange(df, aggregate_counts), arranged=True)
    stored_df = table.read()
    assert stored_df.columns == df.columns
    assert stored_df.agg(
        F.count("*"), F.max("n_rows"), F.max("n_combined")
    ).first() == (960, 241, 1)
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        len(list(tmp_path.glob("data-*/*/*.parquet")))
        < len(table.parts) + n_shuffle_partitions
    )


def test_reading_values_are_shuffled_once_on_write_and_not_on_lookup(
    spark, tmp_path, shuffles
):
    update = make_ramp_readings(1)[0] | {"update_id": 1}
    readings_upsert(
        spark,
        write_tables(
            tmp_path, air_readings=make_ramp_readings(200), reading_updates=[update]
        ),
    )
    # Readings shuffle once. Updates shuffle twice: to deduplicate, then to partition for writing.
    assert sum("humidity" in schema for schema in shuffles) == 3


@pytest.fixture
def odd_revisions(tmp_path) -> str:
    """Write test readings and updates with null keys and values, NaN, duplicate IDs and a hot key."""
    series = make_ramp_readings(120)
    edge_cases = [
        {"district": None},
        {"obs_ts": None},
        {"district": ""},
        {"pm25": math.nan},
    ]
    readings = [
        *series[:60],
        *series[61:],
        *series[:5],
        *(series[30] | {"reading_id": 200 + i, "pm25": float(i)} for i in range(60)),
        *(
            series[40] | {"reading_id": 300 + i} | override
            for i, override in enumerate(edge_cases)
        ),
    ]
    updates = [
        *(
            series[45] | {"update_id": i} | override
            for i, override in enumerate(edge_cases)
        ),
        {"update_id": 10, "district": "a", "obs_ts": hours(30)},
        {"update_id": 11, "district": "new", "obs_ts": hours(-30)},
        series[60] | {"update_id": 12, "revised_at": hours(200)},
        series[60] | {"update_id": 13, "pm25": -1.0},
        series[100] | {"update_id": 14},
    ]
    return write_tables(
        tmp_path / "tables", air_readings=readings, reading_updates=updates * 2
    )


def expected_rows(job, tables: str):
    # On this data, DuckDB's optimizer preserves a NaN that the query should convert to null.
    return run_sql(f"PRAGMA disable_optimizer; {get_job_sql(job)}", tables)


def test_edge_case_updates_are_merged_and_not_rewritten_on_rerun(
    spark, odd_revisions, tmp_path
):
    expected = expected_rows(readings_upsert, odd_revisions)
    collection = Table(spark, f"{tmp_path}/collection")
    for n_written in (6, 0):
        assert_same_rows(readings_upsert(spark, odd_revisions, str(tmp_path)), expected)
        assert collection.read(mark="is_new").where("is_new").count() == n_written


def test_lag_refresh_shuffles_stored_lags_once_and_reshuffles_only_counts(
    spark, tmp_path, shuffles
):
    update = make_ramp_readings(1)[0] | {"update_id": 1, "pm25": -1.0}
    tables = write_tables(
        tmp_path, air_readings=make_ramp_readings(200), reading_updates=[update]
    )
    assert lag_refresh(spark, tables).count() == 4
    assert sum("before:" in schema for schema in shuffles) == 1
    last_write = max(
        i for i, schema in enumerate(shuffles) if "lag_24:double,_removed" in schema
    )
    assert not any("obs_ts" in schema for schema in shuffles[last_write + 1 :])


@pytest.mark.parametrize(
    "limits", [{}, {settings.HOT_KEY_ROWS: 4, settings.BROADCAST_BYTES: 0}]
)
def test_edge_case_updates_produce_correct_lags_and_daily_counts(
    spark, odd_revisions, tmp_path, limits
):
    with configured(spark, limits):
        changed_df = lag_refresh(spark, odd_revisions, str(tmp_path))
    assert_same_rows(changed_df, expected_rows(lag_refresh, odd_revisions))
    lags_df, counts_df = (
        Table(spark, tmp_path / name).read() for name in ("lags", "lags/_day_sizes")
    )
    daily_groups = lags_df.groupBy("district", day_partition("obs_ts").alias("day"))
    assert_same_rows(counts_df, daily_groups.agg(F.count("*").alias("size")))
