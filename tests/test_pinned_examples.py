"""Tests for materializing training examples when one district is a hot key."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from hazecast import settings
from hazecast.operators.features import split_examples, build_training_examples
from tests.compare import assert_same_rows
from tests.helpers import (
    configured,
    get_physical_plan,
    make_ramp_readings,
    make_readings_df,
)


def test_only_hot_district_is_written_twice(spark, monkeypatch):
    readings = make_readings_df(
        spark, make_ramp_readings(300, "hot") + make_ramp_readings(34, "calm", 1000)
    )
    written_districts = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, path):
        original_write(writer, path)
        if "row_num" in writer._df.columns:
            written_districts.extend(
                row.district for row in spark.read.parquet(path).collect()
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    with configured(spark, {settings.HOT_KEY_ROWS: 100}):
        examples = build_training_examples(readings)
    assert (written_districts.count("calm"), written_districts.count("hot")) == (
        10,
        2 * 276,
    )
    assert "Exchange" not in get_physical_plan(examples)
    assert_same_rows(examples, split_examples(readings, finite=True))


@pytest.mark.parametrize("hot_rows", [100, 1000])
def test_examples_are_materialized_without_value_column_statistics(spark, hot_rows):
    with configured(spark, {settings.HOT_KEY_ROWS: hot_rows}):
        examples = build_training_examples(
            make_readings_df(spark, make_ramp_readings(300))
        )
    footers = [
        pq.read_metadata(urlparse(path).path).to_dict()
        for path in examples.inputFiles()
    ]
    chunks = [
        chunk
        for footer in footers
        for group in footer["row_groups"]
        for chunk in group["columns"]
    ]
    pm25_chunks = [chunk for chunk in chunks if chunk["path_in_schema"] == "pm25"]
    assert pm25_chunks and not any(chunk["is_stats_set"] for chunk in pm25_chunks)
    assert examples.where("pm25 >= 290").count() == 10
