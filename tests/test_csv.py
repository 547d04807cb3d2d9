"""Tests for text parsing and the CSV read and write jobs. Malformed lines are synthetic."""

import csv
import io
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from hazecast.plans import csv_jobs
from hazecast.plans.features import feature_table_onehot, parse_timestamps
from hazecast.sources.csv_lines import read_lines
from hazecast.sources.inputs import get_input_path
from hazecast.sources.small import create_small_dataframe
from hazecast.sql import get_job_sql
from tests.compare import assert_same_rows, run_sql
from tests.helpers import configured, write_csv_files


def parse_texts(spark, parse, texts):
    parsed_df = create_small_dataframe(spark, zip(texts), "text string").select(
        parse(F.col("text"))
    )
    return [value for (value,) in parsed_df.collect()]


def test_strict_parsing_reports_first_malformed_row(spark, sample_tables):
    first_malformed_df = (
        parse_timestamps(spark, sample_tables)
        .where("status = 'malformed'")
        .agg(F.min("row_id"))
    )
    with pytest.raises(
        ValueError, match=f"row_id {first_malformed_df.first()[0]} has a malformed"
    ):
        parse_timestamps(spark, sample_tables, strict=True)


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    (tmp_path / "b.csv").write_text(
        "".join(f"{number}\r\n" for number in range(301, 3001))
    )
    (tmp_path / "a.csv").write_text("".join(f"{number}\n" for number in range(1, 301)))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 900}):
        lines = read_lines(spark, str(tmp_path)).collect()
    assert sorted((row.line_id, int(row.line_text)) for row in lines) == [
        (n, n) for n in range(1, 3001)
    ]
    assert read_lines(spark, str(tmp_path / "a.csv")).first().file_name == "a.csv"


def test_csv_file_scores_match_sql_on_lines_table(spark, sample_tables, tmp_path):
    write_csv_files(
        tmp_path / "in",
        pq.read_table(get_input_path(sample_tables, "csv_lines")).to_pylist(),
    )
    trees_path = get_input_path(sample_tables, "model_trees")
    scored_df = csv_jobs.score_csv_files(
        spark, f"{tmp_path}/in", trees_path, f"{tmp_path}/out", "onehot"
    )
    assert_same_rows(
        scored_df, run_sql(get_job_sql(csv_jobs.csv_score_job), sample_tables)
    )


def assert_scored_on(metrics, examples):
    train, test = (
        examples[examples.split == split].pm25 for split in ("train", "test")
    )
    assert (metrics.n_train, metrics.n_test) == (len(train), len(test))
    assert metrics.baseline_rmse == pytest.approx(
        ((test - train.mean()) ** 2).mean() ** 0.5
    )
    assert metrics.mae <= metrics.rmse <= 0.6 * metrics.baseline_rmse
    assert metrics.r2 == pytest.approx(1 - metrics.rmse**2 / test.var(ddof=0))
