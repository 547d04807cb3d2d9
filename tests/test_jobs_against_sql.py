"""Tests that every job with a reference SQL query returns the same rows as that query."""

from functools import partial

import pytest

from hazecast.catalog import discover_jobs
from hazecast.sql import get_job_sql
from tests.compare import assert_same_rows, run_sql
from tests.helpers import get_physical_plan

JOBS = {name: job for name, job in discover_jobs().items() if get_job_sql(job)}

SIZE_DEPENDENT_JOBS = [
    "cleaning_loss_report",
    "clock_lag_features",
    "csv_file_audit",
    "district_series",
    "district_target_encoding",
    "encode_new_readings",
    "feature_table_label",
    "lag_alignment_audit",
    "lag_features",
    "lag_refresh",
    "rank_correlations",
    "split_overlap_report",
    "worst_errors",
]


def check(spark, name, tables):
    result_df = JOBS[name](spark, tables)
    assert_same_rows(result_df, run_sql(get_job_sql(JOBS[name]), tables))
    plan = get_physical_plan(result_df)
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_sample_tables(spark, sample_tables, side_by_side, name):
    side_by_side(partial(check, spark, tables=sample_tables))
