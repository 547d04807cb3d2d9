"""Tests for the command-line interface."""

import pytest

from hazecast.catalog import discover_jobs
from hazecast.cli import build_parser, main


def test_every_job_has_help(capsys):
    parser = build_parser()
    help_text = parser.format_help()
    for name in discover_jobs():
        assert name in help_text
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--result" in capsys.readouterr().out


def test_prints_result(spark, sample_tables, capsys):
    main(["district_count", "--tables", sample_tables])
    assert "n_districts_with_null" in capsys.readouterr().out


def test_passes_options_to_job_and_writes_result(spark, sample_tables, tmp_path):
    options = ["--tables", sample_tables, "--max-lag", "3", "--result", str(tmp_path)]
    main(["lag_autocorrelation", *options])
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_reports_missing_output_argument(capsys):
    with pytest.raises(SystemExit):
        main(["ingest_csv_files", "--csv", "somewhere"])
    assert "--output" in capsys.readouterr().err
