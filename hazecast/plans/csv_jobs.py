"""Jobs that audit, ingest, score and convert CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.models.storage import encode_with_saved_dictionary, resolve_model
from hazecast.models.trees import score
from hazecast.operators.cleaning import has_district_and_time, latest, nans_to_nulls
from hazecast.operators.features import complete_series
from hazecast.operators.revisions import READING_KEYS
from hazecast.operators.timestamps import (
    add_calendar_features,
    format_times,
    parse_times,
)
from hazecast.schema import TARGET
from hazecast.sources.csv_collection import read_collection, write_collection
from hazecast.sources.csv_headers import HEADERS
from hazecast.sources.csv_lines import (
    audit_files,
    read_lines,
    split_valid_and_rejected_lines,
)
from hazecast.sources.inputs import get_input_path, read_input
from hazecast.sources.results import store
from hazecast.sources.scratch import resolve_output_folder, pin, temporary_pins


def audit_csv_files(spark: SparkSession, csv: str) -> DataFrame:
    """Report the dialect, missing columns and invalid lines by cause for each file at ``csv``."""
    return audit_files(read_lines(spark, csv))


def csv_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Like ``audit_csv_files``, but read the lines from the ``csv_lines`` table."""
    return audit_files(read_input(spark, tables, "csv_lines"))


@temporary_pins()
def ingest_csv_files(spark: SparkSession, csv: str, output: str) -> DataFrame:
    """Load CSV files of any dialect and column order into the typed ``readings`` table.

    Lines that fail validation go to ``quarantine`` with their source file and rejection reason.
    A rerun overwrites both tables.
    """
    valid_df, rejected_df = split_valid_and_rejected_lines(read_lines(spark, csv))
    store(rejected_df, f"{output}/quarantine")
    return store(valid_df.drop("line_id"), f"{output}/readings")


@temporary_pins()
def score_csv_files(
    spark: SparkSession,
    csv: str,
    model: str,
    output: str,
    model_name: str | None = None,
) -> DataFrame:
    """Predict pm25 for the readings in CSV files, writing ``predictions`` and ``quarantine``.

    ``model`` is the path to a saved model, or to a table of trees if ``model_name`` is set.
    Readings are deduplicated by keeping the last line in file name order. Lags span files.
    """
    return _score_lines(read_lines(spark, csv), model, model_name, output)


@temporary_pins()
def csv_score_job(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    model_name: str = "onehot",
) -> DataFrame:
    """Like ``score_csv_files``, but use the ``csv_lines`` table and a model in ``model_trees``."""
    return _score_lines(
        read_input(spark, tables, "csv_lines"),
        get_input_path(tables, "model_trees"),
        model_name,
        resolve_output_folder(spark, output, "csv_score"),
    )


def csv_convert_dialect(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export ``sheet_rows`` as CSV with the compact header and full timestamps, then read it back.

    Files are written to ``collection``. Rows without a valid timestamp go to ``without_time``.
    """
    output = resolve_output_folder(spark, output, "csv_convert")
    sheet_df = read_input(spark, tables, "sheet_rows")
    parsed_df = parse_times(sheet_df)
    has_timestamp = F.isnotnull("obs_ts")
    store(
        parsed_df.where(~has_timestamp).select(*sheet_df.columns, "status"),
        f"{output}/without_time",
    )
    formatted_df = nans_to_nulls(format_times(parsed_df.where(has_timestamp)))
    write_collection(
        formatted_df.replace("", None, ["district", "aqi"]),
        f"{output}/collection",
        "compact",
    )
    return read_collection(spark, f"{output}/collection").select(*HEADERS)


def _score_lines(
    lines: DataFrame, model_path: str, model_name: str | None, output: str
) -> DataFrame:
    model = resolve_model(lines.sparkSession, model_path, model_name)
    valid_df, rejected_df = split_valid_and_rejected_lines(lines)
    store(rejected_df, f"{output}/quarantine")
    readings = pin(
        latest(
            valid_df.where(has_district_and_time()).drop("file_name"),
            READING_KEYS,
            ["line_id"],
        )
    )
    features = add_calendar_features(complete_series(readings, "line_id").rows)
    scored_df = score(
        (
            encode_with_saved_dictionary(features, model, model_path)
            if model
            else features
        ),
        model,
    )
    return store(
        scored_df.select(*READING_KEYS, TARGET, "prediction"), f"{output}/predictions"
    )
