"""Line-by-line validation of incoming CSV files.

Spark's CSV reader binds columns by position, assumes one header for all files and repairs broken
quoting silently. None of that is safe for incoming files, so they are read as text into a DataFrame
of ``line_id``, ``file_name`` and ``line_text``, where each file's lowest id is its header. Every
line is joined to its file's layout and parsed with built-in expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.clock import add_hours
from hazecast.functions.parsing import (
    null_if_missing,
    parse_date,
    parse_hour,
    parse_numbers,
    parse_timestamp,
    split_csv_line,
)
from hazecast.operators.joins import join_dimension
from hazecast.schema import MEASURES, VALUE_COLUMNS
from hazecast.sources.csv_headers import DIALECTS, HEADERS, header_of
from hazecast.sources.file_order import number_in_file_order, with_file_split
from hazecast.sources.files import Folder
from hazecast.sources.inputs import create_stream_reader
from hazecast.sources.scratch import pin

REJECT_REASONS = ("bad_shape", "bad_time", "bad_measure")
READING_COLUMNS = ("file_name", "district", "obs_ts", *VALUE_COLUMNS)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines from a file, or recursively from a folder, with file names relative to it."""
    raw_df = spark.read.text(str(location), recursiveFileLookup=True)
    return number_lines(with_file_split(raw_df), location)


def stream_lines(spark: SparkSession, location: str) -> DataFrame:
    """Stream lines from files arriving in a folder. Pass each micro-batch to ``number_lines``."""
    return with_file_split(
        create_stream_reader(spark).text(str(location), recursiveFileLookup=True)
    )


def number_lines(raw_df: DataFrame, location: str) -> DataFrame:
    """Assign line ids and relative file names for ``parse_lines``. Requires complete files."""
    prefix = Folder(raw_df.sparkSession, location).absolute_path() + "/"
    path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    rel_path = F.substr(path, F.instr(path, prefix) + len(prefix))
    file_name = F.when(path.contains(prefix), rel_path).otherwise(
        F.substring_index(path, "/", -1)
    )
    return number_in_file_order(raw_df, "line_id").select(
        "line_id", file_name.alias("file_name"), F.col("value").alias("line_text")
    )


def detect_file_layouts(lines_df: DataFrame) -> DataFrame:
    """Detect each file's layout from its header and checkpoint the result.

    Returns one row per file with ``header_id``, ``n_fields``, ``dialect`` and column ``positions``.
    """
    header = F.regexp_replace(F.min_by("line_text", "line_id"), "^\ufeff", "")

    def find_position(name: str) -> Column:
        return F.nullif(F.array_position("names", name).cast("int"), F.lit(0)) - 1

    dialects = [
        F.when(F.array_contains("names", header_of("date_text", name)), name)
        for name in DIALECTS
    ]
    positions = [F.least(*map(find_position, aliases)) for aliases in HEADERS.values()]
    return pin(
        lines_df.groupBy("file_name")
        .agg(F.min("line_id").alias("header_id"), split_csv_line(header).alias("names"))
        .select(
            "file_name",
            "header_id",
            F.array_size("names").alias("n_fields"),
            F.coalesce(*dialects, F.lit("unknown")).alias("dialect"),
            F.array(*positions).alias("positions"),
        )
    )


def parse_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a typed reading.

    ``fault`` holds the first validation error, or null for a valid line. ``bad_shape`` means broken
    quoting or a field count that differs from the header's. Missing values and columns become null
    and are not errors. Only invalid lines keep their raw text.
    """
    data_df = join_dimension(
        lines_df.where(F.col("line_text") != ""), layouts_df, ["file_name"]
    ).where(F.col("line_id") != F.col("header_id"))
    # Array operations keep the generated code small enough to be compiled; 15 separate
    # expressions run three times slower.
    raw_values = F.transform(
        F.transform("positions", lambda pos: F.get("fields", pos)), null_if_missing
    )
    fields_df = (
        data_df.withColumn("fields", split_csv_line(F.col("line_text")))
        .withColumn("texts", raw_values)
        .withColumns(
            {column: F.get("texts", index) for index, column in enumerate(HEADERS)}
        )
    )
    parsed_df = fields_df.withColumns(
        {
            "date": parse_date(F.col("date_text")),
            "hour": parse_hour(F.col("time_text")),
            "timestamp": parse_timestamp(F.col("time_text")),
            "numbers": parse_numbers(list(map(F.col, MEASURES))),
        }
    )
    bad_date = F.isnotnull("date_text") & F.isnull("date")
    bad_hour = F.isnotnull("time_text") & F.isnull("hour") & F.isnull("timestamp")
    measures = {name: F.col("numbers")[index] for index, name in enumerate(MEASURES)}
    bad_measures = [
        F.isnotnull(name) & value.isNull() for name, value in measures.items()
    ]
    reject_reason = (
        F.when(
            F.coalesce(F.array_size("fields") != F.col("n_fields"), F.lit(True)),
            "bad_shape",
        )
        .when(bad_date | bad_hour, "bad_time")
        .when(F.greatest(*bad_measures), "bad_measure")
    )
    obs_ts = F.coalesce("timestamp", add_hours(F.col("date"), F.col("hour")))
    return parsed_df.withColumn("fault", reject_reason).select(
        "line_id",
        "file_name",
        "district",
        F.when(F.isnotnull("date"), obs_ts).alias("obs_ts"),
        *(value.alias(name) for name, value in measures.items()),
        "aqi",
        "fault",
        F.when(F.isnotnull("fault"), F.col("line_text")).alias("line_text"),
    )


def split_valid_and_rejected_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid readings with their ``line_id`` and rejected lines with their reason."""
    parsed_df = pin(parse_lines(lines_df, detect_file_layouts(lines_df)))
    valid_df = parsed_df.where(F.isnull("fault")).select("line_id", *READING_COLUMNS)
    rejected_df = parsed_df.where(F.isnotnull("fault")).select(
        "file_name", "line_text", F.col("fault").alias("reason")
    )
    return valid_df, rejected_df


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Report each file's dialect, missing column count and line counts by validation outcome."""
    layouts_df = detect_file_layouts(lines_df)
    counts_df = (
        parse_lines(lines_df, layouts_df)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.count_if(F.col("fault") == reason).alias(f"n_{reason}")
                for reason in REJECT_REASONS
            ),
            F.count_if(F.isnull("fault")).alias("n_accepted"),
        )
    )
    n_absent = F.size(F.filter("positions", lambda pos: pos.isNull()))
    files_df = layouts_df.select("file_name", "dialect", n_absent.alias("n_absent"))
    return files_df.join(counts_df, "file_name", "left").fillna(0)
