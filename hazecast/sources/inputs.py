"""Readers for the Parquet input tables, each stored as ``<name>.parquet`` in one folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from hazecast.schema import TABLE_SCHEMAS
from hazecast.sources.files import Folder

# Process a backlog in micro-batches of about one file split per core.
_BATCH_BYTES_PER_CORE = 128 << 20


def get_input_path(tables: str, name: str) -> str:
    """Return the path of table ``name``, which may be a Parquet file or a folder."""
    return f"{tables}/{name}.parquet"


def read_input(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(get_input_path(tables, name))


def create_stream_reader(spark: SparkSession, paced: bool = True) -> DataStreamReader:
    """Create a file stream reader.

    ``paced`` limits the bytes per trigger. Without it, a micro-batch reads all pending files.
    """
    # By default Spark skips files modified more than a week before the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if not paced:
        return reader
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", _BATCH_BYTES_PER_CORE * cores)


def stream_input(
    spark: SparkSession, tables: str, name: str, paced: bool = True
) -> DataFrame:
    """Stream an input table's existing and new files using ``create_stream_reader``."""
    path = get_input_path(tables, name)
    if Folder(spark, path).is_file():
        # The file source requires a folder or a glob, so pass a single file as a glob.
        path = f"{tables}/{{{name}.parquet}}"
    return create_stream_reader(spark, paced).schema(TABLE_SCHEMAS[name]).parquet(path)
