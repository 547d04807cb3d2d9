"""Corpus table readers and text conventions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.sources.inputs import get_input_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SMALL_TABLE_BYTES_PER_CORE = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4000000"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default 64 MB batch is copied several times per core, all in off-heap memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if too small for one file split per core."""
    configure_arrow_batch_size(spark)
    documents = spark.read.parquet(get_input_path(tables, "documents"))
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    is_small = int(str(size_bytes)) < parallelism * _SMALL_TABLE_BYTES_PER_CORE
    return documents.repartition(parallelism, "doc_id") if is_small else documents


def read_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Read the ``embeddings`` table."""
    return spark.read.parquet(get_input_path(tables, "embeddings"))


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))
