"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
but the last return exactly the ``documents`` table's columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.corpus import DOCUMENT_COLUMNS, configure_arrow_batch_size
from hazecast.llm.jaccard import jaccard_components
from hazecast.llm.language import UNDETERMINED, LanguageFilter
from hazecast.llm.mixing import plan_mixture, apply_mixture_plan, word_count
from hazecast.llm.packing import tokenize_and_split, pack
from hazecast.llm.personal_data import redacted
from hazecast.llm.steps import pin_and_clean_shuffle
from hazecast.llm.tokenizer import Tokenizer
from hazecast.operators.cleaning import latest
from hazecast.sources.scratch import temporary_pins

MIN_LANGUAGE_SCORE = 0.3
MIXTURE = {"weights": (3, 1, 2), "total": 1.5, "max_epochs": 2}
END_OF_DOCUMENT_ID = 2


def keep_known_languages(
    spark: SparkSession, documents: DataFrame, tables: str
) -> DataFrame:
    """Keep documents in a language present in the labels, and set ``lang`` to the prediction.

    Drops texts that are null, contain no letters, or score below ``MIN_LANGUAGE_SCORE``.
    """
    configure_arrow_batch_size(spark)
    documents = documents.select(*DOCUMENT_COLUMNS)
    prediction_expr = LanguageFilter.fit(documents).predict("text")
    prediction = F.col("found")
    is_known = (prediction.lang != UNDETERMINED) & (
        prediction.score >= MIN_LANGUAGE_SCORE
    )
    # Use explode because a filter would be pushed below the projection and run the prediction twice.
    accepted_lang = F.explode(F.when(is_known, F.array(prediction.lang)))
    return (
        documents.withColumn("found", prediction_expr)
        .withColumn("lang", accepted_lang)
        .drop("found")
    )


def drop_near_copies(
    spark: SparkSession, documents: DataFrame, tables: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per cluster.

    Rows with no words or a null id belong to no cluster and are retained.
    """
    configure_arrow_batch_size(spark)
    is_duplicate = (F.min("component_id") < F.col("doc_id")).alias("is_copy")
    n_rows = F.count("*").alias("n_rows")
    with temporary_pins() as pin_result:
        stats_by_id = (
            jaccard_components(documents).groupBy("doc_id").agg(is_duplicate, n_rows)
        )
        duplicate_ids = pin_and_clean_shuffle(
            stats_by_id.where("is_copy OR n_rows > 1"), pin_result
        ).hint("shuffle_hash")
    documents = documents.select(*DOCUMENT_COLUMNS)
    unique_documents = documents.join(duplicate_ids, "doc_id", "anti")
    multi_row_ids = duplicate_ids.where("NOT is_copy")
    if multi_row_ids.isEmpty():
        return unique_documents
    versions = documents.join(multi_row_ids, "doc_id", "semi")
    return unique_documents.unionByName(latest(versions, ["doc_id"], DOCUMENT_COLUMNS))


def redact_personal_data(
    spark: SparkSession, documents: DataFrame, tables: str
) -> DataFrame:
    """Replace PII, including obfuscated forms, with placeholders. No rows are dropped."""
    configure_arrow_batch_size(spark)
    return _recompute_char_counts(
        documents.select(*DOCUMENT_COLUMNS).withColumn("text", redacted("text"))
    )


def mix_sources(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its target share in ``MIXTURE``.

    Upsampled documents keep their original id. Texts with no words are dropped.
    """
    documents_with_size = documents.select(
        *DOCUMENT_COLUMNS, word_count().alias("size")
    )
    return _recompute_char_counts(
        apply_mixture_plan(plan_mixture(documents_with_size, **MIXTURE))
    )


def pack_sequences(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Return one row per document piece, with its sequence, offset and CRC-32 of its token ids."""
    configure_arrow_batch_size(spark)
    pieces = tokenize_and_split(documents, Tokenizer(spark), END_OF_DOCUMENT_ID)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _recompute_char_counts(documents: DataFrame) -> DataFrame:
    n_chars = F.length("text").cast("bigint")
    return documents.select(*DOCUMENT_COLUMNS).withColumn("n_chars", n_chars)
