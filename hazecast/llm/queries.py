"""Reports that apply one operator, with its production settings, to a whole corpus table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.corpus import read_documents, read_embeddings
from hazecast.llm.jaccard import jaccard_components
from hazecast.llm.language import LanguageFilter
from hazecast.llm.licences import load_builtin_licences, read_licences, scan_licences
from hazecast.llm.mixing import plan_mixture, word_count
from hazecast.llm.neighbours import nearest_neighbours
from hazecast.llm.personal_data import PII_KINDS, personal_data_spans
from hazecast.llm.repeats import remove_repeats
from hazecast.llm.stages import MIXTURE, pack_sequences
from hazecast.llm.token_counts import count_tokens
from hazecast.llm.tokenizer import Tokenizer
from hazecast.sources.scratch import pin


def licence_report(
    spark: SparkSession, tables: str, licences: str | None = None
) -> DataFrame:
    """Report each document's full-text licence match and all licences it contains, comma-separated.

    ``licences`` is a directory with one text file per licence to add to the built-in catalogue.
    """
    catalogue = load_builtin_licences(spark)
    if licences:
        catalogue = catalogue.unionByName(read_licences(spark, licences))
    matches = scan_licences(read_documents(spark, tables), catalogue)
    return matches.withColumn("notices", F.array_join("notices", ","))


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's PII counts by kind and its spans, formatted as ``kind:start:end``.

    The counts by kind and ``base_sha256`` exclude obfuscated spans, while ``spans`` lists all.
    """
    all_spans = F.col("found")
    plain_spans = F.filter("found", lambda span: ~span.disguised)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return (
        read_documents(spark, tables)
        .select("doc_id", personal_data_spans("text").alias("found"))
        .select(
            "doc_id",
            *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
            F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
            format_spans(all_spans).alias("spans"),
            (F.size(all_spans) - F.size(plain_spans))
            .cast("bigint")
            .alias("n_disguised"),
        )
    )


def token_report(spark: SparkSession, tables: str, limit: int = 512) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    counts = count_tokens(read_documents(spark, tables), Tokenizer(spark))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def language_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's predicted language, holding out a third of them for evaluation."""
    documents = read_documents(spark, tables)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    prediction = LanguageFilter.fit(documents.where(~is_held_out)).predict("text")
    return documents.select("doc_id", prediction.alias("best")).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("best.lang").alias("lang_pred"),
        "best.score",
    )


def mixture_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many words each document adds to the production ``MIXTURE``, including repeats."""
    word_counts = read_documents(spark, tables).select(
        "doc_id", "source", word_count().alias("size")
    )
    plan = plan_mixture(pin(word_counts), **MIXTURE)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def packing_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document piece's position in a packed sequence of at most 1,024 tokens."""
    return pack_sequences(spark, read_documents(spark, tables), tables)


def near_copy_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's five-word shingle count and near-duplicate cluster (Jaccard 0.8)."""
    return jaccard_components(read_documents(spark, tables))


def repeat_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report per-document results of removing all duplicate substrings of at least 200 bytes."""
    return remove_repeats(read_documents(spark, tables)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def neighbour_report(spark: SparkSession, tables: str, every: int = 50) -> DataFrame:
    """Report the five nearest neighbours of each embedding whose id is divisible by ``every``."""
    embeddings = read_embeddings(spark, tables)
    return nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % every == 0)
    ).neighbours
