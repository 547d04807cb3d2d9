"""Exact token counts, with large documents chunked and distributed across tasks."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.corpus import sanitize_text
from hazecast.llm.steps import pin_and_clean_shuffle, task_count
from hazecast.llm.tokenizer import CHUNK_CHARS, GUARD_MARGIN, OVERLAP_CHARS, Tokenizer

_BYTES_PER_TASK = 16 << 20


def count_tokens(
    documents_df: DataFrame,
    tokenizer: Tokenizer,
    chunk_chars: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for the full text of each row.

    Texts longer than one chunk are split into overlapping chunks, encoded in parallel and merged
    where adjacent chunks match (see ``tokenizer``). If a chunk boundary does not align, e.g. within
    a long run of one character, the text is re-encoded, widening that overlap until it aligns.

    Null text is treated as empty and has zero tokens. Null and duplicate IDs are passed through,
    with one output row per input row. Other columns are ignored.
    """
    if not 4 * GUARD_MARGIN <= overlap <= chunk_chars:
        raise ValueError(
            f"the overlap must be between {4 * GUARD_MARGIN} and the size of a chunk"
        )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        token_counts = [
            len(tokenizer.ids(text.as_py(), chunk_chars, overlap)) for text in texts
        ]
        return pa.array(token_counts, pa.int64())

    single_task_cols = (
        "doc_id",
        "n_bytes",
        F.arrow_udf(count_batch_tokens, "bigint")("text").alias("n_tokens"),
    )
    texts_df = documents_df.select("doc_id", sanitize_text().alias("text"))
    texts_df = texts_df.withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    is_long = F.col("n_bytes") > chunk_chars + overlap
    long_df = pin_and_clean_shuffle(
        texts_df.where(is_long).withColumn("row", F.monotonically_increasing_id())
    )
    merged_df = pin_and_clean_shuffle(
        _count_in_chunks(long_df, tokenizer, chunk_chars, overlap)
    )
    aligned_df = long_df.join(merged_df.where("aligned"), "row").select(
        "doc_id", "n_bytes", "n_tokens"
    )
    counts_df = (
        texts_df.where(~is_long).select(*single_task_cols).unionByName(aligned_df)
    )
    misaligned_df = merged_df.where(~F.col("aligned"))
    if misaligned_df.isEmpty():
        return counts_df
    return counts_df.unionByName(
        long_df.join(misaligned_df, "row", "semi").select(*single_task_cols)
    )


def _count_in_chunks(
    texts_df: DataFrame, tokenizer: Tokenizer, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` per ``row``, valid only if all its chunk boundaries are ``aligned``."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_id, text_scalar in zip(batch["row"].to_pylist(), batch["text"]):
                text = text_scalar.as_py()
                starts = range(0, max(1, len(text) - overlap), chunk_chars)
                chunks = [
                    text[start : start + chunk_chars + overlap] for start in starts
                ]
                yield pa.record_batch(
                    {"row": [row_id] * len(starts), "start": starts, "text": chunks}
                )

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        records = []
        for text in chunks:
            chunk = tokenizer.chunk(text.as_py(), 0, chunk_chars + overlap)
            values = (
                len(chunk.ids),
                *chunk.seam(overlap),
                *chunk.seam(chunk_chars + overlap),
            )
            records.append(dict(zip(("all", "first", "head", "last", "tail"), values)))
        return pa.array(records)

    boundary_schema = "all bigint, first bigint, head binary, last bigint, tail binary"
    total_bytes = texts_df.agg(F.sum("n_bytes")).first()[0] or 0
    next_head = F.lead("head").over(Window.partitionBy("row").orderBy("start"))
    token_start = F.when(F.col("start") == 0, 0).otherwise(F.col("first"))
    token_end = F.when(F.isnull(next_head), F.col("all")).otherwise(F.col("last"))
    is_aligned = F.isnull(next_head) | (
        (F.length("tail") > 0) & (F.col("tail") == next_head)
    )
    return (
        texts_df.select("row", "text")
        .mapInArrow(split_into_chunks, "row bigint, start bigint, text string")
        .repartition(
            task_count(texts_df.sparkSession, total_bytes, _BYTES_PER_TASK),
            "row",
            "start",
        )
        .select(
            "row",
            "start",
            F.arrow_udf(encode_chunks, boundary_schema)("text").alias("seams"),
        )
        .select("row", "start", "seams.*")
        .select(
            "row",
            (token_end - token_start).alias("n_tokens"),
            is_aligned.alias("aligned"),
        )
        .groupBy("row")
        .agg(
            F.sum("n_tokens").alias("n_tokens"), F.bool_and("aligned").alias("aligned")
        )
    )
