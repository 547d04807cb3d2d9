"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A corpus-wide suffix array cannot be partitioned across tasks, and building it column by column
would take one round per byte of the longest document. Texts are instead split into short
overlapping segments: runs of sliding windows with the same minimizer (the ``anchor`` column), which
is the smallest k-gram hash in a window. Equal windows have equal minimizers, so every duplicate can
be found among the segments of one minimizer. Those segments are deduplicated and indexed together
by ``collection_bwt``, and the result is exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    group_start_mask,
    flatten_text_bytes,
    positions_within_groups,
    slice_by_size,
    slice_texts_by_bytes,
)
from hazecast.llm.collection_bwt import longest_repeats
from hazecast.llm.steps import pin_and_clean_shuffle, task_count
from hazecast.sources.scratch import create_scratch_folder, temporary_pins

MAX_VARIANTS = 2048

_PORTION_BYTES = 1 << 16
_COLLECTION_BYTES = 1 << 18
_BUCKET_BYTES = 2 << 20
# Each recursion level divides the number of windows that can share a minimizer by this factor.
_NARROWING = 12
# Composite keys for a text and for a distinct segment (a variant).
_TEXT = ["id", "tag"]
_VARIANT = ["anchor", "digest"]


def remove_repeats(
    documents: DataFrame, min_bytes: int = 200, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Matches
    are computed on the original input and never cross document boundaries. For each row, returns
    ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and ``end`` in UTF-8 bytes),
    and the ``kept`` bytes, which may contain partial characters. A null text is treated as empty.
    Ids may be null or duplicated; duplicate rows count as separate occurrences. Other columns are
    ignored.

    To limit skew, a minimizer group with more than ``max_variants`` distinct segments is split
    recursively using longer k-grams.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = documents.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id"),
        F.xxhash64(text).alias("tag"),
        text.alias("text"),
    )
    with temporary_pins() as pin_result:
        spans = _find_repeated_spans(
            texts, min_bytes, math.ceil(min_bytes * 2 / 3), max_variants
        )
        spans_agg = F.collect_set(F.struct("start", "end")).alias("spans")
        spans = pin_result(spans.groupBy(*_TEXT).agg(spans_agg))
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "spans array<struct<start: bigint, end: bigint>>, kept binary"
    )
    return (
        texts.join(spans.hint("shuffle_hash"), _TEXT, "left")
        .select(
            "doc_id",
            F.length("text").cast("bigint").alias("n_bytes"),
            remove_spans_udf("text", "spans"),
        )
        .toDF("doc_id", "n_bytes", "result")
        .select("doc_id", "n_bytes", "result.*")
    )


def _find_repeated_spans(
    texts: DataFrame, window_size: int, max_windows: int, max_variants: int
) -> DataFrame:
    """Return spans covering exactly the duplicate windows, with up to ``max_windows`` per segment."""
    texts = texts.select(*_TEXT, "text")
    segments = _find_shared_segments(texts, window_size, max_windows)
    # If all segments of a shared minimizer are identical, all their windows are duplicates.
    duplicate_spans = segments.where(~F.col("differs")).select(*_TEXT, "start", "end")
    candidates = segments.where("differs")
    variants = _deduplicate_segments(candidates, texts)
    is_skewed = (F.col("siblings") > max_variants) & F.lit(max_windows > 1)
    n_skewed, size = variants.agg(F.count_if(is_skewed), F.sum("length")).first()

    matches = _find_repeated_runs(
        variants.where(~is_skewed), window_size, size or 0
    ).unionByName(
        variants.where("copies > 1").selectExpr(
            *_VARIANT, "0L AS first", "length AS last"
        )
    )
    if n_skewed:
        skewed_variants = (
            variants.where(is_skewed).select(*_VARIANT, "text").toDF(*_TEXT, "text")
        )
        skewed_matches = _find_repeated_spans(
            skewed_variants,
            window_size,
            max(1, max_windows // _NARROWING),
            max_variants,
        )
        matches = matches.unionByName(skewed_matches.toDF(*_VARIANT, "first", "last"))
    matched_segments = candidates.join(pin_and_clean_shuffle(matches), _VARIANT)
    return duplicate_spans.union(
        matched_segments.selectExpr(*_TEXT, "start + first", "start + last")
    )


def _find_shared_segments(
    texts: DataFrame, window_size: int, max_windows: int
) -> DataFrame:
    """Return the segments whose minimizer occurs more than once.

    ``differs`` flags minimizers that have multiple distinct segments or a periodic one.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch["text"], _PORTION_BYTES):
                yield from _split_into_segments(
                    batch[row_slice], window_size, max_windows
                )

    schema = "id long, tag long, start long, end long, anchor long, digest long, periodic boolean"
    needs_indexing = F.bool_or("periodic") | (F.min("digest") < F.max("digest"))
    with temporary_pins() as pin_result:
        segments = pin_and_clean_shuffle(texts.mapInArrow(segment_batches, schema))
        minimizer_stats = segments.groupBy("anchor").agg(
            needs_indexing.alias("differs"), F.count("*").alias("n")
        )
        shared_minimizers = pin_and_clean_shuffle(
            minimizer_stats.where("differs OR n > 1").drop("n")
        )
        return pin_and_clean_shuffle(
            segments.drop("periodic").join(
                shared_minimizers.hint("shuffle_hash"), "anchor"
            ),
            pin_result,
        )


def _deduplicate_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its ``text``.

    ``copies`` counts its occurrences, and ``siblings`` counts its minimizer's distinct segments.
    """
    first_location = F.min(
        F.struct(*_TEXT, "start", (F.col("end") - F.col("start")).alias("length"))
    )
    variants = pin_and_clean_shuffle(
        segments.groupBy(*_VARIANT).agg(
            F.count("*").alias("copies"), first_location.alias("place")
        )
    ).select(*_VARIANT, "copies", "place.*")
    variant_counts = variants.groupBy("anchor").agg(F.count("*").alias("siblings"))
    variants_agg = F.collect_list(
        F.struct(*_VARIANT, "copies", "siblings", "start", "length")
    )
    variants_by_text = (
        variants.join(pin_and_clean_shuffle(variant_counts), "anchor")
        .groupBy(*_TEXT)
        .agg(variants_agg.alias("wanted"))
    )
    segment_text = F.substr(
        "text", (F.col("start") + 1).cast("int"), F.col("length").cast("int")
    )
    # Referencing the text column here makes Spark load it once instead of copying it per segment.
    exploded_variants = F.inline(F.when(F.length("text") > 0, F.col("wanted")))
    return pin_and_clean_shuffle(
        texts.join(pin_and_clean_shuffle(variants_by_text).hint("shuffle_hash"), _TEXT)
        .select("text", exploded_variants)
        .select(*_VARIANT, "copies", "siblings", "length", segment_text.alias("text"))
        .distinct()
    )


def _find_repeated_runs(variants: DataFrame, window_size: int, size: int) -> DataFrame:
    """Return runs of duplicate windows in distinct segments as ``[first, last)`` byte ranges."""
    spark = variants.sparkSession
    # Tasks access the scratch directory through Arrow, which uses s3:// instead of Hadoop's s3a://.
    scratch_uri = create_scratch_folder(spark).uri().replace("s3a://", "s3://", 1)

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        partition = pa.concat_batches(batches).sort_by("anchor")
        starts = np.flatnonzero(group_start_mask(partition["anchor"].to_numpy()))
        sizes = np.add.reduceat(partition["length"].to_numpy(), starts)
        bounds = [*starts, len(partition)]
        collections = [
            partition[bounds[group_slice.start] : bounds[group_slice.stop]].sort_by(
                [("length", "descending")]
            )
            for group_slice in slice_by_size(sizes, _COLLECTION_BYTES)
        ]
        strings = [collection["text"].to_pylist() for collection in collections]
        for repeat_lengths, collection in zip(
            longest_repeats(strings, window_size, scratch_uri), collections
        ):
            row_idx, edges = np.nonzero(
                np.diff(repeat_lengths >= window_size, prepend=False, append=False)
            )
            matches = (
                collection.select(_VARIANT)
                .take(row_idx[::2])
                .append_column("first", edges[::2])
            )
            yield matches.append_column("last", edges[1::2] + window_size - 1)

    return (
        variants.select(*_VARIANT, "length", "text")
        .repartition(task_count(spark, size, _BUCKET_BYTES), "anchor")
        .mapInArrow(
            find_partition_repeats, "anchor long, digest long, first long, last long"
        )
    )


def _split_into_segments(
    texts: pa.RecordBatch, window_size: int, max_windows: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments of at most ``max_windows`` windows that share a minimizer.

    Each window belongs to exactly one segment.
    """
    data, offsets = flatten_text_bytes(texts["text"])
    chunk_bounds = [
        0,
        *range(offsets[-2] + 16 * _PORTION_BYTES, len(data), 16 * _PORTION_BYTES),
        len(data),
    ]
    for chunk_start, chunk_end in zip(chunk_bounds, chunk_bounds[1:]):
        chunk = data[chunk_start : chunk_end + window_size - 1].tobytes()
        if len(chunk) < window_size:
            continue
        minimizers = _compute_minimizers(
            np.frombuffer(chunk, np.uint8), window_size, max_windows
        )
        is_start = group_start_mask(minimizers)
        # Also start a segment at the start of each text and where windows begin to cross its end.
        boundaries = np.append(offsets, offsets - window_size + 1) - chunk_start
        is_start[boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]] = True
        starts = np.flatnonzero(is_start)
        segment_counts = -(-np.diff(starts, append=len(minimizers)) // max_windows)
        starts = np.repeat(
            starts, segment_counts
        ) + max_windows * positions_within_groups(segment_counts)
        ends = np.append(starts[1:], len(minimizers)) + window_size - 1
        text_idx = np.searchsorted(offsets, chunk_start + starts, "right") - 1
        is_in_bounds = chunk_start + ends <= offsets[text_idx + 1]
        starts, ends, text_idx = (
            starts[is_in_bounds],
            ends[is_in_bounds],
            text_idx[is_in_bounds],
        )

        segments = [
            chunk[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        # If a segment has two equal windows, the overlap of all its windows occurs again within it.
        is_periodic = [
            s.find(s[-window_size:window_size], len(s) - window_size + 1) >= 0
            for s in segments
        ]
        yield pa.record_batch(
            {
                **{name: texts[name].take(text_idx) for name in _TEXT},
                "start": chunk_start + starts - offsets[text_idx],
                "end": chunk_start + ends - offsets[text_idx],
                "anchor": minimizers[starts].view(np.int64),
                "digest": np.fromiter(
                    map(xxhash.xxh3_64_intdigest, segments), "u8"
                ).view(np.int64),
                "periodic": np.array(is_periodic, bool),
            }
        )


def _compute_minimizers(
    data: np.ndarray, window_size: int, n_kgrams: int
) -> np.ndarray:
    """Return each window's smallest k-gram hash, where k is ``window_size - n_kgrams + 1`` bytes."""
    hashes = data.astype(np.uint64) * GOLDEN_RATIO_64
    covered = 1
    while covered < window_size - n_kgrams + 1:
        step = min(covered, window_size - n_kgrams + 1 - covered)
        mixed = hashes[:-step] >> 29
        mixed ^= hashes[:-step]
        mixed *= GOLDEN_RATIO_64
        mixed += hashes[step:]
        hashes, covered = mixed, covered + step
    covered = 1
    while covered < n_kgrams:
        step = min(covered, n_kgrams - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans, and keep the bytes outside them."""
    data, offsets = flatten_text_bytes(texts)
    text_idx, flat_spans = spans.value_parent_indices().to_numpy(), spans.flatten()
    # Pad each text by one position so that spans from adjacent texts are never merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = (
        np.sort(field.to_numpy() + padded_offsets[text_idx])
        for field in flat_spans.flatten()
    )
    is_first = starts > np.append(-1, ends)[:-1]
    text_idx = text_idx[is_first]
    edges = np.array([starts[is_first], ends[np.roll(is_first, -1)]]) - text_idx

    list_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
    merged_spans = pa.StructArray.from_arrays(
        list(edges - offsets[text_idx]), ["start", "end"]
    )
    lengths = np.diff(edges.T.ravel(), prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    remaining_bytes = to_binary_array(
        data[keep_mask], offsets - np.append(0, np.cumsum(lengths[1::2]))[list_offsets]
    )
    results = [pa.ListArray.from_arrays(list_offsets, merged_spans), remaining_bytes]
    return pa.StructArray.from_arrays(results, ["spans", "kept"])
