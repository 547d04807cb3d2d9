"""Word shingling and a corpus-wide inverted index for finding shingles shared between texts.

A shingle is a 64-bit hash of consecutive words. Postings are shuffled as packed arrays, one row per
batch and bucket, to minimize JVM overhead.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    to_binary_array,
    group_start_mask,
    flatten_text_bytes,
    positions_within_groups,
    mix64,
    slice_texts_by_bytes,
)
from hazecast.llm.steps import pin_and_clean_shuffle, task_count

_SPACE = ord(" ")
_BYTE_NORMALIZATION_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
_BYTE_NORMALIZATION_TABLE[0x09:0x0E] = _SPACE

_WINDOW_BYTES = 1 << 17
_BATCH_BYTES = 4 << 20
_POSTINGS_PER_BUCKET = 1 << 19
# Minimum per-batch document frequency for a shingle to count as a common-shingle candidate.
_LOCAL_REPEATS = 3
_COMMON_COUNT = 500
_MAX_COMMON = 1 << 18
_COMMON_FREQUENCY = 1 << 40
_UNIVERSAL = np.iinfo(np.int64).max
_PREFILTER_MARGIN = Fraction(5, 3)

_POSTING_DTYPES = {
    "shingle": np.int64,
    "digest": np.int64,
    "doc_id": np.int64,
    "size": np.int32,
}
_SHARED_POSTING_DTYPES = _POSTING_DTYPES | {"frequency": np.int64}


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles of ``width`` words.

    A shorter text yields one shingle, or none if it has no words. Words are split on ASCII
    whitespace, and only A to Z are lowercased.
    """
    sets = []
    for row_slice in slice_texts_by_bytes(texts, _WINDOW_BYTES):
        word_hashes, bounds = _hash_words(*flatten_text_bytes(texts[row_slice]))
        word_counts = np.diff(bounds)
        padded = np.insert(word_hashes, np.repeat(bounds[1:], width), 0)
        hashes = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            hashes = mix64(hashes + padded[shift : shift + len(hashes)])
        starts = bounds[:-1] + width * np.arange(len(word_counts))
        for start, size in zip(
            starts, np.maximum(word_counts - width + 1, word_counts > 0)
        ):
            shingles = np.sort(hashes[start : start + size].view(np.int64))
            sets.append(shingles[group_start_mask(shingles)])
    return sets


def compute_shingle_stats(texts: DataFrame, width: int) -> tuple[DataFrame, pa.Table]:
    """Return each row's ``doc_id``, ``sha256`` and set ``size``, plus counts of common shingles.

    The common shingles, capped at the ``_MAX_COMMON`` most frequent, are only used to optimize
    execution and do not affect results.
    """

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bytes(batches):
            digests = batch["digest"].to_numpy()
            _, unique_idx, inverse_idx = np.unique(
                digests, return_index=True, return_inverse=True
            )
            sets = shingle_sets(batch["text"].take(unique_idx), width)
            sizes = np.array([len(shingles) for shingles in sets])[inverse_idx]
            yield pa.record_batch(
                {"id": batch["doc_id"], "sha256": batch["sha256"], "n": sizes}
            )
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            frequent_idx = np.flatnonzero(counts >= _LOCAL_REPEATS)
            null_hashes = pa.nulls(len(frequent_idx), pa.binary())
            yield pa.record_batch(
                {
                    "id": shingles[frequent_idx],
                    "sha256": null_hashes,
                    "n": counts[frequent_idx],
                }
            )

    hashed_texts = texts.withColumn("sha256", F.unhex(F.sha2("text", 256)))
    stats = pin_and_clean_shuffle(
        hashed_texts.mapInArrow(
            compute_batch_stats, "id bigint, sha256 binary, n bigint"
        )
    )
    counts = stats.where(F.isnull("sha256")).groupBy("id").agg(F.sum("n").alias("n"))
    common_shingles = (
        counts.where(F.col("n") >= _COMMON_COUNT)
        .orderBy(F.desc("n"), "id")
        .limit(_MAX_COMMON)
    )
    sizes = stats.where(F.isnotnull("sha256")).toDF("doc_id", "sha256", "size")
    return sizes, common_shingles.toArrow().sort_by("id")


def find_shared_shingles(
    texts: DataFrame,
    sizes: DataFrame,
    common_shingles: pa.Table,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the smallest ``doc_id``, ``size`` and shared ``shingles`` per distinct candidate text.

    Shingles unique to one text cannot produce a match and are omitted. The rest follow one global
    order, rarest first, and ``commonness`` is their mean log frequency. ``sizes`` and
    ``common_shingles`` are the outputs of ``compute_shingle_stats``.

    A text cannot match any other if more than ``1 - threshold`` of its shingles are unique to it.
    A prefilter on part of the hash range prunes most texts, so only the rest are fully indexed.
    """
    sample_fraction = min(1, (1 - threshold) * _PREFILTER_MARGIN)
    hash_cutoff = int(sample_fraction * (2**64 - 2)) - 2**63

    def select_prefix(shingles: np.ndarray) -> tuple[np.ndarray, int]:
        # Add a sentinel shingle to every text so that texts requiring no overlap still pass.
        prefix = np.append(shingles[: shingles.searchsorted(hash_cutoff)], _UNIVERSAL)
        return prefix, max(
            1, len(prefix) - len(shingles) + math.ceil(len(shingles) * threshold)
        )

    def count_postings(df: DataFrame) -> int:
        return df.agg(F.sum("size")).first()[0] or 0

    hot_keys = [
        np.append(common_shingles["id"].to_numpy(), _UNIVERSAL),
        np.append(common_shingles["n"].to_numpy(), 1),
    ]
    hot_keys = texts.sparkSession.sparkContext.broadcast(hot_keys)
    candidates = _filter_by_inverted_index(
        texts,
        width,
        select_prefix,
        Fraction(1),
        int(count_postings(sizes) * sample_fraction),
        hot_keys,
    )
    candidates = pin_and_clean_shuffle(candidates.select("doc_id")).hint("shuffle_hash")
    texts, sizes = (df.join(candidates, "doc_id", "semi") for df in (texts, sizes))
    return pin_and_clean_shuffle(
        _filter_by_inverted_index(
            texts,
            width,
            lambda s: (s, len(s)),
            threshold,
            count_postings(sizes),
            hot_keys,
        )
    )


def _filter_by_inverted_index(
    texts: DataFrame,
    width: int,
    select_shingles: Callable,
    threshold: Fraction,
    n_postings: int,
    hot_keys: Broadcast,
) -> DataFrame:
    """Build an inverted index and keep texts with at least ``threshold * size`` shared shingles.

    For each set, ``select_shingles`` returns the shingles to index and the ``size`` to use.
    Shingles in ``hot_keys`` are known to be shared, so their postings are partitioned by text
    rather than by shingle to avoid skew.
    """
    n_buckets = task_count(texts.sparkSession, n_postings, _POSTINGS_PER_BUCKET)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bytes(batches):
            batch = batch.sort_by([("digest", "ascending"), ("doc_id", "ascending")])
            batch = batch.filter(group_start_mask(batch["digest"].to_numpy()))
            sets, sizes = zip(*map(select_shingles, shingle_sets(batch["text"], width)))
            doc_fields = {
                "digest": batch["digest"],
                "doc_id": batch["doc_id"],
                "size": np.int32(sizes),
            }
            counts = list(map(len, sets))
            fields = {
                name: np.asarray(values).repeat(counts)
                for name, values in doc_fields.items()
            }
            fields["shingle"] = np.concatenate(sets)
            is_common = _lookup_common_counts(fields["shingle"], *hot_keys.value) > 0
            partition_keys = np.where(is_common, fields["digest"], fields["shingle"])
            yield _serialize_buckets(
                fields, _POSTING_DTYPES, partition_keys % n_buckets
            )

    def count_frequencies(bucket: pa.Table) -> pa.Table:
        fields = _count_shared_postings(
            _deserialize_bucket(bucket, _POSTING_DTYPES), hot_keys.value
        )
        partition_keys = mix64(fields["doc_id"].view(np.uint64)).view(np.int64)
        return pa.table(
            _serialize_buckets(
                fields, _SHARED_POSTING_DTYPES, partition_keys % n_buckets
            )
        )

    def group_by_text(bucket: pa.Table) -> pa.Table:
        return _group_shingles_by_text(
            _deserialize_bucket(bucket, _SHARED_POSTING_DTYPES), threshold
        )

    def build_schema(fields: dict) -> str:
        return ", ".join(["bucket int", *(f"{name} binary" for name in fields)])

    return (
        texts.mapInArrow(emit_postings, build_schema(_POSTING_DTYPES))
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(count_frequencies, build_schema(_SHARED_POSTING_DTYPES))
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            group_by_text,
            "doc_id long, size long, commonness double, shingles array<long>",
        )
    )


def _rebatch_by_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts_by_bytes(batch["text"], _BATCH_BYTES)
    )


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes, and each text's first word index followed by the total word count."""
    normalized = np.concatenate(
        [
            np.insert(_BYTE_NORMALIZATION_TABLE[data], offsets, _SPACE),
            np.full(8, _SPACE, "u1"),
        ]
    )
    edges = np.flatnonzero(group_start_mask(normalized == _SPACE))
    starts = edges[1::2]
    lengths = edges[2::2] - edges[1::2]
    # Read each word in 8-byte chunks; its hash is the sum of the position-dependent chunk hashes.
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * positions_within_groups(chunk_counts)
    chunks = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=1)[
        starts.repeat(chunk_counts) + chunk_offsets
    ]
    remaining_bytes = (np.repeat(lengths, chunk_counts) - chunk_offsets).view(np.uint64)
    chunk_hashes = mix64(
        mix64(chunks << 64 - 8 * np.minimum(remaining_bytes, 8)) + remaining_bytes
    )
    word_hashes = np.add.reduceat(chunk_hashes, np.cumsum(chunk_counts) - chunk_counts)
    return word_hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def _lookup_common_counts(
    shingles: np.ndarray, common_shingles: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    idx = np.searchsorted(common_shingles, shingles)
    return np.where(common_shingles[idx] == shingles, counts[idx], 0)


def _count_shared_postings(postings: dict, hot_keys: list[np.ndarray]) -> dict:
    """Deduplicate postings by shingle and text, keep shared shingles, and add their ``frequency``."""
    order = np.argsort(postings["shingle"])
    shingles = postings["shingle"][order]
    is_first = group_start_mask(shingles)
    order = order[
        ~(is_first & np.roll(is_first, -1))
        | (_lookup_common_counts(shingles, *hot_keys) > 0)
    ]
    order = order[
        np.lexsort([postings[name][order] for name in ("doc_id", "digest", "shingle")])
    ]
    order = order[
        group_start_mask(postings["shingle"][order], postings["digest"][order])
    ]

    shingles = postings["shingle"][order]
    lengths = np.diff(np.flatnonzero(group_start_mask(shingles)), append=len(shingles))
    common_counts = _lookup_common_counts(shingles, *hot_keys)
    frequency = np.where(
        common_counts > 0,
        _COMMON_FREQUENCY + common_counts,
        np.repeat(lengths, lengths),
    )
    shared_postings = {
        name: values[order[frequency > 1]] for name, values in postings.items()
    }
    return shared_postings | {"frequency": frequency[frequency > 1]}


def _group_shingles_by_text(postings: dict, threshold: Fraction) -> pa.Table:
    order = np.lexsort(
        [postings[name] for name in ("shingle", "frequency", "digest", "doc_id")]
    )
    shingles, digests, doc_ids, sizes, frequency = (
        postings[name][order] for name in _SHARED_POSTING_DTYPES
    )
    starts = np.flatnonzero(group_start_mask(doc_ids, digests))
    shared_counts = np.diff(starts, append=len(order))
    sizes = sizes[starts].astype(np.int64)
    columns = {
        "doc_id": doc_ids[starts],
        "size": sizes,
        "commonness": np.add.reduceat(np.log(frequency), starts) / sizes,
        "shingles": pa.ListArray.from_arrays(np.append(starts, len(order)), shingles),
    }
    return pa.table(columns).filter(
        shared_counts * threshold.denominator >= sizes * threshold.numerator
    )


def _serialize_buckets(
    fields: dict, dtypes: dict, bucket_ids: np.ndarray
) -> pa.RecordBatch:
    """Serialize the fields named in ``dtypes`` into binary columns, with one row per bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(group_start_mask(bucket_ids[order]))
    bounds = np.append(starts, len(order))
    columns = {name: to_binary_array(fields[name][order], bounds) for name in dtypes}
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int32), **columns}
    )


def _deserialize_bucket(bucket: pa.Table, dtypes: dict) -> dict:
    return {
        name: np.frombuffer(b"".join(bucket[name].to_pylist()), dtypes[name])
        for name in dtypes
    }
