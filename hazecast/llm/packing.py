"""Bulk-synchronous best-fit bin packing of token sequences.

Each round range-sorts pending pieces (by length) and open sequences (by free space) together,
largest first. Matching works like bracket matching, with sequences as opening brackets and pieces
as closing ones: a piece gets the tightest-fitting sequence not taken by a larger piece, and ties
are resolved by rank. Matched rows are adjacent within a nesting level, and a row's level is derived
from its position and the row count per size. All levels can therefore be processed in parallel,
each with at most two rows per size. Free space is then updated, full sequences are closed, and the
next round starts.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.arrays import positions_within_groups, slice_texts_by_bytes
from hazecast.llm.corpus import sanitize_text
from hazecast.llm.steps import (
    long_array_literal,
    range_sort_and_count,
    pin_and_clean_shuffle,
)
from hazecast.llm.tokenizer import Tokenizer

CAPACITY = 1024

_PORTION_BYTES = 4 << 20
# Pieces up to this fraction of the capacity are merged pairwise if they would otherwise stay
# pending for more than _PATIENCE rounds.
_SMALL_SIZE_FRACTION = 1 / 16
_PATIENCE = 3


def tokenize_and_split(
    documents: DataFrame, tokenizer: Tokenizer, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids`` as
    little-endian unsigned 32-bit integers. Only a document's first piece can be shorter than
    ``capacity``. A null or empty text yields only ``eos_id``. Each row is treated as a separate
    document, even if its id is null or duplicated. Other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch["text"], _PORTION_BYTES):
                token_ids = [
                    tokenizer.ids(text.as_py()) for text in batch["text"][row_slice]
                ]
                yield _build_piece_batch(
                    batch["doc_id"][row_slice], token_ids, eos_id, capacity
                )

    return documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Bin-pack rows by ``length`` into sequences of at most ``capacity`` tokens.

    Returns all rows and columns, adding or replacing ``sequence_id`` and ``offset``. Pieces are
    contiguous within a sequence. Duplicate rows are packed separately, and ties are broken by row
    hash. Rows with a null or zero length use no space and get null in both columns. A negative
    length or one above the capacity raises an error.
    """
    pieces_with_id = pin_and_clean_shuffle(
        pieces.select(
            F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")
        )
    )
    length = F.col("row.length").cast("int")
    length = F.when(length.between(1, capacity), length).otherwise(
        F.raise_error(F.lit(f"lengths must be from 0 to {capacity}"))
    )
    # A group of pieces is either pending (``waits``) or an open sequence. Pieces longer than half
    # the capacity cannot share a sequence, so each opens its own.
    groups = pieces_with_id.where(F.col("row.length") != 0).select(
        "id",
        F.xxhash64("row").alias("tie"),
        length.alias("length"),
        (2 * length <= capacity).alias("waits"),
        F.array(F.struct("id", length.alias("length"))).alias("members"),
    )
    size, sequences = _required_or_free_space(capacity), []
    sort_keys = size.desc(), "waits", "tie", "id"
    while True:
        groups, group_counts = range_sort_and_count(
            groups, sort_keys, by=(size, "waits")
        )
        histograms = np.zeros((2, capacity + 1), np.int64)
        for (group_size, is_pending), count in group_counts.items():
            histograms[int(is_pending), group_size] = count
        if not histograms[1].any():
            break
        is_active = size >= int(np.flatnonzero(histograms[1])[0])
        sequences.append(groups.where(~is_active))
        groups = _run_packing_round(groups.where(is_active), *histograms)
        if _is_last_round(*histograms):
            break

    sequences = (df.select("id", "members") for df in (*sequences, groups))
    placements = _explode_placements(reduce(DataFrame.union, sequences))
    passthrough_fields = F.col("row").dropFields("sequence_id", "offset")
    return (
        pieces_with_id.join(placements, "id", "left")
        .select(passthrough_fields.alias("row"), "sequence_id", "offset")
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and piece start ``offsets`` for each ``sequence_id``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    token_ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("ids"), pieces["offset"].alias("offsets")
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: list[np.ndarray], eos_id: int, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.array([len(tokens) + 1 for tokens in token_ids])
    flat_ids = np.insert(
        np.concatenate(token_ids), np.cumsum(doc_lengths - 1), eos_id
    ).astype("<u4")
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_idx = positions_within_groups(piece_counts)
    ends = ((doc_lengths - 1) % capacity + 1)[doc_idx] + piece_idx * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": [
                piece.tobytes() for piece in np.split(flat_ids, np.cumsum(lengths)[:-1])
            ],
        }
    )


def _required_or_free_space(capacity: int) -> Column:
    """Return the space required by a pending group, or the free space in an open sequence."""
    return F.when(F.col("waits"), F.col("length")).otherwise(capacity - F.col("length"))


def _run_packing_round(
    groups: DataFrame, gap_counts: np.ndarray, pending_counts: np.ndarray
) -> DataFrame:
    """Run one best-fit round over sorted ``groups``.

    ``gap_counts`` is a histogram of open sequences by free space, and ``pending_counts`` is a
    histogram of pending groups by length.
    """
    capacity = len(gap_counts) - 1
    is_pending = F.col("waits")
    run_deltas = np.column_stack([gap_counts, -pending_counts])[::-1].ravel()
    run_idx = 2 * (capacity - _required_or_free_space(capacity)) + is_pending.cast(
        "int"
    )
    rank = (
        F.col("position")
        - long_array_literal(np.cumsum(abs(run_deltas)) - abs(run_deltas))[run_idx]
    )
    level = long_array_literal(np.cumsum(run_deltas) - run_deltas)[run_idx] + F.when(
        is_pending, -rank
    ).otherwise(rank + 1)

    # Unmatched groups are the first rows of levels 0, -1, -2 and so on, largest first.
    n_new_sequences = _min_additional_sequences(gap_counts, pending_counts)
    small_threshold = int(capacity * _SMALL_SIZE_FRACTION)
    n_usable_gaps = (
        gap_counts[np.flatnonzero(pending_counts)[0] :].sum() + n_new_sequences
    )
    has_backlog = bool(
        pending_counts[: small_threshold + 1].sum() > _PATIENCE * n_usable_gaps
    )

    gap_id = F.when(
        is_pending,
        F.lag("id").over(Window.partitionBy("pair", "level").orderBy("position")),
    )
    is_still_pending = (
        is_pending & F.isnull("gap") & (F.col("level") <= -n_new_sequences)
    )
    should_merge = (
        is_still_pending & (F.col("length") <= small_threshold) & F.lit(has_backlog)
    )
    return (
        groups.withColumns({"level": level, "pair": F.shiftright(level, 1)})
        .repartition("pair")
        .withColumn("gap", gap_id)
        .groupBy("pair", F.when(~should_merge, F.coalesce("gap", "id")).alias("target"))
        .agg(
            F.min("id").alias("id"),
            F.min("tie").alias("tie"),
            F.sum("length").cast("int").alias("length"),
            F.bool_and(is_still_pending).alias("waits"),
            F.flatten(F.collect_list("members")).alias("members"),
        )
        .drop("pair", "target")
    )


def _is_last_round(gap_counts: np.ndarray, pending_counts: np.ndarray) -> bool:
    """Return whether every unmatched group opens a new sequence, leaving none pending."""
    return np.cumsum(
        (pending_counts - gap_counts)[::-1]
    ).max() <= _min_additional_sequences(gap_counts, pending_counts)


def _min_additional_sequences(
    gap_counts: np.ndarray, pending_counts: np.ndarray
) -> int:
    """Return a lower bound on the number of additional sequences any packing needs.

    Computes a bound for the groups at or above each size, and takes the maximum.
    """
    capacity, lower_bound = len(gap_counts) - 1, 0
    for size in np.flatnonzero(pending_counts):
        sizes = np.arange(size, capacity + 1)
        excess_length = (pending_counts[size:] - gap_counts[size:]) @ sizes
        excess_count = (pending_counts[size:] - gap_counts[size:]) @ (sizes // size)
        lower_bound = max(
            lower_bound,
            -(-excess_length // capacity),
            -(-excess_count // (capacity // size)),
        )
    return int(lower_bound)


def _explode_placements(sequences: DataFrame) -> DataFrame:
    offsets = F.aggregate(
        F.col("members")["length"],
        long_array_literal([0]),
        lambda acc, length: F.array_append(acc, F.element_at(acc, -1) + length),
    )
    return (
        sequences.select(
            F.col("id").alias("sequence_id"), F.sort_array("members").alias("members")
        )
        .select(
            "sequence_id", offsets.alias("offsets"), F.col("members")["id"].alias("ids")
        )
        .select(
            "sequence_id",
            F.inline(F.arrays_zip("ids", "offsets")).alias("id", "offset"),
        )
    )
