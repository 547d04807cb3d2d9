"""Document fingerprinting based on locally consistent parsing.

A text's bytes are recursively grouped into phrases to form a parse tree, and each phrase is
identified by a hash of its children. Phrase boundaries are chosen by deterministic coin tossing
(Cole and Vishkin, 1986) from only a few neighbouring hashes, so a passage parses identically at
any offset, except for a few phrases per level at its ends (Cormode and Muthukrishnan, 2007).

A fingerprint is the root hash plus a bottom-k sketch of the longer phrases' hashes. The sketch is
a uniform sample, used to estimate the Jaccard similarity of two texts' phrase sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    group_start_mask,
    flatten_text_bytes,
    positions_within_groups,
    mix64,
    slice_texts_by_bytes,
)
from hazecast.llm.corpus import sanitize_text

SAMPLE_SIZE = 64

# Four rounds reduce 64-bit hashes to six labels, so no phrase has more than twelve children.
_COIN_TOSS_ROUNDS = 4
_POSITION_MULTIPLIERS = mix64(np.arange(16, dtype=np.uint64)) | 1
_BYTE_HASHES = mix64(np.arange(256, 512, dtype=np.uint64))
_PORTION_BYTES = 1 << 18
_SECTION_BYTES = 1 << 20


def fingerprint(
    text: Column | str, sketch_size: int = SAMPLE_SIZE, min_phrase_bytes: int = 12
) -> Column:
    """Fingerprint a text as hexadecimal ``root:hash-hash-...``, with up to ``sketch_size`` hashes.

    Phrases shorter than ``min_phrase_bytes`` are excluded, as unrelated texts share many of them.
    Equal texts have equal fingerprints, and null is treated as an empty string. To bound memory,
    a text is parsed in 1 MiB sections, all of which contribute to the fingerprint.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = []
        for chunk in slice_texts_by_bytes(texts, _PORTION_BYTES):
            fingerprints += _compute_fingerprints(
                *flatten_text_bytes(texts[chunk]), sketch_size, min_phrase_bytes
            )
        return pa.array(fingerprints, pa.string())

    return F.arrow_udf(fingerprint_batch, "string")(sanitize_text(text))


def fingerprint_similarity(
    left: Column | str, right: Column | str, sketch_size: int = SAMPLE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from their fingerprints."""
    left_hashes, right_hashes = (
        F.split(F.substring_index(side, ":", -1), "-") for side in (left, right)
    )
    union_sketch = F.slice(
        F.sort_array(F.array_union(left_hashes, right_hashes)), 1, sketch_size
    )
    shared_hashes = F.array_intersect(
        F.array_intersect(left_hashes, right_hashes), union_sketch
    )
    return F.array_size(shared_hashes) / F.array_size(union_sketch)


def parse_phrases(
    data: np.ndarray, text_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Parse concatenated texts and yield (text IDs, hashes, byte lengths, root mask) per level."""
    hashes = _BYTE_HASHES[data]
    lengths = np.ones(len(data), np.int32)
    while len(hashes):
        # Coin tossing requires adjacent values to differ, so collapse each run into one hash.
        run_starts = np.flatnonzero(group_start_mask(hashes, text_ids))
        run_lengths = np.diff(run_starts, append=len(hashes))
        hashes = hashes[run_starts]
        text_ids = text_ids[run_starts]
        lengths = lengths[run_starts] * run_lengths
        repeated = np.flatnonzero(run_lengths > 1)
        hashes[repeated] = mix64(
            hashes[repeated] + run_lengths[repeated].view(np.uint64)
        )

        starts = np.flatnonzero(_phrase_start_mask(hashes, group_start_mask(text_ids)))
        weights = _POSITION_MULTIPLIERS[
            positions_within_groups(np.diff(starts, append=len(hashes)))
        ]
        hashes = mix64(np.add.reduceat(hashes * weights, starts))
        text_ids = text_ids[starts]
        lengths = np.add.reduceat(lengths, starts)
        is_first = group_start_mask(text_ids)
        is_root = is_first & np.roll(is_first, -1)
        yield text_ids, hashes, lengths, is_root
        hashes = hashes[~is_root]
        text_ids = text_ids[~is_root]
        lengths = lengths[~is_root]


def _phrase_start_mask(hashes: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Flag phrase starts: each text's first position and local maxima of the coin-toss labels."""
    labels = hashes
    text_starts = np.flatnonzero(is_first)
    for _ in range(_COIN_TOSS_ROUNDS):
        # Relabel with the index and value of the lowest bit that differs from the left neighbour.
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)
    is_local_max = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    return is_first | (is_local_max & ~np.roll(is_first, 1) & ~np.roll(is_first, -1))


def _compute_fingerprints(
    data: np.ndarray, offsets: np.ndarray, sketch_size: int, min_phrase_bytes: int
) -> list[str]:
    n_texts = len(offsets) - 1
    roots = np.zeros(n_texts, np.uint64)
    sketch = np.empty(0, np.uint64)
    # Only the last text in a chunk can be longer than a section.
    section_bounds = [
        0,
        *range(offsets[-2] + _SECTION_BYTES, len(data), _SECTION_BYTES),
        len(data),
    ]
    for start, end in zip(section_bounds, section_bounds[1:]):
        byte_text_ids = np.repeat(
            np.arange(n_texts, dtype=np.int32), np.diff(offsets.clip(start, end))
        )
        keys = [sketch]
        for text_ids, hashes, lengths, is_root in parse_phrases(
            data[start:end], byte_text_ids
        ):
            roots[text_ids[is_root]] = mix64(roots[text_ids[is_root]]) ^ hashes[is_root]
            eligible = np.flatnonzero(is_root | (lengths >= min_phrase_bytes))
            keys.append(
                text_ids[eligible].astype(np.uint64) << 32 | hashes[eligible] >> 32
            )
        sketch = np.sort(np.concatenate(keys))
        sketch = sketch[group_start_mask(sketch)]
        sketch = sketch[
            positions_within_groups(np.bincount((sketch >> 32).view(np.int64)))
            < sketch_size
        ]
    byte_offsets = 4 * np.searchsorted(
        sketch >> 32, np.arange(n_texts + 1, dtype=np.uint64)
    )
    packed = sketch.astype(">u4").tobytes()
    return [
        f"{root:016x}:{packed[start:end].hex('-', 4)}"
        for root, start, end in zip(roots.tolist(), byte_offsets, byte_offsets[1:])
    ]
