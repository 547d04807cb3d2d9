"""NumPy and Arrow helpers that run on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    values = values + GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def positions_within_groups(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, for consecutive groups of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices totalling under ``limit``, excluding each last item."""
    starts = np.flatnonzero(
        group_start_mask((np.cumsum(sizes, dtype=np.int64) - sizes) // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_texts_by_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Apply ``slice_by_size`` to the byte lengths of non-null texts."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, limit)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their ``len(texts) + 1`` offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into an Arrow binary array at ``offsets``, given in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows``; the last may be smaller."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= min_rows:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def iter_block_probe_batches(
    batches: Iterator[pa.RecordBatch], probe_flag_col: str
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield (build rows, probe rows) batches for each ``block``.

    Input must be sorted by ``block``, then by ``probe_flag_col``. Only the build side is held in
    memory; it is yielded again with each further batch of probe rows.
    """
    build_rows = None
    for batch in batches:
        starts = np.flatnonzero(group_start_mask(np.asarray(batch["block"])))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            rows = batch[start:end]
            n_build = rows[probe_flag_col].false_count
            same_block = (
                build_rows is not None and build_rows["block"][:1] == rows["block"][:1]
            )
            build_rows = (
                pa.concat_batches([build_rows, rows[:n_build]])
                if same_block
                else rows[:n_build]
            )
            yield build_rows, rows[n_build:]
