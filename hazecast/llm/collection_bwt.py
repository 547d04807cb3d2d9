"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) arrays of string collections.

Implements the column-wise construction of Bauer, Cox, Rosone and Sciortino (2012). Strings are
scanned right to left. Each iteration inserts one more suffix per string: its position comes from
the previous suffix's by LF mapping, and its LCP values with its new neighbours from range minima
of the old LCP array. The partial arrays are spilled to a file that each iteration reads
sequentially while writing the next, so only one collection's arrays are in memory at a time.
"""

import uuid
from collections.abc import Iterator

import numpy as np
from pyarrow import fs


class CollectionBWT:
    """BWT and LCP builder for strings sorted longest first, with LCP values capped at ``max_lcp``.

    A string becomes active when the remaining iterations equal its length, so all finish together.
    """

    def __init__(self, strings: list[bytes], max_lcp: int):
        self._lengths = np.array([len(string) for string in strings])
        width = len(strings[0]) + 1
        padded = b"".join((b"\0" + string).ljust(width) for string in strings)
        # Row c holds the BWT entries (preceding symbols) of the suffixes that start at offset c.
        self._columns = np.frombuffer(padded, np.uint8).reshape(-1, width).T.copy()
        self._limit = max_lcp
        self.prefix_type = np.min_scalar_type(max_lcp + 1)
        # Sorted BWT rows of the most recently inserted suffixes, and their string IDs.
        self._rows = self._owners = np.empty(0, np.int64)
        self.size = 0

    def insert(
        self, column: int, bwt: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Insert the suffixes starting at ``column`` and return the updated BWT and LCP arrays."""
        if column >= len(self._columns):
            return bwt, lcp
        new_ids = np.arange(len(self._rows), np.count_nonzero(self._lengths >= column))
        n_active = len(self._rows) + len(new_ids)
        is_latest = np.zeros(len(bwt), bool)
        is_latest[self._rows] = True
        # After the empty suffixes, the i-th suffix is the one that extends row source_rows[i].
        source_rows = np.argsort(bwt, kind="stable")
        ranks = np.flatnonzero(is_latest.take(source_rows))
        string_ids = self._owners[np.argsort(bwt[self._rows], kind="stable")]
        self._rows, self._owners = np.append(new_ids, n_active + ranks), np.append(
            new_ids, string_ids
        )

        self.size += n_active
        is_existing = np.ones(self.size, bool)
        is_existing[self._rows] = False
        new_bwt = np.empty(self.size, np.uint8)
        new_lcp = np.zeros(self.size, self.prefix_type)
        new_bwt[is_existing], new_lcp[is_existing] = bwt, lcp
        new_bwt[self._rows] = self._columns[column, self._owners]

        affected = np.append(ranks[ranks > 0], ranks[ranks + 1 < len(bwt)] + 1)
        affected = affected[
            bwt[source_rows[affected - 1]] == bwt[source_rows[affected]]
        ]
        # Sort descending so reduceat does no work between consecutive ranges.
        affected = affected[np.argsort(-source_rows[affected - 1])]
        ranges = np.column_stack(
            [source_rows[affected - 1], source_rows[affected]]
        ).ravel()
        range_minima = np.minimum.reduceat(np.roll(lcp, -1), ranges)[::2]
        new_lcp[n_active + affected] = np.minimum(range_minima + 1, self._limit)
        return new_bwt, new_lcp

    def longest_repeats(self, bwt: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return the length of the longest repeated substring at each offset of each string.

        ``bwt`` and ``lcp`` must be fully built.
        """
        n_strings = len(self._lengths)
        symbols = bwt.astype(np.uint16)
        symbols[self._rows] = 256
        lf_mapping = np.empty(len(bwt), np.int64)
        lf_mapping[np.argsort(symbols, kind="stable")] = n_strings + np.arange(len(bwt))
        match_lengths = np.maximum(lcp, np.roll(lcp, -1))
        repeats = np.zeros((n_strings, self._lengths[0]), self.prefix_type)
        rows = np.arange(n_strings)
        for length in range(1, self._lengths[0] + 1):
            string_ids = np.flatnonzero(self._lengths >= length)
            rows = lf_mapping[rows[string_ids]]
            repeats[string_ids, self._lengths[string_ids] - length] = match_lengths[
                rows
            ]
        return repeats


def longest_repeats(
    string_lists: list[list[bytes]], max_lcp: int, spill_uri: str
) -> Iterator[np.ndarray]:
    """Yield ``CollectionBWT.longest_repeats`` for each list, spilling under ``spill_uri``."""
    collections = [CollectionBWT(strings, max_lcp) for strings in string_lists]
    max_length = max(len(strings[0]) for strings in string_lists)
    filesystem, spill_dir = fs.FileSystem.from_uri(f"{spill_uri}/{uuid.uuid4().hex}")

    def read_spill(
        column: int,
    ) -> Iterator[tuple[CollectionBWT, np.ndarray, np.ndarray]]:
        with filesystem.open_input_stream(f"{spill_dir}/{column}") as file:
            for collection in collections:
                bwt = np.frombuffer(file.read(collection.size), np.uint8)
                lcp = file.read(collection.size * collection.prefix_type.itemsize)
                yield collection, bwt, np.frombuffer(lcp, collection.prefix_type)

    filesystem.create_dir(spill_dir)
    try:
        filesystem.open_output_stream(f"{spill_dir}/{max_length + 1}").close()
        for column in range(max_length, -1, -1):
            with filesystem.open_output_stream(f"{spill_dir}/{column}") as file:
                for collection, bwt, lcp in read_spill(column + 1):
                    file.writelines(collection.insert(column, bwt, lcp))
            filesystem.delete_file(f"{spill_dir}/{column + 1}")
        for collection, bwt, lcp in read_spill(0):
            yield collection.longest_repeats(bwt, lcp)
    finally:
        filesystem.delete_dir(spill_dir)
