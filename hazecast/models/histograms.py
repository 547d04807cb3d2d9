"""Histogram building and split finding for one training pass, run inside Spark tasks.

Each task sums the residuals of its binned rows by tree node and split candidate. The histograms
are merged across tasks, and the merged histogram determines each node's split.

Candidates are indexed in order: first every bin of every feature (``value <= bin``), then every
category code (``value != code``), which is equivalent to splitting on its one-hot indicator.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRAIN, WATCH = 1, 2
TIE_TOLERANCE = 1e-9
GAIN_NOISE_FLOOR = 1e-12
FEATURE_SHARD = -1

_JOINT_DEPTH = 12
_BUNDLE_CELLS = 512
_EPSILON = sys.float_info.epsilon
_POSITIONS = np.arange(256, dtype=np.uint8)

Splits = tuple[int | None, ...]


class Block(NamedTuple):
    """A batch of binned rows for one model; ``codes[members]`` gives each row's category code."""

    bins: list[np.ndarray]
    label: np.ndarray
    role: np.ndarray
    codes: np.ndarray
    members: np.ndarray


class PassRequest(NamedTuple):
    """The parameters of a training pass for one model.

    ``starts`` holds the first candidate index of each feature, then that of the categories.
    Trees are stored as selected candidates in heap order. ``base`` and the ``finished`` trees have
    not yet been subtracted from the blocks' labels. The pass computes the next level of the
    ``growing`` tree, if any. If ``scanned`` is set, only those frontier nodes are aggregated; see
    ``derive_sibling_histograms``. If ``offsets`` is set, the root is derived from only some leaves
    of the ``previous`` tree; see ``derive_next_root_histogram``.
    """

    starts: np.ndarray
    n_codes: int
    category_shards: int
    base: float
    finished: list[Splits]
    leaf_values: list[np.ndarray]
    growing: Splits | None
    l2: float
    min_leaf_rows: int
    symmetric: bool
    previous: tuple[Splits, np.ndarray] | None = None
    scanned: np.ndarray | None = None
    offsets: np.ndarray | None = None


class Histogram(NamedTuple):
    """Residual sums (index 0) and row counts (index 1) of the current tree's frontier nodes.

    ``cells`` holds them by node and by entry of ``candidates``, ``totals`` by node. ``moments``
    holds the residual count, sum and sum of squares for training and validation (``WATCH``) rows.
    """

    candidates: np.ndarray
    cells: np.ndarray
    totals: np.ndarray
    moments: np.ndarray


def compute_residuals(block: Block, request: PassRequest) -> np.ndarray:
    """Return the block's labels minus the base score and the finished trees' predictions."""
    residual = block.label - request.base
    # Evaluate several trees at once using a lookup table of all their leaf combinations.
    batch_size = _JOINT_DEPTH // max(map(len, request.finished), default=1).bit_length()
    for start in range(0, len(request.finished), batch_size):
        joint_idx = np.zeros(len(residual), np.uint16)
        for splits in request.finished[start : start + batch_size]:
            joint_idx = joint_idx * (len(splits) + 1) + _route_rows(
                block, request.starts, splits
            )
        leaf_sums = reduce(
            np.add.outer, request.leaf_values[start : start + batch_size]
        )
        residual -= leaf_sums.take(joint_idx.astype(np.intp))
    return residual


def build_block_histogram(block: Block, request: PassRequest) -> Histogram:
    """Build one block's histogram. The block is not mutated, so it can be reloaded if lost."""
    candidates = np.arange(request.starts[-1])
    if request.category_shards:
        # The last code is reserved for unknown values and has no one-hot indicator.
        known_codes = block.codes[block.codes < request.n_codes]
        candidates = np.append(candidates, request.starts[-1] + known_codes)

    if request.offsets is None:
        splits = request.growing or ()
        scanned = (
            np.arange(len(splits) + 1) if request.scanned is None else request.scanned
        )
        train_block, nodes = _select_training_rows(
            block, request.starts, splits, scanned
        )
        residual = compute_residuals(train_block, request)
        n_nodes = len(scanned)
    else:
        scanned = np.flatnonzero(request.offsets)
        train_block, nodes = _select_training_rows(
            block, request.starts, request.previous[0], scanned
        )
        residual = request.offsets[scanned].take(nodes)
        n_nodes = 1

    moments = np.zeros((2, 3))
    if request.scanned is None:
        moments[0] = _compute_moments(residual)
        if len(validation_rows := np.flatnonzero(block.role == WATCH)):
            moments[1] = _compute_moments(
                compute_residuals(_take_rows(block, validation_rows), request)
            )

    cells = np.zeros((2, 0, len(candidates)))
    if request.growing is not None:
        cells = _aggregate_level_cells(train_block, request, residual, nodes, n_nodes)
        cells = cells[:, :, : len(candidates)]
    return Histogram(
        candidates, cells, cells[:, :, : request.starts[1]].sum(axis=2), moments
    )


def smaller_children(splits: np.ndarray) -> np.ndarray:
    """Return the index of the child with fewer rows for each node from ``find_best_splits``."""
    return 2 * np.arange(len(splits)) + (splits[:, 5] < splits[:, 3])


def derive_sibling_histograms(
    children: Histogram, scanned: np.ndarray, parents: Histogram
) -> Histogram:
    """Complete a level by histogram subtraction: sibling = parent - ``scanned`` child."""

    def fill_siblings(child_sums: np.ndarray, parent_sums: np.ndarray) -> np.ndarray:
        sums = np.repeat(parent_sums - child_sums, 2, axis=1)
        sums[:, scanned] = child_sums
        sums[0, sums[1] == 0] = 0
        return sums

    return parents._replace(
        cells=fill_siblings(children.cells, parents.cells),
        totals=fill_siblings(children.totals, parents.totals),
    )


def leaf_offsets(splits: np.ndarray, leaf_values: np.ndarray) -> np.ndarray:
    """Return each leaf's value minus that of the leaf with more rows in its sibling pair.

    ``splits`` is the output of ``find_best_splits`` for the level above the leaves.
    """
    return leaf_values - leaf_values[smaller_children(splits) ^ 1].repeat(2)


def update_moments(
    moments: np.ndarray, splits: np.ndarray, leaf_values: np.ndarray
) -> np.ndarray:
    """Return the training residual moments after subtracting the leaf values below ``splits``."""
    sums, counts = splits[:, 2:].reshape(-1, 2).T
    return moments - [
        0,
        leaf_values @ counts,
        leaf_values @ (2 * sums - leaf_values * counts),
    ]


def derive_next_root_histogram(
    offsets: Histogram, level: Histogram, splits: np.ndarray, leaf_values: np.ndarray
) -> Histogram:
    """Derive a root histogram from the previous tree's last ``level``, ``splits`` and leaf values.

    The level's row counts give the amount to subtract from each cell, assuming every row falls in
    its node's majority leaf. The histogram of the other rows' ``leaf_offsets`` corrects for that
    assumption.
    """
    majority_values = leaf_values[smaller_children(splits) ^ 1]

    def aggregate_to_root(node_sums: np.ndarray, offset_sums: np.ndarray) -> np.ndarray:
        sums = node_sums.sum(axis=1, keepdims=True)
        sums[0] -= np.einsum("n,n...", majority_values, node_sums[1]) + offset_sums[0]
        return sums

    return level._replace(
        cells=aggregate_to_root(level.cells, offsets.cells),
        totals=aggregate_to_root(level.totals, offsets.totals),
        moments=np.array(
            [update_moments(level.moments[0], splits, leaf_values), offsets.moments[1]]
        ),
    )


def merge(parts: Sequence[Histogram]) -> Histogram:
    """Merge partial histograms into one that covers all their rows."""
    candidates = parts[0].candidates
    if all(np.array_equal(part.candidates, candidates) for part in parts):
        cells = sum(part.cells for part in parts)
    else:
        candidates = np.unique(np.concatenate([part.candidates for part in parts]))
        cells = np.zeros((*parts[0].totals.shape, len(candidates)))
        for part in parts:
            cells[:, :, np.searchsorted(candidates, part.candidates)] += part.cells
    totals = sum(part.totals for part in parts)
    moments = sum(part.moments for part in parts)
    return Histogram(candidates, cells, totals, moments)


def shard_histogram(
    histogram: Histogram, request: PassRequest
) -> Iterator[tuple[int, Histogram]]:
    """Partition the candidates into one feature shard and the category code shards."""
    code = histogram.candidates - request.starts[-1]
    shard_ids = np.where(
        code < 0, FEATURE_SHARD, code % max(request.category_shards, 1)
    )
    order = shard_ids.argsort(kind="stable")
    starts = shard_ids[order].searchsorted(np.arange(request.category_shards))
    for shard, indices in enumerate(np.split(order, starts), FEATURE_SHARD):
        yield shard, histogram._replace(
            candidates=histogram.candidates[indices],
            cells=histogram.cells[:, :, indices],
        )


def find_best_splits(histogram: Histogram, request: PassRequest) -> np.ndarray:
    """Find the best split for each frontier node.

    Each result row holds the gain, the candidate, and the residual sum and row count of the left
    and right child. If no candidate has a positive gain, the gain is 0 and all rows go right.
    Ties are broken by the lowest candidate index.
    """
    total = histogram.totals[:, :, None]
    candidates = histogram.candidates
    if not len(candidates):
        return np.column_stack([np.zeros((total.shape[1], 4)), *histogram.totals])
    left = total - histogram.cells
    if candidates[0] == 0:
        for start, end in zip(request.starts, request.starts[1:]):
            left[:, :, start:end] = histogram.cells[:, :, start:end].cumsum(axis=2)
    right = total - left

    parent_score = leaf_score(total, request.l2)
    gain = leaf_score(left, request.l2) + leaf_score(right, request.l2) - parent_score
    # Sums derived by subtraction also carry rounding errors from other nodes' rows.
    gain[
        np.abs(gain)
        <= GAIN_NOISE_FLOOR * (parent_score + _EPSILON * histogram.moments[0, 2])
    ] = 0
    if request.symmetric:
        gain[:] = gain.sum(axis=0)
    else:
        gain[np.minimum(left[1], right[1]) < request.min_leaf_rows] = 0

    best_gain = gain.max(axis=1).clip(min=0)
    nodes = np.arange(len(gain))
    best_idx = (gain >= best_gain[:, None] * (1 - TIE_TOLERANCE)).argmax(axis=1)
    best_left = left[:, nodes, best_idx] * (best_gain > 0)
    return np.column_stack(
        [best_gain, candidates[best_idx], *best_left, *(histogram.totals - best_left)]
    )


def leaf_score(sums: np.ndarray, l2: float) -> np.ndarray:
    """Return each leaf's penalised squared error reduction from its residual sum and row count."""
    return np.where(sums[1] > 0, np.square(sums[0]) / np.maximum(sums[1] + l2, 1), 0)


def _select_training_rows(
    block: Block, starts: np.ndarray, splits: Splits, nodes: np.ndarray
) -> tuple[Block, np.ndarray]:
    """Return the training rows in ``nodes`` below ``splits``, and each row's index in ``nodes``."""
    node_ids = np.zeros(len(splits) + 1, np.uint8)
    node_ids[nodes] = np.arange(len(nodes)) + 1
    row_nodes = _route_rows(block, starts, splits, node_ids) * (
        block.role == TRAIN
    ).view(np.uint8)
    row_indices = np.flatnonzero(row_nodes > 0)
    return _take_rows(block, row_indices), (row_nodes.take(row_indices) - 1).astype(
        np.intp
    )


def _route_rows(
    block: Block, starts: np.ndarray, splits: Splits, node_ids: np.ndarray = _POSITIONS
) -> np.ndarray:
    """Return each row's node ID below the last level of ``splits``; a scalar if all share it."""
    subtree_ids = [None] * len(splits) + list(node_ids[: len(splits) + 1])
    for node in reversed(range(len(splits))):
        left = subtree_ids[2 * node + 1]
        right = subtree_ids[2 * node + 2]
        subtree_ids[node] = right
        if splits[node] is not None:
            goes_left = _goes_left(block, starts, splits[node]).view(np.uint8)
            subtree_ids[node] = right ^ goes_left * (right ^ left)
    return subtree_ids[0]


def _goes_left(block: Block, starts: np.ndarray, candidate: int) -> np.ndarray:
    feature = starts.searchsorted(candidate, "right") - 1
    offset = candidate - int(starts[feature])
    if feature < len(block.bins):
        return block.bins[feature] <= offset
    (code_idx,) = np.nonzero(block.codes == offset)
    return (
        block.members != int(code_idx[0])
        if len(code_idx)
        else np.ones(len(block.label), bool)
    )


def _take_rows(block: Block, indices: np.ndarray) -> Block:
    if len(indices) == len(block.label):
        return block
    label, role, code_indices = (
        array.take(indices) for array in (block.label, block.role, block.members)
    )
    return Block(
        [values.take(indices) for values in block.bins],
        label,
        role,
        block.codes,
        code_indices,
    )


def _compute_moments(residual: np.ndarray) -> tuple[int, float, float]:
    return len(residual), residual.sum(), np.square(residual).sum()


def _aggregate_level_cells(
    block: Block,
    request: PassRequest,
    residual: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
) -> np.ndarray:
    """Aggregate residual sums and row counts by node and by value of each column."""
    columns = list(zip(block.bins, np.diff(request.starts).tolist()))
    if request.category_shards:
        columns.append((block.members, len(block.codes)))
    bundles = list(_bundle_features(columns))
    stride = max(math.prod(cardinalities) for _, cardinalities in bundles)
    if n_nodes > 1:
        node_offsets = (nodes * stride).astype(np.min_scalar_type(n_nodes * stride))
        bundles = [
            (values + node_offsets, cardinalities) for values, cardinalities in bundles
        ]
    # The imaginary part counts rows, so one addition per value updates both the sum and the count.
    weights, column_sums = residual + 1j, []
    for values, cardinalities in bundles:
        sums = np.zeros(n_nodes * stride, complex)
        np.add.at(sums, values.astype(np.intp), weights)
        joint_sums = sums.reshape(n_nodes, stride)[:, : math.prod(cardinalities)]
        for cardinality in cardinalities[:-1]:
            joint_sums = joint_sums.reshape(n_nodes, cardinality, -1)
            column_sums.append(joint_sums.sum(axis=2))
            joint_sums = joint_sums.sum(axis=1)
        column_sums.append(joint_sums.copy())
    sums = np.hstack(column_sums)
    return np.array([sums.real, sums.imag])


def _bundle_features(
    columns: Sequence[tuple[np.ndarray, int]],
) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Yield mixed-radix encodings of adjacent low-cardinality columns, with their cardinalities."""
    bundle = columns[0][0]
    cardinalities = [columns[0][1]]
    for values, cardinality in columns[1:]:
        if math.prod(cardinalities) * cardinality <= _BUNDLE_CELLS:
            bundle = bundle * np.uint16(cardinality) + values
            cardinalities = [*cardinalities, cardinality]
        else:
            yield bundle, cardinalities
            bundle, cardinalities = values, [cardinality]
    yield bundle, cardinalities
