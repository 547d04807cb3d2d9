"""A distributed cache of binned training rows, and the Spark job that runs each training pass."""

import math
import pickle
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast import settings
from hazecast.functions.matrices import double_array, to_matrix
from hazecast.models.histograms import (
    Block,
    Histogram,
    PassRequest,
    find_best_splits,
    build_block_histogram,
    leaf_offsets,
    merge,
    update_moments,
    derive_next_root_histogram,
    compute_residuals,
    shard_histogram,
    smaller_children,
    derive_sibling_histograms,
)
from hazecast.sources.scratch import pin, create_scratch_folder

_BLOCK_ROWS = 100_000
_MIN_ROWS_PER_TASK = 25_000
_MOST_TASK_ROWS = 32_000_000
_FAN_IN = 64
_IDS_PER_PARTITION = 1 << 33
_CELL_BYTES = 16
# Up to this size, collecting every task's histograms is cheaper than merging them on executors.
_UNMERGED_BYTES = 2 << 20
# Blocks are rewritten on the executors that cache them. This caps the lineage that has to be
# recomputed for a lost block.
_MOST_REWRITES = 4
# A derived root histogram inherits rounding errors from the last full aggregation, so recompute
# it from all rows once the squared error falls below this fraction of its value at that point.
_MIN_ERROR_FRACTION = 0.25
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Parquet's defaults would buffer a hundred blocks at a time.
_LARGE_VALUE_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class TrainingView:
    """One model's view of the data: bin edges by feature, and each row's role (0: unused).

    Views that reference the same edges array for a feature share its binned values.
    """

    edges: Mapping[str, np.ndarray]
    role: Column


@dataclass(frozen=True)
class PassResult:
    """One model's result for a pass: residual moments and ``find_best_splits`` output per shard."""

    moments: np.ndarray
    splits: list[np.ndarray]


class BinnedRows:
    """Cached blocks of binned rows, using about one byte per feature value.

    Use as a context manager to unpersist the blocks on exit.
    """

    def __init__(
        self,
        df: DataFrame,
        label: str,
        category_code: Column,
        views: Sequence[TrainingView],
    ):
        self._spark = df.sparkSession
        used_df = df.where(sum(view.role for view in views) > 0)
        n_rows = used_df.count()
        parallelism = self._spark.sparkContext.defaultParallelism
        self._n_tasks = max(
            2,
            min(parallelism, n_rows // _MIN_ROWS_PER_TASK),
            math.ceil(n_rows / _MOST_TASK_ROWS),
        )
        block_rows = min(_BLOCK_ROWS, n_rows // self._n_tasks + 1)
        self._parents: dict[int, tuple[Histogram, np.ndarray]] = {}
        self._summed_squares: dict[int, float] = {}
        self._hold(_serialize_blocks(used_df, label, category_code, views, block_rows))

    def __enter__(self) -> "BinnedRows":
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def subtract(self, requests: Mapping[int, PassRequest]) -> None:
        """Replace the labels of the requested views with their residuals, and drop other views."""

        def update_labels(views):
            updated_views = {}
            for model, request in requests.items():
                block = Block(*views[model])
                updated_views[model] = tuple(
                    block._replace(label=compute_residuals(block, request))
                )
            return updated_views

        old_rdd, old_folder = self._blocks, self._folder
        updated_rdd = old_rdd.map(update_labels)
        if self._n_rewrites < _MOST_REWRITES:
            self._blocks, self._n_rewrites = (
                updated_rdd.persist(_STORAGE_LEVEL),
                self._n_rewrites + 1,
            )
            updated_rdd.count()
        else:
            self._hold(
                updated_rdd.map(lambda views: (pickle.dumps(views),)).toDF(
                    "block binary"
                )
            )
            old_folder.remove()
        old_rdd.unpersist()

    def run(self, requests: Mapping[int, PassRequest]) -> dict[int, PassResult]:
        """Process the requests, keyed by view index, in one scan of the blocks.

        Each model's latest tree level must consist of the splits found in the previous pass.
        """
        parents, self._parents = self._parents, {}
        if self._histogram_bytes(requests) <= settings.get_histogram_bytes(self._spark):
            return self._merge_collected(requests, parents)
        return self._merge_by_shuffle(requests)

    def _hold(self, blocks_df: DataFrame) -> None:
        # Block membership depends on row order. Materialise the blocks so that a task retried
        # after executor loss reads the same ones.
        self._folder, self._n_rewrites = create_scratch_folder(self._spark), 0
        checkpoint_df = pin(blocks_df, self._folder, **_LARGE_VALUE_PARQUET_OPTIONS)
        # An RDD's cached bytes are sent to Python unchanged, one block at a time. A cached
        # DataFrame would be copied into rows and then into large Arrow batches on every pass.
        serialized_rdd = _rebalance_blocks(checkpoint_df, self._n_tasks).rdd
        self._blocks = serialized_rdd.map(lambda row: pickle.loads(row.block)).persist(
            _STORAGE_LEVEL
        )

    def _histogram_bytes(self, requests: Mapping[int, PassRequest]) -> int:
        n_cells = sum(
            (
                len(request.growing or ()) + 1
                if request.scanned is None
                else len(request.scanned)
            )
            * (request.starts[-1] + (request.n_codes if request.category_shards else 0))
            for request in requests.values()
        )
        return n_cells * _CELL_BYTES * self._n_tasks

    def _task_histograms(
        self, requests: Mapping[int, PassRequest], sharded: bool
    ) -> RDD:
        """Return each task's partial histograms as plain tuples, keyed by model, shard and task."""

        def aggregate_partition(partition_id, blocks):
            parts_by_model: dict[int, list[Histogram]] = {}
            for views in blocks:
                for model, request in requests.items():
                    parts = parts_by_model.setdefault(model, [])
                    parts.append(build_block_histogram(Block(*views[model]), request))
                    if len(parts) >= _FAN_IN:
                        parts_by_model[model] = [merge(parts)]
            for model, parts in parts_by_model.items():
                merged = merge(parts)
                for shard, histogram in (
                    shard_histogram(merged, requests[model])
                    if sharded
                    else [(0, merged)]
                ):
                    yield (model, shard, partition_id), tuple(histogram)

        return self._blocks.mapPartitionsWithIndex(aggregate_partition)

    def _add_up(self, partials: RDD, n_outputs: int) -> RDD:
        """Tree-reduce the output of ``_task_histograms`` to one histogram per model and shard."""

        def rekey_to_parent_group(entry):
            (model, shard, group), part = entry
            return (model, shard, group // _FAN_IN), part

        def merge_partials(*parts):
            return tuple(merge([Histogram(*part) for part in parts]))

        n_groups = self._n_tasks
        while n_groups > 1:
            n_groups = math.ceil(n_groups / _FAN_IN)
            n_partitions = min(self._n_tasks, n_groups * n_outputs)
            partials = partials.map(rekey_to_parent_group).reduceByKey(
                merge_partials, n_partitions
            )
        return partials

    def _merge_collected(
        self,
        requests: Mapping[int, PassRequest],
        parents: Mapping[int, tuple[Histogram, np.ndarray]],
    ) -> dict[int, PassResult]:
        """Merge histograms on the driver and retain them, so the next pass can skip most rows."""
        requests = {
            model: (
                self._narrowed(model, request, *parents[model])
                if model in parents
                else request
            )
            for model, request in requests.items()
        }
        partials = self._task_histograms(requests, sharded=False)
        if self._histogram_bytes(requests) > _UNMERGED_BYTES:
            partials = self._add_up(partials, len(requests))

        results = {}
        for model, parts in _payloads(partials).items():
            request, merged = requests[model], merge(
                [Histogram(*part) for part in parts]
            )
            if request.scanned is not None:
                merged = derive_sibling_histograms(
                    merged, request.scanned, parents[model][0]
                )
            elif request.offsets is not None:
                merged = derive_next_root_histogram(
                    merged, *parents[model], request.previous[1]
                )
            else:
                self._summed_squares[model] = merged.moments[0, 2]
            splits = find_best_splits(merged, request)
            results[model] = PassResult(merged.moments, [splits])
            self._parents[model] = merged, splits
        return results

    def _narrowed(
        self, model: int, request: PassRequest, level: Histogram, splits: np.ndarray
    ) -> PassRequest:
        """Limit the request to what cannot be derived from the last ``level`` and ``splits``."""
        if request.growing:
            return request._replace(scanned=smaller_children(splits))
        if request.growing is None or request.previous is None:
            return request
        leaf_values = request.previous[1]
        squared_error = update_moments(level.moments[0], splits, leaf_values)[2]
        if squared_error > _MIN_ERROR_FRACTION * self._summed_squares[model]:
            return request._replace(offsets=leaf_offsets(splits, leaf_values))
        return request

    def _merge_by_shuffle(
        self, requests: Mapping[int, PassRequest]
    ) -> dict[int, PassResult]:
        """Tree-reduce histograms on the executors and collect only each shard's best splits."""

        def find_shard_splits(entry):
            key, histogram = entry[0], Histogram(*entry[1])
            return key, (
                histogram.moments,
                find_best_splits(histogram, requests[key[0]]),
            )

        n_shards = sum(request.category_shards + 1 for request in requests.values())
        merged_rdd = self._add_up(
            self._task_histograms(requests, sharded=True), n_shards
        )
        return {
            model: PassResult(
                shard_results[0][0], [splits for _, splits in shard_results]
            )
            for model, shard_results in _payloads(
                merged_rdd.map(find_shard_splits)
            ).items()
        }


def _serialize_blocks(
    df: DataFrame,
    label: str,
    category_code: Column,
    views: Sequence[TrainingView],
    block_rows: int,
) -> DataFrame:
    """Return one binary row per block, holding the pickled ``Block`` fields for every view."""
    bin_specs = {
        id(edges): (name, edges) for view in views for name, edges in view.edges.items()
    }
    keys_by_view = [list(map(id, view.edges.values())) for view in views]
    features = list(dict.fromkeys(name for name, _ in bin_specs.values()))

    def serialize_block(matrix: np.ndarray) -> pa.RecordBatch:
        if not np.isfinite(matrix).all():
            raise ValueError(
                "training needs finite features and labels; drop incomplete rows"
            )
        columns, (labels, row_codes, *roles) = (
            dict(zip(features, matrix)),
            matrix[len(features) :],
        )
        codes, code_indices = np.unique(row_codes.astype(np.int64), return_inverse=True)
        code_indices = code_indices.astype(np.min_scalar_type(len(codes)))
        bins = {
            key: edges.searchsorted(columns[name]).astype(
                np.min_scalar_type(len(edges))
            )
            for key, (name, edges) in bin_specs.items()
        }
        # Pickle stores each array once, even if several views reference it.
        fields = [
            (
                [bins[key] for key in keys],
                labels,
                role.astype(np.int8),
                codes,
                code_indices,
            )
            for keys, role in zip(keys_by_view, roles)
        ]
        return pa.record_batch([[pickle.dumps(fields)]], ["block"])

    def serialize_partition(batches):
        buffer = []
        for batch in batches:
            buffer.append(to_matrix(batch["values"]))
            while sum(chunk.shape[1] for chunk in buffer) >= block_rows:
                block, *buffer = np.hsplit(np.hstack(buffer), [block_rows])
                yield serialize_block(block)
        if any(chunk.size for chunk in buffer):
            yield serialize_block(np.hstack(buffer))

    values = double_array(
        [*features, label, category_code, *(view.role for view in views)]
    )
    return df.select(values.alias("values")).mapInArrow(
        serialize_partition, "block binary"
    )


def _rebalance_blocks(blocks_df: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition the materialised blocks so that block counts per task differ by at most one.

    ``repartition`` starts each input partition's round-robin at a random task, and the resulting
    skew would slow every pass. Here the round-robin continues from one partition to the next.
    """
    partition_id = F.spark_partition_id()
    sizes = dict(
        blocks_df.select(partition_id.alias("partition"))
        .groupBy("partition")
        .count()
        .collect()
    )
    offsets = np.cumsum(
        [0, *(sizes.get(idx, 0) for idx in range(max(sizes, default=0)))]
    )
    offset = F.coalesce(F.get(F.lit(offsets.tolist()), partition_id), F.lit(0))
    block_idx = offset + F.monotonically_increasing_id() % _IDS_PER_PARTITION
    assigned_df = blocks_df.withColumn("task", (block_idx % n_tasks).cast("int"))
    return assigned_df.repartitionById(n_tasks, "task").drop("task")


def _payloads(partials: RDD) -> dict[int, list]:
    by_model: dict[int, list] = {}
    for (model, _, _), payload in partials.collect():
        by_model.setdefault(model, []).append(payload)
    return by_model
