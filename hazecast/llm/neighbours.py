"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Corpus rows and queries are range-sorted together by their position on each curve. Each query is
compared with the rows in a window around it on every curve, and the candidates are merged and
reranked by exact cosine similarity.

The required window size depends on the data: a few hundred rows for clustered vectors, but a fixed
fraction of all rows for unstructured ones. It is therefore calibrated: a bounded sample of the
queries is searched by brute force, and the window is sized to reach the target recall on it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    iter_block_probe_batches,
    group_start_mask,
    positions_within_groups,
)
from hazecast.llm.hilbert import Curves
from hazecast.llm.steps import range_sort, pin_and_clean_shuffle

_SMALLEST_BLOCK, _LARGEST_BLOCK = 16, 4096
_QUERY_BATCH_SIZE = 256
# Matrix products may round equal cosines differently, so near ties are recomputed.
_ROUNDING_TOLERANCE = 1e-12
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found, the ``window`` radius used, and the recall on the query sample."""

    neighbours: DataFrame
    window: int
    sample_recall: float


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.96,
    n_curves: int = 8,
    sample_size: int = 256,
    seed: int = 0,
) -> SearchResult:
    """Find each query's approximate ``k`` nearest neighbours in ``corpus``.

    Both inputs have ``vec_id`` and ``embedding``. Neighbours have ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, the exact cosine similarity. Ties go to the smaller id, and a row with
    the query's own id is never returned. The whole corpus is indexed; ``sample_size`` rows are used
    to centre the curves, and as many queries to calibrate the window for the target ``recall``.

    A row is dropped if its id is null, or its vector is null, all zeros, or contains a null or
    non-finite value. Shorter vectors are zero-padded. Rows with the same id are deduplicated,
    keeping the best score. Other columns are ignored.
    """
    corpus = _select_valid_vectors(corpus)
    queries = _select_valid_vectors(queries)
    dim = corpus.union(queries).agg(F.max(F.size("vector"))).first()[0] or 1
    sample = _to_unit_vectors(_collect_sample(corpus, sample_size, seed)["vector"], dim)
    curves = Curves.fit(sample if len(sample) else np.zeros((1, dim)), n_curves, seed)

    def compute_keys(vectors: pa.Array) -> pa.Array:
        keys = curves.keys(_to_unit_vectors(vectors, dim))
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * n_curves, keys.ravel()
        )

    positions = _compute_curve_positions(
        corpus, queries, F.arrow_udf(compute_keys, "array<long>")("vector")
    )
    ground_truth = _brute_force_search(
        corpus, _collect_sample(queries, sample_size, seed), k, dim
    )
    window, sample_recall = _calibrate_window(ground_truth, positions, recall)
    window = max(window, 2 * k + 2)
    candidates = _scan_windows(corpus, queries, positions, window, k, dim)
    return SearchResult(_merge_top_k(candidates, k), window, sample_recall)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    valid = df.where(is_finite & F.exists(vector, lambda value: value != 0))
    return valid.selectExpr(
        "CAST(vec_id AS bigint) AS id", "embedding AS vector"
    ).dropna()


def _collect_sample(df: DataFrame, size: int, seed: int) -> pa.RecordBatch:
    sample = df.orderBy(F.xxhash64(F.lit(seed), "id")).limit(size).toArrow()
    return pa.record_batch(
        {name: sample[name].combine_chunks() for name in sample.column_names}
    )


def _to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _compute_curve_positions(
    corpus: DataFrame, queries: DataFrame, keys: Column
) -> DataFrame:
    """Return ``id``, ``is_query``, ``curve`` and a global ``position`` across all curves.

    Queries with the same key share a position just before that key's corpus rows, which are
    ordered by id.
    """
    curve_and_key = F.posexplode(keys).alias("curve", "key")
    query_keys = pin_and_clean_shuffle(queries.select("id", curve_and_key))
    placeholders = query_keys.select(
        F.lit(None).cast("bigint").alias("id"), "curve", "key"
    )
    entries = corpus.select("id", curve_and_key).union(placeholders).distinct()
    ordered = range_sort(entries, "curve", "key", "id")
    query_keys = query_keys.join(
        ordered.where(F.isnull("id")).drop("id"), ["curve", "key"]
    )
    indexed = ordered.where(F.isnotnull("id")).withColumn("is_query", F.lit(False))
    return indexed.unionByName(
        pin_and_clean_shuffle(query_keys).withColumn("is_query", F.lit(True))
    ).drop("key")


def _brute_force_search(
    corpus: DataFrame, queries: pa.RecordBatch, k: int, dim: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _local_top_k(queries, batch, k, dim)

    return _merge_top_k(corpus.mapInArrow(search_partition, _CANDIDATE_SCHEMA), k)


def _calibrate_window(
    ground_truth: DataFrame, positions: DataFrame, recall: float
) -> tuple[int, float]:
    """Return the smallest window that meets the target ``recall``, and the recall it achieves."""
    pairs = ground_truth.select("query_id", "vec_id")
    is_endpoint = F.col("id") == F.col("end")
    endpoints = pairs.select(
        "*", F.posexplode(F.array("vec_id", "query_id")).alias("side", "end")
    )
    distances = (
        positions.join(
            F.broadcast(endpoints),
            is_endpoint & (F.col("is_query").cast("int") == F.col("side")),
        )
        .groupBy("query_id", "vec_id", "curve")
        .agg((F.max("position") - F.min("position")).alias("distance"))
        .groupBy("query_id", "vec_id")
        .agg(F.min("distance").alias("distance"))
        .toArrow()["distance"]
        .to_numpy()
    )
    if not len(distances):
        return 0, 1.0
    window = int(np.quantile(distances, recall, method="higher"))
    return window, float(np.mean(distances <= window))


def _scan_windows(
    corpus: DataFrame,
    queries: DataFrame,
    positions: DataFrame,
    window: int,
    k: int,
    dim: int,
) -> DataFrame:
    """Split the curves into blocks and find each query's top ``k`` per block in its window."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, probes in iter_block_probe_batches(batches, "is_query"):
            yield from _local_top_k(probes, members, k, dim)

    block_size = min(max(window // 2, _SMALLEST_BLOCK), _LARGEST_BLOCK)
    radius = F.when(F.col("is_query"), window).otherwise(0)
    first, last = (
        F.floor((F.col("position") + sign * radius) / block_size) for sign in (-1, 1)
    )
    blocks = F.array_distinct(F.flatten(F.collect_list(F.sequence(first, last))))
    vectors = corpus.withColumn("is_query", F.lit(False))
    vectors = vectors.union(queries.withColumn("is_query", F.lit(True))).distinct()
    return (
        vectors.join(
            positions.groupBy("id", "is_query").agg(blocks.alias("all")),
            ["id", "is_query"],
        )
        .select("id", "is_query", "vector", F.explode("all").alias("block"))
        .repartition("block")
        .sortWithinPartitions("block", "is_query")
        .mapInArrow(scan_partition, _CANDIDATE_SCHEMA)
    )


def _local_top_k(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int, dim: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest ids in a batch of candidates, including near ties."""
    if not len(candidates) or not len(queries):
        return
    candidates = candidates.sort_by("id")
    ids = candidates["id"].to_numpy()
    vectors = _to_unit_vectors(candidates["vector"], dim)
    # Prune duplicate vectors: only those with the smallest ids can be in any query's top k.
    group_ids = np.unique(vectors.view(f"V{8 * dim}").ravel(), return_inverse=True)[1]
    order = np.argsort(group_ids, kind="stable")
    order = order[group_start_mask(group_ids[order], ids[order])]
    order = np.sort(order[positions_within_groups(np.bincount(group_ids[order])) <= k])
    ids, vectors = ids[order], vectors[order]
    top_n = min(len(ids), k + np.count_nonzero(~group_start_mask(ids)))

    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        query_ids = batch["id"].to_numpy()
        query_vectors = _to_unit_vectors(batch["vector"], dim)
        cosines = np.where(
            query_ids[:, None] == ids, -np.inf, query_vectors @ vectors.T
        )
        cutoff = (
            np.partition(cosines, -top_n, axis=1)[:, [-top_n]].clip(min=-2)
            - _ROUNDING_TOLERANCE
        )
        query_idx, vec_idx = np.nonzero(cosines >= cutoff)
        scores = (query_vectors[query_idx] * vectors[vec_idx]).sum(axis=1).clip(-1, 1)
        yield pa.record_batch(
            {"query_id": query_ids[query_idx], "vec_id": ids[vec_idx], "score": scores}
        )


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )
