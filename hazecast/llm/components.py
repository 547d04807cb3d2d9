"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import coalesce_batches
from hazecast.llm.steps import pin_and_clean_shuffle, task_count

EDGES_PER_TASK = 1 << 20


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Rewrite (``node``, ``parent``) edges so each node points to the smallest in its component.

    The smallest node itself has no output row. Each iteration contracts bounded chunks of each
    partition into stars, then applies pointer jumping to halve all path lengths. Edges are
    partitioned by child, so a node with many children does not skew a partition.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_contract_to_stars, coalesce_batches(batches, edges_per_task))

    n_partitions = task_count(edges.sparkSession, edges.count(), edges_per_task)
    while True:
        partitioned = edges.select("node", "parent").repartition(n_partitions, "node")
        edges = pin_and_clean_shuffle(
            partitioned.sortWithinPartitions("node").mapInArrow(
                contract_partition, partitioned.schema
            )
        )
        endpoints = edges.select(
            F.posexplode(F.array("node", "parent")).alias("is_parent", "end")
        )
        is_inner = (F.min("is_parent") == 0) & (F.count("*") > 1)
        if (
            not endpoints.groupBy("end")
            .agg(is_inner.alias("is_inner"))
            .where("is_inner")
            .count()
        ):
            return edges
        parent_lookup = edges.groupBy(F.col("node").alias("via")).agg(
            F.min("parent").alias("above")
        )
        edges = edges.join(parent_lookup, F.col("parent") == F.col("via"), "left")
        edges = edges.select("node", F.coalesce("above", "parent").alias("parent"))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        [col.to_numpy() for col in edges.columns], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_child = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots][is_child]})
