"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Identical texts are deduplicated first. Texts with enough shared shingles to reach the threshold
are grouped into small blocks of similar texts, and each block's inverted lists are searched with
``divide_skip``. A text probes another block only if the rarest shingles of both allow a match
(prefix and position filters; Xiao, Wang, Lin and Yu, 2008). These filters have no false negatives.

A large family of near-duplicates spans many blocks. Its most representative texts are searched
first, which connects most of the family, and later rounds skip pairs that are already connected.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import iter_block_probe_batches
from hazecast.llm.components import connected_components
from hazecast.llm.corpus import sanitize_text
from hazecast.llm.divide_skip import find_similar_pairs
from hazecast.llm.shingles import compute_shingle_stats, find_shared_shingles
from hazecast.llm.steps import range_sort, pin_and_clean_shuffle
from hazecast.operators.joins import join_dimension

TEXTS_PER_BLOCK = 128

_SHINGLES_PER_BLOCK = 1 << 20
_VISITORS_PER_LANE = 128
_ROUND_GROWTH_FACTOR = 64
_PAIRS_PER_BATCH = 10_000


def jaccard_components(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Two documents match if their sets of ``width``-word shingles (see ``shingle_sets``) have a
    Jaccard similarity of at least ``threshold``. For each row, returns ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest id in its component.

    A null text, or one without words, has no shingles and is its own component. A row with a null
    id matches nothing and has a null component. Rows with the same id are treated as one document
    with the matches of all its texts. Other columns are ignored.
    """
    min_similarity = _as_fraction(threshold)
    doc_classes, nodes = _prepare_candidates(
        documents, width, min_similarity, block_texts
    )
    max_chunk = nodes.agg(F.max("chunk")).first()[0] or 0
    parents, chunks = None, range(1)
    while chunks.start <= max_chunk:
        active = _add_component_labels(nodes, parents).where(
            F.col("chunk") >= chunks.start
        )
        pairs = _search_blocks(
            active, F.col("chunk") < chunks.stop, min_similarity, every_link=False
        )
        edges = pairs.select("node", "parent")
        parents = connected_components(
            edges if parents is None else edges.unionByName(parents)
        )
        chunks = range(chunks.stop, chunks.stop * _ROUND_GROWTH_FACTOR)
    component = F.coalesce("parent", "class_id").alias("component_id")
    joined = doc_classes.join(parents, F.col("class_id") == F.col("node"), "left")
    return joined.select("doc_id", "n_shingles", component)


def find_jaccard_pairs(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_texts: int = TEXTS_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts, and each row's exact-duplicate class.

    The first DataFrame has ``class_id``, the larger ``other_id`` and their ``similarity``. The
    second has ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the same text.
    Nulls, empty texts and duplicate ids are handled as in ``jaccard_components``. Unlike that
    function's output, the pairs grow quadratically with the size of a near-duplicate family.
    """
    min_similarity = _as_fraction(threshold)
    doc_classes, nodes = _prepare_candidates(
        documents, width, min_similarity, block_texts
    )
    pairs = _search_blocks(
        _add_component_labels(nodes, None), F.lit(True), min_similarity, every_link=True
    )
    pairs = pairs.where(F.col("node") != F.col("parent")).distinct()
    return (
        pairs.selectExpr("parent AS class_id", "node AS other_id", "similarity"),
        doc_classes,
    )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _prepare_candidates(
    documents: DataFrame, width: int, threshold: Fraction, block_texts: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's duplicate class, and the candidate classes with ``block`` and ``chunk``."""
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    texts = texts.withColumn("digest", F.xxhash64("text"))
    sizes, common = compute_shingle_stats(texts, width)
    classes = (
        sizes.where("size > 0").groupBy("sha256").agg(F.min("doc_id").alias("first"))
    )
    class_id = F.when(F.isnotnull("doc_id"), F.coalesce("first", "doc_id"))
    doc_classes = sizes.join(pin_and_clean_shuffle(classes), "sha256", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), class_id.alias("class_id")
    )
    candidates = find_shared_shingles(
        texts.dropna(subset="doc_id"), sizes, common, width, threshold
    )
    return doc_classes, _assign_blocks(candidates, block_texts)


def _assign_blocks(candidates: DataFrame, block_texts: int) -> DataFrame:
    """Group texts into families by minimum shingle and chunk each, most representative first."""
    families = candidates.withColumn("family", F.array_min("shingles"))
    ranked = range_sort(families, "family", F.desc("commonness"), "doc_id", "size")
    block_capacity = F.floor(_SHINGLES_PER_BLOCK / F.max("size"))
    family_stats = ranked.groupBy("family").agg(
        F.min("position").alias("first"),
        F.greatest(F.least(block_capacity, F.lit(block_texts)), F.lit(1)).alias(
            "texts"
        ),
    )
    rank = F.col("position") - F.col("first")
    chunk = F.floor(rank / F.col("texts"))
    block = F.col("position") - rank % F.col("texts")
    return pin_and_clean_shuffle(
        ranked.join(pin_and_clean_shuffle(family_stats), "family").select(
            "doc_id", "size", "shingles", chunk.alias("chunk"), block.alias("block")
        )
    )


def _add_component_labels(nodes: DataFrame, parents: DataFrame | None) -> DataFrame:
    """Add a ``label`` column with each text's current component id."""
    if parents is None:
        return nodes.withColumn("label", F.col("doc_id"))
    joined = nodes.join(parents, F.col("doc_id") == F.col("node"), "left")
    return joined.select(*nodes.columns, F.coalesce("parent", "doc_id").alias("label"))


def _search_blocks(
    nodes: DataFrame, is_member: Column, threshold: Fraction, every_link: bool
) -> DataFrame:
    """Match all ``nodes`` against the blocks selected by ``is_member``.

    Each returned edge has the larger label as ``node`` and the smaller as ``parent``.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = chain.from_iterable(
            _find_pairs_in_block(
                pa.concat_batches([members, probes]),
                len(members),
                threshold,
                every_link,
            )
            for members, probes in iter_block_probe_batches(batches, "is_visitor")
        )
        while pair_batch := list(islice(pairs, _PAIRS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(pair_batch)

    return pin_and_clean_shuffle(
        _replicate_skewed_blocks(
            nodes,
            is_member,
            pin_and_clean_shuffle(_find_candidate_blocks(nodes, is_member, threshold)),
        )
        .repartition("block")
        .sortWithinPartitions("block", "is_visitor", "label")
        .mapInArrow(search_partition, "node bigint, parent bigint, similarity double")
    )


def _replicate_skewed_blocks(
    nodes: DataFrame, is_member: Column, candidates: DataFrame
) -> DataFrame:
    """Return each block's member and probe rows, salting blocks with many probes to reduce skew.

    Members are replicated for every salt value, and probes are distributed among the replicas.
    """
    probe_counts = (
        candidates.groupBy("block").count().where(F.col("count") > _VISITORS_PER_LANE)
    )
    n_salts = F.ceil(F.col("count") / _VISITORS_PER_LANE)
    skewed_blocks = pin_and_clean_shuffle(probe_counts.withColumn("lanes", n_salts))

    def salt_block_key(df: DataFrame, salt: Column, is_probe: bool) -> DataFrame:
        df = join_dimension(df, skewed_blocks, ["block"], "left", size="count").fillna(
            {"lanes": 1}
        )
        block = F.concat_ws("/", "block", "lane").alias("block")
        probe_flag = F.lit(is_probe).alias("is_visitor")
        return df.withColumn("lane", salt).select(
            block, probe_flag, "label", "size", "shingles"
        )

    members = salt_block_key(
        nodes.where(is_member), F.explode(F.sequence(F.lit(1), "lanes")), False
    )
    probes = nodes.drop("block").join(candidates, "doc_id")
    return members.union(
        salt_block_key(probes, F.pmod(F.xxhash64("doc_id"), "lanes") + 1, True)
    )


def _find_pairs_in_block(
    batch: pa.RecordBatch, n_members: int, threshold: Fraction, every_link: bool
) -> list[dict]:
    sets = [shingles.values.to_numpy() for shingles in batch["shingles"]]
    labels = batch["label"].to_pylist()
    new_labels = None if every_link else np.array(labels)
    pairs = list(
        find_similar_pairs(
            sets, batch["size"].to_numpy(), n_members, threshold, new_labels
        )
    )
    if every_link:
        edges = [
            (labels[query], labels[member], score) for query, member, score in pairs
        ]
    else:
        edges = {
            (old, new, 1.0)
            for old, new in zip(labels, new_labels.tolist())
            if old != new
        }
    return [
        {"node": max(a, b), "parent": min(a, b), "similarity": score}
        for a, b, score in edges
    ]


def _find_candidate_blocks(
    nodes: DataFrame, is_member: Column, threshold: Fraction
) -> DataFrame:
    """Pair each ``doc_id`` with every other ``block`` that may contain a new match.

    The overlap of two texts is bounded by the shingles remaining from their first shared one. This
    gives an upper bound on the other text's size, stored per shingle in the ``reach`` column.
    """
    num, denom = threshold.as_integer_ratio()
    size = F.col("size")
    n_shared = F.array_size("shingles")
    prefix = F.slice(
        "shingles", 1, (n_shared - F.ceil(size * num / denom) + 1).cast("int")
    )
    max_size = (
        F.floor((F.col("count") - F.col("place")).cast("bigint") * (num + denom) / num)
        - size
    )
    columns = "doc_id", "label", "size", "block", "chunk"
    prefixes = nodes.select(
        *columns,
        n_shared.alias("count"),
        F.posexplode(prefix).alias("place", "shingle"),
    ).select(*columns, "shingle", max_size.alias("reach"))

    # Build one index entry per shingle and block. Its name is the component label if all its texts
    # share one, and the block id otherwise.
    is_mixed = F.min("label") < F.max("label")
    block_index = pin_and_clean_shuffle(
        prefixes.where(is_member)
        .groupBy("shingle", F.col("block").alias("host"))
        .agg(
            F.when(is_mixed, F.min("block")).otherwise(F.min("label")).alias("name"),
            is_mixed.alias("is_mixed"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("farthest"),
        )
    )
    # Join at component level first to prune a text's own component in one step, regardless of how
    # many blocks it spans.
    join_keys = ["shingle", "is_mixed", "name"]
    component_index = block_index.groupBy(*join_keys).agg(
        F.min("smallest").alias("smallest"),
        F.max("farthest").alias("farthest"),
        F.when(F.count("*") == 1, F.min("host")).alias("only_host"),
    )
    in_size_bounds = (F.col("smallest") <= F.col("reach")) & (size <= F.col("farthest"))
    has_other_label = F.col("is_mixed") | (F.col("name") != F.col("label"))
    return (
        prefixes.join(component_index, "shingle")
        .where(
            in_size_bounds
            & has_other_label
            & ~F.col("only_host").eqNullSafe(F.col("block"))
        )
        .select(*join_keys, "doc_id", "block", "size", "reach")
        .join(block_index, join_keys)
        .where(in_size_bounds & (F.col("host") != F.col("block")))
        .select("doc_id", F.col("host").alias("block"))
        .distinct()
    )
