import random
import re
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import jaccard, shingles
from hazecast.llm.components import connected_components
from hazecast.llm.divide_skip import InvertedIndex
from hazecast.llm.jaccard import jaccard_components, find_jaccard_pairs
from hazecast.llm.queries import near_copy_report
from hazecast.sources.small import create_small_dataframe
from hazecast.sql import get_job_sql
from tests.compare import assert_same_rows
from tests.llm.helpers import documents, sort_rows, make_text, collect_sorted, words


def shingle_set(text, width=5):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_similar_pairs(texts, threshold_pct=80, width=5):
    sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2))
    candidates = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in pairs
        if overlap
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in candidates
        if 100 * overlap >= threshold_pct * union
    ]


@pytest.fixture(scope="module")
def texts():
    """Generate near-duplicate clusters around the threshold, a similarity chain and edge cases."""
    rng, corpus = random.Random(1), []
    for cluster_id, size in enumerate([150, 20, 5, 3, 2, 2, 2]):
        for _ in range(size):
            tokens = words(90, cluster_id) + words(15, 99)
            for _ in range(rng.randint(0, 3)):
                index = rng.randrange(len(tokens))
                tokens[index : index + 1] = rng.choice([[], ["x"], [str(rng.random())]])
            corpus.append(" ".join(tokens[: rng.choice([200, 200, 95, 85])]))
    corpus += [
        " ".join(words(400, 50)[start : start + 100]) for start in range(0, 300, 9)
    ]
    corpus += [make_text(n_words, 60) for n_words in (14, 12, 30_000, 29_000)]
    corpus += [
        None,
        "",
        " \t",
        " \t",
        "A b",
        "a\nB",
        "a b c",
        "É",
        "é",
        "a\0",
        "a",
        "a " * 50,
    ]
    rng.shuffle(corpus)
    return dict(enumerate(corpus, -20))


@pytest.mark.parametrize("is_large", [False, True])
def test_components_match_brute_force(spark, texts, is_large, monkeypatch):
    if is_large:
        monkeypatch.setattr(shingles, "_COMMON_COUNT", 20)
        monkeypatch.setattr(shingles, "_MAX_COMMON", 60)
        monkeypatch.setattr(jaccard, "_VISITORS_PER_LANE", 9)
    labels = reference_connected_components(
        texts, [pair[:2] for pair in brute_force_similar_pairs(texts)]
    )
    assert 50 < max(Counter(labels.values()).values()) < 150
    result_df = jaccard_components(
        documents(spark, texts.items()), block_texts=1 if is_large else 16
    )
    expected = ((i, len(shingle_set(text)), labels[i]) for i, text in texts.items())
    assert collect_sorted(result_df) == sort_rows(expected)


def test_finds_all_similar_pairs_of_distinct_texts(spark, texts):
    pairs_df, members_df = find_jaccard_pairs(
        documents(spark, texts.items()), 3, 0.85, block_texts=16
    )
    first_id_by_text = {
        text: doc_id for doc_id, text in reversed(texts.items()) if shingle_set(text)
    }
    distinct_texts = {doc_id: text for text, doc_id in first_id_by_text.items()}
    assert collect_sorted(pairs_df) == sort_rows(
        brute_force_similar_pairs(distinct_texts, 85, 3)
    )
    for row in members_df.collect():
        assert row.class_id == first_id_by_text.get(texts[row.doc_id], row.doc_id)


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    first, second = make_text(30, 1), make_text(40, 2)
    rows = [(None, first), (5, first), (5, first), (7, first.upper())]
    rows += [(5, second), (3, second + " x")]
    expected = [
        (None, 26, None),
        (5, 26, 3),
        (5, 26, 3),
        (7, 26, 3),
        (5, 36, 3),
        (3, 37, 3),
    ]
    assert collect_sorted(jaccard_components(documents(spark, rows))) == sort_rows(
        expected
    )
    assert jaccard_components(documents(spark, [])).collect() == []
    assert collect_sorted(jaccard_components(documents(spark, [(1, None)]))) == [
        (1, 0, 1)
    ]


def test_report_matches_reference_sql(spark, sample_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(get_job_sql(near_copy_report)).to_arrow_table()
    assert_same_rows(near_copy_report(spark, sample_tables), expected)


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 30), min_size=1), min_size=2), st.integers(1, 12)
)
def test_divide_skip_matches_brute_force_overlap_search(sets, min_overlap):
    query, *candidates = sets
    index = InvertedIndex([np.array(list(candidate)) for candidate in candidates])
    matches = index.search(
        np.array(list(query)), min_overlap, list(range(len(candidates)))
    )
    overlaps = enumerate(len(query & candidate) for candidate in candidates)
    assert list(matches) == [pair for pair in overlaps if pair[1] >= min_overlap]


@settings(deadline=None)
@given(st.lists(st.text("aAbé\0 \n\x0b\x1c", max_size=60)))
def test_hashing_preserves_shingle_overlap(texts):
    hashed = [
        set(hashes) for hashes in shingles.shingle_sets(pa.array(texts, pa.string()), 2)
    ]
    raw = [shingle_set(text, 2) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in raw for b in raw
    ]


def test_components_of_path_and_star_graphs_with_small_tasks(spark):
    shuffled_nodes = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((i, i + 1) for i in range(400, 700)),
    ]
    edges += [(999, leaf) for leaf in range(800, 900)]
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        create_small_dataframe(spark, edges, "node long, parent long"), 100
    )
    assert dict(result_df.collect()) == {
        node: root for node, root in labels.items() if node != root
    }
