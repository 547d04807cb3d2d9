from itertools import product

import numpy as np
import pytest

from hazecast.llm.hilbert import hilbert_index
from hazecast.llm.neighbours import nearest_neighbours
from hazecast.sources.small import create_small_dataframe


def table(spark, rows):
    extended_rows = [(*row, "extra", "extra") for row in rows]
    schema = "vec_id long, embedding array<double>, score string, id string"
    return create_small_dataframe(spark, extended_rows, schema).repartition(3)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)), np.uint8)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert set(
        abs(np.diff(cells[np.argsort(index)].astype(int), axis=0)).sum(axis=1)
    ) == {1}


@pytest.mark.parametrize(("clusters", "widest"), [(200, 60), (0, 2000)])
def test_recall_on_out_of_sample_queries(spark, clusters, widest):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((4000, 32))
    if clusters:
        vectors += (
            8 * rng.standard_normal((clusters, 32))[rng.integers(clusters, size=4000)]
        )
    df = table(spark, enumerate(vectors.tolist()))
    result = nearest_neighbours(df, df.where("vec_id % 4 = 0"), sample_size=100)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors[::4] @ unit_vectors.T
    expected_ids = np.argsort(-similarities, axis=1)[:, 1:6]
    actual = result.neighbours.toPandas().sort_values(["query_id", "rank"])
    assert actual["rank"].tolist() == [1, 2, 3, 4, 5] * 1000
    np.testing.assert_allclose(
        actual.score, similarities[actual.query_id // 4, actual.vec_id], atol=1e-12
    )
    hits = actual.vec_id.to_numpy().reshape(-1, 5, 1) == expected_ids[:, None]
    assert (
        hits.sum() >= 0.9 * 5000
        and result.sample_recall >= 0.96
        and result.window <= widest
    )


def test_breaks_ties_between_duplicates_by_smallest_id(spark):
    vectors = np.random.default_rng(2).standard_normal((600, 8)).tolist()
    df = table(spark, [(i, vectors[i] if i % 3 else vectors[0]) for i in range(600)])
    neighbours_df = nearest_neighbours(
        df, df.where("vec_id IN (3, 597)"), k=3
    ).neighbours
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [0, 6, 9, 0, 3, 6]


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [1e300, 0.0]),
        *[(2, [1e-300, 1e-300])] * 2,
        (3, [-2.0]),
        (3, [0.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    df = table(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    result = nearest_neighbours(df, df.where("vec_id = 1 OR vec_id > 9"))
    actual = sorted(result.neighbours.collect())
    assert list(map(tuple, actual)) == [
        (1, 1, 2, pytest.approx(0.5**0.5)),
        (1, 2, 3, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_no_candidates(spark, rows):
    assert (
        nearest_neighbours(table(spark, rows), table(spark, rows)).neighbours.collect()
        == []
    )
