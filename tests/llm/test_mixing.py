import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazecast.llm.mixing import plan_mixture, apply_mixture_plan, word_count
from tests.helpers import configured
from tests.llm.helpers import documents, make_text, collect_sorted, uses_python_udf


@pytest.fixture(scope="module")
def sized(spark):
    """Build sources of 1,000, 100, 6,000, 0 and 900 words (names in code point order, null last)."""
    rows = [(i, make_text(10, i), None, "Z") for i in range(100)] + [
        (100, make_text(100, 1), None, "a")
    ]
    rows += [(i, make_text(20, i), None, "null") for i in range(200, 500)]
    rows += [(500, None, None, "é"), (501, " \t\n", None, "é")]
    rows += [(doc_id, "a\xa0b\x0bc " * 15, None, None) for doc_id in [7, None] * 15]
    random.Random(1).shuffle(rows)
    return documents(spark, rows).withColumn("size", word_count())


@pytest.mark.parametrize(
    ("weights", "total", "targets"),
    [
        ((3, 1, 2), 1.5, [2000, 200, 8000, 0, 1800]),
        ((3, 1, 2), 0.1, [2400 / 7, 800 / 7, 1600 / 7, 0, 800 / 7]),
        ({"Z": 1, None: 3, "absent": 5}, 0.4, [1400, 0, 0, 0, 1800]),
        ((1,), 9, [2000, 200, 12_000, 0, 1800]),
    ],
)
def test_samples_each_source_to_exact_budget(sized, weights, total, targets):
    plan_df = plan_mixture(sized, weights, total, max_epochs=2)
    rows = plan_df.withColumn("order", F.xxhash64(F.lit(0), "doc_id")).collect()
    assert len(rows) == sized.count() and not uses_python_udf(plan_df)
    for source, target in zip(["Z", "a", "null", "é", None], targets):
        source_rows = sorted(
            (r for r in rows if r.source == source), key=lambda r: (r.order, -r.taken)
        )
        expected, remaining = Counter(), int(target)
        for index, row in [*enumerate(source_rows)] * 2:
            expected[index] += min(remaining, row.size)
            remaining -= min(remaining, row.size)
        assert [row.taken for row in source_rows] == list(expected.values())
        assert all(
            row.target == pytest.approx(target) and row.key == "extra"
            for row in source_rows
        )
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }


def test_sampling_depends_on_seed_not_partitioning(spark, sized):
    def collect_plan(df, seed):
        return collect_sorted(
            plan_mixture(df, (1,), 0.3, seed=seed).select("doc_id", "taken")
        )

    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        repartitioned_plan = collect_plan(sized.repartition(5), 0)
    assert repartitioned_plan == collect_plan(sized, 0) != collect_plan(sized, 1)


def test_mixture_word_counts_match_plan(sized):
    plan_df = plan_mixture(sized, (3, 1, 2), 0.4321, max_epochs=2)
    actual_df = (
        apply_mixture_plan(plan_df).groupBy("doc_id", "source").agg(F.sum(word_count()))
    )
    expected_df = (
        plan_df.where("taken > 0").groupBy("doc_id", "source").agg(F.sum("taken"))
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)
    assert apply_mixture_plan(plan_mixture(sized.limit(0), (1,))).collect() == []
