"""Test that skew handling in series and joins preserves results and bounds task size."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from hazecast import settings
from hazecast.operators.joins import (
    lookup_join,
    join_dimension,
    measure_hash_table_bytes,
)
from hazecast.operators.series import Series
from hazecast.operators.skew import build_hot_key_filter, slice_hot_keys
from hazecast.sources.scratch import pin
from hazecast.sources.small import create_small_dataframe
from tests.compare import assert_same_rows
from tests.helpers import configured, get_physical_plan

OFFSETS = (1, 6, 24)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None] * 2 + list("abcdefgh")
    return [
        (
            rng.choice(keys),
            rng.choice([None, 5, 5, rng.randrange(40)]),
            row_id,
            rng.choice([None, row_id]),
        )
        for row_id in rng.sample(range(900), 900)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return pin(
        create_small_dataframe(spark, rows, "key string, time int, id int, value int")
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which a third of the rows share the same key and time."""
    is_hot = F.col("id") % 3 == 0
    return spark.range(900_000).withColumns(
        {
            "key": F.when(is_hot, -1).otherwise(F.col("id") % 1000),
            "time": F.when(is_hot, 0).otherwise(F.col("id")),
        }
    )


def compute_expected(rows):
    expected = set()
    sorted_rows = sorted(
        rows, key=lambda row: (str(row[0]), row[1] is None, row[1] or 0, row[2])
    )
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        series = list(group)
        filtered = [
            (row[2], *(series[i - k][3] if i >= k else None for k in OFFSETS))
            for i, row in enumerate(series)
            if not 200 < row[2] < 500
        ]
        sums = list(accumulate(row[0] for row in filtered))
        expected |= {
            (*row, i + 1, len(filtered), sums[i], sums[-1])
            for i, row in enumerate(filtered)
        }
    return expected


@pytest.mark.parametrize("hot_rows", [1, 7, 100, 10_000])
def test_lags_row_numbers_and_sums_are_independent_of_slice_size(
    spark, rows, frame, hot_rows
):
    with configured(spark, {settings.HOT_KEY_ROWS: hot_rows}):
        series = Series.of(frame, ["key"], ["time", "id"])
    result = (
        series.with_lags("value", OFFSETS)
        .where(~F.col("id").between(201, 499))
        .with_row_numbers()
        .with_running_sum("id", "so_far", "overall")
        .rows.drop("key", "time", "value")
        .collect()
    )
    assert len(result) == len(set(result))
    assert set(map(tuple, result)) == compute_expected(rows)


def test_series_without_keys_assigns_global_row_numbers(frame, as_if_large):
    numbered_df = Series.of(frame, [], ["id"]).with_row_numbers().rows
    assert {(row.row_num - row.id, row.n_rows) for row in numbered_df.collect()} == {
        (1, 900)
    }


def test_hot_key_with_identical_timestamps_is_split(skewed):
    sliced_df, _ = slice_hot_keys(skewed, ["key"], ["time", "id"], "slice")
    assert (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0]
        < 60_000
    )


def test_thousands_of_slices_preserve_sort_order(spark, skewed):
    with configured(spark, {settings.HOT_KEY_ROWS: 500}):
        sliced_df, _ = slice_hot_keys(
            skewed.where("key = -1"), ["key"], ["time", "id"], "slice"
        )
    ranges = sorted(
        sliced_df.groupBy("slice").agg(F.min("id"), F.max("id"), F.count("*")).collect()
    )
    assert ranges == [(i, 375 * i, 375 * i + 372, 125) for i in range(2400)]


def test_skew_detection_matches_only_hot_keys(skewed):
    hot_keys_df = (
        skewed.where(build_hot_key_filter(skewed, ["key"])).select("key").distinct()
    )
    assert [row.key for row in hot_keys_df.collect()] == [-1]
    assert build_hot_key_filter(skewed, ["id"]) is None
    assert slice_hot_keys(skewed.where("key >= 0"), ["key"], ["id"], "slice")[1] is None


def test_lag_offsets_must_be_positive(frame):
    with pytest.raises(ValueError, match="positive"):
        Series.of(frame, ["key"], ["id"]).with_lags("value", [0])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(spark, frame, as_if_large, how):
    lookup_df = create_small_dataframe(
        spark, [("hot", 1), ("a", 2), ("unused", 3), (None, 4)], "key string, x int"
    )
    joined_df = lookup_join(frame, lookup_df, ["key"], how)
    assert "Union" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, frame.join(lookup_df, "key", how))


def test_dimension_join_detects_hot_keys_from_precomputed_counts(frame, as_if_large):
    dim_df = pin(
        frame.groupBy("key").agg(F.count("*").alias("size"), F.max("id").alias("last"))
    )
    joined_df = join_dimension(frame, dim_df, ["key"], "left", size="size")
    assert "Union" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, frame.join(dim_df.drop("size"), "key", "left"))


def test_dimension_is_broadcast_only_within_size_limit(spark, frame):
    dim_df = create_small_dataframe(
        spark, [("a", "x" * 1000)], "key string, text string"
    )
    size_bytes = measure_hash_table_bytes(dim_df)
    assert size_bytes > 1000
    for limit, is_broadcast in ((size_bytes, True), (size_bytes - 1, False)):
        limits = {
            settings.BROADCAST_BYTES: limit,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
        with configured(spark, limits):
            assert (
                "Broadcast" in get_physical_plan(join_dimension(frame, dim_df, ["key"]))
            ) == is_broadcast
