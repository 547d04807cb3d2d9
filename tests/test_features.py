"""Known-answer tests for lags, cleaning, the train/test split and encoders."""

import math

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from hazecast.operators.cleaning import drop_incomplete
from hazecast.operators.encoding import Dictionary, describe_indicators
from hazecast.operators.features import add_row_lags, feature_columns, split_examples
from hazecast.operators.hourly import add_clock_lags, add_clock_offsets, fill_short_gaps
from hazecast.operators.split import is_fit, is_validation
from hazecast.operators.target_encoding import district_values, encode_new_rows
from hazecast.plans.features import chronological_split, lag_features
from hazecast.schema import BASE_FEATURES
from hazecast.sources.small import create_small_dataframe
from tests.helpers import get_physical_plan, make_ramp_readings, make_readings_df


def collect_examples(spark, rows, **options):
    return (
        split_examples(make_readings_df(spark, rows), **options)
        .orderBy("reading_id")
        .collect()
    )


def test_split_drops_24_warmup_rows_and_uses_double_precision(spark):
    counts_by_length = {24: (0, 0), 25: (0, 1), 34: (7, 3), 114: (62, 28)}
    rows = [
        row for n in counts_by_length for row in make_ramp_readings(n, str(n), 1000 * n)
    ]
    splits = [(row.district, row.split) for row in collect_examples(spark, rows)]
    assert counts_by_length == {
        n: (splits.count((str(n), "train")), splits.count((str(n), "test")))
        for n in counts_by_length
    }


def test_training_rows_split_80_20_into_fit_and_validation(spark):
    examples_df = split_examples(make_readings_df(spark, make_ramp_readings(114)))
    assert examples_df.agg(
        F.count_if(is_fit()), F.count_if(is_validation())
    ).first() == (49, 13)


def test_drops_rows_with_missing_target_or_lag(spark):
    rows = make_ramp_readings(60)
    rows[30]["pm25"] = math.nan
    retained_ids = {row.reading_id for row in collect_examples(spark, rows)}
    assert retained_ids == set(range(24, 60)) - {30, 31, 36, 54}


def test_lags_are_computed_before_dropping_rows(spark):
    rows = make_ramp_readings(60)
    rows[30]["aqi"] = None
    lags = {row.reading_id: row.pm25_lag_1 for row in collect_examples(spark, rows)}
    assert 30 not in lags
    assert lags[31] == 30


def test_drop_incomplete_keeps_infinity_unless_finite_is_set(spark):
    rows = make_ramp_readings(3)
    rows[0]["co"], rows[1]["co"] = -math.inf, math.nan
    df = make_readings_df(spark, rows)
    assert (drop_incomplete(df).count(), drop_incomplete(df, finite=True).count()) == (
        2,
        1,
    )


def test_missing_hour_shifts_row_lags_but_not_clock_lags(spark):
    df = make_readings_df(
        spark, [row for row in make_ramp_readings(35) if row["reading_id"] != 27]
    )
    row_lags = add_row_lags(df).where("reading_id = 28").first()
    clock_lags = add_clock_lags(df).where("reading_id = 28").first()
    assert (row_lags.pm25_lag_1, row_lags.pm25_lag_6) == (26, 21)
    assert (clock_lags.pm25_lag_1h, clock_lags.pm25_lag_6h) == (None, 22)


def test_clock_offsets_cross_time_bucket_boundaries(spark):
    hourly_df = spark.range(-2000, 2000).select(
        F.lit("a").alias("district"), F.col("id").alias("hour_no")
    )
    shifted = add_clock_offsets(
        hourly_df, "hour_no", {"before": -24, "after": 24}
    ).collect()
    assert sorted((row.hour_no, row.before, row.after) for row in shifted) == [
        (hour, hour - 24 if hour >= -1976 else None, hour + 24 if hour < 1976 else None)
        for hour in range(-2000, 2000)
    ]


def test_features_are_numeric_columns_except_target_and_metadata(spark):
    examples_df = split_examples(
        make_readings_df(spark, make_ramp_readings(1)).withColumn("traffic", F.lit(1.0))
    )
    assert set(feature_columns(examples_df)) == {*BASE_FEATURES, "traffic"}


def test_lagging_cleaning_and_splitting_use_one_shuffle_and_one_sort(
    spark, sample_tables
):
    plan = get_physical_plan(chronological_split(spark, sample_tables))
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("FileScan")) == (
        1,
        1,
        1,
    )


def test_lag_features_prunes_unused_columns(spark, sample_tables):
    assert "temperature" not in get_physical_plan(lag_features(spark, sample_tables))


@pytest.fixture(scope="module")
def dictionary(spark):
    values = ["b", "c", "c", "a", "Z", None]
    return Dictionary.fit(create_small_dataframe(spark, zip(values), "district string"))


@pytest.fixture(scope="module")
def new_rows(spark):
    return create_small_dataframe(
        spark, [("b",), ("unseen",), (None,)], "district string"
    )


def test_codes_are_ordered_by_code_point_or_frequency(dictionary):
    def collect_codes(encoder):
        return {row.district: row.district_code for row in encoder.codes.collect()}

    assert collect_codes(dictionary) == {"Z": 0, "a": 1, "b": 2, "c": 3}
    assert collect_codes(dictionary.reordered("frequency")) == {
        "c": 0,
        "Z": 1,
        "a": 2,
        "b": 3,
    }


def test_unknown_values_get_reserved_code_and_zero_vector(dictionary, new_rows):
    encoded = {
        row.district: (row.district_code, row.indicators.toArray().tolist())
        for row in dictionary.one_hot(new_rows).collect()
    }
    assert encoded == {
        "b": (2, [0, 0, 1, 0]),
        "unseen": (4, [0] * 4),
        None: (4, [0] * 4),
    }


def test_indicators_are_compatible_with_vector_assembler(dictionary, new_rows):
    assembler = VectorAssembler(
        inputCols=["district_code", "indicators"], outputCol="features"
    )
    row = (
        assembler.transform(dictionary.one_hot(new_rows))
        .where("district = 'b'")
        .first()
    )
    assert row.features.toArray().tolist() == [2, 0, 0, 1, 0]


def test_one_hot_handles_high_cardinality(spark):
    df = spark.range(40_000).withColumn("district", F.format_string("d%05d", "id"))
    large_dictionary = Dictionary.fit(df)
    encoded_df = large_dictionary.one_hot(df).withColumns(describe_indicators())
    assert encoded_df.where("hot_index = id AND n_indicators = 40000").count() == 40_000


def test_unseen_districts_are_target_encoded_with_the_prior(spark, new_rows):
    examples_df = split_examples(
        make_readings_df(
            spark, make_ramp_readings(26) + make_ramp_readings(29, "b", 100)
        )
    )
    encoded = encode_new_rows(new_rows, district_values(examples_df)).collect()
    prior = (24 + 24 + 25 + 26) / 4
    assert set(encoded) == {
        ("b", 3, (75 + prior) / 4),
        ("unseen", 0, prior),
        (None, 0, prior),
    }


def test_gaps_are_filled_across_time_buckets(spark):
    sparse_df = make_readings_df(spark, make_ramp_readings(5041)[::7])
    filled_pdf = (
        fill_short_gaps(sparse_df, ["pm25"], 6).orderBy("hour_start").toPandas()
    )
    assert list(filled_pdf.pm25) == pytest.approx(list(range(5041)))
