"""Target-encode districts by mean training pm25, using one column regardless of cardinality.

Each mean is smoothed with the prior (the global training mean), weighted as one extra reading.
Training rows are encoded using only their preceding rows, to avoid target leakage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.operators.joins import join_dimension
from hazecast.operators.series import Series
from hazecast.operators.split import is_test, is_train
from hazecast.schema import TARGET


def district_values(examples: DataFrame) -> DataFrame:
    """Compute ``n_history`` and ``district_value`` per district; the null district holds the prior."""
    train_df = examples.where(is_train())
    prior = F.lit(train_df.agg(F.avg(TARGET)).first()[0]).cast("double")
    has_district = F.isnotnull("district")
    smoothed_mean = (F.sum(TARGET) + prior) / (F.count("*") + 1)
    return train_df.rollup("district").agg(
        F.when(has_district, F.count("*")).otherwise(0).alias("n_history"),
        F.when(has_district, smoothed_mean).otherwise(prior).alias("district_value"),
    )


def encode_new_rows(df: DataFrame, encodings: DataFrame) -> DataFrame:
    """Join stored ``district_values`` to ``df``, falling back to the prior for unseen districts."""
    encoded_df = join_dimension(df, encodings, ["district"], "left").fillna(
        {"n_history": 0}
    )
    return encoded_df.withColumn(
        "district_value", F.coalesce("district_value", F.lit(_get_prior(encodings)))
    )


def encode_by_history(examples: DataFrame, encodings: DataFrame) -> DataFrame:
    """Encode training rows from their preceding rows and test rows from the stored encodings.

    Returns an empty DataFrame if there is no prior.
    """
    prior = _get_prior(encodings)
    if prior is None:
        return encode_new_rows(examples, encodings).limit(0)
    train_df = examples.where(is_train()).withColumn("known", F.col(TARGET))
    series = Series.of(train_df, ["district"], ["row_num"]).with_lags("known", [1])
    running_sums = series.with_running_sum("known_lag_1", "earlier", "overall").rows
    smoothed_mean = (F.coalesce("earlier", F.lit(0.0)) + prior) / F.col("row_num")
    encoded_train_df = running_sums.withColumns(
        {"n_history": F.col("row_num") - 1, "district_value": smoothed_mean}
    )
    encoded_test_df = encode_new_rows(examples.where(is_test()), encodings)
    return encoded_train_df.select(*encoded_test_df.columns).union(encoded_test_df)


def _get_prior(encodings: DataFrame) -> float | None:
    return encodings.where(F.isnull("district")).agg(F.max("district_value")).first()[0]
