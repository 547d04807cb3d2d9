"""Prediction intervals from held-out errors (split conformal prediction; Lei et al. 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.operators.ranks import has_rank, rank_distinct_values
from hazecast.schema import TARGET


def half_width(
    validation_df: DataFrame, percent: int, label: str = TARGET
) -> float | None:
    """Return the interval half-width for ``percent`` coverage, or None if the input is empty.

    This is exactly the ``ceil(percent * (n + 1) / 100)``-th smallest of the n absolute errors,
    with the rank capped at n.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must lie in (0, 100], not {percent}")
    errors_df = validation_df.select(
        F.abs(F.col(label) - F.col("prediction")).alias("error")
    )
    rank = F.least("n_rows", F.ceil(percent * (F.col("n_rows") + 1) / 100))
    return (
        rank_distinct_values(errors_df, ["error"])
        .where(has_rank(rank))
        .agg(F.max("value"))
        .first()[0]
    )


def add_intervals(
    scored_df: DataFrame, margin: float | None, label: str = TARGET
) -> DataFrame:
    """Add ``lower_bound``, ``upper_bound`` and a ``covered`` flag for the actual value."""
    prediction = F.col("prediction")
    margin = F.lit(margin).cast("double")
    return scored_df.withColumns(
        {
            "lower_bound": prediction - margin,
            "upper_bound": prediction + margin,
            "covered": F.abs(F.col(label) - prediction) <= margin,
        }
    )
