"""Split each series chronologically, so that its test rows never precede its training rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.operators.series import Series

TRAIN_FRACTION = 0.7


def split_by_time(
    series: Series, train_fraction: float = TRAIN_FRACTION, pinned: bool = False
) -> DataFrame:
    """Add ``row_num``, ``n_rows``, ``split_point`` and ``split`` ('train' or 'test').

    The first ``floor(n_rows * train_fraction)`` rows of each series form the training set. The
    product uses double-precision arithmetic, so 70% of 90 rows is 62. Set ``pinned`` to checkpoint
    the rows for cheap reuse.
    """
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"train_fraction must lie between 0 and 1, not {train_fraction}"
        )
    is_train_row = F.col("row_num") <= F.col("split_point")
    return (
        series.with_row_numbers(pinned=pinned)
        .rows.withColumn(
            "split_point", F.floor(F.col("n_rows") * float(train_fraction))
        )
        .withColumn("split", F.when(is_train_row, "train").otherwise("test"))
    )


def is_train() -> Column:
    """Return a filter for rows in the training period."""
    return F.col("split") == "train"


def is_test() -> Column:
    """Return a filter for rows in the test period."""
    return F.col("split") == "test"


def is_fit() -> Column:
    """Return a filter for the first 80% of each series' training rows."""
    return F.col("row_num") * 5 <= F.col("split_point") * 4


def is_validation() -> Column:
    """Return a filter for the training rows that ``is_fit`` holds out for model selection."""
    return is_train() & ~is_fit()


def in_first_percent(percent: int) -> Column:
    """Return a filter for exactly the first ``floor(n_rows * percent / 100)`` rows of a series."""
    return F.col("row_num") * 100 <= F.col("n_rows") * percent
