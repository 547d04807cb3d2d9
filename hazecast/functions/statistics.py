"""Aggregates that safely handle constant and nearly empty groups.

Constant columns are detected with ``min = max``. Their computed variance may be nonzero because
merging partial aggregates adds floating-point error, and a ratio of two such values looks valid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def varies(value: Column | str) -> Column:
    """Return whether the group has at least two distinct values, or null if it has no values."""
    return F.min(value) < F.max(value)


def population_std(value: Column | str) -> Column:
    """Return the population standard deviation, which is exactly 0 for a constant group."""
    return F.when(~varies(value), 0.0).otherwise(F.stddev_pop(value))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null if either column is constant.

    ``x`` and ``y`` must be null in the same rows.
    """
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies(x) & varies(y), correlation)


def error_metrics(actual: Column, predicted: Column) -> dict[str, Column]:
    """Compute ``n_scored``, ``mae``, ``mse``, ``rmse`` and ``r2`` where both values are non-null.

    ``r2`` is measured against the mean of the scored actuals and may be negative. It is null for
    fewer than two rows. For constant actuals it is 1 if every error is 0, and 0 otherwise.
    """
    error = predicted - actual
    actual = F.when(predicted.isNotNull(), actual)
    n_scored = F.count(error)
    mae = F.avg(F.abs(error))
    mse = F.avg(error * error)
    r2 = (
        F.when(n_scored < 2, F.lit(None))
        .when(varies(actual), 1 - F.try_divide(mse, F.var_pop(actual)))
        .otherwise((mae == 0).cast("double"))
    )
    return {"n_scored": n_scored, "mae": mae, "mse": mse, "rmse": F.sqrt(mse), "r2": r2}
