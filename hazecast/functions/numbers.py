"""Expressions for numeric columns that may contain null, NaN or infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_TOLERANCE = 1e-9


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinity with null."""
    return F.when(is_finite(col_name), F.col(col_name))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, leaving infinity unchanged."""
    return F.nanvl(value, F.lit(None))


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``ZERO_TOLERANCE`` of zero with 0 to remove floating-point noise."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def fast_round(value: Column, digits: int) -> Column:
    """Round a small number in double arithmetic, which is far cheaper per row than ``F.round``."""
    scale = 10.0**digits
    return F.rint(value * scale) / scale + 0.0
