"""Hourly time series per district, with time-based rather than row-based lags."""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.clock import HOURS_PER_DAY, from_epoch_hour, to_epoch_hour
from hazecast.functions.numbers import is_finite, snap_to_zero
from hazecast.functions.sql_text import quoted_name
from hazecast.operators.cleaning import has_district_and_time
from hazecast.operators.joins import lookup_join
from hazecast.operators.moments import sample_covariances
from hazecast.operators.skew import build_hot_key_filter
from hazecast.schema import LAGS, TARGET
from hazecast.sources.small import create_small_dataframe

HOUR_KEYS = ("district", "hour_no")

_BLOCK_HOURS = 30 * HOURS_PER_DAY


def add_epoch_hour(readings: DataFrame) -> DataFrame:
    """Add ``hour_no``, the epoch hour containing ``obs_ts``."""
    return readings.withColumn("hour_no", to_epoch_hour(F.col("obs_ts")))


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null district and timestamp and a finite pm25."""
    return readings.where(has_district_and_time() & is_finite(TARGET))


def get_latest_hourly_values(
    readings: DataFrame, columns: Sequence[str] = (TARGET,)
) -> DataFrame:
    """Return ``columns`` of the last reading received with a finite pm25, per district and hour."""
    return (
        add_epoch_hour(filter_valid_readings(readings))
        .groupBy(*HOUR_KEYS)
        .agg(*(F.max_by(name, "reading_id").alias(name) for name in columns))
    )


def add_clock_offsets(
    hourly: DataFrame, column: str, offsets: Mapping[str, int], mark: str | None = None
) -> DataFrame:
    """Add a per-district lead (positive hours) or lag (negative hours) for each named offset.

    ``hourly`` must have at most one row per district and ``hour_no``; missing hours yield null.
    ``mark`` names an optional boolean flag, propagated to rows that take a value from a flagged row.
    """
    return _add_offset_aggregates(hourly, F.max(column), offsets, mark)


def _add_offset_aggregates(
    df: DataFrame, agg_expr: Column, offsets: Mapping[str, int], mark: str | None = None
) -> DataFrame:
    """Add a column per named offset, applying ``agg_expr`` to the district's rows at that hour."""
    hour = F.col("hour_no")
    lookback = max(0, -min(offsets.values()))
    lookahead = max(0, *offsets.values())
    window = Window.partitionBy("district", "block").orderBy(hour)
    frames = {
        name: window.rangeBetween(hours, hours) for name, hours in offsets.items()
    }
    shifted = {name: agg_expr.over(frame) for name, frame in frames.items()}
    if mark:
        shifted[mark] = F.greatest(
            mark, *(F.max(mark).over(frame) for frame in frames.values())
        )
    return (
        _assign_time_blocks(df, lookback, lookahead)
        .withColumns(shifted)
        .where(F.col("block") == F.floor(hour / _BLOCK_HOURS))
        .drop("block")
    )


def add_clock_lags(readings: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add ``pm25_lag_<k>h`` to every reading: the district's hourly value ``k`` hours earlier."""
    offsets = {f"{TARGET}_lag_{lag}h": -lag for lag in lags}
    df = add_epoch_hour(readings)
    latest_value = F.max_by(TARGET, F.when(is_finite(TARGET), F.col("reading_id")))
    valid = df.where(has_district_and_time())
    block = F.floor(F.col("hour_no") / _BLOCK_HOURS)
    if (
        build_hot_key_filter(valid.withColumn("block", block), ["district", "block"])
        is None
    ):
        keys = (*HOUR_KEYS, "reading_id", TARGET)
        packed = valid.select(*keys, F.struct(*df.drop(*keys).columns).alias("others"))
        lagged = _add_offset_aggregates(packed, latest_value, offsets).select(
            *keys, "others.*", *offsets
        )
        combined = lagged.unionByName(
            df.where(~has_district_and_time()), allowMissingColumns=True
        )
        return combined.select(*readings.columns, *offsets)

    # The window partitions would be skewed, so pre-aggregate to one row per district and hour.
    hourly = valid.groupBy(*HOUR_KEYS).agg(latest_value.alias("value"))
    lagged = add_clock_offsets(hourly, "value", offsets).drop("value")
    return lookup_join(df, lagged, HOUR_KEYS, "left").select(
        *readings.columns, *offsets
    )


def autocorrelation(hourly: DataFrame, column: str, max_lag: int) -> DataFrame:
    """Compute the autocorrelation at lags of 1 to ``max_lag`` hours, pooled across districts.

    Values must be finite. Each task expands one batch at a time into a dense hourly array and
    shifts it, so lag pairs are never materialized as rows and task memory is independent of
    partition size.
    """

    def generate_lag_pairs(batches: Iterable[pa.RecordBatch]):
        history = np.full(max_lag, np.nan)
        for batch in batches:
            step, values, in_block = (
                field.to_numpy(zero_copy_only=False) for field in batch.columns
            )
            grid = np.append(history, np.full(step.sum(), np.nan))
            indices = step.cumsum() + max_lag - 1
            grid[indices] = values
            history = grid[len(grid) - max_lag :]
            indices = indices[in_block]
            values = values[in_block]
            for lag in range(1, max_lag + 1):
                lagged = grid[indices - lag]
                has_lag = ~np.isnan(lagged)
                yield lag, np.array([values[has_lag], lagged[has_lag]])

    hour = F.col("hour_no")
    prev_hour = F.lag(hour).over(Window.partitionBy("district", "block").orderBy(hour))
    # Use a step of max_lag + 1 at block starts and after long gaps, so no lag reaches across them.
    steps = (
        _assign_time_blocks(hourly, max_lag, 0)
        .withColumn("_step", F.least(hour - prev_hour, F.lit(max_lag + 1)))
        .sortWithinPartitions("district", "block", hour)
        .select(
            "_step",
            column,
            (F.col("block") == F.floor(hour / _BLOCK_HOURS)).alias("_is_own"),
        )
    )
    correlations = (
        sample_covariances(steps, generate_lag_pairs)
        .where(F.col("a") < F.col("b"))
        .select(
            F.col("sample").cast("int").alias("lag_hours"),
            F.col("n").alias("n_pairs"),
            "corr",
        )
    )
    lags = create_small_dataframe(
        hourly.sparkSession, zip(range(1, max_lag + 1)), "lag_hours int"
    )
    return lags.join(correlations, "lag_hours", "left").fillna({"n_pairs": 0})


def find_hourly_gaps(readings: DataFrame) -> DataFrame:
    """Find maximal runs of missing hours between each district's first and last reading.

    Readings are first aggregated into bitmaps (one bit per hour, 64 hours per row), so only the
    bitmaps are shuffled and a district contributes 137 rows a year regardless of reading volume.
    """
    hour = F.col("hour_no")
    word = F.col("word")
    bits = F.col("bits")
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(hour, 64).cast("int")
    )
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda pos: F.bit_get(bits, pos) == 1
    )
    prev_word_max = F.lag(F.array_max("hours")).over(
        Window.partitionBy("district").orderBy(word)
    )
    prev_hour = F.coalesce(F.get("hours", F.col("index") - 1), "last_before")
    return (
        add_epoch_hour(readings.where(has_district_and_time()))
        .groupBy("district", F.shiftright(hour, 6).alias("word"))
        .agg(F.bit_or(bitmask).alias("bits"))
        .repartition("district")
        .withColumn("hours", F.transform(set_bits, lambda pos: word * 64 + pos))
        .withColumn("last_before", prev_word_max)
        .select("*", F.posexplode("hours").alias("index", "hour_no"))
        .where(hour - prev_hour > 1)
        .select(
            "district",
            from_epoch_hour(prev_hour + 1).alias("gap_start"),
            from_epoch_hour(hour - 1).alias("gap_end"),
            (hour - prev_hour - 1).alias("n_hours"),
        )
    )


def fill_short_gaps(
    readings: DataFrame, columns: Sequence[str], max_gap: int
) -> DataFrame:
    """Resample to one row per district and ``hour_start``, interpolating short gaps.

    Each column takes the last finite value received for the hour. Gaps of up to ``max_gap`` hours
    are linearly interpolated and counted in ``n_filled``. Hours left with no values are omitted.
    """
    hour = F.col("hour_no")
    step = F.col("step")
    max_span = max_gap + 1
    # All windows sort ascending over the same blocks, so the rows are shuffled and sorted once.
    window = Window.partitionBy("district", "block").orderBy(hour)

    def get_next_non_null(name: str) -> Column:
        return F.expr(f"lead({quoted_name(name)}) IGNORE NULLS").over(window)

    leads = {}
    spans = {}
    values = []
    filled_flags = []
    for name in columns:
        prev_value, next_value, prev_hour, next_hour, span = (
            F.col(f"{name}_{suffix}")
            for suffix in ("before", "after", "since", "until", "span")
        )
        leads |= {
            f"{name}_after": get_next_non_null(name),
            f"{name}_until": get_next_non_null(f"{name}_hour"),
        }
        spans[f"{name}_span"] = F.when(
            next_hour - prev_hour <= max_span, next_hour - prev_hour
        )
        observed = F.when(step == 0, F.col(name))
        interpolated = prev_value + (next_value - prev_value) * (
            (hour - prev_hour) / span
        )
        values.append(F.coalesce(observed, snap_to_zero(interpolated)).alias(name))
        filled_flags.append((observed.isNull() & span.isNotNull()).cast("int"))

    can_interpolate = F.coalesce(*spans).isNotNull()
    last_step = F.when(can_interpolate, F.col("following") - hour - 1).otherwise(0)
    return (
        _aggregate_observed_hours(readings, columns, max_span)
        .withColumns(leads)
        .withColumns(spans)
        .where(F.coalesce(*columns).isNotNull() | can_interpolate)
        .withColumn("step", F.explode(F.sequence(F.lit(0), last_step)))
        .withColumn("hour_no", hour + step)
        .where(F.col("block") == F.floor(hour / _BLOCK_HOURS))
        .select(
            "district",
            from_epoch_hour(hour).alias("hour_start"),
            *values,
            F.when(step == 0, F.col("n_readings")).otherwise(0).alias("n_readings"),
            sum(filled_flags).alias("n_filled"),
        )
    )


def _aggregate_observed_hours(
    readings: DataFrame, columns: Sequence[str], overlap: int
) -> DataFrame:
    """Aggregate readings by district and hour within the blocks from ``_assign_time_blocks``.

    Adds ``n_readings`` and ``following``, the next hour with readings. Each column holds the last
    finite value received for the hour, and ``<column>_hour`` holds the hour if such a value exists.
    ``<column>_before`` and ``<column>_since`` are their forward-filled versions.
    """
    hour = F.col("hour_no")
    reading_id = F.col("reading_id")
    df = add_epoch_hour(readings.where(has_district_and_time())).select(
        *HOUR_KEYS,
        reading_id,
        F.lit(1).cast("bigint").alias("n_readings"),
        *(
            F.when(is_finite(c) & reading_id.isNotNull(), F.col(c)).alias(c)
            for c in columns
        ),
    )
    # Only hot districts benefit from pre-aggregating to one row per hour before the shuffle.
    is_hot = build_hot_key_filter(df, ["district"])
    if is_hot is not None:
        latest = (
            F.max_by(c, F.when(F.isnotnull(c), reading_id)).alias(c) for c in columns
        )
        hot_groups = df.where(is_hot).groupBy(*HOUR_KEYS)
        df = df.where(~is_hot).union(
            hot_groups.agg(F.max(reading_id), F.count("*"), *latest)
        )

    window = Window.partitionBy("district", "block").orderBy(hour, reading_id)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_count = F.col("through")
    window_exprs = {
        "following": F.lead(hour).over(window),
        "through": F.sum("n_readings").over(running_window),
    }
    hourly_exprs = {
        "n_readings": running_count - F.lag(running_count, 1, 0).over(window)
    }
    for name in columns:
        last_value_col = f"{name}_before"
        last_hour_col = f"{name}_since"
        window_exprs[last_value_col] = F.last(name, ignorenulls=True).over(
            running_window
        )
        window_exprs[last_hour_col] = F.last(
            F.when(F.isnotnull(name), hour), ignorenulls=True
        ).over(running_window)
        hourly_exprs[name] = F.when(F.col(last_hour_col) == hour, F.col(last_value_col))
        hourly_exprs[f"{name}_hour"] = F.when(F.col(last_hour_col) == hour, hour)
    return (
        _assign_time_blocks(df, overlap, overlap)
        .withColumns(window_exprs)
        .where(~hour.eqNullSafe(F.col("following")))
        .withColumns(hourly_exprs)
    )


def _assign_time_blocks(hourly: DataFrame, lookback: int, lookahead: int) -> DataFrame:
    """Assign each row to its time ``block`` and replicate it to blocks that need it as context.

    This bounds the number of hours per district and block, regardless of series length.
    """
    hour = F.col("hour_no")
    first = F.floor((hour - lookahead) / _BLOCK_HOURS)
    last = F.floor((hour + lookback) / _BLOCK_HOURS)
    return hourly.withColumn("block", F.explode(F.sequence(first, last)))
