"""Skew-aware lags, row numbers and running sums over series of any length.

A regular window processes a whole series in one task. Here, a hot key's series is split into
consecutive slices that are windowed independently. The state needed from preceding slices (their
trailing values or totals) fits in one small row per slice. There are at most
``MAX_SLICE_BOUNDARIES + MAX_HOT_KEYS`` such rows (see ``skew``), so they are broadcast. Without hot
keys, the plan uses a regular window. In both cases, lagging, filtering and then numbering the rows
takes a single shuffle and sort.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazecast.operators.skew import slice_hot_keys
from hazecast.sources.scratch import (
    NO_STATISTICS_OPTIONS,
    pin,
    checkpoint_with_revisions,
)

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted by ``order``, ascending with nulls last."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    _is_hot: Column | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Series":
        """Create a series from ``df``. With empty ``keys``, all rows form a single series.

        ``order`` must be unique within a key, except for rows later merged by ``paired``. This
        counts and samples ``df``, so checkpoint it with ``pin`` first if it is costly to compute.
        """
        sliced_df, is_hot = slice_hot_keys(df, keys, order, _SLICE_COLUMN)
        return cls(sliced_df, tuple(keys), tuple(order), is_hot)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including all columns added so far."""
        return self._rows.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> "Series":
        """Filter the rows; subsequent window operations see only those that match."""
        return replace(self, _rows=self._rows.where(condition))

    def drop(self, *columns: str) -> "Series":
        """Drop columns, which must not be key or ordering columns."""
        return replace(self, _rows=self._rows.drop(*columns))

    def with_columns(self, columns: Mapping[str, Column]) -> "Series":
        """Add or replace columns, which must not be key or ordering columns."""
        return replace(self, _rows=self._rows.withColumns(dict(columns)))

    def paired(self, column: str) -> "Series":
        """Merge pairs of rows that tie on ``order``.

        The row where ``column`` is null takes the other's value, and the other is dropped. On a
        union of two tables this acts as a full outer join, reusing the shuffle and sort that later
        steps already require.
        """
        peer_window = self._ordered_slice().rangeBetween(
            Window.currentRow, Window.currentRow
        )
        should_keep = F.isnull(column) | (F.count("*").over(peer_window) == 1)
        value = F.first(column, ignorenulls=True).over(peer_window)
        df = self._rows.withColumns({column: value, "_is_kept": should_keep})
        return replace(self, _rows=df.where("_is_kept").drop("_is_kept"))

    def with_lags(self, column: str, offsets: Sequence[int]) -> "Series":
        """Add ``<column>_lag_<k>``: the value ``k`` rows earlier, or null if there is none."""
        if min(offsets) < 1:
            raise ValueError(f"lags must be positive, not {tuple(offsets)}")
        window = self._ordered_slice()
        lag_names = {offset: f"{column}_lag_{offset}" for offset in offsets}
        lags = {
            name: F.lag(column, offset).over(window)
            for offset, name in lag_names.items()
        }
        if self._is_hot is None:
            return replace(self, _rows=self._rows.withColumns(lags))

        df = self._rows.withColumns({**lags, "_place": F.row_number().over(window)})
        row_num = F.col("_place")
        corrected_lags = {
            name: F.when(row_num > offset, F.col(name)).otherwise(
                F.get("_earlier", offset - row_num)
            )
            for offset, name in lag_names.items()
        }
        df = self._attach(df, self._values_before_slices(column, max(offsets)))
        return replace(
            self, _rows=df.withColumns(corrected_lags).drop("_place", "_earlier")
        )

    def with_row_numbers(
        self,
        row_number_column: str = "row_num",
        total: str = "n_rows",
        pinned: bool = False,
    ) -> "Series":
        """Add the 1-based row number within each series and the row count of that series.

        Set ``pinned`` to checkpoint the result, which is cheaper than calling ``pin`` afterwards.
        """
        slice_row_num = F.row_number().over(self._ordered_slice()).cast("bigint")
        return self._accumulate(
            slice_row_num, F.count("*"), row_number_column, total, pinned
        )

    def with_running_sum(self, column: str, running: str, total: str) -> "Series":
        """Add the inclusive running sum and the series total of a non-null ``column``."""
        window = self._ordered_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._accumulate(
            F.sum(column).over(window), F.sum(column), running, total
        )

    def _accumulate(
        self,
        running_expr: Column,
        total_agg: Column,
        running: str,
        total: str,
        pinned: bool = False,
    ) -> "Series":
        unbounded_window = self._ordered_slice().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        df = self._rows.withColumns(
            {running: running_expr, total: total_agg.over(unbounded_window)}
        )
        if self._is_hot is None:
            return replace(
                self, _rows=pin(df, **NO_STATISTICS_OPTIONS) if pinned else df
            )

        # Slice totals come from the same rows, so checkpoint to avoid computing the window twice.
        apply_offsets = partial(self._carry_over, running=running, total=total)
        df = (
            checkpoint_with_revisions(df, self._is_hot, apply_offsets)
            if pinned
            else apply_offsets(pin(df))
        )
        return replace(self, _rows=df)

    def _carry_over(self, df: DataFrame, running: str, total: str) -> DataFrame:
        """Convert ``running`` and ``total`` from per-slice to per-series values."""
        key_window = Window.partitionBy(*self.keys)
        preceding_window = key_window.orderBy(_SLICE_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )
        offsets = (
            df.where(self._is_hot)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(F.max(total).alias("_amount"))
            .withColumn("_before", F.sum("_amount").over(preceding_window))
            .withColumn("_overall", F.sum("_amount").over(key_window))
            .drop("_amount")
        )
        df = self._attach(df, offsets).withColumns(
            {
                running: F.col(running) + F.coalesce("_before", F.lit(0)),
                total: F.coalesce("_overall", total),
            }
        )
        return df.drop("_before", "_overall")

    def _values_before_slices(self, column: str, max_lag: int) -> DataFrame:
        """Return the ``max_lag`` values before each hot-key slice as ``_earlier``, latest first."""
        descending_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            *map(F.desc_nulls_first, self.order)
        )
        tail = F.sort_array(
            F.collect_list(F.struct("_from_end", F.col(column).alias("value")))
        )
        # No slice is empty, so the values come from at most `max_lag` preceding slices.
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(F.desc(_SLICE_COLUMN))
            .rowsBetween(1, max_lag)
        )
        preceding_values = F.slice(
            F.flatten(F.collect_list("_tail").over(preceding_window)), 1, max_lag
        )
        return (
            self._rows.where(self._is_hot)
            .withColumn("_from_end", F.row_number().over(descending_window))
            .where(F.col("_from_end") <= max_lag)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(tail["value"].alias("_tail"))
            .select(*self.keys, _SLICE_COLUMN, preceding_values.alias("_earlier"))
        )

    def _attach(self, df: DataFrame, slice_state: DataFrame) -> DataFrame:
        aliases = {
            name: f"_slice_key_{index}"
            for index, name in enumerate((*self.keys, _SLICE_COLUMN))
        }
        join_conditions = [
            F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
        ]
        broadcast_df = F.broadcast(slice_state.withColumnsRenamed(aliases))
        return df.join(broadcast_df, join_conditions, "left").drop(*aliases.values())

    def _ordered_slice(self) -> WindowSpec:
        partition_columns = (
            self.keys if self._is_hot is None else (*self.keys, _SLICE_COLUMN)
        )
        return Window.partitionBy(*partition_columns).orderBy(
            *map(F.asc_nulls_last, self.order)
        )
