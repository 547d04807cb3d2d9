"""A persisted table of row lags, updated incrementally for late-arriving or revised rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.operators.joins import join_dimension
from hazecast.operators.series import Series
from hazecast.schema import LAG_COLUMNS, LAGS, TARGET
from hazecast.sources.scratch import pin
from hazecast.sources.table import Table, day_partition

_VALUE_COLUMNS = (TARGET, *LAG_COLUMNS)
_DAY_KEYS = ["district", "day"]


class LagTable:
    """A table with row-based pm25 lags per district, partitioned by day.

    The primary key is the district plus the ``order`` columns, which start with ``obs_ts``. On
    conflict, the version with the higher ``recency`` is kept; ties go to the last one received.

    A change affects the next 24 rows and depends on the previous 24, which can span any number of
    days because of gaps. An auxiliary table of row counts per district and day limits reads to the
    relevant partitions. Only changed rows are written.

    Set ``unique`` if the caller already deduplicates every batch by primary key and no key is null.
    This saves one join when applying updates and another when counting rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order: Sequence[str] = ("obs_ts",),
        recency: Sequence[str] = (),
        unique: bool = False,
    ):
        self.table = Table(spark, path, ("district", *order), day_partition("obs_ts"))
        self._day_sizes = Table(
            spark, f"{path}/_day_sizes", _DAY_KEYS, F.substring("day", 1, 7)
        )
        self._order = tuple(order)
        self._recency = tuple(recency)
        self._unique = unique

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Upsert ``batch`` (one row per primary key), producing the same table as a full rebuild.

        Returns the rows whose pm25 or lags changed, with ``change_type`` 'inserted' or 'updated'.
        """
        batch = pin(batch)
        if not self.table.version:
            self.table.upsert(self._with_lags(self._series(batch)))
            return self.table.read().withColumn("change_type", F.lit("inserted"))
        if not self._day_sizes.version:
            self._day_sizes.upsert(_count_by_day(self.table.read()))
        changes = pin(self._changed_rows(batch))
        count_stored = partial(self.table.matching, batch, ["district"], _count_by_day)
        # Counting after the write requires joining all stored rows for these days to the changes.
        day_counts = (
            _add_inserted_counts(count_stored(), changes) if self._unique else None
        )
        if not changes.isEmpty():
            self.table.upsert(changes.drop("change_type"))
        # Undercounts left by an interrupted run only widen the next scan, and are corrected here.
        self._day_sizes.upsert(count_stored() if day_counts is None else day_counts)
        return changes.where(F.isnotnull("change_type"))

    def _series(self, rows: DataFrame) -> Series:
        return Series.of(rows, ["district"], self._order)

    def _with_lags(self, series: Series) -> DataFrame:
        return series.with_lags(TARGET, LAGS).rows

    def _side_by_side(self, existing: DataFrame, incoming: DataFrame) -> Series:
        """Return the full outer join of existing and incoming rows on the primary key."""
        if self._unique:
            combined = existing.unionByName(incoming, allowMissingColumns=True)
            return self._series(pin(combined)).paired("revised")
        return self._series(pin(existing.join(incoming, self.table.keys, "full")))

    def _changed_rows(self, batch: DataFrame) -> DataFrame:
        primary_key = self.table.keys
        fields = [name for name in batch.columns if name not in primary_key]
        days_to_read = self._nearby_days(pin(_count_by_day(batch)))
        partitions = [day for (day,) in days_to_read.select("day").distinct().collect()]
        stored = self.table.read(partitions).withColumn("day", day_partition("obs_ts"))
        existing = join_dimension(stored, days_to_read, _DAY_KEYS).select(
            *primary_key, "is_affected", F.struct(*fields, *LAG_COLUMNS).alias("before")
        )
        old, new = F.col("before"), F.col("revised")
        old_version, new_version = (
            F.struct(*map(row.getField, self._recency)) for row in (old, new)
        )
        use_incoming = old.isNull() | (new.isNotNull() & (new_version >= old_version))
        incoming = batch.select(*primary_key, F.struct(*fields).alias("revised"))
        merged = self._side_by_side(existing, incoming).with_columns(
            {
                name: F.when(use_incoming, new[name]).otherwise(old[name])
                for name in fields
            }
        )

        has_changed = F.struct(
            *(old[name].alias(name) for name in _VALUE_COLUMNS)
        ) != F.struct(*_VALUE_COLUMNS)
        change_type = F.when(old.isNull(), "inserted").when(has_changed, "updated")
        return (
            self._with_lags(merged)
            .where(
                old.isNull()
                | (F.col("is_affected") & (old != F.struct(*fields, *LAG_COLUMNS)))
            )
            .select(*batch.columns, *LAG_COLUMNS, change_type.alias("change_type"))
        )

    def _nearby_days(self, batch_days: DataFrame) -> DataFrame:
        """Find the (district, day) keys within 24 rows of a change.

        ``is_affected`` is true unless the day is only needed as lookback context.
        """
        days = (
            self._sizes_around(batch_days)
            .withColumn("touched", F.lit(False))
            .unionByName(
                batch_days.withColumns({"size": F.lit(0), "touched": F.lit(True)})
            )
            .groupBy(*_DAY_KEYS)
            .agg(F.sum("size").alias("size"), F.max("touched").alias("touched"))
        )
        asc_window = Window.partitionBy("district").orderBy("day")
        desc_window = Window.partitionBy("district").orderBy(F.desc("day"))
        end = F.col("end")
        start = F.col("end") - F.col("size")
        rows_since_change = start - F.max(F.when(F.col("touched"), end)).over(
            asc_window
        )
        rows_until_change = (
            F.min(F.when(F.col("touched"), start)).over(desc_window) - end
        )
        return pin(
            days.withColumn("end", F.sum("size").over(asc_window))
            .withColumn("is_affected", rows_since_change < max(LAGS))
            .withColumn("is_context", rows_until_change < max(LAGS))
            .where(F.col("is_affected") | F.col("is_context"))
            .select(*_DAY_KEYS, "is_affected")
        )

    def _sizes_around(self, batch_days: DataFrame) -> DataFrame:
        """Read daily row counts for the batch's districts, starting the month before its first day.

        Earlier months are read only for districts with too few lookback rows in that range.
        """
        months = self._day_sizes.parts
        first_month = min(self._day_sizes.parts_of(batch_days), default="")
        older_months = [month for month in months if month < first_month][:-1]
        first_days = batch_days.groupBy("district").agg(F.min("day").alias("first_day"))
        recent = self._day_sizes.read(months[len(older_months) :]).join(
            first_days, "district"
        )
        lookback = (
            recent.where(F.col("day") < F.col("first_day"))
            .groupBy("district")
            .sum("size")
        )
        insufficient_history = first_days.join(
            lookback.where(F.col("sum(size)") >= max(LAGS)), "district", "anti"
        )
        if not older_months or insufficient_history.isEmpty():
            return recent.drop("first_day")
        older = self._day_sizes.read(older_months).join(
            insufficient_history, "district", "semi"
        )
        return recent.drop("first_day").unionByName(older)


def _add_inserted_counts(day_counts: DataFrame, changes: DataFrame) -> DataFrame:
    inserted = _count_by_day(changes.where(F.col("change_type") == "inserted"))
    return (
        day_counts.unionByName(inserted)
        .groupBy(*_DAY_KEYS)
        .agg(F.sum("size").alias("size"))
    )


def _count_by_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("district", day_partition("obs_ts").alias("day")).agg(
        F.count("*").alias("size")
    )
