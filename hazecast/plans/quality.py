"""Pre-training data quality reports: coverage, dead sensors, gaps, duplicates and dropped rows."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators import quality
from hazecast.operators.hourly import find_hourly_gaps
from hazecast.sources.inputs import read_input


def district_count(spark: SparkSession, tables: str) -> DataFrame:
    """Return the reading count and the exact distinct district count, before any cleaning."""
    return quality.count_keys(read_input(spark, tables, "air_readings"))


def approx_daily_district_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate daily and cumulative distinct counts of reporting districts."""
    return quality.daily_coverage(read_input(spark, tables, "air_readings"))


def measure_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the missing values, range, mean and spread of each measure per district."""
    return quality.profile_measures(read_input(spark, tables, "air_readings"))


def cleaning_loss_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the readings dropped during cleaning, by district and reason."""
    return quality.cleaning_losses(read_input(spark, tables, "air_readings"))


def lag_alignment_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report how often a k-row lag does not span exactly k hours, per district."""
    return quality.lag_spans(read_input(spark, tables, "air_readings"))


def hourly_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find ranges of consecutive missing hours in each district's time series."""
    return find_hourly_gaps(read_input(spark, tables, "air_readings"))


def repeated_times(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate (district, timestamp) keys and report whether their readings conflict."""
    return quality.repeated_readings(read_input(spark, tables, "air_readings"))
