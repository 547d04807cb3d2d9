"""Summary statistics for validating the calendar features and the train/test split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.matrices import double_array
from hazecast.functions.numbers import ZERO_TOLERANCE, snap_to_zero
from hazecast.functions.statistics import population_std
from hazecast.operators.hourly import filter_valid_readings
from hazecast.operators.series import Series
from hazecast.operators.split import is_test, is_train
from hazecast.operators.timestamps import add_calendar_features
from hazecast.schema import TARGET
from hazecast.sources.scratch import pin
from hazecast.sources.small import create_small_dataframe


def compute_weekly_profile(readings: DataFrame) -> DataFrame:
    """Compute mean and max pm25 per district, weekday and hour, plus the overall district mean."""
    hourly_stats = (
        add_calendar_features(filter_valid_readings(readings))
        .groupBy("district", "day_of_week", "hour", "is_weekend")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(TARGET).alias("mean_pm25"),
            F.max(TARGET).alias("max_pm25"),
            F.sum(TARGET).alias("total"),
        )
    )
    district_window = Window.partitionBy("district")
    district_mean = F.sum("total").over(district_window) / F.sum("n_rows").over(
        district_window
    )
    return hourly_stats.withColumn("district_mean_pm25", district_mean).drop("total")


def compare_periods(examples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare each column's mean and standard deviation between the training and test periods.

    ``mean_shift`` is the difference in means, measured in training standard deviations.
    """
    period_stats = (
        examples.select(
            "split", F.posexplode(double_array(columns)).alias("index", "value")
        )
        .groupBy("index", "split")
        .agg(F.avg("value").alias("mean"), population_std("value").alias("std"))
        .groupBy("index")
        .pivot("split", ["train", "test"])
        .agg(F.max("mean").alias("mean"), F.max("std").alias("std"))
    )
    mean_shift = F.try_divide(F.col("test_mean") - F.col("train_mean"), "train_std")
    summary = (
        create_small_dataframe(
            examples.sparkSession, enumerate(columns), "index int, feature string"
        )
        .join(period_stats, "index", "left")
        .select("feature", "train_mean", "test_mean", "train_std", "test_std")
        .withColumn(
            "mean_shift", F.when(F.col("train_std") >= ZERO_TOLERANCE, mean_shift)
        )
    )
    return summary.withColumns(
        {name: snap_to_zero(F.col(name)) for name in summary.columns[1:]}
    )


def compute_period_overlap(examples: DataFrame) -> DataFrame:
    """Return each district's train/test cutoff and the count of later training rows in any district.

    Cutoffs and per-timestamp training row counts are unioned into one timeline, so a running sum
    replaces a cross join of districts and rows.
    """
    df = pin(examples.select("district", "obs_ts", "split"))
    obs_ts = F.col("obs_ts")
    cutoffs = df.groupBy("district").agg(
        F.count_if(is_train()).alias("n_train"),
        F.count_if(is_test()).alias("n_test"),
        F.max(F.when(is_train(), obs_ts)).alias("last_train_ts"),
        F.min(F.when(is_test(), obs_ts)).alias("first_test_ts"),
    )
    train_counts = (
        df.where(is_train()).groupBy("obs_ts").agg(F.count("*").alias("weight"))
    )
    cutoff_markers = cutoffs.withColumns(
        {"obs_ts": F.col("first_test_ts"), "weight": F.lit(0)}
    )
    timeline = pin(cutoff_markers.unionByName(train_counts, allowMissingColumns=True))
    # Training rows sort before cutoffs with the same timestamp, so they are not counted as later.
    timeline = timeline.withColumn("is_cut_off", F.isnotnull("district"))
    return (
        Series.of(timeline, [], ["obs_ts", "is_cut_off", "district"])
        .with_running_sum("weight", "so_far", "overall")
        .rows.where("is_cut_off")
        .select(
            *cutoffs.columns,
            (F.col("overall") - F.col("so_far")).alias("n_later_train")
        )
    )
