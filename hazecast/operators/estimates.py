"""Evaluation of logged estimates against actual readings."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.numbers import ZERO_TOLERANCE, is_finite, snap_to_zero
from hazecast.functions.statistics import error_metrics
from hazecast.operators.cleaning import has_district_and_time
from hazecast.operators.hourly import filter_valid_readings
from hazecast.operators.joins import lookup_join
from hazecast.schema import TARGET
from hazecast.sources.scratch import pin

# Lower bounds, in µg/m³, of pollution levels 1 to 3.
LEVEL_BOUNDS = (25, 50, 100)

_JOIN_KEYS = ("district", "obs_ts")
_MAX_MODEL_COLUMNS = 8


def filter_valid_estimates(estimates: DataFrame) -> DataFrame:
    """Keep finite estimates with a non-null district and timestamp."""
    return estimates.where(has_district_and_time() & is_finite("estimate"))


def join_estimates_to_actuals(estimates: DataFrame, readings: DataFrame) -> DataFrame:
    """Deduplicate valid estimates and add ``actual`` and ``error`` (estimate minus actual).

    The actual is the last finite pm25 received for the same district and timestamp; unmatched
    estimates are dropped. Rows with the same ``estimate_id`` must be exact duplicates.
    """
    actuals = (
        filter_valid_readings(readings)
        .groupBy(*_JOIN_KEYS)
        .agg(F.max_by(TARGET, "reading_id").alias("actual"))
    )
    valid_estimates = filter_valid_estimates(estimates)
    matched = lookup_join(
        valid_estimates.distinct(), actuals, _JOIN_KEYS, probe=valid_estimates
    )
    return matched.withColumn("error", F.col("estimate") - F.col("actual"))


def errors_by_bucket(matched: DataFrame) -> DataFrame:
    """Compute each model's bias, MAE and RMSE by hour of day, by weekday and by pollution level."""
    buckets = {
        "hour": F.hour("obs_ts"),
        "day_of_week": F.weekday(F.col("obs_ts").cast("date")),
        "level": sum((F.col("actual") >= bound).cast("int") for bound in LEVEL_BOUNDS),
    }
    metrics = error_metrics(F.col("actual"), F.col("estimate"))
    return (
        matched.withColumns(buckets)
        .unpivot(
            ["model_name", "actual", "estimate", "error"],
            list(buckets),
            "dimension",
            "bucket",
        )
        .groupBy("model_name", "dimension", "bucket")
        .agg(
            metrics["n_scored"].alias("n_scored"),
            snap_to_zero(F.avg("error")).alias("bias"),
            metrics["mae"].alias("mae"),
            metrics["rmse"].alias("rmse"),
        )
    )


def exceedance_counts(
    matched: DataFrame, thresholds: Sequence[int] = LEVEL_BOUNDS
) -> DataFrame:
    """Compute exceedance hit, miss and false alarm statistics per model and threshold."""
    observed, predicted = (
        F.col(name) >= F.col("level_bound") for name in ("actual", "estimate")
    )
    hits = F.count_if(observed & predicted)
    false_alarms = F.count_if(predicted & ~observed)
    return (
        matched.withColumn("level_bound", F.explode(F.lit(list(thresholds))))
        .groupBy("model_name", "level_bound")
        .agg(
            F.count("*").alias("n_scored"),
            hits.alias("n_hits"),
            F.count_if(observed & ~predicted).alias("n_misses"),
            false_alarms.alias("n_false_alarms"),
            F.try_divide(hits, F.count_if(observed)).alias("hit_rate"),
            F.try_divide(false_alarms, F.count_if(predicted)).alias(
                "false_alarm_ratio"
            ),
        )
    )


def error_percentiles(
    matched: DataFrame, levels: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Approximate each model's absolute error percentiles, with a rank error of at most 0.05%."""
    percentiles = F.percentile_approx(
        F.abs("error"), [level / 100 for level in levels], 2000
    )
    return (
        matched.groupBy("model_name")
        .agg(F.count("*").alias("n_scored"), percentiles.alias("abs_error"))
        .withColumn("percentile_level", F.lit(list(levels)))
        .select(
            "model_name",
            "n_scored",
            F.inline(F.arrays_zip("percentile_level", "abs_error")),
        )
        .select("model_name", "percentile_level", "n_scored", "abs_error")
    )


def largest_errors(matched: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` rows by absolute error per model and district, with ``error_rank``.

    Spark applies the limit in every task before the shuffle, so a hot district shuffles only ``n``
    rows per task and model.
    """
    rank_window = Window.partitionBy("model_name", "district").orderBy(
        F.abs("error").desc(), "estimate_id"
    )
    ranked = matched.withColumn("error_rank", F.row_number().over(rank_window))
    return ranked.where(F.col("error_rank") <= n)


def compare_on_shared_times(
    matched: DataFrame, max_columns: int = _MAX_MODEL_COLUMNS
) -> DataFrame:
    """Compare each pair of models on the (district, timestamp) keys that both estimated.

    Only a model's latest estimate per key is used. Up to ``max_columns`` models are pivoted into
    columns and compared in one aggregation. More models are compared with a self-join that has one
    row per model for each join key and is aggregated in the same stage.
    """
    abs_errors = pin(
        matched.groupBy(*_JOIN_KEYS, "model_name").agg(
            F.max_by(F.abs("error"), "estimate_id").alias("miss")
        )
    )
    models = abs_errors.select("model_name").distinct().limit(max_columns + 1).collect()
    if 2 <= len(models) <= max_columns:
        return _compare_pivoted(abs_errors, sorted(name for (name,) in models))
    a = abs_errors.withColumnsRenamed({"model_name": "model_a", "miss": "miss_a"})
    b = abs_errors.withColumnsRenamed({"model_name": "model_b", "miss": "miss_b"})
    pairs = a.join(b, list(_JOIN_KEYS)).where(F.col("model_a") < F.col("model_b"))
    return pairs.groupBy("model_a", "model_b").agg(
        *_pairwise_error_aggregates(F.col("miss_a"), F.col("miss_b"))
    )


def _compare_pivoted(abs_errors: DataFrame, models: list[str]) -> DataFrame:
    columns = {name: f"miss_{index}" for index, name in enumerate(models)}
    pivoted = abs_errors.groupBy(*_JOIN_KEYS).agg(
        *(
            F.max(F.when(F.col("model_name") == name, F.col("miss"))).alias(column)
            for name, column in columns.items()
        )
    )
    comparisons = [
        F.struct(
            F.lit(a).alias("model_a"),
            F.lit(b).alias("model_b"),
            *_pairwise_error_aggregates(F.col(columns[a]), F.col(columns[b])),
        )
        for a, b in combinations(models, 2)
    ]
    results = pivoted.agg(F.array(*comparisons).alias("duels")).select(
        F.inline("duels")
    )
    return results.where(F.col("n_shared") > 0)


def _pairwise_error_aggregates(
    abs_error_a: Column, abs_error_b: Column
) -> list[Column]:
    """Build comparison aggregates over the rows where both absolute errors are non-null."""
    error_diff = abs_error_b - abs_error_a
    return [
        F.count(error_diff).alias("n_shared"),
        F.avg(F.when(error_diff.isNotNull(), abs_error_a)).alias("mae_a"),
        F.avg(F.when(error_diff.isNotNull(), abs_error_b)).alias("mae_b"),
        F.count_if(error_diff > ZERO_TOLERANCE).alias("n_a_better"),
        F.count_if(error_diff < -ZERO_TOLERANCE).alias("n_b_better"),
        F.count_if(F.abs(error_diff) <= ZERO_TOLERANCE).alias("n_ties"),
    ]
