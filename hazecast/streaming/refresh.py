"""Streaming job that retrains the booster and promotes it when it outperforms the serving model."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.functions.clock import HOURS_PER_DAY
from hazecast.functions.statistics import error_metrics
from hazecast.models.boosting import Booster, FitSpec, boost
from hazecast.models.storage import load_model, load_model_from_table, save_model
from hazecast.models.trees import Ensemble
from hazecast.operators.cleaning import drop_incomplete, has_district_and_time
from hazecast.operators.encoding import Dictionary
from hazecast.operators.hourly import add_epoch_hour
from hazecast.operators.joins import join_dimension
from hazecast.operators.lag_table import LagTable
from hazecast.operators.timestamps import add_calendar_features
from hazecast.schema import NUMERIC_FEATURES, TARGET
from hazecast.sources.inputs import read_input, stream_input
from hazecast.sources.scratch import NO_STATISTICS_OPTIONS, resolve_output_folder, pin
from hazecast.sources.table import Table
from hazecast.streaming.runner import run_foreach_batch


def stream_model_refresh(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    interval: str | None = None,
    model_name: str = "onehot",
    held_out_hours: int = 24,
    min_held_out: int = 24,
    history_days: int | None = None,
    n_trees: int = 50,
) -> DataFrame:
    """Retrain on each micro-batch of readings and serve the model with the lower holdout RMSE.

    The holdout set is each district's latest ``held_out_hours`` hours with data, so a misdated
    reading displaces at most one hour. A candidate is trained on the earlier readings, optionally
    limited to each district's last ``history_days``. It replaces the serving model (initially
    ``model_name`` from ``model_trees``) if its RMSE is lower on a holdout set of at least
    ``min_held_out`` rows. A backlog is processed as one batch with one training run. The
    ``readings`` table maintains lag features incrementally, so a batch recomputes them only for
    the affected rows.

    Candidates are saved under ``models``, and ``serving_model`` loads the last one promoted.
    Returns the ``decisions`` table, with one row per batch.
    """
    output = resolve_output_folder(spark, output, "stream_model_refresh")
    initial_model = load_model_from_table(
        read_input(spark, tables, "model_trees"), model_name
    )
    history = LagTable(spark, f"{output}/readings", order=("obs_ts", "reading_id"))
    decisions_table = Table(spark, f"{output}/decisions")

    def retrain_and_evaluate(batch_df: DataFrame, batch_id: int) -> None:
        if decisions_table.has_batch(batch_id):
            return
        history.upsert(batch_df.where(has_district_and_time()))
        complete_df = drop_incomplete(history.table.read(), finite=True)
        complete_df = complete_df.select(
            "district", "obs_ts", TARGET, *NUMERIC_FEATURES
        )
        flagged_df = _add_holdout_flag(complete_df, held_out_hours, history_days)
        features_df = add_calendar_features(pin(flagged_df, **NO_STATISTICS_OPTIONS))
        is_held_out = F.col("is_held_out")
        train_cutoff = features_df.where(~is_held_out).agg(F.max("obs_ts")).scalar()

        dictionary = Dictionary.fit(features_df)
        candidate_name = f"batch-{batch_id}"
        fit_result = boost(
            features_df,
            FitSpec(~is_held_out, Booster(n_trees), indicators=True),
            dictionary,
        )
        candidate, n_train = (
            (fit_result.model, fit_result.n_train) if fit_result else (None, 0)
        )
        if candidate:
            save_model(
                spark, candidate, f"{output}/models/{candidate_name}", dictionary
            )

        last_promoted = decisions_table.properties.get("serving")
        current_model = serving_model(spark, output) or initial_model
        current_name = current_model and (last_promoted or model_name)
        decision_df = pin(
            _compare_models(
                features_df.where(is_held_out), current_model, candidate, min_held_out
            ).select(
                F.lit(batch_id).cast("bigint").alias("batch_id"),
                train_cutoff.alias("trained_until"),
                F.lit(n_train).cast("bigint").alias("n_train"),
                "*",
                F.when(F.col("promoted"), candidate_name)
                .otherwise(current_name)
                .alias("serving_model"),
            )
        )
        serving_name = candidate_name if decision_df.first().promoted else last_promoted
        # Record the decision and switch the model in one commit to keep them consistent.
        decisions_table.append(
            decision_df.where("batch_id >= 0"), batch_id, serving=serving_name
        )

    readings_df = stream_input(spark, tables, "air_readings", paced=False)
    return run_foreach_batch(
        decisions_table, readings_df, retrain_and_evaluate, output, interval
    )


def serving_model(spark: SparkSession, output: str) -> Ensemble | None:
    """Load the model last promoted by ``stream_model_refresh``, or return None if there is none."""
    name = Table(spark, f"{output}/decisions").properties.get("serving")
    return load_model(spark, f"{output}/models/{name}") if name else None


def _add_holdout_flag(
    df: DataFrame, held_out_hours: int, history_days: int | None
) -> DataFrame:
    """Add ``is_held_out`` to lagged rows and drop those older than the training window."""
    df, hour = add_epoch_hour(df), F.col("hour_no")
    cutoffs_df = pin(
        _get_latest_hours(df, held_out_hours)
        .groupBy("district")
        .agg(F.min(hour).alias("cut"))
    )
    df = join_dimension(df, cutoffs_df, ["district"])
    if history_days is not None:
        df = df.where(
            hour >= F.col("cut") - max(0, history_days * HOURS_PER_DAY - held_out_hours)
        )
    return df.withColumn("is_held_out", hour >= F.col("cut")).drop("hour_no", "cut")


def _get_latest_hours(df: DataFrame, n_hours: int) -> DataFrame:
    """Return the latest ``n_hours`` distinct ``hour_no`` values for each district.

    Each day's hours are packed into a bitmask for the shuffle.
    """

    def keep_latest(periods_df: DataFrame, order_col: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("district").orderBy(F.desc(order_col))
        )
        return (
            periods_df.withColumn("age", rank)
            .where(F.col("age") <= n_hours)
            .drop("age")
        )

    hour = F.pmod("hour_no", HOURS_PER_DAY).cast("int")
    days_df = df.groupBy("district", (F.col("hour_no") - hour).alias("midnight")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), hour)).alias("hours")
    )
    hours_df = (
        keep_latest(days_df, "midnight")
        .withColumn("hour", F.explode(F.lit(list(range(HOURS_PER_DAY)))))
        .where(F.bit_get("hours", "hour") == 1)
        .select("district", (F.col("midnight") + F.col("hour")).alias("hour_no"))
    )
    return keep_latest(hours_df, "hour_no")


def _compare_models(
    holdout_df: DataFrame,
    serving: Ensemble | None,
    candidate: Ensemble | None,
    min_rows: int,
) -> DataFrame:
    """Return one row with each model's RMSE (null for a missing model) and a ``promoted`` flag."""
    predictions = {
        name: model.prediction() if model else F.lit(None).cast("double")
        for name, model in {"serving": serving, "candidate": candidate}.items()
    }
    metrics_df = holdout_df.withColumns(predictions).agg(
        F.count("*").alias("n_held_out"),
        *(
            error_metrics(F.col(TARGET), F.col(name))["rmse"].alias(f"{name}_rmse")
            for name in predictions
        ),
    )
    has_lower_rmse = F.col("candidate_rmse") < F.col("serving_rmse")
    is_better = F.coalesce(has_lower_rmse, F.isnotnull("candidate_rmse"))
    return metrics_df.withColumn(
        "promoted", is_better & (F.col("n_held_out") >= min_rows)
    )
