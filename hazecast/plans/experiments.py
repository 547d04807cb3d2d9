"""Experiment jobs for booster hyperparameters, features, encodings and generalization.

Within a job, all models are trained in shared passes over the data.
"""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.models.boosting import (
    Booster,
    EarlyStopping,
    FitSpec,
    TrainingResult,
    boost,
    train_models,
)
from hazecast.models.holdout import Trial, holdout_report
from hazecast.models.storage import save_model
from hazecast.operators.correlation import pearson_matrix, rank_by_correlation
from hazecast.operators.encoding import Dictionary
from hazecast.operators.features import build_training_examples
from hazecast.operators.hourly import add_clock_lags
from hazecast.operators.metrics import store_report
from hazecast.operators.split import (
    in_first_percent,
    is_fit,
    is_test,
    is_train,
    is_validation,
)
from hazecast.schema import (
    BASE_FEATURES,
    CALENDAR_FEATURES,
    LABEL_FEATURES,
    LAG_COLUMNS,
    POLLUTANTS,
    TARGET,
    WEATHER,
)
from hazecast.sources.inputs import read_input
from hazecast.sources.results import store
from hazecast.sources.scratch import (
    NO_STATISTICS_OPTIONS,
    resolve_output_folder,
    pin,
    temporary_pins,
)
from hazecast.sources.small import create_small_dataframe

SEARCH_DEPTHS = (3, 5)
SEARCH_RATES = (0.05, 0.1)
BACKTEST_PERCENTS = (70, 80, 90)
BACKTEST_STEP = 10
FEATURE_GROUPS = {
    "nothing": (),
    "weather": WEATHER,
    "pollutants": POLLUTANTS,
    "lags": LAG_COLUMNS,
    "calendar": CALENDAR_FEATURES,
}

_VALIDATION_SCHEMA = (
    "n_fit bigint, n_validation bigint, n_test bigint, baseline_rmse double"
)


@temporary_pins()
def encoding_comparison_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compare one-hot and frequency-ordered label encoding of districts on the same split.

    Writes the rounded metrics to ``comparison``.
    """
    examples = _read_training_examples(spark, tables)
    train_filter = is_train()
    dictionary = Dictionary.fit(examples, order="frequency")
    examples = dictionary.encode_pinned(examples)
    specs = {
        "onehot": FitSpec(train_filter, indicators=True),
        "label": FitSpec(train_filter, features=LABEL_FEATURES),
    }
    results = train_models(examples, specs, dictionary)
    trials = {name: Trial(results.get(name), is_test()) for name in specs}
    report = holdout_report(examples, trials, "encoding").where(F.col("n_train") > 0)
    n_district_features = F.when(
        F.col("encoding") == "onehot", dictionary.size
    ).otherwise(1)
    n_features = (
        (n_district_features + len(BASE_FEATURES)).cast("bigint").alias("n_features")
    )
    output = resolve_output_folder(spark, output, "encoding_comparison")
    report = report.select("encoding", n_features, *report.columns[1:])
    return store_report(report, f"{output}/comparison")


def correlation_feature_selection(
    spark: SparkSession, tables: str, keep: int = 8
) -> DataFrame:
    """Compare training on the top ``keep`` features by absolute pm25 correlation with using all."""
    examples = _read_training_examples(spark, tables)
    train_filter = is_train()
    matrix = pearson_matrix(examples.where(train_filter), (*BASE_FEATURES, TARGET))
    ranking = (
        rank_by_correlation(matrix, TARGET, absolute=True)
        .orderBy("corr_rank")
        .collect()
    )
    ranked = tuple(row.feature for row in ranking if row.feature != TARGET)
    specs = {
        ",".join(subset): FitSpec(train_filter, features=subset)
        for subset in (ranked[:keep], ranked)
    }
    results = train_models(examples, specs)
    trials = {names: Trial(results.get(names), is_test()) for names in specs}
    report = holdout_report(examples, trials, "features").drop("r2")
    return report.select(F.size(F.split("features", ",")).alias("n_features"), "*")


def feature_group_ablation(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the accuracy lost by dropping each feature group, as in a provider outage."""
    examples = _read_training_examples(spark, tables)
    train_filter = is_train()
    specs = {
        name: FitSpec(
            train_filter,
            features=tuple(
                feature for feature in BASE_FEATURES if feature not in group
            ),
        )
        for name, group in FEATURE_GROUPS.items()
    }
    results = train_models(examples, specs)
    trials = {name: Trial(results.get(name), is_test()) for name in specs}
    return holdout_report(examples, trials, "left_out")


def lag_kind_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare row-based and time-based lags on all test rows and on those where they differ."""
    readings = pin(
        add_clock_lags(read_input(spark, tables, "air_readings")),
        **NO_STATISTICS_OPTIONS,
    )
    examples = build_training_examples(readings)
    train_filter = is_train()
    clock_lag_names = {name: f"{name}h" for name in LAG_COLUMNS}
    clock_features = tuple(clock_lag_names.get(name, name) for name in BASE_FEATURES)
    specs = {
        "row": FitSpec(train_filter),
        "clock": FitSpec(train_filter, features=clock_features),
    }
    results = train_models(examples, specs)
    lags_differ = F.array(*clock_lag_names) != F.array(*clock_lag_names.values())
    scopes = {"all": is_test(), "differing": is_test() & lags_differ}
    trials = {
        f"{kind} {scope}": Trial(results.get(kind), scopes[scope])
        for kind, scope in product(specs, scopes)
    }
    report = holdout_report(examples, trials, "trial")
    trial_parts = F.split("trial", " ")
    labeled_report = report.select(
        trial_parts[0].alias("lag_kind"), trial_parts[1].alias("scope"), "*"
    )
    return labeled_report.where(F.col("n_train") > 0).drop("trial", "r2")


def rolling_origin_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Train on the first 70, 80 and 90% of each series, and test each time on the next 10%."""
    examples = _read_training_examples(spark, tables)
    specs = {
        percent: FitSpec(in_first_percent(percent)) for percent in BACKTEST_PERCENTS
    }
    results = train_models(examples, specs)
    trials = {
        percent: Trial(
            results.get(percent),
            in_first_percent(percent + BACKTEST_STEP) & ~spec.train,
        )
        for percent, spec in specs.items()
    }
    return holdout_report(examples, trials, "train_percent").drop("r2")


def held_out_district_validation(
    spark: SparkSession, tables: str, folds: int = 3
) -> DataFrame:
    """Run group k-fold cross-validation, assigning districts to folds round-robin."""
    examples = _read_training_examples(spark, tables)
    dictionary = Dictionary.fit(examples)
    encoded = dictionary.encode_pinned(examples)
    test_filters = {
        fold: F.col("district_code") % folds == fold for fold in range(folds)
    }
    results = train_models(
        encoded, {fold: FitSpec(~in_fold) for fold, in_fold in test_filters.items()}
    )
    trials = {
        fold: Trial(results.get(fold), in_fold)
        for fold, in_fold in test_filters.items()
    }
    report = holdout_report(encoded, trials, "fold").drop("r2")
    n_districts = F.ceil((dictionary.size - F.col("fold")) / folds)
    return report.select(
        "fold", n_districts.alias("n_test_districts"), *report.columns[1:]
    )


@temporary_pins()
def boost_early_stopping(
    spark: SparkSession, tables: str, output: str | None = None, max_trees: int = 150
) -> DataFrame:
    """Train with early stopping, then evaluate on the test period.

    Training stops once the last five trees improve validation RMSE by less than 1%.
    The validation RMSE after each tree is written to ``validation_curve``.
    """
    examples = _read_training_examples(spark, tables)
    stopping = EarlyStopping()
    spec = FitSpec(
        is_fit(), Booster(n_trees=max_trees), watch=is_validation(), stopping=stopping
    )
    result = boost(examples, spec)
    curve = result.watched_rmse if result else ()
    store(
        create_small_dataframe(
            spark, enumerate(curve), "n_trees int, validation_rmse double"
        ),
        f"{resolve_output_folder(spark, output, 'early_stopping')}/validation_curve",
    )
    rows = []
    if result:
        *summary, rmse = _evaluate_on_test(examples, result)
        earlier_rmse = curve[max(0, len(curve) - 1 - stopping.patience)]
        rows.append((*summary, len(result.model.trees), curve[-1], earlier_rmse, rmse))
    return create_small_dataframe(
        spark,
        rows,
        f"{_VALIDATION_SCHEMA}, n_trees int, validation_rmse double, earlier_validation_rmse double, "
        "rmse double",
    )


@temporary_pins()
def hyperparameter_search(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run a grid search over tree depth and learning rate, ranked by validation RMSE.

    Only the best model is evaluated on the test period. It is saved under ``model``.
    """
    examples = _read_training_examples(spark, tables)
    fit_filter = is_fit()
    validation_filter = is_validation()
    specs = {
        (depth, rate): FitSpec(
            fit_filter,
            Booster(max_depth=depth, learning_rate=rate),
            watch=validation_filter,
        )
        for depth, rate in product(SEARCH_DEPTHS, SEARCH_RATES)
    }
    results = train_models(examples, specs)
    ranking = sorted(
        (result.watched_rmse[-1], params) for params, result in results.items()
    )
    rows = []
    if ranking:
        best_result = results[ranking[0][1]]
        save_model(
            spark,
            best_result.model,
            f"{resolve_output_folder(spark, output, 'search')}/model",
        )
        *summary, rmse = _evaluate_on_test(examples, best_result)
        rows = [
            (*params, *summary, validation_rmse, rank, rmse if rank == 1 else None)
            for rank, (validation_rmse, params) in enumerate(ranking, 1)
        ]
    return create_small_dataframe(
        spark,
        rows,
        f"max_depth int, learning_rate double, {_VALIDATION_SCHEMA}, validation_rmse double, "
        "choice_rank int, rmse double",
    )


def _read_training_examples(spark: SparkSession, tables: str) -> DataFrame:
    return build_training_examples(read_input(spark, tables, "air_readings"))


def _evaluate_on_test(
    examples: DataFrame, result: TrainingResult
) -> tuple[int, int, int, float, float]:
    """Return the fit, validation and test row counts, then the baseline and model test RMSE.

    The baseline predicts the training mean.
    """
    training_mean = examples.where(is_train()).agg(F.avg(TARGET)).first()[0]
    metrics = holdout_report(
        examples, {0: Trial(result, is_test(), training_mean)}, "trial"
    ).first()
    return (
        result.n_train,
        result.n_watched,
        metrics.n_test,
        metrics.baseline_rmse,
        metrics.rmse,
    )
