"""A ``pyspark.ml`` stage for the booster, supporting tuning, persistence and continued training."""

from dataclasses import asdict, fields, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.models.boosting import Booster, FitSpec, boost
from hazecast.models.storage import load_dictionary, load_model, write_model
from hazecast.models.trees import Ensemble
from hazecast.operators.encoding import Dictionary
from hazecast.schema import BASE_FEATURES, TARGET
from hazecast.sources.scratch import pin, temporary_pins


def _make_param(name: str, converter, description: str) -> Param:
    return Param(Params._dummy(), name, description, converter)


class _BoosterParams(Params):
    """Params that mirror the ``Booster`` fields by name, plus the input columns."""

    n_trees = _make_param(
        "n_trees", TypeConverters.toInt, "trees that one training adds"
    )
    learning_rate = _make_param(
        "learning_rate", TypeConverters.toFloat, "share of a leaf's residual"
    )
    max_depth = _make_param("max_depth", TypeConverters.toInt, "levels of splits")
    min_leaf_rows = _make_param(
        "min_leaf_rows", TypeConverters.toInt, "fewest training rows in a leaf"
    )
    l2 = _make_param("l2", TypeConverters.toFloat, "penalty on leaf values")
    symmetric = _make_param(
        "symmetric", TypeConverters.toBoolean, "one split per level"
    )
    features = _make_param(
        "features", TypeConverters.toListString, "numeric input columns, in order"
    )
    label = _make_param("label", TypeConverters.toString, "the column to predict")
    category = _make_param(
        "category", TypeConverters.toString, "text column for indicators, or ''"
    )

    def _boost(
        self,
        dataset: DataFrame,
        dictionary: Dictionary | None,
        init_model: Ensemble | None = None,
    ) -> "BoostedTreesModel":
        booster = Booster(*(self.getOrDefault(field.name) for field in fields(Booster)))
        features = tuple(self.getOrDefault("features"))
        label = F.col(self.getOrDefault("label"))
        residual = (label - init_model.prediction() if init_model else label).alias(
            "_residual"
        )
        spec = FitSpec(
            F.lit(True),
            booster,
            features,
            bool(dictionary),
            start=0.0 if init_model else None,
        )
        category_cols = [dictionary.column] if dictionary else []
        with temporary_pins():
            train_df = pin(dataset.select(*features, *category_cols, residual))
            result = boost(train_df, spec, dictionary, "_residual")
        if result is None:
            raise ValueError("cannot fit a model without rows")
        new_model = result.model
        ensemble = (
            replace(init_model, trees=init_model.trees + new_model.trees)
            if init_model
            else new_model
        )
        return self._copyValues(BoostedTreesModel(ensemble, dictionary))


class BoostedTreesRegressor(
    Estimator, _BoosterParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits ``label`` on scalar numeric columns and, optionally, a one-hot encoded string column."""

    def __init__(
        self,
        booster: Booster = Booster(),
        features: tuple[str, ...] = BASE_FEATURES,
        label: str = TARGET,
        category: str = "",
    ):
        super().__init__()
        self._set(
            **asdict(booster), features=list(features), label=label, category=category
        )

    def fit_with(
        self, dataset: DataFrame, dictionary: Dictionary
    ) -> "BoostedTreesModel":
        """Fit with one-hot features from ``dictionary``, which may have values not in ``dataset``."""
        return self.copy()._set(category=dictionary.column)._boost(dataset, dictionary)

    def _fit(self, dataset: DataFrame) -> "BoostedTreesModel":
        category = self.getOrDefault("category")
        return self._boost(
            dataset, Dictionary.fit(dataset, category) if category else None
        )


class BoostedTreesModel(Model, _BoosterParams, MLReadable, MLWritable):
    """Adds a ``prediction`` column. The trees, dictionary and params are saved and loaded together."""

    def __init__(
        self, ensemble: Ensemble | None = None, dictionary: Dictionary | None = None
    ):
        super().__init__()
        self.ensemble = ensemble
        self.dictionary = dictionary and replace(dictionary, has_own_rows=False)

    def train_further(self, dataset: DataFrame, **overrides) -> "BoostedTreesModel":
        """Return a new model with additional trees fitted to this model's residuals on ``dataset``.

        The one-hot encoding is reused, with unseen categories encoded as all zeros. ``Booster``
        hyperparameters are unchanged unless overridden.
        """
        return (
            self.copy()
            ._set(**overrides)
            ._boost(dataset, self.dictionary, self.ensemble)
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.ensemble.transform(dataset)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        write_model(
            self.sparkSession, self.instance.ensemble, path, self.instance.dictionary
        )
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> BoostedTreesModel:
        model = super().load(path)
        model.ensemble = load_model(self.sparkSession, path)
        model.dictionary = load_dictionary(self.sparkSession, path)
        return model
