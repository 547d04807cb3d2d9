"""Distributed gradient-boosted regression trees (squared error), trained on the full dataset.

Rows are binned once. Each pass then returns one histogram per open tree node, which is used to
choose the next level of splits (Friedman 2001; Ke et al. 2017). Trees are grown sequentially, each
on the residuals of the previous trees. Any number of models trained on the same DataFrame share
their passes.
"""

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.models.binning import quantile_edges
from hazecast.models.histograms import (
    TIE_TOLERANCE,
    TRAIN,
    WATCH,
    PassRequest,
    Splits,
    leaf_score,
)
from hazecast.models.passes import BinnedRows, PassResult, TrainingView
from hazecast.models.trees import Ensemble, Tree
from hazecast.operators.encoding import Dictionary
from hazecast.schema import BASE_FEATURES, TARGET
from hazecast.sources.scratch import temporary_pins

MAX_DEPTH = 8

_CODES_PER_SHARD = 8192
_MAX_SHARDS = 4096
# Predictions of finished trees are subtracted from the stored labels in batches of this many trees,
# so that the cost of a pass does not grow with the model.
_FOLDED_TREES = 16


@dataclass(frozen=True)
class Booster:
    """Gradient boosting hyperparameters.

    A leaf's value is ``learning_rate * residual sum / (rows + l2)``. With ``symmetric``, all nodes
    in a level share one split and ``min_leaf_rows`` does not apply.
    """

    n_trees: int = 50
    learning_rate: float = 0.05
    max_depth: int = 3
    min_leaf_rows: int = 20
    l2: float = 0.0
    symmetric: bool = False

    def __post_init__(self):
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"max_depth must lie between 1 and {MAX_DEPTH}, not {self.max_depth}"
            )
        if not 0 < self.learning_rate <= 1:
            raise ValueError(
                f"learning_rate must lie in (0, 1], not {self.learning_rate}"
            )
        if self.n_trees < 0 or self.l2 < 0 or self.min_leaf_rows < 1:
            raise ValueError(
                "n_trees and l2 cannot be negative, and a leaf needs at least one row"
            )


BOOSTER_FAMILIES = {
    "histogram": Booster(),
    "regularized": Booster(min_leaf_rows=1, l2=1.0),
    "symmetric": Booster(min_leaf_rows=1, l2=3.0, symmetric=True),
}


def make_booster(family: str = "histogram", **overrides) -> Booster:
    """Return a ``BOOSTER_FAMILIES`` preset with the given hyperparameter overrides."""
    if family not in BOOSTER_FAMILIES:
        raise ValueError(
            f"family must be one of {sorted(BOOSTER_FAMILIES)}, not {family!r}"
        )
    return replace(BOOSTER_FAMILIES[family], **overrides)


@dataclass(frozen=True)
class EarlyStopping:
    """Stop once the validation RMSE exceeds ``ratio`` times its value ``patience`` trees earlier."""

    patience: int = 5
    ratio: float = 0.99

    def is_reached(self, rmse: Sequence[float | None]) -> bool:
        """Return whether to stop, given the validation RMSE after 0, 1, 2, ... trees."""
        if len(rmse) <= self.patience or rmse[-1] is None:
            return False
        return rmse[-1] > self.ratio * rmse[-1 - self.patience]


@dataclass(frozen=True)
class FitSpec:
    """Training configuration for one model.

    ``train`` selects the training rows, and ``watch`` selects validation rows from the remainder.
    ``indicators`` adds a one-hot feature for each dictionary value. ``start`` is the base
    prediction and defaults to the training mean.
    """

    train: Column
    booster: Booster = Booster()
    features: tuple[str, ...] = BASE_FEATURES
    indicators: bool = False
    watch: Column | None = None
    stopping: EarlyStopping | None = None
    start: float | None = None


@dataclass(frozen=True)
class TrainingResult:
    """A trained model and its RMSE after 0, 1, 2, ... trees. ``model.base`` is the base prediction."""

    model: Ensemble
    n_train: int
    n_watched: int
    train_rmse: tuple[float, ...]
    watched_rmse: tuple[float | None, ...]


def boost(
    df: DataFrame,
    spec: FitSpec,
    dictionary: Dictionary | None = None,
    label: str = TARGET,
    binning: Callable = quantile_edges,
) -> TrainingResult | None:
    """Train one model, or return None if it has no training rows. See ``train_models``."""
    return train_models(df, {0: spec}, dictionary, label, binning).get(0)


def train_models(
    df: DataFrame,
    specs: Mapping[Hashable, FitSpec],
    dictionary: Dictionary | None = None,
    label: str = TARGET,
    binning: Callable = quantile_edges,
) -> dict[Hashable, TrainingResult]:
    """Train several models in shared passes, omitting any that have no training rows.

    ``df`` must have finite features and labels. It is scanned three times, so it should be pinned.
    If a ``dictionary`` is given, its code column is also available as a feature. Each model's bins
    are computed from its own training rows. Training uses no randomness, so no seed is needed.
    """
    if dictionary is None and any(spec.indicators for spec in specs.values()):
        raise ValueError("indicators need a dictionary")
    code_col, n_codes = F.lit(0), 0
    if dictionary is not None:
        code_col, n_codes = F.col(dictionary.code_column), dictionary.size
        if dictionary.code_column not in df.columns:
            df = dictionary.encode_pinned(df)

    views = _build_views(df, list(specs.values()), binning)
    growers = [
        _TreeGrower(spec, view.edges, n_codes)
        for spec, view in zip(specs.values(), views)
    ]
    with temporary_pins(), BinnedRows(df, label, code_col, views) as binned:
        active = dict(enumerate(growers))
        while active:
            if any(
                len(grower.request().finished) >= _FOLDED_TREES
                for grower in active.values()
            ):
                binned.subtract(
                    {index: grower.hand_over() for index, grower in active.items()}
                )
            pass_results = binned.run(
                {index: grower.request() for index, grower in active.items()}
            )
            active = {
                index: active[index]
                for index, pass_result in pass_results.items()
                if active[index].advance(pass_result)
            }

    indicator_names = _indicator_names(
        dictionary, {code for grower in growers for code in grower.codes}
    )
    return {
        key: grower.result(
            indicator_names, dictionary.column if grower.fit.indicators else None
        )
        for key, grower in zip(specs, growers)
        if grower.n_train
    }


def _build_views(
    df: DataFrame, specs: Sequence[FitSpec], binning: Callable
) -> list[TrainingView]:
    """Build one training view per spec. Specs with the same ``train`` object share bin edges."""
    subsets = {id(spec.train): spec.train for spec in specs}
    features = list(dict.fromkeys(name for spec in specs for name in spec.features))
    edges_by_subset = dict(zip(subsets, binning(df, features, list(subsets.values()))))
    views = []
    for spec in specs:
        feature_edges = {
            name: edges_by_subset[id(spec.train)][name] for name in spec.features
        }
        is_validation = F.lit(False) if spec.watch is None else spec.watch
        role = F.when(spec.train, TRAIN).when(is_validation, WATCH).otherwise(0)
        views.append(TrainingView(feature_edges, role))
    return views


def _indicator_names(dictionary: Dictionary | None, codes: set[int]) -> dict[int, str]:
    """Look up one-hot feature names for only the category codes used in splits."""
    if not codes:
        return {}
    used_codes_df = dictionary.codes.where(
        F.col(dictionary.code_column).isin(sorted(codes))
    )
    pairs = used_codes_df.select(dictionary.code_column, dictionary.column).collect()
    return {code: f"{dictionary.column}={value}" for code, value in pairs}


class _TreeGrower:
    """Training state of one model between passes. The first pass only computes the training mean."""

    def __init__(self, spec: FitSpec, edges: Mapping[str, np.ndarray], n_codes: int):
        self.fit = spec
        self.n_train = 0
        self._n_watched = 0
        self._booster = spec.booster
        self._edges = list(edges.items())
        self._starts = np.cumsum(
            [0, *(len(thresholds) + 1 for thresholds in edges.values())]
        )
        n_shards = min(_MAX_SHARDS, math.ceil(n_codes / _CODES_PER_SHARD))
        self._n_codes = n_codes
        self._shards = n_shards if spec.indicators else 0
        self._base = 0.0
        self._finished: list[Splits] = []
        self._leaf_values: list[np.ndarray] = []
        self._leaf_sums: list[np.ndarray] = []
        self._n_handed_over = 0
        self._growing: Splits | None = None
        self._train_rmse: list[float] = []
        self._watched_rmse: list[float | None] = []

    @property
    def codes(self) -> set[int]:
        """The category codes that the finished trees split on."""
        category_offset = int(self._starts[-1])
        used_candidates = {
            candidate for splits in self._finished for candidate in splits
        } - {None}
        return {
            candidate - category_offset
            for candidate in used_candidates
            if candidate >= category_offset
        }

    def request(self) -> PassRequest:
        return PassRequest(
            starts=self._starts,
            n_codes=self._n_codes,
            category_shards=self._shards,
            base=0.0 if self._n_handed_over else self._base,
            finished=self._finished[self._n_handed_over :],
            leaf_values=self._leaf_values[self._n_handed_over :],
            growing=self._growing,
            l2=self._booster.l2,
            min_leaf_rows=self._booster.min_leaf_rows,
            symmetric=self._booster.symmetric,
            previous=(
                (self._finished[-1], self._leaf_values[-1]) if self._finished else None
            ),
        )

    def hand_over(self) -> PassRequest:
        """Return a request with the base prediction and trees to subtract from the stored labels.

        Subsequent requests assume that these have already been subtracted.
        """
        request, self._n_handed_over = self.request(), len(self._finished)
        return request if self._finished else request._replace(base=0.0)

    def advance(self, pass_result: PassResult) -> bool:
        """Update the training state from a pass result and return whether another pass is needed."""
        (n_train, train_sum, train_sse), (n_validation, _, validation_sse) = (
            pass_result.moments
        )
        if not n_train:
            return False
        if not self.n_train:
            self.n_train, self._n_watched = int(n_train), int(n_validation)
            self._base = (
                float(train_sum / n_train) if self.fit.start is None else self.fit.start
            )
        else:
            if len(self._train_rmse) == len(self._finished):
                self._train_rmse.append(_rmse(train_sse, n_train))
                self._watched_rmse.append(_rmse(validation_sse, n_validation))
            early_stopping = self.fit.stopping
            if self._growing is None or (
                early_stopping and early_stopping.is_reached(self._watched_rmse)
            ):
                return False
            self._grow(_merge_shard_splits(pass_result.splits))
        if self._growing is None and len(self._finished) < self._booster.n_trees:
            self._growing = ()
        return True

    def result(
        self, indicator_names: Mapping[int, str], category: str | None
    ) -> TrainingResult:
        trees = tuple(
            self._tree(splits, leaf_values, sums, indicator_names)
            for splits, leaf_values, sums in zip(
                self._finished, self._leaf_values, self._leaf_sums
            )
        )
        return TrainingResult(
            Ensemble(trees, self._base, tuple(self.fit.features), category),
            self.n_train,
            self._n_watched,
            tuple(self._train_rmse),
            tuple(self._watched_rmse),
        )

    def _grow(self, level: np.ndarray) -> None:
        """Add one level to the current tree and compute its leaf values once at ``max_depth``."""
        booster = self._booster
        self._growing += tuple(
            int(candidate) if gain else None for gain, candidate in level[:, :2]
        )
        if len(self._growing) < 2**booster.max_depth - 1:
            return
        sums = level[:, 2:].reshape(-1, 2).T
        leaf_values = np.where(
            sums[1] > 0, sums[0] / np.maximum(sums[1] + booster.l2, 1), 0
        )
        self._finished.append(self._growing)
        self._leaf_values.append(booster.learning_rate * leaf_values)
        self._leaf_sums.append(sums)
        self._growing = None

    def _tree(
        self,
        splits: Splits,
        leaf_values: np.ndarray,
        sums: np.ndarray,
        indicator_names: Mapping[int, str],
    ) -> Tree:
        def decode_split(candidate: int | None) -> tuple[str | None, float | None]:
            if candidate is None:
                return None, None
            feature_index = self._starts.searchsorted(candidate, "right") - 1
            offset = candidate - self._starts[feature_index]
            if feature_index == len(self._edges):
                return indicator_names[offset], 0.5
            name, edges = self._edges[feature_index]
            return name, float(edges[offset])

        leaf_counts, gains = tuple(map(int, sums[1])), []
        while sums.shape[1] > 1:
            left, right = sums[:, 0::2], sums[:, 1::2]
            sums = left + right
            gain = leaf_score(left, 0) + leaf_score(right, 0) - leaf_score(sums, 0)
            gains = gain.clip(min=0).tolist() + gains
        features, thresholds = zip(*map(decode_split, splits))
        return Tree(
            features, thresholds, tuple(leaf_values.tolist()), tuple(gains), leaf_counts
        )


def _rmse(sse: float, n_rows: float) -> float | None:
    return math.sqrt(sse / n_rows) if n_rows else None


def _merge_shard_splits(shard_splits: Sequence[np.ndarray]) -> np.ndarray:
    """Select each node's best split across shards, breaking ties as ``find_best_splits`` does."""
    splits = np.array(shard_splits)
    gain, candidate = splits[:, :, 0], splits[:, :, 1]
    is_best = gain >= gain.max(axis=0) * (1 - TIE_TOLERANCE)
    return splits[
        np.where(is_best, candidate, np.inf).argmin(axis=0), np.arange(gain.shape[1])
    ]
