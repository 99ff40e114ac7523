"""Presets of MLlib's squared-error ``GBTRegressor`` for the three model kinds.

Each kind is named after the boosting library whose typical settings it uses, and those libraries'
parameter names are accepted as aliases. Predictions will differ from the original libraries'.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from typing import Any

from pyspark.ml.regression import GBTRegressor

from panelcast.settings import ModelSpec

KIND_ALIASES = {"xgboost": "xgb", "lightgbm": "lgbm", "catboost": "cat"}

_PARAM_ALIASES = {
    "iterations": "n_estimators",
    "depth": "max_depth",
    "random_seed": "seed",
    "random_state": "seed",
    "minInfoGain": "min_split_gain",
    "lambda_l1": "reg_alpha",
    "lambda_l2": "reg_lambda",
    "l2_leaf_reg": "reg_lambda",
}
_LOSS_PARAMS = ("objective", "loss_function")
_SQUARED_LOSSES = ("rmse", "regression", "reg:squarederror")
_SINGLE_MACHINE_PARAMS = ("n_jobs", "verbose", "tree_method")

# MLlib gives every feature as many bins as the highest-cardinality categorical feature needs.
MAX_UNORDERED_CATEGORIES = 4096


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for a single fit.

    ``subsample`` is the fraction of rows per tree, ``colsample_bytree`` the fraction of features
    tried per node, and ``min_child_weight`` the minimum rows per leaf. ``min_split_gain`` is the
    minimum reduction in a node's mean squared error needed to split it. ``validation_fraction``
    holds out that fraction of rows for early stopping, once validation error stops improving.

    If ``reg_alpha`` or ``reg_lambda`` is set, even to 0, all leaf values are refitted tree by tree
    with those L1 and L2 penalties after training. With ``joint_leaves`` they are fitted jointly,
    which improves small ensembles but overfits large ones.

    String features are ordinal-encoded, or split on as sets with ``unordered_categories``.
    ``target_statistics`` names categorical features, each of one or more columns, to target-encode
    from earlier dates instead. This suits any cardinality, and is applied automatically to
    unordered features with too many values for set splits. The encoding is smoothed towards the
    global mean with a weight of ``prior_weight`` rows; with ``nested_priors``, the encoding of a
    coarser category is used as the prior where there is one.
    """

    n_estimators: int
    max_depth: int
    learning_rate: float
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    min_child_weight: float = 1.0
    max_bins: int = 256
    seed: int = 0
    unordered_categories: bool = False
    min_split_gain: float = 0.0
    validation_fraction: float = 0.0
    reg_alpha: float | None = None
    reg_lambda: float | None = None
    joint_leaves: bool = False
    target_statistics: Mapping[str, Sequence[str]] | None = None
    prior_weight: float = 1.0
    nested_priors: bool = False

    def __post_init__(self) -> None:
        if not self.prior_weight > 0:
            raise ValueError(f"prior_weight must be above 0, not {self.prior_weight}")
        if min(self.leaf_penalties) < 0:
            raise ValueError("reg_alpha and reg_lambda can't be negative")
        if any(
            isinstance(columns, str)
            for columns in (self.target_statistics or {}).values()
        ):
            raise ValueError(
                "each category of target_statistics must be a list of columns"
            )

    @property
    def has_leaf_penalties(self) -> bool:
        """Whether the leaf values should be refitted."""
        return self.reg_alpha is not None or self.reg_lambda is not None

    @property
    def leaf_penalties(self) -> tuple[float, float]:
        """``reg_alpha`` and ``reg_lambda``, each defaulting to 0 if unset."""
        return self.reg_alpha or 0.0, self.reg_lambda or 0.0

    def coded_categories(
        self, cardinalities: Mapping[str, int]
    ) -> dict[str, Sequence[str]]:
        """Return the categories to target-encode, given each string feature's cardinality."""
        limit = max(self.max_bins, MAX_UNORDERED_CATEGORIES)
        high_cardinality = [
            name
            for name, size in cardinalities.items()
            if self.unordered_categories and size > limit
        ]
        return {name: [name] for name in high_cardinality} | dict(
            self.target_statistics or {}
        )

    def override(self, params: Mapping[str, Any]) -> BoostingParams:
        """Return a copy with the given overrides. Unsupported parameters raise ``ValueError``."""
        overrides = {
            _PARAM_ALIASES.get(name, name): value for name, value in params.items()
        }
        num_leaves = overrides.pop("num_leaves", None)
        depth = overrides.pop("max_depth", None)
        # Trees grow level-wise, so a leaf limit maps to a depth limit. Depth -1 adds no limit.
        depth_limits = [depth] if depth and depth > 0 else []
        depth_limits += [math.ceil(math.log2(num_leaves))] if num_leaves else []
        changes = {"max_depth": min(depth_limits, default=self.max_depth)}
        for name, value in overrides.items():
            if name in {field.name for field in fields(self)}:
                changes[name] = value
            elif name in _LOSS_PARAMS and str(value).lower() in _SQUARED_LOSSES:
                continue
            elif name not in _SINGLE_MACHINE_PARAMS:
                raise ValueError(f"unsupported model parameter {name}={value!r}")
        return replace(self, **changes)

    def regressor(self, categories: int = 0) -> GBTRegressor:
        """Build the MLlib estimator, with enough bins for a feature with ``categories`` values."""
        return GBTRegressor(
            lossType="squared",
            maxIter=self.n_estimators,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=str(float(self.colsample_bytree)),
            minInstancesPerNode=max(1, math.ceil(self.min_child_weight)),
            minInfoGain=self.min_split_gain,
            validationTol=0.0,
            maxBins=max(self.max_bins, categories),
            seed=self.seed,
        )


# Typical settings for each kind. Depth 6 accommodates lgbm's 63 leaves.
PRESETS = {
    "xgb": BoostingParams(
        400, 10, 0.02, subsample=0.92, colsample_bytree=0.72, min_child_weight=10
    ),
    "lgbm": BoostingParams(800, 6, 0.05, subsample=0.9, colsample_bytree=0.9),
    "cat": BoostingParams(1000, 6, 0.05, seed=42, unordered_categories=True),
}


def resolve_kind(kind: str) -> str:
    """Return the preset name for a kind, ignoring case. Unknown kinds raise ``ValueError``."""
    name = KIND_ALIASES.get(kind.lower(), kind.lower())
    if name not in PRESETS:
        raise ValueError(
            f"unknown model kind {kind!r}; choose from {', '.join(PRESETS)}"
        )
    return name


def resolve_boosting_params(
    spec: ModelSpec, kind: str, tuned_params: Mapping[str, Any] | None = None
) -> BoostingParams:
    """Return the kind's preset with overrides from ``spec`` and ``tuned_params`` applied."""
    kind = resolve_kind(kind)
    params = (
        PRESETS[kind]
        .override(getattr(spec, f"params_{kind}"))
        .override(tuned_params or {})
    )
    return params.override(spec.params) if kind == resolve_kind(spec.kind) else params


def params_file(spec: ModelSpec, kind: str) -> str | None:
    """Return the parameter file path configured for a model kind, if any."""
    paths_by_kind = {
        resolve_kind(name): path for name, path in spec.params_paths.items()
    }
    return ({resolve_kind(spec.kind): spec.params_path} | paths_by_kind).get(
        resolve_kind(kind)
    )
