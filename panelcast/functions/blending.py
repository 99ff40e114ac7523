"""Weighted blending of ensemble predictions. Column ``pred_m`` holds those of member ``m``."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import col

from panelcast.settings import BlendSpec

ENSEMBLE_MEMBERS = ("xgb", "lgbm", "cat")

# Fallback order for selecting a single model when no blend is configured.
MEMBER_PRIORITY = ("lgbm", "xgb", "cat")

_PREDICTION_PREFIX = "pred_"


def prediction_column(member: str) -> str:
    """Return the name of a member's prediction column."""
    return f"{_PREDICTION_PREFIX}{member}"


def get_available_members(columns: Sequence[str]) -> list[str]:
    """Return the members that have a prediction column in ``columns``."""
    return [
        name.removeprefix(_PREDICTION_PREFIX)
        for name in columns
        if name.startswith(_PREDICTION_PREFIX)
    ]


def normalize_weights(
    members: Sequence[str], weights: Sequence[float] = ()
) -> list[float]:
    """Return one weight per member, normalized to sum to 1. Defaults to equal weights."""
    if not members:
        raise ValueError("a blend needs at least one member")
    weights = weights or [1.0] * len(members)
    if len(weights) != len(members):
        raise ValueError(f"{len(members)} blend members but {len(weights)} weights")
    total = math.fsum(weights)
    if abs(total) <= 1e-12 * max(map(abs, weights)):
        raise ValueError(f"the blend weights {tuple(weights)} sum to zero")
    return [weight / total for weight in weights]


def weighted_sum(members: Sequence[str], weights: Sequence[float | Column]) -> Column:
    """Return the weighted sum of the members' predictions, or null if any prediction is null."""
    terms = [
        col(prediction_column(m)) * w for m, w in zip(members, weights, strict=True)
    ]
    return reduce(add, terms)


def blend(members: Sequence[str], weights: Sequence[float] = ()) -> Column:
    """Return the weighted mean of the members' predictions, without clipping."""
    return weighted_sum(members, normalize_weights(members, weights))


def choose_prediction(
    spec: BlendSpec, available: Collection[str]
) -> tuple[str, Column]:
    """Return the name and column of the prediction to report.

    Uses the blend if ``spec`` lists members with one weight each, and otherwise falls back to the
    highest-priority model in ``available``. The choice applies to the whole table, not per row.
    """
    if spec.members and len(spec.members) == len(spec.weights):
        if missing := [member for member in spec.members if member not in available]:
            raise LookupError(
                f"the blend needs models that are unavailable: {', '.join(missing)}"
            )
        return "blend", blend(spec.members, spec.weights)
    member = get_preferred_member(available)
    return member, col(prediction_column(member))


def get_preferred_member(available: Collection[str]) -> str:
    """Return the first available member in ``MEMBER_PRIORITY``."""
    for member in MEMBER_PRIORITY:
        if member in available:
            return member
    raise LookupError("no model is available")
