"""Empirical-Bayes estimates of failure rates, as Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    cosh,
    count,
    exp,
    least,
    lit,
    log,
    log1p,
    sequence,
    sinh,
    sqrt,
    struct,
    transform,
    when,
)

from panelcast.llm.expressions import once

# Prior strength in pseudo-observations: its bounds, and the fallback when it can't be estimated.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 1000.0
DEFAULT_STRENGTH = 10.0

# Numerical integration grid: the number of cells, and the range on either side of the mode.
_CELLS, _REACH = 320, 8.0


@dataclass(frozen=True)
class Beta:
    """A beta distribution parameterized by its mean and strength (alpha + beta)."""

    mean: Column
    strength: Column

    def updated(self, failures: Column, trials: Column) -> Beta:
        """Return the posterior after observing ``failures`` out of ``trials``."""
        strength = self.strength + trials
        return Beta((self.mean * self.strength + failures) / strength, strength)

    def for_member(self, strength: float) -> Beta:
        """Return the prior for a group member, given the within-group concentration ``strength``.

        Its variance matches the within-group variance plus the uncertainty in the group's rate.
        """
        return Beta(
            self.mean, self.strength * strength / (self.strength + strength + 1)
        )

    def lower_bound(self, confidence: float) -> Column:
        """Return the lower credible bound on the rate: the ``1 - confidence`` quantile.

        Small hosts have skewed posteriors, for which a normal approximation would overstate the
        bound. The density is instead integrated over the log odds, on a grid that coarsens away
        from the mode. This works for any shape parameters, with a probability error of about 0.001.
        """
        alpha = self.mean * self.strength
        beta = (1 - self.mean) * self.strength
        params = struct(
            alpha.alias("bad"),
            beta.alias("good"),
            log(alpha / beta).alias("mode"),
            least(sqrt(1 / alpha + 1 / beta), lit(1.0)).alias("scale"),
            (alpha * log(self.mean) + beta * log1p(-self.mean)).alias("peak"),
        )
        return once(
            params, lambda bound_params: _quantile(bound_params, 1 - confidence)
        )


def _quantile(params: Column, probability: float) -> Column:
    def to_grid_coord(cell: Column) -> Column:
        return _REACH * (2 * cell / _CELLS - 1)

    def to_logit(cell: Column) -> Column:
        return params["mode"] + params["scale"] * sinh(to_grid_coord(cell))

    def compute_density(logit: Column) -> Column:
        slope = when(logit < 0, params["bad"]).otherwise(-params["good"])
        softplus_term = (params["bad"] + params["good"]) * log1p(exp(-F.abs(logit)))
        return exp(slope * logit - softplus_term - params["peak"])

    def compute_mass(cell: Column) -> Column:
        return once(to_logit(cell - 0.5), compute_density) * cosh(
            to_grid_coord(cell - 0.5)
        )

    def accumulate_cell(acc: Column, mass: Column) -> Column:
        remaining = acc["left"]
        fraction = (
            when(remaining <= 0, 0.0)
            .when(remaining >= mass, 1.0)
            .otherwise(remaining / mass)
        )
        return struct(
            (remaining - mass).alias("left"), (acc["cells"] + fraction).alias("cells")
        )

    def invert_cdf(masses: Column) -> Column:
        total = aggregate(masses, lit(0.0), lambda acc, mass: acc + mass)
        initial = struct((probability * total).alias("left"), lit(0.0).alias("cells"))
        return aggregate(masses, initial, accumulate_cell)["cells"]

    position = once(transform(sequence(lit(1), lit(_CELLS)), compute_mass), invert_cdf)
    return 1 / (1 + exp(-to_logit(position)))


def compute_pooled_rate(counts_df: DataFrame) -> float:
    """Return the pooled ``bad`` / ``seen`` rate, with a 0.5 pseudocount to avoid 0 and 1."""
    failures, trials = counts_df.agg(F.sum("bad"), F.sum("seen")).first()
    return ((failures or 0) + 0.5) / ((trials or 0) + 1)


def estimate_prior_strength(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> float:
    """Estimate the concentration of ``bad`` / ``seen`` rates around their group's pooled rate.

    Uses the beta-binomial method of moments, which compares the observed variance of the rates with
    the variance expected from sampling alone. Only aggregates are collected to the driver.
    """
    failures = col("bad").cast("double")
    trials = col("seen").cast("double")
    group_stats_df = (
        counts_df.filter(trials > 0)
        .groupBy(*group_cols)
        .agg(
            (count("*") - 1).alias("freedom"),
            F.sum(trials).alias("total"),
            (F.sum(failures) / F.sum(trials)).alias("rate"),
            F.sum(failures * failures / trials).alias("squares"),
            F.sum(trials * trials).alias("weights"),
        )
    )
    dof = col("freedom")
    total = col("total")
    rate = col("rate")
    variance = rate * (1 - rate)
    excess, max_excess = group_stats_df.agg(
        F.sum(col("squares") - total * rate * rate - variance * dof),
        F.sum(variance * (total - col("weights") / total - dof)),
    ).first()
    if max_excess is None or max_excess < 1e-9:
        return DEFAULT_STRENGTH
    return (
        MAX_STRENGTH
        if excess <= 0
        else min(max(max_excess / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
    )
