"""Reference beta-binomial estimators over (failures, trials) counts."""

import numpy as np


def sum_counts(counts):
    return np.sum([(0, 0), *counts], axis=0)


def strength(groups):
    """Estimate prior strength by the method of moments, from groups of counts that share a rate."""
    excess_variance = max_excess_variance = 0
    for group in (
        [observation for observation in group if observation[1]] for group in groups
    ):
        failures, trials = sum_counts(group)
        if trials:
            rate, dof = failures / trials, len(group) - 1
            excess_variance += (
                sum(n * (k / n - rate) ** 2 for k, n in group) - rate * (1 - rate) * dof
            )
            max_excess_variance += (
                rate
                * (1 - rate)
                * (trials - sum(n * n for _, n in group) / trials - dof)
            )
    return (
        1000
        if excess_variance <= 0
        else min(max(max_excess_variance / excess_variance - 1, 2), 1000)
    )


def prior(counts):
    """Return the prior's shape parameters (alpha, beta), estimated from all counts."""
    failures, trials = sum_counts(counts)
    return (
        np.array([failures + 0.5, trials - failures + 0.5])
        / (trials + 1)
        * strength([counts])
    )


def updated(shape_params, observation):
    return shape_params + (observation[0], observation[1] - observation[0])


def lower_bound(shape_params):
    return np.quantile(np.random.default_rng(0).beta(*shape_params, 200_000), 0.05)
