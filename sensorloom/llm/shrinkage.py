"""Empirical Bayes shrinkage of a group's observed rate toward its parent's rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prior strength bounds: at least that of a uniform prior, and capped so that a group's data can outweigh it.
_WEAKEST, _STRONGEST = 2.0, 1000.0


def estimate_prior_strength(
    groups: DataFrame, successes: Column, trials: Column, prior_mean: Column
) -> float:
    """Estimate the strength, in trials, of a beta prior centred on `prior_mean`, by the method of moments.

    Under a beta-binomial with correlation r, the expected squared deviation of a group's rate from p
    is p(1 - p)(1 + (n - 1)r) / n, and the prior strength is 1/r - 1. Groups are weighted equally
    regardless of size, so that one dominant site cannot determine the prior for all others.
    """
    variance = prior_mean * (1 - prior_mean)
    excess_variance, max_excess_variance = groups.agg(
        F.sum((successes / trials - prior_mean) ** 2 - variance / trials),
        F.sum(variance * (1 - 1 / trials)),
    ).first()
    if not max_excess_variance or excess_variance <= 0:
        return _STRONGEST
    return min(max(max_excess_variance / excess_variance - 1, _WEAKEST), _STRONGEST)


def posterior_mean_rate(
    successes: Column, trials: Column, prior_mean: Column, strength: float
) -> Column:
    """Return the posterior mean of a group's rate."""
    return (successes + prior_mean * strength) / (trials + strength)
