"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Given an auxiliary gamma variable per restaurant, its dishes are independent, and the `customers` of one
dish occupy t tables with probability proportional to S(customers, t) * rate ** t. S is the generalised
Stirling number (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006), and the rate is
the restaurant's draw from `sample_new_table_rate` times the dish's probability in the parent restaurant.
"""

from __future__ import annotations

import numpy as np

from sensorloom.llm.stirling import log_stirling, log_stirling_table

# Up to this many customers, enumerating all weights is faster than rejection sampling the same distribution.
_MAX_TABULATED_CUSTOMERS = 256


def sample_new_table_rate(
    tables: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the rate at which each restaurant opens new tables, given its total number of `tables`."""
    return discount * rng.gamma(strength / discount + tables)


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Resample the number of tables for each dish, given its customer count and rate."""
    tables = np.minimum(customers, 1)
    stirling_table = log_stirling_table(
        min(customers.max(initial=1), _MAX_TABULATED_CUSTOMERS), discount
    )
    bucket_max = 2
    while bucket_max <= _MAX_TABULATED_CUSTOMERS:
        bucket_indices = np.flatnonzero(
            (customers > bucket_max // 2) & (customers <= bucket_max)
        )
        log_weights = stirling_table[customers[bucket_indices], : bucket_max + 1]
        log_weights += np.log(rates[bucket_indices, None]) * np.arange(
            log_weights.shape[1]
        )
        tables[bucket_indices] = (
            log_weights + rng.gumbel(size=log_weights.shape)
        ).argmax(axis=1)
        bucket_max *= 2
    large_indices = np.flatnonzero(customers > _MAX_TABULATED_CUSTOMERS)
    if len(large_indices):
        tables[large_indices] = _rejection_sample_table_counts(
            customers[large_indices], rates[large_indices], discount, rng
        )
    return tables


def _rejection_sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the same conditional distribution by rejection, in constant time per dish.

    The log weight is concave in the table count, so any chord shifted up by twice its midpoint gap is an upper
    bound. One such line on each side of the mean forms an envelope with a high acceptance rate.
    """

    def log_weight(dishes: np.ndarray, tables: np.ndarray) -> np.ndarray:
        log_values = log_stirling(
            np.resize(customers[dishes], tables.size), tables.ravel(), discount
        )
        return log_values.reshape(tables.shape) + tables * np.log(rates[dishes])

    pending, (mean, std) = np.arange(len(customers)), _approx_table_moments(
        customers, rates, discount
    )
    half_width = np.maximum(std // 8, 1)
    anchors = np.clip(
        np.rint([mean - std, mean + std]), 1 + half_width, customers - half_width
    )
    low, middle, high = log_weight(
        pending, np.array([anchors - half_width, anchors, anchors + half_width])
    )
    heights = 2 * middle - (low + high) / 2
    slopes = (high - low) / (2 * half_width)
    split_point = np.floor(anchors.mean(axis=0))
    widths = np.array([split_point, customers - split_point])
    decays = np.maximum(abs(slopes), 1e-12)
    modes = np.where(
        slopes > 0,
        [split_point, customers],
        [np.ones_like(split_point), split_point + 1],
    )
    log_masses = (
        heights
        + slopes * (modes - anchors)
        + np.log(np.expm1(-decays * widths) / np.expm1(-decays))
    )

    tables = np.zeros_like(customers)
    while len(pending):
        idx = (log_masses[:, pending] + rng.gumbel(size=(2, len(pending)))).argmax(
            axis=0
        ), pending
        offsets = (
            -np.log1p(rng.random(len(pending)) * np.expm1(-decays[idx] * widths[idx]))
            // decays[idx]
        )
        tables[pending] = modes[idx] - np.where(slopes[idx] > 0, 1, -1) * np.minimum(
            offsets, widths[idx] - 1
        )
        envelope = heights[idx] + slopes[idx] * (tables[pending] - anchors[idx])
        log_gap = envelope - log_weight(pending, tables[pending])
        pending = pending[rng.exponential(size=len(pending)) < log_gap]
    return tables


def _approx_table_moments(
    customers: np.ndarray, rates: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the table count's mean and standard deviation. These affect sampling speed, not correctness.

    Tables other than the first customer's form a Poisson process conditioned on the total customer count.
    Both moments come from the saddle point z of its generating function; `odds` is z / (1 - z).
    """
    low = np.full(len(customers), -60.0)
    high = np.full(len(customers), 60.0)
    for _ in range(40):
        middle = (low + high) / 2
        odds = np.exp(middle)
        at_first_table = (1 - discount) * odds
        at_other_tables = rates * odds * (1 + odds) ** -discount
        exceeds_target = at_first_table + at_other_tables > customers - 1
        low = np.where(exceeds_target, low, middle)
        high = np.where(exceeds_target, middle, high)
    mean = rates / discount * -np.expm1(-discount * np.log1p(odds))
    customer_variance = at_first_table * (1 + odds) + at_other_tables * (
        1 + at_first_table
    )
    return 1 + mean, np.sqrt(
        np.maximum(mean - at_other_tables**2 / customer_variance, 0.25)
    )
