"""Generalised Stirling numbers: the total weight of all seating arrangements of n customers at t tables."""

from __future__ import annotations

import math

import numpy as np

# The trapezoid rule converges geometrically here, so this many nodes leave little more than rounding error.
_QUADRATURE_NODES = 128
# Most integrands are negligible after the first few nodes, so evaluate in chunks and stop early.
_NODES_AT_ONCE, _NEGLIGIBLE = 8, 1e-15
_BATCH_SIZE = 16_384
_BISECTION_STEPS = 28


def log_stirling_table(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate log S(n, t) for all n and t up to `max_customers`, using the recurrence relation."""
    log_values = np.full((max_customers + 1, max_customers + 1), -np.inf)
    np.fill_diagonal(log_values, 0.0)
    for n in range(1, max_customers):
        existing_table_term = log_values[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        log_values[n + 1, 1 : n + 1] = np.logaddexp(
            log_values[n, :n], existing_table_term
        )
    return log_values


def log_stirling(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute log(S(n, t) / (n - 1)!) for the given pairs of n and t, in time that does not grow with n.

    S(n, t) is (n - 1)! / (t - 1)! times the coefficient of z ** (n - t) in
    (1 - z) ** (d - 1) * ((1 - (1 - z) ** d) / (d * z)) ** (t - 1), evaluated with Cauchy's integral formula.
    """
    split_indices = range(_BATCH_SIZE, len(tables), _BATCH_SIZE)
    batches = np.split(
        np.column_stack([customers - tables, tables - 1]).astype(float), split_indices
    )
    log_coefficients = np.concatenate(
        [_log_coefficient(batch[:, :1], batch[:, 1:], discount) for batch in batches]
    )
    return log_coefficients - np.fromiter(map(math.lgamma, tables), float, len(tables))


def _log_coefficient(
    degree: np.ndarray, extra_tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute the log coefficient of z ** degree by integrating over s = -log z through the real saddle point.

    For a low degree the contour is a circle in z. For a high degree it bends around the branch cut from z = 1.
    """

    def expected_degree(s: np.ndarray) -> np.ndarray:
        odds = 1 / np.expm1(s)
        per_table = discount * odds / np.expm1(discount * np.log1p(odds)) - 1
        return (1 - discount) * odds + extra_tables * np.where(
            odds < 1e-4, (1 - discount) * odds / 2, per_table
        )

    is_circle = degree <= _QUADRATURE_NODES / 2
    low = np.log(np.where(is_circle, 16 / _QUADRATURE_NODES, 4 / (degree + 1)))
    high = np.full(degree.shape, 3.5)
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        exceeds_target = expected_degree(np.exp(middle)) > np.maximum(degree, 0.5)
        low = np.where(exceeds_target, middle, low)
        high = np.where(exceeds_target, high, middle)
    saddle = np.exp(low)
    std = np.sqrt(
        (expected_degree(0.99 * saddle) - expected_degree(saddle)).clip(0)
        / (0.01 * saddle)
    )
    step = np.where(
        is_circle,
        np.pi / _QUADRATURE_NODES,
        1 / np.maximum(1.2 * std + 4 / saddle, _QUADRATURE_NODES / np.pi),
    )
    curvature = np.where(is_circle | (saddle > 0.5), 0, 1 / (4 * saddle))

    log_peak = _log_integrand(saddle, degree, extra_tables, discount)
    integral = np.zeros(degree.shape)
    rows = np.arange(len(degree))
    for nodes in np.split(
        np.arange(_QUADRATURE_NODES) + 0.5, _QUADRATURE_NODES // _NODES_AT_ONCE
    ):
        imag = step[rows] * nodes
        contour = saddle[rows] + 1j * imag - curvature[rows] * imag**2
        tangent = 1 + 2j * curvature[rows] * imag
        terms = (
            np.exp(
                _log_integrand(contour, degree[rows], extra_tables[rows], discount)
                - log_peak[rows]
            )
            * tangent
        )
        integral[rows] += terms.real.sum(axis=1, keepdims=True)
        if not len(rows := rows[abs(terms[:, -1]) > _NEGLIGIBLE]):
            break
    return (log_peak + np.log(step / np.pi * integral)).ravel()


def _log_integrand(
    s: np.ndarray, degree: np.ndarray, extra_tables: np.ndarray, discount: float
) -> np.ndarray:
    log_one_minus_z = np.log(-np.expm1(-s))
    is_small_z = s.real > 2
    # NumPy's complex log1p loses precision for small arguments; the arctanh form does not.
    log_one_minus_z[is_small_z] = 2 * np.arctanh(1 / (1 - 2 * np.exp(s[is_small_z])))
    per_table = np.log(-np.expm1(discount * log_one_minus_z) * np.exp(s) / discount)
    return degree * s + (discount - 1) * log_one_minus_z + extra_tables * per_table
