"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the table count of each dish. Given one
gamma variable per restaurant, these counts are independent: c customers occupy t tables with
probability proportional to S(c, t) a^t, where S are the generalised Stirling numbers and a is the
weight of a new table (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006).

All randomness comes from hashing keys, so the table count sampled for a dish is deterministic
across tasks and task retries.
"""

from __future__ import annotations

import math

import numpy as np

from hiremart.llm.arrays import chain

# Stirling numbers are tabulated up to this count. Larger counts use a saddle-point approximation.
MAX_TABULATED_CUSTOMERS = 32


def sample_uniform(keys: np.ndarray, stream: int) -> np.ndarray:
    return ((chain(keys, stream) >> 12) + 0.5) / 2.0**52


def normal(keys: np.ndarray) -> np.ndarray:
    angle = (2 * np.pi * sample_uniform(keys, 1)).astype(np.float32)
    return np.sqrt(-2 * np.log(sample_uniform(keys, 2))) * np.cos(angle)


def sample_gamma(shape: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample gamma variates for ``shape`` >= 1 using Marsaglia-Tsang rejection sampling."""
    if not len(keys):
        return np.zeros(0)
    mode, x = shape - 1 / 3, normal(keys)
    root = np.maximum(1 + x / np.sqrt(9 * mode), 1e-50)
    cube = root * root * root
    rejected = np.log(sample_uniform(keys, 3)) > x * x / 2 + mode * (
        1 - cube + np.log(cube)
    )
    samples = mode * cube
    samples[rejected] = sample_gamma(shape[rejected], chain(keys[rejected], 4))
    return samples


def stirling_numbers(discount: float, size: int) -> np.ndarray:
    """Tabulate S(c, t), the total weight of seating c customers at t tables, up to ``size``."""
    stirling = np.zeros((size + 1, size + 1))
    table_counts = np.arange(1, size + 1)
    stirling[0, 0] = 1
    for c in range(size):
        stirling[c + 1, 1:] = (
            stirling[c, :-1] + (c - discount * table_counts) * stirling[c, 1:]
        )
    return stirling


def _sample_tables_exact(
    weights: np.ndarray, new_table_weight: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sample table counts by inverse CDF. Row t - 1 of ``weights`` holds each dish's S(c, t)."""
    new_table_weight, power = np.minimum(new_table_weight, 1e8), np.ones(
        len(new_table_weight)
    )
    for row, prev_row in zip(weights[1:], weights):
        power *= new_table_weight
        row *= power
        row += prev_row
    return 1 + (weights < sample_uniform(keys, 5) * weights[-1]).sum(axis=0)


def _poisson_quantile(mean: np.ndarray, probability: np.ndarray) -> np.ndarray:
    """Return quantiles of Poisson distributions with small means."""
    quantiles = np.zeros(len(mean))
    pmf = np.exp(-mean)
    for count in range(1, 16):
        probability = probability - pmf
        quantiles += probability > 0
        pmf *= mean / count
    return quantiles


def _sample_tables_approx(
    customer_counts: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    keys: np.ndarray,
) -> np.ndarray:
    """Sample using the mean and variance at the saddle point z, where c = a z (1 - z)^(d - 1)."""
    # For d > 1/2, the saddle point omits the second term of the expansion of S(c, t) in c^-d.
    correction = (
        max(2 * discount - 1, 0)
        * math.gamma(1 - discount)
        / math.gamma(2 - 2 * discount)
    )
    new_table_weight = new_table_weight * np.exp(
        correction * customer_counts**-discount
    )
    logit = target = np.log(customer_counts / new_table_weight)
    for _ in range(4):
        softplus = np.logaddexp(0, logit)
        slope = 1 - discount * np.exp(logit - softplus)
        logit = logit - (logit - discount * softplus - target) / slope
    log_one_minus_z = -np.logaddexp(0, logit)
    mean = -new_table_weight * np.expm1(discount * log_one_minus_z) / discount
    variance = mean - customer_counts / (
        discount + (1 - discount) * np.exp(np.minimum(-log_one_minus_z, 700))
    )
    # Stochastic rounding adds its own variance. Small extra-table counts are Poisson-distributed.
    noise = np.sqrt(np.maximum(variance - 1 / 6, 0)) * normal(keys)
    uniform = sample_uniform(keys, 5)
    extra_tables = np.floor(mean * (1 - 1 / customer_counts) + noise + uniform)
    is_small_mean = mean < 2
    extra_tables[is_small_mean] = _poisson_quantile(
        mean[is_small_mean], uniform[is_small_mean]
    )
    return 1 + np.clip(extra_tables, 0, customer_counts - 1).astype(np.int64)


def sample_table_counts(
    customer_counts: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    keys: np.ndarray,
) -> np.ndarray:
    """Sample each dish's table count given its customer count and the weight of a new table."""
    table_counts = np.minimum(customer_counts, 1)
    stirling = stirling_numbers(discount, MAX_TABULATED_CUSTOMERS)
    bucket_max = 2
    while bucket_max <= MAX_TABULATED_CUSTOMERS:
        dish_idx = np.flatnonzero(
            (customer_counts > bucket_max // 2) & (customer_counts <= bucket_max)
        )
        weights = stirling.T[1 : bucket_max + 1].take(customer_counts[dish_idx], axis=1)
        table_counts[dish_idx] = _sample_tables_exact(
            weights, new_table_weight[dish_idx], keys[dish_idx]
        )
        bucket_max *= 2
    dish_idx = np.flatnonzero(customer_counts > MAX_TABULATED_CUSTOMERS)
    table_counts[dish_idx] = _sample_tables_approx(
        customer_counts[dish_idx], new_table_weight[dish_idx], discount, keys[dish_idx]
    )
    return table_counts
