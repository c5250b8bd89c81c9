"""Gibbs sampling steps for the Chinese restaurant representation of a Pitman-Yor process.

Predictions depend on a seating arrangement only through the table count of each dish. With
discount ``d`` and strength ``a``, a restaurant whose dishes have ``c`` customers at ``t`` tables
and parent probabilities ``p`` has the weight

    a (a + d) ... (a + (T - 1) d)  *  product over dishes of  S(c, t) p ** t,

where ``T`` is the sum of all ``t`` and the generalised Stirling number ``S`` sums over seating
arrangements (Teh, 2006). The first factor is a Gamma integral. Conditioned on an auxiliary variable
drawn from it, the dishes are independent, so they can be resampled in different tasks.
"""

import numpy as np

from tickframe.llm.arrays import lengths_to_offsets, lengths_to_run_ids, concat_ranges

# Dishes with more customers than this use the saddle-point approximation of the Stirling numbers.
MAX_EXACT_CUSTOMERS = 512


def sample_auxiliary_variables(
    n_tables: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's auxiliary variable, given its table count."""
    return discount * rng.gamma(strength / discount + n_tables)


def sample_table_counts(
    n_customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count from ``P(t) ~ S(c, t) weight ** t``.

    Each of the ``weights`` is the restaurant's auxiliary variable times the dish's parent
    probability.
    """
    n_tables = np.minimum(n_customers, 1)
    use_exact = (n_customers > 1) & (n_customers <= MAX_EXACT_CUSTOMERS)
    use_approx = n_customers > MAX_EXACT_CUSTOMERS
    if use_exact.any():
        n_tables[use_exact] = _sample_tables_exact(
            n_customers[use_exact], weights[use_exact], discount, rng
        )
    if use_approx.any():
        n_tables[use_approx] = _sample_tables_approx(
            n_customers[use_approx], weights[use_approx], discount, rng
        )
    return n_tables


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Compute ``log S(c, t)``: a new customer opens a table or joins with weight ``c - d t``."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[1, 1] = 0
    for c in range(1, max_customers):
        new_table = log_stirling[c, : c + 1]
        existing_table = new_table[1:] + np.log(c - discount * np.arange(1, c + 1))
        log_stirling[c + 1, 1 : c + 2] = np.logaddexp(
            new_table, np.append(existing_table, -np.inf)
        )
    return log_stirling


def _sample_tables_exact(
    n_customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    log_stirling = log_stirling_numbers(n_customers.max(), discount)
    dish_ids = lengths_to_run_ids(n_customers)
    n_tables = concat_ranges(np.ones_like(n_customers), n_customers)
    gumbel_scores = (
        log_stirling[n_customers[dish_ids], n_tables]
        + n_tables * np.log(weights)[dish_ids]
    )
    gumbel_scores -= np.log(rng.standard_exponential(len(gumbel_scores)))
    starts = lengths_to_offsets(n_customers)[:-1]
    is_max = gumbel_scores == np.maximum.reduceat(gumbel_scores, starts)[dish_ids]
    return np.maximum.reduceat(n_tables * is_max, starts)


def _sample_tables_approx(
    n_customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts as one plus a binomial, matching the conditional mean and variance.

    Time and memory do not depend on the number of customers, however common the dish.
    """
    low = np.full(len(weights), -600.0)
    high = np.zeros(len(weights))
    for _ in range(60):
        mid = (low + high) / 2
        below_root = (
            weights * -np.expm1(mid) * np.exp((discount - 1) * mid) > n_customers
        )
        low = np.where(below_root, mid, low)
        high = np.where(below_root, high, mid)
    mean = weights * -np.expm1(discount * low) / discount
    variance_deficit = n_customers / (1 + (1 - discount) * np.expm1(-low))
    binomial_mean = mean * (1 - 1 / n_customers)
    trials = np.ceil(
        np.minimum(binomial_mean / np.clip(variance_deficit / mean, 1e-6, 1), 1e18)
    )
    samples = rng.binomial(
        trials.astype(np.int64), np.minimum(binomial_mean / trials, 1)
    )
    return np.minimum(1 + samples, n_customers)
