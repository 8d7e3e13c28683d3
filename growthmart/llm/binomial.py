"""Exact binomial tail probabilities and confidence bounds."""

from __future__ import annotations

import math

import numpy as np


def binomial_cdf(successes: int, trials: int, p: float) -> float:
    """Return the probability of at most ``successes`` in ``trials``, given a success probability ``0 < p < 1``."""
    if successes >= trials:
        return 1.0
    k = np.arange(successes)
    log_ratios = np.log((trials - k) / (k + 1) * p / (1 - p))
    log_pmf = trials * math.log1p(-p) + np.concatenate([[0], np.cumsum(log_ratios)])
    return min(float(np.exp(log_pmf).sum()), 1.0)


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the true rate at confidence level ``1 - alpha``."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(successes, trials, mid) > alpha else (low, mid)
        )
    return high
