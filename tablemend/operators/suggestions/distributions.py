"""Estimate statistics of a numeric column from its percentiles, a sorted fixed-length list."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Sequence
from statistics import fmean

Percentiles = Sequence[float]

# Tukey's fence for extreme outliers, in interquartile ranges beyond the quartiles.
_IQR_MULTIPLIER = 3


def quartiles(percentiles: Percentiles) -> tuple[float, float]:
    """Return the lower and upper quartiles."""
    return percentiles[len(percentiles) // 4], percentiles[3 * len(percentiles) // 4]


def inlier_range(percentiles: Percentiles) -> tuple[float, float]:
    """Return the minimum and maximum values, excluding extreme outliers."""
    low, high = _outlier_fences(percentiles)
    inliers = [value for value in percentiles if low <= value <= high]
    return inliers[0], inliers[-1]


def find_sentinel_value(percentiles: Percentiles) -> float | None:
    """Return the mode if it is an outlier that likely encodes missing data, otherwise None."""
    for mode, count in Counter(percentiles).most_common(1):
        if len(percentiles) / 100 < count < len(percentiles) / 2:
            low, high = _outlier_fences(
                [value for value in percentiles if value != mode]
            )
            return None if low <= mode <= high else mode
    return None


def probability_between(
    percentiles: Percentiles,
    low: Percentiles | None = None,
    high: Percentiles | None = None,
) -> float:
    """Estimate the probability that a value lies within the bounds, assuming independence."""
    return fmean(
        (bisect_right(low, value) / len(low) if low else 1)
        * (1 - bisect_left(high, value) / len(high) if high else 1)
        for value in percentiles
    )


def collision_probability(percentiles: Percentiles) -> float:
    """Estimate the probability that two independent samples from the distribution are equal."""
    return sum(
        (count / len(percentiles)) ** 2 for count in Counter(percentiles).values()
    )


def _outlier_fences(percentiles: Percentiles) -> tuple[float, float]:
    """Return the lower and upper outlier fences.

    Positive data tends to be right-skewed, so its upper fence is multiplicative.
    """
    q1, q3 = quartiles(percentiles)
    low = q1 - _IQR_MULTIPLIER * (q3 - q1)
    high = q3 + _IQR_MULTIPLIER * (q3 - q1)
    return (
        (max(low, 0), q3 * min(q3 / q1, 1000) ** _IQR_MULTIPLIER)
        if q1 > 0
        else (low, high)
    )
