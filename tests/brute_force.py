"""Brute-force reference implementations for testing the distributed statistics."""

from __future__ import annotations

import math

import numpy as np


def bh_adjust(pvals: list[float | None]) -> list[float | None]:
    """Compute Benjamini-Hochberg adjusted p-values directly from the definition."""
    sorted_pvals = sorted(p for p in pvals if p is not None)
    scaled = [
        (p, p * len(sorted_pvals) / rank)
        for rank, p in enumerate(sorted_pvals, start=1)
    ]
    return [
        None if p is None else min(value for q, value in scaled if q >= p)
        for p in pvals
    ]


def box_stats(values: list[float]) -> tuple:
    """Return the count, quartiles, whiskers and number of outliers."""
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    fence_offset = 1.5 * (q3 - q1) + 1e-9
    inliers = [
        value for value in values if q1 - fence_offset <= value <= q3 + fence_offset
    ]
    return (
        len(values),
        q1,
        median,
        q3,
        min(inliers),
        max(inliers),
        len(values) - len(inliers),
    )


def fit_huber(values: list[float], flags: list[bool]) -> tuple:
    """Fit a Huber regression by IRLS and return its status, intercept, coefficient, confidence interval and p-value."""
    failed_result = ("failed", None, None, None, None, None)
    if len(set(flags)) < 2:
        return failed_result
    y, n = np.array(values), len(values)
    design = np.column_stack([np.ones(n), flags])
    fits = [np.linalg.lstsq(design, y)[0]]
    while True:
        residuals = y - design @ fits[-1]
        scale = np.median(np.abs(residuals)) / 0.67448975
        if scale < 1e-12:
            return failed_result
        if len(fits) > 50 or (
            len(fits) > 1 and np.abs(design @ (fits[-1] - fits[-2])).max() < 1e-8
        ):
            break
        sqrt_weights = np.sqrt(
            [min(1, 1.345 * scale / abs(r)) if r else 1 for r in residuals]
        )
        fits.append(
            np.linalg.lstsq(design * sqrt_weights[:, None], y * sqrt_weights)[0]
        )
    psi = np.clip(residuals / scale, -1.345, 1.345)
    psi_deriv = np.abs(residuals / scale) <= 1.345
    correction = 1 + 2 / n * psi_deriv.var() / psi_deriv.mean() ** 2
    variance = (correction * scale / psi_deriv.mean()) ** 2 * (psi @ psi) / (n - 2)
    std_error = math.sqrt(variance * np.linalg.inv(design.T @ design)[1, 1])
    intercept, coef = fits[-1]
    pval = math.erfc(abs(coef) / std_error / math.sqrt(2))
    return (
        "fitted",
        intercept,
        coef,
        coef - 1.959964 * std_error,
        coef + 1.959964 * std_error,
        pval,
    )
