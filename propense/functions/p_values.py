"""P-values of test statistics. They are computed on one aggregated row per test, never on the raw data."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from propense.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SIGNIFICANCE_LEVEL = 0.05

# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-12

# The Kolmogorov-Smirnov p-value is exact when neither sample is larger than this.
MAX_EXACT_KS_ROWS = 10_000


def chi_square_sf(statistic: Column, dof: Column) -> Column:
    """Return the chi-square survival function (upper tail probability), or 1 if ``dof`` is 0."""
    # The incomplete gamma function comes from Commons Math, which ships with Spark.
    gamma_class = F.lit("org.apache.commons.math3.special.Gamma")
    p_value = F.reflect(
        gamma_class, F.lit("regularizedGammaQ"), dof / 2.0, statistic / 2.0
    ).cast("double")
    return F.when(dof == 0, 1.0).when(
        statistic.isNotNull(), F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)
    )


def ks_sf(statistic: Column, n: Column, m: Column) -> Column:
    """Return the two-sided p-value of a two-sample Kolmogorov-Smirnov statistic, or null if the statistic is null."""

    @F.arrow_udf("double")
    def ks_p_values(
        statistics: pa.Array, n_values: pa.Array, m_values: pa.Array
    ) -> pa.Array:
        tests = zip(statistics.to_pylist(), n_values.to_pylist(), m_values.to_pylist())
        return pa.array(
            [None if test[0] is None else ks_p_value(*test) for test in tests],
            pa.float64(),
        )

    return ks_p_values(statistic, n, m)


def ks_p_value(statistic: float, n: int, m: int) -> float:
    """Compute the two-sample KS p-value: exact (assuming no ties) for small samples, asymptotic for large ones."""
    scaled = statistic * math.sqrt(n * m / (n + m))
    # The Dvoretzky-Kiefer-Wolfowitz inequality, applied to each sample, bounds the p-value at any sample size.
    if 4 * math.exp(-scaled * scaled) < MIN_P_VALUE:
        return 0.0
    if max(n, m) <= MAX_EXACT_KS_ROWS:
        p_value = _exact_ks_p_value(round(statistic * n * m), min(n, m), max(n, m))
    else:
        p_value = _kolmogorov_sf(scaled)
    return 0.0 if p_value < MIN_P_VALUE else min(p_value, 1.0)


def _kolmogorov_sf(x: float) -> float:
    # Below 0.15 the result equals 1 to double precision; otherwise 40 terms of the series are enough.
    if x < 0.15:
        return 1.0
    return 2 * math.fsum(
        (-1) ** (k - 1) * math.exp(-2 * k * k * x * x) for k in range(1, 41)
    )


def _exact_ks_p_value(threshold: int, n_rows: int, n_cols: int) -> float:
    """Return the fraction of lattice paths on an n_rows x n_cols grid that reach ``|i*n_cols - j*n_rows| >= threshold``.

    Each monotone path is one interleaving of the two samples (Hodges, 1958). Paths are counted where they first exit
    the band, which keeps very small p-values accurate.
    """
    if threshold <= 0:
        return 1.0
    row_idx = np.arange(n_rows + 1)
    band_start = np.maximum((row_idx * n_cols - threshold) // n_rows + 1, 0)
    band_end = np.minimum((row_idx * n_cols + threshold - 1) // n_rows, n_cols)

    # Each row of counts is the cumulative sum of the previous row. Within the band they span less than a double's
    # range, so one scale factor per row keeps the largest near the top of that range without the smallest underflowing.
    path_counts = np.zeros(n_cols + 1)
    right_edge_counts = np.zeros(n_rows + 1)
    log_scale = np.full(n_rows + 1, math.log(1e-270))
    path_counts[0] = 1e270
    for i, (start, end) in enumerate(zip(band_start.tolist(), band_end.tolist())):
        if start > end:
            break
        band = path_counts[start : end + 1]
        if np.add.accumulate(band, out=band)[-1] > 1e300:
            band *= 1e-30
            log_scale[i:] += math.log(1e30)
        right_edge_counts[i] = band[-1]

    log_factorial = np.fromiter(map(math.lgamma, range(1, n_rows + n_cols + 2)), float)

    def log_paths_to_end(i, j):
        return (
            log_factorial[n_rows - i + n_cols - j]
            - log_factorial[n_rows - i]
            - log_factorial[n_cols - j]
        )

    # A column to the left of the band still holds the count from the last row in which it was inside the band.
    exit_cols = np.arange(band_start[-1])
    can_exit_right = band_end < n_cols
    exit_rows = np.searchsorted(band_start, exit_cols, side="right")
    counts = np.concatenate([path_counts[exit_cols], right_edge_counts[can_exit_right]])
    log_weights = np.concatenate(
        [
            log_scale[exit_rows - 1] + log_paths_to_end(exit_rows, exit_cols),
            log_scale[can_exit_right]
            + log_paths_to_end(row_idx[can_exit_right], band_end[can_exit_right] + 1),
        ]
    )
    return float(
        np.exp(
            np.log(counts[counts > 0])
            + log_weights[counts > 0]
            - log_paths_to_end(0, 0)
        ).sum()
    )
