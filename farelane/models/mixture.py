"""A Gaussian mixture model, fitted by expectation-maximisation (EM).

EM needs hundreds of iterations, and scanning the data for each would be too expensive. Spark therefore
first aggregates the values into a fine, fixed-size histogram, on which iterations are cheap. EM then
continues on the full dataset until the exact likelihood converges, which usually takes two iterations.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SD = 0.01
_NUM_BINS = 4096


class Mixture(NamedTuple):
    """Gaussian mixture parameters. Each array has one entry per component."""

    weights: np.ndarray
    means: np.ndarray
    sds: np.ndarray


# Returns a mixture's mean log-likelihood and its sufficient statistics: the responsibility-weighted
# sums of 1, x and x squared for each component.
EStep = Callable[[Mixture], tuple[float, np.ndarray]]


def fit_mixture(df: DataFrame, edges: Sequence[float]) -> Mixture:
    """Fit a mixture to column ``x``, with one component per band between ``edges``.

    All values must lie within the outer edges.
    """
    x = F.col("x")
    band = sum((x >= edge).cast("int") for edge in edges[1:-1])
    bins = df.groupBy(band, F.floor(x * (_NUM_BINS / (edges[-1] - edges[0]))))
    histogram = np.array(
        sorted(bins.agg(F.count("*"), F.sum(x), F.sum(x * x)).collect())
    )
    bands = histogram[:, 0]
    bin_stats = histogram[:, 2:].T

    band_stats = [
        bin_stats[:, bands == band_index].sum(axis=1) for band_index in np.unique(bands)
    ]
    initial_mixtures = [
        _pad_components(_m_step(np.array(band_stats).T), len(edges) - 1, offset)
        for offset in (0.0, 0.5)
    ]
    binned_fits = [
        _run_em(initial, lambda mixture: _e_step_on_bins(bin_stats, mixture), 1e-7)
        for initial in initial_mixtures
    ]
    _, best_mixture = max(binned_fits, key=lambda fit: fit[0])
    return _run_em(best_mixture, lambda mixture: _e_step_on_values(df, mixture), 1e-4)[
        1
    ]


def _run_em(mixture: Mixture, e_step: EStep, tolerance: float) -> tuple[float, Mixture]:
    previous_log_likelihood = -math.inf
    while True:
        log_likelihood, stats = e_step(mixture)
        if log_likelihood - previous_log_likelihood < tolerance:
            return log_likelihood, mixture
        previous_log_likelihood = log_likelihood
        mixture = _m_step(stats)


def _m_step(stats: np.ndarray) -> Mixture:
    counts = np.maximum(stats[0], 1e-300)
    means = stats[1] / counts
    return Mixture(
        counts / counts.sum(),
        means,
        np.sqrt(np.maximum(stats[2] / counts - means**2, MIN_SD**2)),
    )


def _pad_components(
    mixture: Mixture, num_components: int, offset_sds: float
) -> Mixture:
    """Compensate for empty bands by repeatedly splitting the component with the largest weight.

    The two halves are shifted in opposite directions by ``offset_sds`` standard deviations.
    """
    components = sorted(zip(*mixture))
    while len(components) < num_components:
        weight, mean, sd = components.pop()
        components = sorted(
            components
            + [(weight / 2, mean + sign * offset_sds * sd, sd) for sign in (-1, 1)]
        )
    return Mixture(*np.array(components).T)


def _e_step_on_bins(
    bin_stats: np.ndarray, mixture: Mixture
) -> tuple[float, np.ndarray]:
    counts = bin_stats[0]
    mean = (bin_stats[1] / bin_stats[0])[:, None]
    mean_square = (bin_stats[2] / bin_stats[0])[:, None]
    squared_deviation = mean_square - 2 * mean * mixture.means + mixture.means**2
    log_probs = _log_peak_densities(mixture) - squared_deviation / (2 * mixture.sds**2)
    log_density = np.logaddexp.reduce(log_probs, axis=1)
    return np.average(log_density, weights=counts), bin_stats @ np.exp(
        log_probs - log_density[:, None]
    )


def _e_step_on_values(df: DataFrame, mixture: Mixture) -> tuple[float, np.ndarray]:
    x = F.col("x")
    log_probs = {
        f"log_{index}": float(log_peak) - ((x - float(mean)) / float(sd)) ** 2 / 2
        for index, (log_peak, mean, sd) in enumerate(
            zip(_log_peak_densities(mixture), mixture.means, mixture.sds)
        )
    }
    max_log_prob = F.greatest(*log_probs)
    log_density = max_log_prob + F.log(
        sum(F.exp(F.col(name) - max_log_prob) for name in log_probs)
    )
    aggregates = [
        F.sum(F.exp(F.col(name) - F.col("density")) * x**power)
        for power in range(3)
        for name in log_probs
    ]
    log_likelihood, *stats = (
        df.withColumns(log_probs)
        .withColumn("density", log_density)
        .agg(F.avg("density"), *aggregates)
        .first()
    )
    return log_likelihood, np.reshape(stats, (3, -1))


def _log_peak_densities(mixture: Mixture) -> np.ndarray:
    return np.log(mixture.weights / (mixture.sds * math.sqrt(2 * math.pi)))
