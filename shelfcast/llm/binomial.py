"""The exact (Clopper-Pearson) upper confidence bound of a rate, as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.arrays import let, struct_of

_BISECTION_ITERATIONS = 45


def upper_confidence_bound(events: Column, trials: Column, alpha: float) -> Column:
    """Return the highest rate at which observing at most `events` has probability `alpha`.

    Returns 1 when there are no trials.
    """

    def bisect_step(interval: Column, _: Column) -> Column:
        return let(
            (interval["low"] + interval["high"]) / 2,
            lambda rate: F.when(
                _binomial_cdf(events, trials, rate) > alpha,
                struct_of(low=rate, high=interval["high"]),
            ).otherwise(struct_of(low=interval["low"], high=rate)),
        )

    interval = struct_of(low=events / trials, high=F.lit(1.0))
    converged = F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS)), interval, bisect_step
    )
    return F.when(events < trials, converged["high"]).otherwise(1.0)


def _binomial_cdf(k: Column, n: Column, p: Column) -> Column:
    """Return P(X <= k) for X ~ Binomial(n, p). Requires p >= k / n."""
    log_coefficient = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    last_term = F.exp(log_coefficient + k * F.log(p) + (n - k) * F.log1p(-p))
    # Skip earlier terms: they are below 1e-20 of the last term, negligible at double precision.
    first_index = F.greatest(k - F.ceil(10 * F.sqrt(k)) - 20, F.lit(0))
    return last_term * F.aggregate(
        F.sequence(first_index, k),
        F.lit(0.0),
        lambda acc, j: 1 + acc * j * (1 - p) / ((n - j + 1) * p),
    )


def _log_factorial(count: Column) -> Column:
    def evaluate(n: Column) -> Column:
        series = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5) - 1 / (1680 * n**7)
        stirling = n * F.log(n) - n + F.log(2 * math.pi * n) / 2 + series
        return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(stirling)

    return let(count.cast("double"), evaluate)
