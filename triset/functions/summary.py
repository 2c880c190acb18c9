"""Cluster summary algebra on (n, s, q): count, per-dimension sum, per-dimension sum of squares.

Centre and spread are derived, never stored: centre = s / n and
sd = sqrt(max(q / n - centre^2, 0)) (population spread; a slightly negative
variance from rounding counts as 0). With n = 0 both hold nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def centre(s: Column | str = "s", n: Column | str = "n") -> Column:
    n = _c(n)
    return F.transform(_c(s), lambda v: F.try_divide(v, n))


def variance(s: Column | str = "s", q: Column | str = "q", n: Column | str = "n") -> Column:
    """Raw per-dimension variance q/n - (s/n)^2 (may be slightly negative from rounding)."""
    n = _c(n)
    return F.zip_with(_c(s), _c(q), lambda a, b: F.try_divide(b, n) - F.try_divide(a, n) * F.try_divide(a, n))


def spread(s: Column | str = "s", q: Column | str = "q", n: Column | str = "n") -> Column:
    n = _c(n)
    return F.zip_with(
        _c(s), _c(q), lambda a, b: F.when(n != 0, F.sqrt(F.greatest(F.try_divide(b, n) - F.try_divide(a, n) * F.try_divide(a, n), F.lit(0.0))))
    )


def flat_dims(sd: Column | str = "sd") -> Column:
    """Number of dimensions with zero spread."""
    return F.size(F.filter(_c(sd), lambda v: v == F.lit(0.0)))


def add_arrays(a: Column | str, b: Column | str) -> Column:
    """Element-wise sum of two arrays of equal width."""
    return F.zip_with(_c(a), _c(b), lambda u, v: u + v)


def sum_agg(x: Column | str, d: int, square: bool = False) -> Column:
    """Aggregate: element-wise sum (or sum of squares) of a width-``d`` array column.

    Written as ``d`` scalar sums so the aggregation stays a code-generated hash
    aggregate with map-side partial sums (no explode, no extra shuffle).
    """
    x = _c(x)
    if square:
        return F.array(*[F.sum(x[i] * x[i]) for i in range(d)])
    return F.array(*[F.sum(x[i]) for i in range(d)])


def summary_aggs(x: Column | str, d: int, n_name: str = "n") -> list[Column]:
    """The three summary aggregates, n (bigint), s and q, for use in ``agg``."""
    return [
        F.count(F.lit(1)).alias(n_name),
        sum_agg(x, d).alias("s"),
        sum_agg(x, d, square=True).alias("q"),
    ]


def sum_arrays_agg(a: Column | str, d: int) -> Column:
    """Aggregate: element-wise sum of an array column of width ``d``."""
    a = _c(a)
    return F.array(*[F.sum(a[i]) for i in range(d)])
