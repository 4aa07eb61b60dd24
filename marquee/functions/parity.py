"""The even/odd transform: halve even integers, square odd ones, as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parity_transform(c: Column | str) -> Column:
    """JVM-side form: ``n / 2`` when n is even, ``n * n`` when odd, null for null."""
    c = F.col(c) if isinstance(c, str) else c
    n = c.cast("double")  # parity comes from the value itself: doubles skip odd integers above 2^53
    return F.when(F.pmod(c, F.lit(2)) == 0, n / 2).otherwise(n * n)


def halve_even_square_odd(n):
    """The same rule as a plain Python function, for callers that bring their own code."""
    if n is None:
        return None
    return n / 2 if n % 2 == 0 else float(n) * float(n)
