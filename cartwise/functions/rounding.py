"""Exact decimal rounding for ratios and means.

Reports round ratios and means to a fixed number of places, "halves upward",
from the exact rational value.  Rounding a floating-point quotient with
``round`` lets binary noise decide ties (201/400 is 0.5025 exactly, but the
double is slightly below it), and it makes a mean depend on the order in which
partial sums were combined.  Every helper here therefore works on 64-bit
integers: the numerator and denominator of the exact value are kept as longs,
and the result is ``floor((2*s*n + d) / (2*d)) / s`` with ``s = 10**places``.
The answer is the double nearest to the decimal result and does not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(num: Column, den: Column) -> Column:
    """Floor of num / den for longs, den > 0 (exact, also for negative num)."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def round_ratio(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals.

    Both inputs are integer counts.  NULL when the denominator is NULL or 0.
    """
    scale = 10**places
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    units = _floor_div(n * (2 * scale) + d, d * 2)
    return F.when(d > 0, units / F.lit(float(scale)))


def round_mean(total: Column | str, count: Column | str, places: int, unit_places: int = 0) -> Column:
    """Mean ``total / count`` rounded half up to ``places`` decimals.

    ``total`` is a sum of values that are whole multiples of
    ``10**-unit_places``, expressed in those units as a long (see
    :func:`to_units`).  NULL when ``count`` is 0 or NULL.
    """
    if places < unit_places:
        raise ValueError("cannot round to fewer places than the inputs carry exactly")
    scale = 10 ** (places - unit_places)
    n = _col(total).cast("long")
    d = _col(count).cast("long")
    units = _floor_div(n * (2 * scale) + d, d * 2)
    return F.when(d > 0, units / F.lit(float(10**places)))


def to_units(value: Column | str, unit_places: int) -> Column:
    """A value already rounded to ``unit_places`` decimals, as a whole number of units."""
    return F.round(_col(value) * F.lit(float(10**unit_places))).cast("long")


def rounded_avg(value: Column | str, places: int, unit_places: int = 0) -> Column:
    """Aggregate: mean of non-NULL values held to ``unit_places`` decimals, rounded half up."""
    units = to_units(value, unit_places) if unit_places else _col(value).cast("long")
    return round_mean(F.sum(units), F.count(units), places, unit_places)


def scaled_rounded_avg(value: Column | str, factor: int, places: int) -> Column:
    """Aggregate: ``factor`` times the mean of non-NULL integer values, rounded half up."""
    v = _col(value).cast("long")
    return round_mean(F.sum(v) * factor, F.count(v), places)
