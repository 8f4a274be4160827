"""Exact decimal arithmetic for shares, means and rates.

Every ratio in the reports is rounded once, half away from zero, from its
exact value.  Spark's decimal division rounds its own result to a limited
scale first, which can round twice (1.00499975 -> 1.005 -> 1.01), so the
helpers here work on whole numbers and do the final division as an exact
floor division.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def unscaled(value, scale: int = 2) -> Column:
    """Exact whole-number form of a number with at most ``scale`` decimals.

    Money (``decimal(10,2)`` and its sums) becomes cents; integers are
    multiplied by ``10**scale`` as well, so any two values passed with the
    same ``scale`` keep their ratio.
    """
    col = _as_column(value).cast(f"decimal(36,{scale})")
    return (col * F.lit(Decimal(10) ** scale)).cast(_WIDE)


def _floor_div(num: Column, den: Column) -> Column:
    # Exact floor division of non-negative whole decimals: (a - a mod b) / b
    # has no remainder, so Spark's decimal division cannot round it.
    return ((num - F.pmod(num, den)) / den).cast(_WIDE)


def rounded_ratio(num, den, scale: int = 2, precision: int = 12, times: int = 1,
                  input_scale: int = 2) -> Column:
    """``round(times * num / den, scale)`` rounded half away from zero.

    ``num`` and ``den`` are exact numbers (integers or decimals with at most
    ``input_scale`` decimals).  The result is ``decimal(precision, scale)``;
    it is NULL when ``den`` is NULL or 0, or when ``num`` is NULL.
    """
    n = unscaled(num, input_scale)
    d = unscaled(den, input_scale)
    sign = F.signum(n) * F.signum(d)
    factor = F.lit(Decimal(times) * Decimal(10) ** scale).cast(_WIDE)
    abs_n = F.abs(n)
    abs_d = F.nullif(F.abs(d), F.lit(0).cast(_WIDE))
    # floor((2 * |n| * factor + |d|) / (2 * |d|)) is |n| * factor / |d|
    # rounded half up; the sign is put back afterwards.
    q = _floor_div(abs_n * factor * 2 + abs_d, abs_d * 2)
    value = (q * sign.cast(_WIDE)) / F.lit(Decimal(10) ** scale)
    return value.cast(f"decimal({precision},{scale})")


def percent(num, den, precision: int = 5, scale: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero to ``scale`` places."""
    return rounded_ratio(num, den, scale=scale, precision=precision, times=100)


def exact_mean(total, count, precision: int = 10, scale: int = 2) -> Column:
    """``total / count`` rounded once, half away from zero."""
    return rounded_ratio(total, count, scale=scale, precision=precision)
