"""Numeric expressions: exact half-away-from-zero ratios and display formats."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (Spark's ``div``)."""
    return F.call_function("div", a, b)


def round_ratio(num: Column, den: Column, scale: int = 2, precision: int = 10, factor: int = 1) -> Column:
    """``factor * num / den`` as an exact quotient of integers, rounded half away from
    zero to ``scale`` decimals, returned as ``decimal(precision, scale)``.

    Integer arithmetic avoids the intermediate rounding of decimal division, so the
    result is exact for any count.  A null operand or a zero divisor gives null."""
    unit = 10 ** scale
    n = num.cast("bigint") * F.lit(factor * unit)
    d = den.cast("bigint")
    magnitude = int_div(F.abs(n) * F.lit(2) + F.abs(d), F.abs(d) * F.lit(2))
    q = F.when(d != 0, F.signum(n).cast("bigint") * F.signum(d).cast("bigint") * magnitude)
    return to_decimal(q, scale, precision)


def to_decimal(scaled: Column, scale: int, precision: int) -> Column:
    """Turn an integer count of 10**-scale units into ``decimal(precision, scale)`` exactly;
    null if it does not fit."""
    step = F.lit(Decimal(1).scaleb(-scale)).cast(DecimalType(scale + 1, scale))
    return (scaled.cast(DecimalType(38, 0)) * step).try_cast(DecimalType(precision, scale))


def thousands_dots(c: Column) -> Column:
    """Integer written in full with a dot between groups of three digits."""
    return F.replace(F.format_number(c.cast("bigint"), 0), F.lit(","), F.lit("."))
