"""Measures: strict decimal reading, rounding and currency conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from attribly.config import MEASURE_DDL
from attribly.functions._sql import expr, ident


def as_measure(col: str) -> Column:
    """Read a measure as ``decimal(38,9)``; bad text fails the job (ANSI cast)."""
    return expr(f"CAST({ident(col)} AS {MEASURE_DDL})")


def round_to_long(col: str) -> Column:
    """Round a decimal half away from zero and convert it to a 64-bit integer."""
    return expr(f"CAST(round({ident(col)}, 0) AS BIGINT)")


def average_rate(rate_sum: Column, rate_count: Column) -> Column:
    """Average of the rates, rounded half up once to 9 decimals (NULL without
    rates): ``decimal(38,9) / count`` divides exactly and rounds at scale 9."""
    return F.when(rate_count > 0, (rate_sum.cast(MEASURE_DDL) / rate_count).cast("decimal(18,9)"))


def convert_to_euro(local_sum: Column, avg_rate: Column) -> Column:
    """``local_sum / avg_rate`` rounded half up to 9 decimals, or ``local_sum``
    when the group has no rate.

    Whole part and remainder are divided apart: the first is exact for sums of
    any size, the second keeps 20 decimals before it is rounded.
    """
    num, den = local_sum.cast(MEASURE_DDL), avg_rate.cast("decimal(18,9)")
    rest = (num % den).cast("decimal(18,9)")
    whole = ((num - rest) / den).cast("decimal(28,0)")
    return F.when(den.isNull(), num).otherwise((whole + (rest / den).cast("decimal(10,9)")).cast(MEASURE_DDL))
