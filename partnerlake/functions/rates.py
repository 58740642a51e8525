"""Exact rates and KPI status helpers.

Rates in the reports are ratios of integers (counts or sums of whole seconds). They are
rounded half away from zero with integer arithmetic, so the result does not depend on
the binary representation of an intermediate double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_ratio(numerator: Column, denominator: Column, scale: int = 100,
                places: int = 1) -> Column:
    """round(scale * numerator / denominator, places), half away from zero, as DOUBLE.

    NULL when the denominator is 0 or NULL. Both inputs must be integral.
    """
    n = numerator.cast("decimal(38,0)") * F.lit(scale * 10 ** places).cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    twice_n = F.abs(n) * F.lit(2)
    twice_d = F.abs(d) * F.lit(2)
    shifted = twice_n + F.abs(d)
    quotient = ((shifted - F.pmod(shifted, twice_d)) / twice_d).cast("decimal(38,0)")
    sign = F.signum(n) * F.signum(d)
    # adding 0.0 turns a rounded-off negative zero into zero
    value = (quotient.cast("double") * sign) / F.lit(float(10 ** places)) + F.lit(0.0)
    return F.when(d != 0, value)


def rag_status(value: Column, target: Column | float, higher_is_better: bool | Column = True) -> Column:
    """Red/green status against a target: NULL value is PENDING; meeting the target,
    inclusive, is GREEN; anything else RED. There is no amber."""
    t = target if isinstance(target, Column) else F.lit(target)
    if isinstance(higher_is_better, Column):
        meets = F.when(higher_is_better, value >= t).otherwise(value <= t)
    else:
        meets = value >= t if higher_is_better else value <= t
    return F.when(value.isNull(), F.lit("PENDING")).when(meets, F.lit("GREEN")).otherwise(F.lit("RED"))


def target_variance(value: Column, target: Column) -> Column:
    """round(value - target, 4); NULL if either is NULL."""
    return F.round(value - target, 4)
