"""Aggregate and arithmetic expressions with SQL Server's integer semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Integer division truncating toward zero; NULL when the denominator is 0 or NULL."""
    num, den = _col(numerator), _col(denominator)
    return F.when(den != 0, F.call_function("div", num, den))


def integer_average(c: Column | str) -> Column:
    """``sum(x) div count(x)``: the truncating average that integer ``AVG`` computes.

    The sum is taken as ``decimal(38,0)`` so it cannot overflow; the result is ``bigint``
    and NULL when every value is NULL.
    """
    x = _col(c)
    return int_div(F.sum(x.cast("decimal(38,0)")), F.count(x)).cast("bigint")
