"""Helpers for referencing columns and combining column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns(column_names: Iterable[str]) -> list[Column]:
    return [quoted_col(name) for name in column_names]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, matching WHERE clause semantics."""
    return F.coalesce(condition, F.lit(False))


def case_when(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(otherwise) if expr is None else expr.otherwise(otherwise)


def sum_where(value: Column | str, condition: Column) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    value = quoted_col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers exactly, truncating towards zero. The `/` operator would cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers exactly, rounding up. The dividend must be non-negative."""
    return int_div(dividend + divisor - 1, divisor)
