"""Small general-purpose expression helpers."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(column: str, condition: Column | None = None) -> Column:
    """Sum a column with an optional filter, returning 0 instead of null if there are no values."""
    values = F.col(column) if condition is None else F.when(condition, F.col(column))
    return zero_if_null(F.sum(values))


def make_struct(**fields: object) -> Column:
    """Build a struct from named fields, wrapping non-column values as literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_structs(*structs: Column) -> Column:
    """Explode each row into one row per struct."""
    return F.inline(F.array(*structs))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` refers to it.

    Without this, a value used inside an array function is recomputed for every element.
    """
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)
