"""Shared helpers for building column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | Column | None = None
) -> Column:
    """Return the label of the first matching rule, or ``otherwise`` if none matches."""
    case_expr = F
    for label, condition in rules.items():
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def compute_once(columns: Mapping[str, Column]) -> Column:
    """Project named columns through a generator so filter pushdown cannot inline their expressions."""
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, even in a lambda, where Spark would recompute it."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)
