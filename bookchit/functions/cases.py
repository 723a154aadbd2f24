"""Helpers for CASE WHEN expressions and null-safe conditions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def first_matching_case(
    cases: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``default``. Null conditions are treated as false."""
    (first_name, first_condition), *rest = cases.items()
    case_expr = when(first_condition, first_name)
    for name, condition in rest:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(default)


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))
