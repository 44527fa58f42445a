"""Helpers for building CASE WHEN expressions and predicates from lists of rules."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import when

# A (condition, result) branch, where the result is a string literal or a column expression.
Case = tuple[Column, Column | str]


def case_when(cases: Iterable[Case], otherwise: Column | str | None = None) -> Column:
    first, *rest = cases
    expr = when(*first)
    for condition, result in rest:
        expr = expr.when(condition, result)
    return expr.otherwise(otherwise)


def map_labels(label: Column, mapping: Mapping[str, str]) -> Column:
    """Return the mapped value for a label, or null if the label is not in the mapping."""
    return case_when((label == key, value) for key, value in mapping.items())


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)
