"""Small Column builders for flags, classification and array sizes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def never_null(predicate: Column) -> Column:
    """A predicate whose NULL result counts as false."""
    return F.coalesce(predicate, F.lit(False))


def flag01(predicate: Column) -> Column:
    """A predicate as an integer 0/1 flag; NULL counts as 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def classify(rules: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Ordered rules, the first matching predicate wins; ``default`` otherwise."""
    rules = list(rules)
    out = None
    for predicate, value in rules:
        lit = value if isinstance(value, Column) else F.lit(value)
        out = F.when(predicate, lit) if out is None else out.when(predicate, lit)
    if out is None:
        return F.lit(default)
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))


def text_boolean(value: Column) -> Column:
    """'true'/'false' text in any case (or a JSON boolean read as text) to BOOLEAN."""
    lowered = F.lower(value)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def array_count(value: Column) -> Column:
    """Number of array elements, 0 when the array is absent."""
    return F.coalesce(F.array_size(value), F.lit(0)).cast("int")


def strip(text: Column) -> Column:
    """Text without surrounding spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space; NULL if either part is NULL."""
    return F.concat(first, F.lit(" "), last)
