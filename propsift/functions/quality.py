"""Declared quality rules for listing zones, as Column predicates.

Every rule skips nulls except the not-null rule, so a column fails at most one
check.  All rules of a row are evaluated together, never stopping at the first.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propsift.functions.text import python_float_text
from propsift.sources.schemas import RULED_TYPES

CHECK_NOT_NULL = "not_null"
CHECK_RANGE = "in_range"
CHECK_LENGTH = "str_length"


@dataclass(frozen=True)
class Rules:
    """Column rules: inclusive ranges, required columns and minimum lengths."""

    types: dict = field(default_factory=lambda: dict(RULED_TYPES))
    ranges: dict = field(default_factory=lambda: {
        "price": (500_000, 500_000_000),
        "area": (100, 10_000),
        "price_per_sqft": (1_500, 50_000),
        "bedrooms": (0, 15),
        "bathrooms": (0, 15),
        "balcony": (0, 10),
    })
    not_null: tuple = (
        "price", "area", "price_per_sqft", "bedrooms", "bathrooms", "balcony", "society_name", "locality",
    )
    min_length: dict = field(default_factory=lambda: {"society_name": 2, "sector": 2, "locality": 2})

    @property
    def columns(self) -> list[str]:
        return list(self.types)


LISTING_RULES = Rules()


def coerce(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Convert to ``target``; NaN and values that will not convert become null."""
    if isinstance(source, (T.DoubleType, T.FloatType)):
        c = F.nanvl(c, F.lit(None).cast(source))
    out = c.try_cast(target)
    if isinstance(target, (T.DoubleType, T.FloatType)):
        out = F.nanvl(out, F.lit(None).cast(target))
    return out


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text; doubles in Python's shortest round-trip form."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return python_float_text(c)
    return c.cast("string")


def in_range(c: Column, lo, hi) -> Column:
    """True inside the inclusive range or when null."""
    return F.coalesce(c.between(F.lit(lo), F.lit(hi)), F.lit(True))


def long_enough(c: Column, n: int) -> Column:
    """True when at least ``n`` characters long or null."""
    return F.coalesce(F.length(c) >= n, F.lit(True))


def failures(rules: Rules = LISTING_RULES) -> Column:
    """Array of ``(column, check, failure_value)`` structs over coerced columns."""
    items = []
    for name, dtype in rules.types.items():
        c = F.col(name)
        parts = []
        if name in rules.not_null:
            parts.append((c.isNull(), CHECK_NOT_NULL, F.lit(None).cast("string")))
        if name in rules.ranges:
            lo, hi = rules.ranges[name]
            parts.append((~in_range(c, lo, hi), CHECK_RANGE, value_text(c, dtype)))
        if name in rules.min_length:
            parts.append((~long_enough(c, rules.min_length[name]), CHECK_LENGTH, value_text(c, dtype)))
        for cond, check, val in parts:
            items.append(
                F.when(cond, F.struct(F.lit(name).alias("column"), F.lit(check).alias("check"), val.alias("failure_value")))
            )
    return F.filter(F.array(*items), lambda x: x.isNotNull())
