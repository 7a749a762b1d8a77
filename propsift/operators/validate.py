"""Rule checking for the interim -> processed stage, with quarantine and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propsift.functions.quality import LISTING_RULES, Rules, coerce, failures, in_range, long_enough
from propsift.operators.combine import side_by_side


class MissingRuledColumn(ValueError):
    """A table lacks a column the rules need."""


def coerce_ruled(df: DataFrame, rules: Rules = LISTING_RULES) -> DataFrame:
    """Coerce the ruled columns to their validated types; others unchanged.

    Raises ``MissingRuledColumn`` before any job runs when one is absent.
    """
    missing = [c for c in rules.columns if c not in df.columns]
    if missing:
        raise MissingRuledColumn(", ".join(missing))
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        coerce(F.col(c), types[c], rules.types[c]).alias(c) if c in rules.types else F.col(c)
        for c in df.columns
    ])


def range_flags(coerced: DataFrame, rules: Rules = LISTING_RULES) -> list:
    return [in_range(F.col(c), lo, hi).alias(f"{c}_ok") for c, (lo, hi) in rules.ranges.items()]


def not_null_outcome(rules: Rules = LISTING_RULES) -> list:
    nulls = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in rules.not_null]), lambda x: x.isNotNull()
    )
    return [(F.size(nulls) == 0).alias("nulls_ok"), nulls.alias("null_columns")]


def length_flags(rules: Rules = LISTING_RULES) -> list:
    return [long_enough(F.col(c), n).alias(f"{c}_ok") for c, n in rules.min_length.items()]


def with_failures(df: DataFrame, rules: Rules = LISTING_RULES) -> DataFrame:
    """Coerced rows plus a ``failures`` array of every failed check."""
    return coerce_ruled(df, rules).withColumn("failures", failures(rules))


def failure_cases(checked: DataFrame, key: str = "ingest_seq") -> DataFrame:
    """One row per failed check of each distinct key: key, column, check, failure_value.

    Repeated identical rows give identical failures, counted once.
    """
    return checked.select(key, F.inline("failures")).dropDuplicates([key, "column"])


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(processed rows without ``failures``, quarantined rows with them)."""
    ok = checked.where(F.size("failures") == 0).drop("failures")
    bad = checked.where(F.size("failures") > 0)
    return ok, bad


def validation_summary(checked: DataFrame) -> DataFrame:
    """total_rows, valid_rows, dropped_rows, pct_dropped in one pass over checked rows.

    A row with several failures counts once; pct_dropped is null for no rows.
    """
    counts = checked.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.size("failures") == 0).alias("valid_rows"),
    )
    return counts.select(
        "total_rows",
        "valid_rows",
        (F.col("total_rows") - F.col("valid_rows")).alias("dropped_rows"),
        F.try_divide((F.col("total_rows") - F.col("valid_rows")) * 100.0, F.col("total_rows")).alias("pct_dropped"),
    )


def rejection_reasons(cases: DataFrame, key: str = "ingest_seq") -> DataFrame:
    """Per column: failures counted and the value of the earliest failure."""
    return cases.groupBy("column").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min_by("failure_value", F.col(key)).alias("example"),
    )


def validation_summary_of(processed: DataFrame, quarantined: DataFrame) -> DataFrame:
    """The validation summary from the written processed and quarantine tables."""
    v = processed.agg(F.count(F.lit(1)).alias("valid_rows"))
    d = quarantined.agg(F.count(F.lit(1)).alias("dropped_rows"))
    both = side_by_side(v, d)
    total = F.col("valid_rows") + F.col("dropped_rows")
    return both.select(
        total.alias("total_rows"),
        "valid_rows",
        "dropped_rows",
        F.try_divide(F.col("dropped_rows") * 100.0, total).alias("pct_dropped"),
    )
