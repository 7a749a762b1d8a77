"""The raw -> interim stage: normalised names, resolved address, repaired area, quoted rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propsift.functions.address import with_location
from propsift.operators.combine import side_by_side
from propsift.functions.repair import quoted_rate, repair_area_rate


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case and strip column names; ``area_sqft`` becomes ``area`` unless one exists."""
    names = [c.lower().strip() for c in df.columns]
    out = df.toDF(*names)
    if "area_sqft" in names and "area" not in names:
        out = out.withColumnRenamed("area_sqft", "area")
    return out


def _maybe(df: DataFrame, name: str, dtype: str = "string"):
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def enrich_columns(df: DataFrame) -> DataFrame:
    """Add society_name, sector, locality and price_per_sqft; replace area by its repair.

    ``url``, ``price_raw`` and ``area`` may be absent from the input.  Rows are
    not filtered here.
    """
    df = normalize_column_names(df)
    rate = quoted_rate(_maybe(df, "price_raw"))
    staged = with_location(df, "title", "url" if "url" in df.columns else None, out="_loc")
    staged = staged.withColumn("_rate", rate)
    fixed = repair_area_rate(_maybe(df, "area", "double"), F.col("price"), F.col("title"), F.col("_rate"))
    staged = staged.withColumn("_fix", fixed)
    base = [F.col("_fix.area").alias("area") if c == "area" else F.col(c) for c in df.columns]
    if "area" not in df.columns:
        base.append(F.col("_fix.area").alias("area"))
    return staged.select(
        *base,
        F.col("_loc.society_name").alias("society_name"),
        F.col("_loc.sector").alias("sector"),
        F.col("_loc.locality").alias("locality"),
        F.col("_fix.price_per_sqft").alias("price_per_sqft"),
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows whose price and (repaired) area are both present."""
    return df.where(is_complete())


def raw_to_interim(raw: DataFrame) -> DataFrame:
    """Enriched rows with a price and an area: the interim zone."""
    return drop_incomplete(enrich_columns(raw))


def is_complete() -> Column:
    return F.col("price").isNotNull() & F.col("area").isNotNull()


def enrich_summary(enriched: DataFrame) -> DataFrame:
    """One pass over enriched, unfiltered rows: rows_in, kept, dropped,
    null_sector, null_sector_pct and sector_not_in_title (kept rows with a
    sector whose title lacks the word ``sector`` in any case)."""
    kept = is_complete()
    no_word = ~F.coalesce(F.lower(F.col("title")).contains("sector"), F.lit(False))
    counts = enriched.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(kept).alias("kept"),
        F.count_if(kept & F.col("sector").isNull()).alias("null_sector"),
        F.count_if(kept & F.col("sector").isNotNull() & no_word).alias("sector_not_in_title"),
    )
    return counts.select(
        "rows_in",
        "kept",
        (F.col("rows_in") - F.col("kept")).alias("dropped"),
        "null_sector",
        F.try_divide(F.col("null_sector") * 100.0, F.col("kept")).alias("null_sector_pct"),
        "sector_not_in_title",
    )


def enrich_summary_of(rows_in: DataFrame, interim: DataFrame) -> DataFrame:
    """The enrichment summary from the input rows and the written interim rows.

    Reads only a row count of the input and three columns of the interim
    table, so the enrichment cascade is not run a second time.
    """
    n_in = rows_in.agg(F.count(F.lit(1)).alias("rows_in"))
    no_word = ~F.coalesce(F.lower(F.col("title")).contains("sector"), F.lit(False))
    kept = interim.agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(F.col("sector").isNull()).alias("null_sector"),
        F.count_if(F.col("sector").isNotNull() & no_word).alias("sector_not_in_title"),
    )
    both = side_by_side(n_in, kept)
    return both.select(
        "rows_in",
        "kept",
        (F.col("rows_in") - F.col("kept")).alias("dropped"),
        "null_sector",
        F.try_divide(F.col("null_sector") * 100.0, F.col("kept")).alias("null_sector_pct"),
        "sector_not_in_title",
    )
