"""Model features: label codes, log target, engineered columns, split, target encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propsift.operators.stats import group_median

CATEGORICAL = ["city", "sector", "prop_type", "furnished"]
NULL_TEXT = "None"
LUXURY = ["pooja_room", "servant_room", "store_room", "pool", "gym"]
UNSEEN_RATE = -1.0


def label_dictionary(df: DataFrame, columns: list[str] = CATEGORICAL) -> DataFrame:
    """(column, value, code): distinct values as text (null as ``None``),
    numbered from 0 in code-point order within each column."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)).alias("value"))
        for c in columns
    ])).alias("kv")).select("kv.*").distinct()
    w = Window.partitionBy("column").orderBy("value")
    return long.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def encode(df: DataFrame, dictionary: DataFrame, columns: list[str] = CATEGORICAL, suffix: str = "_code") -> DataFrame:
    """Add ``<column>_code`` for each column; values missing from the dictionary get -1.

    Each lookup is an equi-join on the value text; the dictionary holds one
    row per distinct value, and adaptive execution broadcasts it when its
    measured size is small.
    """
    out = df
    for c in columns:
        d = dictionary.where(F.col("column") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"{c}{suffix}")
        )
        key = F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT))
        out = out.join(d, key == F.col(f"_v_{c}"), "left").drop(f"_v_{c}")
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.lit(-1)))
    return out


def decode(codes: DataFrame, dictionary: DataFrame, columns: list[str] = CATEGORICAL, suffix: str = "_code") -> DataFrame:
    """Add the text of every ``<column>_code``; codes missing from the dictionary give null."""
    out = codes
    for c in columns:
        texts = dictionary.where(F.col("column") == c).select(F.col("code").alias(f"{c}{suffix}"), F.col("value").alias(c))
        out = out.join(texts, f"{c}{suffix}", "left")
    return out.select(*codes.columns, *columns)


def log_label(price) -> F.Column:
    return F.log1p(price)


def from_log(label) -> F.Column:
    return F.expm1(label)


def area_per_room() -> F.Column:
    return (F.col("area") / (F.col("bedrooms") + F.col("bathrooms") + 1)).cast("double")


def luxury_score(flags: list[str] = LUXURY) -> F.Column:
    total = None
    for f in flags:
        v = F.coalesce(F.col(f).cast("int"), F.lit(0))
        total = v if total is None else total + v
    return total.cast("int")


def split_hash(key, seed: int) -> F.Column:
    """Uniform in [0, 1) from the first 8 hex digits of md5(seed:key)."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / float(1 << 32)


def is_test(key: str = "ingest_seq", seed: int = 42, test_fraction: float = 0.2) -> F.Column:
    return split_hash(F.col(key), seed) < test_fraction


def sector_rates(fit_rows: DataFrame, key: str = "sector", value: str = "price_per_sqft") -> DataFrame:
    """Median rate per sector of the fit rows (null sectors left out)."""
    return group_median(fit_rows.where(F.col(key).isNotNull()), [key], value).select(
        key, F.col("median_rate").alias("sector_avg_rate")
    )


def attach_sector_rate(df: DataFrame, rates: DataFrame, key: str = "sector") -> DataFrame:
    """Left join of the sector rate; null sectors and sectors not fitted give null."""
    return df.join(rates, on=key, how="left")
