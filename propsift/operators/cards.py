"""From extracted cards to raw-zone listings: parse, tag, admit, fingerprint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propsift.functions import normalize as N
from propsift.sources.schemas import RAW_COLUMNS, RAW_LISTINGS


def parse_cards(cards: DataFrame, origin: str = N.DEFAULT_ORIGIN) -> DataFrame:
    """Add every parsed and tagged listing field to a card table.

    Input columns: ingest_seq, city, href, title, price_raw, location,
    area_raw, card_text, fetched_at.  Output keeps ingest_seq, the original
    href, and adds the listing fields with wide types (counts as bigint) plus
    ``price_malformed`` and ``area_malformed``.
    """
    price = N.price_parse("price_raw")
    area = N.area_parse("area_raw")
    return cards.select(
        "ingest_seq",
        "href",
        N.default_title("title").alias("title"),
        N.url_absolute("href", origin).alias("url"),
        N.city_canonical("city").alias("city"),
        N.default_location("location").alias("location"),
        price.alias("_price"),
        "price_raw",
        area.alias("_area"),
        N.default_area_raw("area_raw").alias("area_raw"),
        N.bedrooms("card_text").alias("bedrooms"),
        N.bathrooms("card_text").alias("bathrooms"),
        N.balcony("card_text").alias("balcony"),
        N.property_type("card_text").alias("prop_type"),
        N.furnishing("card_text").alias("furnished"),
        N.facing("card_text").alias("facing"),
        N.floor_number("card_text").alias("floor"),
        *N.amenity_flags("card_text"),
        F.col("fetched_at").alias("scraped_at"),
    ).select(
        "*",
        F.col("_price.price").alias("price"),
        F.col("_price.malformed").alias("price_malformed"),
        F.col("_area.area").alias("area_sqft"),
        F.col("_area.malformed").alias("area_malformed"),
    ).drop("_price", "_area")


def reject_reason() -> Column:
    """The first failed admission condition of a parsed card, or null."""

    def big_count(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) > N.TINYINT_MAX)

    return (
        F.when(F.col("href").isNull(), F.lit("no_link"))
        .when(F.col("price_malformed"), F.lit("price_malformed"))
        .when(F.col("price").isNull(), F.lit("no_price"))
        .when(F.col("price") == 0, F.lit("zero_price"))
        .when(F.col("area_malformed"), F.lit("area_malformed"))
        .when(big_count("bedrooms"), F.lit("bedrooms_overflow"))
        .when(big_count("bathrooms"), F.lit("bathrooms_overflow"))
        .when(big_count("balcony"), F.lit("balcony_overflow"))
        .when(F.col("floor").isNull() | (F.col("floor") > N.SMALLINT_MAX), F.lit("floor_overflow"))
    )


def admit(parsed: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (null when admitted) and ``admitted``."""
    return parsed.withColumn("reject_reason", reject_reason()).withColumn(
        "admitted", F.col("reject_reason").isNull()
    )


def fingerprint(admitted: DataFrame) -> DataFrame:
    """Add ``property_hash`` to parsed cards (defaults already applied)."""
    return admitted.withColumn(
        "property_hash", N.listing_fingerprint("title", "price", "area_sqft", "location")
    )


def conform_raw(df: DataFrame, keep_seq: bool = True) -> DataFrame:
    """Select, order and narrow to the 25 raw columns (``ingest_seq`` first).

    Values that do not fit their raw type become null.
    """
    cols = [F.col(n).try_cast(f.dataType).alias(n) if n in df.columns else F.lit(None).cast(f.dataType).alias(n)
            for n, f in ((f.name, f) for f in RAW_LISTINGS.fields)]
    out = df.select(*cols)
    return out if keep_seq else out.drop("ingest_seq")


def admitted_cards(cards: DataFrame, origin: str = N.DEFAULT_ORIGIN) -> DataFrame:
    """Parsed, admitted and fingerprinted cards: every card, admitted or not."""
    return fingerprint(admit(parse_cards(cards, origin)))


RAW_OUTPUT = ["ingest_seq"] + RAW_COLUMNS
