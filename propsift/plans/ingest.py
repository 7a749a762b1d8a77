"""Ingest jobs: cards to new raw listings, dedup against history, raw-zone upkeep."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propsift.operators.cards import admitted_cards, conform_raw
from propsift.plans.cards import FIRST_SEEN_CTE, parsed_cards_cte
from propsift.plans.clean import INTERIM_SELECT, checks_cte, enrich_cte
from propsift.operators.dedup import first_seen, not_in_history
from propsift.operators.enrich import enrich_columns
from propsift.operators.ingest import append_to_raw_zone, ingest_cards, ingest_summary
from propsift.operators.validate import with_failures
from propsift.plans.common import cards, processed, raw
from propsift.session import new_work_dir
from propsift.sources.schemas import RAW_LISTINGS
from propsift.sources.zones import read_partitioned, read_zone, write_new


def dedup_first_seen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = ingest_cards(cards(spark, tables_dir)).first
    return f.select("property_hash", "ingest_seq", "copies")


def dedup_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = ingest_cards(cards(spark, tables_dir)).first.select("property_hash", "ingest_seq", "copies")
    return not_in_history(f, raw(spark, tables_dir, ["property_hash"]))


def write_ingest_run(card_rows: DataFrame, out_dir: str, with_summary: bool = False) -> dict[str, str]:
    """Write new raw listings (partitioned by city) and rejected cards with reasons.

    With ``with_summary`` the run's counters are written too; they re-read the
    written raw zone, so the enrichment and rules run on stored rows.
    """
    spark = card_rows.sparkSession
    paths = {
        "parsed": os.path.join(out_dir, "parsed_cards"),
        "raw": os.path.join(out_dir, "raw"),
        "rejected": os.path.join(out_dir, "rejected_cards"),
    }
    # Parse once into a staged table; listings and rejects both read it.
    write_new(admitted_cards(card_rows), paths["parsed"])
    frames = ingest_cards(None, parsed=spark.read.parquet(paths["parsed"]))
    write_new(frames.raw, paths["raw"], partition_by=["city"])
    write_new(frames.rejected, paths["rejected"])
    if with_summary:
        stored = read_partitioned(spark, paths["raw"], RAW_LISTINGS)
        paths["ingest_summary"] = os.path.join(out_dir, "ingest_summary")
        summary = ingest_summary(frames, with_failures(enrich_columns(stored)))
        write_new(summary, paths["ingest_summary"])
    return paths


def cards_to_raw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = write_ingest_run(cards(spark, tables_dir), new_work_dir(spark, "cards-to-raw"))
    return read_partitioned(spark, paths["raw"], RAW_LISTINGS)


def seed_raw_zone(spark: SparkSession, tables_dir: str, zone_path: str) -> None:
    """Start a writable raw zone holding the stored raw listings as they are."""
    write_new(raw(spark, tables_dir), zone_path, partition_by=["city"])


def raw_zone_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    zone = os.path.join(new_work_dir(spark, "raw-zone"), "raw")
    seed_raw_zone(spark, tables_dir, zone)
    append_to_raw_zone(spark, ingest_cards(cards(spark, tables_dir)).raw, zone)
    return read_partitioned(spark, zone, RAW_LISTINGS)


def ingest_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = ingest_cards(cards(spark, tables_dir))
    checked = with_failures(enrich_columns(frames.raw))
    return ingest_summary(frames, checked)


def raw_history_compact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = raw(spark, tables_dir, ["ingest_seq", "property_hash", "city", "title", "price", "area_sqft", "scraped_at"])
    return first_seen(r).select(
        "property_hash", "ingest_seq", "city", "title", "price", "area_sqft", "scraped_at", "copies"
    )


def listing_relist_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints seen in more than one ingest of the raw zone, and how long they stayed up.

    Each crawl run deduplicates only within itself, so a listing that stays
    on the site is stored again by every run that meets it.  Per fingerprint
    the report gives the sightings (distinct ``ingest_seq``), the first and
    last scrape time and the calendar days between them.  Repeated copies of
    one ingest are folded first on (fingerprint, ``ingest_seq``), which
    spreads a hot fingerprint over many tasks; the per-fingerprint step then
    combines map-side, so even a listing holding a large share of the rows
    reaches the final shuffle as one partial row per task.  There is no
    per-row parsing here, so the scan is not spread before the first shuffle.
    """
    r = read_zone(spark, tables_dir, "raw_listings", ["ingest_seq", "property_hash", "scraped_at"])
    per_ingest = r.where(F.col("property_hash").isNotNull()).groupBy("property_hash", "ingest_seq").agg(
        F.min("scraped_at").alias("first_at"), F.max("scraped_at").alias("last_at")
    )
    per_hash = per_ingest.groupBy("property_hash").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.min("first_at").alias("first_seen"),
        F.max("last_at").alias("last_seen"),
    )
    return per_hash.where(F.col("sightings") > 1).select(
        "property_hash",
        "sightings",
        "first_seen",
        "last_seen",
        F.datediff(F.to_date("last_seen"), F.to_date("first_seen")).alias("days_listed"),
    )


def schema_conform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir).withColumnRenamed("area", "area_sqft")
    return conform_raw(p)


# ---- DuckDB statements of the same results, used by the tests -------------------------

_FIRST_SEEN = "WITH " + parsed_cards_cte() + "," + FIRST_SEEN_CTE

DEDUP_FIRST_SEEN_SQL = _FIRST_SEEN + " SELECT property_hash, ingest_seq, copies FROM fs"
DEDUP_INCREMENTAL_SQL = _FIRST_SEEN + """
SELECT property_hash, ingest_seq, copies FROM fs
WHERE property_hash NOT IN (SELECT property_hash FROM raw_listings WHERE property_hash IS NOT NULL)
"""
CARDS_TO_RAW_SQL = _FIRST_SEEN + " SELECT * FROM cards_raw"
RAW_ZONE_APPEND_SQL = _FIRST_SEEN + """
SELECT * FROM raw_listings
UNION ALL
SELECT * FROM cards_raw
WHERE property_hash NOT IN (SELECT property_hash FROM raw_listings WHERE property_hash IS NOT NULL)
"""
_CARDS_TO_CHECKS = (
    _FIRST_SEEN + "," + enrich_cte("cards_raw") + ", interim AS (" + INTERIM_SELECT + "), " + checks_cte("interim")
)
INGEST_SUMMARY_SQL = _CARDS_TO_CHECKS + """
SELECT (SELECT count(*) FROM cards_raw) AS total,
       (SELECT count(*) FROM interim WHERE ingest_seq NOT IN (SELECT ingest_seq FROM failures)) AS valid,
       (SELECT count(*) FROM interim WHERE ingest_seq IN (SELECT ingest_seq FROM failures)) AS rejected,
       (SELECT count(DISTINCT ingest_seq) FROM pc WHERE reject_reason IS NULL) - (SELECT count(*) FROM cards_raw)
         AS duplicates
"""
RAW_HISTORY_COMPACT_SQL = """
SELECT property_hash, min(ingest_seq) AS ingest_seq, first(city ORDER BY ingest_seq) AS city,
       first(title ORDER BY ingest_seq) AS title, first(price ORDER BY ingest_seq) AS price,
       first(area_sqft ORDER BY ingest_seq) AS area_sqft, first(scraped_at ORDER BY ingest_seq) AS scraped_at,
       count(DISTINCT ingest_seq) AS copies
FROM raw_listings WHERE property_hash IS NOT NULL GROUP BY property_hash
"""
LISTING_RELIST_GAPS_SQL = """
SELECT property_hash, count(DISTINCT ingest_seq) AS sightings, min(scraped_at) AS first_seen,
       max(scraped_at) AS last_seen,
       date_diff('day', CAST(min(scraped_at) AS DATE), CAST(max(scraped_at) AS DATE)) AS days_listed
FROM raw_listings WHERE property_hash IS NOT NULL
GROUP BY property_hash HAVING count(DISTINCT ingest_seq) > 1
"""
SCHEMA_CONFORM_SQL = """
SELECT ingest_seq, title, url, city, location, TRY_CAST(trunc(price) AS BIGINT) AS price, price_raw,
       area AS area_sqft, area_raw, TRY_CAST(bedrooms AS TINYINT) AS bedrooms,
       TRY_CAST(bathrooms AS TINYINT) AS bathrooms, TRY_CAST(balcony AS TINYINT) AS balcony, prop_type, furnished,
       facing, TRY_CAST(floor AS SMALLINT) AS floor, pooja_room, servant_room, store_room, pool, gym, lift, parking,
       vastu_compliant, property_hash, scraped_at
FROM processed_listings
"""
CARDS_TO_PROCESSED_SQL = _CARDS_TO_CHECKS + """,
processed AS (SELECT * FROM coerced WHERE ingest_seq NOT IN (SELECT ingest_seq FROM failures))
"""
