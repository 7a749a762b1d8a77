"""Crawl jobs over landed search pages: scan, manifest, resume, progress,
cutoff, card extraction and the whole page-to-raw ingest."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propsift.operators import pages as P
from propsift.operators.cards import admitted_cards
from propsift.plans.common import pages, stored_lookup, targets
from propsift.plans.ingest import write_ingest_run
from propsift.session import new_work_dir
from propsift.sources.schemas import RAW_LISTINGS
from propsift.sources.zones import read_partitioned

CRAWL_MANIFEST_SQL = """
SELECT city, city_rank, p.page AS page,
       replace(url_template, '{}', CAST(p.page AS VARCHAR)) AS url
FROM crawl_targets,
     LATERAL (SELECT unnest(CASE WHEN coalesce(max_pages, 200) >= 1
                                 THEN range(1, coalesce(max_pages, 200) + 1) ELSE [] END) AS page) p
"""

PENDING_PAGES_SQL = """
WITH manifest AS (""" + CRAWL_MANIFEST_SQL + """),
landed AS (
  SELECT DISTINCT lower(trim(city)) AS ck, page FROM listing_pages WHERE html IS NOT NULL
)
SELECT m.* FROM manifest m
WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.ck = lower(trim(m.city)) AND l.page = m.page)
"""

CRAWL_PROGRESS_SQL = """
WITH landed AS (SELECT DISTINCT fetch_id, city, page, fetched_at FROM listing_pages WHERE html IS NOT NULL),
last AS (SELECT city, max(page) AS last_page, count(DISTINCT (page, fetch_id)) AS pages_landed
         FROM landed GROUP BY city)
SELECT l.city, l.last_page, max(d.fetched_at) AS last_fetched_at, l.pages_landed
FROM last l JOIN landed d ON d.city = l.city AND d.page = l.last_page
GROUP BY l.city, l.last_page, l.pages_landed
"""

LANDED_PAGES_SCAN_SQL = """
SELECT DISTINCT fetch_id, crawl_run, city, city_rank, page, url, html, fetched_at FROM listing_pages
"""


EXTRACT_COLUMNS = ["fetch_id", "city", "page", "fetched_at", "html"]


def landed_pages_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.landed_pages(pages(spark, tables_dir))


def crawl_manifest_job(spark: SparkSession, tables_dir: str, city: str | None = None) -> DataFrame:
    return P.crawl_manifest(targets(spark, tables_dir), city=city)


def pending_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    manifest = P.crawl_manifest(targets(spark, tables_dir))
    return P.pending_pages(manifest, pages(spark, tables_dir, ["city", "page", "html"]))


def crawl_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.crawl_progress(pages(spark, tables_dir, ["fetch_id", "city", "page", "html", "fetched_at"]))


def card_explode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = P.explode_cards(pages(spark, tables_dir, EXTRACT_COLUMNS))
    return cards.select("fetch_id", "card_pos", "card_class", "fallback")


def card_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = P.explode_cards(pages(spark, tables_dir, EXTRACT_COLUMNS))
    return cards.select("fetch_id", "card_pos", "href", "title", "price_raw", "location", "area_raw")


def card_text_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = P.explode_cards(pages(spark, tables_dir, EXTRACT_COLUMNS))
    return cards.select("fetch_id", "card_pos", "card_text")


def _cutoffs(crawled: DataFrame) -> DataFrame:
    """Cutoffs of a stored table of fetches and cards."""
    hashed = admitted_cards(P.as_card_table(crawled.where("card_pos >= 0"))).select(
        F.expr(f"ingest_seq div {P.SEQ_PER_FETCH}").alias("fetch_id"),
        F.when(F.col("admitted"), F.col("property_hash")).alias("property_hash"),
    )
    return P.empty_run_cutoff(crawled.where("card_pos = -1"), hashed)


def empty_run_cutoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cutoffs(stored_lookup(P.fetches_and_cards(pages(spark, tables_dir)), "crawled"))


def ingest_with_cutoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New raw listings of the pages that a crawl walks before it gives up on a city.

    Pages above the cutoff of their run and city are left out; a listing found
    there still comes in if another page, run or city has it.
    """
    crawled = stored_lookup(P.fetches_and_cards(pages(spark, tables_dir)), "crawled")
    stops = _cutoffs(crawled).where("stop_page IS NOT NULL").select("crawl_run", "city", "stop_page")
    cards = crawled.where("card_pos >= 0").join(stored_lookup(stops, "cutoffs"), ["crawl_run", "city"], "left")
    walked = P.as_card_table(cards.where("stop_page IS NULL OR page <= stop_page"))
    paths = write_ingest_run(walked, new_work_dir(spark, "pages-with-cutoff"))
    return read_partitioned(spark, paths["raw"], RAW_LISTINGS)


def crawl_run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl_run_summary(pages(spark, tables_dir))


def crawl_run_summary(pg: DataFrame) -> DataFrame:
    """Health of each crawl run per city: fetches, failed fetches, pages with
    cards, cards, admitted cards and distinct admitted fingerprints of the run and city.

    Cards are extracted once and aggregated in one pass; the distinct counts
    shuffle on (run, city, value) first, so a large city-run is spread out.
    """
    fetches = P.landed_pages(pg.select("fetch_id", "crawl_run", "city", F.col("html").isNull().alias("failed")))
    cards = admitted_cards(P.cards_from_pages(pg)).select(
        F.expr(f"ingest_seq div {P.SEQ_PER_FETCH}").alias("fetch_id"),
        "admitted", F.when(F.col("admitted"), F.col("property_hash")).alias("hash"),
    )
    card_stats = cards.join(fetches.select("fetch_id", "crawl_run", "city"), "fetch_id").groupBy("crawl_run", "city").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if("admitted").alias("admitted"),
        F.count_distinct("hash").alias("new_fingerprints"),
        F.count_distinct("fetch_id").alias("pages_with_cards"),
    )
    fetch_stats = fetches.groupBy("crawl_run", "city").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if("failed").alias("failed_fetches")
    )
    out = fetch_stats.join(card_stats, ["crawl_run", "city"], "left")
    return out.select(
        "crawl_run", "city", "fetches", "failed_fetches",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("pages_with_cards", "cards", "admitted", "new_fingerprints")],
    )


def pages_to_raw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = P.cards_from_pages(pages(spark, tables_dir))
    paths = write_ingest_run(cards, new_work_dir(spark, "pages-to-raw"), with_summary=True)
    return read_partitioned(spark, paths["raw"], RAW_LISTINGS)


