"""Bring a landed crawl into the stored zones and report what it changes."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propsift.operators.dedup import not_in_history
from propsift.operators.pages import cards_from_pages
from propsift.plans.clean import enrich_zone, validate_zone
from propsift.plans.common import stored_lookup
from propsift.plans.ingest import write_ingest_run
from propsift.session import new_work_dir
from propsift.sources.schemas import INTERIM_LISTINGS, PROCESSED_LISTINGS, RAW_LISTINGS
from propsift.sources.zones import path_exists, read_declared, read_partitioned


@dataclass(frozen=True)
class Zones:
    """The folder that holds the raw, interim and processed zones."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)


def refresh_market(page_rows: DataFrame, zones: Zones, run_dir: str | None = None) -> DataFrame:
    """Ingest ``page_rows`` into ``zones``, clean all listings again, and compare each city's median rate.

    Listings whose fingerprint the raw zone lacks are appended to it; the interim
    and processed zones are replaced.  Rejected cards, quarantined rows and the
    summaries of ingest, enrichment and validation are kept in ``run_dir``.
    Returns per city with valid rows: ``rows_before`` and ``rows_new``, valid rows
    from listings stored before and appended now, and the median rate of the
    former and of all.  Running again on the same pages appends nothing.  A first
    crawl starts the zones.
    """
    spark = page_rows.sparkSession
    run_dir = run_dir or new_work_dir(spark, "market-refresh")
    ingest = write_ingest_run(cards_from_pages(page_rows), run_dir, with_summary=True)
    landed = read_partitioned(spark, ingest["raw"], RAW_LISTINGS)
    if path_exists(spark, zones.path("raw")):
        landed = not_in_history(landed, read_partitioned(spark, zones.path("raw"), RAW_LISTINGS), probe=True)
    new = stored_lookup(landed, "new-listings")
    new.write.mode("append").partitionBy("city").parquet(zones.path("raw"))

    enriched = enrich_zone(read_partitioned(spark, zones.path("raw"), RAW_LISTINGS), run_dir, zones.path("interim"))
    checked = validate_zone(read_declared(spark, enriched["interim"], INTERIM_LISTINGS), run_dir, zones.path("processed"))
    valid = read_declared(spark, checked["processed"], PROCESSED_LISTINGS, ["city", "property_hash", "price_per_sqft"])
    return compare_medians(valid, new.select("property_hash"))


def compare_medians(valid: DataFrame, appended: DataFrame) -> DataFrame:
    """Valid rows and median rate per city, without and with the ``appended`` fingerprints."""
    marked = valid.join(appended.withColumn("new", F.lit(True)), "property_hash", "left")
    old = F.col("new").isNull()
    return marked.groupBy("city").agg(
        F.count_if(old).alias("rows_before"), F.count("new").alias("rows_new"),
        F.median(F.when(old, F.col("price_per_sqft"))).alias("median_before"), F.median("price_per_sqft").alias("median_after"),
    )
