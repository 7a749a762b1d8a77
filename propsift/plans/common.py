"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propsift.sources.zones import read_zone, stored_lookup

__all__ = ["cards", "interim", "one_per_seq", "pages", "processed", "raw", "stored_lookup", "targets"]


def cards(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_zone(spark, tables_dir, "listing_cards", columns)


def pages(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_zone(spark, tables_dir, "listing_pages", columns)


def targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_zone(spark, tables_dir, "crawl_targets")


def raw(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_zone(spark, tables_dir, "raw_listings", columns)


def interim(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_zone(spark, tables_dir, "interim_listings", columns)


def processed(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_zone(spark, tables_dir, "processed_listings", columns)


def one_per_seq(df: DataFrame) -> DataFrame:
    """One row per ``ingest_seq``.  Rows equal in ingest_seq are copies, so
    any survivor is the same; dedup after projecting keeps the shuffle narrow."""
    return df.dropDuplicates(["ingest_seq"])
