"""Declared-schema reads: missing paths, type mismatches, missing ruled columns."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from propsift.operators.validate import MissingRuledColumn, coerce_ruled
from propsift.sources.schemas import LISTING_PAGES
from propsift.sources.zones import SchemaMismatch, read_declared, read_zone


def test_missing_path_raises_before_any_job(spark):
    with pytest.raises(FileNotFoundError):
        read_declared(spark, os.path.join(tempfile.mkdtemp(), "nothing-here"), LISTING_PAGES)


def test_type_mismatch_is_an_error(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="propsift-test-"), "pages")
    pages = spark.read.parquet(os.path.join(small_dir, "listing_pages.parquet"))
    pages.withColumn("page", F.col("page").cast("bigint")).write.parquet(out)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, out, LISTING_PAGES)


def test_one_file_with_another_type_is_an_error(spark, small_dir, tmp_path):
    out = str(tmp_path / "pages")
    pages = spark.read.parquet(os.path.join(small_dir, "listing_pages.parquet"))
    pages.write.parquet(out)
    pages.limit(1).withColumn("page", F.col("page").cast("bigint")).write.mode("append").parquet(out)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, out, LISTING_PAGES)


def test_missing_ruled_column_fails_without_reading(spark, small_dir):
    interim = read_zone(spark, small_dir, "interim_listings").drop("locality")
    with pytest.raises(MissingRuledColumn):
        coerce_ruled(interim)


def test_declared_read_keeps_stored_values(spark, small_dir):
    df = read_zone(spark, small_dir, "listing_pages")
    assert df.schema.fieldNames() == LISTING_PAGES.fieldNames()
    assert dict(df.dtypes)["fetched_at"] == "timestamp_ntz"


def test_replaced_zone_holds_only_the_last_rows(spark, tmp_path):
    from propsift.sources.zones import read_replaceable, replace_zone

    zone = str(tmp_path / "zone")
    old = spark.createDataFrame([("delhi", 1), ("noida", 2)], "city string, n int")
    new = spark.createDataFrame([("noida", 3), ("noida", 3)], "city string, n int")
    for rows in (old, new, new):
        replace_zone(rows, zone)
        assert sorted(read_replaceable(spark, zone, old.schema).collect()) == sorted(rows.collect())
    replace_zone(read_replaceable(spark, zone, old.schema).limit(1), zone)
    assert read_replaceable(spark, zone, old.schema).count() == 1
    (tmp_path / "zone" / "version=9").mkdir()  # a run that broke off
    assert read_replaceable(spark, zone, old.schema).count() == 1
    replace_zone(old, zone)
    assert read_replaceable(spark, zone, old.schema).count() == 2
