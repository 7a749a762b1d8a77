"""Refreshing the stored zones from landed pages, and choosing model settings by home."""

import pytest
from pyspark.sql import functions as F

from propsift.operators.adverts import same_home_groups
from propsift.operators.stats import group_median
from propsift.plans.clean import raw_to_processed_job
from propsift.plans.common import one_per_seq, pages, processed, raw
from propsift.plans.ingest import seed_raw_zone
from propsift.plans.modeling import score_engineered
from propsift.plans.refresh import Zones, refresh_market
from propsift.plans.tuning import fold_by_home, tune


def test_refresh_appends_once_and_replaces_zones(spark, mid_dir, tmp_path):
    zones = Zones(str(tmp_path / "zones"))
    seed_raw_zone(spark, mid_dir, zones.path("raw"))
    first = {r.city: r for r in refresh_market(pages(spark, mid_dir), zones, str(tmp_path / "first")).collect()}
    before = {r.city: r for r in group_median(raw_to_processed_job(spark, mid_dir), ["city"], "price_per_sqft").collect()}
    assert sum(r.rows_new for r in first.values()) > 0
    assert {c: (r.rows_before, r.median_before) for c, r in first.items() if r.rows_before} == {c: (r.n, r.median_rate) for c, r in before.items()}
    stored = spark.read.parquet(zones.path("raw"))
    n = stored.count()
    assert n > raw(spark, mid_dir).count()

    again = refresh_market(pages(spark, mid_dir).unionByName(pages(spark, mid_dir)), zones, str(tmp_path / "second")).collect()
    assert spark.read.parquet(zones.path("raw")).count() == n
    assert {r.city: (r.rows_before, r.rows_new, r.median_after) for r in again} == {
        c: (r.rows_before + r.rows_new, 0, r.median_after) for c, r in first.items()
    }
    for kept in ("rejected_cards", "quarantine", "ingest_summary", "enrich_summary", "validation_summary"):
        assert spark.read.parquet(str(tmp_path / "first" / kept)).count() > 0


def test_first_crawl_starts_the_zones(spark, small_dir, tmp_path):
    zones = Zones(str(tmp_path / "zones"))
    report = refresh_market(pages(spark, small_dir), zones).collect()
    assert report and all(r.rows_before == 0 and r.median_before is None and r.rows_new > 0 for r in report)
    assert spark.read.parquet(zones.path("raw")).count() >= sum(r.rows_new for r in report)


def test_tuning_never_splits_a_home(spark, mid_dir, tmp_path):
    listings = one_per_seq(processed(spark, mid_dir))
    folds = fold_by_home(listings, 3).select("ingest_seq", "fold").join(same_home_groups(listings), "ingest_seq")
    assert folds.groupBy("home_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").count() == 0
    model = str(tmp_path / "model")
    report = tune(listings, model, trees=60, folds=2).collect()
    assert sorted((r.max_depth, r.learning_rate) for r in report) == [(6, 0.03), (6, 0.05), (7, 0.03), (7, 0.05)]
    middle = listings.agg(F.median("price")).first()[0]
    plain = listings.agg(F.avg(F.abs(F.col("price") - middle))).first()[0]
    assert all(r.n == listings.count() and r.mae < plain for r in report)
    assert [r.mae for r in report if r.chosen] == [min(r.mae for r in report)]
    assert score_engineered(spark, model, listings).where("predicted IS NULL").count() == 0
    with pytest.raises(ValueError, match="two homes"):
        fold_by_home(listings.limit(1), 3)
