"""Plan shape: pushdown and pruning at the scans, no Python outside page
extraction, no shuffle in the per-row cleaning stage."""

import os

from propsift.operators.enrich import raw_to_interim
from propsift.operators.validate import split_valid, with_failures
from propsift.plans import cards as card_jobs
from propsift.plans import crawl, market
from propsift.plans.common import interim


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_stage_has_no_exchange_or_python(spark, mid_dir):
    stored = spark.read.parquet(os.path.join(mid_dir, "raw_listings.parquet"))
    p = plan(raw_to_interim(stored))
    assert "Exchange" not in p and "Python" not in p and "ArrowEval" not in p
    ok, bad = split_valid(with_failures(interim(spark, mid_dir)))
    for df in (ok, bad):
        p = plan(df)
        assert "Exchange" not in p and "Python" not in p


def test_scan_reads_only_needed_columns(spark, mid_dir):
    p = plan(market.city_median_rate_job(spark, mid_dir))
    assert "ReadSchema: struct<city:string,price_per_sqft:double>" in p
    p = plan(card_jobs.facing_job(spark, mid_dir))
    assert "ReadSchema: struct<ingest_seq:bigint,card_text:string>" in p


def test_python_only_in_page_extraction(spark, mid_dir):
    assert "MapInPandas" in plan(crawl.card_fields_job(spark, mid_dir))
    for df in (card_jobs.card_admission_job(spark, mid_dir), market.cards_city_median_rate_job(spark, mid_dir)):
        assert "MapInPandas" not in plan(df) and "BatchEvalPython" not in plan(df)


def test_filter_on_written_zone_is_pushed(spark, mid_dir):
    df = interim(spark, mid_dir).where("price > 1000000").select("ingest_seq")
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,1000000)]" in plan(df)
    assert os.path.exists(os.path.join(mid_dir, "interim_listings.parquet"))
