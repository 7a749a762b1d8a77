"""Card extraction from hand-written pages, and the crawl cutoff scenarios.

All pages, links and listings below are made up for the tests.
"""

import datetime
import tracemalloc

import pandas as pd
import pytest
from pyspark.sql import functions as F
from propsift.sources.schemas import LISTING_PAGES

CARD = (
    '<div class="mb-srp__card"><a href="/propertyDetails/{k}">View</a>'
    '<h2 class="title">{t}</h2><div class="mb-srp__card__price">'
    '<div class="price--amount">&#8377;85 Lac</div><div class="price--size">&#8377;6000 per sqft</div></div>'
    '<span class="location">Zone {k}</span><div class="summary area">1,450 sqft</div>'
    '<ul><li>3 Baths<li>2 Balconies<li>5th Floor</ul></div>'
)


def _pages(spark, rows):
    ts = datetime.datetime(2026, 1, 1)
    data = [(fid, run, city, 1, page, f"u{fid}", html, ts) for fid, run, city, page, html in rows]
    return spark.createDataFrame(data, LISTING_PAGES)


def test_ingest_stops_at_the_cutoff_of_its_run_and_city(spark, tmp_path, monkeypatch):
    from propsift.plans import crawl

    home = {k: CARD.format(k=k, t=f"{k} BHK Flat in Sector {k}, Noida") for k in range(1, 5)}
    walked = [home[1], "<p>", None, "<p>", "<p>", "<p>", "<p>", home[2] + home[3]]  # five empty pages end at page 7
    rows = [(n, 0, "noida", n, html) for n, html in enumerate(walked, start=1)] * 2
    rows += [(20, 1, "noida", 1, home[3]), (21, 0, "delhi", 8, home[4])]
    monkeypatch.setattr(crawl, "pages", lambda spark, tables: _pages(spark, rows))
    assert {(r.crawl_run, r.city, r.stop_page) for r in crawl.empty_run_cutoff_job(spark, "").collect()} == {
        (0, "noida", 7), (1, "noida", None), (0, "delhi", None)}
    kept = {(r.ingest_seq // 1000, r.url[-1]) for r in crawl.ingest_with_cutoff_job(spark, "").collect()}
    assert kept == {(1, "1"), (20, "3"), (21, "4")}
    monkeypatch.setattr(crawl, "pages", lambda spark, tables: _pages(spark, rows[-2:]))
    assert sorted(crawl.ingest_with_cutoff_job(spark, "").collect()) == sorted(crawl.pages_to_raw_job(spark, "").collect())
