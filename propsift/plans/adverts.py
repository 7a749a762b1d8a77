"""Advert jobs: price changes, comparables and homes advertised more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propsift.operators import adverts as A
from propsift.plans.common import processed, raw


def price_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.price_revisions(raw(spark, tables_dir, ["ingest_seq", "url", "price", "scraped_at"]))


def comparable_estimates_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    columns = ["ingest_seq", "url", "price", *A.ALIKE, "area", "price_per_sqft"]
    return A.comparable_estimates(processed(spark, tables_dir, columns), k)


def same_home_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.same_home_groups(raw(spark, tables_dir, ["ingest_seq", "url", "property_hash"]))


def market_stock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.market_stock(processed(spark, tables_dir, ["ingest_seq", "city", "url", "price", "scraped_at"]))


PRICE_REVISIONS_SQL = """
WITH s AS (SELECT DISTINCT ingest_seq, url, price, scraped_at FROM raw_listings),
w AS (SELECT *, lag(price) OVER (PARTITION BY url ORDER BY ingest_seq) AS previous_price FROM s)
SELECT ingest_seq, url, previous_price, price,
       100.0::DOUBLE * (price - previous_price) / nullif(previous_price, 0) AS change_pct, scraped_at
FROM w WHERE previous_price <> price
"""

COMPARABLE_ESTIMATES_SQL = """
WITH a AS (
  SELECT * FROM (SELECT DISTINCT ingest_seq, url, price, city, sector, prop_type, area, price_per_sqft,
                        row_number() OVER (PARTITION BY url ORDER BY ingest_seq) AS nth FROM processed_listings)
  WHERE nth = 1
),
pairs AS (
  SELECT a.ingest_seq, b.price_per_sqft AS rate,
         row_number() OVER (PARTITION BY a.ingest_seq ORDER BY abs(a.area - b.area), b.ingest_seq) AS nth
  FROM a JOIN a b ON a.city = b.city AND a.sector = b.sector AND a.prop_type = b.prop_type AND a.url <> b.url
),
used AS (SELECT ingest_seq, count(*) AS n, median(rate) AS rate FROM pairs WHERE nth <= 5 GROUP BY ingest_seq)
SELECT a.ingest_seq, a.url, a.price, CAST(coalesce(u.n, 0) AS INTEGER) AS comparables, u.rate AS comparable_rate,
       a.area * u.rate AS estimate
FROM a LEFT JOIN used u USING (ingest_seq)
"""

MARKET_STOCK_SQL = """
WITH s AS (SELECT DISTINCT city, url, ingest_seq, scraped_at, price FROM processed_listings),
a AS (SELECT city, url, min(scraped_at)::DATE AS first, max(scraped_at)::DATE AS last FROM s GROUP BY city, url),
d AS (SELECT city, unnest(generate_series(min(first), max(last), INTERVAL 1 DAY))::DATE AS day FROM a GROUP BY city),
p AS (
  SELECT d.city, d.day, a.url, any_value(a.first) AS first, any_value(a.last) AS last,
         arg_max(s.price, (s.scraped_at, s.ingest_seq)) AS price
  FROM d JOIN a ON a.city = d.city AND d.day BETWEEN a.first AND a.last
  JOIN s ON s.city = a.city AND s.url = a.url AND s.scraped_at::DATE <= d.day
  GROUP BY d.city, d.day, a.url
)
SELECT d.city, d.day, count(p.url) AS live, count(*) FILTER (p.first = d.day) AS appeared,
       count(*) FILTER (p.last = d.day) AS last_seen, median(p.price) AS median_price
FROM d LEFT JOIN p ON p.city = d.city AND p.day = d.day
GROUP BY d.city, d.day
"""
