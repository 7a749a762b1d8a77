"""Market statistics jobs over the processed zone, and the end-to-end flagship."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propsift.operators import stats as S
from propsift.operators.effects import feature_effects
from propsift.plans.clean import clean_raw_zone
from propsift.plans.common import cards, one_per_seq, processed
from propsift.plans.ingest import CARDS_TO_PROCESSED_SQL
from propsift.plans.ingest import write_ingest_run
from propsift.session import new_work_dir
from propsift.sources.schemas import PROCESSED_LISTINGS, RAW_LISTINGS
from propsift.sources.zones import read_declared, read_partitioned

CITY_MEDIAN_RATE_SQL = """
SELECT city, median(price_per_sqft) AS median_rate, count(price_per_sqft) AS n
FROM processed_listings
GROUP BY city
"""

SECTOR_MEDIAN_RATE_SQL = """
SELECT sector, median(price_per_sqft) AS median_rate, count(*) AS n
FROM processed_listings
WHERE sector IS NOT NULL
GROUP BY sector
"""

FEATURE_FILL_SQL = """
SELECT coalesce(CAST(area AS DOUBLE), 0) AS area, coalesce(CAST(bedrooms AS DOUBLE), 0) AS bedrooms,
       coalesce(CAST(bathrooms AS DOUBLE), 0) AS bathrooms, coalesce(CAST(balcony AS DOUBLE), 0) AS balcony,
       coalesce(CAST(floor AS DOUBLE), 0) AS floor
FROM processed_listings
"""


def city_median_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.group_median(processed(spark, tables_dir, ["city", "price_per_sqft"]), ["city"], "price_per_sqft")


def median_interval_job(spark: SparkSession, tables_dir: str, replicates: int = 1000) -> DataFrame:
    p = processed(spark, tables_dir, ["city", "price_per_sqft"])
    return S.bootstrap_median_interval(p, "city", "price_per_sqft", replicates=replicates)


def sector_median_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir, ["sector", "price_per_sqft"]).where(F.col("sector").isNotNull())
    return S.group_median(p, ["sector"], "price_per_sqft", count_all=True)


def feature_fill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.feature_fill(processed(spark, tables_dir, S.FEATURES))


def correlation_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.correlation_matrix(feature_fill_job(spark, tables_dir))


def variance_inflation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.variance_inflation(spark, feature_fill_job(spark, tables_dir))


def collinearity_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.collinearity_ranking(variance_inflation_job(spark, tables_dir))


def price_histogram_job(spark: SparkSession, tables_dir: str, bins: int | None = None) -> DataFrame:
    return S.histogram(processed(spark, tables_dir, ["price"]), "price", bins)


def density_curve_job(spark: SparkSession, tables_dir: str, points: int = 200) -> DataFrame:
    return S.kernel_density(processed(spark, tables_dir, ["price"]), "price", points)


def row_sample_job(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    p = processed(spark, tables_dir, ["ingest_seq", "city", "price", "price_per_sqft"])
    return S.row_sample(p, seed, ["ingest_seq", "city", "price", "price_per_sqft"], ["ingest_seq"])


def scatter_points_job(spark: SparkSession, tables_dir: str, cap: int = 2000, seed: int = 42) -> DataFrame:
    p = processed(spark, tables_dir, ["ingest_seq", "city", "area", "price"])
    return S.capped_sample(p, "city", cap, seed, ["city", "area", "price"], ["ingest_seq"])


def sector_rate_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median rate and rows per sector and calendar month of the scrape time."""
    p = processed(spark, tables_dir, ["sector", "price_per_sqft", "scraped_at"]).where(F.col("sector").isNotNull())
    p = p.withColumn("month", F.date_trunc("month", F.col("scraped_at")).cast("date"))
    return S.group_median(p, ["sector", "month"], "price_per_sqft", count_all=True)


def city_rate_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median rate per city and month, and its ratio to the city's first month.

    The window runs over the monthly medians, one row per city and month.
    """
    p = processed(spark, tables_dir, ["city", "price_per_sqft", "scraped_at"])
    p = p.withColumn("month", F.date_trunc("month", F.col("scraped_at")).cast("date"))
    monthly = S.group_median(p, ["city", "month"], "price_per_sqft", count_all=True)
    first = F.first("median_rate").over(Window.partitionBy("city").orderBy("month"))
    return monthly.select("city", "month", "median_rate", "n", F.try_divide(F.col("median_rate"), first).alias("rate_index"))


def society_rate_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector: societies, rows, and the lowest, highest and spread of society median rates.

    Medians are taken per (sector, society) first, so a crowded sector is
    split across its societies before the per-sector step.
    """
    p = processed(spark, tables_dir, ["sector", "society_name", "price_per_sqft"]).where(F.col("sector").isNotNull())
    per_society = S.group_median(p, ["sector", "society_name"], "price_per_sqft", count_all=True)
    return per_society.groupBy("sector").agg(
        F.count(F.lit(1)).alias("societies"),
        F.sum("n").alias("rows"),
        F.min("median_rate").alias("lowest_median"),
        F.max("median_rate").alias("highest_median"),
        (F.max("median_rate") - F.min("median_rate")).alias("spread"),
    )


def price_outliers_job(spark: SparkSession, tables_dir: str, k: float = 1.5) -> DataFrame:
    """Listings whose rate lies outside k x IQR of their sector's rates.

    Sector quartiles are exact interpolated percentiles per sector; the per
    sector table holds one row per sector and is joined back (broadcast at
    run time when small).
    """
    p = processed(spark, tables_dir, ["ingest_seq", "sector", "price_per_sqft"]).where(F.col("sector").isNotNull())
    quart = p.groupBy("sector").agg(
        F.percentile("price_per_sqft", F.lit(0.25)).alias("q1"),
        F.percentile("price_per_sqft", F.lit(0.5)).alias("sector_median"),
        F.percentile("price_per_sqft", F.lit(0.75)).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    flagged = p.dropDuplicates(["ingest_seq"]).join(quart, "sector").where(
        (F.col("price_per_sqft") < F.col("q1") - k * iqr) | (F.col("price_per_sqft") > F.col("q3") + k * iqr)
    )
    return flagged.select("ingest_seq", "sector", "price_per_sqft", "sector_median")


def cards_to_processed(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Cards -> raw zone (by city) -> interim -> processed, every stage written."""
    paths = write_ingest_run(cards(spark, tables_dir), out_dir)
    raw_rows = read_partitioned(spark, paths["raw"], RAW_LISTINGS)
    paths.update(clean_raw_zone(spark, raw_rows, out_dir))
    return paths


DRIVERS = ["area", "bedrooms", "bathrooms", "balcony", "floor", "pooja_room", "servant_room", "store_room"]


def price_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one more unit of each feature adds to the log price of otherwise alike listings."""
    alike = ["city", "sector", "prop_type", "furnished"]
    p = one_per_seq(processed(spark, tables_dir, ["ingest_seq", "price", *alike, *DRIVERS]))
    return feature_effects(p.withColumn("label", F.log1p("price")), alike, DRIVERS, "label")


def cards_city_median_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = cards_to_processed(spark, tables_dir, new_work_dir(spark, "cards-median"))
    p = read_declared(spark, paths["processed"], PROCESSED_LISTINGS, ["city", "price_per_sqft"])
    return S.group_median(p, ["city"], "price_per_sqft", count_all=True)




CARDS_CITY_MEDIAN_RATE_SQL = CARDS_TO_PROCESSED_SQL + """
SELECT city, median(price_per_sqft) AS median_rate, count(*) AS n FROM processed GROUP BY city
"""

_FILLED = "WITH f AS (" + FEATURE_FILL_SQL + ")"


def _corr_sql() -> str:
    feats = S.FEATURES
    aggs = [f"stddev_samp({c}) AS sd_{c}" for c in feats]
    aggs += [f"covar_samp({a}, {b}) AS cov_{a}__{b}" for i, a in enumerate(feats) for b in feats[i + 1:]]
    rows = []
    for a in feats:
        for b in feats:
            if a == b:
                v = f"CASE WHEN sd_{a} > 0 THEN 1.0 END"
            else:
                x, y = (a, b) if feats.index(a) < feats.index(b) else (b, a)
                v = (f"CASE WHEN sd_{a} > 0 AND sd_{b} > 0 THEN greatest(-1.0, least(1.0, "
                     f"cov_{x}__{y} / (sd_{a} * sd_{b}))) END")
            rows.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CAST({v} AS DOUBLE) AS corr FROM s")
    return _FILLED + ", s AS (SELECT " + ", ".join(aggs) + " FROM f) " + " UNION ALL ".join(rows)


CORRELATION_MATRIX_SQL = _corr_sql()


def histogram_sql(values: str, bins: str | None = None) -> str:
    """Equal-width histogram of the column ``x`` of the relation ``values``."""
    k = bins or ("CAST(ceil(rng / CASE WHEN q3 = q1 THEN sturges ELSE least(sturges, 2 * (q3 - q1) * pow(n, -1.0 / 3)) END)"
                 " AS BIGINT)")
    return f"""
hv AS ({values}),
hs AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, max(x) - min(x) AS rng,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
              (max(x) - min(x)) / (log2(count(*)) + 1) AS sturges FROM hv),
hk AS (SELECT *, CASE WHEN rng = 0 THEN 1 ELSE {k} END AS bins FROM hs WHERE n > 0),
hb AS (SELECT b, CASE WHEN rng = 0 THEN lo - 0.5 ELSE (b - 1) * rng / bins + lo END AS low,
              CASE WHEN rng = 0 THEN lo + 0.5 ELSE b * rng / bins + lo END AS high, bins, hi
       FROM hk, range(1, bins + 1) t(b))
SELECT CAST(b AS INTEGER) AS bin, low, high,
       (SELECT count(*) FROM hv WHERE hv.x >= hb.low AND (hv.x < hb.high OR (hb.b = hb.bins AND hv.x <= hb.hi))) AS count
FROM hb
"""


def density_sql(values: str, points: int = 200) -> str:
    """Gaussian KDE of the column ``x`` of ``values`` on a regular grid."""
    return f"""
dv AS ({values}),
ds AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS h,
              count(DISTINCT x) AS nd FROM dv),
dg AS (SELECT j, lo + j * (hi - lo) / {points - 1} AS gx, n, h FROM ds, range({points}) t(j) WHERE nd >= 2)
SELECT CAST(j AS INTEGER) AS j, gx AS x,
       sum(exp(-pow((gx - x) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM dg, dv GROUP BY j, gx, n, h
"""


PRICE_HISTOGRAM_SQL = "WITH " + histogram_sql("SELECT CAST(price AS DOUBLE) AS x FROM processed_listings WHERE price IS NOT NULL")
DENSITY_CURVE_SQL = "WITH " + density_sql("SELECT CAST(price AS DOUBLE) AS x FROM processed_listings WHERE price IS NOT NULL")

SECTOR_RATE_TREND_SQL = """
SELECT sector, CAST(date_trunc('month', scraped_at) AS DATE) AS month, median(price_per_sqft) AS median_rate,
       count(*) AS n
FROM processed_listings WHERE sector IS NOT NULL GROUP BY ALL
"""

PRICE_OUTLIERS_SQL = """
WITH q AS (
  SELECT sector, quantile_cont(price_per_sqft, 0.25) AS q1, median(price_per_sqft) AS sector_median,
         quantile_cont(price_per_sqft, 0.75) AS q3
  FROM processed_listings WHERE sector IS NOT NULL GROUP BY sector
)
SELECT DISTINCT p.ingest_seq, p.sector, p.price_per_sqft, q.sector_median
FROM processed_listings p JOIN q ON p.sector = q.sector
WHERE p.price_per_sqft < q.q1 - 1.5 * (q.q3 - q.q1) OR p.price_per_sqft > q.q3 + 1.5 * (q.q3 - q.q1)
"""

CITY_RATE_INDEX_SQL = """
WITH m AS (
  SELECT city, CAST(date_trunc('month', scraped_at) AS DATE) AS month, median(price_per_sqft) AS median_rate,
         count(*) AS n
  FROM processed_listings GROUP BY ALL
)
SELECT city, month, median_rate, n,
       median_rate / nullif(first(median_rate) OVER (PARTITION BY city ORDER BY month), 0) AS rate_index
FROM m
"""

SOCIETY_RATE_SPREAD_SQL = """
WITH s AS (
  SELECT sector, society_name, median(price_per_sqft) AS m, count(*) AS n
  FROM processed_listings WHERE sector IS NOT NULL GROUP BY sector, society_name
)
SELECT sector, count(*) AS societies, sum(n) AS "rows", min(m) AS lowest_median, max(m) AS highest_median,
       max(m) - min(m) AS spread
FROM s GROUP BY sector
"""
