"""Cleaning jobs: raw -> interim (enrich) -> processed (validate), with reports.

The interim zone is written before validation.  Besides being a stage of its
own, the written table stops the optimizer from pushing the rule filter below
the enrichment projection, which would copy the whole regex cascade into the
predicate.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propsift.functions import address as A
from propsift.functions.repair import quoted_rate, repair_area_rate
from propsift.operators.enrich import (
    drop_incomplete, enrich_columns, enrich_summary, enrich_summary_of, normalize_column_names,
)
from propsift.operators.validate import (
    coerce_ruled, failure_cases, length_flags, not_null_outcome, range_flags, rejection_reasons,
    split_valid, validation_summary, validation_summary_of, with_failures,
)
from propsift.plans.common import interim, one_per_seq, raw
from propsift.session import new_work_dir
from propsift.sources.schemas import INTERIM_LISTINGS, PROCESSED_LISTINGS
from propsift.sources.zones import read_declared, read_replaceable, replace_zone, table_path, write_new


# ---- address parts over the raw zone -------------------------------------------------

def _titles(spark, tables_dir, extra=()):
    return raw(spark, tables_dir, ["ingest_seq", "title", *extra])


def address_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _titles(spark, tables_dir)
    addr = A.address_part("title")
    toks = A.comma_tokens(addr)
    return one_per_seq(t.select(
        "ingest_seq", addr.alias("address"), toks.alias("tokens"), A.locality_of(toks).alias("locality")
    ))


def sector_from_title_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = A.sector_match(A.address_part("title"))
    return one_per_seq(_titles(spark, tables_dir).select(
        "ingest_seq", m["sector"].alias("sector"), m["matched"].alias("matched")
    ))


def society_from_prefix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _titles(spark, tables_dir).select("ingest_seq", A.address_part("title").alias("address"))
    t = t.withColumn("matched", A.sector_match("address")["matched"])
    return one_per_seq(t.select("ingest_seq", A.society_before("address", "matched").alias("society")))


def sector_from_url_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    u = raw(spark, tables_dir, ["ingest_seq", "url"])
    return one_per_seq(u.select("ingest_seq", A.sector_from_url("url").alias("sector")))


def known_area_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _titles(spark, tables_dir).select("ingest_seq", A.address_part("title").alias("address"))
    t = t.select("ingest_seq", A.known_area("address").alias("area"), A.comma_tokens("address").alias("tokens"))
    return one_per_seq(t.select(
        "ingest_seq", "area", A.first_token_society("tokens", F.col("area").isNotNull()).alias("society")
    ))


def sector_from_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _titles(spark, tables_dir).select("ingest_seq", A.comma_tokens(A.address_part("title")).alias("tokens"))
    t = t.withColumn("sector", A.sector_from_tokens("tokens"))
    return one_per_seq(t.select(
        "ingest_seq", "sector", A.first_token_society("tokens", F.col("sector").isNotNull()).alias("society")
    ))


def location_resolve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = A.with_location(_titles(spark, tables_dir, ["url"]), out="r")
    return one_per_seq(t.select("ingest_seq", "r.*"))


def society_reset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = interim(spark, tables_dir, ["ingest_seq", "society_name", "sector"])
    return one_per_seq(i.select("ingest_seq", A.society_reset("society_name", "sector").alias("society_name")))


# ---- area and rate repair -----------------------------------------------------------

def quoted_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = raw(spark, tables_dir, ["ingest_seq", "price_raw"])
    return one_per_seq(r.select("ingest_seq", quoted_rate("price_raw").alias("price_per_sqft")))


def _repaired(spark, tables_dir):
    r = raw(spark, tables_dir, ["ingest_seq", "area_sqft", "price", "title", "price_raw"])
    fix = repair_area_rate("area_sqft", "price", "title", quoted_rate("price_raw"))
    return r.select("ingest_seq", "price", fix["area"].alias("area"), fix["price_per_sqft"].alias("price_per_sqft"))


def area_rate_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_per_seq(_repaired(spark, tables_dir).select("ingest_seq", "area", "price_per_sqft"))


def drop_incomplete_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_per_seq(drop_incomplete(_repaired(spark, tables_dir)).select("ingest_seq"))


def column_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_column_names(raw(spark, tables_dir))


# ---- enrichment stage ---------------------------------------------------------------

def _write_stage(df: DataFrame, path: str, zone_path: str | None) -> str:
    """Write ``df`` in place of the zone at ``zone_path``, or to the new folder ``path`` if there is none."""
    if zone_path:
        return replace_zone(df, zone_path)
    write_new(df, path)
    return path


def enrich_zone(raw_rows: DataFrame, out_dir: str, zone_path: str | None = None) -> dict[str, str]:
    """Write the interim rows and the enrichment summary.

    The rows replace the zone at ``zone_path`` if one is given.
    """
    paths = {"enrich_summary": os.path.join(out_dir, "enrich_summary")}
    spark = raw_rows.sparkSession
    paths["interim"] = _write_stage(drop_incomplete(enrich_columns(raw_rows)), os.path.join(out_dir, "interim"), zone_path)
    written = read_declared(spark, paths["interim"], INTERIM_LISTINGS)
    write_new(enrich_summary_of(raw_rows, written), paths["enrich_summary"])
    return paths


def raw_to_interim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = enrich_zone(raw(spark, tables_dir), new_work_dir(spark, "raw-to-interim"))
    return spark.read.parquet(paths["interim"])


def enrich_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_summary(enrich_columns(raw(spark, tables_dir)))


# ---- validation stage ---------------------------------------------------------------

RULED = ["price", "area", "price_per_sqft", "bedrooms", "bathrooms", "balcony", "society_name", "sector", "locality"]


def rule_coerce_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coerce_ruled(interim(spark, tables_dir)).select("ingest_seq", *RULED)


def rule_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = coerce_ruled(interim(spark, tables_dir))
    return one_per_seq(c.select("ingest_seq", *range_flags(c)))


def rule_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = coerce_ruled(interim(spark, tables_dir))
    return one_per_seq(c.select("ingest_seq", *not_null_outcome()))


def rule_min_length_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = interim(spark, tables_dir, ["ingest_seq", "society_name", "sector", "locality"])
    return one_per_seq(i.select("ingest_seq", *length_flags()))


def failure_cases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failure_cases(with_failures(interim(spark, tables_dir)))


def validate_zone(interim_rows: DataFrame, out_dir: str, zone_path: str | None = None) -> dict[str, str]:
    """Write processed rows, quarantined rows with failures, and the two reports.

    The processed rows replace the zone at ``zone_path`` if one is given.
    """
    paths = {k: os.path.join(out_dir, k) for k in ("processed", "quarantine", "validation_summary", "rejection_reasons")}
    spark = interim_rows.sparkSession
    ok, bad = split_valid(with_failures(interim_rows))
    paths["processed"] = _write_stage(ok, paths["processed"], zone_path)
    write_new(bad, paths["quarantine"])
    processed_rows, quarantined = spark.read.parquet(paths["processed"]), spark.read.parquet(paths["quarantine"])
    write_new(validation_summary_of(processed_rows, quarantined), paths["validation_summary"])
    write_new(rejection_reasons(failure_cases(quarantined)), paths["rejection_reasons"])
    return paths


def interim_to_processed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = validate_zone(interim(spark, tables_dir), new_work_dir(spark, "interim-to-processed"))
    return spark.read.parquet(paths["processed"])


def replace_processed_zone(interim_rows: DataFrame, zone_path: str) -> DataFrame:
    """Clean ``interim_rows`` into the processed zone at ``zone_path``, in place of all it held."""
    spark = interim_rows.sparkSession
    validate_zone(interim_rows, new_work_dir(spark, "interim-to-processed"), zone_path)
    return read_replaceable(spark, zone_path, PROCESSED_LISTINGS)


def validation_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation_summary(with_failures(interim(spark, tables_dir)))


def rejection_reasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejection_reasons(failure_cases(with_failures(interim(spark, tables_dir))))


def quarantine_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: interim rows, rows quarantined by the rules and their share, and
    failure cases of each rule kind (counted once per listing and column)."""
    checked = with_failures(interim(spark, tables_dir))
    rows = checked.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.size("failures") > 0).alias("quarantined"),
    )
    cases = failure_cases(checked.select("ingest_seq", "failures")).join(
        one_per_seq(checked.select("ingest_seq", "city")), "ingest_seq"
    )
    kinds = cases.groupBy("city").agg(
        F.count_if(F.col("check") == "not_null").alias("not_null_failures"),
        F.count_if(F.col("check") == "in_range").alias("range_failures"),
        F.count_if(F.col("check") == "str_length").alias("length_failures"),
    )
    out = rows.join(kinds, "city", "left")
    return out.select(
        "city", "rows", "quarantined",
        F.try_divide(F.col("quarantined") * 100.0, F.col("rows")).alias("pct_quarantined"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("not_null_failures", "range_failures", "length_failures")],
    )


def clean_raw_zone(spark: SparkSession, raw_rows: DataFrame, out_dir: str) -> dict[str, str]:
    """raw -> interim -> processed; every table and report written under ``out_dir``."""
    paths = enrich_zone(raw_rows, out_dir)
    paths.update(validate_zone(read_declared(spark, paths["interim"], INTERIM_LISTINGS), out_dir))
    return paths


def raw_to_processed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = clean_raw_zone(spark, raw(spark, tables_dir), new_work_dir(spark, "raw-to-processed"))
    return spark.read.parquet(paths["processed"])


def zone_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["ingest_seq", "title", "city", "price", "area", "society_name", "sector", "locality", "price_per_sqft"]
    return read_declared(spark, table_path(tables_dir, "interim_listings"), INTERIM_LISTINGS, cols)


# ---- DuckDB statements of the same results, used by the tests -------------------------

# Whitespace as Python sees it, for RE2, and stripping with it.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"
_STRIPX = rf"regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')"
_IN_WORD = rf"(?i){_WS}+in{_WS}+"
_SEC_LONG = rf"(?i)Sector{_WS}?-?{_WS}?(\p{{Nd}}+[A-Z]?)"
_SEC_SHORT = rf"(?i)Sec{_WS}?-?{_WS}?(\p{{Nd}}+[A-Z]?)"
_SEC_URL = r"(?i)Sector-(\p{Nd}+[A-Z]?)-in-"
_AREAS = [
    rf"(?i)DLF{_WS}+Phase{_WS}+\p{{Nd}}+",
    rf"(?i)Golf{_WS}+Course{_WS}+Road",
    rf"(?i)Noida{_WS}+Extension",
    rf"(?i)Greater{_WS}+Noida{_WS}+West",
    rf"(?i)Sohna{_WS}+Road",
    rf"(?i)MG{_WS}+Road",
    r"(?i)Dwarka",
]
_RATE = rf"₹([0-9]+){_WS}*per sqft"
_TITLE_AREA = rf"(?i)(\p{{Nd}}{{3,5}}){_WS}*Sq{_WS}*-?{_WS}*ft"


def _tokens(expr: str) -> str:
    return f"list_filter(list_transform(string_split({expr}, ','), lambda x: {_STRIPX}), lambda x: x <> '')"


def enrich_cte(source: str) -> str:
    """CTEs ending in ``enriched``: every source row with address parts and repairs."""
    known = ", ".join(f"nullif(regexp_extract(address, '{p}', 0), '')" for p in _AREAS)
    return f"""
e_a AS (SELECT *, list_extract(regexp_split_to_array(title, '{_IN_WORD}'), -1) AS address FROM {source}),
e_t AS (SELECT *, {_tokens('address')} AS tokens FROM e_a),
e_s AS (SELECT *, nullif(regexp_extract(address, '{_SEC_LONG}', 1), '') AS long_id,
               nullif(regexp_extract(address, '{_SEC_SHORT}', 1), '') AS short_id FROM e_t),
e_m AS (SELECT *, 'Sector ' || coalesce(long_id, short_id) AS s_title,
               CASE WHEN long_id IS NOT NULL THEN regexp_extract(address, '{_SEC_LONG}', 0)
                    WHEN short_id IS NOT NULL THEN regexp_extract(address, '{_SEC_SHORT}', 0) END AS matched,
               'Sector ' || nullif(regexp_extract(url, '{_SEC_URL}', 1), '') AS s_url,
               coalesce({known}) AS s_area,
               CASE WHEN len(tokens) >= 2 THEN list_extract(tokens, -2) END AS cand FROM e_s),
e_p AS (SELECT *, {_tokens("substr(address, 1, strpos(address, matched) - 1)")} AS ptoks,
               CASE WHEN length(cand) > 3 AND NOT contains(cand, 'Flat') THEN cand END AS s_tok FROM e_m),
e_l AS (SELECT *,
          CASE WHEN matched IS NOT NULL AND length(list_extract(ptoks, -1)) > 2
                    AND NOT contains(list_extract(ptoks, -1), 'Flat') THEN list_extract(ptoks, -1) END AS soc_title,
          CASE WHEN s_area IS NOT NULL AND len(tokens) >= 3 THEN tokens[1] END AS soc_area,
          CASE WHEN s_tok IS NOT NULL AND len(tokens) >= 3 THEN tokens[1] END AS soc_tok FROM e_p),
e_loc AS (SELECT *, coalesce(s_title, s_url, s_area, s_tok) AS sec0,
          coalesce(CASE WHEN s_title IS NOT NULL THEN soc_title WHEN s_url IS NOT NULL THEN NULL
                        WHEN s_area IS NOT NULL THEN soc_area WHEN s_tok IS NOT NULL THEN soc_tok END,
                   'Independent/Authority') AS soc0 FROM e_l),
e_res AS (SELECT *,
          CASE WHEN title IS NULL THEN 'Independent/Authority'
               WHEN sec0 IS NOT NULL AND soc0 = sec0 THEN 'Independent/Authority' ELSE soc0 END AS r_society,
          CASE WHEN title IS NULL THEN NULL ELSE sec0 END AS r_sector,
          CASE WHEN title IS NULL THEN 'NCR' ELSE coalesce(list_extract(tokens, -1), 'NCR') END AS r_locality
          FROM e_loc),
e_rp AS (SELECT *, TRY_CAST(nullif(regexp_extract(price_raw, '{_RATE}', 1), '') AS DOUBLE) AS rate,
                TRY_CAST(nullif(regexp_extract(title, '{_TITLE_AREA}', 1), '') AS DOUBLE) AS t_area FROM e_res),
e_r1 AS (SELECT *, CASE WHEN (area_sqft IS NULL OR area_sqft < 100) AND t_area IS NOT NULL THEN t_area
                        ELSE area_sqft END AS a1 FROM e_rp),
e_r2 AS (SELECT *, CASE WHEN (a1 IS NULL OR a1 = 0) AND price IS NOT NULL AND rate > 0
                        THEN round_even(price / rate, 0) ELSE a1 END AS a2 FROM e_r1),
enriched AS (SELECT *, CASE WHEN rate > 100000 AND a2 < 500 THEN a2 * 9 ELSE a2 END AS r_area,
                       CASE WHEN rate > 100000 AND a2 < 500 THEN rate / 9 ELSE rate END AS r_rate FROM e_r2)
"""


INTERIM_SELECT = """
SELECT ingest_seq, title, url, city, location, price, price_raw, r_area AS area, area_raw, bedrooms, bathrooms,
       balcony, prop_type, furnished, facing, floor, pooja_room, servant_room, store_room, pool, gym, lift, parking,
       vastu_compliant, property_hash, scraped_at, r_society AS society_name, r_sector AS sector,
       r_locality AS locality, r_rate AS price_per_sqft
FROM enriched WHERE price IS NOT NULL AND r_area IS NOT NULL
"""

_RAW_ENRICH = "WITH " + enrich_cte("raw_listings")

ADDRESS_TOKENS_SQL = _RAW_ENRICH + "SELECT DISTINCT ingest_seq, address, tokens, r_locality AS locality FROM enriched"
SECTOR_FROM_TITLE_SQL = _RAW_ENRICH + "SELECT DISTINCT ingest_seq, s_title AS sector, matched FROM enriched"
SOCIETY_FROM_PREFIX_SQL = _RAW_ENRICH + "SELECT DISTINCT ingest_seq, soc_title AS society FROM enriched"
SECTOR_FROM_URL_SQL = _RAW_ENRICH + "SELECT DISTINCT ingest_seq, s_url AS sector FROM enriched"
KNOWN_AREA_SQL = _RAW_ENRICH + "SELECT DISTINCT ingest_seq, s_area AS area, soc_area AS society FROM enriched"
SECTOR_FROM_TOKENS_SQL = _RAW_ENRICH + "SELECT DISTINCT ingest_seq, s_tok AS sector, soc_tok AS society FROM enriched"
LOCATION_RESOLVE_SQL = _RAW_ENRICH + """
SELECT DISTINCT ingest_seq, r_society AS society_name, r_sector AS sector, r_locality AS locality FROM enriched
"""
QUOTED_RATE_SQL = _RAW_ENRICH + "SELECT DISTINCT ingest_seq, rate AS price_per_sqft FROM enriched"
AREA_RATE_REPAIR_SQL = _RAW_ENRICH + "SELECT DISTINCT ingest_seq, r_area AS area, r_rate AS price_per_sqft FROM enriched"
DROP_INCOMPLETE_SQL = _RAW_ENRICH + """
SELECT DISTINCT ingest_seq FROM enriched WHERE price IS NOT NULL AND r_area IS NOT NULL
"""
RAW_TO_INTERIM_SQL = _RAW_ENRICH + INTERIM_SELECT
ENRICH_SUMMARY_SQL = _RAW_ENRICH + """
SELECT count(*) AS rows_in,
       count(*) FILTER (WHERE price IS NOT NULL AND r_area IS NOT NULL) AS kept,
       count(*) FILTER (WHERE NOT (price IS NOT NULL AND r_area IS NOT NULL)) AS dropped,
       count(*) FILTER (WHERE price IS NOT NULL AND r_area IS NOT NULL AND r_sector IS NULL) AS null_sector,
       CAST(count(*) FILTER (WHERE price IS NOT NULL AND r_area IS NOT NULL AND r_sector IS NULL) AS DOUBLE) * 100
         / nullif(count(*) FILTER (WHERE price IS NOT NULL AND r_area IS NOT NULL), 0) AS null_sector_pct,
       count(*) FILTER (WHERE price IS NOT NULL AND r_area IS NOT NULL AND r_sector IS NOT NULL
                        AND NOT coalesce(contains(lower(title), 'sector'), false)) AS sector_not_in_title
FROM enriched
"""
COLUMN_NAMES_SQL = """
SELECT ingest_seq, title, url, city, location, price, price_raw, area_sqft AS area, area_raw, bedrooms, bathrooms,
       balcony, prop_type, furnished, facing, floor, pooja_room, servant_room, store_room, pool, gym, lift, parking,
       vastu_compliant, property_hash, scraped_at
FROM raw_listings
"""
SOCIETY_RESET_SQL = """
SELECT DISTINCT ingest_seq,
       CASE WHEN sector IS NOT NULL AND society_name = sector THEN 'Independent/Authority' ELSE society_name END
         AS society_name
FROM interim_listings
"""


def _nan_null(expr: str) -> str:
    return f"CASE WHEN isnan(CAST({expr} AS DOUBLE)) THEN NULL ELSE CAST({expr} AS DOUBLE) END"


def checks_cte(source: str) -> str:
    """CTEs ``coerced`` (ruled columns in validated types) and ``failures`` over ``source``."""
    ranges = [("price", 500000, 500000000), ("area", 100, 10000), ("price_per_sqft", 1500, 50000),
              ("bedrooms", 0, 15), ("bathrooms", 0, 15), ("balcony", 0, 10)]
    required = ["price", "area", "price_per_sqft", "bedrooms", "bathrooms", "balcony", "society_name", "locality"]
    lengths = ["society_name", "sector", "locality"]
    parts = []
    for c in required:
        parts.append(f"SELECT ingest_seq, '{c}' AS \"column\", 'not_null' AS \"check\", CAST(NULL AS VARCHAR) "
                     f"AS failure_value FROM coerced WHERE {c} IS NULL")
    for c, lo, hi in ranges:
        parts.append(f"SELECT ingest_seq, '{c}', 'in_range', CAST({c} AS VARCHAR) FROM coerced "
                     f"WHERE {c} IS NOT NULL AND NOT ({c} BETWEEN {lo} AND {hi})")
    for c in lengths:
        parts.append(f"SELECT ingest_seq, '{c}', 'str_length', {c} FROM coerced WHERE length({c}) < 2")
    return f"""
coerced AS (
  SELECT * REPLACE ({_nan_null('price')} AS price, {_nan_null('area')} AS area,
                    {_nan_null('price_per_sqft')} AS price_per_sqft,
                    CAST(bedrooms AS BIGINT) AS bedrooms, CAST(bathrooms AS BIGINT) AS bathrooms,
                    CAST(balcony AS BIGINT) AS balcony, CAST(society_name AS VARCHAR) AS society_name,
                    CAST(sector AS VARCHAR) AS sector, CAST(locality AS VARCHAR) AS locality)
  FROM {source}
),
failures AS (SELECT DISTINCT * FROM ({" UNION ALL ".join(parts)}))
"""


_INTERIM_CHECKS = "WITH " + checks_cte("interim_listings")

RULE_COERCE_SQL = _INTERIM_CHECKS + """
SELECT ingest_seq, price, area, price_per_sqft, bedrooms, bathrooms, balcony, society_name, sector, locality
FROM coerced
"""
RULE_RANGE_SQL = _INTERIM_CHECKS + """
SELECT DISTINCT ingest_seq,
  coalesce(price BETWEEN 500000 AND 500000000, true) AS price_ok,
  coalesce(area BETWEEN 100 AND 10000, true) AS area_ok,
  coalesce(price_per_sqft BETWEEN 1500 AND 50000, true) AS price_per_sqft_ok,
  coalesce(bedrooms BETWEEN 0 AND 15, true) AS bedrooms_ok,
  coalesce(bathrooms BETWEEN 0 AND 15, true) AS bathrooms_ok,
  coalesce(balcony BETWEEN 0 AND 10, true) AS balcony_ok
FROM coerced
"""
RULE_NOT_NULL_SQL = _INTERIM_CHECKS + """
SELECT DISTINCT ingest_seq, len(nulls) = 0 AS nulls_ok, nulls AS null_columns FROM (
  SELECT ingest_seq, list_filter([
    CASE WHEN price IS NULL THEN 'price' END, CASE WHEN area IS NULL THEN 'area' END,
    CASE WHEN price_per_sqft IS NULL THEN 'price_per_sqft' END, CASE WHEN bedrooms IS NULL THEN 'bedrooms' END,
    CASE WHEN bathrooms IS NULL THEN 'bathrooms' END, CASE WHEN balcony IS NULL THEN 'balcony' END,
    CASE WHEN society_name IS NULL THEN 'society_name' END, CASE WHEN locality IS NULL THEN 'locality' END
  ], lambda x: x IS NOT NULL) AS nulls FROM coerced)
"""
RULE_MIN_LENGTH_SQL = """
SELECT DISTINCT ingest_seq, coalesce(length(society_name) >= 2, true) AS society_name_ok,
       coalesce(length(sector) >= 2, true) AS sector_ok, coalesce(length(locality) >= 2, true) AS locality_ok
FROM interim_listings
"""
FAILURE_CASES_SQL = _INTERIM_CHECKS + "SELECT * FROM failures"
INTERIM_TO_PROCESSED_SQL = _INTERIM_CHECKS + """
SELECT * FROM coerced WHERE ingest_seq NOT IN (SELECT ingest_seq FROM failures)
"""
VALIDATION_SUMMARY_SQL = _INTERIM_CHECKS + """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE ingest_seq NOT IN (SELECT ingest_seq FROM failures)) AS valid_rows,
       count(*) FILTER (WHERE ingest_seq IN (SELECT ingest_seq FROM failures)) AS dropped_rows,
       CAST(count(*) FILTER (WHERE ingest_seq IN (SELECT ingest_seq FROM failures)) AS DOUBLE) * 100
         / nullif(count(*), 0) AS pct_dropped
FROM coerced
"""
REJECTION_REASONS_SQL = _INTERIM_CHECKS + """
SELECT "column", count(*) AS failures, first(failure_value ORDER BY ingest_seq) AS example
FROM failures GROUP BY "column"
"""
RAW_TO_PROCESSED_SQL = (
    "WITH " + enrich_cte("raw_listings") + ", interim AS (" + INTERIM_SELECT + "), " + checks_cte("interim")
    + " SELECT * FROM coerced WHERE ingest_seq NOT IN (SELECT ingest_seq FROM failures)"
)
ZONE_SCAN_SQL = """
SELECT ingest_seq, title, city, price, area, society_name, sector, locality, price_per_sqft FROM interim_listings
"""

QUARANTINE_BY_CITY_SQL = _INTERIM_CHECKS + """
, seq_city AS (SELECT DISTINCT ingest_seq, city FROM coerced),
kinds AS (
  SELECT s.city, count(*) FILTER (WHERE "check" = 'not_null') AS nn, count(*) FILTER (WHERE "check" = 'in_range') AS rg,
         count(*) FILTER (WHERE "check" = 'str_length') AS ln
  FROM failures f JOIN seq_city s USING (ingest_seq) GROUP BY s.city
),
rows_ AS (
  SELECT city, count(*) AS n, count(*) FILTER (WHERE ingest_seq IN (SELECT ingest_seq FROM failures)) AS q
  FROM coerced GROUP BY city
)
SELECT r.city, r.n AS rows, r.q AS quarantined, CAST(r.q AS DOUBLE) * 100 / nullif(r.n, 0) AS pct_quarantined,
       coalesce(k.nn, 0) AS not_null_failures, coalesce(k.rg, 0) AS range_failures, coalesce(k.ln, 0) AS length_failures
FROM rows_ r LEFT JOIN kinds k ON k.city = r.city
"""
