"""Per-card jobs: each parser or tagger applied to every stored card."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propsift.functions import normalize as N
from propsift.operators.cards import admitted_cards
from propsift.plans.common import cards, one_per_seq


def url_absolute_job(spark: SparkSession, tables_dir: str, origin: str = N.DEFAULT_ORIGIN) -> DataFrame:
    c = cards(spark, tables_dir, ["ingest_seq", "href"])
    return one_per_seq(c.select("ingest_seq", N.url_absolute("href", origin).alias("url")))


def city_canonical_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = cards(spark, tables_dir, ["ingest_seq", "city"])
    return one_per_seq(c.select("ingest_seq", N.city_canonical("city").alias("city")))


def price_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = cards(spark, tables_dir, ["ingest_seq", "price_raw"])
    p = N.price_parse("price_raw")
    return one_per_seq(c.select("ingest_seq", p["price"].alias("price"), p["malformed"].alias("malformed")))


def area_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = cards(spark, tables_dir, ["ingest_seq", "area_raw"])
    a = N.area_parse("area_raw")
    return one_per_seq(c.select("ingest_seq", a["area"].alias("area"), a["malformed"].alias("malformed")))


def room_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = cards(spark, tables_dir, ["ingest_seq", "card_text"])
    return one_per_seq(c.select(
        "ingest_seq",
        N.bedrooms("card_text").try_cast("int").alias("bedrooms"),
        N.bathrooms("card_text").try_cast("int").alias("bathrooms"),
        N.balcony("card_text").try_cast("int").alias("balcony"),
    ))


def floor_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = cards(spark, tables_dir, ["ingest_seq", "card_text"])
    return one_per_seq(c.select("ingest_seq", N.floor_number("card_text").try_cast("int").alias("floor")))


def property_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = cards(spark, tables_dir, ["ingest_seq", "card_text"])
    return one_per_seq(c.select("ingest_seq", N.property_type("card_text").alias("prop_type")))


def furnishing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = cards(spark, tables_dir, ["ingest_seq", "card_text"])
    return one_per_seq(c.select("ingest_seq", N.furnishing("card_text").alias("furnished")))


def facing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = cards(spark, tables_dir, ["ingest_seq", "card_text"])
    return one_per_seq(c.select("ingest_seq", N.facing("card_text").alias("facing")))


def amenity_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = cards(spark, tables_dir, ["ingest_seq", "card_text"])
    return one_per_seq(c.select("ingest_seq", *N.amenity_flags("card_text")))


def listing_defaults_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = cards(spark, tables_dir, ["ingest_seq", "title", "area_raw", "location", "fetched_at"])
    return one_per_seq(c.select(
        "ingest_seq",
        N.default_title("title").alias("title"),
        N.default_area_raw("area_raw").alias("area_raw"),
        N.default_location("location").alias("location"),
        F.col("fetched_at").alias("scraped_at"),
    ))


def listing_fingerprint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = cards(spark, tables_dir, ["ingest_seq", "title", "price_raw", "location", "area_raw"])
    price = N.price_parse("price_raw")["price"]
    area = N.area_parse("area_raw")["area"]
    h = N.listing_fingerprint(N.default_title("title"), price, area, N.default_location("location"))
    out = c.select("ingest_seq", price.alias("_price"), h.alias("property_hash"))
    return one_per_seq(out.where(F.col("_price").isNotNull()).drop("_price"))


def rejected_cards_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards refused at admission per reason and canonical city, with the earliest one as example."""
    parsed = admitted_cards(cards(spark, tables_dir))
    refused = one_per_seq(parsed.select("ingest_seq", "city", "reject_reason", "admitted"))
    return refused.where(~F.col("admitted")).groupBy("reject_reason", "city").agg(
        F.count(F.lit(1)).alias("cards"), F.min("ingest_seq").alias("example_seq")
    )


def card_admission_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = admitted_cards(cards(spark, tables_dir))
    return one_per_seq(parsed.select("ingest_seq", "admitted", "reject_reason"))


# ---- DuckDB statements of the per-card results, used by the tests ---------------------

# Whitespace as Python sees it, for RE2.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"

_PRICE_CTE = r"""
WITH t AS (SELECT DISTINCT ingest_seq, price_raw FROM listing_cards),
p AS (
  SELECT ingest_seq, lower(price_raw) AS low, regexp_extract(price_raw, '[0-9.]+') AS num FROM t
),
q AS (
  SELECT ingest_seq, low, num, regexp_full_match(num, '[0-9]+\.?[0-9]*|\.[0-9]+') AS ok FROM p
),
parsed AS (
  SELECT ingest_seq,
         CASE WHEN ok THEN TRY_CAST(trunc(CAST(num AS DOUBLE)
              * CASE WHEN contains(low, 'cr') THEN 1e7 WHEN contains(low, 'l') THEN 1e5 ELSE 1 END) AS BIGINT)
         END AS price,
         coalesce(num <> '' AND NOT ok, false) AS malformed
  FROM q
)
"""

PRICE_PARSE_SQL = _PRICE_CTE + "SELECT ingest_seq, price, malformed FROM parsed"

_AREA_CTE = r"""
WITH t AS (SELECT DISTINCT ingest_seq, area_raw FROM listing_cards),
c AS (SELECT ingest_seq, lower(area_raw) AS low, regexp_replace(lower(area_raw), '[^0-9.]', '', 'g') AS clean FROM t),
q AS (SELECT ingest_seq, low, clean, regexp_full_match(clean, '[0-9]+\.?[0-9]*|\.[0-9]+') AS ok FROM c),
parsed AS (
  SELECT ingest_seq,
         CASE WHEN ok THEN CASE WHEN contains(low, 'sq.m') OR contains(low, 'sqm')
                                THEN CAST(clean AS DOUBLE) * 10.764 ELSE CAST(clean AS DOUBLE) END END AS area,
         coalesce(clean <> '' AND NOT ok, false) AS malformed
  FROM q
)
"""

AREA_PARSE_SQL = _AREA_CTE + "SELECT ingest_seq, area, malformed FROM parsed"

URL_ABSOLUTE_SQL = """
SELECT DISTINCT ingest_seq,
       CASE WHEN starts_with(href, 'http') THEN href ELSE 'https://www.homefinder.example' || href END AS url
FROM listing_cards
"""

ROOM_COUNTS_SQL = f"""
SELECT DISTINCT ingest_seq,
  TRY_CAST(coalesce(nullif(regexp_extract(card_text, '([0-9]+){_WS}*bhk', 1), ''), '0') AS INTEGER) AS bedrooms,
  TRY_CAST(coalesce(nullif(regexp_extract(card_text, '([0-9]+){_WS}*bath', 1), ''), '0') AS INTEGER) AS bathrooms,
  TRY_CAST(coalesce(nullif(regexp_extract(card_text, '([0-9]+){_WS}*balcon', 1), ''), '0') AS INTEGER) AS balcony
FROM listing_cards
"""

FLOOR_PARSE_SQL = f"""
SELECT DISTINCT ingest_seq,
  TRY_CAST(coalesce(nullif(regexp_extract(card_text, '([0-9]+)(?:st|nd|rd|th)?{_WS}*floor', 1), ''), '0') AS INTEGER)
    AS floor
FROM listing_cards
"""

PROPERTY_TYPE_SQL = """
SELECT DISTINCT ingest_seq,
  CASE WHEN contains(card_text, 'villa') OR contains(card_text, 'house') THEN 'Independent House'
       WHEN contains(card_text, 'plot') THEN 'Plot'
       WHEN contains(card_text, 'builder floor') THEN 'Builder Floor'
       ELSE 'Apartment' END AS prop_type
FROM listing_cards
"""

FURNISHING_SQL = """
SELECT DISTINCT ingest_seq,
  CASE WHEN contains(card_text, 'semi') AND contains(card_text, 'furnished') THEN 'Semi-Furnished'
       WHEN contains(card_text, 'fully') AND contains(card_text, 'furnished') THEN 'Fully-Furnished'
       WHEN contains(card_text, 'unfurnished') THEN 'Unfurnished'
       ELSE 'Unknown' END AS furnished
FROM listing_cards
"""

FACING_SQL = """
SELECT DISTINCT ingest_seq,
  CASE WHEN contains(card_text, 'north-east facing') THEN 'North-East'
       WHEN contains(card_text, 'north-west facing') THEN 'North-West'
       WHEN contains(card_text, 'south-east facing') THEN 'South-East'
       WHEN contains(card_text, 'south-west facing') THEN 'South-West'
       WHEN contains(card_text, 'north facing') THEN 'North'
       WHEN contains(card_text, 'south facing') THEN 'South'
       WHEN contains(card_text, 'east facing') THEN 'East'
       WHEN contains(card_text, 'west facing') THEN 'West'
       ELSE 'Unknown' END AS facing
FROM listing_cards
"""

AMENITY_FLAGS_SQL = """
SELECT DISTINCT ingest_seq,
  CAST(contains(card_text, 'pooja') OR contains(card_text, 'puja') AS TINYINT) AS pooja_room,
  CAST(contains(card_text, 'servant') AS TINYINT) AS servant_room,
  CAST(contains(card_text, 'store') AS TINYINT) AS store_room,
  CAST(contains(card_text, 'pool') OR contains(card_text, 'swimming') AS TINYINT) AS pool,
  CAST(contains(card_text, 'gym') AS TINYINT) AS gym,
  CAST(contains(card_text, 'lift') OR contains(card_text, 'elevator') AS TINYINT) AS lift,
  CAST(contains(card_text, 'parking') AS TINYINT) AS parking,
  CAST(contains(card_text, 'vastu') AS TINYINT) AS vastu_compliant
FROM listing_cards
"""

LISTING_DEFAULTS_SQL = """
SELECT DISTINCT ingest_seq, coalesce(title, '') AS title, coalesce(area_raw, '') AS area_raw,
       CASE WHEN location IS NULL OR location = '' THEN 'Unknown' ELSE location END AS location,
       fetched_at AS scraped_at
FROM listing_cards
"""

_STRIP = r"regexp_replace({x}, '^[\s\x{{0b}}\x{{1c}}-\x{{1f}}\x{{85}}\p{{Z}}]+|[\s\x{{0b}}\x{{1c}}-\x{{1f}}\x{{85}}\p{{Z}}]+$', '', 'g')"

LISTING_FINGERPRINT_SQL = r"""
WITH c AS (SELECT DISTINCT ingest_seq, title, price_raw, location, area_raw FROM listing_cards),
pp AS (
  SELECT ingest_seq, lower(price_raw) AS low, regexp_extract(price_raw, '[0-9.]+') AS num FROM c
),
pr AS (
  SELECT ingest_seq,
         CASE WHEN regexp_full_match(num, '[0-9]+\.?[0-9]*|\.[0-9]+') THEN TRY_CAST(trunc(CAST(num AS DOUBLE)
              * CASE WHEN contains(low, 'cr') THEN 1e7 WHEN contains(low, 'l') THEN 1e5 ELSE 1 END) AS BIGINT)
         END AS price
  FROM pp
),
ar AS (
  SELECT ingest_seq, lower(area_raw) AS low, regexp_replace(lower(area_raw), '[^0-9.]', '', 'g') AS clean FROM c
),
aa AS (
  SELECT ingest_seq,
         CASE WHEN regexp_full_match(clean, '[0-9]+\.?[0-9]*|\.[0-9]+') THEN
              CASE WHEN contains(low, 'sq.m') OR contains(low, 'sqm') THEN CAST(clean AS DOUBLE) * 10.764
                   ELSE CAST(clean AS DOUBLE) END END AS area
  FROM ar
)
SELECT c.ingest_seq,
  md5(lower(""" + _STRIP.format(x="coalesce(c.title, '')") + r""") || '|' || CAST(pr.price AS VARCHAR) || '|'
      || coalesce(CAST(aa.area AS VARCHAR), 'None') || '|'
      || lower(""" + _STRIP.format(x="CASE WHEN c.location IS NULL OR c.location = '' THEN 'Unknown' ELSE c.location END") + r""")) AS property_hash
FROM c JOIN pr USING (ingest_seq) JOIN aa USING (ingest_seq)
WHERE pr.price IS NOT NULL
"""


_CITY_SQL = r"""CASE lower(city)
    WHEN 'gurgaon' THEN 'Gurugram' WHEN 'gurugram' THEN 'Gurugram'
    WHEN 'noida extension' THEN 'Greater Noida West' WHEN 'greater noida west' THEN 'Greater Noida West'
    ELSE array_to_string(list_transform(regexp_extract_all(lower(city), '\p{L}+|[^\p{L}]+'),
         lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || p[2:] ELSE p END), '') END"""

CITY_CANONICAL_SQL = f"SELECT DISTINCT ingest_seq, {_CITY_SQL} AS city FROM listing_cards"


def _count_sql(pattern: str) -> str:
    return f"TRY_CAST(coalesce(nullif(regexp_extract(card_text, '{pattern}', 1), ''), '0') AS BIGINT)"


def parsed_cards_cte(source: str = "listing_cards") -> str:
    """CTEs ending in ``pc``: every card parsed, tagged, admitted and fingerprinted."""
    flags = ",\n".join(
        "CAST(" + " OR ".join(f"contains(card_text, '{w}')" for w in words) + f" AS TINYINT) AS {name}"
        for name, words in N.AMENITIES.items()
    )
    return rf"""
pc_a AS (
  SELECT *, regexp_extract(price_raw, '[0-9.]+') AS p_num, lower(price_raw) AS p_low,
         lower(area_raw) AS a_low, regexp_replace(lower(area_raw), '[^0-9.]', '', 'g') AS a_clean
  FROM {source}
),
pc_b AS (
  SELECT *, regexp_full_match(p_num, '[0-9]+\.?[0-9]*|\.[0-9]+') AS p_ok,
         regexp_full_match(a_clean, '[0-9]+\.?[0-9]*|\.[0-9]+') AS a_ok FROM pc_a
),
pc_c AS (
  SELECT ingest_seq, href, coalesce(title, '') AS title,
    CASE WHEN starts_with(href, 'http') THEN href ELSE 'https://www.homefinder.example' || href END AS url,
    {_CITY_SQL} AS city,
    CASE WHEN location IS NULL OR location = '' THEN 'Unknown' ELSE location END AS location,
    CASE WHEN p_ok THEN TRY_CAST(trunc(CAST(p_num AS DOUBLE) * CASE WHEN contains(p_low, 'cr') THEN 1e7
         WHEN contains(p_low, 'l') THEN 1e5 ELSE 1 END) AS BIGINT) END AS price,
    coalesce(p_num <> '' AND NOT p_ok, false) AS price_malformed,
    price_raw,
    CASE WHEN a_ok THEN CASE WHEN contains(a_low, 'sq.m') OR contains(a_low, 'sqm')
         THEN CAST(a_clean AS DOUBLE) * 10.764 ELSE CAST(a_clean AS DOUBLE) END END AS area_sqft,
    coalesce(a_clean <> '' AND NOT a_ok, false) AS area_malformed,
    coalesce(area_raw, '') AS area_raw,
    {_count_sql(f'([0-9]+){_WS}*bhk')} AS bedrooms,
    {_count_sql(f'([0-9]+){_WS}*bath')} AS bathrooms,
    {_count_sql(f'([0-9]+){_WS}*balcon')} AS balcony,
    CASE WHEN contains(card_text, 'villa') OR contains(card_text, 'house') THEN 'Independent House'
         WHEN contains(card_text, 'plot') THEN 'Plot'
         WHEN contains(card_text, 'builder floor') THEN 'Builder Floor' ELSE 'Apartment' END AS prop_type,
    CASE WHEN contains(card_text, 'semi') AND contains(card_text, 'furnished') THEN 'Semi-Furnished'
         WHEN contains(card_text, 'fully') AND contains(card_text, 'furnished') THEN 'Fully-Furnished'
         WHEN contains(card_text, 'unfurnished') THEN 'Unfurnished' ELSE 'Unknown' END AS furnished,
    CASE {" ".join(f"WHEN contains(card_text, '{d} facing') THEN '{label}'" for d, label in N.FACINGS)}
         ELSE 'Unknown' END AS facing,
    {_count_sql(f'([0-9]+)(?:st|nd|rd|th)?{_WS}*floor')} AS floor,
    {flags},
    fetched_at AS scraped_at
  FROM pc_b
),
pc AS (
  SELECT *,
    CASE WHEN href IS NULL THEN 'no_link' WHEN price_malformed THEN 'price_malformed'
         WHEN price IS NULL THEN 'no_price' WHEN price = 0 THEN 'zero_price'
         WHEN area_malformed THEN 'area_malformed'
         WHEN bedrooms IS NULL OR bedrooms > 127 THEN 'bedrooms_overflow'
         WHEN bathrooms IS NULL OR bathrooms > 127 THEN 'bathrooms_overflow'
         WHEN balcony IS NULL OR balcony > 127 THEN 'balcony_overflow'
         WHEN floor IS NULL OR floor > 32767 THEN 'floor_overflow' END AS reject_reason,
    md5(lower({_STRIP.format(x="title")}) || '|' || coalesce(CAST(price AS VARCHAR), 'None') || '|'
        || coalesce(CAST(area_sqft AS VARCHAR), 'None') || '|' || lower({_STRIP.format(x="location")})) AS property_hash
  FROM pc_c
)"""


FIRST_SEEN_CTE = """
fs AS (
  SELECT property_hash, min(ingest_seq) AS ingest_seq, count(DISTINCT ingest_seq) AS copies
  FROM pc WHERE reject_reason IS NULL GROUP BY property_hash
),
cards_raw AS (
  SELECT DISTINCT pc.ingest_seq, title, url, city, location, price, price_raw, area_sqft, area_raw,
    TRY_CAST(bedrooms AS TINYINT) AS bedrooms, TRY_CAST(bathrooms AS TINYINT) AS bathrooms,
    TRY_CAST(balcony AS TINYINT) AS balcony, prop_type, furnished, facing, TRY_CAST(floor AS SMALLINT) AS floor,
    pooja_room, servant_room, store_room, pool, gym, lift, parking, vastu_compliant, pc.property_hash, scraped_at
  FROM pc JOIN fs ON pc.ingest_seq = fs.ingest_seq AND pc.property_hash = fs.property_hash
  WHERE pc.reject_reason IS NULL
)"""

_CARDS = "WITH " + parsed_cards_cte() + ","

CARD_ADMISSION_SQL = "WITH " + parsed_cards_cte() + """
SELECT DISTINCT ingest_seq, reject_reason IS NULL AS admitted, reject_reason FROM pc
"""

REJECTED_CARDS_REPORT_SQL = "WITH " + parsed_cards_cte() + """
, r AS (SELECT DISTINCT ingest_seq, city, reject_reason FROM pc WHERE reject_reason IS NOT NULL)
SELECT reject_reason, city, count(*) AS cards, min(ingest_seq) AS example_seq FROM r GROUP BY reject_reason, city
"""
