"""Declared schemas of the stored tables and zones."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
B, SH, TS = T.ByteType(), T.ShortType(), T.TimestampNTZType()

AMENITY_COLUMNS = [
    "pooja_room", "servant_room", "store_room", "pool",
    "gym", "lift", "parking", "vastu_compliant",
]

CRAWL_TARGETS = T.StructType([
    T.StructField("city", S), T.StructField("city_rank", I),
    T.StructField("url_template", S), T.StructField("max_pages", I),
])

LISTING_PAGES = T.StructType([
    T.StructField("fetch_id", L), T.StructField("crawl_run", L), T.StructField("city", S),
    T.StructField("city_rank", I), T.StructField("page", I), T.StructField("url", S),
    T.StructField("html", S), T.StructField("fetched_at", TS),
])

LISTING_CARDS = T.StructType([
    T.StructField("ingest_seq", L), T.StructField("city", S), T.StructField("page", I),
    T.StructField("card_pos", I), T.StructField("href", S), T.StructField("title", S),
    T.StructField("price_raw", S), T.StructField("location", S), T.StructField("area_raw", S),
    T.StructField("card_text", S), T.StructField("fetched_at", TS),
])

# The 25 raw-zone columns, in order.
RAW_FIELDS = [
    ("title", S), ("url", S), ("city", S), ("location", S), ("price", L), ("price_raw", S),
    ("area_sqft", D), ("area_raw", S), ("bedrooms", B), ("bathrooms", B), ("balcony", B),
    ("prop_type", S), ("furnished", S), ("facing", S), ("floor", SH),
] + [(c, B) for c in AMENITY_COLUMNS] + [("property_hash", S), ("scraped_at", TS)]

RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

RAW_LISTINGS = T.StructType(
    [T.StructField("ingest_seq", L)] + [T.StructField(n, t) for n, t in RAW_FIELDS]
)

ADDRESS_FIELDS = [("society_name", S), ("sector", S), ("locality", S), ("price_per_sqft", D)]

INTERIM_LISTINGS = T.StructType(
    [T.StructField("ingest_seq", L)]
    + [T.StructField("area" if n == "area_sqft" else n, t) for n, t in RAW_FIELDS]
    + [T.StructField(n, t) for n, t in ADDRESS_FIELDS]
)

# Ruled columns and the types validation coerces them to.
RULED_TYPES = {
    "price": D, "area": D, "price_per_sqft": D,
    "bedrooms": L, "bathrooms": L, "balcony": L,
    "society_name": S, "sector": S, "locality": S,
}

PROCESSED_LISTINGS = T.StructType(
    [T.StructField(f.name, RULED_TYPES.get(f.name, f.dataType)) for f in INTERIM_LISTINGS.fields]
)

ZONE_SCHEMAS = {
    "crawl_targets": CRAWL_TARGETS,
    "listing_pages": LISTING_PAGES,
    "listing_cards": LISTING_CARDS,
    "raw_listings": RAW_LISTINGS,
    "interim_listings": INTERIM_LISTINGS,
    "processed_listings": PROCESSED_LISTINGS,
}
