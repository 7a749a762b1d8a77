import pytest
from pyspark.sql import functions as F

from propsift.functions import normalize as N
from propsift.functions.text import python_float_text


def one(spark, value, fn, dtype="string"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(fn(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize("text,price,malformed", [
    ("1.2 Cr", 12000000, False),
    ("85 L", 8500000, False),
    ("₹1.2 Cr₹9142 per sqft", 12000000, False),
    ("1.13 Cr", 11299999, False),
    ("₹85,00,000", 85, False),
    ("5000 only", 500000000, False),
    ("Call for Price", None, False),
    ("Rs. 85 Lac", None, True),
    ("", None, False),
])
def test_price_parse(spark, text, price, malformed):
    got = one(spark, text, N.price_parse)
    assert (got.price, got.malformed) == (price, malformed)


@pytest.mark.parametrize("text,area,malformed", [
    ("1,500 sqft", 1500.0, False),
    ("1500 sq.ft", 1500.0, False),
    ("120 sq.m", 1291.6799999999998, False),
    ("200 sqyrd", 200.0, False),
    ("1200-1500 sqft", 12001500.0, False),
    ("Carpet Area", None, False),
    ("1500 sq.ft.", None, True),
    ("120.5 sq.m", None, True),
    (None, None, False),
    ("", None, False),
])
def test_area_parse(spark, text, area, malformed):
    got = one(spark, text, N.area_parse)
    assert (got.area, got.malformed) == (area, malformed)


@pytest.mark.parametrize("text,fn,expected", [
    ("3 bhk 2 baths 1 balcony", N.bathrooms, 2),
    ("3 bhk 2 baths 1 balcony", N.bedrooms, 3),
    ("2.5 bhk", N.bedrooms, 5),
    ("bathroom 2", N.bathrooms, 0),
    ("bathroom3balcony2", N.balcony, 3),
    ("12th floor", N.floor_number, 12),
    ("17th floor out of 20", N.floor_number, 17),
    ("floor 3 out of 10", N.floor_number, 0),
    ("3 bhk", N.bedrooms, 3),
    ("penthouse", N.property_type, "Independent House"),
    ("builder floor on a corner plot", N.property_type, "Plot"),
    ("nice flat", N.property_type, "Apartment"),
    ("furnished", N.furnishing, "Unknown"),
    ("beautifully kept, unfurnished", N.furnishing, "Fully-Furnished"),
    ("semi-furnished", N.furnishing, "Semi-Furnished"),
    ("west facing, north-east facing", N.facing, "North-East"),
    ("north - east facing", N.facing, "East"),
    ("no direction", N.facing, "Unknown"),
])
def test_card_text_taggers(spark, text, fn, expected):
    assert one(spark, text, fn) == expected


@pytest.mark.parametrize("text,expected", [
    (None, 0),
    ("", 0),
    ("007 bhk", 7),
    ("9223372036854775807 bhk", 9223372036854775807),
    ("9223372036854775808 bhk", None),
    ("٣ bhk", 0),
])
def test_odd_counts(spark, text, expected):
    assert one(spark, text, N.bedrooms) == expected


@pytest.mark.parametrize("fn,keyword", [
    (N.bedrooms, "+bhk"), (N.bathrooms, "+bath"), (N.balcony, "+balcon"), (N.floor_number, "+floor"),
])
def test_a_count_runs_its_pattern_once(spark, fn, keyword):
    df = spark.range(1).selectExpr("CAST(id AS STRING) AS x").select(fn("x").alias("n"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count(keyword) == 1


def test_amenities(spark):
    df = spark.createDataFrame([("multistorey, swimming, elevator",)], "t string")
    row = df.select(*N.amenity_flags(F.col("t"))).first().asDict()
    assert row == {"pooja_room": 0, "servant_room": 0, "store_room": 1, "pool": 1,
                   "gym": 0, "lift": 1, "parking": 0, "vastu_compliant": 0}


@pytest.mark.parametrize("city,expected", [
    ("GURGAON", "Gurugram"),
    ("gurugram", "Gurugram"),
    ("noida extension", "Greater Noida West"),
    ("new delhi", "New Delhi"),
    ("delhi", "Delhi"),
    ("gurgaon ", "Gurgaon "),
    ("greater-noida", "Greater-Noida"),
    ("o'neil town", "O'Neil Town"),
    ("NOIDA", "Noida"),
])
def test_city_canonical(spark, city, expected):
    assert one(spark, city, N.city_canonical) == expected


@pytest.mark.parametrize("href,expected", [
    ("/propertyDetails/1", "https://www.homefinder.example/propertyDetails/1"),
    ("https://x.example/a", "https://x.example/a"),
    ("HTTP://x", "https://www.homefinder.exampleHTTP://x"),
    (None, None),
])
def test_url_absolute(spark, href, expected):
    assert one(spark, href, N.url_absolute) == expected


def test_python_float_text_matches_repr(spark):
    values = [1500.0, 12001500.0, 1291.6799999999998, 1e16, 1.2345e20, 1e-5, 0.00012, 0.5,
              123456789012345.6, 9999999999999998.0, 1e7, 0.001, -2.5e-7, 0.0, -0.0, 3.0e300]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(python_float_text("x").alias("y")).collect()]
    assert got == [repr(v) for v in values]


def test_fingerprint_text(spark):
    import hashlib
    df = spark.createDataFrame([(" Flat A ", 8500000, None, None)], "t string, p long, a double, l string")
    got = df.select(N.listing_fingerprint("t", "p", "a", N.default_location("l")).alias("h")).first().h
    assert got == hashlib.md5(b"flat a|8500000|None|unknown").hexdigest()
