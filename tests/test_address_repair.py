from propsift.functions.address import resolve_location, with_location
from propsift.functions.repair import quoted_rate, repair_area_rate

D = "Independent/Authority"

ADDRESS_CASES = [
    ("3 BHK in Sector 115, Noida", None, D, "Sector 115", "Noida"),
    ("Villa in DLF Phase 2, Gurgaon", None, D, "DLF Phase 2", "Gurgaon"),
    ("3 BHK in Elm Court, Sector 43, Noida", "/x-Sector-9-in-Noida", "Elm Court", "Sector 43", "Noida"),
    ("Flat in Elm Flats, sec-70a, Gurgaon", None, D, "Sector 70a", "Gurgaon"),
    ("Flat in Sec 5, Sector 9, Noida", None, "Sec 5", "Sector 9", "Noida"),
    ("Flat in Dwarka Sector 10, New Delhi", None, "Dwarka", "Sector 10", "New Delhi"),
    ("Flat in Sector 43Noida", None, D, "Sector 43N", "Sector 43Noida"),
    ("Flat in Elm Court, Sohna Road, Gurgaon", "/x-Sector-48-in-Gurgaon", D, "Sector 48", "Gurgaon"),
    ("Flat in Elm Court, sohna road, Gurgaon", None, "Elm Court", "sohna road", "Gurgaon"),
    ("Flat in Dwarka, MG Road, Delhi", None, "Dwarka", "MG Road", "Delhi"),
    ("Flat in Dwarka, Block B, Delhi", None, D, "Dwarka", "Delhi"),
    ("Flat in Elm Court, Indirapuram, Ghaziabad", None, "Elm Court", "Indirapuram", "Ghaziabad"),
    ("Flat in Elm Court, NIT, Faridabad", None, D, None, "Faridabad"),
    ("Move in now IN Noida", None, D, None, "Noida"),
    ("", "/x-Sector-9-in-Noida", D, "Sector 9", "NCR"),
    (None, "/x-Sector-9-in-Noida", D, None, "NCR"),
]


def test_resolve_location(spark):
    df = spark.createDataFrame([(t, u) for t, u, *_ in ADDRESS_CASES], "title string, url string")
    got = df.select(resolve_location("title", "url").alias("r")).select("r.*").collect()
    for (t, u, so, se, lo), row in zip(ADDRESS_CASES, got):
        assert (row.society_name, row.sector, row.locality) == (so, se, lo), t


def test_staged_and_single_expression_agree(spark):
    df = spark.createDataFrame([(t, u) for t, u, *_ in ADDRESS_CASES], "title string, url string")
    one = [tuple(r) for r in df.select(resolve_location("title", "url").alias("r")).select("r.*").collect()]
    staged = [tuple(r) for r in with_location(df, out="r").select("r.*").collect()]
    assert one == staged


REPAIR_CASES = [
    (9000000, "₹6000 per sqft", "Flat", None, 6000, 1500),
    (9000000, "₹6000 per sqft", "1400 Sq-ft Flat", 50, 6000, 1400),
    (9000000, "₹6000 per sqft", "Flat", 50, 6000, 50),
    (9000000, "₹6,000 per sqft", "Flat", 1500, None, 1500),
    (9000000, "₹90 Lac", "1,500 Sq-ft Flat", None, None, 500),
    (9000000, "₹0 per sqft", "Flat", None, 0, None),
    (2001000, "₹2000 per sqft", "Flat", 0, 2000, 1000),
    (36000000, "₹180000 per sqft", "Plot", None, 20000, 1800),
    (20000000, "₹100000 per sqft", "Plot", 200, 100000, 200),
    (90000000, "₹180000 per sqft", "Plot", 500, 180000, 500),
]


def test_repair(spark):
    df = spark.createDataFrame([(p, r, t, float(a) if a is not None else None) for p, r, t, a, *_ in REPAIR_CASES],
                               "price long, price_raw string, title string, area double")
    out = df.select(repair_area_rate("area", "price", "title", quoted_rate("price_raw")).alias("x")).select("x.*")
    for case, row in zip(REPAIR_CASES, out.collect()):
        assert (row.price_per_sqft, row.area) == (case[4], case[5]), case
