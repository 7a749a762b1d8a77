"""Relist report over a raw zone built in the test: copies, nulls, a hot fingerprint."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from propsift.plans.ingest import listing_relist_gaps_job
from propsift.sources.schemas import RAW_LISTINGS


def _raw_zone(spark, rows):
    base = spark.createDataFrame(rows, "ingest_seq long, property_hash string, scraped_at timestamp_ntz")
    cols = [
        F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in RAW_LISTINGS.fields
    ]
    tables = tempfile.mkdtemp(prefix="propsift-test-")
    base.select(*cols).write.parquet(os.path.join(tables, "raw_listings.parquet"))
    return tables


def test_relist_gaps_against_hand_counts(spark):
    t = dt.datetime
    rows = [
        (1, "a" * 32, t(2024, 1, 1, 23, 30)),
        (1, "a" * 32, t(2024, 1, 1, 23, 30)),  # the same ingest stored twice
        (2, "a" * 32, t(2024, 1, 2, 0, 10)),
        (3, "b" * 32, t(2024, 1, 5)),
        (3, "b" * 32, t(2024, 1, 5)),
        (4, "c" * 32, t(2024, 1, 1)),
        (5, "c" * 32, t(2024, 3, 1)),
        (6, "c" * 32, None),
        (7, None, t(2024, 1, 1)),
        (8, None, t(2024, 2, 1)),
    ]
    # one fingerprint holding most of the rows
    rows += [(100 + i, "h" * 32, t(2024, 1, 1) + dt.timedelta(days=i)) for i in range(50)]
    rows += [(100 + i, "h" * 32, t(2024, 1, 1) + dt.timedelta(days=i)) for i in range(0, 50, 5)]
    got = {r.property_hash: r for r in listing_relist_gaps_job(spark, _raw_zone(spark, rows)).collect()}
    assert set(got) == {"a" * 32, "c" * 32, "h" * 32}
    a, c, h = got["a" * 32], got["c" * 32], got["h" * 32]
    assert (a.sightings, a.days_listed) == (2, 1)
    assert (a.first_seen, a.last_seen) == (t(2024, 1, 1, 23, 30), t(2024, 1, 2, 0, 10))
    assert (c.sightings, c.first_seen, c.last_seen, c.days_listed) == (3, t(2024, 1, 1), t(2024, 3, 1), 60)
    assert (h.sightings, h.days_listed) == (50, 49)


def test_relist_gaps_matches_brute_force(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "raw_listings.parquet")).select(
        "ingest_seq", "property_hash", "scraped_at"
    )
    seen: dict[str, dict[int, dt.datetime]] = {}
    for r in raw.collect():
        if r.property_hash is not None:
            seen.setdefault(r.property_hash, {})[r.ingest_seq] = r.scraped_at
    want = {}
    for h, by_seq in seen.items():
        if len(by_seq) > 1:
            times = [x for x in by_seq.values() if x is not None]
            want[h] = (len(by_seq), min(times), max(times), (max(times).date() - min(times).date()).days)
    got = {
        r.property_hash: (r.sightings, r.first_seen, r.last_seen, r.days_listed)
        for r in listing_relist_gaps_job(spark, small_dir).collect()
    }
    assert got == want
