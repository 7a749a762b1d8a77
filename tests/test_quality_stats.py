"""Quality rules at their bounds, label codes, and statistics against brute force."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from propsift.operators import features as FE
from propsift.operators import stats as S
from propsift.operators.validate import failure_cases, rejection_reasons, split_valid, validation_summary, with_failures
from propsift.plans import market
from propsift.sources.schemas import INTERIM_LISTINGS

GOOD = dict(price=1_000_000, area=1000.0, price_per_sqft=5000.0, bedrooms=2, bathrooms=2, balcony=1,
            society_name="Elm Court", sector="Sector 5", locality="Noida")


def interim_rows(spark, variants):
    rows = []
    for i, v in enumerate(variants):
        r = {f.name: None for f in INTERIM_LISTINGS.fields}
        r.update(ingest_seq=i, floor=0, **{k: 0 for k in ["pooja_room", "servant_room", "store_room", "pool", "gym",
                                                          "lift", "parking", "vastu_compliant"]})
        r.update(GOOD)
        r.update(v)
        rows.append(tuple(r[f.name] for f in INTERIM_LISTINGS.fields))
    return spark.createDataFrame(rows, INTERIM_LISTINGS)


@pytest.mark.parametrize("column,ok,bad", [
    ("price", [500_000, 500_000_000], [499_999, 500_000_001]),
    ("area", [100.0, 10_000.0], [99.99, 10_000.01]),
    ("price_per_sqft", [1500.0, 50_000.0], [1499.0, 50_001.0]),
    ("bedrooms", [0, 15], [-1, 16]),
    ("bathrooms", [0, 15], [-1, 16]),
    ("balcony", [0, 10], [-1, 11]),
])
def test_range_bounds(spark, column, ok, bad):
    df = interim_rows(spark, [{column: v} for v in ok + bad])
    passed, _ = split_valid(with_failures(df))
    assert sorted(r.ingest_seq for r in passed.collect()) == [0, 1]


def test_nulls_lengths_and_counting(spark):
    df = interim_rows(spark, [
        {"sector": None},                       # passes: sector may be null
        {"price_per_sqft": None},               # fails not-null
        {"society_name": "X"},                  # fails min length
        {"area": 50.0, "balcony": 11},          # two failures, one row
        {"area": float("nan")},                 # NaN counts as null
        {},
        {},
    ])
    checked = with_failures(df)
    passed, quarantined = split_valid(checked)
    assert sorted(r.ingest_seq for r in passed.collect()) == [0, 5, 6]
    assert passed.count() + quarantined.count() == df.count()
    s = validation_summary(checked).first()
    assert (s.total_rows, s.valid_rows, s.dropped_rows) == (7, 3, 4)
    assert s.pct_dropped == pytest.approx(400 / 7)
    cases = {(r.ingest_seq, r.column): (r.check, r.failure_value) for r in failure_cases(checked).collect()}
    assert cases[(1, "price_per_sqft")] == ("not_null", None)
    assert cases[(2, "society_name")] == ("str_length", "X")
    assert cases[(3, "area")] == ("in_range", "50.0")
    assert cases[(3, "balcony")] == ("in_range", "11")
    assert cases[(4, "area")] == ("not_null", None)
    reasons = {r.column: (r.failures, r.example) for r in rejection_reasons(failure_cases(checked)).collect()}
    assert reasons["area"] == (2, "50.0")
    assert reasons["balcony"] == (1, "11")


def test_empty_validation(spark):
    df = interim_rows(spark, [{}]).limit(0)
    s = validation_summary(with_failures(df)).first()
    assert (s.total_rows, s.valid_rows, s.dropped_rows, s.pct_dropped) == (0, 0, 0, None)


def test_label_codes(spark):
    df = spark.createDataFrame([(None,), ("Sector 10",), ("Sector 2",), ("Sector 2",)], "sector string")
    d = FE.label_dictionary(df, ["sector"]).collect()
    assert sorted((r.value, r.code) for r in d) == [("None", 0), ("Sector 10", 1), ("Sector 2", 2)]


def test_median_interpolates(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", None)], "city string, r double")
    got = {r.city: (r.median_rate, r.n) for r in S.group_median(df, ["city"], "r").collect()}
    assert got == {"a": (2.5, 4), "b": (None, 0)}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = rng.lognormal(15, 1, 5001).round(0)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double").repartition(7)
    got = S.exact_quantiles(df, "x", [0.0, 0.25, 0.5, 0.75, 1.0], partitions=5)
    assert got == pytest.approx(list(np.quantile(vals, [0.0, 0.25, 0.5, 0.75, 1.0])), rel=1e-12)


def test_histogram_counts_sum_to_n(spark, mid_dir):
    h = market.price_histogram_job(spark, mid_dir).collect()
    n = spark.read.parquet(os.path.join(mid_dir, "processed_listings.parquet")).count()
    assert sum(r["count"] for r in h) == n
    assert sorted(r.bin for r in h) == list(range(1, len(h) + 1))


def test_constant_histogram(spark):
    df = spark.createDataFrame([(5.0,)] * 3, "x double")
    assert [tuple(r) for r in S.histogram(df, "x").collect()] == [(1, 4.5, 5.5, 3)]


def test_density_matches_numpy(spark):
    vals = np.array([1.0, 2.0, 2.0, 3.5, 10.0, 11.0])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = sorted((r.j, r.x, r.density) for r in S.kernel_density(df, "x", points=20).collect())
    h = vals.std(ddof=1) * len(vals) ** -0.2
    for j, x, d in got:
        want = np.exp(-(((x - vals) / h) ** 2) / 2).sum() / (len(vals) * h * math.sqrt(2 * math.pi))
        assert d == pytest.approx(want, rel=1e-12)
    assert S.kernel_density(df.limit(1), "x").count() == 0


def test_vif_matches_regression(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 3))
    x = np.column_stack([x, x[:, 0] * 2 + rng.normal(scale=0.1, size=300), np.zeros(300)])
    names = ["a", "b", "c", "d", "e"]
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], ", ".join(f"{n} double" for n in names))
    got = {r.feature: r.vif for r in S.variance_inflation(spark, df, names).collect()}
    for i, n in enumerate(names[:4]):
        others = np.delete(x[:, :4], i, axis=1)
        coef, *_ = np.linalg.lstsq(others, x[:, i], rcond=None)
        rss = ((x[:, i] - others @ coef) ** 2).sum()
        assert got[n] == pytest.approx((x[:, i] ** 2).sum() / rss, rel=1e-6)
    assert math.isinf(got["e"])
    exact = np.column_stack([x[:, 0], x[:, 1], x[:, 0] + x[:, 1]])
    df2 = spark.createDataFrame([tuple(map(float, r)) for r in exact], "a double, b double, c double")
    assert all(math.isinf(r.vif) for r in S.variance_inflation(spark, df2, ["a", "b", "c"]).collect())
    ranked = S.collinearity_ranking(S.variance_inflation(spark, df, names)).collect()
    assert [r.feature for r in ranked][0] == "e" and [r.rank for r in ranked] == [1, 2, 3, 4, 5]


def test_correlation_laws(spark, mid_dir):
    rows = market.correlation_matrix_job(spark, mid_dir).collect()
    m = {(r.feature_a, r.feature_b): r.corr for r in rows}
    assert len(m) == 25
    for (a, b), v in m.items():
        if v is not None:
            assert -1 <= v <= 1
            assert m[(b, a)] == pytest.approx(v)
    assert all(m[(f, f)] in (1.0, None) for f in S.FEATURES)


def test_bootstrap_interval_brackets_median(spark):
    rng = np.random.default_rng(11)
    rates = {"a": rng.integers(3000, 9000, 400), "b": rng.integers(8000, 20000, 40), "c": np.array([7000]),
             "big": rng.normal(10000, 2000, 30000).round(0)}
    rows = [(c, float(v)) for c, vs in rates.items() for v in vs]
    df = spark.createDataFrame(rows, "city string, r double")
    got = {r.city: r for r in S.bootstrap_median_interval(df, "city", "r", replicates=400).collect()}
    for city, vs in rates.items():
        boot = np.median(rng.choice(vs, size=(4000, len(vs)), replace=True), axis=1)
        lo_band = np.percentile(boot, [0.5, 5.0])
        hi_band = np.percentile(boot, [95.0, 99.5])
        r = got[city]
        assert r.low <= r.median_rate <= r.high
        assert lo_band[0] - 1e-9 <= r.low <= lo_band[1] + 1e-9, (city, r, lo_band)
        assert hi_band[0] - 1e-9 <= r.high <= hi_band[1] + 1e-9, (city, r, hi_band)


def test_capped_sample_exact_top_hashes(spark):
    rows = [("hot", i, float(i)) for i in range(20000)] + [("cold", i, float(i)) for i in range(30)]
    rows += [("hot", 5, 5.0)]  # a repeated row is a separate candidate
    rows += [(None, i, float(i)) for i in range(60)]
    df = spark.createDataFrame(rows, "city string, ingest_seq long, area double").repartition(6)
    got = S.capped_sample(df, "city", 50, 3, ["city", "ingest_seq"], ["ingest_seq"]).collect()
    ranked = (df.withColumn("u", S._uniform(F.lit(3), F.col("ingest_seq")))
              .orderBy("city", "u", "ingest_seq").collect())
    want = {}
    for r in ranked:
        want.setdefault(r.city, [])
        if len(want[r.city]) < 50:
            want[r.city].append(r.ingest_seq)
    assert sorted((r.city or "", r.ingest_seq) for r in got) == sorted((c or "", s) for c, v in want.items() for s in v)


def test_written_zone_reports_match_one_pass_reports(spark, mid_dir):
    import tempfile

    from propsift.operators.enrich import enrich_columns, enrich_summary
    from propsift.plans.clean import clean_raw_zone
    from propsift.plans.common import raw

    out = tempfile.mkdtemp(prefix="propsift-test-")
    r = raw(spark, mid_dir)
    paths = clean_raw_zone(spark, r, out)
    assert spark.read.parquet(paths["enrich_summary"]).collect() == enrich_summary(enrich_columns(r)).collect()
    interim_rows = spark.read.parquet(paths["interim"])
    assert (spark.read.parquet(paths["validation_summary"]).collect()
            == validation_summary(with_failures(interim_rows)).collect())
    direct = {tuple(x) for x in rejection_reasons(failure_cases(with_failures(interim_rows))).collect()}
    assert {tuple(x) for x in spark.read.parquet(paths["rejection_reasons"]).collect()} == direct
