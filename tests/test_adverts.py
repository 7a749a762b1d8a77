"""Price changes, comparables, same homes and city medians of a stream, on made-up adverts."""

import datetime
import random

import pytest

from propsift.operators import adverts as A
from propsift.operators.stats import group_median
from propsift.plans.common import raw
from propsift.streaming import rates
from propsift.plans.clean import raw_to_processed_job

DAY = datetime.datetime(2026, 1, 1)


def test_price_revisions_across_chunks(spark):
    prices = {"a": [80, 80, 60, 80], "b": [0, 5], "hot": [random.Random(3).randrange(3) for _ in range(400)]}
    rows, seq = [], 0
    for url, seen in prices.items():
        for price in seen:
            seq += 1
            rows.append((seq, url, price, DAY))
    table = spark.createDataFrame(rows * 2, "ingest_seq long, url string, price long, scraped_at timestamp_ntz").repartition(5)
    got = A.price_revisions(table, chunk=7).orderBy("ingest_seq").collect()
    want = [(r[0], r[1], b[2], r[2]) for b, r in zip(rows, rows[1:]) if b[1] == r[1] and b[2] != r[2]]
    assert [tuple(r)[:4] for r in got] == want
    assert [r.change_pct for r in got if r.url == "a"] == [-25, pytest.approx(100 / 3)]
    assert [r.change_pct for r in got if r.url == "b"] == [None]
    assert A.price_revisions(table.limit(0)).count() == 0


@pytest.mark.parametrize("k", [1, 4])
def test_comparables_equal_brute_force(spark, k):
    rng = random.Random(k)
    rows = [(i, f"u{i % 230}", float(i), rng.choice(["x", "x", "x", "y"]), rng.choice(["s", "s", "t", None]), "flat",
             float(rng.randrange(30)) / 2, float(rng.randrange(1, 99))) for i in range(300)]
    columns = "ingest_seq long, url string, price double, city string, sector string, prop_type string, area double, price_per_sqft double"
    got = {r.ingest_seq: r for r in A.comparable_estimates(spark.createDataFrame(rows + rows[:40], columns), k, chunk=5).collect()}
    adverts = rows[:230]
    assert set(got) == {r[0] for r in adverts}
    for r in adverts:
        others = sorted((abs(o[6] - r[6]), o[0], o[7]) for o in adverts if o[3:6] == r[3:6] and o[4] and o[0] != r[0])[:k]
        found = sorted(o[2] for o in others)
        assert got[r[0]].comparables == len(found)
        middle = (found[(len(found) - 1) // 2] + found[len(found) // 2]) / 2 if found else None
        assert got[r[0]].comparable_rate == middle
        assert got[r[0]].estimate == (middle and r[6] * middle)


def test_homes_equal_union_find(spark):
    rng = random.Random(5)
    rows = [(1, "A", "x"), (2, "B", "x"), (3, "B", "y"), (4, "C", "z")]
    rows += [(10 + i, f"chain{i // 2}", f"step{(i + 1) // 2}") for i in range(60)]
    rows += [(100 + i, "hot", f"own{i}") for i in range(300)] + [(500 + i, f"r{rng.randrange(80)}", f"q{rng.randrange(80)}") for i in range(60)]
    rows += [(900, None, None), (901, None, None), (902, "", ""), (903, "", "other")]
    home = {r[0]: r[0] for r in rows}

    def find(a):
        while home[a] != a:
            a = home[a]
        return a

    first = {}
    for seq, url, mark in rows:
        for value in (("u", url), ("h", mark)):
            if value[1] is not None:
                a, b = find(seq), find(first.setdefault(value, seq))
                home[max(a, b)] = min(a, b)
    want = {seq: find(seq) for seq in home}
    sizes = {h: list(want.values()).count(h) for h in want.values()}
    shuffled = rows * 2
    rng.shuffle(shuffled)
    got = A.same_home_groups(spark.createDataFrame(shuffled, "ingest_seq long, url string, property_hash string")).collect()
    assert {r.ingest_seq: r.home_id for r in got} == want and len(got) == len(want)
    assert all(r.home_rows == sizes[r.home_id] for r in got)


def test_stock_follows_adverts_day_by_day(spark):
    def at(day, hour=9):
        return datetime.datetime(2026, 1, day, hour)

    rows = [
        (1, "x", "a", 10.0, at(1)), (2, "x", "a", 30.0, at(3)), (3, "x", "a", 20.0, at(3)),  # equal times: the later row counts
        (4, "x", "b", 40.0, at(2, 23)), (5, "x", "c", None, at(6)), (6, "y", "a", 5.0, at(2)), (7, "y", "a", 5.0, None),
    ]
    table = spark.createDataFrame(rows * 2, "ingest_seq long, city string, url string, price double, scraped_at timestamp_ntz")
    got = {(r.city, r.day.day): tuple(r)[2:] for r in A.market_stock(table).collect()}
    assert got == {
        ("x", 1): (1, 1, 0, 10.0), ("x", 2): (2, 1, 1, 25.0), ("x", 3): (1, 0, 1, 20.0), ("x", 4): (0, 0, 0, None),
        ("x", 5): (0, 0, 0, None), ("x", 6): (1, 1, 1, None), ("y", 2): (1, 1, 1, 5.0),
    }
    assert A.market_stock(table.limit(0)).count() == 0


class Stopped(rates.CityRates):
    """Fails inside its second batch, once the valid rows are written."""

    def __call__(self, batch, batch_id):
        if batch_id == 1:
            batch.limit(3).write.parquet(self.path("processed", batch_id))
            raise RuntimeError("stopped")
        super().__call__(batch, batch_id)


@pytest.mark.parametrize("files", [3, 7])
def test_city_medians_of_a_stopped_stream(spark, mid_dir, tmp_path, files):
    source = str(tmp_path / "landing")
    raw(spark, mid_dir).repartition(files).write.parquet(source)
    with pytest.raises(Exception, match="stopped"):
        rates.run_city_rates(spark, source, Stopped(spark, str(tmp_path / "out")), 1)
    hook = rates.CityRates(spark, str(tmp_path / "out"))
    got = rates.run_city_rates(spark, source, hook, 1)
    rows = raw_to_processed_job(spark, mid_dir)
    assert sorted(got.collect()) == sorted(group_median(rows, ["city"], "price_per_sqft").collect())
    assert spark.read.parquet(hook.path("processed")).count() == rows.count()
