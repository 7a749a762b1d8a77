"""Feature effects and drift against brute force, on made-up rows."""

import random

import numpy as np
import pytest

from propsift.operators.drift import feature_drift
from propsift.operators.effects import feature_effects

SCHEMA = "g string, h string, a double, b double, twin double, still double, y double"


def made_up(n, seed, noise):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        g, h = rng.choice(["p", "p", "p", "q", None]), rng.choice("stuvw")
        a, b = rng.randrange(500, 3000) * 1.0, rng.randrange(5) * 1.0
        shift = {"p": 3, "q": 9, None: -4}[g] + ord(h)
        rows.append((g, h, a, b, 2 * b + 1, float(ord(h)), shift + 0.001 * a - 0.2 * b + rng.gauss(0, noise)))
    return rows


def test_effects_equal_regression_with_group_constants(spark):
    rows = made_up(200, 1, 0.5) + [("alone", "z", 9e5, 40.0, 81.0, 1.0, 77.0)]
    groups = sorted({r[:2] for r in rows}, key=str)
    x = np.array([[r[2], r[3], *[float(r[:2] == g) for g in groups]] for r in rows])
    y = np.array([r[6] for r in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    variance = ((y - x @ beta) ** 2).sum() / (len(rows) - x.shape[1])
    errors = np.sqrt(variance * np.diag(np.linalg.inv(x.T @ x)))
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.feature: r for r in feature_effects(table, ["g", "h"], ["a", "b", "still"], "y").collect()}
    for i, name in enumerate("ab"):
        assert got[name].effect == pytest.approx(beta[i], rel=1e-7)
        assert got[name].std_error == pytest.approx(errors[i], rel=1e-6)
    assert got["still"].effect is None and got["still"].std_error is None


def test_undetermined_and_exact_effects(spark):
    table = spark.createDataFrame(made_up(60, 2, 0), SCHEMA)
    got = {r.feature: tuple(r)[1:] for r in feature_effects(table, ["g", "h"], ["a", "b", "twin"], "y").collect()}
    assert got["a"] == (pytest.approx(0.001), pytest.approx(0, abs=1e-12))
    assert got["b"] == got["twin"] == (None, None)
    for few in (table.limit(0), table.limit(1)):
        assert [tuple(r) for r in feature_effects(few, ["g", "h"], ["a"], "y").collect()] == [("a", None, None)]


def test_drift_equals_brute_force(spark):
    rng = random.Random(4)
    old = [(rng.choice(["u", "v", None]), float(rng.randrange(50))) for _ in range(300)]
    new = [(rng.choice(["u", "w", None, "None"]), rng.choice([None, float(rng.randrange(-5, 70))])) for _ in range(170)]

    def share(rows, test):
        return sum(map(test, rows)) / len(rows)

    texts = {r[0] for r in old + new}
    numbers = {r[1] for r in old + new} - {None}
    text_gap = sum(abs(share(old, lambda r: r[0] == t) - share(new, lambda r: r[0] == t)) for t in texts) / 2
    number_gap = max(abs(share(old, lambda r: r[1] <= x) - share(new, lambda r: r[1] is not None and r[1] <= x)) for x in numbers)
    low, high = min(r[1] for r in old), max(r[1] for r in old)
    want = {
        "t": (text_gap, share(new, lambda r: r[0] in ("w", "None"))),
        "x": (number_gap, share(new, lambda r: r[1] is not None and not low <= r[1] <= high)),
    }
    a, b = (spark.createDataFrame(rows, "t string, x double") for rows in (old, new))
    got = {r.feature: tuple(r)[1:] for r in feature_drift(a, b, ["t"], ["x"]).collect()}
    assert got == {k: pytest.approx(v) for k, v in want.items()}
    assert {tuple(r)[1:] for r in feature_drift(a, a, ["t"], ["x"]).collect()} == {(0.0, 0.0)}
    for pair in ((a, b.limit(0)), (a.limit(0), b), (a.limit(0), b.limit(0))):
        assert sorted(map(tuple, feature_drift(*pair, ["t"], ["x"]).collect())) == [("t", None, None), ("x", None, None)]
