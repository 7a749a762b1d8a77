"""The general operators on other tables' columns, against pandas brute force."""

import hashlib
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from propsift.functions.quality import Rules
from propsift.operators import features as FE
from propsift.operators import stats as S
from propsift.operators.validate import split_valid, with_failures


def table(spark, small_dir, name):
    return spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))


def test_rules_on_lineitem(spark, small_dir):
    li = table(spark, small_dir, "lineitem").select("l_orderkey", "l_quantity", "l_discount", "l_tax")
    rules = Rules(
        types={"l_quantity": T.DoubleType(), "l_discount": T.DoubleType(), "l_tax": T.DoubleType()},
        ranges={"l_quantity": (1, 40), "l_discount": (0.0, 0.05)},
        not_null=("l_quantity", "l_tax"),
        min_length={},
    )
    ok, bad = split_valid(with_failures(li, rules))
    pdf = pd.read_parquet(os.path.join(small_dir, "lineitem.parquet"))
    good = pdf.l_quantity.between(1, 40) & pdf.l_discount.between(0, 0.05) & pdf.l_tax.notna()
    assert ok.count() == int(good.sum())
    assert bad.count() == len(pdf) - int(good.sum())


def test_medians_codes_and_split_on_orders(spark, small_dir):
    orders = table(spark, small_dir, "orders")
    got = {r.o_orderpriority: r.median_rate for r in S.group_median(orders, ["o_orderpriority"], "o_totalprice").collect()}
    pdf = pd.read_parquet(os.path.join(small_dir, "orders.parquet"))
    want = pdf.groupby("o_orderpriority").o_totalprice.median().to_dict()
    assert got == pytest.approx(want)
    codes = FE.label_dictionary(orders, ["o_orderstatus"]).collect()
    values = sorted(pdf.o_orderstatus.astype(str).unique())
    assert sorted((r.value, r.code) for r in codes) == [(v, i) for i, v in enumerate(values)]
    share = orders.where(FE.is_test("o_orderkey")).count() / orders.count()
    assert 0.15 < share < 0.25
