"""Boosted-tree price models on log price, with saved models and lookups.

A model is fitted in one task on at most ``MOST_TRAINING_ROWS`` rows, which a
seeded hash draws from all training rows.  Scoring runs over every row, in Arrow
batches, with the trees sent along.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propsift.operators.boosting import Trees, boost

from propsift.operators.features import (
    CATEGORICAL, UNSEEN_RATE, area_per_room, attach_sector_rate, encode, from_log, log_label, luxury_score, split_hash,
)

# A fit draws at most about this many rows; all of them where there are fewer.
MOST_TRAINING_ROWS = 50_000

TREES = T.StructType([
    T.StructField("tree", T.IntegerType()), T.StructField("base", T.DoubleType()),
    T.StructField("feature", T.ArrayType(T.IntegerType())), T.StructField("cut", T.ArrayType(T.DoubleType())),
    T.StructField("gain", T.ArrayType(T.DoubleType())), T.StructField("leaf", T.ArrayType(T.DoubleType())),
])


@dataclass(frozen=True)
class BoostingParams:
    trees: int
    depth: int
    learning_rate: float
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    seed: int = 42

    def with_trees(self, trees: int) -> "BoostingParams":
        return replace(self, trees=trees)


# Presets of the two price models.
BASELINE = BoostingParams(trees=1000, depth=7, learning_rate=0.05)
ENGINEERED = BoostingParams(trees=1000, depth=6, learning_rate=0.03)

BASELINE_FEATURES = [
    "city", "sector", "prop_type", "furnished",
    "area", "bedrooms", "bathrooms", "balcony", "floor", "pooja_room", "servant_room", "store_room",
]
ENGINEERED_FEATURES = [
    "city", "prop_type", "furnished",
    "area", "bedrooms", "bathrooms", "balcony", "floor", "sector_avg_rate", "area_per_room", "luxury_score",
]


def _feature_column(name: str) -> str:
    return f"{name}_code" if name in CATEGORICAL else name


def baseline_frame(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    enc = encode(df, dictionary, ["city", "sector", "prop_type", "furnished"])
    return enc.select("ingest_seq", "price", *[F.col(_feature_column(f)).cast("double").alias(f) for f in BASELINE_FEATURES])


def engineered_frame(df: DataFrame, dictionary: DataFrame, rates: DataFrame) -> DataFrame:
    enc = encode(df, dictionary, ["city", "prop_type", "furnished"])
    enc = attach_sector_rate(enc, rates).withColumns({
        "sector_avg_rate": F.coalesce(F.col("sector_avg_rate"), F.lit(UNSEEN_RATE)),
        "area_per_room": area_per_room(),
        "luxury_score": luxury_score(),
    })
    return enc.select("ingest_seq", "price", *[F.col(_feature_column(f)).cast("double").alias(f) for f in ENGINEERED_FEATURES])


def fit(train: DataFrame, features: list[str], params: BoostingParams, most_rows: int = MOST_TRAINING_ROWS) -> DataFrame:
    """The trees of a model of log(1 + price), one row each.

    Rows without a price, or with a price of -1 or less, teach nothing.
    """
    rows = train.select("ingest_seq", log_label(F.col("price")).alias("label"), *features)
    rows = rows.where(F.col("label").isNotNull() & ~F.isnan("label"))
    n = rows.count()
    if n == 0:
        raise ValueError("no priced rows to fit a model on")
    share = most_rows / n
    if share < 1:
        rows = rows.where(split_hash(F.col("ingest_seq"), params.seed + 1) < share)

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("ingest_seq", kind="stable")
        model = boost(part[features].to_numpy(dtype=float), part["label"].to_numpy(), params.trees, params.depth,
                      params.learning_rate, params.row_sampling, params.feature_sampling, params.seed)
        return pd.DataFrame({
            "tree": np.arange(params.trees, dtype=np.int32), "base": model.base,
            "feature": list(model.feature.astype(np.int32)), "cut": list(model.cut),
            "gain": list(model.gain), "leaf": list(model.leaf),
        })

    return rows.groupBy().applyInPandas(run, TREES)


def load_trees(stored: DataFrame) -> Trees:
    """The trees of a stored model; their number and depth bound its size."""
    table = stored.orderBy("tree").toPandas()
    stack = {c: np.stack(table[c].to_list()) for c in ("feature", "cut", "gain", "leaf")}
    return Trees(float(table["base"].iloc[0]), **stack)


def predict(model: Trees, rows: DataFrame, features: list[str]) -> DataFrame:
    """ingest_seq, price and predicted price in rupees."""

    @F.pandas_udf("double")
    def log_price(x: pd.DataFrame) -> pd.Series:
        return pd.Series(model.predict(x.to_numpy(dtype=float)))

    return rows.select("ingest_seq", "price", from_log(log_price(F.struct(*features))).alias("predicted"))


def importances(spark: SparkSession, model: Trees, features: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, model.importances(len(features)))], schema)


@dataclass
class SavedModel:
    """A fitted model with the lookups it needs, stored under one new folder."""

    path: str

    @property
    def trees_path(self) -> str:
        return os.path.join(self.path, "trees")

    @property
    def dictionary_path(self) -> str:
        return os.path.join(self.path, "codes")

    @property
    def rates_path(self) -> str:
        return os.path.join(self.path, "sector_rates")

    def save(self, trees: DataFrame, dictionary: DataFrame, rates: DataFrame | None = None) -> None:
        dictionary.write.parquet(self.dictionary_path)
        if rates is not None:
            rates.write.parquet(self.rates_path)
        trees.write.parquet(self.trees_path)

    def load(self, spark: SparkSession, with_rates: bool = False):
        """The model, its dictionary and, for models that use them, the sector rates."""
        model = load_trees(spark.read.schema(TREES).parquet(self.trees_path))
        rates = spark.read.parquet(self.rates_path) if with_rates else None
        return model, spark.read.parquet(self.dictionary_path), rates
