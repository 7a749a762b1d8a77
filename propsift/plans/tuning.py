"""Choose the price model's settings by cross-validation over whole homes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propsift.operators import features as FE
from propsift.operators import metrics as ME
from propsift.operators import models as MO
from propsift.operators.adverts import same_home_groups
from propsift.plans.common import one_per_seq, processed, stored_lookup
from propsift.plans.modeling import MODEL_COLUMNS
from propsift.session import new_work_dir

DEPTHS = [6, 7]
LEARNING_RATES = [0.03, 0.05]


def fold_by_home(listings: DataFrame, folds: int) -> DataFrame:
    """``listings`` with a ``fold``, the same for all that advertise one home.

    The first and the last home are put apart, so no fold ever holds every home.
    """
    homes = same_home_groups(listings)
    first, last = homes.agg(F.min("home_id"), F.max("home_id")).first()
    if first == last:
        raise ValueError("cross-validation needs listings of at least two homes")
    home = F.col("home_id")
    fold = F.when(home == first, 0).when(home == last, 1).otherwise(F.pmod(F.xxhash64(home), F.lit(folds)))
    return listings.join(homes.select("ingest_seq", fold.cast("int").alias("fold")), "ingest_seq")


def _engineered(train: DataFrame, dictionary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored model rows of ``train`` and the sector medians they use."""
    rates = stored_lookup(FE.sector_rates(train), "sector-rates")
    return stored_lookup(MO.engineered_frame(train, dictionary, rates), "model-rows"), rates


def tune(listings: DataFrame, model_path: str, trees: int = 300, folds: int = 3) -> DataFrame:
    """Accuracy of every tree depth and learning rate, over predictions of all ``listings``.

    Each listing is predicted by a model that saw neither it nor another advert
    of its home, in the training rows or in the sector medians.  The setting with
    the smallest mean absolute error is fitted again on all listings and saved
    with its lookups at ``model_path``.
    """
    spark = listings.sparkSession
    rows = stored_lookup(fold_by_home(listings, folds), "folds")
    dictionary = stored_lookup(FE.label_dictionary(rows), "label-codes")
    settings = [replace(MO.ENGINEERED, trees=trees, depth=d, learning_rate=r) for d, r in product(DEPTHS, LEARNING_RATES)]
    frames = []
    for fold in range(folds):
        train, rates = _engineered(rows.where(F.col("fold") != fold), dictionary)
        frames.append((train, MO.engineered_frame(rows.where(F.col("fold") == fold), dictionary, rates)))

    def predictions(job: tuple[MO.BoostingParams, tuple[DataFrame, DataFrame]]) -> DataFrame:
        params, (train, test) = job
        model = MO.load_trees(stored_lookup(MO.fit(train, MO.ENGINEERED_FEATURES, params), "trees"))
        scored = MO.predict(model, test, MO.ENGINEERED_FEATURES)
        return stored_lookup(scored.withColumns({"max_depth": F.lit(params.depth), "learning_rate": F.lit(params.learning_rate)}), "predictions")

    # A fit is one task, so the fits are submitted side by side.
    with ThreadPoolExecutor(len(settings)) as pool:
        parts = list(pool.map(predictions, product(settings, frames)))
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    report = []
    for params in settings:
        own = scored.where((F.col("max_depth") == params.depth) & (F.col("learning_rate") == params.learning_rate))
        report.append((params, ME.all_metrics(own).first()))

    best = min(report, key=lambda r: (r[1].mae, r[0].depth, r[0].learning_rate))[0]
    train, rates = _engineered(rows, dictionary)
    MO.SavedModel(model_path).save(MO.fit(train, MO.ENGINEERED_FEATURES, best), dictionary, rates)
    return spark.createDataFrame(
        [(p.depth, p.learning_rate, m.r2, m.mae, m.mape, m.n, p == best) for p, m in report],
        "max_depth int, learning_rate double, r2 double, mae double, mape double, n bigint, chosen boolean",
    )


def model_tuning_job(spark: SparkSession, tables_dir: str, model_path: str | None = None, trees: int = 300) -> DataFrame:
    listings = one_per_seq(processed(spark, tables_dir, [*MODEL_COLUMNS, "url", "property_hash"]))
    return tune(listings, model_path or new_work_dir(spark, "tuned-model"), trees)
