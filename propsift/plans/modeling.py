"""Modelling jobs: encoding, split, price models, saved-model scoring and metrics.

Training jobs store a model with its lookups; scoring jobs take the folder of a
stored model and never fit one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propsift.operators import features as FE
from propsift.operators import metrics as ME
from propsift.operators import models as MO
from propsift.operators.cards import RAW_OUTPUT, admit, conform_raw, parse_cards
from propsift.operators.drift import feature_drift
from propsift.operators.enrich import enrich_columns
from propsift.operators.validate import split_valid, with_failures
from propsift.plans.clean import INTERIM_TO_PROCESSED_SQL
from propsift.plans.common import cards, interim, one_per_seq, processed, stored_lookup
from propsift.plans.market import density_sql, histogram_sql
from propsift.session import new_work_dir

LABEL_ENCODE_SQL = """
WITH kv AS (
  SELECT 'city' AS "column", coalesce(CAST(city AS VARCHAR), 'None') AS value FROM processed_listings
  UNION SELECT 'sector', coalesce(CAST(sector AS VARCHAR), 'None') FROM processed_listings
  UNION SELECT 'prop_type', coalesce(CAST(prop_type AS VARCHAR), 'None') FROM processed_listings
  UNION SELECT 'furnished', coalesce(CAST(furnished AS VARCHAR), 'None') FROM processed_listings
)
SELECT "column", value,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY value COLLATE "C") - 1 AS INTEGER) AS code
FROM kv
"""

LOG_TARGET_SQL = """
SELECT DISTINCT ingest_seq, ln(1 + price) AS label, exp(ln(1 + price)) - 1 AS price_back FROM processed_listings
"""

AREA_PER_ROOM_SQL = """
SELECT DISTINCT ingest_seq, CAST(area AS DOUBLE) / (bedrooms + bathrooms + 1) AS area_per_room FROM processed_listings
"""

LUXURY_SCORE_SQL = """
SELECT DISTINCT ingest_seq,
       CAST(coalesce(pooja_room, 0) + coalesce(servant_room, 0) + coalesce(store_room, 0)
            + coalesce(pool, 0) + coalesce(gym, 0) AS INTEGER) AS luxury_score
FROM processed_listings
"""

TARGET_ENCODE_SQL = """
WITH rates AS (
  SELECT sector, median(price_per_sqft) AS sector_avg_rate FROM processed_listings
  WHERE sector IS NOT NULL GROUP BY sector
)
SELECT DISTINCT p.ingest_seq, p.sector, r.sector_avg_rate
FROM processed_listings p LEFT JOIN rates r ON p.sector = r.sector
"""

CLOSED_FORM_SQL = """
WITH rates AS (
  SELECT sector, median(price_per_sqft) AS sector_avg_rate FROM processed_listings
  WHERE sector IS NOT NULL GROUP BY sector
),
scored AS (
  SELECT p.ingest_seq, p.price, p.area * r.sector_avg_rate AS predicted
  FROM processed_listings p LEFT JOIN rates r ON p.sector = r.sector
)
"""

METRIC_R2_SQL = CLOSED_FORM_SQL + """
SELECT CASE WHEN count(*) > 0 THEN 1 - sum((price - predicted) ^ 2) / nullif(var_pop(price) * count(*), 0) END AS r2,
       count(*) AS n
FROM scored WHERE predicted IS NOT NULL
"""

METRIC_MAE_SQL = CLOSED_FORM_SQL + """
SELECT avg(abs(price - predicted)) AS mae, count(*) AS n FROM scored WHERE predicted IS NOT NULL
"""

METRIC_MAPE_SQL = CLOSED_FORM_SQL + """
SELECT avg(abs((price - predicted) / price)) * 100 AS mape, count(*) AS n
FROM scored WHERE predicted IS NOT NULL AND price <> 0
"""

ACTUAL_VS_PREDICTED_SQL = CLOSED_FORM_SQL + """
SELECT DISTINCT ingest_seq, price / 1e7 AS actual_cr, predicted / 1e7 AS predicted_cr
FROM scored WHERE predicted IS NOT NULL
"""

HOLDOUT_SPLIT_SQL = """
SELECT DISTINCT ingest_seq,
       CAST(('0x' || substr(md5('42:' || CAST(ingest_seq AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2
         AS is_test
FROM processed_listings
"""

_RESIDUALS = "SELECT price - predicted AS x FROM scored WHERE predicted IS NOT NULL"
RESIDUAL_HISTOGRAM_SQL = CLOSED_FORM_SQL + ", " + histogram_sql(_RESIDUALS, bins="50")
RESIDUAL_DENSITY_SQL = CLOSED_FORM_SQL + ", " + density_sql(_RESIDUALS)

MODEL_COLUMNS = [
    "ingest_seq", "price", "city", "sector", "prop_type", "furnished", "area", "bedrooms", "bathrooms",
    "balcony", "floor", "pooja_room", "servant_room", "store_room", "pool", "gym", "price_per_sqft",
]


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return processed(spark, tables_dir, MODEL_COLUMNS)


# ---- features ---------------------------------------------------------------------

def label_encode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.label_dictionary(_listings(spark, tables_dir))


def log_target_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir, ["ingest_seq", "price"])
    label = FE.log_label(F.col("price"))
    return one_per_seq(p.select("ingest_seq", label.alias("label"), FE.from_log(label).alias("price_back")))


def area_per_room_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir, ["ingest_seq", "area", "bedrooms", "bathrooms"])
    return one_per_seq(p.select("ingest_seq", FE.area_per_room().alias("area_per_room")))


def luxury_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir, ["ingest_seq", *FE.LUXURY])
    return one_per_seq(p.select("ingest_seq", FE.luxury_score().alias("luxury_score")))


def holdout_split_job(spark: SparkSession, tables_dir: str, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    p = processed(spark, tables_dir, ["ingest_seq"])
    return one_per_seq(p.select("ingest_seq", FE.is_test("ingest_seq", seed, test_fraction).alias("is_test")))


def target_encode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir, ["ingest_seq", "sector", "price_per_sqft"])
    rates = stored_lookup(FE.sector_rates(p), "sector-rates")
    return one_per_seq(FE.attach_sector_rate(p.select("ingest_seq", "sector"), rates)).select(
        "ingest_seq", "sector", "sector_avg_rate"
    )


def feature_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the valid rows of the interim zone lie from the stored processed zone, per model feature and in price."""
    numbers = [c for c in MO.BASELINE_FEATURES if c not in FE.CATEGORICAL] + ["price"]
    columns = [*FE.CATEGORICAL, *numbers]
    valid = split_valid(with_failures(interim(spark, tables_dir)))[0]
    return feature_drift(processed(spark, tables_dir, columns), valid.select(*columns), FE.CATEGORICAL, numbers)


# ---- closed-form estimate and its metrics -------------------------------------------

def closed_form_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """price and area x sector median rate (rates fitted on all rows)."""
    p = processed(spark, tables_dir, ["ingest_seq", "price", "area", "sector", "price_per_sqft"])
    rated = FE.attach_sector_rate(p, stored_lookup(FE.sector_rates(p), "sector-rates"))
    return rated.select("ingest_seq", "price", (F.col("area") * F.col("sector_avg_rate")).alias("predicted"))


def metric_r2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ME.r2(closed_form_predictions(spark, tables_dir))


def metric_mae_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ME.mae(closed_form_predictions(spark, tables_dir))


def metric_mape_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ME.mape(closed_form_predictions(spark, tables_dir))


def actual_vs_predicted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_per_seq(ME.actual_vs_predicted(closed_form_predictions(spark, tables_dir)))


def residual_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ME.residual_histogram(closed_form_predictions(spark, tables_dir))


def residual_density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ME.residual_density(closed_form_predictions(spark, tables_dir))


# ---- trained models ---------------------------------------------------------------

class ModelRun:
    """One modelling run: shared codes and split, both models, saved under a folder.

    Models have their preset's number of trees unless ``trees`` is given.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, trees: int | None = None, out_dir: str | None = None,
                 seed: int = 42, test_fraction: float = 0.2):
        self.spark = spark
        self.out_dir = out_dir or new_work_dir(spark, "models")
        rows = one_per_seq(_listings(spark, tables_dir))
        self.rows = stored_lookup(rows.withColumn("is_test", FE.is_test("ingest_seq", seed, test_fraction)), "model-rows")
        self.train = self.rows.where(~F.col("is_test"))
        self.test = self.rows.where(F.col("is_test"))
        self.dictionary = stored_lookup(FE.label_dictionary(self.rows), "label-codes")
        self.trees = trees

    def _preset(self, preset: MO.BoostingParams) -> MO.BoostingParams:
        return preset if self.trees is None else preset.with_trees(self.trees)

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def baseline(self):
        """The stored baseline model and its predictions of the test rows."""
        trees = MO.fit(MO.baseline_frame(self.train, self.dictionary), MO.BASELINE_FEATURES, self._preset(MO.BASELINE))
        saved = MO.SavedModel(self.path("baseline"))
        saved.save(trees, self.dictionary)
        model, dictionary, _ = saved.load(self.spark)
        return model, MO.predict(model, MO.baseline_frame(self.test, dictionary), MO.BASELINE_FEATURES)

    def engineered(self):
        """The stored engineered model and its predictions of the test rows."""
        rates = stored_lookup(FE.sector_rates(self.train), "sector-rates")
        frame = MO.engineered_frame(self.train, self.dictionary, rates)
        trees = MO.fit(frame, MO.ENGINEERED_FEATURES, self._preset(MO.ENGINEERED))
        saved = MO.SavedModel(self.path("engineered"))
        saved.save(trees, self.dictionary, rates)
        return saved.load(self.spark, with_rates=True)[0], score_engineered(self.spark, self.path("engineered"), self.test)


def score_engineered(spark: SparkSession, model_path: str, rows: DataFrame) -> DataFrame:
    """ingest_seq, price and predicted of ``rows``, from a stored engineered model and its lookups alone.

    Categories unknown to the lookups get code -1, unknown sectors a rate of -1.
    """
    model, dictionary, rates = MO.SavedModel(model_path).load(spark, with_rates=True)
    return MO.predict(model, MO.engineered_frame(rows, dictionary, rates), MO.ENGINEERED_FEATURES)


def model_baseline_job(spark: SparkSession, tables_dir: str, trees: int | None = None) -> DataFrame:
    return ModelRun(spark, tables_dir, trees).baseline()[1]


def model_engineered_job(spark: SparkSession, tables_dir: str, trees: int | None = None) -> DataFrame:
    return ModelRun(spark, tables_dir, trees).engineered()[1]


def model_score_job(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Held-out listings scored with the model stored at ``model_path``."""
    test = one_per_seq(_listings(spark, tables_dir)).where(FE.is_test())
    return score_engineered(spark, model_path, test).select("ingest_seq", "predicted")


def unpriced_estimates_job(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Estimated prices of adverts that state none ("Call for Price").

    A card counts if nothing but its missing price keeps it out of the raw zone,
    and if its enriched listing has an area and breaks no quality rule apart from
    those on price and rate.  Its model comes from ``model_path``.
    """
    parsed = parse_cards(cards(spark, tables_dir))
    unpriced = F.col("price").isNull() & ~F.col("price_malformed")
    as_if_priced = admit(parsed.withColumn("unpriced", unpriced).withColumn("price", F.coalesce("price", F.lit(1))))
    keep = F.when(F.col("unpriced") & F.col("admitted"), F.col("ingest_seq")).alias("ingest_seq")
    listing = [keep if c == "ingest_seq" else F.lit(None).cast("bigint").alias(c) if c == "price"
               else F.lit("").alias(c) if c == "property_hash" else F.col(c) for c in RAW_OUTPUT]
    # Grouping by the key drops other cards without a filter on the parse, which would run it twice.
    rows = stored_lookup(conform_raw(one_per_seq(as_if_priced.select(*listing))), "unpriced-cards")
    checked = with_failures(enrich_columns(rows.where(F.col("ingest_seq").isNotNull())))
    other = F.filter("failures", lambda f: ~f["column"].isin("price", "price_per_sqft"))
    fit = stored_lookup(checked.where(F.col("area").isNotNull() & (F.size(other) == 0)).drop("failures"), "unpriced-listings")
    predicted = score_engineered(spark, model_path, fit).select("ingest_seq", "predicted")
    return fit.select("ingest_seq", "city", "sector", "area").join(predicted, "ingest_seq")


def label_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category codes of every listing, and the texts read back from codes and dictionary."""
    p = one_per_seq(processed(spark, tables_dir, ["ingest_seq", *FE.CATEGORICAL]))
    dictionary = stored_lookup(FE.label_dictionary(p), "label-codes")
    codes = FE.encode(p, dictionary).select("ingest_seq", *[f"{c}_code" for c in FE.CATEGORICAL])
    return FE.decode(codes, dictionary)


def top_features_ranked(imp: DataFrame, k: int = 10) -> DataFrame:
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return imp.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank")).where(F.col("rank") <= k)


def top_features_job(spark: SparkSession, tables_dir: str, trees: int | None = None) -> DataFrame:
    model, _ = ModelRun(spark, tables_dir, trees).baseline()
    return top_features_ranked(MO.importances(spark, model, MO.BASELINE_FEATURES))


def comparison(baseline_pred: DataFrame, engineered_pred: DataFrame) -> DataFrame:
    b = ME.all_metrics(baseline_pred).select(F.lit("baseline").alias("model"), "*")
    e = ME.all_metrics(engineered_pred).select(F.lit("engineered").alias("model"), "*")
    return b.unionByName(e)


def model_comparison_job(spark: SparkSession, tables_dir: str, trees: int | None = None) -> DataFrame:
    run = ModelRun(spark, tables_dir, trees)
    return comparison(run.baseline()[1], run.engineered()[1])


def train_and_evaluate_job(spark: SparkSession, tables_dir: str, trees: int | None = None) -> DataFrame:
    """Both models on one split, saved with lookups; test predictions from the
    saved engineered model, baseline top features and the comparison written."""
    run = ModelRun(spark, tables_dir, trees)
    base_model, base_pred = run.baseline()
    _, eng_pred = run.engineered()
    preds = base_pred.select("ingest_seq", "price", F.col("predicted").alias("baseline_predicted")).join(
        eng_pred.select("ingest_seq", F.col("predicted").alias("engineered_predicted")), "ingest_seq"
    )
    preds.write.parquet(os.path.join(run.out_dir, "test_predictions"))
    top = top_features_ranked(MO.importances(spark, base_model, MO.BASELINE_FEATURES))
    top.write.parquet(os.path.join(run.out_dir, "top_features"))
    report = comparison(base_pred, eng_pred)
    report.write.parquet(os.path.join(run.out_dir, "comparison"))
    return spark.read.parquet(os.path.join(run.out_dir, "comparison"))


LABEL_DECODE_SQL = "WITH codes AS (" + LABEL_ENCODE_SQL + """)
SELECT DISTINCT p.ingest_seq, c.code AS city_code, s.code AS sector_code, t.code AS prop_type_code,
       f.code AS furnished_code, c.value AS city, s.value AS sector, t.value AS prop_type, f.value AS furnished
FROM processed_listings p
JOIN codes c ON c."column" = 'city' AND c.value = coalesce(p.city, 'None')
JOIN codes s ON s."column" = 'sector' AND s.value = coalesce(p.sector, 'None')
JOIN codes t ON t."column" = 'prop_type' AND t.value = coalesce(p.prop_type, 'None')
JOIN codes f ON f."column" = 'furnished' AND f.value = coalesce(p.furnished, 'None')
"""

_TEXTS = "city, sector, prop_type, furnished"
_NUMBERS = "area, bedrooms, bathrooms, balcony, floor, pooja_room, servant_room, store_room, price"


def _long(columns: str, kind: str, table: str, old: int) -> str:
    names = columns.split(", ")
    cells = ", ".join(f"{{'feature': '{c}', 'v': CAST({c} AS {kind})}}" for c in names)
    return f"SELECT c.feature, c.v, {old} AS old FROM (SELECT unnest([{cells}]) AS c FROM {table})"


FEATURE_DRIFT_SQL = f"""
WITH fresh AS ({INTERIM_TO_PROCESSED_SQL}),
size AS (SELECT nullif((SELECT count(*) FROM processed_listings), 0) AS o, nullif((SELECT count(*) FROM fresh), 0) AS n),
texts AS ({_long(_TEXTS, "VARCHAR", "processed_listings", 1)} UNION ALL {_long(_TEXTS, "VARCHAR", "fresh", 0)}),
numbers AS ({_long(_NUMBERS, "DOUBLE", "processed_listings", 1)} UNION ALL {_long(_NUMBERS, "DOUBLE", "fresh", 0)}),
t AS (SELECT feature, v, sum(old) AS o, sum(1 - old) AS n FROM texts GROUP BY feature, v),
c AS (SELECT feature, v, sum(old) AS o, sum(1 - old) AS n FROM numbers WHERE v IS NOT NULL GROUP BY feature, v),
r AS (SELECT feature, min(v) AS low, max(v) AS high FROM c WHERE o > 0 GROUP BY feature),
k AS (SELECT feature, v, n, sum(o) OVER w AS o_upto, sum(n) OVER w AS n_upto FROM c WINDOW w AS (PARTITION BY feature ORDER BY v))
SELECT feature, sum(abs(t.o / size.o - t.n / size.n)) / 2 AS distance,
       sum(CASE WHEN t.o = 0 THEN t.n ELSE 0 END) / any_value(size.n) AS unseen_share
FROM t, size GROUP BY feature
UNION ALL
SELECT k.feature, max(abs(k.o_upto / size.o - k.n_upto / size.n)),
       sum(CASE WHEN k.v < r.low OR k.v > r.high THEN k.n ELSE 0 END) / any_value(size.n)
FROM k JOIN r USING (feature), size GROUP BY k.feature
"""
