"""Accuracy of price predictions, in rupees, from one aggregate pass each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propsift.operators import stats as S

CRORE = 10_000_000.0
RESIDUAL_BINS = 50


def scored(df: DataFrame, actual: str = "price", predicted: str = "predicted") -> DataFrame:
    return df.where(F.col(predicted).isNotNull())


def r2(df: DataFrame, actual: str = "price", predicted: str = "predicted") -> DataFrame:
    """1 - SSE / SST over rows with a prediction; null when SST is 0 or no rows."""
    d = scored(df, actual, predicted)
    err = F.col(actual) - F.col(predicted)
    return d.agg(
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.var_pop(actual) * F.count(F.lit(1)))).alias("r2"),
        F.count(F.lit(1)).alias("n"),
    ).select(F.when(F.col("n") > 0, F.col("r2")).alias("r2"), "n")


def mae(df: DataFrame, actual: str = "price", predicted: str = "predicted") -> DataFrame:
    d = scored(df, actual, predicted)
    return d.agg(F.avg(F.abs(F.col(actual) - F.col(predicted))).alias("mae"), F.count(F.lit(1)).alias("n"))


def mape(df: DataFrame, actual: str = "price", predicted: str = "predicted") -> DataFrame:
    d = scored(df, actual, predicted).where(F.col(actual) != 0)
    return d.agg(
        (F.avg(F.abs((F.col(actual) - F.col(predicted)) / F.col(actual))) * 100.0).alias("mape"),
        F.count(F.lit(1)).alias("n"),
    )


def all_metrics(df: DataFrame, actual: str = "price", predicted: str = "predicted") -> DataFrame:
    """r2, mae, mape and n in one pass (n counts rows with a prediction)."""
    d = scored(df, actual, predicted)
    err = F.col(actual) - F.col(predicted)
    nz = F.col(actual) != 0
    return d.agg(
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.var_pop(actual) * F.count(F.lit(1)))).alias("r2"),
        F.avg(F.abs(err)).alias("mae"),
        (F.avg(F.when(nz, F.abs(err / F.col(actual)))) * 100.0).alias("mape"),
        F.count(F.lit(1)).alias("n"),
    )


def actual_vs_predicted(df: DataFrame, actual: str = "price", predicted: str = "predicted") -> DataFrame:
    d = scored(df, actual, predicted)
    return d.select("ingest_seq", (F.col(actual) / CRORE).alias("actual_cr"), (F.col(predicted) / CRORE).alias("predicted_cr"))


def residuals(df: DataFrame, actual: str = "price", predicted: str = "predicted") -> DataFrame:
    return scored(df, actual, predicted).select((F.col(actual) - F.col(predicted)).alias("residual"))


def residual_histogram(df: DataFrame, bins: int = RESIDUAL_BINS) -> DataFrame:
    return S.histogram(residuals(df), "residual", bins)


def residual_density(df: DataFrame, points: int = 200) -> DataFrame:
    return S.kernel_density(residuals(df), "residual", points)
