"""How far the features of new listings lie from those of stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propsift.sources.zones import stored_lookup


def feature_drift(stored: DataFrame, new: DataFrame, texts: list[str], numbers: list[str]) -> DataFrame:
    """feature, distance and unseen_share, one row per column of ``texts`` and ``numbers``.

    ``distance`` is the total variation between the shares of each text, and the
    largest gap between the cumulative shares of a number.  ``unseen_share`` is
    the share of new rows with a text that no stored row has, or a number outside
    the stored range.  Null is a text of its own; a null number is never below a
    value nor outside the range.  Both are null if either table is empty.

    Rows are counted per distinct value first.  The counts are then sorted over
    all tasks by feature and value, and each task adds up its own range.
    """
    def cells(rows: DataFrame, old: int) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("text"), F.lit(None).cast("double").alias("number")) for c in texts]
        pairs += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("text"), F.col(c).cast("double").alias("number")) for c in numbers]
        return rows.select(F.inline(F.array(*pairs)), F.lit(old).alias("old"), F.lit(1 - old).alias("new"))

    value = ["feature", "text", "number"]
    counts = cells(stored, 1).unionByName(cells(new, 0)).groupBy(*value).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    spread = stored_lookup(counts.repartitionByRange(*value).withColumn("part", F.spark_partition_id()), "value-counts")

    # One row per feature and task: what the tasks before it counted, and the feature's totals.
    whole = Window.partitionBy("feature")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    present = F.col("number").isNotNull()
    parts = spread.groupBy("feature", "part").agg(
        F.sum("old").alias("n_old"), F.sum("new").alias("n_new"),
        F.sum(F.when(present, F.col("old"))).alias("old_here"), F.sum(F.when(present, F.col("new"))).alias("new_here"),
        F.min(F.when(F.col("old") > 0, F.col("number"))).alias("low"), F.max(F.when(F.col("old") > 0, F.col("number"))).alias("high"),
    )
    parts = parts.select(
        "feature", "part",
        F.coalesce(F.sum("old_here").over(before), F.lit(0)).alias("old_before"),
        F.coalesce(F.sum("new_here").over(before), F.lit(0)).alias("new_before"),
        F.sum("n_old").over(whole).alias("n_old"), F.sum("n_new").over(whole).alias("n_new"),
        F.min("low").over(whole).alias("low"), F.max("high").over(whole).alias("high"),
    )
    upto = Window.partitionBy("feature", "part").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    placed = spread.join(parts, ["feature", "part"])

    def share(count: F.Column, side: str) -> F.Column:
        return F.try_divide(count, F.col(f"n_{side}"))

    def reached(side: str) -> F.Column:
        return share(F.col(f"{side}_before") + F.sum(F.when(present, F.col(side)).otherwise(0)).over(upto), side)

    is_text = F.col("feature").isin(texts)
    outside = present & (F.col("low").isNull() | (F.col("number") < F.col("low")) | (F.col("number") > F.col("high")))
    found = placed.select(
        "feature",
        F.abs(share(F.col("old"), "old") - share(F.col("new"), "new")).alias("apart"),
        F.abs(reached("old") - reached("new")).alias("gap"),
        F.when(F.when(is_text, F.col("old") == 0).otherwise(outside), F.col("new")).otherwise(0).alias("unseen"),
        "n_old", "n_new",
    ).groupBy("feature").agg(
        F.when(is_text, F.sum("apart") / 2).otherwise(F.max("gap")).alias("distance"),
        F.when(F.max("n_old") > 0, F.try_divide(F.sum("unseen"), F.max("n_new"))).alias("unseen_share"),
    )
    names = stored.sparkSession.createDataFrame([(c,) for c in [*texts, *numbers]], "feature string")
    return names.join(found, "feature", "left").select("feature", F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance")).alias("distance"), "unseen_share")
