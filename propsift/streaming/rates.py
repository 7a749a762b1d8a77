"""City medians kept current while raw listings arrive.

A batch is cleaned and checked like a stored zone.  Its valid rows join the
processed zone, the others the quarantine.  How often each rate occurs in each
city is carried from batch to batch, which is all that an exact median needs, so
a batch never reads the rows of earlier ones.  A replayed batch writes the same
folders again from the same predecessor and changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propsift.operators.enrich import raw_to_interim
from propsift.operators.validate import split_valid, with_failures
from propsift.plans.clean import RAW_TO_PROCESSED_SQL
from propsift.session import new_work_dir
from propsift.sources.schemas import PROCESSED_LISTINGS, RAW_LISTINGS
from propsift.sources.zones import table_path
from propsift.streaming.ingest import batch_limit, landed

COUNTS = "city string, price_per_sqft double, n long"
MEDIANS = "city string, median_rate double, n long"


class CityRates:
    """The per-batch hook; all its tables lie under ``root``, one folder a batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str, batch_id: int | None = None) -> str:
        return os.path.join(self.root, table, *([] if batch_id is None else [f"batch_id={batch_id}"]))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        checked = with_failures(raw_to_interim(batch)).persist()
        valid, failed = split_valid(checked)
        valid.write.mode("overwrite").parquet(self.path("processed", batch_id))
        failed.write.mode("overwrite").parquet(self.path("quarantine", batch_id))
        checked.unpersist()
        stored = self.spark.read.schema(PROCESSED_LISTINGS).parquet(self.path("processed", batch_id))
        counts = stored.select("city", "price_per_sqft", F.lit(1).cast("long").alias("n"))
        if batch_id > 0:
            counts = counts.unionByName(self.spark.read.schema(COUNTS).parquet(self.path("counts", batch_id - 1)))
        counts = counts.groupBy("city", "price_per_sqft").agg(F.sum("n").alias("n"))
        counts.write.mode("overwrite").parquet(self.path("counts", batch_id))
        counts = self.spark.read.schema(COUNTS).parquet(self.path("counts", batch_id))
        medians = counts.groupBy("city").agg(
            F.percentile("price_per_sqft", F.lit(0.5), F.col("n")).alias("median_rate"), F.sum("n").alias("n")
        )
        medians.write.mode("overwrite").parquet(self.path("medians", batch_id))

    def medians(self) -> DataFrame:
        """city, median_rate and n after the latest batch."""
        table = self.spark.read.schema(MEDIANS + ", batch_id long").parquet(self.path("medians"))
        latest = table.agg(F.max("batch_id")).first()[0]
        return table.where(F.col("batch_id") == latest).drop("batch_id")


def run_city_rates(spark: SparkSession, source: str, hook: CityRates, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all raw listings that have arrived in ``source`` since the last run; return the medians."""
    rows = spark.readStream.schema(RAW_LISTINGS).options(**batch_limit(max_files_per_trigger)).parquet(landed(source))
    query = (rows.writeStream.foreachBatch(hook).option("checkpointLocation", hook.path("_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return hook.medians()


def stream_city_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    hook = CityRates(spark, new_work_dir(spark, "city-rates"))
    return run_city_rates(spark, table_path(tables_dir, "raw_listings"), hook)


STREAM_CITY_RATES_SQL = f"""
SELECT city, median(price_per_sqft) AS median_rate, count(*) AS n FROM ({RAW_TO_PROCESSED_SQL}) GROUP BY city
"""
