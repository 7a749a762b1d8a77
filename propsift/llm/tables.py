"""Reading the corpus tables and keeping run results."""

from __future__ import annotations

import gc
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from propsift.session import new_work_dir
from propsift.sources.zones import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """``columns`` (default: all) of one Parquet table in a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name)).select(*(columns or ["*"]))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Later steps then start from files that outlive any executor, and Spark
    knows the table's size when it picks a join.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    for made in _on_the_way:
        made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: For each ``finished`` that is running, the folders written since it began.
_on_the_way: list[list[str]] = []


def finished(make: Callable[[], DataFrame], label: str) -> DataFrame:
    """The stored result of ``make``, without the tables it stored on the way."""
    made: list[str] = []
    _on_the_way.append(made)
    try:
        result = make()
        spent = list(made)
        result = stored(result, label)
    finally:
        _on_the_way.pop()
    spark = result.sparkSession
    for path in spent:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    release_shuffles(spark)
    return result


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete shuffle files of finished steps before the next one.

    Spark removes them once the driver no longer refers to their plans, which
    it only notices when memory is collected.  The first pass frees what Python
    holds, the second what that held in turn.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)
