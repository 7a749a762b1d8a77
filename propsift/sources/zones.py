"""Reading and writing listing zones with declared schemas."""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from propsift.session import new_work_dir
from propsift.sources.schemas import ZONE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table's columns differ from the declared schema."""


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_declared(spark: SparkSession, path: str, schema: T.StructType, columns: list[str] | None = None) -> DataFrame:
    """Read Parquet at ``path`` and check it against ``schema``.

    A missing path raises ``FileNotFoundError`` before any job runs.  Every
    declared column must be present with exactly the declared type (nullability
    aside); otherwise ``SchemaMismatch``.  A Spark job reads the footers of all
    files to check, so one file with another type is found too; a column that only
    some files lack is null in their rows.
    Returns the declared columns, or just ``columns`` of them, in order.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    try:
        df = spark.read.option("mergeSchema", "true").parquet(path)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
            raise
        raise SchemaMismatch(f"{path}: its files differ in the type of a column") from error
    stored = {f.name: f.dataType for f in df.schema.fields}
    wanted = columns or schema.fieldNames()
    declared = {f.name: f.dataType for f in schema.fields}
    problems = []
    for name in dict.fromkeys([*declared, *wanted]):
        if name not in stored:
            problems.append(f"missing column {name}")
        elif stored[name] != declared[name]:
            problems.append(f"{name}: stored {stored[name].simpleString()}, declared {declared[name].simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return df.select(*wanted)


def read_zone(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one of the named listing tables from a folder of tables."""
    return read_declared(spark, table_path(tables_dir, name), ZONE_SCHEMAS[name], columns)


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table into a new folder; an existing table at ``path`` is an error.

    Jobs write each stage into a fresh folder of their run, so a rerun yields
    new tables beside the old ones and nothing a caller points at is replaced.
    """
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a zone written with ``partitionBy`` back in declared column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stored_lookup(lookup: DataFrame, label: str) -> DataFrame:
    """``lookup`` written once and read back.

    Spark then knows its true size, and broadcasts it if that is small instead of
    shuffling the rows that look it up.
    """
    path = new_work_dir(lookup.sparkSession, label)
    write_new(lookup, path)
    return lookup.sparkSession.read.schema(lookup.schema).parquet(path)


def _versions(spark: SparkSession, zone_path: str, complete: bool) -> list[int]:
    """Numbers of a replaceable zone's versions, or only of those written to the end."""
    if not path_exists(spark, zone_path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(zone_path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(hpath)]
    found = [int(n.removeprefix("version=")) for n in names if n.startswith("version=")]
    return sorted(v for v in found if not complete or path_exists(spark, os.path.join(zone_path, f"version={v}", "_SUCCESS")))


def replace_zone(df: DataFrame, zone_path: str) -> str:
    """Replace all rows of the zone at ``zone_path`` by ``df``; return the folder that now holds them.

    The rows become the zone's next version.  Readers see the old ones until the
    last file is in place, also when ``df`` itself reads the zone, and a run that
    breaks off changes nothing.  Files of old versions stay until their owner
    deletes them.
    """
    last = max(_versions(df.sparkSession, zone_path, complete=False), default=0)
    path = os.path.join(zone_path, f"version={last + 1}")
    write_new(df, path)
    return path


def read_replaceable(spark: SparkSession, zone_path: str, schema: T.StructType) -> DataFrame:
    """The rows that the last finished ``replace_zone`` wrote."""
    done = _versions(spark, zone_path, complete=True)
    if not done:
        raise FileNotFoundError(zone_path)
    return read_declared(spark, os.path.join(zone_path, f"version={done[-1]}"), schema)
