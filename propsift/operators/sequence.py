"""Windows over neighbours in sort order, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propsift.sources.zones import stored_lookup

CHUNK = 100_000


def in_chunks(rows: DataFrame, order: list[str], reach: int, chunk: int = CHUNK) -> DataFrame:
    """``rows`` cut, in the order of ``order``, into chunks of equal length.

    Adds ``chunk`` and ``home``.  A chunk holds its own rows (``home``) and copies
    of the ``reach`` rows on either side, so a window partitioned by ``chunk``
    besides its group sees every home row's neighbours, and a group of any size
    is spread over many tasks.  ``order`` must tell all rows apart, and ``chunk``
    may not be below ``reach``.
    """
    by_partition = 1 << 33  # monotonically_increasing_id numbers each partition from a multiple of this
    numbered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    numbered = stored_lookup(numbered, "in-order")
    # One number per partition: where its rows begin.
    sizes = numbered.groupBy(F.expr(f"_at div {by_partition}").alias("part")).count().orderBy("part").collect()
    starts, total = [], 0
    for part, n in sizes:
        starts.append((part, total))
        total += n
    starts = rows.sparkSession.createDataFrame(starts, "_part long, _start long")
    placed = numbered.withColumn("_part", F.expr(f"_at div {by_partition}")).join(F.broadcast(starts), "_part")
    place = F.expr(f"_start + _at % {by_partition}")
    own = F.expr(f"_place div {chunk}")
    near = F.array_distinct(F.array(own, F.expr(f"(_place + {reach}) div {chunk}"), F.expr(f"greatest(_place - {reach}, 0) div {chunk}")))
    spread = placed.withColumn("_place", place).select(*rows.columns, own.alias("_own"), F.explode(near).alias("chunk"))
    return spread.withColumn("home", F.col("chunk") == F.col("_own")).drop("_own")
