"""Connected components of large link tables, by joins alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propsift.sources.zones import stored_lookup

# A value's rows are linked in so many shares, so that a common value spreads over tasks.
SHARES = 64


def links_by_value(rows: DataFrame, node: str, value: str) -> DataFrame:
    """Links (a, b) that connect all nodes with the same ``value``; null links nothing.

    Every node is linked to the smallest one of its share, and the shares to the
    smallest of all: one link a row however many rows a value has.
    """
    keyed = rows.select(F.col(node).alias("a"), F.col(value).alias("value")).where("value IS NOT NULL")
    keyed = keyed.withColumn("share", F.pmod(F.xxhash64("a"), F.lit(SHARES)))
    heads = keyed.groupBy("value", "share").agg(F.min("a").alias("b"))
    tops = heads.groupBy("value").agg(F.min("b").alias("top"))
    shares = heads.join(tops, "value").select(F.col("b").alias("a"), F.col("top").alias("b"))
    return keyed.join(heads, ["value", "share"]).select("a", "b").unionByName(shares).where("a <> b").distinct()


def components(links: DataFrame, store: Callable[[DataFrame, str], DataFrame] = stored_lookup) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (a, b); root is the smallest id reachable.

    Nodes take turns at linking all larger neighbours, then all smaller ones, to
    the smallest neighbour.  Both steps keep what is connected connected, and
    they end in one star per component after a few rounds, however long chains
    are.  Each round is stored, so no plan or lost executor reaches back.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = store(links.distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = store(small.unionByName(lower.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.select("node", F.col("node").alias("root")))
