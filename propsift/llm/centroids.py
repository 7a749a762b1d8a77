"""Centroid clustering that finds nearest centroids by the threshold algorithm.

Every dimension keeps the centroids in a list sorted by their value there.  For a
vector all lists are walked outward from its own value.  A centroid met for the
first time is compared in full.  Centroids not met yet are, in every dimension, at
least as far away as the walk has come, so the squares of these gaps add up to a
bound: once it strictly exceeds the best full distance, no other centroid can be as
near, ties included.

Vectors are turned into whole numbers first, so distances, means and sums are exact
and do not depend on the order in which tasks finish.  A round sends one row of sums
per task and centroid component; centroids, a few rows by definition, are all that
the driver sees.

Defined results for odd rows: vectors that are null, of another length or hold a
null, non-finite or huge component (2^27 and more once scaled) take no part; repeated
rows are assigned alike; a row without an id starts no centroid; with fewer vectors
than centroids asked for, each starts one; an empty table gives no rows; sums that
pass 64 bits are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propsift.llm.tables import read_table, stored

HUGE = 1 << 27
SLICE_ROWS = 4096


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a column of equally long lists."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """``vectors`` (id, vector) that can be compared, as whole numbers floor(scale * x)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = np.floor(matrix(batch.column("vector"), width) * float(scale))
            fits = (np.abs(scaled) < HUGE).all(axis=1)
            values = pa.array(scaled[fits].astype(np.int32).ravel())
            lists = pa.ListArray.from_arrays(np.arange(0, len(values) + 1, width, dtype=np.int32), values)
            yield pa.RecordBatch.from_arrays([batch.column("id").filter(pa.array(fits)), lists], ["id", "vector"])

    alike = vectors.where(F.size("vector") == width).select("id", F.col("vector").cast("array<double>").alias("vector"))
    return alike.mapInArrow(run, f"id {vectors.schema['id'].dataType.simpleString()}, vector array<int>")


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the smaller) and squared distance of every vector."""
    count, width = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    far = np.int64(1) << 40
    lists = np.vstack([lists, np.full((1, width), far)])  # row ``count``, also reached as row -1, ends both ways
    dims = np.arange(width)
    above = np.stack([np.searchsorted(lists[:count, d], vectors[:, d]) for d in dims], axis=1)
    below = above - 1
    best = np.full((len(vectors), count), np.iinfo(np.int64).max)
    met = np.zeros((len(vectors), count), bool)
    live = np.arange(len(vectors))
    for _ in range(count):
        own, low, high = vectors[live], below[live], above[live]
        down, up = np.abs(own - lists[low, dims]), np.abs(lists[high, dims] - own)
        lower = down <= up
        step = np.zeros((len(live), count), bool)
        step[np.arange(len(live))[:, None], order[np.where(lower, low, high), dims]] = True
        row, other = np.nonzero(step & ~met[live])
        apart = own[row] - centroids[other]
        best[live[row], other] = (apart * apart).sum(axis=1)
        met[live[row], other] = True
        below[live], above[live] = low - lower, high + ~lower
        gap = np.minimum(down, up)
        live = live[(gap * gap).sum(axis=1) <= best[live].min(axis=1)]
        if not len(live):
            break
    nearest = best.argmin(axis=1)
    return nearest, best[np.arange(len(best)), nearest]


def slices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors of a few thousand rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            yield part.column("id"), matrix(part.column("vector"), width).astype(np.int64)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """id, cluster and squared distance of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in slices(batches, centroids.shape[1]):
            cluster, distance = nearest_centroids(block, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return vectors.mapInArrow(run, f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance long")


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the floored mean of its vectors; one without vectors stays."""
    count, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for _, block in slices(batches, width):
            cluster, _ = nearest_centroids(block, centroids)
            sizes += np.bincount(cluster, minlength=count)
            for c in np.unique(cluster):
                sums[c] += block[cluster == c].sum(axis=0)
        cell = np.arange(count * width)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(sums.ravel()), pa.array(np.repeat(sizes, width))], ["cell", "total", "size"])

    cells = vectors.mapInArrow(run, "cell long, total long, size long").groupBy("cell").agg(F.sum("total").alias("total"), F.sum("size").alias("size"))
    new = centroids.copy().ravel()
    for cell, total, size in cells.where("size > 0").collect():
        new[cell] = total // size
    return new.reshape(count, width)


def cluster_vectors(
    vectors: DataFrame, count: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1
) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (id, vector); returns id, cluster, distance and the centroids.

    Vectors with the smallest hashes of seed and id are the first centroids.
    """
    kept = stored(whole_vectors(vectors, width, scale), "cluster-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.where("id is not null").orderBy(draw, "id", "vector").limit(count).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(len(first), width)
    for _ in range(rounds if len(first) else 0):
        centroids = moved(kept, centroids)
    return (assign(kept, centroids) if len(first) else assign(kept.limit(0), centroids)), centroids


def centroid_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, with how tight its cluster and the whole clustering are."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    assigned, centroids = cluster_vectors(vectors)
    assigned = stored(assigned, "clusters")
    named = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())], "cluster int, components string")
    tightness = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    tightness = tightness.withColumn("inertia", F.try_sum("cluster_inertia").over(Window.partitionBy())).join(named, "cluster")
    return assigned.join(F.broadcast(tightness), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256")
    )
