"""Exact nearest neighbours by cosine through a join of int8 matrix blocks.

Queries and candidates are packed into blocks of vectors, and every block of
queries meets every block of candidates once.  A tile multiplies vectors rounded
to int8.  What rounding took from each vector bounds the error of its products,
so only candidates that may still reach the best ones are computed again from
the original vectors in double precision.  Each task merges its tiles into one
list of the best per query, and the lists meet in a small final step.

Defined results for odd rows: vectors that are null, empty, all zero or hold
null or non-finite components take no part; vectors of different length are not
compared; repeated rows are separate candidates, never of their own id; of
repeated query ids the smallest vector asks; with fewer candidates than asked
for, all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propsift.llm.tables import read_table, stored

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
LANE_BLOCKS = 8

PACKED = "width int, ids array<long>, vectors binary"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def pack(rows: DataFrame, size: int, copies: int) -> DataFrame:
    """Pack rows (id, vector) into blocks of up to ``size`` vectors of one length.

    Of equal vectors in a block only the ``copies`` with the smallest ids are
    kept: no other can be among so few nearest, as ties go to smaller ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                ids, column = part.column("id").to_numpy(zero_copy_only=False), part.column("vector")
                widths = np.diff(column.offsets.to_numpy())
                values = column.flatten().to_numpy()
                begins = np.cumsum(widths) - widths
                for width in np.unique(widths):
                    own = np.flatnonzero(widths == width)
                    own = own[np.argsort(ids[own], kind="stable")]
                    block = values[begins[own][:, None] + np.arange(width)]
                    own, block = ids[own], np.ascontiguousarray(block) + 0.0
                    _, group = np.unique(block.view(f"V{8 * width}")[:, 0], return_inverse=True)
                    order = np.argsort(group, kind="stable")
                    first = np.searchsorted(group[order], group[order])
                    keep = np.sort(order[np.arange(len(order)) - first < copies])
                    yield pa.RecordBatch.from_pylist(
                        [{"width": int(width), "ids": own[keep], "vectors": block[keep].tobytes()}],
                        pa.schema([("width", pa.int32()), ("ids", pa.list_(pa.int64())), ("vectors", pa.binary())]),
                    )

    return rows.mapInArrow(run, PACKED)


def rounded(block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 values (as float32, for exact fast products), scales and rounding errors' lengths."""
    unit = block / np.abs(block).max(axis=1, keepdims=True)
    unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None])
    error = np.sqrt(((unit - small * scale[:, None]) ** 2).sum(axis=1))
    return small.astype(np.float32), scale, error


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row cosines in double precision."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


class Best:
    """The ``k`` best candidates so far of one block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.small, self.scale, self.error = rounded(vectors)
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take one block of candidates into account."""
        small, scale, error = rounded(vectors)
        near = (self.small @ small.T) * (self.scale[:, None] * scale)
        bound = self.error[:, None] + (1 + self.error[:, None]) * error + 1e-9
        near[self.ids[:, None] == ids] = -np.inf
        floor = self.scores[:, -1]
        if len(ids) > self.k:
            floor = np.maximum(floor, np.partition(near - bound, -self.k, axis=1)[:, -self.k])
        query, other = np.nonzero((near + bound >= floor[:, None]) & np.isfinite(near))
        exact = np.concatenate(
            [np.zeros(0)]
            + [cosine(self.vectors[query[i : i + 65536]], vectors[other[i : i + 65536]]) for i in range(0, len(query), 65536)]
        )
        every = np.concatenate([np.repeat(np.arange(len(self.ids)), self.k), query])
        scores = np.concatenate([self.scores.ravel(), exact])
        found = np.concatenate([self.found.ravel(), ids[other]])
        order = np.lexsort((found, -scores, every))
        first = np.searchsorted(every[order], np.arange(len(self.ids)))
        top = order[first[:, None] + np.arange(self.k)]
        self.scores, self.found = scores[top], found[top]

    def rows(self) -> pa.RecordBatch:
        real = np.isfinite(self.scores)
        query = np.repeat(self.ids, real.sum(axis=1))
        return pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(self.found[real]), pa.array(self.scores[real])], ["query_id", "vec_id", "score"]
        )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` (both: id, vector).

    Returns query_id, rank, vec_id and score.
    """
    as_double = F.col("vector").cast("array<double>").alias("vector")
    id_long = F.col("id").cast("long").alias("id")
    vectors = vectors.where("id is not null").where(usable(F.col("vector"))).select(id_long, as_double)
    queries = queries.where("id is not null").where(usable(F.col("vector"))).select(id_long, as_double).groupBy("id").agg(F.min("vector").alias("vector"))
    queries = stored(queries, "neighbour-queries")
    groups = max(1, -(-queries.count() // QUERY_BLOCK))
    asking = stored(pack(queries.repartition(groups), QUERY_BLOCK, QUERY_BLOCK), "neighbour-query-blocks")
    blocks = stored(pack(vectors, CANDIDATE_BLOCK, k + 1), "neighbour-blocks")
    lanes = max(1, -(-blocks.count() // LANE_BLOCKS))
    # A tile is a pair of blocks.  Tiles are dealt by query block and lane of candidate blocks.
    block_no = F.pmod(F.xxhash64("ids"), F.lit(groups))
    left = asking.select(
        "width", block_no.alias("group"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
    )
    right = blocks.select(
        "width", "ids", "vectors", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int").alias("lane"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"),
    )

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, Best] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                ids, block = unpack(batch, row, "ids", "vectors")
                key = batch.column("query_ids")[row].values.to_numpy().tobytes()
                if key not in best:
                    if len(best) >= 8:
                        yield best.pop(next(iter(best))).rows()
                    best[key] = Best(*unpack(batch, row, "query_ids", "query_vectors"), k)
                best[key].meet(ids, block)
        for one in best.values():
            yield one.rows()

    found = left.join(right, ["width", "group", "lane"]).mapInArrow(tiles, "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def unpack(batch: pa.RecordBatch, row: int, ids: str, vectors: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and matrix of a packed block."""
    own = batch.column(ids)[row].values.to_numpy()
    return own, np.frombuffer(batch.column(vectors)[row].as_buffer(), np.float64).reshape(len(own), -1)


def nearest_vectors_job(spark: SparkSession, tables_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The nearest vectors of each row whose id is divisible by ``every``."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where(F.col("id") % every == 0), k)
