"""Group near-duplicate texts: MinHash signatures joined by Hamming distance.

A text is the set of its word shingles.  Equal sets form one class, and only
classes are compared.  A class has a signature of 98 MinHash values of 16 bits,
split into 14 chunks of 7.  By the pigeonhole principle two signatures that
differ in at most 27 values differ in at most one value of some chunk, so a join
on the chunks with each value left out in turn meets every such pair.  (At a
similarity of 0.8, 20 values differ on average; pairs beyond 27 are still met
unless all chunks have two errors, a chance of 6 in a million.)

Pairs are confirmed on the full sets.  To spare the pairs inside a group of
copies, every class is first compared with one hub only: of the leaders of its
keys the one that shares most keys with others, which is the text closest to what
the copies were made from.  Classes of a hub that are not linked with it are then
compared with all others of that hub, block by block, and a block returns no more
links than it has rows.  What remains are pairs of a key with different hubs and
in different components, and those are all compared.

Defined results for odd rows: null and empty texts, and texts without words,
have an empty set and are linked with nothing; repeated rows are one class;
where ids repeat, the smallest id of a component names it; an empty table gives
no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propsift.llm.bytetext import SPACES, U64, find_words, in_slices, mix, read_texts, span_hash, word_table
from propsift.llm.graph import components
from propsift.llm.tables import read_table, stored

CHUNKS, CHUNK_VALUES = 14, 7
VALUES = CHUNKS * CHUNK_VALUES
#: Signatures of sets this similar or more practically never differ in more values.
MOST_DIFFERENT = 44
#: Of two signatures' lowest bits no more differ than values do, and half as many on average.
MOST_DIFFERENT_BITS = 27
#: Text that a task hashes at once; its arrays take some fifty times as much memory.
SLICE_BYTES = 1 << 19
#: Shingles on one side of a block.
BLOCK_SHINGLES = 1 << 19

_SALT = np.random.default_rng(7).integers(1, 1 << 63, (2, VALUES), dtype=np.uint64) | U64(1)
_WORDS = word_table(SPACES)
_ODD = U64(0x9E3779B97F4A7C15)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's distinct shingles, sorted, and where each row's start."""
    texts = read_texts(column).lowered()
    words = find_words(texts, _WORDS)
    counts = words.counts
    hashes = span_hash(texts.sums(), words.starts, words.ends)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(sizes)])
    row = np.repeat(np.arange(len(column)), sizes)
    start = words.first[:-1][row] + np.arange(first[-1]) - first[:-1][row]
    values = np.zeros(len(row), U64)
    for step in range(width):
        here = np.minimum(start + step, max(0, len(hashes) - 1))
        inside = step < counts[row]
        values = np.where(inside, mix(values * _ODD + hashes[here]), values) if len(hashes) else values
    for a, b in zip(first[:-1], first[1:], strict=True):
        values[a:b].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return values[fresh], np.concatenate([[0], np.cumsum(np.bincount(row[fresh], minlength=len(column)))])


def signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values, 16 bits each, of rows that all have shingles."""
    out = np.empty((len(first) - 1, VALUES), np.uint16)
    for k in range(VALUES):
        out[:, k] = mix(np.minimum.reduceat((values ^ _SALT[0, k]) * _SALT[1, k], first[:-1])) & U64(0xFFFF)
    return out


def lowest_bits(signed: np.ndarray) -> np.ndarray:
    """The lowest bit of every value of the signatures, packed in two long integers a row."""
    bits = np.zeros((len(signed), 128), np.uint8)
    bits[:, :VALUES] = signed & 1
    return np.packbits(bits, axis=1).view(np.int64)


def describe(docs: DataFrame, width: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): set size, id of the set (null if empty), signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", SLICE_BYTES):
            values, first = shingle_sets(batch.column("text"), width)
            sizes = np.diff(first)
            some = np.flatnonzero(sizes)
            begins = np.append(first[:-1][some], first[-1])
            node = np.zeros(len(sizes), np.int64)
            signed = [None] * len(sizes)
            if len(some):
                node[some] = mix(np.add.reduceat(mix(values), begins[:-1]) + sizes[some].astype(U64)).view(np.int64)
                for i, own in zip(some, signatures(values, begins), strict=True):
                    signed[i] = own.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes), pa.array(node, mask=sizes == 0),
                    pa.array(signed, pa.binary()),
                ],
                ["doc_id", "text_hash", "n_shingles", "node", "signature"],
            )

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, text_hash long, n_shingles long, node long, signature binary")


def chunk_keys(classes: DataFrame) -> DataFrame:
    """Rows (key, node): every chunk of a signature with each value left out in turn.

    The last seven bits of a key say which chunk and which value.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            signed = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(n, CHUNKS, CHUNK_VALUES)
            keys = []
            for left_out in range(CHUNK_VALUES):
                kept = np.delete(signed, left_out, axis=2).astype(U64)
                key = np.arange(CHUNKS, dtype=U64) * U64(CHUNK_VALUES) + U64(left_out + 1)
                key = np.broadcast_to(key, (n, CHUNKS))
                for value in range(CHUNK_VALUES - 1):
                    key = mix(key * _ODD + kept[:, :, value])
                slot = np.arange(CHUNKS, dtype=U64) * U64(CHUNK_VALUES) + U64(left_out)
                keys.append(key & ~U64(127) | slot)
            every = np.stack(keys, axis=2).reshape(-1)
            node = np.repeat(batch.column("node").to_numpy(), CHUNKS * CHUNK_VALUES)
            yield pa.RecordBatch.from_arrays([pa.array(every.view(np.int64)), pa.array(node)], ["key", "node"])

    return classes.select("node", "signature").mapInArrow(run, "key long, node long")


def with_lowest_bits(classes: DataFrame) -> DataFrame:
    """Rows (node, signature, low, high): signatures and their lowest bits, for tests inside a join."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, VALUES)
            low, high = lowest_bits(signed).T
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(low), pa.array(high)], ["node", "signature", "low", "high"])

    return classes.select("node", "signature").mapInArrow(run, "node long, signature binary, low long, high long")


def first_meeting(key: Column, left: Column, right: Column) -> Column:
    """Whether two signatures that share ``key`` meet here first.

    Those with equal chunks share every key of these chunks and count at the first
    of them.  Others share one key of each chunk with a single error.
    """
    size = 2 * CHUNK_VALUES
    equal = [
        F.when(F.substring(left, 1 + size * c, size) == F.substring(right, 1 + size * c, size), F.lit(c * CHUNK_VALUES))
        for c in range(CHUNKS)
    ]
    here = key.bitwiseAND(F.lit(127))
    return F.coalesce(*equal, here) == here


def plausible(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (a, b) whose signatures differ in few enough values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, VALUES) for c in ("left", "right")
            )
            near = (left != right).sum(axis=1) <= MOST_DIFFERENT
            yield batch.select(["a", "b"]).filter(pa.array(near))

    signed = classes.select("node", "signature")
    return (
        pairs.join(signed.toDF("a", "left"), "a").join(signed.toDF("b", "right"), "b")
        .select("a", "b", "left", "right").mapInArrow(run, "a long, b long")
    )


def full_sets(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Rows (node, shingles): the full sets of all classes in ``pairs`` (a, b)."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    where = classes.join(needed, "node").select("node", F.col("at.doc_id").alias("_id"), F.col("at.text_hash").alias("_hash"))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(
        where, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", SLICE_BYTES):
            values, first = shingle_sets(batch.column("text"), width)
            packed = [values[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(packed, pa.binary())], ["node", "shingles"])

    return stored(texts.select("node", "text").mapInArrow(sets, "node long, shingles binary").dropDuplicates(["node"]), "shingle-sets")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets share at least ``percent`` % of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column("left"), batch.column("right"), strict=True)):
                x, y = np.frombuffer(x.as_buffer(), U64), np.frombuffer(y.as_buffer(), U64)
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    both = np.concatenate([x, y])
                    both.sort()
                    shared = int((both[1:] == both[:-1]).sum())
                    linked[i] = 100 * shared >= percent * (len(both) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return (
        pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
        .select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")
    )


def block_links(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect the block's visitors with all its residents they are similar to.

    A resident already connected through another one gets no link of its own.
    """
    visits = table["visits"].to_numpy()
    nodes, roots = table["node"].to_numpy(), table["root"].to_numpy()
    sets = [np.frombuffer(s.as_buffer(), U64) for s in table["shingles"]]
    home = np.flatnonzero(~visits)
    found = []
    if len(home):
        labels, sizes = roots[home].copy(), np.array([len(sets[i]) for i in home])
        every = np.concatenate([sets[i] for i in home])
        first = np.append(0, np.cumsum(sizes)[:-1])
        for i in np.flatnonzero(visits):
            own = sets[i]
            at = np.minimum(np.searchsorted(own, every), len(own) - 1)
            shared = np.add.reduceat((own[at] == every).astype(np.int64), first)
            near = np.flatnonzero(100 * shared >= percent * (len(own) + sizes - shared))
            met, one = np.unique(labels[near], return_index=True)
            found += [(nodes[i], nodes[home[near[k]]]) for k in one]
            if len(met) > 1:
                labels[np.isin(labels, met)] = met[0]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def links_within_hubs(near: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between classes of one hub, given pairs ``near`` (hub a, class b).

    Classes connected with their hub are connected with each other.  The others
    visit every block of their hub's classes.
    """
    sized = sets.select("node", F.expr("octet_length(shingles) div 8").alias("n"))
    placed = with_roots(near.select(F.col("a").alias("hub"), F.col("b").alias("node")), roots, "node").join(sized, "node")
    placed = with_roots(placed.withColumnRenamed("root", "own"), roots, "hub")
    placed = placed.select("hub", "node", "n", F.col("own").alias("root"), (F.col("own") != F.col("root")).alias("apart"))

    def blocks(size: F.Column) -> F.Column:
        return F.ceil(F.sum(size) / BLOCK_SHINGLES).cast("int")

    split = placed.groupBy("hub").agg(blocks(F.col("n")).alias("resident"), blocks(F.when(F.col("apart"), F.col("n"))).alias("visitor"))
    placed = placed.join(split.where("visitor > 0"), "hub")

    def spread(rows: DataFrame, own: str, other: str, visits: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("node"), F.col(own)).cast("int").alias(f"{own}_block")
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block")
        return rows.select("hub", "node", "root", F.lit(visits).alias("visits"), mine, every)

    dealt = spread(placed, "resident", "visitor", False).unionByName(spread(placed.where("apart"), "visitor", "resident", True))
    blocks_of_hubs = dealt.join(sets, "node").groupBy("hub", "resident_block", "visitor_block")
    return blocks_of_hubs.applyInArrow(lambda t: block_links(t, percent), "a long, b long")


def with_roots(rows: DataFrame, roots: DataFrame, node: str) -> DataFrame:
    """Add ``root``, the component of the column ``node``; its own one if unlinked."""
    return rows.join(roots.withColumnRenamed("node", node), node, "left").withColumn("root", F.coalesce("root", node))


def grown(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    """Components after adding links to those known."""
    if roots is not None:
        links = links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))
    return components(links)


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link texts of ``docs`` (doc_id, text) and name each one's component.

    Returns doc_id, text_hash, n_shingles, component_id and component per row.
    ``component_id`` is the smallest id of a component, so components share it where
    ids are null or repeated; ``component`` is its own for each, null for empty sets.
    """
    described = stored(describe(docs, width), "near-described")
    classes = described.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_hash")).alias("at"), F.first("signature").alias("signature")
    )
    classes = stored(classes, "near-classes")
    keys = stored(chunk_keys(classes), "near-keys")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(keys.join(shared, "key"), "near-members")
    crowds = members.groupBy("node").agg(F.sum("n").alias("crowd"))
    leaders = members.join(crowds, "node").groupBy("key").agg(F.max(F.struct("crowd", "node")).alias("leader"))
    hubs = stored(members.join(leaders, "key").groupBy("node").agg(F.max("leader").alias("hub")), "near-hubs")

    near = hubs.where("hub.node <> node").select(F.col("hub.node").alias("a"), F.col("node").alias("b"))
    near = stored(plausible(near, classes), "near-hub-pairs")
    sets = full_sets(near, classes, docs, width)
    roots = grown(None, confirmed(near, sets, percent))
    roots = grown(roots, links_within_hubs(near, roots, sets, percent))

    # Classes unlike their hub stand for themselves, behind all hubs.
    own = hubs.join(near.select(F.col("b").alias("node"), F.lit(True).alias("similar")), "node", "left").select(
        "node", F.when(F.col("similar"), F.col("hub")).otherwise(F.struct(F.lit(0).cast("long").alias("crowd"), "node")).alias("hub")
    )
    placed = with_roots(members.select("key", "node").join(own, "node"), roots, "node")
    split = placed.groupBy("key").agg(
        F.min("root").alias("r"), F.max("root").alias("s"), F.min("hub").alias("g"), F.max("hub").alias("main")
    ).where("r < s and g < main").select("key", "main")
    rest = placed.join(split, "key").join(with_lowest_bits(classes), "node")
    strays = rest.where("hub <> main").select("key", *[F.col(c).alias(f"{c}_x") for c in ("node", "root", "hub", "signature", "low", "high")])
    differing = F.bit_count(F.col("low").bitwiseXOR(F.col("low_x"))) + F.bit_count(F.col("high").bitwiseXOR(F.col("high_x")))
    pairs = strays.join(rest, "key").where("root <> root_x and hub <> hub_x and (hub = main or node_x < node)").where(differing <= MOST_DIFFERENT_BITS)
    pairs = pairs.where(first_meeting(F.col("key"), F.col("signature"), F.col("signature_x")))
    pairs = pairs.select(F.least("node_x", "node").alias("a"), F.greatest("node_x", "node").alias("b")).distinct()
    more = stored(plausible(pairs, classes), "near-rest")
    if not more.isEmpty():
        roots = grown(roots, confirmed(more, full_sets(more, classes, docs, width), percent))

    named = classes.select("node", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = described.join(named.join(names, "root").select("node", "component_id", F.col("root").alias("component")), "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "text_hash", "n_shingles", component.alias("component_id"), "component")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 80 % of their two-word shingles."""
    found = group_near_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text"), width=2)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
