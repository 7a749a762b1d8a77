"""Find benchmark passages in training texts with a positional inverted index.

The index is split by document: one row per run of documents holds, for every
word, the sorted places where it occurs.  A phrase is searched by taking the
list of its rarest word, shifting it by the word's place in the phrase, and
intersecting it with the next rarest word's shifted list, until all words agree.
A proximity search lets every word stand up to ``slack`` places off.  Queries
travel to the index in blocks of bounded size, so texts never move.

Defined results for odd rows: a null text or item has no words; repeated rows
are searched alike; repeated item ids count once; items with a null id mark
words but are not listed; empty tables give no rows or no hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propsift.llm.bytetext import U64, find_words, in_slices, read_texts, span_hash, word_table
from propsift.llm.tables import read_table, stored

#: Words are runs of lower-case letters, digits and characters outside ASCII.
WORD_BYTES = word_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
SLICE_BYTES = 4 << 20
BLOCK_WORDS = 1_000_000
CANDIDATES = 1 << 20


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the first word's number of each row (and the end)."""
    texts = read_texts(column).lowered()
    words = find_words(texts, WORD_BYTES)
    return span_hash(texts.sums(), words.starts, words.ends), words.first


def build_index(docs: DataFrame) -> DataFrame:
    """Postings of ``docs`` (doc_id, text), one row per run of documents.

    ``words`` holds the sorted distinct word hashes, ``ends`` where each one's
    list ends in ``places``, and ``first`` the first place of each document.
    ``part`` numbers the rows; store the index before it is searched more than once.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for part, batch in enumerate(in_slices(batches, "text", SLICE_BYTES), task):
            hashes, first = word_hashes(batch.column("text"))
            order = np.argsort(hashes, kind="stable")
            ranked = hashes[order]
            last = np.flatnonzero(np.append(ranked[1:] != ranked[:-1], True)[: len(ranked)])
            ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id"))
            blobs = [ranked[last], (last + 1).astype(np.int32), order.astype(np.int32), first.astype(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part]), ids, *[pa.array([b.tobytes()], pa.binary()) for b in blobs]],
                ["part", "doc_ids", "words", "ends", "places", "first"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        index, f"part long, doc_ids array<{kind}>, words binary, ends binary, places binary, first binary"
    )


def phrases(items: list[tuple[str | None, str]], window: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Windows of the items by length: (word hashes, number of the item)."""
    hashes, first = word_hashes(pa.array([t for _, t in items], pa.string()))
    found: dict[int, tuple[list, list]] = {}
    for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
        width = min(window, b - a)
        if width:
            own = np.lib.stride_tricks.sliding_window_view(hashes[a:b], width)
            rows, numbers = found.setdefault(int(width), ([], []))
            rows.append(own)
            numbers.append(np.full(len(own), i))
    return {width: (np.concatenate(rows), np.concatenate(numbers)) for width, (rows, numbers) in found.items()}


def occurrences(words: np.ndarray, ends: np.ndarray, places: np.ndarray, wanted: np.ndarray, slack: int) -> Iterator[tuple]:
    """(row of ``wanted``, place where it starts) of every phrase found in one index row."""
    if not len(words):
        return
    begins = np.append(0, ends[:-1])
    keys = np.repeat(np.arange(len(words), dtype=np.int64), ends - begins) << 32 | places
    at = np.minimum(np.searchsorted(words, wanted), len(words) - 1)
    rows = np.flatnonzero((words[at] == wanted).all(axis=1))
    at = at[rows]
    counts = (ends - begins)[at]
    rarest_first = np.argsort(counts, axis=1, kind="stable")
    lists = np.take_along_axis(counts, rarest_first[:, :1], axis=1)[:, 0]
    total, done = np.cumsum(lists), 0
    while done < len(rows):  # so many phrases at once that their lists stay small
        upto = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + CANDIDATES, "right")))
        part = np.arange(done, upto)
        size = lists[part]
        phrase = np.repeat(part, size)
        anchor = rarest_first[phrase, 0]
        inner = np.arange(len(phrase)) - np.repeat(np.cumsum(size) - size, size)
        start = places[begins[at[phrase, anchor]] + inner].astype(np.int64) - anchor
        for nth in range(1, wanted.shape[1]):
            offset = rarest_first[phrase, nth]
            word = at[phrase, offset].astype(np.int64) << 32
            here = start + offset
            near = np.searchsorted(keys, word | np.maximum(here - slack, 0))
            ok = (here + slack >= 0) & (keys[np.minimum(near, len(keys) - 1)] <= (word | (here + slack))) & (near < len(keys))
            phrase, start = phrase[ok], start[ok]
            if not len(phrase):
                break
        yield rows[phrase], start
        done = upto


def search(index: DataFrame, items: list[tuple[str | None, str]], window: int = 10, slack: int = 0) -> DataFrame:
    """Search one block of items; one row per document.

    Returns doc_id, n_words, ``runs`` (from, to) of words inside occurrences,
    and ``items``, the ids of the items found.  ``items`` must be a block of
    bounded size: it is sent to every task.
    """
    wanted = phrases(items, window)
    names = np.array([i for i, _ in items], object)
    shared = index.sparkSession.sparkContext.broadcast((wanted, names))
    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"part long, row int, doc_id {kind}, n_words long, runs array<struct<a:long,b:long>>, items array<string>"

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, names = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                first, words, ends, places = (
                    np.frombuffer(batch.column(name)[row].as_buffer(), kind)
                    for name, kind in (("first", np.int64), ("words", U64), ("ends", np.int32), ("places", np.int32))
                )
                hits, pairs = np.zeros(first[-1] + 1, np.int64), []
                for width, (rows, numbers) in wanted.items():
                    for phrase, start in occurrences(words, ends, places, rows, slack):
                        doc = np.searchsorted(first, start, "right") - 1
                        inside = (start >= 0) & (start + width <= first[np.minimum(doc + 1, len(first) - 1)])
                        np.add.at(hits, start[inside], 1)
                        np.add.at(hits, start[inside] + width, -1)
                        pairs.append(np.unique(np.stack([doc[inside], numbers[phrase[inside]]]), axis=1))
                yield found_rows(batch.column("part")[row].as_py(), batch.column("doc_ids")[row].values, first, hits, pairs, names)

    return index.mapInArrow(look, schema)


def found_rows(part: int, ids: pa.Array, first: np.ndarray, hits: np.ndarray, pairs: list, names: np.ndarray) -> pa.RecordBatch:
    """The result rows of one index row."""
    n = len(ids)
    inside = np.cumsum(hits)[:-1] > 0
    before, after = np.append(False, inside[:-1])[: len(inside)], np.append(inside[1:], False)[: len(inside)]
    starts, stops = inside & ~before, inside & ~after
    owned = first[:-1][np.diff(first) > 0]
    starts[owned] = inside[owned]
    stops[owned[1:] - 1] = inside[owned[1:] - 1]
    a, b = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    runs = np.searchsorted(a, first)
    home = np.repeat(first[:-1], np.diff(runs))
    items: list[set] = [set() for _ in range(n)]
    for docs, numbers in pairs:
        for doc, name in zip(docs, names[numbers], strict=True):
            if name is not None:
                items[doc].add(name)
    pairs_of = pa.StructArray.from_arrays([pa.array(a - home), pa.array(b - home)], ["a", "b"])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(n, part)), pa.array(np.arange(n, dtype=np.int32)), ids, pa.array(np.diff(first)),
            pa.ListArray.from_arrays(pa.array(runs, pa.int32()), pairs_of), pa.array([sorted(i) for i in items], pa.list_(pa.string())),
        ],
        ["part", "row", "doc_id", "n_words", "runs", "items"],
    )


def covered(runs: Column) -> Column:
    """Words inside any of the runs, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n"))

    def add(so_far: Column, run: Column) -> Column:
        fresh = F.greatest(F.lit(0).cast("long"), run["b"] - F.greatest(run["a"], so_far["upto"]))
        return F.struct(F.greatest(so_far["upto"], run["b"]).alias("upto"), (so_far["n"] + fresh).alias("n"))

    return F.aggregate(F.array_sort(runs), start, add)["n"]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Which words of ``docs`` (doc_id, text) stem from ``benchmark`` (item_id, text).

    Returns doc_id, n_words, n_hit and the sorted ids ``items`` per document.
    Benchmarks of more than ``block_words`` words are searched block by block.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.select(F.sum(F.octet_length("text") / 2)).first()[0] or 0
    blocks = max(1, int(-(-size // block_words)))
    index = stored(build_index(docs), "postings")
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        part = search(index, [(r.item_id, r.text) for r in own], window, slack)
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        found = found.groupBy("part", "row", "doc_id", "n_words").agg(
            F.flatten(F.collect_list("runs")).alias("runs"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")
        )
    return found.select("doc_id", "n_words", covered(F.col("runs")).alias("n_hit"), F.array_sort("items").alias("items"))


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of ten benchmark words."""
    found = find_contamination(
        read_table(spark, tables_dir, "documents", "doc_id", "text"), read_table(spark, tables_dir, "benchmark", "item_id", "text")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
