"""Remove passages that an earlier document already holds, byte by byte.

Every suffix of every text is compared by its first 50 bytes, as in a suffix
array, but built in blocks.  Texts are packed in document order.  Positions in a
difference cover (6 of every 31) are the sample: whatever the distance between
two suffixes, both reach a sample position within the next 30 bytes together.
So two equal stretches of 50 bytes always share a sampled stretch of 20.

First the sampled stretches are ranked.  One that occurs once only settles all
suffixes that run through it, which are most of them.  The others are then sorted
one bucket at a time, a bucket being a range of hashes, to find which occurred in
an earlier pack.  Packs send each distinct key once and get one bit back, so a
passage in a third of all texts weighs no more than others, and memory is bound
by the sizes of a pack and a bucket.

Defined results for odd rows: a null text is empty; texts under 50 bytes stay
whole; repeated rows, and rows that share an id, do not remove each other's
bytes; rows with a null id come after all others; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propsift.llm.bytetext import U64, Texts, read_texts, span_hash
from propsift.llm.tables import read_table, release_shuffles, stored

PERIOD = 31
#: A perfect difference set: the differences of its members take every value modulo 31.
COVER = np.array([1, 5, 11, 24, 25, 27])
PACK_BYTES = 2 << 20
BUCKET_BYTES = 12 << 20
ROUNDS = 2
LAST = 2**63 - 1

PACK = "pack long, ids binary, hashes binary, ends binary, data binary"


def pack_texts(docs: DataFrame) -> DataFrame:
    """Texts of ``docs`` (doc_id, text) in packs of about ``PACK_BYTES``.

    All ids of a pack are below those of the next; ``pack`` is its smallest id.
    """

    def emit(rows: pa.Table) -> pa.RecordBatch:
        texts = read_texts(rows["text"].combine_chunks())
        ids = rows["id"].to_numpy()
        blobs = [ids, rows["text_hash"].to_numpy(), texts.offsets[1:], texts.data]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[:1]), *[pa.array([b.tobytes()], pa.large_binary()).cast(pa.binary()) for b in blobs]],
            ["pack", "ids", "hashes", "ends", "data"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([waiting, rows]) if waiting is not None else rows
            ids, sizes = rows["id"].to_numpy(), np.cumsum(rows["n_bytes"].to_numpy())
            first = 0
            while True:
                done = sizes[first - 1] if first else 0
                cut = int(np.searchsorted(sizes, done + PACK_BYTES)) + 1
                while cut < len(ids) and ids[cut] == ids[cut - 1]:
                    cut += 1
                if cut >= len(ids):
                    break
                yield emit(rows.slice(first, cut - first))
                first = cut
            waiting = rows.slice(first)
        if waiting is not None and waiting.num_rows:
            yield emit(waiting)

    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"), F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text",
    )
    return rows.repartitionByRange("id").sortWithinPartitions("id", "text_hash").mapInArrow(run, PACK)


class Pack:
    """One pack of texts with the hashes its suffixes are compared by."""

    def __init__(self, batch: pa.RecordBatch, row: int, width: int):
        def blob(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(batch.column(name)[row].as_buffer(), kind)

        self.key, self.width = batch.column("pack")[row].as_py(), width
        self.ids, self.hashes = blob("ids", np.int64), blob("hashes", np.int64)
        self.texts = Texts(blob("data", np.uint8), np.append(0, blob("ends", np.int64)))
        self.sums = self.texts.sums()

    def sample(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of the difference cover and hashes of the stretches there."""
        short = self.width - PERIOD + 1
        lengths = np.maximum(self.texts.lengths - short + 1, 0)
        pattern = (np.arange(0, lengths.max(initial=0) + PERIOD, PERIOD)[:, None] + COVER).ravel()
        counts = np.searchsorted(pattern, lengths)
        places = np.concatenate([pattern[:n] + at for n, at in zip(counts, self.texts.offsets[:-1], strict=True)])
        return places, span_hash(self.sums, places, places + short)

    def unsettled(self, ranked: bytes | None, dropped: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes through a sampled stretch that occurs again, and their hashes."""
        places, hashes = self.sample()
        order = np.argsort(hashes)
        keys = hashes[order] >> U64(dropped)
        fresh = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        which = np.cumsum(fresh) - 1
        again = read_bits(ranked, int(fresh.sum())) | (np.bincount(which) > 1) if len(keys) else np.zeros(0, bool)
        shared = places[order[again[which]]]
        reach = np.zeros(self.texts.offsets[-1] + 1, np.int32)
        reach += np.bincount(np.maximum(shared - PERIOD + 1, 0), minlength=len(reach)).astype(np.int32)
        reach -= np.bincount(shared + 1, minlength=len(reach)).astype(np.int32)
        inside = np.cumsum(reach)[:-1] > 0
        for end, length in zip(self.texts.offsets[1:], self.texts.lengths, strict=True):
            inside[end - min(length, self.width - 1) : end] = False
        suffixes = np.flatnonzero(inside)
        return suffixes, span_hash(self.sums, suffixes, suffixes + self.width)

    def removed(self, ranked: bytes | None, earlier: bytes | None, dropped: int) -> np.ndarray:
        """Which bytes lie in a stretch that a smaller id's text also holds."""
        suffixes, hashes = self.unsettled(ranked, dropped)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        id_of = self.ids[np.searchsorted(self.texts.offsets, suffixes, "right") - 1]
        hit = suffixes[read_bits(earlier, len(keys))[which] | (id_of > id_of[first][which])] if len(keys) else suffixes
        reach = np.zeros(self.texts.offsets[-1] + 1, np.int32)
        reach[hit] += 1
        reach[hit + self.width] -= 1
        return np.cumsum(reach)[:-1] > 0


def squeeze(keys: np.ndarray) -> bytes:
    """Sorted keys as steps, the steps' bytes plane by plane, which compress well."""
    return np.diff(keys, prepend=U64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unsqueeze(blob: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(blob.as_buffer(), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(U64)[:, 0], dtype=U64)


def read_bits(bits: bytes | None, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits or b"", np.uint8), count=n).astype(bool) if n else np.zeros(0, bool)


def ask(packs: DataFrame, keys_of: Callable, buckets: int, rounds: int, earlier_only: bool, dropped: int = 0) -> DataFrame:
    """Rank the packs' keys bucket by bucket.

    A bucket is a range of hashes.  In each round only every ``rounds``-th bucket
    is sent and sorted, and its files are given up before the next, which bounds
    the disk in use.  Returns pack and ``answers``: in order of the buckets, one
    bit per distinct key of the pack, whether another pack (an earlier one, if
    ``earlier_only``) has the key too.  Keys come without their last ``dropped`` bits.
    """
    width = -(-(1 << 64 - dropped) // buckets)

    def send_round(turn: int) -> Callable:
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    keys = np.sort(keys_of(batch, row) >> U64(dropped))
                    keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
                    home = keys // U64(width) if buckets > 1 else np.zeros(len(keys), U64)
                    used, first = np.unique(home.astype(np.int64), return_index=True)
                    ends = [*first[1:], len(keys)]
                    own = [(int(b), squeeze(keys[i:j] - U64(int(b) * width))) for b, i, j in zip(used, first, ends, strict=False) if b % rounds == turn]
                    pack = batch.column("pack")[row].as_py()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([b for b, _ in own], pa.int64()), pa.array([pack] * len(own), pa.int64()), pa.array([k for _, k in own], pa.binary())],
                        ["bucket", "pack", "keys"],
                    )

        return send

    def sort_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by("pack")
        sizes = np.array([len(k.as_buffer()) // 8 for k in table["keys"]])
        keys = np.empty(sizes.sum(), U64)
        for k, end, size in zip(table["keys"], np.cumsum(sizes), sizes, strict=True):
            keys[end - size : end] = unsqueeze(k)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        same = np.append(False, keys[1:] == keys[:-1])
        del keys
        if not earlier_only:
            same |= np.append(same[1:], False)
        found = np.empty(len(order), bool)
        found[order] = same
        bits = [np.packbits(part).tobytes() for part in np.split(found, np.cumsum(sizes)[:-1])]
        return pa.table({"pack": table["pack"], "bucket": table["bucket"], "n": pa.array(sizes), "bits": pa.array(bits, pa.binary())})

    answers = None
    for turn in range(rounds):
        sent = packs.mapInArrow(send_round(turn), "bucket long, pack long, keys binary")
        part = stored(sent.groupBy("bucket").applyInArrow(sort_bucket, "pack long, bucket long, n long, bits binary"), "ranks")
        release_shuffles(packs.sparkSession)
        answers = part if answers is None else answers.unionByName(part)
    return answers.groupBy("pack").agg(F.array_sort(F.collect_list(F.struct("bucket", "n", "bits"))).alias("answers"))


def joined_bits(answers: pa.Scalar) -> bytes | None:
    """All answers to one pack as bits in the order of its keys."""
    parts = [read_bits(a["bits"], a["n"]) for a in answers.as_py() or []]
    return np.packbits(np.concatenate(parts)).tobytes() if parts else None


def remove_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """Cut from each text of ``docs`` (doc_id, text) what smaller ids already hold.

    ``width`` is the shortest repeated stretch in bytes, at least ``PERIOD``.
    Returns doc_id, text_hash, n_bytes, ``spans`` (from, to) removed and ``kept``,
    the remaining bytes.
    """
    spark = docs.sparkSession
    packs = stored(pack_texts(docs), "packs")
    release_shuffles(spark)
    size = packs.select(F.sum(F.octet_length("data").cast("long"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))

    # For the sample a false match only costs time, so its keys need few bits more than there are places.
    dropped = max(0, 64 - 12 - int(size).bit_length())

    def sampled(batch: pa.RecordBatch, row: int) -> np.ndarray:
        return Pack(batch, row, width).sample()[1]

    def unsettled(batch: pa.RecordBatch, row: int) -> np.ndarray:
        return Pack(batch, row, width).unsettled(joined_bits(batch.column("ranked")[row]), dropped)[1]

    ranks = ask(packs, sampled, buckets, 1, earlier_only=False, dropped=dropped).withColumnRenamed("answers", "ranked")
    known = packs.join(ranks, "pack", "left")
    suffixes = ask(known, unsettled, buckets, ROUNDS, earlier_only=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pack = Pack(batch, row, width)
                gone = pack.removed(joined_bits(batch.column("ranked")[row]), joined_bits(batch.column("answers")[row]), dropped)
                yield cut_rows(pack, gone)

    schema = "id long, text_hash long, n_bytes long, spans array<struct<a:long,b:long>>, kept binary"
    found = known.join(suffixes, "pack", "left").mapInArrow(cut, schema)
    doc_id = F.when(F.col("id") != LAST, F.col("id")).alias("doc_id")
    return found.select(doc_id, "text_hash", "n_bytes", "spans", "kept")


def cut_rows(pack: Pack, gone: np.ndarray) -> pa.RecordBatch:
    """Result rows of one pack, given which of its bytes go."""
    offsets = pack.texts.offsets
    before, after = np.append(False, gone[:-1])[: len(gone)], np.append(gone[1:], False)[: len(gone)]
    borders = offsets[:-1][np.diff(offsets) > 0]
    before[borders] = False
    after[borders[1:] - 1] = False
    a, b = np.flatnonzero(gone & ~before), np.flatnonzero(gone & ~after) + 1
    runs = np.searchsorted(a, offsets)
    home = np.repeat(offsets[:-1], np.diff(runs))
    spans = pa.StructArray.from_arrays([pa.array(a - home), pa.array(b - home)], ["a", "b"])
    left = np.append(0, np.cumsum(~gone))[offsets]
    kept = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(left.astype(np.int32).tobytes()), pa.py_buffer(pack.texts.data[~gone].tobytes())]
    )
    return pa.RecordBatch.from_arrays(
        [pa.array(pack.ids), pa.array(pack.hashes), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(runs, pa.int32()), spans), kept],
        ["id", "text_hash", "n_bytes", "spans", "kept"],
    )


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of an earlier one."""
    found = remove_repeats(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["b"] - s["a"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
