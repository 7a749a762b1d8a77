"""Collocations: phrases whose words occur together far more often than by chance.

Phrases are mined by sampling.  A sample of the documents proposes which phrases are
frequent.  One pass over all documents then counts exactly, and together, the proposed
phrases and their negative border: every phrase in the texts that was not proposed
although both phrases one word shorter inside it were.  A frequent phrase in the border
shows that the sample missed something, and longer phrases around it may be frequent
too.  An expansion pass counts all of those, of every length, which closes the search.
Results are therefore exact whatever the sample holds; a good sample only saves work.

Tasks receive the known phrases as a bit table of fixed size.  A wrong hit in it costs
one more counted phrase and never changes a count.  Counts are summed per task before they
are shuffled, so a very common phrase is one row per task.

Defined results for odd rows: null and empty texts hold no words; a null language is
``und``; repeated rows count as often as they occur; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propsift.llm.bytetext import U64, find_words, in_slices, mix, read_texts, span_hash, word_table
from propsift.llm.tables import read_table, stored

LONGEST = 5
SLICE_BYTES = 1 << 20
FILTER_BITS = 26
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"

COUNTED = "lang string, words int, phrase string, n long"

_WORDS = word_table(b" \t" + PIECE_ENDS)
_ENDS = ~word_table(PIECE_ENDS)
_STEP = U64(0x9E3779B97F4A7C15)


class PhraseSlice:
    """Words of some rows (lang, text), with hashes of the phrases that start at them."""

    def __init__(self, batch: pa.RecordBatch):
        texts = read_texts(batch.column("text")).lowered()
        words = find_words(texts, _WORDS)
        row = np.repeat(np.arange(batch.num_rows), words.counts)
        langs = batch.column("lang").dictionary_encode()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[row]
        self.texts, self.lengths, self.first = texts, words.ends - words.starts, words.first
        # Rows and ends of pieces both only grow along the text, so their sum tells pieces apart.
        self.piece = row + np.searchsorted(np.flatnonzero(_ENDS[texts.data]), words.starts)
        self.word_hash = span_hash(texts.sums(), words.starts, words.ends)

    @cached_property
    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """The different words, and the number of each word among them."""
        ends = np.concatenate([[0], np.cumsum(self.lengths)])
        letters = np.ascontiguousarray(self.texts.data[_WORDS[self.texts.data]])
        coded = pa.LargeStringArray.from_buffers(len(self.lengths), pa.py_buffer(ends), pa.py_buffer(letters)).dictionary_encode()
        return coded.dictionary, coded.indices.to_numpy().astype(np.int64)

    def start_hash(self) -> np.ndarray:
        return mix(self.word_hash ^ mix(hashes(self.langs) + _STEP)[self.lang])

    def longer_hash(self, shorter: np.ndarray, at: np.ndarray, words: int) -> np.ndarray:
        """Hashes of phrases of ``words`` words from those of their first words."""
        return mix(shorter * _STEP + self.word_hash[at + words - 1])

    def made_of(self, known: np.ndarray, fresh: np.ndarray | None, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Number of words, first words and hashes of the phrases that are to be counted."""
        at, shorter = np.arange(len(self.word_hash)), self.start_hash()
        # Whether a phrase is fresh or holds a fresh one.
        new = np.zeros(len(at), bool)
        for words in range(2, longest + 1):
            # ``at`` holds where phrases one word shorter start that may be frequent.
            if fresh is not None:
                new |= holds(fresh, shorter)
            hit = holds(known, shorter) | new
            at, shorter, new = at[hit], shorter[hit], new[hit]
            pair = np.flatnonzero(np.diff(at) == 1)
            pair = pair[at[pair] + words - 1 < len(self.piece)]
            pair = pair[self.piece[at[pair]] == self.piece[at[pair] + words - 1]]
            at, new = at[pair], new[pair] | new[pair + 1]
            shorter = self.longer_hash(shorter[pair], at, words)
            wanted = slice(None) if fresh is None else new
            yield words, at[wanted], shorter[wanted]

    def rows(self, at: np.ndarray, words: int) -> pa.RecordBatch:
        """How often each of the phrases that start at the words ``at`` does so."""
        names, word = self.numbered
        code = self.lang[at].astype(np.int64)
        for j in range(words):
            code, different = pd.factorize(code * len(names) + word[at + j])
        times = np.bincount(code, minlength=len(different))
        one = np.zeros(len(different), np.int64)
        one[code] = at
        parts = [names.take(pa.array(word[one + j])) for j in range(words)]
        phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))
        return counted_rows(self.langs.take(pa.array(self.lang[one])), words, phrase, times)

    def totals(self) -> pa.RecordBatch:
        """All words of each language, as the phrase of no words."""
        return counted_rows(self.langs, 0, pa.array([""] * len(self.langs)), np.bincount(self.lang, minlength=len(self.langs)))


def hashes(strings: pa.Array) -> np.ndarray:
    texts = read_texts(strings)
    return span_hash(texts.sums(), texts.offsets[:-1], texts.offsets[1:])


def counted_rows(lang: pa.Array, words: int, phrase: pa.Array, times: np.ndarray) -> pa.RecordBatch:
    size = pa.array(np.full(len(times), words, np.int32))
    return pa.RecordBatch.from_arrays(
        [lang.cast(pa.string()), size, phrase.cast(pa.string()), pa.array(times.astype(np.int64))], ["lang", "words", "phrase", "n"]
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Exact counts (lang, words, phrase, n) of single words, and of all words as the phrase of none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", SLICE_BYTES):
            part = PhraseSlice(batch)
            yield part.totals()
            yield part.rows(np.arange(len(part.piece)), 1)

    return summed(texts.mapInArrow(run, COUNTED))


def count_phrases(
    texts: DataFrame, least: int, known: bytes, fresh: bytes | None, longest: int, mostly_rare: bool = True
) -> DataFrame:
    """Exact counts (lang, words, phrase, n) of the frequent phrases made of known ones.

    A phrase is made of known ones if the phrases without its last and without its first
    word are both in the bit table ``known``.  With a table ``fresh``, phrases count that
    hold a fresh one, and are otherwise made of known ones or of phrases counted here.
    If most such phrases are rare, their hashes are summed first, and only phrases whose
    hash reaches ``least`` are then counted by their words.
    """
    context = texts.sparkSession.sparkContext
    tables = context.broadcast((known, fresh))

    def opened(blobs: tuple) -> list:
        return [None if b is None else np.frombuffer(b, np.uint8) for b in blobs]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", SLICE_BYTES):
            for _, _, key in PhraseSlice(batch).made_of(*opened(tables.value), longest):
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64))], ["key"])

    promising = texts.mapInArrow(add_up, "key long").groupBy("key").count().where(F.col("count") >= least)
    likely = context.broadcast((bit_table(promising.select("key")) if mostly_rare else None,))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", SLICE_BYTES):
            part = PhraseSlice(batch)
            for words, at, key in part.made_of(*opened(tables.value), longest):
                if mostly_rare:
                    at = at[holds(opened(likely.value)[0], key)]
                if len(at):
                    yield part.rows(at, words)

    return summed(texts.mapInArrow(run, COUNTED))


def summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def holds(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set."""
    place = keys & U64(8 * len(table) - 1)
    return (table[place >> U64(3)] >> (place & U64(7)).astype(np.uint8)) & 1 == 1


def phrase_keys(phrases: DataFrame) -> DataFrame:
    """The hash ``key`` of each of ``phrases`` (lang, phrase)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = PhraseSlice(batch)
            at, last = part.first[:-1], part.first[1:]
            at, last = at[last > at], last[last > at]
            key = part.start_hash()[at]
            for words in range(2, int((last - at).max(initial=0)) + 1):
                more = last - at >= words
                key[more] = part.longer_hash(key[more], at[more], words)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64))], ["key"])

    return phrases.select("lang", F.col("phrase").alias("text")).mapInArrow(run, "key long")


def bit_table(keys: DataFrame, bits: int = FILTER_BITS) -> bytes:
    """A table of at most 2^bits bits in which those of ``keys`` are set.

    At most one row per 64 bits reaches the driver, however many keys there are.  A sparse
    table is folded in half until one bit in 64 is set, so few keys make a small table.
    """
    place = F.col("key").bitwiseAND(F.lit((1 << bits) - 1))
    cells = keys.groupBy(F.shiftright(place, 6).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, int(key & 63)))").alias("bits"))
    rows = cells.toArrow()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[rows.column("cell").to_numpy()] = rows.column("bits").to_numpy()
    while len(table) > 1024 and np.bitwise_count(table).sum() < len(table) / 2:
        table = table[: len(table) // 2] | table[len(table) // 2 :]
    return table.astype("<i8").tobytes()


def frequent_phrases(texts: DataFrame, least: int, longest: int = LONGEST, proposed: DataFrame | None = None) -> DataFrame:
    """Every phrase that occurs ``least`` times or more in ``texts`` (lang, text), with its count.

    Rows (lang, words, phrase, n); the phrase of no words holds the total of a language.
    Without ``proposed`` phrases the first pass knows single words only, and the second
    one counts all longer phrases around the pairs that it found.
    """
    frequent = stored(count_words(texts).where((F.col("n") >= least) | (F.col("words") == 0)), "phrases")
    known = frequent.where("words = 1").select("lang", "phrase")
    if proposed is not None:
        known = known.unionByName(proposed)
    border = count_phrases(texts, least, bit_table(phrase_keys(known)), None, longest)
    frequent = stored(frequent.unionByName(border.where(F.col("n") >= least)), "phrases")
    missed = frequent.where(F.col("words").between(2, longest - 1)).join(known, ["lang", "phrase"], "left_anti")
    if missed.isEmpty():
        return frequent
    # An uncounted frequent phrase holds a missed one, and so do all its uncounted parts.
    tables = bit_table(phrase_keys(frequent.where("words > 0"))), bit_table(phrase_keys(missed))
    around = count_phrases(texts, least, *tables, longest, mostly_rare=proposed is None).where(F.col("n") >= least)
    return stored(frequent.unionByName(around.join(frequent, ["lang", "phrase"], "left_anti").select(frequent.columns)), "phrases")


def sampled_phrases(texts: DataFrame, least: int, longest: int = LONGEST, share: float = 0.2, seed: int = 5) -> DataFrame:
    """``frequent_phrases``, proposed by a sample of ``share`` of the rows.

    The sample's threshold lies two standard deviations below the expected count of a
    phrase that is just frequent, so few are missed.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), *texts.columns), F.lit(10_000)) < round(10_000 * share)
    expected = least * share
    sample = stored(texts.where(drawn).select("lang", "text"), "phrase-sample")
    proposed = frequent_phrases(sample, max(2, int(expected - 2 * expected**0.5)), longest)
    return frequent_phrases(texts.select("lang", "text"), least, longest, proposed.where("words > 1").select("lang", "phrase"))


def part(phrase: Column, first: Column, words: Column) -> Column:
    """``words`` words of a phrase from word ``first`` (from 1) on."""
    return F.array_join(F.slice(F.split(phrase, " "), first, words), " ")


def collocations(counts: DataFrame, absorbed: int = 100) -> DataFrame:
    """Score the phrases of two words and more in ``counts`` (see ``frequent_phrases``).

    A phrase is as strong as at its weakest cut: the score compares how often it occurs
    with what its two parts would give by chance.  A phrase goes if a longer one around
    it has ``absorbed`` percent of its count or more.
    """
    phrases = counts.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))
    single = counts.select("lang", "phrase", F.col("n").cast("decimal(19,0)").alias("count"))
    totals = counts.where("words = 0").select("lang", "n")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("*", part(F.col("phrase"), F.lit(1), F.col("k")).alias("left"), part(F.col("phrase"), F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    cuts = cuts.join(single.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
    cuts = cuts.join(single.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
    cuts = cuts.join(F.broadcast(totals), "lang")
    cuts = cuts.withColumn("score", F.expr("(cast(1000 as decimal(4,0)) * cast(a as decimal(17,0)) * cast(n as decimal(17,0))) div (l * r)"))
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", F.col("l").cast("long").alias("l"), F.col("r").cast("long").alias("r"), "n")).alias("cut"))
    inner = phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    around = inner.groupBy("lang", part(F.col("phrase"), F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    scored = weakest.join(around, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("cut.a") * absorbed, F.lit(True)))
    return scored.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def strongest(scored: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language, with their ``rank``."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # A language may hold most phrases, so each of many parts first keeps its own best.
    dealt = scored.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for group in (["lang", "_part"], ["lang"]):
        dealt = dealt.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= most)
    return dealt.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, tables_dir: str, least: int = 100, most: int = 2000) -> DataFrame:
    """The strongest collocations of each language of the corpus."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "lang", "text")
    texts = docs.where("text is not null").withColumn("lang", F.coalesce("lang", F.lit("und")))
    return strongest(collocations(sampled_phrases(texts, least)), most)
