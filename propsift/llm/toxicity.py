"""Predict toxicity categories with a chain of sparse linear classifiers.

The categories are learned one after another.  Each model sees which words a
text holds and the probabilities of all earlier categories.  For training, those
probabilities come from models that did not see the row (out-of-fold), neither in
their weights nor in the choice of their words, so a later model learns to trust an
earlier one as much as it deserves on new texts.

Fitting uses at most ``most_labelled`` labelled rows, picked by a seeded hash,
so it takes the same time on any corpus; scoring is one narrow stage over all
texts.  Defined results for odd rows: null and empty texts have no words and get
the probabilities of such a text; rows with a null label are not learned from;
repeated rows are scored alike; an empty corpus gives no rows, and a corpus
without any labelled text is an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propsift.llm.bytetext import find_words, in_slices, read_texts, span_hash, word_table
from propsift.llm.tables import read_table, stored

CATEGORIES = ["low_quality", "toxic"]
MOST_LABELLED = 20_000
MOST_WORDS = 3_000
#: Text that a task hashes at once; its arrays take some fifty times as much memory.
SLICE_BYTES = 1 << 19
STEM_BYTES = (5, 7, 9)

_SYMBOLS = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
LETTERS = word_table(bytes([*range(0x21), *_SYMBOLS, 0x7F]))
SYMBOLS = np.isin(np.arange(256), _SYMBOLS)


def word_hits(column: pa.Array, vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, word) pairs: words, their beginnings and runs of symbols.

    Text is read in lower case.  Beginnings stand in for stems, by which insults
    are known in languages that inflect or compound them.

    Words are hashes, or with a sorted ``vocabulary`` places in it, others left out.
    """
    texts = read_texts(column).lowered()
    sums, rows, hashes = texts.sums(), [], []
    for table in (LETTERS, SYMBOLS):
        words = find_words(texts, table)
        rows.append(np.repeat(np.arange(len(column)), words.counts))
        hashes.append(span_hash(sums, words.starts, words.ends))
        for width in STEM_BYTES if table is LETTERS else ():
            longer = words.ends - words.starts > width
            rows.append(rows[0][longer])
            hashes.append(span_hash(sums, words.starts[longer], words.starts[longer] + width))
    row, word = np.concatenate(rows), np.concatenate(hashes)
    if vocabulary is not None:
        place = np.minimum(np.searchsorted(vocabulary, word), max(0, len(vocabulary) - 1))
        known = vocabulary[place] == word if len(vocabulary) else np.zeros(len(word), bool)
        row, word = row[known], place[known]
    order = np.lexsort((word, row))
    row, word = row[order], word[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (word[1:] != word[:-1])
    return row[fresh], word[fresh]


@dataclass
class SparseModel:
    """A logistic model over word presence and earlier categories."""

    words: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def probability(self, row: np.ndarray, word: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Of each row; ``row`` and ``word`` are distinct pairs with word hashes."""
        total = self.bias + earlier @ self.earlier
        if len(self.words):
            place = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
            known = self.words[place] == word
            total = total + np.bincount(row[known], self.weights[place[known]], len(earlier))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def telling_words(row: np.ndarray, word: np.ndarray, label: np.ndarray, most: int) -> np.ndarray:
    """The words whose presence depends most on the label, by chi-squared."""
    names, code = np.unique(word, return_inverse=True)
    n, positive = np.bincount(code), np.bincount(code, label[row])
    share = np.clip(label.mean(), 1e-6, 1 - 1e-6)
    score = (positive - n * share) ** 2 / (n * share * (1 - share))
    score[n < 3] = 0
    best = np.argsort(-score, kind="stable")[:most]
    return np.sort(names[best[score[best] > 0]])


def fit_sparse(row: np.ndarray, word: np.ndarray, earlier: np.ndarray, label: np.ndarray, penalty: float = 2e-4, steps: int = 400) -> SparseModel:
    """L1-penalised logistic regression by accelerated proximal gradient steps."""
    names = telling_words(row, word, label, MOST_WORDS)
    place = np.minimum(np.searchsorted(names, word), max(0, len(names) - 1))
    known = names[place] == word if len(names) else np.zeros(len(word), bool)
    row, place = row[known], place[known]
    n, k, m = len(label), len(names), earlier.shape[1]

    def forward(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, w[place], n) + earlier @ w[k : k + m] + w[-1]

    def backward(r: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(place, r[row], k)[:k], earlier.T @ r, [r.sum()]])

    v = np.ones(k + m + 1)
    for _ in range(20):
        v = backward(forward(v))
        size = np.sqrt(v @ v)
        v /= size
    rate = 4 * n / (size * 1.05)
    weight = ahead = np.zeros(k + m + 1)
    pace = 1.0
    for _ in range(steps):
        miss = 1 / (1 + np.exp(-np.clip(forward(ahead), -30, 30))) - label
        moved = ahead - rate / n * backward(miss)
        moved[:k] = np.sign(moved[:k]) * np.maximum(np.abs(moved[:k]) - rate * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / faster * (moved - weight)
        weight, pace = moved, faster
    used = np.flatnonzero(weight[:k])
    return SparseModel(names[used], weight[used], weight[k : k + m], float(weight[-1]))


@dataclass
class ToxicityChain:
    """A fitted chain: ``models[i]`` predicts ``categories[i]``."""

    categories: list[str]
    models: list[SparseModel]

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """One row per text, one column per category."""
        vocabulary = np.unique(np.concatenate([m.words for m in self.models]))
        row, place = word_hits(column, vocabulary)
        word = vocabulary[place] if len(vocabulary) else place.astype(np.uint64)
        found = np.zeros((len(column), 0))
        for model in self.models:
            found = np.column_stack([found, model.probability(row, word, found)])
        return found

    def score(self, docs: DataFrame, keep: str) -> DataFrame:
        """``keep`` (one column of ``docs``, passed through) and the probability
        ``p_<category>`` of each category, from the column ``text``."""
        chain = docs.sparkSession.sparkContext.broadcast(self)
        names = [f"p_{c}" for c in self.categories]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_slices(batches, "text", SLICE_BYTES):
                found = chain.value.probabilities(batch.column("text"))
                yield pa.RecordBatch.from_arrays([batch.column(keep), *[pa.array(p) for p in found.T]], [keep, *names])

        rows = docs.select(keep, "text")
        schema = docs.select(keep, *[F.lit(0.0).alias(n) for n in names]).schema
        return rows.mapInArrow(run, schema)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], folds: int = 3, most_labelled: int = MOST_LABELLED, seed: int = 5) -> ToxicityChain:
    """Fit the chain on texts (doc_id, text) and labels (doc_id, 0/1 per category)."""
    key = F.xxhash64("doc_id", F.lit(seed))
    chosen = labels.dropna(subset=["doc_id", *categories]).orderBy(key, "doc_id").limit(most_labelled)
    chosen = chosen.select("doc_id", *categories, F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(folds)).alias("fold"))
    values = [*categories, "fold"]
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", *values)

    def word_lists(vocabulary: np.ndarray | None) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_slices(batches, "text", SLICE_BYTES):
                row, word = word_hits(batch.column("text"), vocabulary)
                ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
                words = pa.ListArray.from_arrays(pa.array(ends), pa.array(word.view(np.int64)))
                yield pa.RecordBatch.from_arrays([words, *[batch.column(c).cast(pa.float64()) for c in values]], ["words", *values])

        return joined.mapInArrow(run, "words array<long>, " + ", ".join(f"{c} double" for c in values))

    # Words that tell nothing are left behind before rows come to the driver.  A fold's
    # model has words of its own, picked without the rows it is to predict.
    trained = [(c, None) for c in categories] + [(c, f) for c in categories[:-1] for f in range(folds)]

    def seen(left_out: int | None, value: F.Column) -> F.Column:
        return value if left_out is None else F.when(F.col("fold") != left_out, value)

    sums = [F.sum(seen(f, F.col(c))).alias(f"with_{i}") for i, (c, f) in enumerate(trained)]
    sums += [F.count(seen(f, F.lit(1))).alias(f"n_{i}") for i, (_, f) in enumerate(trained)]
    counts = word_lists(None).select(F.explode("words").alias("word"), *values).groupBy("word").agg(F.count("*").alias("n"), *sums)
    counts = stored(counts.where("n >= 3"), "toxicity-words")
    shares = joined.agg(*[F.avg(seen(f, F.col(c))) for c, f in trained]).first()
    picked: dict[tuple[str, int | None], np.ndarray] = {}
    for i, model in enumerate(trained):
        share = min(max(shares[i] or 0.0, 1e-6), 1 - 1e-6)
        score = F.pow(F.col(f"with_{i}") - F.col(f"n_{i}") * share, 2) / F.col(f"n_{i}")
        best = counts.where(F.col(f"n_{i}") >= 3).orderBy(score.desc(), "word").limit(MOST_WORDS).select("word").collect()
        picked[model] = np.array([r.word for r in best], np.int64).view(np.uint64)
    names = np.unique(np.concatenate(list(picked.values())))

    table = word_lists(names).toArrow().combine_chunks()
    if not table.num_rows:
        if not docs.isEmpty():
            raise ValueError("no labelled texts to learn from")
        blank = [SparseModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(i), 0.0) for i in range(len(categories))]
        return ToxicityChain(categories, blank)
    lists = table["words"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    place = lists.flatten().to_numpy()
    word = names[place] if len(names) else place.view(np.uint64)
    row = np.repeat(np.arange(table.num_rows), np.diff(lists.offsets.to_numpy()))
    fold = table["fold"].to_numpy()
    models, earlier = [], np.zeros((table.num_rows, 0))
    for i, category in enumerate(categories):
        label = table[category].to_numpy()
        known = np.isin(word, picked[category, None])
        models.append(fit_sparse(row[known], word[known], earlier, label))
        if i + 1 < len(categories):
            unseen = np.zeros(len(label))
            for f in range(folds):
                inside = (fold[row] != f) & np.isin(word, picked[category, f])
                others = np.cumsum(fold != f) - 1
                part = fit_sparse(others[row[inside]], word[inside], earlier[fold != f], label[fold != f])
                unseen[fold == f] = part.probability(row, word, earlier)[fold == f]
            earlier = np.column_stack([earlier, unseen])
    return ToxicityChain(categories, models)


def fit_on_tables(spark: SparkSession, tables_dir: str) -> ToxicityChain:
    """The chain over both judgements of the label table: low quality, then toxic."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return fit_chain(read_table(spark, tables_dir, "documents", "doc_id", "text"), labels, CATEGORIES)


def toxicity_job(spark: SparkSession, tables_dir: str, reject_from: float = 0.4) -> DataFrame:
    """Category probabilities of every document and whether it is toxic."""
    scored = fit_on_tables(spark, tables_dir).score(read_table(spark, tables_dir, "documents", "doc_id", "text"), "doc_id")
    return scored.withColumn("toxic", F.col("p_toxic") >= reject_from)
