"""Count tokens of whole texts, encoding huge texts in overlapping chunks.

A text longer than one chunk is encoded piece by piece.  Neighbouring chunks
overlap, and both encodings are spliced at a boundary that is provably the same
in the whole text: both have a token start there, the character before it is not
white space and the character at it is, so no token can reach across, and the
tokens that follow agree.  Where an overlap has no such boundary it is doubled
until one appears or the text ends.

Texts stay where they are read: the count is one narrow stage.  Memory follows
the chunk size and the longest single text.  Defined results for odd rows: a
null or empty text has 0 bytes and 0 tokens; repeated rows are counted alike.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from propsift.llm.bytetext import in_slices
from propsift.llm.tables import read_table

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 400
AGREEING_TOKENS = 8


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, without truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_chunk(tokenizer: Tokenizer, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and the character at which each token starts."""
    got = tokenizer.encode(text, add_special_tokens=False)
    return np.array(got.ids, np.int64), np.array([a for a, _ in got.offsets], np.int64)


def splice_point(text: str, at: int, left: tuple, right: tuple, agree: int = AGREEING_TOKENS) -> tuple[int, int] | None:
    """Token numbers in ``left`` and ``right`` of the first stable common boundary.

    ``at`` is where the right chunk starts in the left one's text.
    """
    (left_ids, left_at), (right_ids, right_at) = left, right
    for r in range(1, len(right_at)):
        char = at + int(right_at[r])
        if char >= len(text):
            return None
        if not text[char].isspace() or text[char - 1].isspace():
            continue
        k = int(np.searchsorted(left_at, char))
        if k + agree > len(left_at):
            return None
        same = np.array_equal(left_ids[k : k + agree], right_ids[r : r + agree])
        if left_at[k] == char and same and np.array_equal(left_at[k : k + agree] - at, right_at[r : r + agree]):
            return k, r
    return None


def encode_long(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[np.ndarray]:
    """Token ids of a long text as pieces, encoded chunk by chunk."""
    pieces, start = [], 0
    part = text[:chunk]
    left = encode_chunk(tokenizer, part)
    while start + len(part) < len(text):
        width, joint = overlap, None
        while joint is None and width < len(part):
            following = start + len(part) - width
            right_text = text[following : following + max(chunk, 2 * width)]
            right = encode_chunk(tokenizer, right_text)
            joint = splice_point(part, len(part) - width, left, right)
            width *= 2
        if joint is None:  # no boundary in all of this chunk: encode a wider one instead
            part = text[start : start + 2 * len(part)]
            left = encode_chunk(tokenizer, part)
            continue
        pieces.append(left[0][: joint[0]])
        # The next chunk counts from the boundary, so it can be encoded anew from there.
        cut = int(right[1][joint[1]])
        start, part = following + cut, right_text[cut:]
        left = right[0][joint[1] :], right[1][joint[1] :] - cut
    return [*pieces, left[0]]


def count_tokens(docs: DataFrame, definition: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row of ``docs`` (doc_id, text).

    ``definition`` is the tokenizer's JSON text, so executors need no file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = load_tokenizer(shared.value)
        for batch in in_slices(batches, "text", 1 << 20):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            short = [i for i, t in enumerate(texts) if len(t) <= chunk]
            counts = np.zeros(len(texts), np.int64)
            counts[short] = [len(e) for e in tokenizer.encode_batch_fast([texts[i] for i in short], add_special_tokens=False)]
            for i in set(range(len(texts))).difference(short):
                counts[i] = sum(map(len, encode_long(tokenizer, texts[i], chunk, overlap)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"]
            )

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def token_count_job(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of every document and whether they exceed ``limit``.

    ``tokenizer`` is a JSON definition file, by default the byte-level one in
    the folder that ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    counted = count_tokens(read_table(spark, tables_dir, "documents", "doc_id", "text"), definition)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
