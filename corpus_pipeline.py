"""Turn a raw document table into a training mix.

Toxic documents go, of near-duplicates one stays, passages that earlier
documents hold are cut out, documents with benchmark passages go, and the rest is
mixed by source.  Every stage takes ``(spark, docs, tables_dir)`` and returns the
rows and columns the next one works on; ``run`` writes each stage's result below
the shared checkpoint folder, so a lost executor never repeats an earlier stage.

Rows are matched by id and text, so repeated ids do no harm; rows equal in both
count as one document from the second stage on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propsift.llm.contamination import find_contamination
from propsift.llm.mixing import mix_sources, text_of_spans
from propsift.llm.near_duplicates import group_near_duplicates
from propsift.llm.repeats import remove_repeats
from propsift.llm.tables import finished, read_table, stored
from propsift.llm.toxicity import fit_on_tables

TOXIC_FROM = 0.4
#: Shortest repeated passage that is cut, in bytes: about thirty words.
REPEATED_BYTES = 160


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity chain does not reject."""
    scored = fit_on_tables(spark, tables_dir).score(docs.select(F.struct("*").alias("row"), "text"), "row")
    return scored.where(F.col("p_toxic") < TOXIC_FROM).select("row.*")


def matched(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` as a struct ``row`` with what ``found`` has for its doc_id and text_hash."""
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("_hash"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("text_hash"))
    return rows.join(found, same).dropDuplicates(["doc_id", "text_hash"])


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates."""
    found = finished(lambda: group_near_duplicates(docs), "copies")
    grouped = found.where("n_shingles > 0").groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("one"))
    alone = found.where("n_shingles = 0").select("doc_id", "text_hash")
    return matched(docs, grouped.select("one.*").unionByName(alone)).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; emptied ones go."""
    found = remove_repeats(docs, REPEATED_BYTES).where("n_bytes = 0 or octet_length(kept) > 0")
    # A cut inside a character leaves bytes that are no text; they go as well.
    rest = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    text = F.when(F.size("spans") > 0, rest).otherwise(F.col("kept").cast("string"))
    found = found.select("doc_id", "text_hash", "n_bytes", text.alias("left"))
    narrow = docs.withColumn("_hash", F.xxhash64("text")).select(
        F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "_hash", F.col("text").isNull().alias("_null")
    )
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("text_hash"))
    joined = narrow.join(found, same).dropDuplicates(["doc_id", "text_hash"])
    new = {"text": F.when(~F.col("_null"), F.col("left")), "n_chars": F.length("left").cast("long")}
    return joined.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    benchmark = read_table(spark, tables_dir, "benchmark", "item_id", "text")

    def hits() -> DataFrame:
        return find_contamination(texts, benchmark).where("n_hit > 0").select(F.col("doc_id").alias("_hit")).distinct()

    hit = finished(hits, "contaminated")
    return docs.join(hit, F.xxhash64(docs["text"]) == F.col("_hit"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of the mix with the text it takes from each, ``taken`` words, repeats included."""
    chosen = finished(lambda: mix_sources(docs).where("taken > 0").dropDuplicates(["doc_id", "text_hash"]), "mix-taken")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("_hash"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("text_hash"))
    mixed = rows.join(chosen.select("doc_id", "text_hash", "size", "taken", "spans"), same)
    mixed = mixed.select("row", "taken", text_of_spans(F.col("row.text"), F.col("size"), F.col("spans")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return mixed.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns if c != "taken"], "taken")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_copy),
    ("repeated_passages", cut_repeats),
    ("contamination", drop_contaminated),
    ("source_mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the document table in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
