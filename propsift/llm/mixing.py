"""Mix sources to target shares by apportioning equal-token blocks.

The mix is as large as the corpus.  Each source gets a share by its weight,
at most ``most_repeats`` times its own size; what a source cannot use is shared
again among the others by weight.  Documents of a source are dealt into shards
of bounded size.  A shard's words, in a seeded order of its documents, form a
stream that is cut into blocks of ``block_words`` words, and highest quotients
(odd divisors 1, 3, 5, ...) decide how many blocks each source and then each of
its shards contributes.  Every block is repeated equally often, and a seeded
even spread picks the blocks taken once more.

The blocks of a document only say how many words it gives.  To keep its text
readable they are taken as whole copies and one connected passage, ``spans``.

All steps are DataFrame expressions.  Defined results for odd rows: a null or
empty text has size 0 and takes 0; a null source is a source of its own, ranked
last; equal rows are mixed like different ones; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propsift.llm.tables import read_table, stored

SHARD_ROWS = 2_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Add ``target`` words to one row per source (source, source_size).

    Weights are 1, 2, 3, 1, ... in code point order, null last.  Sources reach
    their limit in order of limit per weight, so whether one does follows from
    the sums over those before it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_limit = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sources.withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"))
        .withColumn("limit", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
        .withColumn("words", F.sum("source_size").over(everything))
        .withColumn("unspent", F.col("words") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
        .withColumn("full", F.col("limit_per_weight") <= F.col("unspent") / F.sum("weight").over(onwards))
        .withColumn("fixed", F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0)))
        .withColumn("open_weight", F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
        .withColumn(
            "target",
            F.when(F.col("full"), F.col("limit")).otherwise(
                (F.col("words") - F.col("fixed")) * F.col("weight") / F.col("open_weight")
            ),
        )
        .select("source", "source_size", "target")
    )


def apportion(cells: DataFrame, group: list[str], order: list[Column], share: str, seats: str, out: str) -> DataFrame:
    """Split each group's ``seats`` among its rows by highest quotients.

    Seat k of a row has the quotient share / (2k - 1).  Rounding each row's
    exact share gives every seat above a common quotient; the few seats that
    are then missing or too many are the next highest or the lowest ones.  The
    right common quotient differs by at most half a seat per row in total, which
    bounds the seats a row can still win or lose; only those are compared.
    """
    whole = Window.partitionBy(*group)
    exact = F.when(F.sum(share).over(whole) > 0, F.col(share) / F.sum(share).over(whole) * F.col(seats)).otherwise(F.lit(0.0))
    rounded = cells.withColumn("_base", F.floor(exact + F.lit(0.5)))
    rounded = rounded.withColumn(
        "_gap", F.when(F.sum(share).over(whole) > 0, F.col(seats) - F.sum("_base").over(whole)).otherwise(F.lit(0))
    )
    rounded = rounded.withColumn("_cell", F.row_number().over(whole.orderBy(*order)))
    reach = F.floor(exact * F.count("*").over(whole) / (2 * F.col(seats))) + 2
    rounded = rounded.withColumn("_reach", F.least(F.abs("_gap"), F.coalesce(reach, F.lit(2))).cast("long"))
    steps = F.when(F.col("_gap") != 0, F.sequence(F.lit(1).cast("long"), F.col("_reach")))
    seat = F.when(F.col("_gap") > 0, F.col("_base") + F.col("_step")).otherwise(F.col("_base") - F.col("_step") + 1)
    quotient = F.col(share) / (2 * F.col("_seat") - 1) * F.when(F.col("_gap") > 0, F.lit(-1)).otherwise(F.lit(1))
    moved = (
        rounded.withColumn("_step", F.explode(steps))
        .withColumn("_seat", seat)
        .where((F.col("_seat") >= 1) & (F.col(share) > 0))
        .withColumn("_rank", F.row_number().over(whole.orderBy(quotient, "_cell", "_step")))
        .where(F.col("_rank") <= F.abs("_gap"))
        .groupBy(*[F.col(c).alias(f"_{c}") for c in group], F.col("_cell").alias("_moved_cell"))
        .agg(F.sum(F.signum("_gap")).cast("long").alias("_moved"))
    )
    same = F.col("_cell") == F.col("_moved_cell")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (
        rounded.join(moved, same, "left")
        .withColumn(out, F.col("_base") + F.coalesce("_moved", F.lit(0)))
        .drop("_base", "_gap", "_reach", "_cell", "_moved_cell", "_moved", *[f"_{c}" for c in group])
    )


def mixing_plan(sized: DataFrame, seed: int, block_words: int, most_repeats: int) -> DataFrame:
    """One row per source and shard with the blocks it holds and its quota."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    targets = source_targets(sources.select("source", "source_size"), most_repeats)
    targets = targets.withColumn("_all", F.lit(0)).withColumn(
        "_blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    )
    quotas = apportion(targets, ["_all"], [F.col("source").asc_nulls_last()], "target", "_blocks", "source_quota")
    shards = (
        sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"), F.count("*").alias("slot_rows"))
        .withColumnRenamed("source", "_source")
    )
    cells = quotas.join(shards, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "_all", "_blocks")
    cells = cells.withColumn("slot_share", F.col("slot_size").cast("double"))
    cells = apportion(cells, ["source"], [F.col("slot")], "slot_share", "source_quota", "quota")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("slot_size") / block_words))
    # A shard's last block is short; its quota counts blocks of its own mean length.
    own = F.coalesce(F.round(F.try_divide(F.col("quota") * block_words * blocks, "slot_size")), F.lit(0)).cast("long")
    return cells.select(
        "source", "slot", "source_size", "target", blocks.alias("blocks"), F.least(own, blocks * most_repeats).alias("quota"),
        F.pmod(F.xxhash64("source", "slot", F.lit(seed)), blocks).alias("start"),
    )


def with_slot(docs: DataFrame, slot_rows: int, seed: int) -> DataFrame:
    """Deal each source's rows (doc_id, source, size) to shards of about ``slot_rows``."""
    key = F.xxhash64("doc_id", "size", F.lit(seed))
    slots = docs.groupBy(F.col("source").alias("_source")).agg(F.ceil(F.count("*") / slot_rows).alias("_slots"))
    return (
        docs.join(slots, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("slot_order", key)
        .withColumn("slot", F.pmod(key, F.col("_slots")))
        .drop("_source", "_slots")
    )


def mix_sources(docs: DataFrame, seed: int = 17, block_words: int = 8, most_repeats: int = 3) -> DataFrame:
    """Decide how many words the mix takes from every document.

    ``docs`` has doc_id, source and text.  Returns doc_id, text_hash, source, size,
    source_size, target, taken and spans (see ``chosen_spans``) per row.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    sized = stored(docs.select("doc_id", text_hash, "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    sized = with_slot(sized, SHARD_ROWS, seed)
    plan = stored(mixing_plan(sized, seed, block_words, most_repeats), "mix-plan")
    plan = plan.withColumnRenamed("source", "_source").withColumnRenamed("slot", "_slot")
    laid = sized.withColumn(
        "stop",
        F.sum("size").over(
            Window.partitionBy("source", "slot").orderBy("slot_order", "doc_id", "size")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    ).join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slot") == F.col("_slot")))
    return laid.select(
        "doc_id", "text_hash", "source", "size", "source_size", "target", taken_words(block_words).alias("taken"), "slot_order",
    ).withColumn("spans", chosen_spans()).drop("slot_order")


def taken_words(block_words: int) -> Column:
    """Words taken from a document that ends at ``stop`` in its shard's stream."""
    first, last = F.col("stop") - F.col("size"), F.col("stop")
    more = F.pmod(F.col("quota"), F.col("blocks"))
    touched = F.when(
        (F.col("size") > 0) & (more > 0),
        F.sequence(F.floor(first / block_words), F.floor((last - 1) / block_words)),
    ).otherwise(F.array().cast("array<bigint>"))

    def add(total: Column, block: Column) -> Column:
        overlap = F.least(last, (block + 1) * block_words) - F.greatest(first, block * block_words)
        chosen = F.pmod(block * more + F.col("start"), F.col("blocks")) < more
        return total + F.when(chosen, overlap).otherwise(F.lit(0).cast("long"))

    repeats = F.floor(F.col("quota") / F.col("blocks"))
    return repeats * F.col("size") + F.aggregate(touched, F.lit(0).cast("long"), add)


def chosen_spans() -> Column:
    """Word spans (first, last, times) that make up ``taken``; ``last`` is not included.

    The whole document as often as it fits, then a passage with a seeded start.
    """
    times = F.floor(F.try_divide(F.col("taken"), F.col("size")))
    rest = F.col("taken") - times * F.col("size")
    first = F.pmod(F.xxhash64("slot_order"), F.col("size") - rest + 1)

    def span(start: Column, stop: Column, repeats: Column) -> Column:
        return F.struct(start.cast("long").alias("first"), stop.cast("long").alias("last"), repeats.cast("long").alias("times"))

    both = F.array(span(F.lit(0), F.col("size"), times), span(first, first + rest, F.when(rest > 0, 1).otherwise(0)))
    return F.filter(both, lambda s: s["times"] > 0)


def text_of_spans(text: Column, size: Column, spans: Column) -> Column:
    """The text of ``spans``, repeats included, with an empty line between two of them."""
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))

    def written(span: Column) -> Column:
        passage = F.trim(F.array_join(F.slice(pieces, (span["first"] + 1).cast("int"), (span["last"] - span["first"]).cast("int")), ""), F.lit(" \t\n\r\x0b\f"))
        return F.when(span["last"] - span["first"] == size, F.array_repeat(text, span["times"].cast("int"))).otherwise(F.array(passage))

    return F.array_join(F.flatten(F.transform(spans, written)), "\n\n")


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes from every document of the corpus."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")
