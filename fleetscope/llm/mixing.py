"""Mix sources to target weights.

Each source is packed into fixed-length blocks of words.  The blocks a source
has to deliver are spread over output shards by a multinomial draw, so every
shard holds a random mix whose sums over all shards meet the targets.  A slot
finds its block through a pseudorandom permutation of the source's blocks, one
per pass over the source, and slots and blocks are joined by block index.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.config import reliable_checkpoint
from fleetscope.llm.columns import read_documents, word_count
from fleetscope.operators.joins import join_bounded

#: Weights by a source's place in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: No source delivers more than this many times its size.
MAX_PASSES = 3
#: Documents that share one running total, whatever their source's size.
LANE_DOCUMENTS = 5_000
#: Multipliers of the index permutation, one per pass: primes, so that each is
#: coprime to every block count it does not divide.
STRIDES = (7_368_787, 8_191_061, 9_999_991)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per source of ``(source, size)`` rows: its size, documents and target.

    Targets follow the weights and add up to the size of all sources.  One
    that would exceed ``max_passes`` times its source's size stops there, and
    the others share the excess by weight.  Null is a source of its own, last.
    """
    sources = (sizes.groupBy("source")
               .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1))
    # In this order the sources that stop early come first, and the share per
    # weight left for the rest is largest where the last of them has stopped.
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = (F.sum("source_size").over(whole)
            - max_passes * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
    sources = sources.withColumn("share", left / F.sum("weight").over(after))
    target = F.least(max_passes * F.col("source_size"), F.max("share").over(whole) * F.col("weight"))
    return sources.select("source", "source_size", "documents", target.cast("double").alias("target"))


def pack(documents: DataFrame) -> DataFrame:
    """Add ``first_word``, each document's place in the word stream of its source.

    ``documents`` has ``doc_id, source, size, documents``.  Running totals are
    taken per lane of some thousand documents, then the lanes are chained, so
    a source with a third of all rows never meets in one task.
    """
    order = F.xxhash64("doc_id")
    lanes = F.ceil(F.col("documents") / LANE_DOCUMENTS)
    documents = documents.withColumn("lane", F.pmod(order, lanes))
    totals = documents.groupBy("source", "lane").agg(F.sum("size").alias("lane_size"))
    chained = Window.partitionBy("source").orderBy("lane")
    starts = totals.select(F.col("source").alias("_source"), F.col("lane").alias("_lane"),
                           (F.sum("lane_size").over(chained) - F.col("lane_size")).alias("lane_start"))
    in_lane = Window.partitionBy("source", "lane").orderBy(order, "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (documents.withColumn("in_lane", F.sum("size").over(in_lane) - F.col("size"))
            .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("lane") == F.col("_lane")))
            .withColumn("first_word", F.col("lane_start") + F.col("in_lane"))
            .drop("lane", "_lane", "_source", "lane_start", "in_lane", "documents"))


def draw_slots(targets: DataFrame, shards: int, block_words: int, seed: int) -> DataFrame:
    """``source, shard, slot, block, words``: which block fills each slot.

    A source's slots are dealt to the shards by one multinomial draw.  Slot i
    is in pass ``i div blocks``; each pass visits every block once, the short
    last one at its end, so the words before a slot are known and the last
    slot takes just the words that are missing.
    """
    def draws(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                name = "" if row.source is None else f"s{row.source}"
                rng = np.random.default_rng([seed, zlib.crc32(name.encode("utf-8", "replace"))])
                counts = rng.multinomial(row.slots, np.full(shards, 1.0 / shards))
                used = np.flatnonzero(counts)
                first = np.cumsum(counts) - counts
                for part in np.array_split(used, len(used) // 100_000 + 1):
                    yield pd.DataFrame({"source": row.source, "source_size": row.source_size,
                                        "wanted": row.wanted, "shard": part,
                                        "first_slot": first[part], "n": counts[part]})

    blocks = F.ceil(F.col("source_size") / block_words)
    passes = F.floor(F.col("wanted") / F.col("source_size"))
    rest = F.col("wanted") - passes * F.col("source_size")
    plan = (targets.withColumn("wanted", F.round("target").cast("bigint")).where("wanted > 0")
            .withColumn("slots", (passes * blocks + F.ceil(rest / block_words)).cast("bigint"))
            .select("source", "source_size", "wanted", "slots"))
    drawn = plan.mapInPandas(draws, "source string, source_size bigint, wanted bigint, "
                                    "shard bigint, first_slot bigint, n bigint")

    full = F.greatest(F.floor(F.col("source_size") / block_words), F.lit(1))
    turn, place = F.floor(F.col("slot") / blocks), F.col("slot") % blocks
    stride = F.element_at(F.array(*[F.lit(s) for s in STRIDES]), (turn % len(STRIDES) + 1).cast("int"))
    stride = F.when(stride % full == 0, F.lit(1)).otherwise(stride)
    shift = F.pmod(F.xxhash64("source", turn), full)
    block = F.when(place < full, (place * stride + shift) % full).otherwise(place)
    before = turn * F.col("source_size") + place * block_words
    return (drawn.withColumn("slot", F.explode(F.expr("sequence(first_slot, first_slot + n - 1)")))
            .select("source", "shard", "slot", block.cast("bigint").alias("block"),
                    F.least(F.lit(block_words), F.col("wanted") - before).alias("words")))


def mix_sources(documents: DataFrame, block_words: int = 256, shard_blocks: int = 4096,
                seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``documents`` (``doc_id, source, text``).

    Returns the documents with ``size, source_size, target`` and the mix as
    spans ``shard, slot, source, doc_id, from_word, words``: the words of a
    document that fill part of a slot.  A span may occur up to three times.
    Sizes are counts of words; a null text has none and is never taken.  Rows
    with the same id and source are one document with their sizes added.  An
    empty table gives empty results.
    """
    sized = reliable_checkpoint(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .groupBy("doc_id", "source").agg(F.sum("size").alias("size")))
    targets = reliable_checkpoint(source_targets(sized))
    total = sized.agg(F.sum("size")).first()[0] or 0
    shards = -(-total // (block_words * shard_blocks)) or 1

    known = join_bounded(sized, targets.withColumnRenamed("source", "_source"),
                         F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    packed = pack(known)
    end = F.greatest(F.col("first_word") + F.col("size") - 1, F.col("first_word"))
    pieces = (packed.where("size > 0")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("first_word") / block_words),
                                                        F.floor(end / block_words))))
              .withColumn("block_start", F.col("block") * block_words))
    slots = (draw_slots(targets, shards, block_words, seed)
             .withColumnsRenamed({"source": "_source", "block": "_block"}))
    begin = F.greatest("first_word", "block_start")
    stop = F.least(F.col("first_word") + F.col("size"), F.col("block_start") + F.col("words"))
    spans = (pieces.join(slots, (F.col("block") == F.col("_block"))
                         & F.col("source").eqNullSafe(F.col("_source")))
             .select("shard", "slot", "source", "doc_id", (begin - F.col("first_word")).alias("from_word"),
                     (stop - begin).alias("words"))
             .where("words > 0"))
    return known.drop("documents"), spans


def taken_words(documents: DataFrame, **settings) -> DataFrame:
    """Per document ``doc_id, source, size, source_size, target, taken``."""
    sized, spans = mix_sources(documents, **settings)
    taken = (spans.groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"))
             .agg(F.sum("words").alias("taken")))
    return (sized.join(taken, F.col("doc_id").eqNullSafe(F.col("_id"))
                       & F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")))


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """``documents`` in the mixed proportions: whole rows, dropped or repeated.

    A document appears as often as its words were taken, a fraction rounded up
    or down by a hash of its id, so that sources keep their targets.
    """
    taken = taken_words(documents, **settings)
    chance = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    copies = F.floor(F.col("taken") / F.col("size") + chance).cast("int")
    wanted = (taken.where("taken > 0").withColumn("_copies", copies).where("_copies > 0")
              .select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "_copies"))
    columns = documents.columns
    return (documents.join(wanted, documents["doc_id"].eqNullSafe(wanted["_id"])
                           & documents["source"].eqNullSafe(wanted["_source"]))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*columns))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return taken_words(read_documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", "taken")
