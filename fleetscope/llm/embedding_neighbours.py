"""Near-duplicate embeddings by random hyperplanes, cosines and components.

The side of a random plane on which a vector lies is one bit.  Vectors that
share all bits of one of several tables are candidates; 256 further bits
estimate their angle.  Candidates are only joined into groups, which are then
compared by exact cosines, so no pair is written out: each block of a group
gives counts and as many links as hold its vectors together.

A crowded bucket isn't compared with itself.  Every member is compared with one
of them, its hub, and only those that are far from it with all others.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.config import reliable_checkpoint
from fleetscope.operators.graph import connected_components
from fleetscope.operators.joins import join_bounded
from fleetscope.sources.tables import read_input

#: Vectors are linked from this cosine.
COSINE = 0.9
#: Share of pairs at exactly that cosine that may agree in no table.
MISSED = 1e-4
#: Mean number of vectors in a bucket, which sets the bits of a table.
BUCKET = 1000
#: 64-bit words of the angle estimate.
WORDS = 4
#: Vectors of a bucket or group that meet in one task.
BLOCK = 2048
#: Buckets whose hubs are sent to every task: 50 bytes each.
HUBS_SENT = 500_000


def tables_for(vectors: int, cosine: float) -> tuple[int, int]:
    """Bits of a table and the number of tables for so many vectors."""
    bits = min(40, max(2, math.ceil(math.log2(max(vectors, 1) / BUCKET))))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log1p(-agree))


def most_differing_bits(cosine: float) -> int:
    """Bits by which linked vectors differ at most, but for 1 pair in 100,000."""
    n, share = 64 * WORDS, math.acos(cosine) / math.pi
    return math.ceil(n * share + 4.3 * math.sqrt(n * share * (1 - share)))


@lru_cache(maxsize=4)
def planes(dimensions: int, n: int) -> np.ndarray:
    return np.random.default_rng(dimensions).standard_normal((dimensions, n))


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long vectors, scaled to length 1."""
    rows = np.array(column.to_pylist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sketcher(bits: int, tables: int):
    """``vec_id, embedding`` to ``vec_id, buckets, s0, s1, ...``."""
    def sketch(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths = np.array([len(v) for v in batch.column(1)])
            for length in np.unique(lengths):
                chosen = batch.filter(pa.array(lengths == length))
                for start in range(0, chosen.num_rows, BLOCK):
                    part = chosen.slice(start, BLOCK)
                    side = _vectors(part.column(1)) @ planes(int(length), bits * tables + 64 * WORDS) > 0
                    codes = side[:, :bits * tables].reshape(-1, tables, bits) @ (1 << np.arange(bits))
                    # A bucket is one code of one table, for vectors of one length.
                    codes += (np.arange(tables) << bits) + (int(length) << 48)
                    words = np.packbits(side[:, bits * tables:], axis=1).view(np.int64)
                    offsets = np.arange(0, codes.size + 1, tables, dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes.ravel())),
                         *[pa.array(np.ascontiguousarray(words[:, i])) for i in range(WORDS)]],
                        ["vec_id", "buckets", *[f"s{i}" for i in range(WORDS)]])
    return sketch


class Groups:
    """Joins rows of one task into groups and keeps the links that do it."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.label, self.links = ids, np.arange(len(ids)), []

    def join(self, row: int, others: np.ndarray) -> None:
        found = np.unique(self.label[np.append(others, row)])
        if len(found) > 1:
            self.links += [(self.ids[found[0]], self.ids[other]) for other in found[1:]]
            self.label[np.isin(self.label, found)] = found[0]

    def columns(self) -> tuple[list[int], list[int]]:
        links = [(int(a), int(b)) for a, b in self.links if a != b]
        return [a for a, _ in links], [b for _, b in links]


def bucket_links(limit: int):
    """Links ``a, b`` that join the vectors of a bucket's block at similar angles."""
    def link(rows: pa.Table) -> pa.Table:
        groups = Groups(rows["vec_id"].to_numpy())
        words = [rows[f"s{i}"].to_numpy() for i in range(WORDS)]
        members, asking = np.flatnonzero(rows["member"].to_numpy()), np.flatnonzero(rows["asking"].to_numpy())
        for start in range(0, len(asking), 64):
            part = asking[start:start + 64]
            differing = np.zeros((len(part), len(members)), np.uint16)
            for word in words:
                differing += np.bitwise_count(word[part, None] ^ word[members])
            near = differing <= limit
            for i in np.flatnonzero(near.sum(axis=1) > np.isin(part, members)):
                groups.join(part[i], members[near[i]])
        a, b = groups.columns()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return link


def candidate_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """Links ``a, b`` that join all vectors at about this angle or a smaller one."""
    bits, tables = tables_for(vectors.count(), cosine)
    words = [f"s{i}" for i in range(WORDS)]
    sketches = reliable_checkpoint(vectors.select("vec_id", "embedding").mapInArrow(
        sketcher(bits, tables),
        "vec_id bigint, buckets array<bigint>, " + ", ".join(f"{w} bigint" for w in words)))
    members = sketches.select(F.explode("buckets").alias("bucket"), "vec_id", *words)
    hubs = (members.groupBy("bucket")
            .agg(F.count("*").alias("size"), F.min("vec_id").alias("hub"),
                 *[F.min_by(w, "vec_id").alias(f"hub_{w}") for w in words])
            .where("size > 1"))
    limit = most_differing_bits(cosine)
    differing = sum(F.bit_count(F.col(w).bitwiseXOR(F.col(f"hub_{w}"))) for w in words)
    placed = join_bounded(members, hubs, "bucket", max_rows=HUBS_SENT).withColumn("far", differing > limit)
    to_hub = placed.where("NOT far AND vec_id <> hub").select(F.col("hub").alias("a"), F.col("vec_id").alias("b"))

    far = placed.where("far").groupBy("bucket").agg(F.count("*").alias("n_far"))
    open_buckets = join_bounded(placed, far, "bucket", max_rows=HUBS_SENT)
    blocks, far_blocks = F.ceil(F.col("size") / BLOCK), F.ceil(F.col("n_far") / BLOCK)

    def block(n: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), n)

    def every(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1))

    whole = (blocks == 1) & (far_blocks == 1)
    rows = (open_buckets.withColumn("i", block(blocks)).withColumn("j", every(far_blocks))
            .select("bucket", "i", "j", "vec_id", *words, F.lit(True).alias("member"), (F.col("far") & whole)
                    .alias("asking")))
    asking = (open_buckets.where(F.col("far") & ~whole).withColumn("i", every(blocks))
              .withColumn("j", block(far_blocks))
              .select("bucket", "i", "j", "vec_id", *words, F.lit(False).alias("member"), F.lit(True).alias("asking")))
    in_buckets = rows.unionByName(asking).groupBy("bucket", "i", "j").applyInArrow(
        bucket_links(limit), "a bigint, b bigint")
    return to_hub.unionByName(in_buckets).distinct()


def cosine_links(cosine: float):
    """Exact comparison of the vectors of two blocks of a group.

    Gives a row ``a, a, n`` with the number of vectors linked with ``a``, and rows
    ``a, b, 0`` for links that hold the linked vectors together.
    """
    def link(rows: pa.Table) -> pa.Table:
        ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
        vectors, low, high = _vectors(rows["embedding"]), rows["low"][0].as_py(), rows["high"][0].as_py()
        first, second = (np.flatnonzero(rows["block"].to_numpy() == b) for b in (low, high))
        groups, linked = Groups(ids), np.zeros(len(ids), np.int64)
        for start in range(0, len(first), 256):
            part = first[start:start + 256]
            near = vectors[part] @ vectors[second].T >= cosine
            near &= part[:, None] != second
            linked[part] += near @ copies[second]
            if low != high:
                linked[second] += copies[part] @ near
            for i in np.flatnonzero(near.any(axis=1)):
                groups.join(part[i], second[near[i]])
        counted = np.flatnonzero(linked)
        a, b = groups.columns()
        return pa.table({"a": pa.array([*ids[counted].tolist(), *a], pa.int64()),
                         "b": pa.array([*ids[counted].tolist(), *b], pa.int64()),
                         "n": pa.array([*linked[counted].tolist(), *[0] * len(a)], pa.int64())})
    return link


def embedding_neighbours(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id`` for each row of ``vec_id, embedding``.

    ``n_links`` counts the other rows whose cosine is at least ``cosine``;
    ``component_id`` is the smallest id that such links lead to.  Only vectors of
    equal length are compared.  Null, empty and zero vectors, vectors with a null,
    NaN or infinite component, and rows without an id are linked with nothing.
    Equal vectors are compared once, whatever their number; a repeated row counts
    as another vector.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    usable = (F.col("vec_id").isNotNull() & ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v)
                                                      | (F.abs(v) == float("inf")))
              & F.exists("embedding", lambda v: v != 0))
    # Two hashes of 64 bits identify a vector; -0.0 counts as 0.0.
    plain = F.transform("embedding", lambda v: v + F.lit(0.0))
    keyed = vectors.withColumn("print", F.when(usable, F.struct(
        F.xxhash64(plain).alias("x"), F.xxhash64(F.lit(1), plain).alias("y"))))
    distinct = reliable_checkpoint(keyed.where("print IS NOT NULL").groupBy("print")
                                   .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    different = reliable_checkpoint(
        keyed.join(distinct.withColumnRenamed("first", "vec_id"), ["vec_id", "print"]).dropDuplicates(["print"])
        .select("vec_id", "embedding", "copies"))

    group = connected_components(candidate_links(different, cosine), "a", "b").withColumnRenamed("node", "vec_id")
    sizes = group.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocked = (different.join(group.join(sizes, "component"), "vec_id")
               .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
               .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                       "block", "vec_id", "embedding", "copies"))
    links = reliable_checkpoint(blocked.groupBy("component", "low", "high").applyInArrow(
        cosine_links(cosine), "a bigint, b bigint, n bigint"))
    counts = links.where("a = b").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("linked"))
    component = connected_components(links.where("a <> b"), "a", "b").withColumnRenamed("node", "first")

    found = distinct.join(counts, "first", "left").join(component, "first", "left")
    return (keyed.join(found, "print", "left")
            .select("vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                    F.coalesce("component", "first", "vec_id").alias("component_id")))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of each row of ``embeddings``, one row of a component being kept."""
    return embedding_neighbours(read_input(spark, tables_dir, "embeddings")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
