"""Exact duplicates by progressive refinement.

Texts can only be equal when their lengths are equal, and then only when the
hashes of their first characters are.  Both tests need a few bytes per
document.  The whole text is hashed only for documents that still share both
with another one, and texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.config import reliable_checkpoint
from fleetscope.llm.columns import ascii_lower, read_documents
from fleetscope.operators.joins import join_bounded

#: Characters covered by the prefix hash.
PREFIX_CHARS = 256
#: Size of the survivors' bitmap: at most 2**27 bits, 16 MB, whatever the input.
BITMAP_BITS = 2 ** 27


def _normalised(text: Column) -> Column:
    return ascii_lower(F.coalesce(text, F.lit("")))


def _bit(length: Column, prefix: Column) -> Column:
    return F.pmod(F.xxhash64(length, prefix), F.lit(BITMAP_BITS))


def _is_set(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.getbit(byte.cast("bigint"), (position % 8).cast("int")) == 1


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept`` and ``carry``.

    Texts are equal when they are identical after lower-casing A-Z; a null
    text equals an empty one.  Of equal texts the row with the largest id
    stays.  Rows repeated under one id each count in ``group_size`` and share
    its decision.  A row without an id always stays.  Columns other than
    ``carry`` are ignored; an empty table gives an empty result.
    """
    source = documents.select(F.col(id_col).alias("doc_id"),
                              F.struct(*carry).alias("_carry") if carry else F.lit(None).alias("_carry"),
                              _normalised(F.col(text_col)).alias("body"))
    length, prefix = F.octet_length("body"), F.xxhash64(F.substring("body", 1, PREFIX_CHARS))

    sketches = source.groupBy(length.alias("length"), prefix.alias("prefix")).count()
    # A length seen once settles its document without looking at the prefix.
    shared_length = sketches.groupBy("length").agg(F.sum("count").alias("n")).where("n > 1")
    survivors = (sketches.where("count > 1").join(shared_length, "length", "left_semi")
                 .select(_bit(F.col("length"), F.col("prefix")).alias("bit")))
    bitmap = reliable_checkpoint(
        survivors.groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))

    marked = (source.withColumn("bit", _bit(length, prefix))
              .withColumn("bucket", F.bitmap_bucket_number("bit"))
              .join(F.broadcast(bitmap), "bucket", "left"))
    survives = F.coalesce(_is_set(F.col("bits"), F.bitmap_bit_position("bit")), F.lit(False))
    hashed = reliable_checkpoint(marked.select(
        "doc_id", "_carry", F.when(survives, F.unhex(F.sha2("body", 256))).alias("digest")))

    groups = (hashed.where("digest IS NOT NULL").groupBy("digest")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    grouped = join_bounded(hashed.where("digest IS NOT NULL"), groups, "digest")
    single = (hashed.where("digest IS NULL")
              .withColumn("keep_id", F.col("doc_id")).withColumn("group_size", F.lit(1).cast("bigint")))
    kept = F.col("doc_id").isNull() | (F.col("doc_id") == F.col("keep_id"))
    return (grouped.unionByName(single)
            .select("doc_id", "keep_id", "group_size", F.coalesce(kept, F.lit(True)).alias("kept"),
                    *[F.col("_carry")[c].alias(c) for c in carry]))


def drop_exact_duplicates(documents: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    dropped = (exact_duplicates(documents, id_col, text_col).where("NOT kept")
               .select(F.col("doc_id").alias(id_col)).distinct())
    return join_bounded(documents, dropped, id_col, "left_anti")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies among ``documents``: which row stays, with each text's digest."""
    documents = read_documents(spark, tables_dir).withColumn(
        "text_sha256", F.sha2(_normalised(F.col("text")), 256))
    return exact_duplicates(documents, carry=("text_sha256",))
