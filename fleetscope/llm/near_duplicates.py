"""Near duplicates with b-bit MinHash.

Each text is a set of five-word shingles.  Of its minima under 200 hash
functions only the low 8 bits are kept, packed into 200 bytes.  Texts that
agree in a whole band of five minima are candidates, the number of equal bits
of two signatures estimates their similarity, and the full sets decide.

Large groups are never paired off.  Every bucket is first linked through one
member, its hub, which joins most copies into one component.  Only buckets
whose texts are still in different components go on: their full sets meet in
blocks of bounded size, and of the links found there only those that join two
components leave the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.config import reliable_checkpoint
from fleetscope.llm.columns import read_documents
from fleetscope.llm.workers import slices
from fleetscope.operators.graph import connected_components
from fleetscope.operators.joins import join_bounded

SHINGLE_WORDS = 5
#: Texts are linked when shared shingles are this percentage of all their shingles.
PERCENT = 75
#: Bands of minima, and minima in each.  Of pairs at the limit 2 in 100,000
#: agree in no band.
BANDS, ROWS = 40, 5
#: Pairs below this estimate are not checked on their full sets: five standard
#: errors under the limit, which 1 pair in 3 million at the limit misses.
ESTIMATE = 0.6
#: Texts of a bucket that meet in one task.
BLOCK = 512

_RANDOM = np.random.default_rng(20_011)
_BYTE_VALUES = _RANDOM.integers(1, 2 ** 63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_PLACES = _RANDOM.integers(0, 2 ** 62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SEEDS = _RANDOM.integers(0, 2 ** 62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one-to-one)."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, equal for words that differ in A-Z case only."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.concatenate(([False], ~_IS_SPACE[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE_VALUES[raw] * powers(_BASE, len(raw)))))
    shift = powers(pow(_BASE, -1, 2 ** 64), len(raw))
    return mixed((sums[ends] - sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles."""
    words = word_hashes(text)
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += words[i:i + n] * _PLACES[i]
    return np.unique(mixed(total + np.uint64(size)))


def minima(hashes: np.ndarray, seeds: np.ndarray = _SEEDS) -> np.ndarray:
    """The smallest value under each of the hash functions, mixed.

    The functions multiply by odd numbers, which leaves the lowest bit as it
    is.  Only after mixing are the low bits of different minima independent.
    """
    lowest = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    rows = 400_000 // len(seeds)
    for part in range(0, len(hashes), rows):
        lowest = np.minimum(lowest, (hashes[part:part + rows, None] * seeds).min(axis=0))
    return mixed(lowest)


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, text`` to ``doc_id, n_shingles, fingerprint, signature``."""
    for batch in slices(batches):
        sizes, prints, signatures = [], [], []
        for text in batch.column(1).to_pylist():
            found = shingles((text or "").encode())
            sizes.append(len(found))
            # Two sums over independently mixed values identify a set.
            prints.append(np.array([found.sum(), mixed(found * _PLACES[0]).sum()], np.uint64).tobytes())
            signatures.append(minima(found).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
             pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "fingerprint", "signature"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of signatures, row by row.

    Different minima still share half of their bits by chance, so each
    differing bit stands for two.
    """
    differing = np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)).sum(axis=1, dtype=np.int64)
    return 1 - 2 * differing / (8 * a.shape[1])


def band_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, signature`` to one row ``doc_id, bucket`` per band."""
    weights = 256 ** np.arange(ROWS)
    for batch in batches:
        values = _matrix(batch.column(1)).reshape(-1, BANDS, ROWS) @ weights
        buckets = values + (np.arange(BANDS) << 8 * ROWS)
        ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(values)), BANDS)))
        yield pa.RecordBatch.from_arrays([ids, pa.array(buckets.ravel())], ["doc_id", "bucket"])


def likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a, b, signature_a, signature_b`` to the pairs ``a, b`` that may be similar."""
    for batch in batches:
        near = similarity(_matrix(batch.column(2)), _matrix(batch.column(3))) >= ESTIMATE
        yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(near)) for i in (0, 1)], ["a", "b"])


def joining_links(component: np.ndarray, block: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between similar ``sets`` that join all components they can.

    With two blocks, only sets of different blocks are compared.
    """
    component, found = component.copy(), []
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    comparable = np.ones(len(sets), bool)
    # Every link still missing has an end outside the largest component.
    names, members = np.unique(component, return_counts=True)
    largest = names[members.argmax()]
    for i in range(len(sets)):
        if component[i] == largest:
            continue
        if block.min() != block.max():
            comparable = block != block[i]
        inside = np.zeros(len(values), np.int32)
        inside[codes[starts[i]:starts[i] + sizes[i]]] = 1
        shared = np.add.reduceat(inside[codes], starts)
        linked = comparable & (100 * shared >= PERCENT * (sizes + sizes[i] - shared))
        for j in np.flatnonzero(linked & (component != component[i])):
            if component[i] != component[j]:
                found.append((i, int(j)))
                kept, gone = (i, j) if component[i] == largest else (j, i)
                component[component == component[gone]] = component[kept]
    return found


def link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` within rows of equal ``bucket, low, high``.

    Rows come sorted by these columns, followed by ``block, component, doc_id,
    hashes``.
    """
    def links_of(rows: pa.Table, keys: np.ndarray) -> pa.RecordBatch:
        block, component, ids = (rows.column(i).to_numpy() for i in (3, 4, 5))
        edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), rows.num_rows]
        found = []
        for start, end in zip(edges, edges[1:]):
            if (component[start:end] != component[start]).any():
                sets = [np.frombuffer(s, np.uint64) for s in rows.column(6).slice(start, end - start).to_pylist()]
                joined = joining_links(component[start:end], block[start:end], sets)
                found += [(start + i, start + j) for i, j in joined]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        keys = np.stack([rows.column(i).to_numpy() for i in range(3)])
        # The last group may go on in the next batch.
        complete = int(np.argmax((keys == keys[:, -1:]).all(axis=0))) if rows.num_rows else 0
        held = rows.slice(complete)
        if complete:
            yield links_of(rows.slice(0, complete), keys[:, :complete])
    if held is not None and held.num_rows:
        yield links_of(held, np.zeros((3, held.num_rows)))


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [shingles((text or "").encode()).tobytes() for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "hashes"])


def similar_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a, b, hashes_a, hashes_b`` to the pairs ``a, b`` whose sets reach the limit."""
    for batch in slices(batches):
        linked = []
        for left, right in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
            shared = len(np.intersect1d(left, right, assume_unique=True))
            linked.append(100 * shared >= PERCENT * (len(left) + len(right) - shared))
        yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(linked, pa.bool_())) for i in (0, 1)],
                                         ["a", "b"])


def _both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Attach ``column`` of ``table`` for both ends of ``pairs``."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(F.col("doc_id").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs.select("a", "b", f"{column}_a", f"{column}_b")


def confirm(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that reach the limit on their full shingle sets."""
    pairs = reliable_checkpoint(pairs)
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = reliable_checkpoint(join_bounded(documents, involved, "doc_id", "left_semi")
                               .mapInArrow(shingle_sets, "doc_id bigint, hashes binary"))
    return _both(pairs, sets, "hashes").mapInArrow(similar_sets, "a bigint, b bigint")


def links(texts: DataFrame, documents: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all similar texts.

    ``texts`` has one row ``doc_id, n_shingles, signature`` per distinct set.
    """
    members = reliable_checkpoint(
        texts.select("doc_id", "signature").mapInArrow(band_members, "doc_id bigint, bucket bigint"))
    buckets = (members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("doc_id").alias("hub"))
               .where("n > 1"))
    members = reliable_checkpoint(members.join(buckets, "bucket"))

    to_hub = members.where("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    near_hub = _both(to_hub, texts, "signature").mapInArrow(likely_pairs, "a bigint, b bigint")
    hub_links = reliable_checkpoint(confirm(near_hub, documents))

    component = connected_components(hub_links, "a", "b").withColumnRenamed("node", "doc_id")
    placed = reliable_checkpoint(members.join(component, "doc_id", "left")
                                 .withColumn("component", F.coalesce("component", "doc_id")))
    apart = (placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x <> y").select("bucket"))
    unsettled = reliable_checkpoint(placed.join(apart, "bucket"))
    sets = reliable_checkpoint(
        join_bounded(documents, unsettled.select("doc_id").distinct(), "doc_id", "left_semi")
        .mapInArrow(shingle_sets, "doc_id bigint, hashes binary"))
    blocks = F.ceil(F.col("n") / BLOCK)
    keys = ["bucket", "low", "high"]
    rest = (unsettled.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
            .join(sets, "doc_id")
            .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "component", "doc_id", "hashes"))
    near = (rest.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(link_blocks, "a bigint, b bigint"))
    return hub_links.unionByName(near)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``doc_id, text``.

    ``component_id`` is the smallest id that links of similar texts lead to.
    Words are compared without regard to A-Z case.  A text of fewer than five
    words is one shingle; a null, empty or blank text has none and is linked
    with nothing.  Equal sets are compared once, whatever the number of
    copies.  A row without an id is in no component.  Rows repeated under one
    id share their component.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = reliable_checkpoint(documents.mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, fingerprint binary, signature binary"))
    known = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    texts = reliable_checkpoint(known.groupBy("n_shingles", "fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.count("*").alias("copies")))

    copied = texts.where("copies > 1").select("n_shingles", "fingerprint", F.col("doc_id").alias("first"))
    component = connected_components(links(texts.select("doc_id", "n_shingles", "signature"), documents), "a", "b")
    rows = join_bounded(sketches.drop("signature"), copied, ["n_shingles", "fingerprint"], "left")
    rows = rows.withColumn("node", F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")))
    return (join_bounded(rows, component, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with the smallest id of their component, with all columns."""
    dropped = near_duplicates(documents).where("doc_id <> component_id").select("doc_id").distinct()
    return join_bounded(documents, dropped, "doc_id", "left_anti")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of similar documents that each document belongs to."""
    return near_duplicates(read_documents(spark, tables_dir)).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
