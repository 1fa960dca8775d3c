"""Score texts with a masked language model.

The model predicts each word from the words on both of its sides.  Summed over
a text, the log probabilities of its words given all others (its pseudo
likelihood) tell fluent text from shuffled or foreign text.

A word is predicted in two steps.  A network gives the probability of its
class from the classes of its neighbours: the most frequent words are classes
of their own, the others share one by their ending.  Within its class, a word
is as probable as it is frequent in the corpus.  The classes are few, so the
windows of the whole corpus add up to a table of bounded size.  The word
frequencies grow with the corpus and stay in a Spark table; workers carry only
the most common ones, and the rest is joined.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.config import reliable_checkpoint
from fleetscope.llm.columns import read_documents
from fleetscope.llm.workers import Memory, slices

#: Classes: 0 is the edge of a text, then the frequent words, then the endings.
FREQUENT, ENDINGS = 95, 32
CLASSES = 1 + FREQUENT + ENDINGS
ENDING_LETTERS = 3
HIDDEN = 32
STEPS = 60
LEARNING_RATE = 0.05
#: Words whose frequencies every worker carries.  Any other word makes up less
#: than this fraction of the corpus, so no join key is crowded.
COMMON_WORDS = 50_000
#: A word that the corpus lacks is spelled: any byte, or the end, is as likely as any other.
SPELLING = -float(np.log(257))


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


class Classes:
    """Class sequences of texts."""

    def __init__(self, frequent: list[str]):
        own = {word: i for i, word in enumerate(frequent, 1)}
        self.place = Memory(lambda word: own.get(word) or 1 + FREQUENT + zlib.crc32(
            word[-ENDING_LETTERS:].encode()) % ENDINGS)

    def windows(self, split: list[list[str]]) -> np.ndarray:
        """A code per word for the classes of its left neighbour, right neighbour and itself."""
        line = [0]
        for words in split:
            line += map(self.place.__getitem__, words)
            line.append(0)
        classes = np.array(line, dtype=np.int64)
        inner = np.flatnonzero(classes)
        return (classes[inner - 1] * CLASSES + classes[inner + 1]) * CLASSES + classes[inner]


def count_words(documents: DataFrame) -> DataFrame:
    """``word, n`` over all ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n = Counter(chain.from_iterable(map(words_of, batch.column(0).to_pylist())))
            yield pa.RecordBatch.from_arrays([pa.array(list(n), pa.string()), pa.array(list(n.values()), pa.int64())],
                                             ["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(
        F.sum("n").alias("n"))


def count_windows(documents: DataFrame, frequent: list[str]) -> np.ndarray:
    """How often each class occurs between each two others, over all ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, n = Classes(frequent), np.zeros(CLASSES ** 3, np.int64)
        for batch in slices(batches):
            n += np.bincount(classes.windows([words_of(text) for text in batch.column(0).to_pylist()]),
                             minlength=len(n))
        codes = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int32)), pa.array(n[codes])], ["code", "n"])

    summed = (documents.select("text").mapInArrow(count, "code int, n bigint")
              .groupBy("code").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(CLASSES ** 3, np.float32)
    counts[summed["code"].to_numpy()] = summed["n"].to_numpy()
    return counts.reshape(CLASSES * CLASSES, CLASSES)


class WindowNetwork:
    """One hidden layer over the embeddings of the left and the right neighbour."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights = [rng.normal(0, 0.1, shape).astype(np.float32) for shape in (
            (CLASSES, HIDDEN), (CLASSES, HIDDEN), (HIDDEN, CLASSES), (CLASSES,))]

    def forward(self) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values and class probabilities for all pairs of neighbours."""
        left, right, out, bias = self.weights
        hidden = np.tanh(left[:, None] + right[None]).reshape(-1, HIDDEN)
        odds = hidden @ out + bias
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return hidden, odds / odds.sum(axis=1, keepdims=True)

    def train(self, counts: np.ndarray, steps: int = STEPS) -> np.ndarray:
        """Fit to ``counts`` with Adam; returns the log probabilities of all windows."""
        share = counts / max(counts.sum(), 1)
        seen = share.sum(axis=1, keepdims=True)
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            hidden, probability = self.forward()
            error = probability * seen - share
            back = ((error @ self.weights[2].T) * (1 - hidden ** 2)).reshape(CLASSES, CLASSES, HIDDEN)
            for w, g, m, v in zip(self.weights, (back.sum(axis=1), back.sum(axis=0), hidden.T @ error,
                                                 error.sum(axis=0)), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= LEARNING_RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        return np.log(np.maximum(self.forward()[1], 1e-9))


@dataclass(frozen=True)
class Model:
    """``windows``: log probability of each class between each two others.
    ``shares``: table ``word, share`` of log probabilities within a class.
    ``common``: the same for the most common words.
    ``unseen``: by ending, the log share left to all words that the corpus lacks.
    """

    frequent: list[str]
    windows: np.ndarray
    shares: DataFrame
    common: dict[str, float]
    unseen: list[float]


def by_ending(values: list[float]) -> Column:
    """The one of ``values`` for the ending of ``word``."""
    ending = F.crc32(F.right("word", F.lit(ENDING_LETTERS))) % ENDINGS
    return F.get(F.array(*map(F.lit, values)), ending.cast("int"))


def fit(documents: DataFrame, common_words: int = COMMON_WORDS) -> Model:
    """Learn from every ``text``; one more occurrence than counted is assumed of each word."""
    words = reliable_checkpoint(count_words(documents))
    ranked = words.orderBy(F.desc("n"), "word")
    frequent = [row["word"] for row in ranked.limit(FREQUENT).collect()]
    others = words.where(~F.col("word").isin(frequent))
    totals = [1] * ENDINGS
    for place, total in others.groupBy(by_ending(list(range(ENDINGS)))).agg(F.sum(F.col("n") + 1)).collect():
        totals[place] += total
    unseen = [-float(np.log(total)) for total in totals]
    shares = reliable_checkpoint(others.select("word", "n", (F.log(F.col("n") + 1) + by_ending(unseen)).alias("share")))
    common = shares.orderBy(F.desc("n"), "word").limit(common_words).toArrow()
    known = dict(zip(common["word"].to_pylist(), common["share"].to_pylist()))
    return Model(frequent, WindowNetwork().train(count_windows(documents, frequent)), shares.drop("n"),
                 known | dict.fromkeys(frequent, 0.0), unseen)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, n_words, log_likelihood, per_word`` of every ``doc_id, text``.

    A null, empty or blank text has no words, a log likelihood of 0 and no
    value per word.  Repeated rows score alike.
    """
    table, frequent, common = model.windows.ravel(), model.frequent, model.common

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = Classes(frequent)
        for batch in slices(batches):
            split = [words_of(text) for text in batch.column(1).to_pylist()]
            sizes = np.array([len(words) for words in split], dtype=np.int64)
            shares = np.array([common.get(word, np.nan) for words in split for word in words], dtype=np.float64)
            values = table[classes.windows(split)] + np.nan_to_num(shares)
            ends = np.concatenate(([0], np.cumsum(sizes)))
            sums = np.concatenate(([0.0], np.cumsum(values)))[ends]
            rare = [[word for word in words if word not in common] for words in split]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(np.diff(sums)), pa.array(rare, pa.list_(pa.string()))],
                ["doc_id", "n_words", "known", "rare"])

    rows = documents.select("doc_id", "text")
    # Stored, so that the row numbers stay the same when a task is repeated.
    scored = reliable_checkpoint(rows.mapInArrow(
        run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words bigint, known double, "
             "rare array<string>").withColumn("row", F.monotonically_increasing_id()))
    spelled = by_ending(model.unseen) + SPELLING * (F.octet_length("word") + 1)
    rest = (scored.select("row", F.explode("rare").alias("word")).join(model.shares, "word", "left")
            .groupBy("row").agg(F.sum(F.coalesce("share", spelled)).alias("rest")))
    likelihood = F.col("known") + F.coalesce("rest", F.lit(0.0))
    return (scored.join(rest, "row", "left").select("doc_id", "n_words", likelihood.alias("log_likelihood"))
            .withColumn("per_word", F.try_divide("log_likelihood", "n_words")))


def score_fluency(documents: DataFrame) -> DataFrame:
    """Train on all of ``documents`` and score them."""
    return score(documents, fit(documents))


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo log likelihood of each document under a model of all of them."""
    return score_fluency(read_documents(spark, tables_dir))
