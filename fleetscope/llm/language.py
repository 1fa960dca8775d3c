"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability in a language is the sum over all its segmentations into
pieces, which a forward pass computes without listing them.  The piece
probabilities are fitted by expectation-maximisation on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.config import reliable_checkpoint
from fleetscope.llm.columns import read_documents
from fleetscope.llm.tokenizer_files import SPACE, piece_automaton, pieces, tokenizer_path
from fleetscope.llm.workers import slices

VOCABULARY = "piece_bpe_32k.model"
LETTER = regex.compile(r"\p{L}")
UNDETERMINED = "und"
#: About so many labelled documents of a language are enough to fit its piece probabilities.
TRAINING_DOCUMENTS = 10_000
#: Rounds of expectation-maximisation.
ROUNDS = 3
#: Added to each piece's count.
SMOOTHING = 0.01
#: Longer words are scored in parts of this length, so products stay in range.
PART = 32
#: Probability of a character without a piece, the same in every language.
UNKNOWN = 1e-7
#: Words whose scores a worker remembers, in about 60 MB.
KNOWN_WORDS = 300_000


def _parts(word: str) -> list[str]:
    word = SPACE + word
    return [word] if len(word) <= PART else [word[i:i + PART] for i in range(0, len(word), PART)]


@lru_cache(maxsize=4)
def piece_lengths(path: str) -> np.ndarray:
    """Characters of each piece."""
    return np.array([len(name) for name in pieces(path)])


class Lattice:
    """All pieces of a list of short words, as edges between positions."""

    def __init__(self, words: list[str], path: str):
        self.ends = np.array([len(word) for word in words], dtype=np.int64)
        # No piece holds a line end, so one search over the joined words will do.
        found = np.fromiter(chain.from_iterable(piece_automaton(path).iter("\n".join(words))), np.int64)
        last, piece = found.reshape(-1, 2).T
        word = np.repeat(np.arange(len(words)), self.ends + 1)[last]
        end = last - (np.cumsum(self.ends + 1) - self.ends - 1)[word] + 1
        order = np.argsort(end, kind="stable")
        length = piece_lengths(path)[piece]
        self.edges = np.stack([word, end - length, end, piece], axis=1)[order]
        self.bounds = np.searchsorted(self.edges[:, 2], np.arange(PART + 2))

    def _at(self, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word, start, _, piece = self.edges[self.bounds[end]:self.bounds[end + 1]].T
        return word, start, piece

    def forward(self, probability: np.ndarray) -> np.ndarray:
        """Probability of every prefix: positions x words x languages."""
        alpha = np.zeros((PART + 1, len(self.ends), probability.shape[1]))
        alpha[0] = 1
        for end in range(1, self.ends.max(initial=0) + 1):
            word, start, piece = self._at(end)
            paths = alpha[start, word] * probability[piece]
            alpha[end] = alpha[end - 1] * UNKNOWN
            for language in range(probability.shape[1]):
                alpha[end, :, language] += np.bincount(word, paths[:, language], len(self.ends))
        return alpha

    def totals(self, alpha: np.ndarray) -> np.ndarray:
        return alpha[self.ends, np.arange(len(self.ends))]

    def expected(self, probability: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Expected uses of each edge's piece, with ``weight`` per word."""
        alpha = self.forward(probability)
        beta = np.zeros_like(alpha)
        beta[self.ends, np.arange(len(self.ends))] = weight / self.totals(alpha)
        for end in range(PART, 0, -1):
            word, start, piece = self._at(end)
            beta[end - 1] += beta[end] * UNKNOWN
            np.add.at(beta, (start, word), beta[end, word] * probability[piece])
        word, start, end, piece = self.edges.T
        return alpha[start, word] * probability[piece] * beta[end, word]


def training_words(documents: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``lang, word, n`` of about ``limit`` labelled documents of each language.

    They are chosen by a hash of their ids.  A language with fewer gives all,
    so a rare one is learned however large the others are.
    """
    labelled = documents.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    shares = labelled.groupBy("lang").agg((F.lit(limit) / F.count("*")).alias("share"))
    chosen = labelled.join(F.broadcast(shares), "lang").where(
        F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    word = F.explode(F.split(F.lower("text"), r"\s+"))
    return chosen.select("lang", word.alias("word")).where("word != ''").groupBy("lang", "word").agg(
        F.count("*").alias("n"))


def fit(documents: DataFrame, path: str | None = None,
        limit: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages in order, and their piece probabilities (pieces x languages).

    Learns from the ``text`` and ``lang`` of labelled rows.
    """
    return fit_words(training_words(documents, limit), path)


def fit_words(words: DataFrame, path: str | None = None) -> tuple[list[str], np.ndarray]:
    """``fit`` from counted words ``lang, word, n``.

    What reaches the driver is one number per piece and language.
    """
    path = path or tokenizer_path(VOCABULARY)
    words = reliable_checkpoint(words)
    languages = sorted(row[0] for row in words.select("lang").distinct().collect())
    size = len(pieces(path))
    probability = np.full((size, len(languages)), 1 / size)
    place = {name: i for i, name in enumerate(languages)}

    for _ in range(ROUNDS if languages else 0):
        current = probability

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for name, rows in batch.groupby("lang"):
                    split = [(part, n) for word, n in zip(rows["word"], rows["n"]) for part in _parts(word)]
                    lattice = Lattice([part for part, _ in split], path)
                    column = current[:, [place[name]]]
                    uses = lattice.expected(column, np.array([[n] for _, n in split], dtype=float))
                    counts = np.bincount(lattice.edges[:, 3], uses[:, 0], size)
                    used = np.flatnonzero(counts)
                    yield pd.DataFrame({"lang": name, "piece": used, "uses": counts[used]})

        counts = np.full_like(probability, SMOOTHING)
        summed = (words.mapInPandas(expect, "lang string, piece int, uses double")
                  .groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).toPandas())
        np.add.at(counts, (summed["piece"].to_numpy(), summed["lang"].map(place).to_numpy(dtype=int)),
                  summed["uses"].to_numpy())
        probability = counts / counts.sum(axis=0)
    return languages, probability


class Scorer:
    """Log probabilities of texts in each language."""

    def __init__(self, packed: bytes, languages: int, path: str):
        self.probability, self.path = np.frombuffer(packed).reshape(-1, languages), path
        self.place: dict[str, int] = {}
        self.scores = np.zeros((0, languages))

    def _learn(self, words: list[str]) -> None:
        rows = [np.zeros((0, self.probability.shape[1])), self.scores]
        for i in range(0, len(words), 5_000):
            some = words[i:i + 5_000]
            split = [_parts(word) for word in some]
            lattice = Lattice([part for parts in split for part in parts], self.path)
            logs = np.log(lattice.totals(lattice.forward(self.probability)))
            starts = np.cumsum([0, *map(len, split)])[:-1]
            rows.append(np.add.reduceat(logs, starts))
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.scores = np.concatenate(rows)

    def _keep(self, words: set[str]) -> None:
        """Forget all words but ``words``."""
        kept = [word for word in self.place if word in words]
        self.scores = self.scores[[self.place[word] for word in kept]]
        self.place = dict(zip(kept, range(len(kept))))

    def score(self, texts: list[str]) -> np.ndarray:
        split = [text.lower().split() for text in texts]
        words = set().union(*split)
        new = words - self.place.keys()
        if len(self.place) + len(new) > KNOWN_WORDS:
            # Those of these texts are needed now, and common ones are mostly among them.
            self._keep(words)
        if new:
            self._learn(list(new))
        totals = np.zeros((len(texts), self.probability.shape[1]))
        for i, words in enumerate(split):
            if words:
                totals[i] = self.scores[list(map(self.place.__getitem__, words))].sum(axis=0)
        return totals


@lru_cache(maxsize=1)
def load(packed: bytes, languages: int, path: str) -> Scorer:
    """One scorer for all tasks of a worker, which so remembers their words."""
    return Scorer(packed, languages, path)


def predict(texts: list[str | None], languages: list[str], scorer: Scorer | None) -> tuple[list[str], np.ndarray]:
    """Language and score of each text."""
    texts = [text if text and LETTER.search(text) else "" for text in texts]
    names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if scorer:
        logs = scorer.score(texts)
        best = logs.argmax(axis=1)
        shares = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        for i, text in enumerate(texts):
            if text:
                names[i], scores[i] = languages[best[i]], shares[i]
    return names, scores


def identify(documents: DataFrame, languages: list[str], probability: np.ndarray,
             path: str | None = None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every ``doc_id, text``.

    ``score`` is the predicted language's share of the text's probability over
    all languages.  A text that is null, has no letter, or meets a model
    without languages is ``und`` with score 0.
    """
    path, packed = path or tokenizer_path(VOCABULARY), probability.tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = load(packed, len(languages), path) if languages else None
        for batch in slices(batches):
            names, scores = predict(batch.column(1).to_pylist(), languages, scorer)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                "lang_pred string, score double")


def keep_identified(documents: DataFrame, path: str | None = None) -> DataFrame:
    """``documents`` whose text is in one of their labelled languages, with all columns.

    The languages compete with one in which all pieces are equally likely.  A text
    that this one fits best, such as random letters or an unlearned script, goes,
    and so does a text that is null or has no letter.  Without labelled documents,
    every text with a letter stays.
    """
    languages, probability = fit(documents, path)
    path = path or tokenizer_path(VOCABULARY)
    packed = np.column_stack([probability, np.full(len(probability), 1 / len(probability))]).tobytes()
    names = [*languages, UNDETERMINED]
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = load(packed, len(names), path) if languages else None
        for batch in slices(batches):
            texts = batch.column(place).to_pylist()
            kept = ([name != UNDETERMINED for name in predict(texts, names, scorer)[0]] if scorer
                    else [bool(text and LETTER.search(text)) for text in texts])
            yield batch.filter(pa.array(kept, pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def held_out(doc_id: Column) -> Column:
    """Every fourth document by checksum is kept from training."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of them."""
    documents = read_documents(spark, tables_dir)
    languages, probability = fit(documents.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False))))
    return identify(documents, languages, probability).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
