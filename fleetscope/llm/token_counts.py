"""Token counts under a unigram model, shared over a trie of words.

The pieces of a public vocabulary get the probabilities that fit the words of
all texts best, whatever their segmentation.

The distinct words of a batch are visited in sorted order, which is a walk
through their trie: neighbours share a prefix, whose scores stay on a stack
and are computed once.  The count at the end of a word's path is its number of
tokens.
"""

from __future__ import annotations

import math
import os.path
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import language
from fleetscope.llm.columns import read_documents
from fleetscope.llm.tokenizer_files import SPACE, pieces, tokenizer_path
from fleetscope.llm.workers import LONGEST_KEPT, slices

VOCABULARY = "piece_bpe_32k.model"
#: Words whose counts a worker remembers.
KNOWN_WORDS = 600_000


def fit(documents: DataFrame, path: str | None = None, text_col: str = "text") -> np.ndarray:
    """Log probability of each piece, fitted to the words of all texts.

    Without a word, all pieces are equally probable.
    """
    word = F.explode(F.split(text_col, r"\s+"))
    words = (documents.select(word.alias("word")).where("word <> ''").groupBy("word")
             .agg(F.count("*").alias("n")).select(F.lit("").alias("lang"), "word", "n"))
    names, probability = language.fit_words(words, path or tokenizer_path(VOCABULARY))
    return np.log(probability[:, 0] if names else np.full(len(probability), 1 / len(probability)))


class WordCounts:
    """Number of tokens of a word's most probable segmentation.

    ``log_probability`` has one value per piece.  A character without a piece
    becomes one token per UTF-8 byte, each less probable than any piece.  Of
    equally probable segmentations the one with the longer last piece counts.
    """

    def __init__(self, log_probability: np.ndarray, path: str):
        names = pieces(path)
        # Every ending of a piece is listed, so a search for pieces that grows backwards knows when to stop.
        self.score = {name[i:]: -math.inf for name in names for i in range(1, len(name))}
        self.score.update(zip(names, log_probability.tolist()))
        self.byte_score = float(log_probability.min()) - math.log(len(names))
        self.known: dict[str, int] = {}

    def learn(self, words: set[str]) -> dict[str, int]:
        """Counts of ``words``, each shared prefix scored once."""
        score, counts = self.score, {}
        best, tokens, previous = [0.0], [0], ""
        for word in sorted(words):
            shared = len(os.path.commonprefix((previous, word)))
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode("utf-8", "replace"))
                top, count = best[end - 1] + size * self.byte_score, tokens[end - 1] + size
                for start in range(end - 1, -1, -1):
                    piece = score.get(word[start:end])
                    if piece is None:
                        break
                    if best[start] + piece >= top:
                        top, count = best[start] + piece, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            counts[word] = tokens[-1]
            previous = word
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        split = [t.split() for t in texts]
        words = set().union(*split)
        new = words - self.known.keys()
        if len(self.known) + len(new) > KNOWN_WORDS:
            # Those of these texts are needed now, and common ones are mostly among them.
            self.known = {word: n for word, n in self.known.items() if word in words}
        learned = self.learn({SPACE + word for word in new})
        self.known.update((word[1:], n) for word, n in learned.items())
        totals = [sum(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONGEST_KEPT:
                del self.known[word]
        return totals


@lru_cache(maxsize=2)
def load(packed: bytes, path: str) -> WordCounts:
    """One model for all tasks of a worker, which so remembers their words."""
    return WordCounts(np.frombuffer(packed), path)


def count_tokens(documents: DataFrame, log_probability: np.ndarray | None = None, path: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens`` of every text, by default under a model fitted to these texts.

    Words are separated by white space and start with the vocabulary's space
    mark.  A null, empty or blank text has 0 tokens.  Repeated rows count alike.
    """
    path = path or tokenizer_path(VOCABULARY)
    packed = (fit(documents, path, text_col) if log_probability is None else log_probability).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = load(packed, path)
        for batch in slices(batches):
            totals = counts.count([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64())],
                                             ["doc_id", "n_tokens"])

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens bigint")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of unigram tokens of each document."""
    return count_tokens(read_documents(spark, tables_dir))
