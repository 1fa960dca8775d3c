"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a word has exactly one last token in its BPE encoding.  An
automaton over the vocabulary lists the tokens that end at each position; the
last token is the one that follows the encoding of the prefix before it
without a merge across the boundary.  Back-pointers then give the encoding in
time linear in the word's length.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.columns import read_documents
from fleetscope.llm.tokenizer_files import tokenizer_path
from fleetscope.llm.workers import Memory, slices

VOCABULARY = "byte_bpe_50k.json"
#: The split pattern of this vocabulary; tokens never cross its matches.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: White space in which a cut before each single space would be wrong, and the
#: character that marks the cuts.
LONG_SPACE = re.compile(r"\s \s|\s \Z|\0")


def byte_characters() -> list[str]:
    """The vocabulary's character for each byte: printable Latin-1 characters
    stand for themselves, the others follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.characters = dict(enumerate(byte_characters()))
        bytes_of = {c: bytes([b]) for b, c in self.characters.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * self.size
        for token, i in vocabulary.items():
            self.bytes_of[i] = b"".join(bytes_of[c] for c in token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()

        self.rank: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = vocabulary[left], vocabulary[right]
            self.rank[a * self.size + b] = rank
            self.parts[vocabulary[left + right]] = (a, b, rank)
        self.tokens = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if len(token) == 1 or i in self.parts:
                self.tokens.add_word(token, (i, len(token)))
        self.tokens.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.encoded = Memory(self._encode_chunk)

    def follows(self, a: int, b: int) -> bool:
        """Whether BPE leaves ``a`` and ``b`` side by side."""
        key = a * self.size + b
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= 1_000_000:
                self.pairs.clear()
            known = self.pairs[key] = not self._merges_across(a, b)
        return known

    def _merges_across(self, a: int, b: int) -> bool:
        # A part meets its neighbour until the merge that absorbs it.  A merge
        # across the boundary wins if it ranks before that, or in a tie if it
        # is further left.
        x, x_gone = a, math.inf
        while True:
            y, y_gone = b, math.inf
            while True:
                rank = self.rank.get(x * self.size + y)
                if rank is not None and rank < x_gone and rank <= y_gone:
                    return True
                if y not in self.parts:
                    break
                y, _, y_gone = self.parts[y]
            if x not in self.parts:
                return False
            _, x, x_gone = self.parts[x]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one match of the split pattern."""
        text = word.encode().decode("latin-1").translate(self.characters)
        last: list = [None] * (len(text) + 1)
        for end, (token, length) in self.tokens.iter(text):
            if last[end + 1] is None:
                start = end + 1 - length
                if start == 0 or last[start] and self.follows(last[start][0], token):
                    last[end + 1] = token, length
        ids, end = [], len(text)
        while end:
            token, length = last[end]
            ids.append(token)
            end -= length
        return ids[::-1]

    def _encode_chunk(self, chunk: str) -> bytes:
        return np.array([i for word in WORDS.findall(chunk) for i in self.encode_word(word)],
                        dtype=np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as packed 32-bit integers."""
        if self.special and any(token in text for token in self.special):
            return b"".join(np.int32(self.special[part]).tobytes() if part in self.special else self.encode(part)
                            for part in self.special_pattern.split(text))
        # No match of the pattern reaches past a single space, so text between
        # spaces is looked up as a whole.
        chunks = WORDS.findall(text) if LONG_SPACE.search(text) else text.replace(" ", "\0 ").split("\0")
        return b"".join(map(self.encoded.__getitem__, chunks))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    return ByteBpe(path)


def encode_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """``doc_id, text`` to ``doc_id, token_ids``."""
    bpe = load(path)
    for batch in slices(batches):
        packed = [bpe.encode(t or "") for t in batch.column(1).to_pylist()]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "token_ids"])


def decode_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """``doc_id, token_ids`` with ``decoded``, the text of the ids."""
    bpe = load(path)
    for batch in slices(batches):
        texts = [bpe.decode([] if ids.values is None else ids.values.to_numpy().tolist())
                 for ids in batch.column(1)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                         ["doc_id", "token_ids", "decoded"])


def _id_type(rows: DataFrame) -> str:
    return rows.schema["doc_id"].dataType.simpleString()


def encode(documents: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, token_ids`` of every ``doc_id, text``.

    Special tokens written out in a text get their own ids.  A null or empty
    text has no tokens.  Repeated rows are encoded alike.
    """
    path = path or tokenizer_path(VOCABULARY)
    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(lambda batches: encode_batches(batches, path),
                           f"doc_id {_id_type(rows)}, token_ids array<int>")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, token_ids`` with ``decoded``, the text of the ids; null ids give an empty text."""
    path = path or tokenizer_path(VOCABULARY)
    rows = encoded.select("doc_id", "token_ids")
    return rows.mapInArrow(lambda batches: decode_batches(batches, path),
                           f"doc_id {_id_type(rows)}, token_ids array<int>, decoded string")


def round_trip(documents: DataFrame, path: str | None = None) -> DataFrame:
    """``decode(encode(documents))`` with one Python worker a task."""
    path = path or tokenizer_path(VOCABULARY)
    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(lambda batches: decode_batches(encode_batches(batches, path), path),
                           f"doc_id {_id_type(rows)}, token_ids array<int>, decoded string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and of its decoded text."""
    rows = round_trip(read_documents(spark, tables_dir))
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return rows.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                       F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
