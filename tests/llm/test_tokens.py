"""BPE and unigram tokens against a tokenizer library and brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetscope.llm import bpe, token_counts
from fleetscope.llm.tokenizer_files import SPACE, pieces, tokenizer_path

#: Made-up fragments that meet at every kind of boundary of the split pattern.
FRAGMENTS = ["a", " ", "  ", "\n", "\t", "\r\n", "é", "ß", "漢字", "😀", "'s", "'ll", "1", "23", "<|endoftext|>", "...",
             "　", "\x1c", "\x85", "\0", "the", " of", "aaaa", "====", "_", "²", "Ⅷ", "é", "ing", "tion"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(bpe.VOCABULARY))


def test_bpe_equals_the_library_on_random_text(library):
    rng, own = random.Random(1), bpe.load(tokenizer_path(bpe.VOCABULARY))
    for _ in range(5000):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), np.int32).tolist() == ids, text
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_bpe_round_trip_of_a_table(spark, library):
    texts = [(1, "Hello world"), (2, None), (3, ""), (4, "x" * 70_000), (4, "Hello world"), (None, " a  b ")]
    rows = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id bigint, text string, token_ids int")
    expected = sorted((i or 0, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in texts)
    for result in (bpe.round_trip(rows), bpe.decode(bpe.encode(rows))):
        assert sorted((r.doc_id or 0, r.token_ids, r.decoded) for r in result.collect()) == expected
    assert bpe.round_trip(rows.limit(0)).count() == 0


def segmentations(word, names):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in names:
            for rest in segmentations(word[end:], names):
                yield [word[:end], *rest]


def test_unigram_counts_equal_the_best_of_all_segmentations():
    path = tokenizer_path(token_counts.VOCABULARY)
    names = set(pieces(path))
    own = token_counts.WordCounts(np.log(np.random.default_rng(4).random(len(pieces(path)))) - 11, path)
    for word in ["the", "then", "thence", "theory", "analysis", "a", "running", "Zürich"]:
        word = SPACE + word
        paths = [(sum(own.score[p] for p in parts), len(parts)) for parts in segmentations(word, names)]
        best = max(score for score, _ in paths)
        counts = {n for score, n in paths if math.isclose(score, best, rel_tol=1e-12)}
        assert own.learn({word, SPACE + "thermal", SPACE + "t"})[word] in counts


def test_full_count_memory_keeps_the_words_in_use(monkeypatch):
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 4)
    path = tokenizer_path(token_counts.VOCABULARY)
    probability, learned = np.log(np.random.default_rng(5).random(len(pieces(path)))) - 11, []
    own = token_counts.WordCounts(probability, path)
    learn = own.learn
    monkeypatch.setattr(own, "learn", lambda words: learned.extend(words) or learn(words))
    texts = ["the house", "the garden", "the red door", "the house"]
    counts = [own.count([text]) for text in texts]
    assert learned.count(SPACE + "the") == 1
    assert counts == [token_counts.WordCounts(probability, path).count([text]) for text in texts]


def test_pieces_are_as_probable_as_their_words(spark):
    frame = spark.createDataFrame([(1, "house garden"), (2, "garden\ngarden"), (3, None)], "doc_id bigint, text string")
    names = pieces(tokenizer_path(token_counts.VOCABULARY))
    score = dict(zip(names, token_counts.fit(frame)))
    assert math.isclose(score[SPACE + "garden"] - score[SPACE + "house"], math.log(3), abs_tol=0.05)
    assert sorted(score, key=score.get)[-2:] == [SPACE + "house", SPACE + "garden"]


def test_unigram_counts_of_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, " \n "), (4, "the the"), (5, "the"), (5, "the"), (6, "\U0001F9FF"), (None, "the")]
    frame = spark.createDataFrame([(i, t, 9) for i, t in texts], "doc_id bigint, text string, n_tokens int")
    got = sorted((r.doc_id or 0, r.n_tokens) for r in token_counts.count_tokens(frame).collect())
    assert got == [(0, 1), (1, 0), (2, 0), (3, 0), (4, 2), (5, 1), (5, 1), (6, 5)]
    assert token_counts.count_tokens(frame.limit(0)).count() == 0
