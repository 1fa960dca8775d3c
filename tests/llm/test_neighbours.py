"""Embedding neighbours and spelling variants against brute force; words and vectors are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from fleetscope.llm import embedding_neighbours, spelling

VECTORS = "vec_id bigint, embedding array<float>, component string, copies string"


def test_embedding_links_match_brute_force(spark, monkeypatch):
    # Small blocks and buckets, so that groups are split as large ones are.
    monkeypatch.setattr(embedding_neighbours, "BLOCK", 16)
    monkeypatch.setattr(embedding_neighbours, "BUCKET", 40)
    random_numbers = np.random.default_rng(3)
    centres = random_numbers.standard_normal((12, 32))
    near = centres[random_numbers.integers(0, 12, 150)] + 0.25 * random_numbers.standard_normal((150, 32))
    crowd = centres[0] + 0.1 * random_numbers.standard_normal((80, 32))
    vectors = np.concatenate([near, crowd, random_numbers.standard_normal((100, 32))]).astype(np.float32).astype(float)
    vectors = np.concatenate([vectors, vectors[:1].repeat(20, axis=0), 2 * vectors[5:6]])
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [1.0, 0.0]]
    rows = [(i + 1, v.tolist(), "x", "y") for i, v in enumerate(vectors)]
    rows += [(1000 + i, v, "x", "y") for i, v in enumerate(odd)] + [(None, vectors[0].tolist(), "x", "y")]

    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    label = np.arange(len(vectors))
    for _ in label:
        label = np.where(linked, label, len(label)).min(axis=1)
    expected = {(i + 1, int(linked[i].sum()) - 1, int(label[i]) + 1) for i in range(len(vectors))}
    expected |= {(1000 + i, 0, 1000 + i) for i in range(len(odd))} | {(None, 0, None)}
    result = embedding_neighbours.embedding_neighbours(spark.createDataFrame(rows, VECTORS))
    assert {tuple(r) for r in result.collect()} == expected
    assert embedding_neighbours.embedding_neighbours(spark.createDataFrame([], VECTORS)).count() == 0


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "INDEXED", 30)
    pick = random.Random(4)
    counts = {"".join(pick.choice("abé") for _ in range(pick.randint(4, 8))): 5 ** pick.randint(0, 5) for _ in range(200)}
    counts["x" * 3000] = 1000
    counts["x" * 2999] = 10
    rows = [(word, n, "x") for word, n in counts.items()] + [(None, 9, "x"), ("aaaaaa", None, "x")]
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    form = {}
    for word, n in words.items():
        near = [w for w in words if one_apart(w, word)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        form[word] = (best if best and words[best] >= 5 * n else None, len(near))
    expected = set()
    for word, n in words.items():
        root = word
        while form[root][0]:
            root = form[root][0]
        expected.add((word, form[word][0], root, n, form[word][1], words.get(form[word][0])))
    schema = "word string, n bigint, near string"
    assert {tuple(r) for r in spelling.spelling_variants(spark.createDataFrame(rows, schema)).collect()} == expected
    assert spelling.spelling_variants(spark.createDataFrame([], schema)).count() == 0
