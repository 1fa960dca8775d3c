"""Exact and near duplicates against brute force, on small made-up texts."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from fleetscope.llm import exact_duplicates, near_duplicates
from fleetscope.sources import read_input

SCHEMA = "doc_id bigint, text string, digest string, component string"


def frame(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], SCHEMA)


def lower(text):
    return (text or "").encode().lower().decode()


def test_exact_duplicates_of_odd_rows(spark):
    texts = [(1, "Same Text"), (2, "same text"), (3, "same texT"), (4, None), (5, ""), (6, "ÉTÉ"), (7, "été"),
             (8, "other one"), (9, "a" * 300 + "b"), (10, "a" * 300 + "c"), (10, "A" * 300 + "c"), (None, "same text")]
    rows = exact_duplicates.exact_duplicates(frame(spark, texts), carry=("digest",)).collect()
    got = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept, r.digest) for r in rows)
    assert got == [(0, 3, 4, True, "x"), (1, 3, 4, False, "x"), (2, 3, 4, False, "x"), (3, 3, 4, True, "x"),
                   (4, 5, 2, False, "x"), (5, 5, 2, True, "x"), (6, 6, 1, True, "x"), (7, 7, 1, True, "x"),
                   (8, 8, 1, True, "x"), (9, 9, 1, True, "x"), (10, 10, 2, True, "x"), (10, 10, 2, True, "x")]
    kept = exact_duplicates.drop_exact_duplicates(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "digest", "component"]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 5, 6, 7, 8, 9, 10, 10]


def test_exact_duplicates_match_brute_force(spark, data_root):
    documents = read_input(spark, str(data_root / "odd"), "documents")
    groups = defaultdict(list)
    for row in documents.collect():
        groups[lower(row.text)].append(row.doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    assert {tuple(r) for r in exact_duplicates.exact_duplicates(documents).collect()} == expected


def components(texts):
    """Union-find over all pairs of five-word shingle sets."""
    sets = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for at, a in enumerate(ids):
        for b in ids[at + 1:]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {(i, len(sets[i]), find(i)) for i in ids}


@pytest.mark.parametrize("block", [3, 512])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    """Chains, groups of copies and texts at the limit, also when buckets are split into small blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [(0, None), (1, ""), (2, " \n\t"), (3, "one two"), (4, "ONE two"), (5, "one  two three")]
    for _ in range(6):
        words = rng.choices(vocabulary, k=rng.choice([60, 200]))
        for step in range(25):
            if step % 3:
                words = [*words]
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append((len(texts), " ".join(words)))
    rows = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert {tuple(r) for r in rows} == components(texts)


def test_short_near_duplicates_in_crowded_buckets_match_brute_force(spark):
    """Pairs of 11 words at the limit, in buckets whose hubs are 13-word texts similar to neither."""
    rng = random.Random(5)
    texts = []
    for template in range(40):
        shared = " ".join(f"t{template}w{i}" for i in range(10))
        endings = [f" {rng.random()} {rng.random()}" for _ in range(30)] + ["", ""]
        texts += [(len(texts) + i, f"{rng.random()} {shared}{ending}") for i, ending in enumerate(endings)]
    rows = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert {tuple(r) for r in rows} == components(texts)


def test_near_duplicates_keep_one_of_each_group(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    texts = [(3, long), (2, long + " end"), (7, "a b c d e f"), (7, "a b c d e f"), (None, long), (9, None)]
    kept = near_duplicates.drop_near_duplicates(frame(spark, texts))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 7, 7, 9]


@pytest.mark.parametrize("operator", [exact_duplicates.exact_duplicates, near_duplicates.near_duplicates,
                                      exact_duplicates.drop_exact_duplicates, near_duplicates.drop_near_duplicates])
def test_empty_table(spark, operator):
    assert operator(frame(spark, [])).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_links_within_a_block_join_the_same_components_as_all_pairs(seed):
    rng = np.random.default_rng(seed)
    base = rng.integers(0, 2 ** 63, 40, dtype=np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, rng.integers(25, 41), replace=False),
                                      rng.integers(0, 2 ** 63, rng.integers(0, 6), dtype=np.uint64)]))
            for _ in range(60)]
    component, block = rng.integers(0, 30, 60), rng.integers(0, 1 + seed % 2, 60)

    def merged(pairs):
        label = component.copy()
        for i, j in pairs:
            label[label == label[j]] = label[i]
        return {tuple(np.flatnonzero(label == name)) for name in label}

    similar = [(i, j) for i in range(60) for j in range(i) if block.max() == 0 or block[i] != block[j]
               if 100 * len(set(sets[i]) & set(sets[j])) >= 75 * len(set(sets[i]) | set(sets[j]))]
    found = near_duplicates.joining_links(component, block, sets)
    assert merged(found) == merged(similar)
    assert len(found) < len(set(component))
