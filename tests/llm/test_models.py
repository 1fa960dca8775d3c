"""Language identification, fluency and secret filtering: held-out accuracy and exact small cases."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fleetscope.llm import fluency, language, secrets
from fleetscope.llm.tokenizer_files import pieces, tokenizer_path
from fleetscope.sources import read_input


def test_lattice_sums_all_segmentations():
    path = tokenizer_path(language.VOCABULARY)
    place = {piece: i for i, piece in enumerate(pieces(path))}
    probability = np.random.default_rng(0).random((len(place), 3)) / len(place)

    def total(word):
        if not word:
            return np.ones(3)
        ways = total(word[1:]) * language.UNKNOWN
        for end in range(1, len(word) + 1):
            if word[:end] in place:
                ways = ways + total(word[end:]) * probability[place[word[:end]]]
        return ways

    words = ["▁the", "▁", "▁漢字", "être", "▁wording"]
    lattice = language.Lattice(words, path)
    np.testing.assert_allclose(lattice.totals(lattice.forward(probability)), [total(w) for w in words], rtol=1e-9)


def test_language_of_held_out_documents(spark, data_root):
    tables = str(data_root / "sf0.01")
    truth = read_input(spark, tables, "documents").select("doc_id", "lang")
    rows = language.document_languages(spark, tables).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark):
    texts = [(1, "the house and the garden", "en"), (2, "la maison et le jardin", "fr"), (3, None, "en"),
             (4, "12 $$ 34 ½²", None), (5, "", "fr"), (6, "the garden", None), (6, "the garden", None),
             (None, "x" * 5000, None)]
    documents = spark.createDataFrame([(*t, 0.5) for t in texts], "doc_id bigint, text string, lang string, score double")
    got = {(r.doc_id, r.lang_pred) for r in language.identify(documents, *language.fit(documents)).collect()}
    assert {(1, "en"), (2, "fr"), (3, "und"), (4, "und"), (5, "und"), (6, "en")} <= got
    kept = language.keep_identified(documents)
    assert kept.columns == documents.columns
    # The row of one letter, repeated, is in no language.
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [1, 2, 6, 6]
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language.identify(unlabelled, *language.fit(unlabelled)).collect()} == {"und"}
    assert language.keep_identified(documents.limit(0)).count() == 0


def test_full_word_memory_keeps_the_words_in_use(monkeypatch):
    monkeypatch.setattr(language, "KNOWN_WORDS", 4)
    path = tokenizer_path(language.VOCABULARY)
    probability = np.random.default_rng(1).random((len(pieces(path)), 2)) / len(pieces(path))
    scorer, learned = language.Scorer(probability.tobytes(), 2, path), []
    learn = scorer._learn
    monkeypatch.setattr(scorer, "_learn", lambda words: (learned.extend(words), learn(words)))
    texts = ["the house", "the garden", "the red door", "the house"]
    scores = [scorer.score([text])[0] for text in texts]
    assert learned.count("the") == 1
    alone = [language.Scorer(probability.tobytes(), 2, path).score([text])[0] for text in texts]
    np.testing.assert_allclose(scores, alone, rtol=1e-12)


def test_rare_language_is_learned_beside_a_large_one(spark):
    texts = [(i, "the house and the garden", "en") for i in range(2000)] + [
        (i, "la maison et le jardin", "fr") for i in range(2000, 2003)]
    documents = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    words = {(r.lang, r.word): r.n for r in language.training_words(documents, limit=100).collect()}
    assert words["fr", "maison"] == 3
    assert 50 < words["en", "house"] < 150


def test_fluent_text_scores_above_shuffled_text(spark, data_root):
    rng = random.Random(2)
    documents = read_input(spark, str(data_root / "sf0.01"), "documents")
    texts = [r.text for r in documents.where("text IS NOT NULL").collect() if len(r.text.split()) >= 100]
    pairs = [(2 * i + shuffled, " ".join(rng.sample(words, len(words)) if shuffled else words))
             for i, words in enumerate(t.split() for t in texts) for shuffled in (0, 1)]
    model = fluency.fit(documents)
    np.testing.assert_allclose(np.exp(model.windows).sum(axis=1), 1, rtol=1e-3)
    frame = spark.createDataFrame(pairs, "doc_id bigint, text string")
    score = {r.doc_id: r.per_word for r in fluency.score(frame, model).collect()}
    assert np.mean([score[2 * i] > score[2 * i + 1] for i in range(len(texts))]) > 0.8


def test_fluency_equals_a_sum_over_words(spark):
    rng = random.Random(5)
    known = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(known, weights=range(1, 401), k=60)) for _ in range(80)]
    model = fluency.fit(spark.createDataFrame([(t,) for t in texts], "text string"), common_words=50)
    n = Counter(" ".join(texts).split())
    frequent = sorted(n, key=lambda w: (-n[w], w))[:fluency.FREQUENT]
    assert model.frequent == frequent

    def place(word):
        return 1 + (frequent.index(word) if word in frequent
                    else fluency.FREQUENT + zlib.crc32(word[-3:].encode()) % fluency.ENDINGS)

    def share(word):
        if word in frequent:
            return 1
        total = 1 + sum(n[w] + 1 for w in n if w not in frequent and place(w) == place(word))
        return (n[word] + 1 if word in n else 257.0 ** -(len(word) + 1)) / total

    asked = [texts[0], "w1 never w2 seen", texts[1].upper()]
    frame = spark.createDataFrame(list(enumerate(asked)), "doc_id bigint, text string")
    logs = model.windows.reshape([fluency.CLASSES] * 3)
    for row in fluency.score(frame, model).collect():
        words = asked[row.doc_id].lower().split()
        line = [0, *map(place, words), 0]
        expected = sum(logs[line[i], line[i + 2], line[i + 1]] + math.log(share(w)) for i, w in enumerate(words))
        assert math.isclose(row.log_likelihood, expected, rel_tol=1e-5)


def test_more_text_makes_unseen_documents_more_likely(spark, data_root):
    documents = read_input(spark, str(data_root / "sf0.01"), "documents").where("text IS NOT NULL")
    part = F.pmod(F.xxhash64("text"), F.lit(10))
    held_out = documents.where(part == 0)
    few, many = (fluency.score(held_out, fluency.fit(documents.where(part.between(1, last))))
                 .agg(F.sum("log_likelihood")).first()[0] for last in (1, 9))
    assert many > few


def test_fluency_of_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, "a b"), (3, "a b"), (None, "a " * 20_000)]
    frame = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id bigint, text string, n_words int")
    rows = {r.doc_id: r for r in fluency.score_fluency(frame).collect()}
    assert (rows[1].n_words, rows[1].log_likelihood, rows[1].per_word) == (0, 0.0, None)
    assert rows[2].n_words == 0 and rows[3].n_words == 2 and rows[None].n_words == 20_000
    assert rows[3].log_likelihood < 0
    assert fluency.score_fluency(frame.limit(0)).count() == 0


def test_secret_filter_learns_from_neighbours(spark):
    """All keys and checksums here are made up for the test."""
    rng = random.Random(3)

    def key():
        return "".join(rng.choices("0123456789abcdef", k=32))

    texts = [(i, "app/src/main.py", f"with the token {key()} here" if i % 2 else f"see the checksum {key()} here", 1)
             for i in range(200)]
    odd = [(900, None, None, 1), (901, "a", "", 1), (902, None, "no candidate", 1), (903, "b", key(), 1)]
    documents = spark.createDataFrame(texts + odd, "doc_id bigint, path string, text string, label int")
    found = secrets.find_candidates(documents)
    labelled = found.where("doc_id < 100").withColumn("label", F.col("doc_id") % 2)
    judged = {r.doc_id: r.is_secret for r in secrets.scan(documents, labelled).collect()}
    assert set(judged) == {*range(200), 903}
    assert all(judged[i] == bool(i % 2) for i in range(100, 200))
    assert all(r.is_secret for r in secrets.scan(documents, labelled.limit(0)).collect())
    assert secrets.scan(documents.limit(0), labelled).count() == 0


def test_every_candidate_of_a_word_is_found(spark):
    """All keys here are made up for the test."""
    keys = [f"{i}abcdefABCDEF{i}xyz{i}" for i in range(3)]
    texts = [(1, '{"user":"bob","api_key":"%s","token":"%s","n":[1,"%s"]}' % tuple(keys)),
             (2, f"see https://example.com/api/v2/reports/monthly?token={keys[0]} now"),
             (3, ",".join([keys[1]] * 5000))]
    found = secrets.find_candidates(spark.createDataFrame([(i, "a", t) for i, t in texts],
                                                          "doc_id bigint, path string, text string"))
    rows = {(r.doc_id, r.position, r.part): r for r in found.collect()}
    assert [rows[1, 0, part].candidate for part in range(3)] == keys
    assert [rows[1, 0, part].neighbours for part in range(3)] == [["apikey"], ["token"], ["n"]]
    assert (rows[2, 1, 1].candidate, rows[2, 1, 1].neighbours) == (keys[0], ["see", "now", "token"])
    assert {rows[3, 0, part].candidate for part in range(5000)} == {keys[1]}


def test_assigned_values_are_candidates_of_any_form(spark):
    """All passwords and keys here are made up for the test."""
    texts = {
        "password=hu!nter&2@x.y": ["hu!nter&2@x.y"],
        "say Password: abc now": ["abc"],
        'secret = "correct horse, battery" end': ["correct horse, battery"],
        '{"password":"a,b}c","n":1,"api_key":"onlyLettersInThisLongKey"}': ["a,b}c", "onlyLettersInThisLongKey"],
        r'"{\"token\":\"x.y\"}"': ["x.y"],
        "https://example.com/?token=a.b&user=me&key=c!d": ["a.b", "c!d"],
        "token=abcdefgh12345678": ["abcdefgh12345678"],
        "password= \nkey='' the token is here": [],
        "password=" + "a!" * 300_000: ["a!" * 300_000],
        'key="' + "b " * 300_000 + '"': ["b " * 300_000],
    }
    documents = spark.createDataFrame([(i, "a", text) for i, text in enumerate(texts)],
                                      "doc_id bigint, path string, text string")
    found = [[] for _ in texts]
    for row in secrets.find_candidates(documents).orderBy("doc_id", "position", "part").collect():
        found[row.doc_id].append(row.candidate)
    assert found == list(texts.values())
