"""Quality rules, source mixing, web archives and the pipeline."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from fleetscope.config import new_run_dir
from fleetscope.llm import mixing, quality, web_archive
from fleetscope.sources import read_input

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts_match_brute_force(spark, data_root):
    tables = str(data_root / "odd")
    texts = {r.doc_id: r.text for r in read_input(spark, tables, "documents").collect()}
    for row in quality.document_quality(spark, tables).collect():
        expected = counts(texts[row.doc_id])
        assert tuple(row)[1:6] == expected
        assert row.base_failed == (expected[0] < 50 or 2 * expected[4] > expected[0])
        assert not (row.base_failed and row.kept)


def test_quality_verdict_does_not_depend_on_the_order(spark):
    good = " ".join(f"word{i}" for i in range(80))
    texts = [(1, good), (2, None), (3, ""), (4, good + " ### $$$ %%% &&&" * 9), (5, "\n".join(["same line here"] * 40)),
             (6, "x " * 90), (7, good + "\n" + good), (1, good), (8, " ".join(f"{i:030d}" for i in range(60)))]
    frame = spark.createDataFrame([(i, t, "old") for i, t in texts], "doc_id bigint, text string, failed_rule string")
    for rules in (quality.RULES, quality.RULES[::-1]):
        verdict = quality.first_failed(frame.text, list(rules))
        assert {r[0] for r in frame.where(verdict.isNull()).select("doc_id").collect()} == {1}
    judged = quality.apply_rules(frame)
    assert {r.doc_id for r in judged.where("failed_rule IS NULL").collect()} == {1}
    assert quality.apply_rules(frame.limit(0)).count() == 0


def shared_out(sizes):
    """Targets by sharing the excess again until no source is above three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, total = {}, sum(sizes.values())
    while len(target) < len(sizes):
        free = [s for s in order if s not in target]
        share = (total - sum(target.values())) / sum(weight[s] for s in free)
        capped = [s for s in free if share * weight[s] > 3 * sizes[s]]
        target |= {s: 3 * sizes[s] for s in capped} if capped else {s: share * weight[s] for s in free}
    return target


@pytest.mark.parametrize("block_words", [4, 64])
def test_mix_meets_the_targets(spark, block_words):
    texts = [(i, ["b", "a", None, "Z", "é", "tiny", "empty"][min(i % 11, 5)], "w " * (i * 7 % 90)) for i in range(300)]
    texts += [(900, "empty", None), (901, "b", None), (902, "b", "long " * 3000), (903, "b", ""), (None, "a", "x y")]
    frame = spark.createDataFrame([(*t, 1) for t in texts], "doc_id bigint, source string, text string, size int")
    rows = mixing.taken_words(frame, block_words=block_words, shard_blocks=16).collect()
    size = {(i, s): len((t or "").split()) for i, s, t in texts}
    assert {(r.doc_id, r.source): r.size for r in rows} == size
    totals, taken = defaultdict(int), defaultdict(int)
    for (_, source), n in size.items():
        totals[source] += n
    for r in rows:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size and r.source_size == totals[r.source]
        assert r.target == pytest.approx(shared_out(totals)[r.source])
    for source, target in shared_out(totals).items():
        assert abs(taken[source] - target) <= 1
    again = mixing.taken_words(frame, block_words=block_words, shard_blocks=16).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mixed_documents_keep_their_columns(spark):
    frame = spark.createDataFrame([(i, "ab"[i % 4 == 0], "w " * 50, i) for i in range(400)],
                                  "doc_id bigint, source string, text string, target bigint")
    mixed = mixing.mixed_documents(frame, block_words=16)
    assert mixed.columns == frame.columns
    assert mixed.where("source = 'a'").count() == pytest.approx(400 * 5 / 7, rel=0.1)
    assert mixing.mixed_documents(frame.limit(0)).count() == 0


def test_archives_return_every_page(spark):
    same = "<p>é</p>" * 20
    pages = [(1, "http://www.Example.com:80/a?x=1#top", same), (2, "https://example.com/b", same), (3, None, same),
             (4, "http://[broken", None), (5, "", ""), (6, "http://example.com/a", "short"), (7, "x\r\ny: z", "short"),
             (8, "http://example.com/long", "WARC/1.1\r\n\r\n" * 50_000), (8, "http://example.com/long", "b" * 200),
             (None, "http://example.com/", same)]
    frame = spark.createDataFrame([(*p, "d") for p in pages], "page_id bigint, url string, html string, digest string")
    rows = web_archive.archive_pages(frame, new_run_dir(spark, "test-archive")).collect()
    got = sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in rows)
    size = len(same.encode())
    assert got == [(0, size, "response", None), (1, size, "response", None), (2, size, "revisit", 1),
                   (3, size, "revisit", 1), (4, 0, "response", None), (5, 0, "response", None),
                   (6, 5, "response", None), (7, 5, "response", None), (8, 200, "response", None),
                   (8, 600_000, "response", None)]
    assert web_archive.archive_pages(frame.limit(0), new_run_dir(spark, "test-archive")).count() == 0


def test_lookup_across_index_blocks(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 7)
    pages = [(i, f"http://h{i % 5}.example.com/{i}", f"page {i}") for i in range(100)]
    folder = new_run_dir(spark, "test-archive")
    captures = web_archive.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), folder)
    directory = web_archive.write_index(captures, folder)
    assert len(directory) >= 14
    wanted = captures.where("key LIKE '%h3)%'").unionByName(captures.where("key LIKE '%h3)%'"))
    missing = spark.createDataFrame([("zz)/ 1",), ("",)], "key string")
    found = web_archive.find_captures(wanted.select("key").unionByName(missing), directory, folder)
    records = web_archive.read_records(found, folder).collect()
    assert sorted(r.page_id for r in records) == list(range(3, 100, 5))
    assert {r.url for r in records} == {f"http://h3.example.com/{i}" for i in range(3, 100, 5)}


def test_url_keys_sort_by_reversed_host():
    assert web_archive.url_key("https://www.Example.com:443/a b?q=1#x") == "com,example,www)/a%20b?q=1"
    assert web_archive.url_key("http://example.com") == "com,example)/"


def test_pipeline_stages_take_effect(spark, data_root):
    tables = str(data_root / "odd")
    result = corpus_pipeline.run(spark, tables)
    texts = {r.doc_id: r.text for r in read_input(spark, tables, "documents").collect()}
    rows = result.collect()
    assert 0 < len({r.doc_id for r in rows}) < len(texts)
    assert all(r.text == texts[r.doc_id] and len(r.token_ids) == r.n_tokens for r in rows)
    lowered = {r.doc_id: r.text.lower() for r in rows}
    assert len(set(lowered.values())) == len(lowered)
