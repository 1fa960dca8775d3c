"""Spelling variants: words one character apart, and the form most texts use.

Of two words that differ in one character, one half of the first is found in the
second unchanged, at its beginning or at its end.  Each half is looked up in an
FM-index of the words: its interval of suffix ranks is narrowed character by
character across the other half, with one error allowed.  One index reads words
from their end, a second one reads them from their beginning.

Words are dealt out by the pieces that such halves can be equal to, so each task
indexes a part of the vocabulary and still finds every neighbour.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.config import reliable_checkpoint
from fleetscope.operators.joins import join_bounded

#: Words in one index.
INDEXED = 20_000
#: A common word must occur so many times as often as its variant.
RATIO = 5


class FmIndex:
    """Suffix ranks over words between delimiters; patterns are read from their end."""

    def __init__(self, words: list[str]):
        text = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), np.uint32).astype(np.int64)
        self.n = n = len(text)
        starts = np.flatnonzero(text[:-1] == 0)
        rank, width = np.unique(text, return_inverse=True)[1], 1
        # Double the compared width until all suffixes, read in a circle, differ.
        while True:
            pair = rank * np.int64(n + 1) + np.roll(rank, -width)
            order = np.argsort(pair, kind="stable")
            changes = np.concatenate(([0], np.cumsum(np.diff(pair[order]) != 0)))
            rank = np.empty(n, np.int64)
            rank[order] = changes
            width *= 2
            if changes[-1] == n - 1 or width >= 2 * n:
                break
        self.before = np.roll(text, 1)[order]
        # Ranks of the suffixes by the character in front of them.
        self.steps = np.sort(self.before * n + np.arange(n))
        self.characters, self.first = np.unique(np.sort(text), return_index=True)
        self.word_at = np.full(n, -1)
        self.word_at[rank[starts]] = np.arange(len(words))

    def extend(self, low: np.ndarray, high: np.ndarray, character: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after ``character`` is put in front; empty ones have ``low >= high``."""
        return (np.searchsorted(self.steps, character * self.n + low),
                np.searchsorted(self.steps, character * self.n + high))

    def fronts(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``interval, character`` for every letter that occurs in front of an interval."""
        sizes = high - low
        interval = np.repeat(np.arange(len(low)), sizes)
        rank = np.arange(len(interval)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes)
        found = np.unique(interval * np.int64(2 ** 21) + self.before[rank])
        interval, character = found >> 21, found & (2 ** 21 - 1)
        return interval[character > 0], character[character > 0]


def near_words(words: list[str], asked: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``asked, word`` of words one error apart, the last half being equal.

    A state is an interval with the number of pattern characters still to be
    read.  States with an error go on exactly; a word is found when the delimiter
    in front of it is reached.
    """
    index, lengths = FmIndex(words), np.array([len(w) for w in asked])
    pattern = np.zeros((len(asked), lengths.max()), np.int64)
    for i, word in enumerate(asked):
        pattern[i, :len(word)] = np.frombuffer(word.encode("utf-32-le"), np.uint32)

    everything = np.zeros(len(asked), np.int64)
    low, high = index.extend(everything, everything + index.n, everything)
    exact = np.stack([np.arange(len(asked)), lengths, low, high])
    faulty, found = np.zeros((4, 0), np.int64), []

    def read(states: np.ndarray) -> np.ndarray:
        query, left, low, high = states
        low, high = index.extend(low, high, pattern[query, left - 1])
        return np.stack([query, left - 1, low, high])[:, low < high]

    # All patterns are read in step, by the characters left of each.
    for left in range(int(lengths.max()), -1, -1):
        now = exact[1] == left
        query, _, low, high = current = exact[:, now]
        errors = current[1] <= lengths[query] - lengths[query] // 2
        query, low, high = query[errors], low[errors], high[errors]
        # One character more in the word: read it, and the pattern stays where it is.
        at, character = index.fronts(low, high)
        more = np.stack([query[at], np.full(len(at), left), *index.extend(low[at], high[at], character)])
        states = [faulty[:, faulty[1] == left], more]
        waiting = [faulty[:, faulty[1] != left]]
        if left:
            other = character != pattern[query[at], left - 1]
            waiting += [np.stack([more[0], more[1] - 1, more[2], more[3]])[:, other],
                        np.stack([query, np.full(len(query), left - 1), low, high])]
        states = np.concatenate(states, axis=1)
        if left:
            exact = np.concatenate([exact[:, ~now], read(current)], axis=1)
            faulty = np.concatenate([*waiting, read(states)], axis=1)
            continue
        # Read the delimiter in front of the word: each rank left is one whole word.
        query, _, low, high = states
        low, high = index.extend(low, high, np.zeros(len(low), np.int64))
        sizes = high - low
        rank = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes)
        found = np.unique(np.stack([np.repeat(query, sizes), index.word_at[rank]]), axis=1)
    return found[0], found[1]


def search(rows: pa.Table) -> pa.Table:
    """Pairs ``word, near`` between the rows of one index that ask and those that are indexed."""
    indexed = np.unique([w for w, a in zip(rows["read"].to_pylist(), rows["asks"].to_pylist()) if not a]).tolist()
    asked = [w for w, a in zip(rows["read"].to_pylist(), rows["asks"].to_pylist()) if a]
    left, right = near_words(indexed, asked) if indexed and asked else ([], [])
    turn = -1 if rows["reversed"][0].as_py() else 1
    pairs = [(asked[i][::turn], indexed[j][::turn]) for i, j in zip(left, right)]
    pairs = [(a, b) for a, b in pairs if a != b]
    return pa.table({"word": pa.array([a for a, _ in pairs], pa.string()),
                     "near": pa.array([b for _, b in pairs], pa.string())})


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs ``word, near`` of different words, one character apart, in both orders."""
    length = F.length("word")
    read = words.select(F.explode(F.array(
        F.struct("word", F.lit(False).alias("reversed")),
        F.struct(F.reverse("word").alias("word"), F.lit(True).alias("reversed")))).alias("r")).select("r.*")
    # The exact half of a word of n characters has n // 2; its neighbour has n - 1 to n + 1.
    halves = F.array_distinct(F.transform(F.array(length - 1, length, length + 1), lambda n: F.floor(n / 2)))
    kept = read.withColumn("half", F.explode(halves)).select(F.right("word", F.col("half")).alias("piece"),
                                                             "word", "reversed")
    asking = read.select(F.right("word", F.floor(length / 2)).alias("piece"), "word", "reversed")

    sizes = reliable_checkpoint(kept.groupBy("reversed", "piece").agg(F.count("*").alias("n")))
    indexes = F.lit(max(1, -(-(sizes.agg(F.sum("n")).first()[0] or 0) // INDEXED)))
    # A piece with more words than an index holds is split; its questions go to each part.
    parts = F.ceil(F.col("n") / INDEXED)
    crowded = sizes.where(F.col("n") > INDEXED).select("reversed", "piece", parts.alias("parts"))

    def dealt(rows: DataFrame, part, asks: bool) -> DataFrame:
        rows = join_bounded(rows, crowded, ["reversed", "piece"], "left")
        return (rows.withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", part)
                .select(F.pmod(F.xxhash64("piece", "part"), indexes).alias("index"), "reversed",
                        F.col("word").alias("read"), F.lit(asks).alias("asks")))

    rows = (dealt(kept, F.pmod(F.xxhash64("word"), F.col("parts")), False)
            .unionByName(dealt(asking, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)), True)))
    return rows.groupBy("index", "reversed").applyInArrow(search, "word string, near string").distinct()


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each frequent word of ``word, n``.

    Counts of repeated words are added up; null words and counts, shorter words and
    rarer words are left out.  ``form`` is the most frequent word one character
    apart, the first in code-point order among equals, if it is at least five times
    as frequent.  ``root`` is where forms lead in the end, the word itself without
    one.  An empty table gives an empty result.
    """
    counted = reliable_checkpoint(
        words.where("word IS NOT NULL AND n IS NOT NULL").groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
        .where((F.length("word") >= least_length) & (F.col("n") >= least_count)))
    known = counted.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = (near_pairs(counted.select("word")).join(known, "near").groupBy("word")
            .agg(F.count("*").alias("n_near"),
                 F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")))
    chosen = F.when(-F.col("best.order") >= RATIO * F.col("n"), F.col("best"))
    found = reliable_checkpoint(
        counted.join(best, "word", "left")
        .select("word", chosen["near"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                (-chosen["order"]).alias("form_n")))

    # Frequencies rise fivefold at each step, so a few rounds of doubled steps reach every end.
    ends = reliable_checkpoint(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reliable_checkpoint(ends.join(further, "root", "left").select("word", F.coalesce("next", "root")
                                                                              .alias("root"), "next"))
        ends = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            break
    return (found.join(ends, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
