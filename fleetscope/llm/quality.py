"""Quality rules, applied as a short-circuit cascade.

Every rule is an expression over a document's text.  On a small sample the
cascade measures what each rule costs and how often it rejects, then tries the
rules in order of rejections per cost; a document stops at the first rule it
fails, so costly rules only see what cheap ones let through.  The order
changes the work, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.config import reliable_checkpoint
from fleetscope.llm.columns import WORD, let, read_documents

SYMBOL = r"[#*$%&|<>]"
#: Documents whose rules are timed to order the cascade.
SAMPLE_DOCUMENTS = 2_000
#: Each rule is timed so often, and the shortest time counts, but no less than this.
TIMINGS, LEAST_SECONDS = 3, 0.001


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def repeated_words(found: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        starts = let(placed, lambda rows: F.filter(
            F.transform(rows, lambda row, k: F.when(
                row["w"].eqNullSafe(F.get(rows, k - 1)["w"]) | row["w"].eqNullSafe(F.get(rows, k + 1)["w"]),
                row["i"])), lambda i: i.isNotNull()))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(F.sort_array(starts), start, lambda seen, i: F.struct(
            i.alias("last"), (seen["total"] + F.least(i - seen["last"], F.lit(3))).alias("total")),
            lambda seen: seen["total"])

    windows = F.transform(F.sequence(F.lit(0), F.size(found) - 3),
                          lambda i: F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)))
    # Most texts repeat no window, which a set of hashes shows without a sort.
    return F.when(F.size(found) < 4, F.lit(0)).otherwise(let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes))))


def measures(text: Column) -> Column:
    """Struct of counts of a text; all are 0 for a null text."""
    return let(F.coalesce(text, F.lit("")), lambda body: let(words(body), lambda found: F.struct(
        F.size(found).cast("bigint").alias("n_words"),
        F.length(F.array_join(found, "")).cast("bigint").alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOL)).cast("bigint").alias("n_symbols"),
        repeated_lines(body).cast("bigint").alias("n_dup_lines"),
        repeated_words(found).cast("bigint").alias("n_repeat_words"))))


@dataclass(frozen=True)
class Rule:
    """``fails`` maps a text that is not null to a boolean."""

    name: str
    fails: Callable[[Column], Column]


def _count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD))


#: Too short, or mostly repetition.
BASE_RULES = (
    Rule("few_words", lambda text: _count(text) < 50),
    Rule("repeated_words", lambda text: let(words(text), lambda found:
                                            2 * repeated_words(found) > F.size(found))),
)
RULES = BASE_RULES + (
    Rule("symbols", lambda text: 10 * F.regexp_count(text, F.lit(SYMBOL)) > _count(text)),
    Rule("word_length", lambda text: let(words(text), lambda found: ~(
        F.length(F.array_join(found, "")) / F.greatest(F.size(found), F.lit(1))).between(3, 12))),
    Rule("repeated_lines", lambda text: 2 * repeated_lines(text) > F.size(F.split(text, "\n"))),
)


def cascade_order(sample: DataFrame, rules: tuple[Rule, ...] = RULES,
                  text_col: str = "text") -> list[Rule]:
    """``rules`` by rejections per second on ``sample``, the best first.

    What a job takes without any rule is no part of a rule's cost.
    """
    sample = reliable_checkpoint(sample.select(F.coalesce(text_col, F.lit("")).alias("text")))

    def measure(fails: Column) -> tuple[int, float]:
        job, times = sample.agg(F.count_if(fails)), []
        rejected = job.first()[0]  # compiles the expression
        for _ in range(TIMINGS):
            start = time.perf_counter()
            job.first()
            times.append(time.perf_counter() - start)
        return rejected, min(times)

    _, idle = measure(F.col("text").isNull())

    def gain(rule: Rule) -> float:
        rejected, seconds = measure(rule.fails(F.col("text")))
        return rejected / max(seconds - idle, LEAST_SECONDS)

    return sorted(rules, key=gain, reverse=True)


def first_failed(text: Column, ordered: list[Rule]) -> Column:
    """Name of the first rule that a text fails, null if it passes all."""
    body, verdict = F.coalesce(text, F.lit("")), F
    for rule in ordered:
        verdict = verdict.when(rule.fails(body), F.lit(rule.name))
    return verdict.otherwise(F.lit(None).cast("string"))


def apply_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES,
                text_col: str = "text") -> DataFrame:
    """Add ``failed_rule``: the rule that rejects a document, null if it is kept.

    When a document fails several rules, the one named may differ between
    runs.  A null text counts as empty.  An empty table is returned with the
    column added; an existing column of that name is replaced.
    """
    rows = documents.count()
    sample = documents.sample(min(1.0, SAMPLE_DOCUMENTS / max(rows, 1)), seed=5)
    ordered = cascade_order(sample, rules, text_col)
    return documents.withColumn("failed_rule", first_failed(F.col(text_col), ordered))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules and the verdict, per document.

    The counts decide the base rules, so the cascade holds the others.
    """
    others = tuple(rule for rule in RULES if rule not in BASE_RULES)
    judged = apply_rules(read_documents(spark, tables_dir), others)
    counted = judged.select("doc_id", "failed_rule", measures(F.col("text")).alias("m")).select(
        "doc_id", "failed_rule", "m.*")
    base_failed = ((F.col("n_words") < 50)
                   | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    return (counted.withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
            .drop("failed_rule"))
