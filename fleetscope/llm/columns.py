"""Column expressions and table access shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.sources.tables import read_input

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "documents")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, whatever the session's locale.

    Pure ASCII text takes the fast built-in; ``translate`` handles the rest.
    """
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Spark may copy a projected column into every place that uses it; a lambda
    variable is bound once.
    """
    return F.transform(F.array(value), body)[0]


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def frequent_words(documents: DataFrame, n: int) -> list[str]:
    """The ``n`` most frequent words of all ``text``, lower-case; ties by code point."""
    word = F.explode(F.split(F.lower("text"), r"\s+"))
    counts = documents.select(word.alias("word")).where("word <> ''").groupBy("word").count()
    return [row["word"] for row in counts.orderBy(F.desc("count"), "word").limit(n).collect()]
