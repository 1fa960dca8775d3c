"""Secret scanning with a random forest that removes false positives.

Patterns find what could be a key, token or password: long runs of key
characters with a digit, and whatever a text assigns to such a name.  Most such
strings in real text are checksums, identifiers or placeholders, so a random
forest trained on labelled findings decides: it sees a candidate's length, how
often its characters change kind, how much of it is dictionary words, and the
words of its path and next to it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.columns import frequent_words, let

#: A whole run of key characters with a digit in it.
CANDIDATE = r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z0-9+/_\-]*[0-9])[A-Za-z0-9+/_\-]{16,}"
#: A name whose value may be secret, and what stands between them on the line.
NAME = r"(?=[PSTKpstk])(?i:password|passwd|pwd|secret|token|key)"
ASSIGN = r"""\\?["']?\]?[ \t]*+[=:]++>?[ \t]*+"""
#: A value ends with its quotes, or else at white space, at a quote that ends a
#: word, or before the next name of a list.  Possessive repeats need no stack.
IN_QUOTES = r"""(?:[^{0}\\\r\n]|\\.)"""
DOUBLE, SINGLE = IN_QUOTES.format('"'), IN_QUOTES.format("'")
BARE = (r"""(?:[^\s"'\\&,;?|{\[(]|\\(?!["'])|["'](?=\w)"""
        r"""|[&,;?|{\[(](?!\\?["']?[\w.\-]{1,64}+\\?["']?[=:]))""")
#: Groups: the name and its value, of any length and characters.
SETTING = (rf"""({NAME}){ASSIGN}\\?["']?"""
           rf"""((?<=(?<!\\)"){DOUBLE}++(?=")|(?<=(?<!\\)'){SINGLE}++(?=')|{BARE}++)""")
#: A word: a run without white space, save for what belongs to a setting.  Characters
#: that start no name are passed over together.
SCANNED_WORD = rf"""(?:[^\x20\x09-\x0DPSTKpstk]++|{NAME}{ASSIGN}(?:"{DOUBLE}*+"|'{SINGLE}*+')?+|[^\x20\x09-\x0D])++"""
FOUND = f"{CANDIDATE}|{SETTING}"
#: Places for the words of paths and neighbours; words may share one.
PATH_PLACES, NEIGHBOUR_PLACES = 64, 256
#: Dictionary: so many of the corpus's most frequent words, three letters or longer.
DICTIONARY_WORDS = 500
TREES, DEPTH = 30, 8


def find_candidates(documents: DataFrame) -> DataFrame:
    """``doc_id, path, position, part, candidate, neighbours`` of all ``doc_id, path, text``.

    ``position`` counts words from 0, a name and the value assigned to it being
    one word.  ``part`` counts the candidates of a word: runs of key characters,
    then the other values.
    ``neighbours`` are the two words before the candidate's word, the name just
    before the candidate in its own word, and the word after.  Null, empty and
    clean texts give no row; repeated rows each give theirs.
    """
    found = F.regexp_extract_all("text", F.lit(SCANNED_WORD), F.lit(0))
    hits = let(found, lambda words: F.transform(
        F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i).rlike(FOUND)),
        lambda i: F.struct(i.alias("position"), F.get(words, i).alias("word"),
                           F.array(F.get(words, i - 2), F.get(words, i - 1), F.get(words, i + 1)).alias("near"))))
    rows = (documents.where(F.col("text").rlike(FOUND))
            .select("doc_id", "path", F.explode(hits).alias("hit")).select("doc_id", "path", "hit.*"))
    # What stands between the candidates of a word: the k-th piece is just before the k-th candidate.
    runs = F.arrays_zip(F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0)).alias("candidate"),
                        F.split("word", CANDIDATE).alias("before"))
    values = F.arrays_zip(F.regexp_extract_all("word", F.lit(SETTING), F.lit(2)).alias("candidate"),
                          F.regexp_extract_all("word", F.lit(SETTING), F.lit(1)).alias("before"))
    parts = F.concat(F.filter(runs, lambda run: run["candidate"].isNotNull()),
                     F.filter(values, lambda value: ~value["candidate"].rlike(f"^{CANDIDATE}$")))
    rows = (rows.select("doc_id", "path", "position", "near", F.posexplode(parts).alias("part", "found"))
            .select("doc_id", "path", "position", "part", "near", "found.*"))
    names = F.split(F.regexp_replace("before", "[_-]", ""), r"[^\p{L}]+")
    name = let(F.filter(names, lambda w: w != ""), lambda found: F.get(found, F.size(found) - 1))
    letters = F.transform(F.array_append("near", name), lambda w: F.lower(F.regexp_replace(w, r"[^\p{L}]", "")))
    return rows.select("doc_id", "path", "position", "part", "candidate",
                       F.filter(letters, lambda w: w.isNotNull() & (w != "")).alias("neighbours"))


def with_features(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add what the forest sees: ``length, transitions, coverage, path_words``."""
    text = F.col("candidate")
    kinds = F.translate(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        text, "[a-z]+", "l"), "[A-Z]+", "u"), "[0-9]+", "d"), "+/_-", "ssss")
    known = F.array(*[F.lit(word) for word in dictionary]) if dictionary else F.array().cast("array<string>")
    covered = F.aggregate(F.split(F.lower(text), "[^a-z]+"), F.lit(0), lambda n, word: n + F.when(
        F.array_contains(known, word), F.length(word)).otherwise(0))
    path = F.filter(F.split(F.lower(F.coalesce("path", F.lit(""))), "[^a-z]+"), lambda word: word != "")
    return (candidates.withColumn("length", F.length(text).cast("double"))
            .withColumn("transitions", (F.length(kinds) - 1) / F.length(text))
            .withColumn("coverage", covered / F.length(text)).withColumn("path_words", path))


def train_filter(findings: DataFrame, dictionary: list[str], seed: int = 3) -> PipelineModel:
    """Fit the forest to findings: the columns of ``find_candidates`` and ``label`` 1 or 0."""
    stages = [
        HashingTF(inputCol="path_words", outputCol="path_vector", numFeatures=PATH_PLACES, binary=True),
        HashingTF(inputCol="neighbours", outputCol="near_vector", numFeatures=NEIGHBOUR_PLACES, binary=True),
        VectorAssembler(inputCols=["length", "transitions", "coverage", "path_vector", "near_vector"],
                        outputCol="features"),
        RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=seed,
                               featureSubsetStrategy="onethird")]
    rows = with_features(findings, dictionary).withColumn("label", F.col("label").cast("double"))
    return Pipeline(stages=stages).fit(rows.where("label IS NOT NULL"))


def scan(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Judge all candidates in ``documents`` after training on labelled ``findings``.

    Returns ``doc_id, path, position, part, candidate, probability, is_secret``.
    Without a single labelled finding nothing can be ruled out: every
    candidate is a secret with probability 1.
    """
    candidates = find_candidates(documents)
    columns = ["doc_id", "path", "position", "part", "candidate", "probability", "is_secret"]
    if findings.where("label IS NOT NULL").isEmpty():
        return (candidates.withColumn("probability", F.lit(1.0))
                .withColumn("is_secret", F.lit(True)).select(columns))
    dictionary = [word for word in frequent_words(documents, DICTIONARY_WORDS) if len(word) >= 3]
    judged = (train_filter(findings, dictionary).transform(with_features(candidates, dictionary))
              .withColumn("_odds", vector_to_array("probability")))
    secret = F.coalesce(F.get("_odds", F.lit(1)), F.lit(0.0))
    return (judged.withColumn("probability", secret).withColumn("is_secret", F.col("probability") >= 0.5)
            .select(columns))
