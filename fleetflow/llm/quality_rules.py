"""Quality rules as a cascade that stops at the first rule a document fails.

Each rule is a Spark expression over a document's text.  The rules' costs and
rejection rates are measured on a sample, and the rule that rejects most per
second comes first, so that costly rules see only what cheap ones let pass.
The order changes the work, never the verdict.  Everything is built-in
expressions; no Python runs on the executors.

A null or empty text has no words and fails the rule on length.  Repeated
documents get equal verdicts.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.llm import tables

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Documents that the rules' costs and rejection rates are measured on.
SAMPLE_ROWS = 1000
#: Times that each rule is run over the sample; the quickest run counts.
TIMED_RUNS = 2


@dataclass(frozen=True)
class Rule:
    """A named condition; documents that meet it are rejected."""

    name: str
    rejects: Column


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("bigint")


def _neighbours(column: str, n: int) -> Column:
    """Each run of ``n`` elements that stand next to each other, as a struct with fields 0 to n - 1."""
    rest = F.greatest(F.size(column) - (n - 1), F.lit(0))
    return F.arrays_zip(*(F.slice(column, i + 1, rest).alias(str(i)) for i in range(n)))


def with_words(documents: DataFrame) -> DataFrame:
    """Add ``_text`` (null made empty) and ``_words``, the runs of characters other than white space."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    return documents.withColumns({"_text": text, "_words": words})


def with_measures(documents: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` counts the words in three-word windows that occur twice
    or more in the text.
    """
    text = F.col("_text")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    hashed = with_words(documents).withColumns({"_lines": lines, "_hashes": F.transform("_words", lambda x: F.xxhash64(x))})
    windows = hashed.withColumn("_windows", F.transform(_neighbours("_hashes", 3), lambda x: F.xxhash64(x)))

    # Equal windows stand side by side once sorted; their places tell the words they cover.
    placed = F.sort_array(F.transform("_windows", lambda x, i: F.struct(x.alias("window"), i.alias("at"))))
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    sorted_windows = windows.withColumn("_placed", F.when(some, placed))
    equal = F.filter(_neighbours("_placed", 2), lambda x: x["0"]["window"] == x["1"]["window"])
    both = F.flatten(F.transform(equal, lambda x: F.array(x["0"]["at"], x["1"]["at"])))
    places = sorted_windows.withColumn("_places", F.sort_array(F.array_distinct(both)))
    step = lambda so_far, at: F.struct(
        (so_far["n"] + F.least(at - so_far["last"], F.lit(3))).alias("n"), at.alias("last")
    )
    covered = F.aggregate("_places", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), step, lambda x: x["n"])
    return places.withColumns(
        {
            "n_words": F.size("_words").cast("bigint"),
            "word_chars": F.length(F.translate(text, SPACES, "")).cast("bigint"),
            "n_symbols": _count_of(text, SYMBOLS),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("bigint"),
        }
    ).drop("_hashes", "_windows", "_placed", "_places")


def base_rules() -> list[Rule]:
    """Too short a text, or more than half of it repeated; they need ``with_measures``."""
    n = F.col("n_words")
    return [Rule("too few words", n < 50), Rule("repeated passages", 100 * F.col("n_repeat_words") > 50 * n)]


def default_rules() -> list[Rule]:
    """Rules for running prose in any language written with spaces; they need ``with_measures``."""
    n, text = F.col("n_words"), F.col("_text")
    return [
        *base_rules(),
        Rule("words of unusual length", (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 20 * n)),
        Rule("many symbols", 5 * F.col("n_symbols") > n),
        Rule("repeated lines", 2 * F.col("n_dup_lines") > F.size("_lines")),
        Rule("shouting", 5 * _count_of(text, "!") > n),
        Rule("few different words", (n >= 50) & (10 * F.size(F.array_distinct("_words")) < F.least(n, F.lit(500)))),
    ]


def _seconds(df: DataFrame) -> list[float]:
    """How long some runs of a small query take, after one that compiles it."""
    df.first()
    found = []
    for _ in range(TIMED_RUNS):
        began = time.perf_counter()
        df.first()
        found.append(time.perf_counter() - began)
    return found


def measured(documents: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> dict[str, tuple[float, float]]:
    """Each rule's cost in seconds and its share of rejections on a random sample of about ``sample_rows`` documents.

    A rule is timed from the text on, with all that it has to compute, and what
    a query without any rule takes is subtracted.  Costs that disappear in the
    spread of that query's times count as equal.
    """
    texts = documents.select("text")
    share = min(1.0, sample_rows / max(texts.count(), 1))
    sample = tables.stored(texts.sample(share, seed=1).repartition(1), "rule-sample").coalesce(1)
    nothing = _seconds(sample.agg(F.sum(F.length("text"))))
    least, spread = min(nothing), max(nothing) - min(nothing)
    found = {}
    for rule in rules:
        judged = with_measures(sample).agg(F.count_if(rule.rejects), F.count(F.lit(1)))
        cost = max(min(_seconds(judged)) - least, spread)
        n, total = judged.first()
        found[rule.name] = cost, (n + 1) / (total + 2)
    return found


def ordered(documents: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on a sample of the documents (doc_id, text), most first."""
    found = measured(documents, rules, sample_rows)
    return sorted(rules, key=lambda rule: -found[rule.name][1] / found[rule.name][0])


def verdict(rules: list[Rule]) -> Column:
    """True where no rule rejects; rules after the first that rejects are not evaluated."""
    chain = F
    for rule in rules:
        chain = chain.when(rule.rejects, False)
    return chain.otherwise(True) if rules else F.lit(True)
