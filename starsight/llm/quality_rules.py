"""Quality rules for documents, applied as a short-circuit cascade.

A rule is a Boolean column that says whether a document fails.  Rules differ in cost and
in how much they reject, so :func:`ordered` measures both on a sample and puts first the
rules that reject most per second spent.  :func:`judge` then chains the rules in one
``CASE WHEN``: a document that fails one rule is not tested by the later ones.  The order
decides only the work, never which documents are kept.

All of it is built-in column functions; no rows leave the JVM.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsight.llm.tables import words


@dataclass(frozen=True)
class Rule:
    """``fails`` is true for documents to reject; null counts as passing."""

    name: str
    fails: Column


@dataclass(frozen=True)
class Measured:
    """What a sample said about a rule: the share it rejects and its seconds."""

    rule: Rule
    rejected: float
    seconds: float


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the text measures that quality rules commonly use.

    * ``n_words``, ``word_chars``: words and their code points.
    * ``n_symbols``: characters of ``#*$%&|<>``.
    * ``n_dup_lines``: lines that hold a word and equal an earlier line.
    * ``n_repeat_words``: words inside a window of three words that occurs more than once
      in the text, the first occurrence included.  Windows are compared by a 64-bit hash.

    A null or empty text measures 0 throughout.  Existing columns of these names are
    replaced; names starting with ``_qr_`` are used in between.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.size("_qr_words")
    places = F.sequence(F.lit(0), size - 3)
    window = F.transform(places, lambda i: F.xxhash64(*(F.get("_qr_words", i + k) for k in range(3))))
    # Texts with a repeated window have theirs sorted, each with its place, so that equal
    # windows become neighbours; most texts have none and skip this.
    placed = F.sort_array(F.arrays_zip(F.col("_qr_windows").alias("h"), places.alias("i")))
    twice = F.filter(
        "_qr_sorted",
        lambda w, k: (w["h"] == F.get("_qr_sorted", k - 1)["h"]) | (w["h"] == F.get("_qr_sorted", k + 1)["h"]),
    )["i"]
    covered = F.concat(
        F.col("_qr_twice"), F.transform("_qr_twice", lambda i: i + 1), F.transform("_qr_twice", lambda i: i + 2)
    )
    return (
        docs.withColumns(
            {
                "_qr_words": words(F.col(text_col)),
                "_qr_lines": F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))),
            }
        )
        .withColumn("_qr_windows", F.when(size >= 3, window))
        .withColumn("_qr_sorted", F.when(F.size(F.array_distinct("_qr_windows")) < F.size("_qr_windows"), placed))
        .withColumn("_qr_twice", F.coalesce(twice, F.array().cast("array<int>")))
        .withColumns(
            {
                "n_words": size.cast("long"),
                "word_chars": F.length(F.array_join("_qr_words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_dup_lines": (F.size("_qr_lines") - F.size(F.array_distinct("_qr_lines"))).cast("long"),
                "n_repeat_words": F.size(F.array_distinct(covered)).cast("long"),
            }
        )
        .drop("_qr_words", "_qr_lines", "_qr_windows", "_qr_sorted", "_qr_twice")
    )


def base_rules(min_words: int = 50, max_repeat_percent: int = 50) -> list[Rule]:
    """Too short, or mostly repeated passages; over the columns of :func:`measure`."""
    return [
        Rule("few_words", F.col("n_words") < min_words),
        Rule("repeated_words", 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
    ]


def prose_rules(text_col: str = "text") -> list[Rule]:
    """Signs that a text is not prose.  The first three read columns of :func:`measure`;
    the last two read the text again and are worth testing late."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return [
        Rule("symbols", 10 * F.col("n_symbols") > F.col("n_words")),
        Rule("word_length", (F.col("word_chars") > 15 * F.col("n_words")) | (F.col("word_chars") < 2 * F.col("n_words"))),
        Rule("repeated_lines", 2 * F.col("n_dup_lines") > F.size(F.split(text, "\n"))),
        Rule("few_letters", 2 * F.length(F.regexp_replace(text, r"[^\p{L}]+", "")) < F.col("word_chars")),
        Rule("long_run", F.rlike(text, F.lit(r"([^\x20\x09-\x0D=_.*#-])\1{30}"))),
    ]


def ordered(docs: DataFrame, rules: list[Rule], sample_rows: int = 1000) -> list[Measured]:
    """The rules with the most rejection per second first.

    Up to ``sample_rows`` rows are held in memory while each rule runs over them once.
    The bound concerns only this estimate.  Without rows the given order stays.
    """
    sample = docs.limit(sample_rows).persist()
    try:
        total = sample.count()
        if not total or len(rules) < 2:
            return [Measured(r, 0.0, 0.0) for r in rules]
        found = []
        for rule in rules:
            began = time.perf_counter()
            failed = sample.where(rule.fails).count()
            found.append(Measured(rule, failed / total, time.perf_counter() - began))
    finally:
        sample.unpersist()
    return sorted(found, key=lambda m: -m.rejected / m.seconds)


def judge(docs: DataFrame, rules: list[Rule], sample_rows: int = 1000) -> DataFrame:
    """``docs`` with ``failed_rule``, the first failed rule in the cascade's order or null,
    and ``kept``.  Every row gets a verdict; repeated rows get the same one."""
    verdict = F.lit(None).cast("string")
    for m in reversed(ordered(docs, rules, sample_rows)):
        verdict = F.when(m.rule.fails, F.lit(m.rule.name)).otherwise(verdict)
    return docs.withColumn("failed_rule", verdict).withColumn("kept", F.col("failed_rule").isNull())
