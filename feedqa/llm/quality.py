"""Quality rules as a short-circuit cascade of built-in expressions.

Every rule rejects on its own, so their order never changes a verdict, only its cost: a document
passes through the rules one by one and the first rejection ends it. The order is estimated on a
sample, by the share of documents a rule rejects for each second it takes.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedqa.tables import read_table

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
SAMPLE_ROWS = 500
"""Rows on which costs and rejections are estimated; verdicts never depend on them."""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def repeated_words(words: Column) -> Column:
    """Words covered by windows of five words that occur twice or more in the text.

    Windows are compared by 64-bit hashes. Only texts with a repeated one sort them, each with its
    position, so that a text takes n log n steps however often a window repeats.
    """
    return let(words, _repeated_words)


def _repeated_words(words: Column) -> Column:
    last = F.size(words) - (WINDOW - 1)
    hashes = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
                         lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(found: Column) -> Column:
        order = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(order, lambda o: F.aggregate(
            F.array_sort(F.transform(
                F.filter(o, lambda x, j: F.coalesce(F.get(o, j - 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.get(o, j + 1)["h"] == x["h"], F.lit(False))),
                lambda x: x["i"])),
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda seen, i: F.struct((seen["n"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("n"),
                                     i.alias("last")),
            lambda seen: seen["n"]))

    repeated = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(last > 1, repeated).otherwise(0)


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What rules look at. An expression costs nothing unless a rule that uses it runs."""
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": repeated_words(words),
        "n_lines": F.size(F.split(text, "\n")),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
    }


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


BASE_RULES = (
    Rule("few_words", lambda m: m["n_words"] < 10),
    Rule("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
)
RULES = (
    Rule("symbols", lambda m: 10 * m["n_symbols"] > 3 * m["n_words"]),
    Rule("capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule("duplicate_lines", lambda m: (m["n_dup_lines"] > 2) & (10 * m["n_dup_lines"] > 3 * m["n_lines"])),
    Rule("long_words", lambda m: m["word_chars"] > 20 * m["n_words"]),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...], text: str = "text") -> list[Rule]:
    """The rules by rejections for each second, the best first, as measured on a sample."""
    sample = docs.select(F.coalesce(text, F.lit("")).alias("text")).limit(SAMPLE_ROWS).persist()
    column = F.col("text")

    def seconds(rejects: Column) -> tuple[float, int]:
        began = time.perf_counter()
        hits = sample.agg(F.count_if(rejects)).first()[0]
        return time.perf_counter() - began, hits

    def rejected(rule: Rule) -> Column:
        return let(words_of(column), lambda words: rule.rejects(measures(column, words)))

    try:
        sample.count()
        idle = min(seconds(column.isNull())[0] for _ in range(2))
        worth = {}
        for rule in rules:
            took, hits = min(seconds(rejected(rule)) for _ in range(2))
            worth[rule.name] = (hits + 1) / max(took - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -worth[rule.name])


def passes(rules: list[Rule], found: Mapping[str, Column]) -> Column:
    """Whether no rule rejects; a rule is evaluated only where all before it have passed."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(found), F.lit(False)).otherwise(verdict)
    return verdict


def filter_documents(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + RULES,
                     text: str = "text") -> DataFrame:
    """The documents that no rule rejects, with all their columns. A NULL text counts as empty;
    repeated rows are judged alike and all stay or go."""
    column = F.coalesce(text, F.lit(""))
    ordered = order_rules(docs, rules, text)
    return docs.where(let(column, lambda t: let(
        words_of(t), lambda words: passes(ordered, measures(t, words)))))


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per document its counts, whether the two base rules reject it, and the cascade's verdict."""
    docs = read_table(spark, tables, "documents")
    text = F.coalesce("text", F.lit(""))
    cut = docs.select("doc_id", text.alias("text"), words_of(text).alias("words"))
    counted = measures(F.col("text"), F.col("words"))
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    known = cut.select("doc_id", "text", *[counted[name].cast("long").alias(name) for name in shown])
    found = counted | {name: F.col(name) for name in shown}
    base_failed = ~passes(list(BASE_RULES), found)
    return known.select("doc_id", *shown, base_failed.alias("base_failed"),
                        passes([*BASE_RULES, *order_rules(docs, RULES)], found).alias("kept"))
