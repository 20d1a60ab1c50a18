"""Quality filtering by a cascade of rules, with SQL expressions only.

Each rule is a condition on a text under which it is rejected.  A document is
kept when no rule rejects it, so the order of the rules changes the work, not
the verdict: every rule's cost and rejection rate are measured on a sample,
and the rules run by rejections per second, most first.  The chain is one CASE
expression, whose later conditions are evaluated only for documents that the
earlier ones let pass.

A NULL text has no words and is rejected by the length rule.  Repeated rows
each get the same verdict; other columns pass through untouched.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsim.llm.columns import SPACE, WORD, bind, whole_text, word_count

# Words in a window that counts as repeated text.
WINDOW_WORDS = 8

# Documents on which costs and rejection rates are measured.
SAMPLE_DOCS = 1000


def word_chars(text: Column) -> Column:
    """Code points in words."""
    return F.length(F.regexp_replace(text, SPACE, "")).cast("bigint")


def symbol_count(text: Column) -> Column:
    """Number of characters ``# * $ % & | < >``."""
    return F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint")


def repeated_line_count(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint"))


def repeated_word_count(text: Column, window: int = WINDOW_WORDS) -> Column:
    """Words covered by windows of ``window`` words that occur twice or more in the text.

    Windows are compared by 64-bit hashes.  Only texts with a repeated window
    pay for the sort that finds which ones repeat.
    """
    hashes = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(h) - window + 1)
        return F.when(F.size(h) >= window, F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, window)))).otherwise(
            F.array().cast("array<bigint>")
        )

    def covered(positions: Column) -> Column:
        # Each window adds its words up to the start of the next one.
        return F.aggregate(
            F.transform(
                positions,
                lambda p, i: F.least(F.lit(window), F.coalesce(F.get(positions, i + 1) - p, F.lit(window))),
            ),
            F.lit(0).cast("bigint"),
            lambda total, x: total + x,
        )

    def repeated(keys: Column) -> Column:
        ordered = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        same = bind(
            ordered,
            lambda o: F.filter(
                o,
                lambda x, j: F.coalesce(F.get(o, j + 1)["k"] == x["k"], F.lit(False))
                | F.when(j > 0, F.get(o, j - 1)["k"] == x["k"]).otherwise(False),
            ),
        )
        return bind(F.sort_array(F.transform(same, lambda x: x["i"])), covered)

    return bind(
        bind(hashes, windows),
        lambda keys: F.when(F.size(F.array_distinct(keys)) < F.size(keys), repeated(keys)).otherwise(
            F.lit(0).cast("bigint")
        ),
    )


class Rule(NamedTuple):
    """A condition that rejects a document, in terms of its text column."""

    name: str
    rejects: Column


def _share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


def standard_rules(
    text: Column, words: Column | None = None, chars: Column | None = None, symbols: Column | None = None, repeats: Column | None = None
) -> list[Rule]:
    """Rules for running prose: length, word shape, symbols, shouting, and repetition within the text.

    Counts that a caller has already (of words, characters in words, symbols
    and repeated words) can be given as columns and are then not taken again.
    """
    n = word_count(text) if words is None else words
    chars = word_chars(text) if chars is None else chars
    symbols = symbol_count(text) if symbols is None else symbols
    repeats = repeated_word_count(text) if repeats is None else repeats
    each = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return [
        Rule("few_words", n < 20),
        Rule("word_length", ~_share(chars, n).between(2, 15)),
        Rule("symbols", symbols > 0.1 * n),
        Rule("capitals", _share(F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")), letters) > 0.4),
        Rule("exclamations", F.regexp_count(text, F.lit("!")) > 0.1 * n),
        Rule("same_word_runs", F.regexp_count(text, F.lit(rf"(?<!\S)({WORD})(?:\x20\1(?!\S)){{3,}}+")) > 2),
        Rule("few_distinct_words", bind(each, lambda w: _share(F.size(F.array_distinct(w)), F.size(w)) < 0.1)),
        Rule("repeated_text", 100 * repeats > 30 * n),
    ]


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_docs: int = SAMPLE_DOCS) -> list[Rule]:
    """``rules`` by documents rejected per second on a sample of at most ``sample_docs`` rows of ``docs``."""
    sample = docs.limit(sample_docs).cache()
    try:
        if not sample.count():
            return list(rules)
        rates = []
        for rule in rules:
            began = time.monotonic()
            rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
            rates.append(rejected / (time.monotonic() - began))
    finally:
        sample.unpersist()
    return [rule for _, rule in sorted(zip(rates, rules, strict=True), key=lambda x: -x[0])]


def passes(rules: Sequence[Rule]) -> Column:
    """True where no rule rejects; a rule is evaluated only where all before it let the document pass."""
    verdict = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        verdict = verdict.when(rule.rejects, F.lit(False))
    return verdict.otherwise(F.lit(True))


def judge_quality(docs: DataFrame, rules: Sequence[Rule] | None = None, text_col: str = "text", out: str = "kept") -> DataFrame:
    """Add boolean column ``out``: whether the document passes every rule (:func:`standard_rules` by default)."""
    docs = docs.withColumn(text_col, whole_text(F.col(text_col)))
    rules = standard_rules(F.col(text_col)) if rules is None else rules
    return docs.withColumn(out, passes(order_rules(docs, rules)))
