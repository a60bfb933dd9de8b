"""Quality rules for documents, checked as a short-circuit cascade.

Every rule is a measure of the text and a condition under which the document is
rejected.  A document is kept if no rule rejects it, whatever their order; the
order only decides how much is computed.  So each rule is timed and its rejections
are counted on a sample, and the rules that reject most per second run first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstyle.llm.text import SPACE, WORD, count_matches

#: Words of a window, for the words in repeated windows.
WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"


def n_words(text: Column) -> Column:
    return count_matches(text, WORD)


def word_chars(text: Column) -> Column:
    """Characters (code points) inside words."""
    return F.coalesce(F.length(text), F.lit(0)).cast("long") - count_matches(text, SPACE)


def n_symbols(text: Column) -> Column:
    return count_matches(text, SYMBOLS)


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    extra = _with(lines_with_words(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
    return F.coalesce(extra, F.lit(0)).cast("long")


def n_lines(text: Column) -> Column:
    return F.coalesce(F.size(lines_with_words(text)), F.lit(0)).cast("long")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` names it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def n_repeat_words(text: Column, window: int = WINDOW) -> Column:
    """Words inside windows of ``window`` words that occur twice or more in the text.

    Windows are compared by 64-bit hashes.  Most texts repeat no window, which a
    distinct count tells; only the others have their windows sorted, to find the
    repeated ones and then the words that they cover.  The work for a text of n
    words is n log n at most.
    """

    def hashes(words: Column) -> Column:
        return F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - window)
        return F.when(F.size(h) >= window, F.transform(starts, lambda i: F.xxhash64(*(h[i + k] for k in range(window)))))

    def covered(starts: Column) -> Column:
        step = lambda i: F.when(i + 1 < F.size(starts), F.least(F.lit(window), F.get(starts, i + 1) - F.get(starts, i))).otherwise(window)
        return F.aggregate(F.sequence(F.lit(0), F.size(starts) - 1), F.lit(0), lambda total, i: total + step(i))

    def repeated(ordered: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(ordered, i)["h"] == F.get(ordered, j)["h"], F.lit(False))
        hits = F.filter(ordered, lambda e, i: same(i, i + 1) | (F.when(i > 0, same(i, i - 1)).otherwise(False)))
        return F.sort_array(F.transform(hits, lambda e: e["at"]))

    def count(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        some = F.size(F.array_distinct(w)) < F.size(w)
        return F.when(some, _with(ordered, lambda o: _with(repeated(o), covered)))

    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return F.coalesce(_with(hashes(words), lambda h: _with(windows(h), count)), F.lit(0)).cast("long")


#: How each measure is computed from a text.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": n_words,
    "word_chars": word_chars,
    "n_symbols": n_symbols,
    "n_lines": n_lines,
    "n_dup_lines": n_dup_lines,
    "n_repeat_words": n_repeat_words,
}


@dataclass(frozen=True)
class Rule:
    """Reject a document if ``rejects`` holds; it is given a function from measure name to column."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


FEW_WORDS = Rule("few_words", lambda m: m("n_words") < 10)
REPEATED_WINDOWS = Rule("repeated_windows", lambda m: 100 * m("n_repeat_words") > 20 * m("n_words"))
SYMBOLS_PER_WORD = Rule("symbols_per_word", lambda m: 10 * m("n_symbols") > m("n_words"))
DUPLICATE_LINES = Rule("duplicate_lines", lambda m: 2 * m("n_dup_lines") > m("n_lines"))
GIANT_WORDS = Rule("giant_words", lambda m: m("word_chars") > 100 * m("n_words"))

RULES = (FEW_WORDS, REPEATED_WINDOWS, SYMBOLS_PER_WORD, DUPLICATE_LINES, GIANT_WORDS)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000) -> list[Rule]:
    """``rules`` by rejections per second on the first ``sample_rows`` rows that the scan yields.

    The sample decides the order of work only, never a verdict.
    """
    sample = docs.select("text").limit(sample_rows).cache()
    try:
        sample.count()
        worth = []
        for rule in rules:
            began = time.perf_counter()
            hits = sample.select(F.count_if(rule.rejects(lambda m: MEASURES[m](F.col("text"))))).first()[0]
            worth.append(hits / (time.perf_counter() - began))
    finally:
        sample.unpersist()
    return [rule for _, rule in sorted(zip(worth, rules, strict=True), key=lambda x: -x[0])]


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, measured: Sequence[str] = (), sample_rows: int = 1000) -> DataFrame:
    """``docs`` with ``rejected_by``: the first rule in the cascade that rejects the row, null for a kept row.

    Rules are evaluated in the order of :func:`order_rules`, and those after the
    first rejection are not evaluated.  Measures named in ``measured`` are added
    as columns and computed for every row, rejected or not.

    A null or empty text has no words.  Repeated rows are judged alike, an empty
    table stays empty, and columns of ``docs`` named like the added ones are replaced.
    """
    ordered = order_rules(docs, rules, sample_rows)
    with_measures = docs.withColumns({m: MEASURES[m](F.col("text")) for m in measured}) if measured else docs
    measure = lambda m: F.col(m) if m in measured else MEASURES[m](F.col("text"))
    verdict = F.lit(None).cast("string")
    for rule in reversed(ordered):
        verdict = F.when(rule.rejects(measure), F.lit(rule.name)).otherwise(verdict)
    return with_measures.withColumn("rejected_by", verdict)
