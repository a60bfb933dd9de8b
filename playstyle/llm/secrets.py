"""Find credentials in texts and tell copied examples from live ones.

Patterns find candidates.  How widely a candidate's value is copied over the whole
corpus tells what it is: a value that many repositories of many owners hold is an
example from documentation, while a value that stays with one owner looks live.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstyle.llm.text import text_key, unused_name


@dataclass(frozen=True)
class Kind:
    """Matches of ``pattern`` whose group ``value`` has ``least`` characters or more.

    ``sure`` kinds are always reported.  Matches of the others are reported only
    if they overlap no sure one, mix all of ``mixes``, and look live.
    """

    name: str
    pattern: str
    least: int
    value: int = 0
    sure: bool = True
    mixes: tuple[str, ...] = ()


#: In the order in which spans that start together are listed.
KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, value=2),
    Kind("access", r"AKIA[A-Z0-9]+", 18),
    Kind("hex", r"[0-9a-f]{16,}", 16),
    Kind("opaque", r"[A-Za-z0-9_-]{24,}", 24, sure=False, mixes=("[A-Z]", "[a-z]", "[0-9]")),
)

MASK = "<secret>"

#: No text has a position beyond this.
LAST = (1 << 31) - 1
#: Opens a text in UTF-32, which has four bytes for each code point.
WIDE_MARK = bytearray((0, 0, 0xFE, 0xFF))


SPANS = "array<struct<start:int,order:int,end:int,value:string>>"


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element of an array combined with all before it.

    Every pass combines elements twice as far apart as the last one did, so the work
    grows with the number of elements times its logarithm.
    """

    def passes(array: Column) -> Column:
        apart = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(array) + 1)).cast("int")), lambda i: F.pow(F.lit(2), i).cast("int"))
        add = lambda state, by: F.transform(state, lambda x, i: F.when(i >= by, combine(F.get(state, i - by), x)).otherwise(x))
        return F.aggregate(apart, array, add)

    return _bind(values, passes)


def _matches(text: Column, kind: Kind, order: int) -> Column:
    """Spans (start, order, end, value) of one kind, in code points, the end exclusive.

    The text between matches gives the positions: each match starts after all the
    gaps and matches before it.
    """
    gaps = F.transform(F.split(text, kind.pattern, -1), lambda gap: F.length(gap))
    whole = F.transform(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda match: F.length(match))
    value = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.value))
    parts = F.arrays_zip(gaps.alias("gap"), whole.alias("length"), value.alias("value"))

    def span(part: Column, end: Column) -> Column:
        return F.struct((end - part["length"]).alias("start"), F.lit(order).alias("order"), end.alias("end"), part["value"].alias("value"))

    def fits(found: Column) -> Column:
        # The last gap has no match after it, so its value is null.
        good = F.coalesce(F.length(found["value"]) >= kind.least, F.lit(False))
        for needed in kind.mixes:
            good = good & found["value"].rlike(needed)
        return good

    def spans(found: Column) -> Column:
        ends = running(F.transform(found, lambda part: part["gap"] + F.coalesce(part["length"], F.lit(0))), lambda before, own: before + own)
        return F.filter(F.zip_with(found, ends, span), fits)

    return F.when(text.rlike(kind.pattern), _bind(parts, spans).cast(SPANS)).otherwise(F.array().cast(SPANS))


def candidates(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """All candidate spans of a text, by start, then in the order of ``kinds``."""
    found = [F.coalesce(_matches(text, k, i), F.array().cast(SPANS)) for i, k in enumerate(kinds)]
    return F.sort_array(F.concat(*found))


def find_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    example_repositories: int = 20,
    example_owners: int = 5,
    kinds: tuple[Kind, ...] = KINDS,
) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, end, kind, live), null if there are none.

    A value held by at least ``example_repositories`` distinct repositories and
    ``example_owners`` distinct owners is an example (``live`` is false).  Candidates
    of sure kinds are listed either way, others only if live.

    Texts are scanned once.  What leaves that scan is a row for each candidate, and
    a value that a third of all rows hold is reduced to distinct repositories
    before it is counted.  Spans depend on the text alone, so they are kept once for
    each distinct text and joined back by its digest.

    Null and empty texts have no secrets; null repositories and owners count as one
    each; repeated rows get the same spans; an empty table stays empty; a column
    ``secrets`` of ``docs`` is replaced.
    """
    docs = docs.drop("secrets")
    key = unused_name(docs, "secret_text")
    names = F.array(*(F.lit(k.name) for k in kinds))
    sure = F.array(*(F.lit(k.sure) for k in kinds))
    spans = (
        docs.select(
            text_key(F.col("text")).alias("key"),
            F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
            F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
            candidates(F.col("text"), kinds).alias("spans"),
        )
        .filter(F.size("spans") > 0)
        .select("key", "repository", "owner", F.explode("spans").alias("span"))
        .select("key", "repository", "owner", "span.start", "span.end", "span.order", F.xxhash64("span.value").alias("value"))
        .checkpoint()
    )
    frequency = (
        spans.select("value", "owner", "repository")
        .distinct()
        .groupBy("value", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("value")
        .agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    )
    live = ~((F.col("repositories") >= example_repositories) & (F.col("owners") >= example_owners))
    span = F.struct("start", "order", "end", "live")

    def report(found: Column) -> Column:
        certain = lambda s: F.get(sure, s["order"])
        # Spans lie in order of their starts, so the sure ones before and after a span tell whether any overlaps it.
        before = running(F.transform(found, lambda s: F.when(certain(s), s["end"]).otherwise(0)), F.greatest)
        after = F.reverse(running(F.reverse(F.transform(found, lambda s: F.when(certain(s), s["start"]).otherwise(LAST))), F.least))
        placed = F.arrays_zip(found.alias("span"), before.alias("before"), after.alias("after"))
        alone = lambda p: (p["before"] <= p["span"]["start"]) & (p["after"] >= p["span"]["end"])
        listed = F.filter(placed, lambda p: certain(p["span"]) | (p["span"]["live"] & alone(p)))
        return F.transform(listed, lambda p: F.struct(p["span"]["start"], p["span"]["end"], F.get(names, p["span"]["order"]).alias("kind"), p["span"]["live"]))

    by_text = (
        spans.select("key", "start", "end", "order", "value")
        .distinct()
        .join(frequency.select("value", live.alias("live")), "value")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(span)).alias("found"))
        .select(F.col("key").alias(key), report(F.col("found")).alias("secrets"))
        .filter(F.size("secrets") > 0)
    )
    return docs.withColumn(key, text_key(F.col("text"))).join(by_text, key, "left").drop(key)


def mask_secrets(text: Column, secrets: Column, mask: str = MASK) -> Column:
    """``text`` with every listed span replaced by ``mask``; spans that overlap get one mask.

    ``secrets`` lists the spans by start.  Texts with spans are cut in UTF-32, where a
    position leads straight to its bytes.
    """

    def cut(wide: Column, start: Column, length: Column) -> Column:
        return F.decode(F.concat(F.lit(WIDE_MARK), F.substring(wide, start * 4 + 1, length * 4)), "UTF-32")

    def pieces(bound: Column) -> Column:
        wide, ends = bound["wide"], bound["ends"]

        def piece(s: Column, i: Column) -> Column:
            at = F.coalesce(F.get(ends, i - 1), F.lit(0))
            return F.when(s["start"] >= at, F.concat(cut(wide, at, s["start"] - at), F.lit(mask))).otherwise("")

        last = F.element_at(ends, -1)
        rest = cut(wide, last, (F.octet_length(wide) / 4).cast("int") - last)
        return F.concat(F.array_join(F.transform(secrets, piece), ""), rest)

    ends = running(F.transform(secrets, lambda s: s["end"]), F.greatest)
    masked = _bind(F.struct(F.encode(text, "UTF-32").alias("wide"), ends.alias("ends")), pieces)
    return F.when(F.size(secrets) > 0, masked).otherwise(text)
