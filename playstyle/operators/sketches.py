"""Distinct players over spans of crawls from one small sketch per crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from playstyle.functions.measures import crawl_seconds
from playstyle.session import stored

#: Sketches have 2 to this power registers: 16 KB each, with a standard error of 0.8 %.
LG_REGISTERS = 14


def crawl_sketches(docs: DataFrame) -> DataFrame:
    """(crawl, sketch): a sketch of the player ids of each crawl, whatever their rank or games."""
    seen = docs.select(crawl_seconds(F.col("updateAt")).alias("crawl"), "sid").dropna()
    return seen.groupBy("crawl").agg(F.hll_sketch_agg("sid", LG_REGISTERS).alias("sketch"))


def players_over_spans(sketches: DataFrame) -> DataFrame:
    """(from_crawl, to_crawl, players) for every span of crawls, from any number of ``sketches`` per crawl.

    Sketches are merged beforehand for spans of 1, 2, 4, 8, ... crawls.  Any span is then
    covered by two of those, which may overlap because a player counts once in a merged
    sketch.  So each pair of crawls costs one merge, however many lie between them.
    """
    merged = stored(sketches.groupBy("crawl").agg(F.hll_union_agg("sketch").alias("sketch")), "crawl_sketches")
    # One short row for each crawl.
    crawls = stored(merged.select("crawl", F.row_number().over(Window.orderBy("crawl")).alias("at")), "crawls")
    count, size = crawls.count(), 1
    level = stored(merged.join(crawls, "crawl").select("at", "sketch"), "span_sketches")
    spans = level.select(F.lit(1).alias("size"), "at", "sketch")
    while 2 * size <= count:
        second = level.select((F.col("at") - size).alias("at"), F.col("sketch").alias("other"))
        level = stored(level.join(second, "at").select("at", F.hll_union("sketch", "other").alias("sketch")), "span_sketches")
        size *= 2
        spans = spans.union(level.select(F.lit(size).alias("size"), "at", "sketch"))
    first = crawls.select(F.col("crawl").alias("from_crawl"), F.col("at").alias("from"), F.explode(F.sequence("at", F.lit(count))).alias("to"))
    pairs = first.join(crawls.select(F.col("crawl").alias("to_crawl"), F.col("at").alias("to")), "to")
    # The largest power of two that is no longer than the span.
    digits = F.length(F.bin(F.col("to") - F.col("from") + 1))
    pairs = pairs.withColumn("size", F.pow(F.lit(2), digits - 1).cast("int"))
    begin = spans.select("size", F.col("at").alias("from"), "sketch")
    end = spans.select("size", (F.col("at") + F.col("size") - 1).alias("to"), F.col("sketch").alias("other"))
    both = pairs.join(begin, ["size", "from"]).join(end, ["size", "to"])
    return both.select("from_crawl", "to_crawl", F.hll_sketch_estimate(F.hll_union("sketch", "other")).alias("players"))
