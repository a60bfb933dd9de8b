"""Mix the sources of a corpus to target weights.

Each source gets a share of the mixture's words.  A source that is too small for
its share is repeated, a large one is thinned out: its repetition rate is the
target over its size, and every document is taken ``floor(rate)`` times plus once
more with a probability equal to the remaining fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstyle.llm.text import WORD, count_matches, unused_name

#: Weights dealt to the sources in order of their names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mixture over words of the corpus.
BUDGET = 1.5
#: No source is repeated more often than this.
MAX_RATE = 2.0

MIX_COLUMNS = ("size", "source_size", "target", "copies")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, max_rate: float = MAX_RATE
) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, size), one row per source.

    Sources are weighed in the order of their names' code points, null last.  A
    target stops at ``max_rate`` times the source's size; what is left over is
    shared by weight among the others until none is above its limit.  With the
    sources ordered by limit over weight, that is the first point at which the
    remaining words spread over the remaining weights stay below the next limit,
    so two running sums find it.

    Only the per-source totals, a few dozen bytes for each source, meet in one task.
    """
    if not 0 <= budget <= max_rate:
        raise ValueError("the budget must lie between 0 and max_rate")
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    place = (F.row_number().over(by_name) - 1) % len(weights)
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_rate)))
    )
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before, onward = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(budget)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = (
        totals.withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("level", F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
        .withColumn("level", F.min(F.struct(F.col("level").isNull(), F.col("limit") / F.col("weight"), "level")).over(everything)["level"])
    )
    target = F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("limit")), F.col("limit"))
    return level.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    size: Column | None = None,
    weights: Sequence[float] = WEIGHTS,
    budget: float = BUDGET,
    max_rate: float = MAX_RATE,
    seed: int = 17,
) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mixture takes the row.  It depends on the seed
    and on the row's id, source and text alone, so a rerun, or a retried task,
    decides alike.  ``size`` defaults to the number of words of the text.

    A null text has no words; a null source is a source of its own; repeated rows
    are decided alike; an empty table stays empty.  Columns of ``docs`` named like
    the added ones are replaced.
    """
    kept = docs.drop(*MIX_COLUMNS)
    mixed_source, mix_draw = unused_name(kept, "mixed_source"), unused_name(kept, "mix_draw")
    sized = kept.withColumn("size", count_matches(F.col("text"), WORD) if size is None else size)
    targets = source_targets(sized.select("source", "size"), weights, budget, max_rate).withColumnRenamed("source", mixed_source)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "source", "text"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    # The draw is made before the join, so that a caller who drops the text does not shuffle it.
    drawn = sized.withColumn(mix_draw, draw)
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    copies = F.floor(rate) + (F.col(mix_draw) < rate - F.floor(rate)).cast("long")
    return (
        drawn.join(targets, F.col("source").eqNullSafe(F.col(mixed_source)))
        .withColumn("copies", copies)
        .select(*kept.columns, *MIX_COLUMNS)
    )


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mixture itself: each row of :func:`mix_sources` as often as ``copies`` says, without the added columns."""
    copy, name = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))), unused_name(mixed, "mix_copy")
    return mixed.select("*", copy.alias(name)).drop(name, *MIX_COLUMNS)
