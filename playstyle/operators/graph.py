"""Connected components of links between ids of any type that can be ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstyle.session import stored


def both_ways(links: DataFrame) -> DataFrame:
    """Each link (a, b) and its reverse."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return links.select("a", "b").union(turned)


def _least_partner(links: DataFrame) -> DataFrame:
    """(a, least): the smallest b of each a.  Partial minima travel, so a hub costs one row per task."""
    return links.groupBy("a").agg(F.min("b").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); ``component`` is the least id that links reach.

    Two steps alternate until nothing changes: every id hands its larger partners to the
    least one among itself and its partners, then its smaller partners to their least.
    Each component becomes a star around its least id after a number of rounds that grows
    with the logarithm of its size.  There are never more links than at the start and as
    many as ids.  Every round is stored, so that a lost executor costs one round at most.

    Links with a null end or from an id to itself are ignored, and so are repeats.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        every = both_ways(links)
        least = _least_partner(every).select("a", F.least("a", "least").alias("least"))
        up = every.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        up = stored(up, "links")
        least = _least_partner(up)
        down = up.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(down.union(least).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    centres = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(centres)
