"""Groups of densely lying points, and the points that lie outside of them.

Space is cut into cells so small that all points of a cell are close to each other.  A
cell with enough points is dense: all of them are core points of one group, however many
they are, and need not be compared.  Only points of the other cells, a few for each, look
for close points around them, and dense cells are linked through a few of their points
each; the rest of two cells is compared only where that left them apart.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstyle.operators import graph
from playstyle.session import stored

_AXES = ("x", "y", "z")


def _distance(a, b) -> Column:
    return F.sqrt(sum(((a[i] - b[i]) * (a[i] - b[i]) for i in _AXES[1:]), (a["x"] - b["x"]) * (a["x"] - b["x"])))


def _around(rows: DataFrame) -> DataFrame:
    """``rows`` once for each cell (``cell``) that a close point may lie in; their own cell becomes ``home``."""
    rows = rows.withColumnRenamed("cell", "home")
    for axis in _AXES:
        rows = rows.withColumn(f"n{axis}", F.explode(F.sequence(F.col(f"c{axis}") - 2, F.col(f"c{axis}") + 2)))
    return rows.withColumn("cell", _cell("n"))


def _cell(prefix: str) -> Column:
    return F.concat_ws(",", *(F.col(f"{prefix}{axis}") for axis in _AXES))


def _links_of_dense_cells(core: DataFrame, links: DataFrame, radius: float) -> DataFrame:
    """``links`` (a, b) and those between dense cells that hold close points."""
    here = F.struct(*_AXES)
    eighth = [F.col(f"{axis}_half") for axis in _AXES]
    some = core.filter("dense").groupBy("cell", *(f"c{axis}" for axis in _AXES), *eighth).agg(F.min(here).alias("point"))
    some = stored(some.groupBy("cell", *(f"c{axis}" for axis in _AXES)).agg(F.collect_list("point").alias("points")), "dense_cells")
    other = some.select(F.col("cell").alias("cell"), F.col("points").alias("others"))
    pairs = _around(some).join(other, "cell").filter("home < cell")
    close = F.exists("points", lambda p: F.exists("others", lambda q: _distance(p, q) <= radius))
    pairs = stored(pairs.select(F.col("home").alias("a"), F.col("cell").alias("b"), close.alias("close")), "cell_pairs")
    links = links.union(pairs.filter("close").select("a", "b"))

    group = stored(graph.components(links), "cell_groups")
    apart = pairs.filter("NOT close")
    for side in ("a", "b"):
        apart = apart.join(group.select(F.col("id").alias(side), F.col("component").alias(f"group_{side}")), side, "left")
    apart = apart.filter("group_a IS NULL OR group_b IS NULL OR group_a <> group_b").select("a", "b")
    # All points of both cells, for the few pairs that are close together and still in different groups.
    box = core.groupBy(F.col("cell").alias("b")).agg(*(f(axis).alias(f"{name}_{axis}") for axis in _AXES for name, f in (("low", F.min), ("high", F.max))))
    gap = lambda axis: F.greatest(F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}"), F.lit(0.0))
    facing = sum((gap(axis) * gap(axis) for axis in _AXES[1:]), gap("x") * gap("x")) <= radius * radius * (1 + 1e-9)
    first = apart.join(core.select(F.col("cell").alias("a"), *_AXES), "a").join(box, "b").filter(facing).select("a", "b", here.alias("p"))
    second = core.select(F.col("cell").alias("b"), here.alias("q"))
    return links.union(first.join(second, "b").filter(_distance(F.col("p"), F.col("q")) <= radius).select("a", "b").distinct())


def density_groups(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """``points`` (id string, x, y, z double) with ``kind`` and ``group``.

    Two points are close if their Euclidean distance is at most ``radius``.  A ``core``
    point has at least ``min_points`` close ones, itself included; close core points share
    a group, also through chains.  An ``edge`` point is close to a core point and takes the
    group of the nearest, ties to the least id.  All others are ``rare`` and have no group.
    A group is named by the least id of its core points.
    """
    side = radius / math.sqrt(3) * (1 - 1e-9)
    here, query = F.struct(*_AXES), [F.col("query.x"), F.col("query.y"), F.col("query.z")]
    places = points.groupBy(*_AXES).agg(F.count("*").alias("n"), F.min("id").alias("id"))
    places = places.select("*", *(F.floor(F.col(axis) / side).alias(f"c{axis}") for axis in _AXES), *(F.floor(2 * F.col(axis) / side).alias(f"{axis}_half") for axis in _AXES))
    places = stored(places.withColumn("cell", _cell("c")), "places")
    totals = places.groupBy("cell").agg((F.sum("n") >= min_points).alias("dense"))
    places = stored(places.join(totals, "cell"), "places")

    # Fewer than ``min_points`` places for each of the 125 cells around one.
    asking = _around(places.filter("NOT dense")).groupBy("cell").agg(F.collect_list(F.struct(*_AXES, "home")).alias("asking"))
    asking = stored(asking, "asking")

    def near(found: DataFrame) -> DataFrame:
        hits = F.filter("asking", lambda q: _distance(q, here) <= radius)
        return found.join(asking, "cell").select("id", "n", "cell", here.alias("place"), F.explode(hits).alias("query"))

    counts = near(places).groupBy("query").agg(F.sum("n").alias("close")).filter(F.col("close") >= min_points)
    dense_enough = counts.select(*(q.alias(axis) for q, axis in zip(query, _AXES, strict=True)), F.lit(True).alias("core"))
    places = stored(places.join(dense_enough, list(_AXES), "left").withColumn("core", F.col("dense") | F.coalesce("core", F.lit(False))), "places")
    core = places.filter("core")

    distance = _distance(F.col("query"), F.col("place"))
    reached = stored(near(core).groupBy("query", "cell").agg(F.min(F.struct(distance.alias("distance"), "id")).alias("nearest")), "reached")
    own = core.filter("NOT dense").select(*_AXES)
    by_query = reached.select(*(q.alias(axis) for q, axis in zip(query, _AXES, strict=True)), F.col("query.home").alias("home"), "cell", "nearest")
    links = by_query.join(own, list(_AXES), "left_semi").select(F.col("home").alias("a"), F.col("cell").alias("b")).filter("a <> b").distinct()
    linked = graph.components(_links_of_dense_cells(core, links, radius))

    least = core.groupBy("cell").agg(F.min("id").alias("least")).join(linked.withColumnRenamed("id", "cell"), "cell", "left")
    least = stored(least.select("cell", "least", F.coalesce("component", "cell").alias("component")), "cell_groups")
    names = least.groupBy("component").agg(F.min("least").alias("group"))
    groups = stored(least.join(names, "component").select("cell", "group"), "groups")

    nearest = by_query.groupBy(*_AXES).agg(F.min(F.struct("nearest.distance", "nearest.id", "cell")).alias("nearest"))
    edge = places.filter("NOT core").select(*_AXES).join(nearest, list(_AXES)).select(*_AXES, F.col("nearest.cell").alias("cell"), F.lit("edge").alias("kind"))
    placed = core.select(*_AXES, "cell", F.lit("core").alias("kind")).union(edge).join(groups, "cell").drop("cell")
    return points.join(placed, list(_AXES), "left").select("id", *_AXES, F.coalesce("kind", F.lit("rare")).alias("kind"), "group")
