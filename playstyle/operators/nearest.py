"""The nearest points of every point, exactly, by blocks of space that hold about as many points each.

A point first looks for its neighbours in its own block.  The farthest of them bounds how
far away a nearer one can be, so it then looks through just the blocks that this distance
reaches.  Points at one position are handled once, however many they are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstyle.session import stored

#: Positions in a block, positions sampled for each block to place its borders, and positions looked up in it at once.
BLOCK, SAMPLED, LOOKED_UP = 4096, 32, 65536
#: Distances that are held in memory at once.
PAIRS_AT_ONCE = 2_000_000

_AXES = ("x", "y", "z")


class Blocks:
    """Space cut in two again and again, each time at the median of the widest axis."""

    def __init__(self, sample: np.ndarray, cuts: int):
        self.first_leaf = (1 << cuts) - 1
        self.axis, self.border = np.zeros(self.first_leaf, np.int64), np.zeros(self.first_leaf)
        held = {0: sample}
        for node in range(self.first_leaf):
            points = held.pop(node)
            if len(points):
                self.axis[node] = np.argmax(np.ptp(points, axis=0))
                self.border[node] = np.median(points[:, self.axis[node]])
            left = points[:, self.axis[node]] <= self.border[node]
            held |= {2 * node + 1: points[left], 2 * node + 2: points[~left]}

    def reached(self, points: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(point, block) for every block that may hold something within each point's distance."""
        at, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        while self.first_leaf and node[0] < self.first_leaf:
            beyond = points[at, self.axis[node]] - self.border[node]
            left, right = beyond <= distance[at], beyond + distance[at] > 0
            at, node = np.concatenate([at[left], at[right]]), np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
        return at, node - self.first_leaf


def _points(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([table.column(axis).to_numpy() for axis in _AXES])


def _nearest(asked: np.ndarray, held: pa.Table, n: int):
    """(row of ``asked``, id, distance) of the ``n`` nearest ids of ``held``, nearest first, ties by id."""
    ids = held.column("ids").combine_chunks()
    names = np.array(ids.flatten().to_pylist(), object)
    by_name = np.argsort(names)
    names = names[by_name]
    x, y, z = np.repeat(_points(held), ids.value_lengths().to_numpy(), axis=0)[by_name].T
    step = max(1, PAIRS_AT_ONCE // len(names))
    for begin in range(0, len(asked), step):
        part = asked[begin : begin + step, :, None]
        distance = np.sqrt((part[:, 0] - x) ** 2 + (part[:, 1] - y) ** 2 + (part[:, 2] - z) ** 2)
        farthest = np.partition(distance, n - 1, axis=1)[:, n - 1 : n] if len(names) > n else np.inf
        row, name = np.nonzero(distance <= farthest)
        order = np.lexsort((name, distance[row, name], row))
        row, name = row[order], name[order]
        first = np.flatnonzero(np.diff(row, prepend=-1))
        near = np.arange(len(row)) - np.repeat(first, np.diff(first, append=len(row))) < n
        yield begin + row[near], names[name[near]], distance[row[near], name[near]]


def nearest_points(points: DataFrame, n: int) -> DataFrame:
    """(id, pos, near_id, distance): the ``n`` nearest other points of each of ``points`` (id string, x, y, z double).

    Nearest first by Euclidean distance, ties by id in the order of code points; all others,
    if there are fewer than ``n``.  The result is exact: the sample of positions that places
    the borders of blocks decides who does the work, not what is found.
    """
    spark, most = points.sparkSession, n + 1
    # Of points at one position only the first ids can be listed: one of them may be the point itself.
    by_id = Window.partitionBy(*_AXES).orderBy("id")
    first = points.withColumn("place", F.row_number().over(by_id)).filter(F.col("place") <= most)
    positions = stored(first.groupBy(*_AXES).agg(F.collect_list("id").alias("ids")), "positions")
    count = positions.count()
    cuts = max(0, math.ceil(math.log2(max(count, 1) / BLOCK)))
    sample = positions.select(*_AXES).sample(min(1.0, SAMPLED * 2**cuts / max(count, 1)), seed=1)
    blocks = Blocks(_points(sample.toArrow()), cuts)

    def deal(batches):
        for batch in batches:
            at, block = blocks.reached(_points(batch), np.zeros(batch.num_rows))
            yield batch.take(pa.array(at)).append_column("block", pa.array(block))

    def look_near(held: pa.Table) -> pa.Table:
        """Each position with the blocks in which its nearest ids may lie."""
        asked = _points(held)
        far, found = np.zeros(len(asked)), np.zeros(len(asked), np.int64)
        for row, _, distance in _nearest(asked, held, most):
            np.maximum.at(far, row, distance)
            np.add.at(found, row, 1)
        # A little farther than measured, so that rounding cannot hide a block.
        at, block = blocks.reached(asked, np.where(found < most, np.inf, far * (1 + 1e-9) + 1e-300))
        return pa.table([*(pa.array(axis[at]) for axis in asked.T), pa.array(block)], [*_AXES, "block"])

    def look_up(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = [*_AXES, "near_id", "distance"]
        found = [pa.schema([*((a, pa.float64()) for a in _AXES), ("near_id", pa.string()), ("distance", pa.float64())]).empty_table()]
        if asked.num_rows and held.num_rows:
            where = _points(asked)
            for row, name, distance in _nearest(where, held, most):
                found.append(pa.table([*(pa.array(axis[row]) for axis in where.T), pa.array(name, pa.string()), pa.array(distance)], names))
        return pa.concat_tables(found)

    at = "x double, y double, z double"
    dealt = stored(positions.mapInArrow(deal, f"{at}, ids array<string>, block long"), "dealt")
    asked = stored(dealt.groupBy("block").applyInArrow(look_near, f"{at}, block long"), "asked")
    # A block that very many positions reach is looked up in several parts.
    parts = asked.groupBy("block").agg(F.ceil(F.count("*") / LOOKED_UP).alias("parts"))
    asked = asked.join(parts, "block").withColumn("part", F.pmod(F.xxhash64(*_AXES), F.col("parts")))
    copies = parts.select(F.col("block").alias("block"), F.sequence(F.lit(0), F.col("parts") - 1).alias("copies"))
    held = dealt.join(copies, "block").withColumn("part", F.explode("copies"))
    found = asked.groupBy("block", "part").cogroup(held.groupBy("block", "part")).applyInArrow(look_up, f"{at}, near_id string, distance double")

    by_distance = Window.partitionBy(*_AXES).orderBy("distance", "near_id")
    near = found.withColumn("place", F.row_number().over(by_distance)).filter(F.col("place") <= most)
    near = near.groupBy(*_AXES).agg(F.sort_array(F.collect_list(F.struct("distance", "near_id"))).alias("near"))
    others = F.slice(F.filter("near", lambda other: other["near_id"] != F.col("id")), 1, n)
    listed = points.join(near, list(_AXES)).select("id", F.posexplode(others).alias("pos", "other"))
    return listed.select("id", (F.col("pos") + 1).alias("pos"), "other.near_id", "other.distance")
