"""The tree of shared beginnings of conversations, and the text that sharing them saves.

Every turn becomes a 16-byte id.  Conversations are dealt by range, so those that begin
alike lie side by side, and each task builds the tree of its shard from sorted matrices
of turn ids.  Only the nodes on a shard's first and last path can go on in another
shard; these boundary nodes are few and are put together afterwards in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstyle.session import run_dir

#: Turns that are padded and sorted at once; longer conversations take several steps.
WIDTH = 32

_VALUES = "conv_id long, n_convs long, n_children long, n_leaves long, saved long"
_NODES = f"shard int, path int, depth long, {_VALUES}, parent_conv_id long, parent_path int, turn binary, chars long, ends string"
_MERGED = f"shard int, path int, depth long, {_VALUES}, parent_conv_id long, node long, lead boolean"
_NOBODY = np.iinfo(np.int64).max


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def in_order(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) with each conversation's turns (role, text) in order, from rows (conv_id, turn, role, text).

    Null turns come first, ties are ordered by role and text, null roles and texts are
    empty.  A conversation becomes one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _levels(turns: np.ndarray, lengths: np.ndarray, first: np.ndarray, tie: np.ndarray):
    """(rows, starts, parent) for each depth of the tree of sequences of turns, from the root.

    Row i has the turns ``turns[first[i] : first[i] + lengths[i]]``, two numbers each.
    ``rows`` are those that reach the depth, sorted by their turns up to there; each node
    is a run of them that begins at one of ``starts``; ``parent`` is its place in the
    level above.  Rows that end at a node come first in it, in the order of ``tie``.
    """
    rows, node = np.argsort(tie, kind="stable"), np.zeros(len(lengths), np.int64)
    yield rows, np.zeros(1, np.int64), np.zeros(1, np.int64)
    for begin in range(0, int(lengths.max()), WIDTH):
        alive = lengths[rows] > begin
        rows, node = rows[alive], node[alive]
        places = begin + np.arange(min(WIDTH, lengths[rows].max() - begin))
        inside = places < lengths[rows][:, None]
        padded = np.zeros((*inside.shape, 2), np.uint64)
        padded[inside] = turns[(first[rows][:, None] + places)[inside]]
        order = np.lexsort((tie[rows], *padded.reshape(len(rows), -1).T[::-1], node))
        rows, node, padded = rows[order], node[order], padded[order]
        new = np.ones(inside.shape, bool)
        new[1:] = (padded[1:] != padded[:-1]).any(axis=2)
        new[1:, 0] |= node[1:] != node[:-1]
        new = np.logical_or.accumulate(new, axis=1)
        for j in range(len(places)):
            live = lengths[rows] > begin + j
            rows, node, new = rows[live], node[live], new[live]
            starts = np.flatnonzero(new[:, j])
            yield rows, starts, node[starts]
            node = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(rows)))


def _add_up(parents: list[np.ndarray], values: list[dict[str, np.ndarray]]) -> None:
    """Give each node's parent its child, leaves and savings, from the deepest level to the root.

    Nodes marked ``open`` go on in other shards: they collect what their complete children
    give them, but are no leaves yet and pass nothing on.
    """
    for depth in range(len(values) - 1, -1, -1):
        at = values[depth]
        at["n_leaves"] = at["n_leaves"] + ((at["n_children"] == 0) & ~at["open"])
        if depth:
            given = {"n_children": np.ones_like(at["saved"]), "n_leaves": at["n_leaves"], "saved": at["saved"]}
            for name, value in given.items():
                np.add.at(values[depth - 1][name], parents[depth][~at["open"]], value[~at["open"]])


def _read(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch | None:
    batches = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0] if batches else None


def _numbers(ids: pa.Array) -> np.ndarray:
    """16-byte ids as two numbers each; a null becomes zeros."""
    return np.frombuffer(b"".join(i or bytes(16) for i in ids.to_pylist()), ">u8").astype(np.uint64).reshape(-1, 2)


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of a sorted shard of (conv_id, turns, chars).

    The first and the last conversation's nodes are given apart, as paths 0 and 1, with
    what their complete children hold; where both paths share a node, path 0 has its
    values.  ``parent_path`` names the path on which a node's parent lies.
    """
    table = _read(batches)
    if table is None:
        return
    shard, conv_ids = TaskContext.get().partitionId(), table.column(0).to_numpy()
    lengths = table.column(1).value_lengths().to_numpy().astype(np.int64)
    ids, chars = table.column(1).flatten(), table.column(2).flatten().to_numpy().astype(np.int64)
    first = np.cumsum(lengths) - lengths
    levels = list(_levels(_numbers(ids), lengths, first, conv_ids))
    values, paths = [], []
    for depth, (rows, starts, _) in enumerate(levels):
        n = np.diff(starts, append=len(rows))
        path = np.full(len(starts), -1)
        on_path = {}
        for end in (1, 0):
            row = (len(lengths) - 1) * end
            if lengths[row] >= depth:
                on_path[end] = np.searchsorted(starts, np.flatnonzero(rows == row)[0], "right") - 1
                path[on_path[end]] = end
        open_ = path >= 0
        last = chars[first[rows[starts]] + depth - 1] if depth else np.zeros(1, np.int64)
        values.append(
            {
                "conv_id": np.minimum.reduceat(conv_ids[rows], starts),
                "n_convs": n,
                "n_children": np.zeros_like(n),
                "n_leaves": np.zeros_like(n),
                "saved": np.where(open_, 0, (n - 1) * last),
                "open": open_,
                "chars": last,
            }
        )
        paths.append((path, on_path))
    _add_up([parent for _, _, parent in levels], values)
    for depth, ((rows, starts, parent), at, (path, on_path)) in enumerate(zip(levels, values, paths, strict=True)):
        ended = np.flatnonzero(lengths[rows] == depth)
        bounds = np.searchsorted(ended, [*starts.tolist(), len(rows)])
        who = list(map(str, conv_ids[rows[ended]].tolist()))
        ends = pa.array([",".join(who[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
        above = paths[depth - 1][0][parent] if depth else np.full(1, -1)
        turn = ids.take(pa.array(first[rows[starts]] + depth - 1)) if depth else pa.nulls(1, ids.type)
        nodes = pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(starts), shard, np.int32)),
                pa.array(path.astype(np.int32), mask=path < 0),
                pa.array(np.full(len(starts), depth)),
                *(pa.array(at[name]) for name in _names(_VALUES)),
                pa.array(values[depth - 1]["conv_id"][parent] if depth else np.zeros(1, np.int64), mask=(above >= 0) | (depth == 0)),
                pa.array(above.astype(np.int32), mask=above < 0),
                turn,
                pa.array(at["chars"]),
                ends,
            ],
            _names(_NODES),
        )
        yield nodes
        if len(on_path) == 2 and on_path[0] == on_path[1]:
            # The last path needs this node too, but must not count it again.
            again = nodes.slice(on_path[0], 1).to_pylist()[0]
            again |= {"path": 1, "conv_id": _NOBODY, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved": 0, "ends": ""}
            yield pa.RecordBatch.from_pylist([again], nodes.schema)


def _merge_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole values of the boundary nodes, for each place in which a shard's path holds them."""
    table = _read(batches)
    if table is None:
        return
    held = {name: table.column(name).to_numpy() for name in ("depth", "chars", *_names(_VALUES))}
    root = np.flatnonzero(held["depth"] == 0)
    lengths = np.diff(root, append=table.num_rows) - 1
    levels = list(_levels(_numbers(table.column("turn")), lengths, root + 1, np.arange(len(root))))
    values = []
    for depth, (rows, starts, _) in enumerate(levels):
        cell = root[rows] + depth
        at = {name: np.add.reduceat(held[name][cell], starts) for name in _names(_VALUES)[1:]}
        at["conv_id"] = np.minimum.reduceat(held["conv_id"][cell], starts)
        at["saved"] += (at["n_convs"] - 1) * held["chars"][cell[starts]]
        at["open"] = np.zeros(len(starts), bool)
        values.append(at)
    _add_up([parent for _, _, parent in levels], values)
    nodes = 0
    for depth, ((rows, starts, parent), at) in enumerate(zip(levels, values, strict=True)):
        node, cell = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(rows))), pa.array(root[rows] + depth)
        above = values[depth - 1]["conv_id"][parent][node] if depth else np.zeros(len(rows), np.int64)
        lead = np.isin(np.arange(len(rows)), starts)
        columns = [table.column(name).take(cell) for name in ("shard", "path", "depth")]
        columns += [pa.array(at[name][node]) for name in _names(_VALUES)]
        columns += [pa.array(above, mask=np.full(len(rows), depth == 0)), pa.array(nodes + node), pa.array(lead)]
        yield pa.RecordBatch.from_arrays(columns, _names(_MERGED))
        nodes += len(starts)


_RESULT = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per boundary node from rows sorted by node, with the digest of all their ``ends`` joined by commas."""
    node, row, digest, begun = None, None, None, False

    def done():
        values = [[row[n]] for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved")]
        return pa.RecordBatch.from_arrays([*(pa.array(v, pa.int64()) for v in values), pa.array([digest.hexdigest()])], _names(_RESULT))

    for batch in batches:
        for part in batch.to_pylist():
            if part["node"] != node:
                if row:
                    yield done()
                node, row, digest, begun = part["node"], part, hashlib.sha256(), False
            if part["ends"]:
                digest.update((b"," if begun else b"") + part["ends"].encode())
                begun = True
    if row:
        yield done()


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of ``conversations`` (conv_id, turns), the empty one included.

    ``turns`` is an array of (role, text), as :func:`in_order` gives it.  A node stands for
    the first ``depth`` turns that its ``n_convs`` conversations share.  ``conv_id`` is the
    smallest of them and ``parent_conv_id`` that of the beginning one turn shorter (null for
    the root).  ``n_children`` counts the next turns, ``n_leaves`` the childless nodes below
    or at it.  ``saved_tokens`` is the text, in characters, that a model need not read again
    below and at the node if each shared turn is read once.  ``ends_sha256`` is the digest of
    the ids of the conversations that end there, ascending and joined by commas.

    Null roles, texts and arrays count as empty; a conversation without turns belongs to the
    root alone; repeated rows are conversations of their own; rows without ``conv_id`` are
    left out, since nothing could name them.  An empty table gives no rows, and further
    columns are ignored.
    """
    spark, folder = conversations.sparkSession, run_dir(conversations.sparkSession, "prefix_tree")
    role, text = (lambda t, name=name: F.coalesce(t[name], F.lit("")) for name in ("role", "text"))
    turn_id = lambda t: F.unhex(F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)).cast("binary")))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    digested = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.transform(turns, turn_id).alias("turns"),
        F.transform(turns, lambda t: F.length(text(t))).alias("chars"),
    )
    # Stored, because dealing rows by range reads them twice.
    digested.write.parquet(f"{folder}/turns")
    digested = spark.read.schema(digested.schema).parquet(f"{folder}/turns")
    # The id takes part in the order, so that a conversation with very many copies spreads over shards.
    sharded = digested.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    sharded.mapInArrow(_shard_nodes, _NODES).write.parquet(f"{folder}/nodes")
    nodes = spark.read.schema(_NODES).parquet(f"{folder}/nodes")

    paths = nodes.filter("path IS NOT NULL")
    # Two paths for each shard: a few rows whatever the number of conversations.
    merged = paths.drop("ends", "parent_conv_id", "parent_path").coalesce(1).sortWithinPartitions("shard", "path", "depth")
    merged.mapInArrow(_merge_paths, _MERGED).write.parquet(f"{folder}/merged")
    merged = spark.read.schema(_MERGED).parquet(f"{folder}/merged")

    ends = merged.join(paths.select("shard", "path", "depth", "ends"), ["shard", "path", "depth"]).filter("lead OR ends <> ''")
    boundary = ends.repartition("node").sortWithinPartitions("node", "shard", "path").mapInArrow(_digest_ends, _RESULT)
    parents = merged.select("shard", F.col("path").alias("parent_path"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("whole"))
    inner = nodes.filter("path IS NULL").join(parents, ["shard", "parent_path", "depth"], "left").select(
        "conv_id",
        "depth",
        F.coalesce("whole", "parent_conv_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.sha2("ends", 256).alias("ends_sha256"),
    )
    return inner.union(boundary)
