"""Nearest neighbours by inner product with an inverted multi-index.

Vectors are cut into two halves and each half is quantised on its own, so K
centroids per half give K x K cells.  A query visits cells in the order of the
summed distance of its halves to the cells' centroids, which a heap yields one cell
at a time, until the visited cells hold a given share of the index.  The rows of
those cells are then ranked by their exact inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstyle.llm.text import schema_with

#: Rows of the index and queries that meet in one task's group at most, on average.
BLOCK_ROWS = 4096


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null, not zero, and every component finite."""
    size = F.aggregate(vector, F.lit(0.0), lambda s, x: s + F.abs(x.cast("double")))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(finite & (size > 0), F.lit(False))


def visit_cells(first: np.ndarray, second: np.ndarray, held: list[list[int]], wanted: float) -> list[tuple[int, int]]:
    """Cells in the order of ``first[i] + second[j]`` until they hold ``wanted`` entries.

    ``first`` and ``second`` are a query's distances to the centroids of each half;
    ``held[i][j]`` is the size of a cell.
    """
    by_first, by_second = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    a, b = first[by_first].tolist(), second[by_second].tolist()
    heap, cells, found = [(a[0] + b[0], 0, 0)], [], 0
    while heap and found < wanted:
        _, i, j = heappop(heap)
        cell = by_first[i], by_second[j]
        if size := held[cell[0]][cell[1]]:
            cells.append(cell)
            found += size
        # Each pair is pushed once: along its row, and down the first column.
        if j + 1 < len(b):
            heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return cells


def _centroids(sample: DataFrame, first: int, length: int, k: int, seed: int) -> np.ndarray:
    half = sample.select(array_to_vector(F.slice("vector", first + 1, length)).alias("features"))
    return np.array(KMeans(k=k, maxIter=10, seed=seed).fit(half).clusterCenters())


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Mask of the ``k`` largest finite scores of each row, ties to the earlier columns."""
    if scores.shape[1] <= k:
        return scores > -math.inf
    kth = np.partition(scores, -k, axis=1)[:, -k, None]
    above, level = scores > kth, scores == kth
    return (above | (level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True)))) & (scores > -math.inf)


def _rank_block(queries: pa.Table, rows: pa.Table, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query ids, row ids, scores): each query's ``k`` best rows among the block's rows in cells that it visits."""
    rows = rows.sort_by("vec_id")
    ids, cells = rows["vec_id"].to_numpy(), rows["second"].to_numpy()
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    # Equal vectors share one product, so that their scores tie exactly.
    different, which = np.unique(vectors, axis=0, return_inverse=True)
    once = np.sort(np.unique(np.stack([ids, which.reshape(-1)]), axis=1, return_index=True)[1])
    ids, cells, vectors, which = ids[once], cells[once], vectors[once], which.reshape(-1)[once]
    members = [(cell, np.flatnonzero(cells == cell)) for cell in np.unique(cells).tolist()]
    step = max(1, (1 << 21) // len(ids))
    for at in range(0, len(queries), step):
        part = queries.slice(at, step)
        query_ids = part["vec_id"].to_numpy()
        wanted = np.stack(part["vector"].to_numpy()).astype(np.float64)
        visits = np.frombuffer(b"".join(part["seconds"].to_pylist()), np.uint8).reshape(len(part), -1)
        scores = np.full((len(part), len(ids)), -math.inf)
        for cell, here in members:
            visitors = np.flatnonzero(visits[:, cell >> 3] >> (cell & 7) & 1)
            values, place = np.unique(which[here], return_inverse=True)
            scores[np.ix_(visitors, here)] = (wanted[visitors] @ different[values].T)[:, place.reshape(-1)]
        scores[query_ids[:, None] == ids[None, :]] = -math.inf
        q, r = np.nonzero(_best(scores, k))
        yield query_ids[q], ids[r], (wanted[q] * vectors[r]).sum(axis=1)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    share: float = 0.7,
    centroids: int | None = None,
    sample_rows: int = 20_000,
    seed: int = 7,
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row its ``k`` nearest other rows found.

    ``vectors`` has vec_id and embedding; ``is_query`` says which rows are queries.  All rows are indexed.  ``share`` is the part of the index that a query
    looks at; vectors without much structure need a large one for a good recall.
    ``centroids`` per half are fitted on about ``sample_rows`` rows.  By default their
    number is the fourth root of the number of rows, 32 at least, so that the cells
    grow with its square root.
    Scores are inner products in double precision, ties go to the smaller vec_id.

    Queries and rows meet in a grid of blocks for each centroid of the first half, so
    one centroid that holds a third of all rows becomes many blocks.  A query gets
    ``k`` rows from each block at most.  What reaches Spark's driver are the centroids
    and the number of rows in each cell.

    Null and zero vectors and those with null or non-finite components take no part.
    A vector shorter than the longest one counts as if zeros followed it.  Repeated
    rows count once; different vectors under one vec_id are candidates of their own,
    and as queries they share one list.  With fewer than ``k`` candidates all are
    returned, and an empty table gives no rows.  Further columns are ignored.
    """
    spark = vectors.sparkSession
    good = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), is_query.alias("is_query")).filter(usable(F.col("vector")))
    longest, total = good.agg(F.max(F.size("vector")), F.count("*")).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = max(longest, 2)
    centroids = centroids or max(32, math.ceil(total**0.25))
    zeros = F.array_repeat(F.lit(0), F.lit(length) - F.size("vector")).cast(good.schema["vector"].dataType)
    good = good.withColumn("vector", F.when(F.size("vector") == length, F.col("vector")).otherwise(F.concat("vector", zeros)))
    half = length // 2
    sample = good.select("vector").sample(min(1.0, sample_rows / total), seed).cache()
    if sample.isEmpty():
        sample = good.select("vector").limit(sample_rows)
    books = [_centroids(sample, 0, half, centroids, seed), _centroids(sample, half, length - half, centroids, seed)]
    sample.unpersist()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.stack(batch.column("vector").to_numpy(zero_copy_only=False)).astype(np.float64)
            near = [((c**2).sum(axis=1) - 2 * part @ c.T).argmin(axis=1) for part, c in zip((x[:, :half], x[:, half:]), books, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(n, pa.int64()) for n in near)], [*batch.schema.names, "first", "second"])

    indexed = good.mapInArrow(place, schema_with(good, first=T.LongType(), second=T.LongType()))
    # Copies of one vector count once: a cell full of them must not use up a query's share.
    held = indexed.select("first", "second", F.xxhash64("vector").alias("value")).groupBy("first", "second", "value").count()
    sizes = held.groupBy("first", "second").agg(F.count("*").alias("different"), F.sum("count").alias("rows")).collect()
    counts, rows_of = np.zeros((len(books[0]), len(books[1])), np.int64), np.zeros(len(books[0]), np.int64)
    for first, second, different, rows in sizes:
        counts[first, second] = different
        rows_of[first] += rows
    n_queries = good.filter("is_query").count()
    wanted, held_by = max(k + 1, share * counts.sum()), counts.tolist()

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, firsts, seconds, vectors = [], [], [], []
            for name, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_numpy(zero_copy_only=False), strict=True):
                x = vector.astype(np.float64)
                visited: dict[int, bytearray] = {}
                for i, j in visit_cells(-(books[0] @ x[:half]), -(books[1] @ x[half:]), held_by, wanted):
                    visited.setdefault(i, bytearray(len(books[1]) // 8 + 1))[j >> 3] |= 1 << (j & 7)
                ids += [name] * len(visited)
                firsts += visited
                seconds += map(bytes, visited.values())
                vectors += [vector] * len(visited)
            kind = batch.schema.field("vector").type
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(vectors, kind), pa.array(firsts, pa.int64()), pa.array(seconds, pa.binary())],
                ["vec_id", "vector", "first", "seconds"],
            )

    kind = good.schema["vector"].dataType.simpleString()
    probes = good.filter("is_query").select("vec_id", "vector").mapInArrow(traverse, f"vec_id long, vector {kind}, first long, seconds binary")
    row_blocks = F.array(*(F.lit(max(1, math.ceil(n / BLOCK_ROWS))) for n in rows_of.tolist()))
    query_blocks = max(1, math.ceil(n_queries / BLOCK_ROWS))
    blocks_here = F.get(row_blocks, F.col("first").cast("int"))
    row_side = indexed.select("vec_id", "vector", "first", "second", F.pmod(F.xxhash64("vec_id"), blocks_here).alias("row_block")).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<long>"))
    )
    query_side = probes.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("long")).withColumn(
        "row_block", F.explode(F.sequence(F.lit(0), blocks_here - 1).cast("array<long>"))
    )

    def rank(queries: pa.Table, rows: pa.Table) -> pa.Table:
        parts = list(_rank_block(queries, rows, k)) if len(queries) and len(rows) else []
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    grid = ("first", "row_block", "query_block")
    found = query_side.groupBy(*grid).cogroup(row_side.groupBy(*grid)).applyInArrow(rank, "query_id long, vec_id long, score double")
    best = F.slice(F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("order"), "vec_id", "score"))), 1, k)
    return (
        found.groupBy("query_id")
        .agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("at", "hit"))
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score")
    )
