"""Find documents with identical texts, however many copies a text has.

Copies are combined in three stages, each of which compares whole texts and not
only their digests: inside every batch that a task reads, then among the tasks of
one salt, then among the salts.  A text that fills a third of the corpus reaches
each stage as one row per batch, task group and salt, never as all of its copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstyle.session import run_dir

#: Tasks whose rows share a salt, and the bits of a row's number that count rows within a task.
TASKS_PER_SALT, ROW_BITS = 64, 40

#: What :func:`mark_copies` returns for a table ``documents`` (doc_id, text).
COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

_COMBINED = "doc_id long, digest binary, row long, head long, n_copies long, text string"


def _combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows (doc_id, text) of a task and name the one that stands for each text of a batch.

    That row alone, the one with the largest id, keeps its text and the number of copies.
    """
    begin = TaskContext.get().partitionId() << ROW_BITS
    for batch in batches:
        n = batch.num_rows
        ids, texts = batch.column(0), batch.column(1).dictionary_encode()
        group = texts.indices.to_numpy()
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        order = np.lexsort((np.arange(n), ids.fill_null(0).to_numpy(), known, group))
        last = np.flatnonzero(np.diff(group[order], append=-1))
        heads, copies = np.empty(len(texts.dictionary), np.int64), np.bincount(group)
        heads[group[order[last]]] = order[last]
        stands = heads[group] == np.arange(n)
        digests = [hashlib.sha256(t.as_buffer()).digest() for t in texts.dictionary.cast(pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [
                ids,
                pa.array(digests, pa.binary()).take(texts.indices),
                pa.array(begin + np.arange(n)),
                pa.array(begin + heads[group]),
                pa.array(copies[group], mask=~stands),
                pa.DictionaryArray.from_arrays(pa.array(group, mask=~stands), texts.dictionary).dictionary_decode(),
            ],
            ["doc_id", "digest", "row", "head", "n_copies", "text"],
        )
        begin += n


def mark_copies(docs: DataFrame, text: Column | None = None) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs`` (doc_id, text, ...).

    Of equal texts, the row with the largest ``doc_id`` is kept; ``keep_id`` is its id
    and ``group_size`` the number of rows that share the text.  ``text`` gives the text
    to compare, by default the column ``text`` unchanged; normalise it there if case or
    white space should not matter.  ``text_sha256`` is that text's digest.

    A null text counts as empty.  A null id is smaller than any other, and of rows that
    also share the id exactly one is kept.  An empty table gives no rows; further columns
    are ignored.

    The rows are stored once with their numbers, so that a lost executor cannot deal them
    into other batches while later stages run.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "copies")
    compared = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), compared.alias("text"))
    rows.mapInArrow(_combine_batches, _COMBINED).write.option("compression", "zstd").parquet(folder)
    rows = spark.read.schema(_COMBINED).parquet(folder)

    salt = F.shiftright("row", ROW_BITS) / TASKS_PER_SALT
    salted = (
        rows.filter(F.col("text").isNotNull())
        .groupBy("digest", F.floor(salt).alias("salt"), "text")
        .agg(F.max(F.struct("doc_id", "row")).alias("best"), F.sum("n_copies").alias("n_copies"), F.collect_list("row").alias("heads"))
    )
    same = Window.partitionBy("digest", "text")
    winners = salted.select("heads", F.max("best").over(same).alias("best"), F.sum("n_copies").over(same).alias("group_size"))
    # A head stands for the copies of one batch, so no key of this join has more rows than a batch.
    found = winners.select(F.explode("heads").alias("head"), "best", "group_size")
    return rows.select("doc_id", "digest", "row", "head").join(found, "head").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
