"""Rank documents for text queries by scanning them for the queries' terms.

No index of the documents is built.  An Aho-Corasick automaton holds every term of
the queries between separators, so that a term is found only as a whole word, and one
pass over a text counts all of them.  Which document ranks where then follows from
those counts, each term's document frequency and the document's length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstyle.session import run_dir

#: A term is a run of ASCII letters and digits and of characters beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Maps the bytes of a text: A to Z to lower case, ASCII characters outside terms to blanks.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or TERM.match(chr(b)) else 32 for b in range(256))
#: Percentage of a document's length norm that depends on its length.
LENGTH_PART = 75
#: Characters of query text that one automaton covers; more queries are answered in blocks.
BLOCK_CHARS = 8_000_000
#: Pairs of a query and a document that are scored at once.
PAIRS_AT_ONCE = 2_000_000
#: Groups in which a query's candidates are ranked before they meet.
BUCKETS = 64

_COUNTS = "doc_id long, n_terms long, terms array<int>, counts array<int>"


def term_text(text: str | None) -> bytes:
    """The terms of a text, in UTF-8, with blanks around each."""
    return b" " + (text or "").encode("utf-8", "replace").translate(_BYTES) + b" "


@dataclass
class Queries:
    """A block of queries: their ids, their terms, and the terms of each one (``query``, ``term``, ``times``)."""

    ids: list
    terms: list[bytes]
    query: np.ndarray
    term: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple]) -> Queries:
        number, uses = {}, []
        for q, (_, text) in enumerate(rows):
            for term, times in Counter(term_text(text).split(b" ")).items():
                if term:
                    uses.append((number.setdefault(term, len(number)), q, times))
        term, query, times = np.array(sorted(uses), np.int64).reshape(-1, 3).T
        return cls([i for i, _ in rows], list(number), query, term, times)


def _scan(terms: list[bytes]):
    """A function for mapInArrow: how often each text (doc_id, text) holds each of ``terms``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        # Latin-1 turns each byte into one character, so the automaton runs over UTF-8 as it is.
        for i, term in enumerate(terms):
            automaton.add_word(f" {term.decode('latin-1')} ", i)
        if terms:
            automaton.make_automaton()
        for batch in batches:
            lengths, found = [], []
            for text in batch.column(1):
                data = term_text(text.as_py())
                blank = np.frombuffer(data, np.uint8) == 32
                lengths.append(np.count_nonzero(blank[:-1] & ~blank[1:]))
                found.append(Counter(i for _, i in automaton.iter(data.decode("latin-1"))) if terms else {})
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = [pa.array([x for c in found for x in part(c)], pa.int32()) for part in (dict.keys, dict.values)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), *(pa.ListArray.from_arrays(pa.array(ends), x) for x in lists)],
                ["doc_id", "n_terms", "terms", "counts"],
            )

    return run


def _best(query, doc, score, top: int):
    """The ``top`` best rows of each query: highest score first, ties by document."""
    order = np.lexsort((doc, -score, query))
    query, doc, score = query[order], doc[order], score[order]
    first = np.flatnonzero(np.diff(query, prepend=-1))
    place = np.arange(len(query)) - np.repeat(first, np.diff(first, append=len(query)))
    return query[place < top], doc[place < top], score[place < top]


def _rank(queries: Queries, weights: np.ndarray, n_docs: int, all_terms: int, top: int):
    """A function for mapInArrow: each task's best documents of every query, from their term counts."""
    n_queries = len(queries.ids)
    first = np.searchsorted(queries.term, np.arange(len(queries.terms) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = tuple(np.empty(0, np.int64) for _ in range(3))
        floor = np.zeros(n_queries, np.int64)
        step = max(1, PAIRS_AT_ONCE // max(1, n_queries))
        for whole in batches:
            for batch in (whole.slice(i, step) for i in range(0, whole.num_rows, step)):
                ids, length = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                term, count = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                doc = np.repeat(np.arange(len(ids)), batch.column(2).value_lengths().to_numpy())
                norm = 100 - LENGTH_PART + LENGTH_PART * length * n_docs // all_terms
                part = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * norm[doc]))
                scores = np.zeros((len(ids), n_queries), np.int64)
                # One addition per use of a term by a query; a document holds a term once.
                order = np.argsort(term, kind="stable")
                edges = np.flatnonzero(np.diff(term[order], prepend=-1, append=-1))
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    rows, t = order[a:b], term[order[a]]
                    uses = slice(first[t], first[t + 1])
                    scores[doc[rows][:, None], queries.query[uses]] += part[rows][:, None] * queries.times[uses]
                at, query = np.nonzero((scores >= floor) & (scores > 0))
                joined = [np.concatenate(x) for x in zip(best, (query, ids[at], scores[at, query]), strict=True)]
                best = _best(*joined, top)
                full = np.flatnonzero(np.bincount(best[0], minlength=n_queries) == top)
                lowest = np.full(n_queries, np.iinfo(np.int64).max)
                np.minimum.at(lowest, best[0], best[2])
                floor[full] = lowest[full]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query", "doc_id", "score"])

    return run


def _answer(docs: DataFrame, rows: list[tuple], id_type: T.DataType, top: int) -> DataFrame:
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "lexical")
    queries = Queries.of(rows)
    docs.mapInArrow(_scan(queries.terms), _COUNTS).write.parquet(folder)
    counts = spark.read.schema(_COUNTS).parquet(folder)
    n_docs, all_terms = counts.filter("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(queries.terms), np.int64)
    # One row for each term of this block of queries.
    for term, holders in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    held = counts.filter("doc_id IS NOT NULL AND size(terms) > 0")
    best = held.mapInArrow(_rank(queries, weights, n_docs, max(all_terms, 1), top), "query long, doc_id long, score long")
    order = [F.desc("score"), F.asc("doc_id")]
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS))
    near = best.withColumn("place", F.row_number().over(Window.partitionBy("query", bucket).orderBy(*order))).filter(F.col("place") <= top)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= top)
    names = spark.createDataFrame(list(enumerate(queries.ids)), T.StructType([T.StructField("query", T.LongType()), T.StructField("item_id", id_type)]))
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    A term weighs ``w = floor(1000 * ln((2N + 2) / (2 df + 1)))`` for N documents with
    terms, df of which hold it.  A document's score is the sum of
    ``w * (10^9 tf div (1000 tf + 8 m))`` over the item's terms, repeats included, where m
    is 25 plus 75 times the document's length over the mean length.  All but the
    logarithm is integer arithmetic, so the scores do not depend on the order of rows.

    Documents are ranked by score, ties by id, and those with score 0 are left out.  Null
    and empty texts hold no terms; documents without an id count in the statistics but are
    not listed; repeated rows of either table are listed each.  Further columns are ignored.

    The items are read in blocks of about ``BLOCK_CHARS`` characters, each answered by one
    pass over the documents, so an automaton stays small whatever the number of items.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    answers, block, chars = [], [], 0
    id_type = items.schema["item_id"].dataType
    for row in items.select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        chars += len(row["text"] or "")
        if chars >= BLOCK_CHARS:
            answers.append(_answer(docs, block, id_type, top))
            block, chars = [], 0
    if block or not answers:
        answers.append(_answer(docs, block, id_type, top))
    result = answers[0]
    for answer in answers[1:]:
        result = result.union(answer)
    return result
