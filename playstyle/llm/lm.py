"""Score documents by how much better a target language model predicts them than a background model.

Both models are interpolated bigram models over one vocabulary, so that their losses
can be compared token by token.  Words and pairs of words are told apart by 63-bit
hashes and counted exactly.  The counts grow with the corpus and stay distributed:
documents are dealt into chunks, each chunk counts its own keys, and gets back their whole
counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstyle.llm.hashing import BASE, mix, word_hashes
from playstyle.llm.text import schema_with, unused_name

#: Share of the pair estimate in a probability; the rest is the word estimate.
PAIR_SHARE = 0.5
#: Added to each word's count, so that no word is impossible.
SMOOTHING = 0.5
#: About how many bytes of text are scored at once.
CHUNK_BYTES = 1 << 23
#: The key under which the number of all words is counted.
ALL_WORDS = 0

SCORES = ("n_tokens", "target_loss", "background_loss", "score")
#: Counts of the keys of one chunk that fall into one part of all possible keys, packed.
COUNTS = "part long, chunk long, keys binary, n_target binary, n_background binary"


def word_keys(text: str | None) -> np.ndarray:
    """Key of each word; these are even."""
    return word_hashes(text) & ~np.uint64(1)


def pair_keys(words: np.ndarray) -> np.ndarray:
    """Key of each pair of neighbours among ``words``; these are odd."""
    return mix(words[:-1] * BASE + words[1:]) | np.uint64(1)


class Keys:
    """The different keys in some texts, ascending and beginning with ``ALL_WORDS``, and where each text has them."""

    def __init__(self, texts: pa.ChunkedArray | pa.Array):
        words = [word_keys(text.as_py()) for text in texts]
        self.lengths = np.array([len(w) for w in words], np.int64)
        found, place = np.unique(np.concatenate([np.empty(0, np.uint64), *words, *map(pair_keys, words)]), return_inverse=True)
        self.keys = np.append(np.uint64(ALL_WORDS), found)
        self.words, self.pairs = np.split(place + 1, [self.lengths.sum()])

    def counts(self, chosen: np.ndarray | None = None) -> np.ndarray:
        """How often each key occurs in all texts, or in the ``chosen`` ones."""
        chosen = np.ones(len(self.lengths), bool) if chosen is None else chosen
        words = self.words[np.repeat(chosen, self.lengths)]
        pairs = self.pairs[np.repeat(chosen, np.maximum(self.lengths - 1, 0))]
        counts = np.bincount(words, minlength=len(self.keys)) + np.bincount(pairs, minlength=len(self.keys))
        counts[0] = len(words)
        return counts

    def of_texts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The places in ``keys`` of each text's words and pairs."""
        ends = np.cumsum(self.lengths)[:-1], np.cumsum(np.maximum(self.lengths - 1, 0))[:-1]
        return zip(np.split(self.words, ends[0]), np.split(self.pairs, ends[1]), strict=True)


def _pack(values: np.ndarray) -> bytes:
    """Ascending keys or small counts as bytes, ordered so that they compress well: the first byte of each, then the second ..."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel().astype(np.uint64)


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data), dtype=np.uint64)


def _parts(chunk: int, keys: np.ndarray, counts: tuple[np.ndarray, np.ndarray], parts: int) -> pa.Table:
    """Rows of ``COUNTS`` for the keys of one chunk."""
    borders = np.searchsorted(keys, np.array([i * (1 << 64) // parts for i in range(parts)], np.uint64))
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(borders, [*borders[1:], len(keys)], strict=True)) if a < b]
    columns = [[i for i, _, _ in rows], [chunk] * len(rows), [_pack_keys(keys[a:b]) for _, a, b in rows]]
    columns += [[_pack(n[a:b]) for _, a, b in rows] for n in counts]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [c.split()[0] for c in COUNTS.split(", ")])


def count_texts(texts: DataFrame, model: str, parts: int) -> DataFrame:
    """Counts of the keys in column ``text`` for one model, added up within each batch only and of no chunk (-1)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Keys(batch.column(0))
            counts = found.counts()
            none = np.zeros_like(counts)
            yield from _parts(-1, found.keys, (counts, none) if model == "target" else (none, counts), parts).to_batches()

    return texts.select("text").mapInArrow(count, COUNTS)


def _add_up(group: pa.Table) -> pa.Table:
    """For each chunk, the whole counts of its keys in their order; the chunk knows the keys themselves."""
    rows = group.to_pylist()
    keys = [_unpack_keys(r["keys"]) for r in rows]
    every, place = np.unique(np.concatenate(keys), return_inverse=True)
    places = np.split(place, np.cumsum([len(k) for k in keys])[:-1])
    whole = {}
    for n in ("n_target", "n_background"):
        counts = np.concatenate([_unpack(r[n]) for r in rows])
        whole[n] = np.bincount(place, weights=counts, minlength=len(every))
    found = [r | {"keys": None} | {n: _pack(counts[at]) for n, counts in whole.items()} for r, at in zip(rows, places, strict=True) if r["chunk"] >= 0]
    return pa.Table.from_pylist(found, group.schema)


def measure(texts: DataFrame) -> tuple[int, int]:
    """(number of different words, bytes) of column ``text``."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.unique(np.concatenate([np.empty(0, np.uint64), *(word_keys(text.as_py()) for text in batch.column(0))])).view(np.int64)
            size = np.zeros_like(found)
            size[:1] = batch.nbytes
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(size)], ["key", "size"])

    found = texts.select("text").mapInArrow(words, "key long, size long").groupBy("key").agg(F.sum("size").alias("size"))
    row = found.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    return row[0], row[1]


def mean_loss(words: np.ndarray, pairs: np.ndarray, total: int, vocabulary: int) -> float:
    """Mean negative log probability of a text's words, given the one before each.

    ``words`` and ``pairs`` say how often the model has counted each of the text's words
    and pairs, ``total`` how many words it has counted.
    """
    chance = (words + SMOOTHING) / (total + SMOOTHING * vocabulary)
    before = words[:-1]
    chance[1:] = np.where(before > 0, PAIR_SHARE * pairs / np.maximum(before, 1) + (1 - PAIR_SHARE) * chance[1:], chance[1:])
    return float(-np.log(chance).mean())


def score_documents(
    docs: DataFrame, target: DataFrame | Column | None = None, background: DataFrame | None = None, members: DataFrame | None = None
) -> DataFrame:
    """``docs`` with ``n_tokens``, the mean loss per token under both models, and ``score``, their difference.

    ``score`` is the target's loss minus the background's: the lower, the more a document
    is like the target's texts.  Those are the texts of ``target``, a table or a condition
    on ``docs``, or the documents whose ``doc_id`` is in the table ``members``.  The
    background model is trained on ``background``, by default all of ``docs``.  A document
    of ``docs`` that belongs to the target is scored as if the target had not counted it,
    so that its score can be compared with others.

    Texts without words have no losses and a null score; null texts count as empty;
    repeated rows score alike; an empty target or table is allowed; columns of ``docs``
    named like the added ones are replaced.
    """
    chosen = target if isinstance(target, Column) else F.lit(False)
    others = {"target": None if isinstance(target, Column) else target, "background": background}
    others = {model: texts for model, texts in others.items() if texts is not None}
    in_target, chunk = unused_name(docs, "in_target"), unused_name(docs, "chunk")
    docs = docs.withColumn(in_target, F.coalesce(chosen, F.lit(False))).drop(*SCORES)
    texts = docs.select("text")
    for other in others.values():
        texts = texts.union(other.select("text"))
    vocabulary, size = measure(texts)
    parts = size // CHUNK_BYTES + 1

    # Dealt by their content, or by the id that members share, the documents of a chunk are the same whenever they are read.
    content = [F.col(name) for name, kind in docs.dtypes if "map<" not in kind and name != in_target]
    deal = lambda columns: F.pmod(F.xxhash64(*columns), F.lit(parts))
    if members is None:
        members, dealt = docs.sparkSession.createDataFrame([], "chunk long, member long"), docs.withColumn(chunk, deal(content))
    else:
        member = F.col("doc_id").cast("long")
        members, dealt = (members.select(deal([member]).alias("chunk"), member.alias("member")), docs.withColumn(chunk, deal([member])))
        members = members.dropna().distinct()
    in_background = background is None

    def is_target(group: pa.Table, marks: pa.Table) -> np.ndarray:
        found = group[in_target].to_numpy()
        marked = marks["member"].drop_null()
        return found | pc.is_in(group["doc_id"].cast(pa.int64()), marked.combine_chunks()).to_numpy() if len(marked) else found

    def count(group: pa.Table, marks: pa.Table) -> pa.Table:
        if not group.num_rows:
            return _parts(0, np.empty(0, np.uint64), (np.empty(0, np.int64),) * 2, parts)
        found = Keys(group["text"])
        counts = found.counts(is_target(group, marks)), found.counts() * in_background
        return _parts(group[chunk][0].as_py(), found.keys, counts, parts)

    def score(group: pa.Table, counted: pa.Table) -> pa.Table:
        chosen = is_target(group, counted)
        found = Keys(group["text"])
        rows = sorted(counted.filter(counted["part"].is_valid()).to_pylist(), key=lambda row: row["part"])
        models = [np.concatenate([_unpack(row[n]) for row in rows]).astype(np.int64) for n in ("n_target", "n_background")]
        losses = []
        for places, own in zip(found.of_texts(), chosen, strict=True):
            loss = []
            for n, counted_here in zip(models, (own, False), strict=True):
                seen, total = [n[at] for at in places], n[0]
                if counted_here:
                    for i, at in enumerate(places):
                        _, place, times = np.unique(at, return_inverse=True, return_counts=True)
                        seen[i] = seen[i] - times[place]
                    total = total - len(places[0])
                loss.append(mean_loss(*seen, int(total), vocabulary) if len(places[0]) else None)
            losses.append(loss)
        near, far = (pa.array([x[i] for x in losses], pa.float64()) for i in range(2))
        gap = pa.array([None if a is None else a - b for a, b in losses], pa.float64())
        kept = group.select(kept_columns)
        return pa.table([*kept.columns, pa.array(found.lengths), near, far, gap], names=[*kept_columns, *SCORES])

    counts = dealt.groupBy(chunk).cogroup(members.groupBy("chunk")).applyInArrow(count, COUNTS)
    for model, other in others.items():
        counts = counts.union(count_texts(other, model, parts))
    counted = counts.groupBy("part").applyInArrow(_add_up, COUNTS).drop("keys").unionByName(members, allowMissingColumns=True)
    result = docs.drop(in_target)
    kept_columns = result.columns
    kinds = dict(zip(SCORES, (T.LongType(), T.DoubleType(), T.DoubleType(), T.DoubleType()), strict=True))
    return dealt.groupBy(chunk).cogroup(counted.groupBy("chunk")).applyInArrow(score, schema_with(result, **kinds))
