"""Similarity join of documents on their word n-grams, by T-occurrence search.

Two documents link if the Jaccard similarity of their sets of word n-grams reaches a
threshold.  For sets of a and b n-grams that means an overlap of at least T, so a
partner of a document is one that occurs on T or more of the inverted lists of its
n-grams.  DivideSkip finds those: the L longest lists are set aside, the short ones
are merged, whatever occurs T - L times there stays a candidate, and only the
candidates are looked up in the long lists by binary search.

Inverted lists have to fit into one task, so documents are first dealt into blocks
that no link leaves, by bands of minimum hashes; see :func:`link_documents`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstyle.llm.hashing import BASE, mix, word_hashes
from playstyle.operators.graph import components

#: Words of an n-gram.
N = 5
#: Similarity from which documents link, as a fraction of whole numbers.
THRESHOLD = (4, 5)
#: Documents share a block if all minimum hashes of a band agree.  With 32 bands of 5,
#: a link of similarity 0.8 has a chance of 3 in a million to be missed, one of 0.85 of 1 in 50 million.
BANDS, ROWS = 32, 5
#: N-grams of the documents in one part of a block.
PART_SHINGLES = 1 << 21

_RANDOM = np.random.default_rng(5)
_PLACE = _RANDOM.integers(1, 1 << 63, N, np.uint64) | np.uint64(1)
_FLIP = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, np.uint64).astype(np.uint32)
_FACTOR = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, np.uint64).astype(np.uint32) | np.uint32(1)


def shingles(text: str | None) -> np.ndarray:
    """64-bit hashes of the distinct n-grams of a text, sorted.

    Words are what lies between ASCII white space, with A to Z in lower case.  A text
    of fewer than ``N`` words has one n-gram, the whole sequence; one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    n = min(N, len(words))
    grams = sum(words[i : len(words) - n + 1 + i] * _PLACE[i] for i in range(n))
    return np.unique(mix(grams + np.uint64(n)))


def _bands(grams: np.ndarray) -> np.ndarray:
    """A key for each band of minimum hashes."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.array([((short ^ flip) * factor).min() for flip, factor in zip(_FLIP, _FACTOR, strict=True)], np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        keys = mix(keys * BASE + row)
    return keys.view(np.int64)


def required(a: int | np.ndarray, b: int | np.ndarray) -> int | np.ndarray:
    """The overlap that sets of these sizes need to link."""
    over, under = THRESHOLD
    return -(-over * (a + b) // (over + under))


class Lists:
    """Inverted lists of a group of sets: for each n-gram the positions of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        grams, gram = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        self.width = len(sets)
        # All lists in a row, each sorted; an entry is its list's number and its set's position in one integer.
        self.entries = np.sort(gram.astype(np.int64) * self.width + owner)
        self.bounds = np.searchsorted(self.entries, np.arange(len(grams) + 1) * self.width)
        self.lengths = np.diff(self.bounds)
        self.grams = np.split(gram, np.cumsum(self.sizes)[:-1])

    def merge(self, lists: np.ndarray) -> np.ndarray:
        """How often each set occurs on the given lists."""
        sizes = self.lengths[lists]
        at = np.repeat(self.bounds[lists] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
        return np.bincount(self.entries[at] % self.width, minlength=self.width)

    def probe(self, lists: np.ndarray, sets: np.ndarray) -> np.ndarray:
        """On how many of the given lists each of ``sets`` occurs, by binary search."""
        wanted = lists[:, None] * self.width + sets[None, :]
        at = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
        return (self.entries[at] == wanted).sum(axis=0)

    def partners(self, query: int, apart: np.ndarray) -> np.ndarray:
        """Sets among those marked in ``apart`` that link with set ``query``."""
        size = int(self.sizes[query])
        lists = self.grams[query][np.argsort(self.lengths[self.grams[query]], kind="stable")]
        over, under = THRESHOLD
        least = -(-over * size // under)  # the overlap with the smallest possible partner
        # DivideSkip's own rule for the number of long lists, from the longest one's length.
        n_long = min(least - 1, int(least / (0.01 * math.log2(self.lengths[lists[-1]] + 1) + 1)))
        short, long = lists[: size - n_long], lists[size - n_long :]
        counts = self.merge(short)
        needed = required(size, self.sizes)
        found = np.flatnonzero(apart & (counts >= np.maximum(needed - n_long, 1)))
        if len(found) and len(long):
            step = max(1, (1 << 22) // len(long))
            more = [self.probe(long, found[i : i + step]) for i in range(0, len(found), step)]
            found = found[counts[found] + np.concatenate(more) >= needed[found]]
        return found


def link_sets(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the sets as all their links do, without those inside a connected group.

    The set with the most widespread n-grams serves as a centre: all that link with it are
    one group, whose inner links say nothing new, so only the others search for partners.
    """
    lists, n = Lists(sets), len(sets)
    spread = np.array([lists.lengths[g].mean() for g in lists.grams])
    centre = int(spread.argmax())
    group = np.arange(n)
    near = np.flatnonzero(lists.merge(lists.grams[centre]) >= required(int(lists.sizes[centre]), lists.sizes))
    group[near] = centre
    links = [(centre, int(i)) for i in near if i != centre]
    for query in np.flatnonzero(group != centre) if len(near) > 1 else range(n):
        for partner in lists.partners(int(query), group != group[query]):
            if group[partner] != group[query]:
                links.append((int(query), int(partner)))
                group[group == group[partner]] = group[query]
    return links


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                pa.array([int(np.bitwise_xor.reduce(mix(s * BASE)).view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                pa.array([_bands(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "sum", "xor", "bands"],
        )


def _link_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each run of rows (unit, doc_id, text) with the same unit."""
    unit, ids, sets = None, [], []

    def links() -> pa.RecordBatch:
        pairs = link_sets(sets) if len(sets) > 1 else []
        return pa.RecordBatch.from_pydict({"a": pa.array([ids[i] for i, _ in pairs], pa.int64()), "b": pa.array([ids[j] for _, j in pairs], pa.int64())})

    for batch in batches:
        for here, name, text in zip(batch.column("unit").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            if here != unit:
                yield links()
                unit, ids, sets = here, [], []
            ids.append(name)
            sets.append(shingles(text.as_py()))
    yield links()


def link_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach from the document, its own if it has none.

    1. Each text is reduced to the size and a digest of its set and to its bands.
       Documents with equal sets are one from here on.
    2. Documents that share a band are candidates.  Each is tied to the smallest one of
       the band only, and connected candidates form a block.
    3. In each block, :func:`link_sets` finds the links.  A block with more n-grams than
       a task should hold is cut into parts, and each pair of parts is searched.
    4. The links' components are joined back to the documents.

    Null texts and texts without words link with nothing.  Repeated rows get the same
    result, further columns are ignored, and an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    same = ("n_shingles", "sum", "xor")
    described = docs.mapInArrow(_describe, "doc_id long, n_shingles long, sum long, xor long, bands array<long>").checkpoint()
    sets = described.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("set_id"), F.first("bands").alias("bands")).checkpoint()
    banded = sets.select("set_id", F.explode("bands").alias("band"))
    tied = banded.select("set_id", F.min("set_id").over(Window.partitionBy("band")).alias("least"))
    blocks = components(tied.select(F.col("set_id").alias("a"), F.col("least").alias("b")))
    parts = F.ceil(F.sum("n_shingles").over(Window.partitionBy("component")) / F.lit(PART_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    # A part meets every other part of its block; a block of one part only itself.
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: (other != F.col("part")) | (F.col("parts") == 1))
    units = (
        blocks.withColumnRenamed("id", "set_id")
        .join(sets.select("set_id", "n_shingles"), "set_id")
        .withColumn("parts", parts)
        .withColumn("part", own)
        .withColumn("other", F.explode(others))
        .select(F.col("set_id").alias("doc_id"), F.struct("component", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")).alias("unit"))
    )
    texts = docs.join(units, "doc_id").select(F.xxhash64("unit").alias("unit"), "doc_id", "text").repartition("unit").sortWithinPartitions("unit", "doc_id")
    linked = components(texts.mapInArrow(_link_parts, "a long, b long"))
    found = sets.drop("bands").join(linked.withColumnRenamed("id", "set_id"), "set_id", "left")
    return described.join(found, [*same], "left").select("doc_id", "n_shingles", F.coalesce("component", "set_id", "doc_id").alias("component_id"))
