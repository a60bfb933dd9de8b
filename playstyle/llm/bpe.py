"""Byte-level BPE with a rank queue made of a hierarchical bitmap.

A pre-token's bytes form a linked list.  Each adjacent pair that the vocabulary can
merge waits in the bucket of its rank, and a bitmap of two levels says which buckets
hold anything, so the next rank is found by two find-first-set steps instead of a
scan over all pairs.  Merging invalidates the neighbours' entries; they stay in
their buckets and are skipped when their turn comes.  A pre-token of n bytes costs
about n log n steps, which keeps very long ones affordable.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from playstyle.llm.text import schema_with

#: What the rank files' vocabularies were made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as the split pattern knows it.  No match goes on from another
#: character into white space, so a text may be cut in front of each run of it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: Chunks whose ids a worker remembers at most.
MEMO_ENTRIES = 1 << 20
#: Longer chunks are encoded each time.
MEMO_CHARS = 64
#: Pre-tokens that share a queue: enough to share its steps, few enough to stay in a processor's cache.
MERGED_TOGETHER = 600
#: Rows that a worker handles at a time.
SLICE_ROWS = 1000


class RankQueue:
    """Buckets of positions under small integer ranks, taken lowest rank first."""

    def __init__(self, size: int):
        self.bits = max(1, (size - 1).bit_length() + 1 >> 1)
        self.low = [0] * ((size >> self.bits) + 1)
        self.high = 0
        self.buckets: dict[int, list[int]] = {}

    def open(self, rank: int, positions: list[int]) -> None:
        """Start the bucket of a rank that has none."""
        self.buckets[rank] = positions
        word = rank >> self.bits
        self.low[word] |= 1 << (rank & (1 << self.bits) - 1)
        self.high |= 1 << word

    def take(self) -> tuple[int, list[int]]:
        """Remove the lowest rank's bucket; its positions in order."""
        word = (self.high & -self.high).bit_length() - 1
        bits = self.low[word]
        rank = (word << self.bits) + (bits & -bits).bit_length() - 1
        self.low[word] = bits & bits - 1
        if not self.low[word]:
            self.high &= self.high - 1
        return rank, sorted(self.buckets.pop(rank))


class ByteBPE:
    """Encode texts to ids and back by a table of ranks of byte strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.words: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for word, i in ranks.items():
            self.words[i] = word
        self.findall: Callable[[str], list[str]] = regex.compile(pattern).findall
        self.queue = RankQueue(max(ranks.values()) + 1)
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)])
        self.pair_ranks = np.array([ranks.get(bytes([i, j]), -1) for i in range(256) for j in range(256)])
        # Two generations: what is still in use moves from the old one to the new one.
        self.memo: dict[str, bytes] = {}
        self.old_memo: dict[str, bytes] = {}

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each pre-token, as little-endian unsigned 32-bit integers.

        All pre-tokens share one linked list and one queue, in which no pair reaches
        over the edge between two of them.
        """
        raw = b"".join(pieces)
        n, get, queue = len(raw), self.ranks.get, self.queue
        if not n:
            return [b""] * len(pieces)
        data = np.frombuffer(raw, np.uint8).astype(np.int64)
        ends = np.cumsum([len(p) for p in pieces])
        edge = np.zeros(n + 1, bool)
        edge[0] = edge[ends] = True
        first = np.append(np.where(edge[1:n], -1, self.pair_ranks[data[:-1] * 256 + data[1:]]), -1)
        waiting = np.flatnonzero(first >= 0)
        waiting = waiting[np.argsort(first[waiting], kind="stable")]
        ranks, starts = np.unique(first[waiting], return_index=True)
        for rank, positions in zip(ranks.tolist(), np.split(waiting, starts[1:]), strict=False):
            queue.open(rank, positions.tolist())
        # A token starts at each live position, which ids marks, and ends where the next one starts.
        ids, pair, edge = self.byte_ids[data].tolist(), first.tolist(), edge.tolist()
        after, before = list(range(1, n + 2)), list(range(-1, n))
        buckets = queue.buckets
        while queue.high:
            rank, bucket = queue.take()
            for done, i in enumerate(bucket, 1):
                if pair[i] != rank:
                    continue  # stale
                gone = after[i]
                end = after[i] = after[gone]
                before[end] = i
                ids[i], ids[gone], pair[i], pair[gone] = rank, -1, -1, -1
                lower = False
                if not edge[end] and (new := get(raw[i : after[end]])) is not None:
                    pair[i] = new
                    if new in buckets:
                        buckets[new].append(i)
                    else:
                        queue.open(new, [i])
                    lower |= new < rank
                if not edge[i]:
                    left = before[i]
                    if (new := get(raw[left:end])) is None:
                        pair[left] = -1
                    else:
                        pair[left] = new
                        if new in buckets:
                            buckets[new].append(left)
                        else:
                            queue.open(new, [left])
                        lower |= new < rank
                if lower and done < len(bucket):
                    queue.open(rank, bucket[done:])
                    break
        found = np.array(ids)
        live = found >= 0
        sizes = np.cumsum(live)[ends - 1] * 4 if len(ends) else []
        coded, at, out = found[live].astype("<u4").tobytes(), 0, []
        for to in sizes.tolist():
            out.append(coded[at:to])
            at = to
        return out

    def _new_ids(self, chunks: set[str]) -> dict[str, bytes]:
        """Ids of chunks that the younger memo lacks; short ones are remembered."""
        old = self.old_memo
        ids = {c: old[c] for c in chunks if c in old}
        parts = {c: self.findall(c) for c in chunks if c not in ids}
        # A chunk with several pre-tokens mostly is a known word with a punctuation mark.
        known = {p: self.memo.get(p) or old.get(p) for pieces in parts.values() if len(pieces) > 1 for p in pieces}
        new = {p for p, i in known.items() if i is None}
        new.update(c for c, pieces in parts.items() if len(pieces) == 1)
        coded = {p: p.encode() for p in new}
        whole = {p: self.ranks[c].to_bytes(4, "little") for p, c in coded.items() if c in self.ranks}
        merged = [p for p in new if p not in whole]
        for at in range(0, len(merged), MERGED_TOGETHER):
            part = merged[at : at + MERGED_TOGETHER]
            whole.update(zip(part, self.encode_pieces([coded[p] for p in part]), strict=True))
        known.update(whole)
        ids.update((c, known[c] if len(p) == 1 else b"".join([known[x] for x in p])) for c, p in parts.items())
        if len(self.memo) >= MEMO_ENTRIES // 2:
            self.old_memo, self.memo = self.memo, {}
        self.memo.update((c, i) for found in (whole, ids) for c, i in found.items() if len(c) <= MEMO_CHARS)
        return ids

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        chunks = [_CHUNK.findall(text) for text in texts]
        known = [list(map(self.memo.get, text)) for text in chunks]
        new = self._new_ids({c for text, ids in zip(chunks, known, strict=True) for c, i in zip(text, ids, strict=True) if i is None})
        return [b"".join([i or new[c] for c, i in zip(text, ids, strict=True)]) for text, ids in zip(chunks, known, strict=True)]

    def encode(self, text: str) -> bytes:
        return self.encode_batch([text])[0]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def decode_batch(self, ids: list[bytes]) -> list[bytes]:
        return [self.decode(i) for i in ids]


@lru_cache(maxsize=2)
def load_ranks(path: str, pattern: str = SPLIT_PATTERN) -> ByteBPE:
    """The tokenizer of a rank file: base64 of the token's bytes and its rank on each line."""
    with open(path, "rb") as lines:
        return ByteBPE({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}, pattern)


def _with_column(df: DataFrame, source: str, name: str, work: Callable[[], Callable[[list], list[bytes]]]) -> DataFrame:
    """``df`` with binary column ``name``: ``work()`` applied to slices of ``source``, null for null."""
    if name == source:
        raise ValueError("the new column needs a name of its own")
    df = df.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = work()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                values = part.column(source).to_pylist()
                made = iter(apply([v for v in values if v is not None]))
                column = pa.array([None if v is None else next(made) for v in values], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, name])

    return df.mapInArrow(run, schema_with(df, **{name: T.BinaryType()}))


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with column ``ids``: the text's token ids as little-endian unsigned 32-bit integers.

    Texts are encoded whole and without special tokens.  An empty text has no ids, a
    null text null ids; repeated rows repeat; an empty table stays empty; a column
    named like the new one is replaced.  ``ranks_path`` must be readable on every worker.
    """
    return _with_column(docs, text, ids, lambda: load_ranks(ranks_path, pattern).encode_batch)


def decode_ids(encoded: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with column ``decoded``: the bytes that the ids stand for, null for null ids."""
    return _with_column(encoded, ids, decoded, lambda: load_ranks(ranks_path).decode_batch)
