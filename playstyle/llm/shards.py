"""Token-id shards: one zstandard frame for each document, with a seek table at the end.

A shard is

* one zstandard frame for each document, holding its ids as little-endian integers,
* a skippable frame with the documents' ids (8 bytes each),
* a seek table in the public seekable zstandard format: each frame's compressed size,
  decompressed size and checksum, their number and a magic number.

Any zstandard tool can decompress a shard as a whole, and a reader that wants a few
documents fetches the tables and then only those documents' frames.
"""

from __future__ import annotations

import os
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKIPPABLE = 0x184D2A5E
DOC_TABLE = 0x184D2A50
SEEKABLE = 0x8F92EAB1
#: The seek table's flag byte: frames carry checksums.
CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
#: Stands for a null document id.
NO_ID = -(1 << 63)


def _checksum(ids: bytes) -> int:
    return xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF


def write_shard(out, docs: Iterable[tuple[int | None, bytes]], level: int = 3) -> tuple[int, int]:
    """Write (document id, ids) to the open file ``out``; returns the numbers of documents and bytes of ids."""
    pack = zstandard.ZstdCompressor(level=level).compress
    names, entries, total = [], [], 0
    for name, ids in docs:
        frame = pack(ids)
        out.write(frame)
        names.append(NO_ID if name is None else name)
        entries.append((len(frame), len(ids), _checksum(ids)))
        total += len(ids)
    table = np.array(names, "<i8").tobytes()
    out.write(struct.pack("<II", DOC_TABLE, len(table)) + table)
    # The document table is a frame of its own that decompresses to nothing.
    entries.append((len(table) + 8, 0, _checksum(b"")))
    seek = np.array(entries, ENTRY).tobytes()
    out.write(struct.pack("<II", SKIPPABLE, len(seek) + 9) + seek + struct.pack("<IBI", len(entries), CHECKSUMS, SEEKABLE))
    return len(names), total


class Shard:
    """Random access to the documents of a shard opened for reading."""

    def __init__(self, file):
        self.file, size = file, file.size()
        n, flags, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != SEEKABLE or flags != CHECKSUMS:
            raise ValueError("this is no seekable shard with checksums")
        start = size - 9 - n * ENTRY.itemsize
        self.entries = np.frombuffer(self._at(start, n * ENTRY.itemsize), ENTRY)
        self.offsets = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.doc_ids = np.frombuffer(self._at(int(self.offsets[n - 1]) + 8, (n - 1) * 8), "<i8")
        self.unpack = zstandard.ZstdDecompressor().decompress

    def _at(self, start: int, length: int) -> bytes:
        self.file.seek(start)
        return self.file.read(length)

    def __len__(self) -> int:
        return len(self.doc_ids)

    def read(self, i: int) -> bytes:
        """Ids of the ``i``-th document, checked against its checksum; no other frame is read."""
        ids = self.unpack(self._at(int(self.offsets[i]), int(self.entries["packed"][i])))
        if len(ids) != self.entries["size"][i] or _checksum(ids) != self.entries["checksum"][i]:
            raise ValueError(f"frame {i} is damaged")
        return ids


class WordTokenizer:
    """A tokenizer of the tokenizers library that remembers the ids of words.

    The tokenizer must drop white space and treat the words between it separately,
    as those with word ends do.  Then a text's ids are its words' ids in a row, and
    the library only sees words that this worker has not met lately.
    """

    memo_entries = 1 << 20
    memo_chars = 64

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # Spark runs a task on each core; threads of the library's own would only wait for one.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Two generations: what is still in use moves from the old one to the new one.
        self.memo: dict[str, bytes] = {}
        self.old_memo: dict[str, bytes] = {}

    @staticmethod
    def _parts(word: str) -> tuple[str, str]:
        """(stem, mark) with the ids of ``word`` in a row, so that few stems have to be encoded.

        A mark after letters and digits is a token of its own, and the tokenizer ignores
        the case of ASCII letters.  Some letters become a letter and an accent when they
        are normalized; a mark after those belongs to the accent and stays.
        """
        stem, mark = word[:-1], word[-1:]
        if mark not in (".", ",") or not (stem if stem.isascii() else unicodedata.normalize("NFC", stem).lower()).isalnum():
            stem, mark = word, ""
        return stem.lower() if stem.isascii() else stem, mark

    def _new_ids(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words that the younger memo lacks; short ones are remembered."""
        young, old = self.memo, self.old_memo
        ids = {w: old[w] for w in words if w in old}
        parts = {w: self._parts(w) for w in words if w not in ids}
        stems = {x: young.get(x, old.get(x)) for pair in parts.values() for x in pair}
        new = [x for x, known in stems.items() if known is None]
        coded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        stems.update((x, np.array(e.ids, "<u4").tobytes()) for x, e in zip(new, coded, strict=True))
        ids.update((w, stems[stem] + stems[mark]) for w, (stem, mark) in parts.items())
        if len(young) >= self.memo_entries // 2:
            self.old_memo, self.memo = young, {}
        self.memo.update((w, i) for found in (stems, ids) for w, i in found.items() if len(w) <= self.memo_chars)
        return ids

    def encode_batch(self, texts: list[str], end: int) -> list[bytes]:
        """Ids of each text, then ``end``, as little-endian unsigned 32-bit integers."""
        words = [text.replace("\n", " ").split(" ") for text in texts]
        known = [list(map(self.memo.get, text)) for text in words]
        new = self._new_ids({w for text, ids in zip(words, known, strict=True) for w, i in zip(text, ids, strict=True) if i is None})
        last = struct.pack("<I", end)
        return [b"".join([new[w] if i is None else i for w, i in zip(text, ids, strict=True)]) + last for text, ids in zip(words, known, strict=True)]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _batches(batch: pa.RecordBatch, chars: int = 1 << 22) -> Iterator[tuple[list, list[str]]]:
    """Slices (document ids, texts) of about ``chars`` characters."""
    names, texts, size = [], [], 0
    for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
        names.append(name)
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= chars:
            yield names, texts
            names, texts, size = [], [], 0
    if names:
        yield names, texts


def write_token_shards(docs: DataFrame, folder: str, tokenizer_path: str, end: int = 2) -> list[tuple[int, int, int]]:
    """Encode ``docs`` (doc_id, text) into shards under ``folder``, in ascending order of doc_id.

    ``folder`` is a path or URI that every worker can write to.  Returns (shard
    number, documents, ids) for each shard in order: a few numbers for each file.

    A retried task writes its shard under another temporary name and then moves it
    to the shard's own, so a lost executor leaves no half-written shard.  Null texts
    count as empty and have only the end id; null document ids come first; repeated
    ids keep rows of their own, in the order of their texts; further columns are
    ignored; an empty table gives no shards.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, tokenizer = TaskContext.get(), _tokenizer(tokenizer_path)
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return

        def encoded() -> Iterator[tuple[int | None, bytes]]:
            for batch in chain([first], batches):
                for names, texts in _batches(batch):
                    yield from zip(names, tokenizer.encode_batch(texts, end), strict=True)

        fs, path = pafs.FileSystem.from_uri(folder)
        fs.create_dir(path, recursive=True)
        number = context.partitionId()
        draft = f"{path}/.{shard_name(number)}.{context.taskAttemptId()}"
        with fs.open_output_stream(draft) as out:
            n_docs, size = write_shard(out, encoded())
        fs.move(draft, f"{path}/{shard_name(number)}")
        yield pa.RecordBatch.from_pydict({"shard": [number], "docs": [n_docs], "ids": [size // 4]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = ordered.mapInArrow(write, "shard long, docs long, ids long").collect()
    return sorted((r["shard"], r["docs"], r["ids"]) for r in written)


def shard_name(number: int) -> str:
    return f"shard-{number:06d}.zst"


def read_token_shards(spark: SparkSession, folder: str, shards: list[tuple[int, int, int]]) -> DataFrame:
    """(doc_id, start, ids) of every document in the shards; ``start`` counts the ids of all documents before it."""
    starts, total = [], 0
    for number, _, ids in shards:
        starts.append((number, total))
        total += ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for at in batch.column(0).to_pylist():
                number, start = starts[at]
                with fs.open_input_file(f"{path}/{shard_name(number)}") as file:
                    yield from _documents(Shard(file), start)

    n = len(shards)
    return spark.range(0, n, 1, max(n, 1)).mapInArrow(read, "doc_id long, start long, ids binary")


def _documents(shard: Shard, start: int, bytes_per_batch: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    names: list[int | None] = []
    starts: list[int] = []
    ids: list[bytes] = []
    held = 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    for i, name in enumerate(shard.doc_ids.tolist()):
        data = shard.read(i)
        names.append(None if name == NO_ID else name)
        starts.append(start)
        ids.append(data)
        start, held = start + len(data) // 4, held + len(data)
        if held >= bytes_per_batch:
            yield batch()
            names, starts, ids, held = [], [], [], 0
    if names:
        yield batch()
