"""Packing of tokenised documents into sequences of fixed capacity by minimum bin slack."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secmaster.llm.tokens import encoder

POOL = 2_048  # remainders held while windows are filled; more are packed as they come
MAX_SLACK = 16  # room that is left as it is; to fill more, a document is cut
SEQUENCE_SHIFT = 36  # a sequence id is the task's partition shifted by this, plus a running number


def fullest_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, out of ``counts``, whose sum comes closest to ``capacity`` from below.

    It always holds the largest length. Bit s of a bitset says that sum s can be
    reached; each length is added in runs of 1, 2, 4, ... copies, and the bitsets from
    before each addition lead back to the counts.
    """
    first = max(counts)
    target = capacity - first
    reach, steps, full = 1, [], (1 << target + 1) - 1
    for length in sorted(counts, reverse=True):
        left, run = min(counts[length] - (length == first), target // length), 1
        while left > 0 and not reach >> target & 1:
            run = min(run, left)
            steps.append((length, run, reach))
            reach |= reach << length * run & full
            left, run = left - run, run * 2
        if reach >> target & 1:
            break
    total = reach.bit_length() - 1
    chosen = {first: 1}
    for length, run, before in reversed(steps):
        if not before >> total & 1:
            total -= length * run
            chosen[length] = chosen.get(length, 0) + run
    return chosen


class _Packer:
    """Cuts full windows off long documents and fills others with what remains."""

    def __init__(self, capacity: int, partition: int):
        self.capacity, self.next = capacity, partition << SEQUENCE_SHIFT
        self.pool: dict[int, list] = {}
        self.held = 0

    def add(self, doc, ids: bytes) -> Iterator[tuple]:
        tokens, width = len(ids) // 4, 4 * self.capacity
        for start in range(0, tokens - self.capacity + 1, self.capacity):
            yield self._piece(doc, ids[4 * start:4 * start + width], start, tokens, 0)
            self.next += 1
        if rest := tokens % self.capacity:
            self.pool.setdefault(rest, []).append((doc, ids[-4 * rest:], tokens - rest, tokens))
            self.held += 1
        while self.held > POOL:
            yield from self.fill()

    def fill(self) -> Iterator[tuple]:
        offset = 0
        for length, count in fullest_window({n: len(p) for n, p in self.pool.items()}, self.capacity).items():
            for _ in range(count):
                yield self._piece(*self.pool[length].pop(), offset)
                offset += length
            self.held -= count
            if not self.pool[length]:
                del self.pool[length]
        if self.held and self.capacity - offset > MAX_SLACK:
            yield self._cut(self.capacity - offset, offset)
        self.next += 1

    def _cut(self, room: int, offset: int) -> tuple:
        """Fill the room that no whole remainder fits with the head of the longest one."""
        length = max(self.pool)
        doc, ids, start, tokens = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
        self.pool.setdefault(length - room, []).append((doc, ids[4 * room:], start + room, tokens))
        return self._piece(doc, ids[:4 * room], start, tokens, offset)

    def _piece(self, doc, ids: bytes, start: int, tokens: int, offset: int) -> tuple:
        return doc, start, len(ids) // 4, zlib.crc32(ids), tokens, self.next, offset, ids


def pack(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
         end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``id_col``, start (tokens of its document before it),
    length, ids_crc32, doc_tokens, sequence_id, offset (in the sequence, without gaps from 0)
    and ids, little-endian 32-bit integers (null unless ``with_ids``). Every token is in exactly one piece;
    documents are cut if they exceed ``capacity`` or no choice of whole ones fills a window. ``tokenizer`` is the path of a tokenizer file on
    the driver. Each task packs the documents it reads, so nothing is shuffled and only
    the last sequence of a task has much room left. A null text is an empty one; repeated rows and rows without
    an id are packed like others.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")
    columns = [("start", "long"), ("length", "long"), ("ids_crc32", "long"), ("doc_tokens", "long"),
               ("sequence_id", "long"), ("offset", "long"), ("ids", "binary")]
    schema = pa.schema([("id", pa.int64()), *((n, pa.binary() if n == "ids" else pa.int64()) for n, _ in columns)])

    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        values = [list(c) for c in zip(*pieces)] or [[] for _ in schema]
        if not with_ids:
            values[-1] = [None] * len(pieces)
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer, pieces = encoder(definition.value), _Packer(capacity, TaskContext.get().partitionId()), []
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                pieces += packer.add(doc, encode(text.as_py() or b"") + end)
                if len(pieces) >= 2_000:
                    yield rows(pieces)
                    pieces = []
        while packer.held:
            pieces += packer.fill()
        yield rows(pieces)

    return (documents.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
            .mapInArrow(run, "id long, " + ", ".join(f"{n} {t}" for n, t in columns)).withColumnRenamed("id", id_col))
