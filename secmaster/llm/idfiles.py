"""Token-id files with an index that finds any document's ids in constant time.

A folder holds ``shards/<n>.ids``, the raw ids of consecutive documents in ascending id
order, and ``index/<bucket>.npz``. Each index file covers the keys of one hash bucket by a minimal
perfect hash: a key tries one bit array after another until it owns a bit, and the rank
of that bit is its slot. Slots hold a fingerprint of the key, which exposes keys
that are not in the files, the shard, the offset there and the number of ids.
"""

from __future__ import annotations

import io
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from secmaster.llm.tables import open_folder, stored, whole_groups, with_part
from secmaster.llm.tokens import encoder

KEYS_PER_BUCKET = 500_000
_NULL_ID = 0x5DEECE66D1CE4E5B


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A bijection of 64-bit keys that scatters them, another for each seed."""
    x = keys + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) & 2**64 - 1)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def document_keys(ids: pa.Array, parts: pa.Array) -> np.ndarray:
    """A 64-bit key per (id, part); distinct ids never share one."""
    part = parts.to_numpy(zero_copy_only=False).astype(np.uint64)
    return ids.fill_null(_NULL_ID).to_numpy(zero_copy_only=False).view(np.uint64) ^ part * np.uint64(0xA24BAED4963EE407)


class PerfectHash:
    """Minimal perfect hash of distinct keys: each of n keys gets its own slot below n."""

    def __init__(self, levels: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = levels, sizes
        self.starts = np.cumsum(sizes) - sizes
        self.ranks = np.append(0, np.cumsum(np.bitwise_count(levels), dtype=np.int64))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, sizes = [], []
        while len(keys):
            size = -(-len(keys) * 3 // 2 // 64) * 64
            at = (_mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[at]]
        return cls(np.concatenate(levels or [np.zeros(0, "<u8")]), np.array(sizes, np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for some keys that were not built in; others get any slot."""
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (start, size) in enumerate(zip(self.starts, self.sizes)):
            at = start + (_mixed(keys[open_], level) % np.uint64(size)).astype(np.int64)
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            own = self.bits[word] >> bit & np.uint64(1) == 1
            below = self.bits[word[own]] & (np.uint64(1) << bit[own]) - np.uint64(1)
            out[open_[own]] = self.ranks[word[own]] + np.bitwise_count(below)
            open_ = open_[~own]
        return out


def _write(uri: str, chunks) -> None:
    """Write under another name first, so that a task that is run again leaves whole files only."""
    files, path = open_folder(uri)
    part = f"{path}.{uuid.uuid4().hex}"
    files.create_dir(posixpath.dirname(path), recursive=True)
    with files.open_output_stream(part) as out:
        for chunk in chunks:
            out.write(chunk)
    files.move(part, path)


def write_ids(documents: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
              end_id: int = 2) -> DataFrame:
    """Write the ids of all documents, each followed by ``end_id``, to ``folder`` and index them.

    ``tokenizer`` is the path of a tokenizer file on the driver. Ids take 32 bits, 16 where the
    vocabulary allows. Documents lie in ascending order of id, a null id first; rows of one
    id follow each other in order of text as its parts 0, 1, ... A null text is an empty one. Returns the index
    rows (id, part, bucket, shard, offset, length), one per document.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, places = encoder(definition.value), TaskContext.get().partitionId(), []
        kind = id_type(encode.tokenizer, end_id)
        end = end_id.to_bytes(4, "little")

        def payload() -> Iterator[bytes]:
            offset = 0
            for batch in batches:
                sizes = []
                for text in batch.column(2):
                    ids = encode(text.as_py() or b"") + end
                    sizes.append(len(ids) // 4)
                    yield np.frombuffer(ids, "<u4").astype(kind).tobytes()
                ends = offset + np.cumsum(sizes)
                places.append(pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(np.full(len(sizes), shard)), pa.array(ends - sizes),
                     pa.array(sizes, pa.int64())], names=["id", "part", "shard", "offset", "length"]))
                offset = int(ends[-1]) if len(ends) else offset

        _write(f"{folder}/shards/{shard:08d}.ids", payload())
        yield from places

    rows = with_part(documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")),
                     "id", "text", "part").select("id", "part", "text")
    written = stored(rows.repartitionByRange("id", "part").sortWithinPartitions("id", "part")
                     .mapInArrow(run, "id long, part long, shard long, offset long, length long"), "id-places")
    buckets = -(-written.count() // KEYS_PER_BUCKET) or 1
    written = written.withColumn("bucket", F.pmod(F.hash("id", "part"), F.lit(buckets)))
    return stored(written.repartition("bucket").sortWithinPartitions("bucket")
                  .mapInArrow(lambda batches: _write_index(batches, folder),
                              "id long, part long, bucket int, shard long, offset long, length long"), "id-index")


def id_type(tokenizer, end_id: int) -> str:
    return "<u2" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


def _write_index(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, ["bucket"]):
        bucket = table["bucket"].to_numpy()
        for number in np.unique(bucket):
            rows = table.slice(np.searchsorted(bucket, number), int((bucket == number).sum())).combine_chunks()
            keys = document_keys(rows["id"].chunk(0), rows["part"].chunk(0))
            hashed = PerfectHash.build(keys)
            order = np.argsort(hashed.slots(keys))
            out = io.BytesIO()
            np.savez(out, bits=hashed.bits, sizes=hashed.sizes, prints=_mixed(keys, 99)[order].astype("<u4"),
                     **{name: rows[name].to_numpy()[order] for name in ("shard", "offset", "length")})
            _write(f"{folder}/index/{number:08d}.npz", [out.getvalue()])
        yield from table.select(["id", "part", "bucket", "shard", "offset", "length"]).to_batches()


def find_ids(keys: DataFrame, folder: str) -> DataFrame:
    """Look up (id, part, bucket) in the index files: id, part, shard, offset, length; absent keys give no row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, index = None, None
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            for bucket in np.unique(buckets):
                if bucket != number:
                    files, path = open_folder(f"{folder}/index/{bucket:08d}.npz")
                    with files.open_input_file(path) as file:
                        index, number = dict(np.load(io.BytesIO(file.read()))), bucket
                    hashed = PerfectHash(index["bits"], index["sizes"])
                rows = batch.filter(pa.array(buckets == bucket))
                asked = document_keys(rows["id"], rows["part"])
                slots = hashed.slots(asked)
                found = (slots >= 0) & (index["prints"][slots] == _mixed(asked, 99).astype("<u4"))
                rows = rows.filter(pa.array(found))
                yield pa.RecordBatch.from_arrays([rows["id"], rows["part"], *(pa.array(index[c][slots[found]]) for c in ("shard", "offset", "length"))],
                                                 names=["id", "part", "shard", "offset", "length"])

    return (keys.select("id", "part", "bucket").repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, "id long, part long, shard long, offset long, length long"))


def read_ids(places: DataFrame, folder: str, item: str = "<u2", with_ids: bool = True) -> DataFrame:
    """Read the ids at ``places`` from the shards: id, part, shard, offset, length, ids_crc32 and ids.

    The checksum covers the ids as little-endian 32-bit integers, as which ``ids`` holds
    them (null unless ``with_ids``). ``item`` is the type of the ids in the files.
    """
    width = np.dtype(item).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, file = None, None
        for batch in batches:
            ids = []
            for shard, offset, length in zip(*(batch[c].to_pylist() for c in ("shard", "offset", "length"))):
                if shard != number:
                    files, path = open_folder(f"{folder}/shards/{shard:08d}.ids")
                    file, number = files.open_input_stream(path, buffer_size=1 << 20), shard
                    at = 0
                file.read((offset - at) * width)  # places of a shard come in order
                ids.append(np.frombuffer(file.read(length * width), item).astype("<u4").tobytes())
                at = offset + length
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([zlib.crc32(i) for i in ids], pa.int64()),
                 pa.array(ids if with_ids else [None] * len(ids), pa.binary())], names=[*batch.schema.names, "ids_crc32", "ids"])

    return (places.select("id", "part", "shard", "offset", "length").repartition("shard").sortWithinPartitions("shard", "offset")
            .mapInArrow(run, "id long, part long, shard long, offset long, length long, ids_crc32 long, ids binary"))


def with_start(read: DataFrame, index: DataFrame) -> DataFrame:
    """Add start, the number of ids in the files before each document."""
    shards = index.groupBy("shard").agg(F.sum("length").alias("n"))  # one row per file
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return read.join(shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")), "shard") \
        .withColumn("start", F.col("base") + F.col("offset")).drop("base")


def round_trip(spark: SparkSession, documents: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Write the ids of ``documents`` and report every document as read back through the index."""
    from tokenizers import Tokenizer
    index = write_ids(documents, folder, tokenizer)
    read = read_ids(find_ids(index, folder), folder, id_type(Tokenizer.from_file(tokenizer), 2), with_ids=False)
    return with_start(read, index).select(F.col("id").alias("doc_id"), "start", F.col("length").alias("n_tokens"), "ids_crc32", "part")
