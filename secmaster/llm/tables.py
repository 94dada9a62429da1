"""Helpers that the corpus operators share: row identity, Arrow text access, pointer files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secmaster.session import scratch_dir

SLICE_BYTES = 2 << 20


def with_part(documents: DataFrame, id_col: str, text_col: str, part: str = "_part") -> DataFrame:
    """Add ``part``, which tells rows of one id apart: 0, 1, ... in order of their text.

    Ids are unique in a sound table, so this costs one grouping of the id column and
    ``part`` is 0 throughout. Only rows of repeated (or null) ids are numbered.
    """
    repeated = documents.groupBy(id_col).count().where("count > 1").select(F.col(id_col).alias("_id"))
    if repeated.isEmpty():
        return documents.withColumn(part, F.lit(0).cast("long"))
    same = documents[id_col].eqNullSafe(F.col("_id"))
    order = Window.partitionBy(id_col).orderBy(text_col)
    again = documents.join(repeated, same, "left_semi").withColumn(part, F.row_number().over(order).cast("long") - 1)
    return documents.join(repeated, same, "left_anti").withColumn(part, F.lit(0).cast("long")).unionByName(again)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow binary column without nulls, and each value's offset, copying nothing."""
    wide = pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``limit`` bytes each; a longer text stands alone."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, min(end, rows)
        row = end


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], limit: int = 32 << 20) -> Iterator[pa.Table]:
    """Join batches that are sorted by ``keys`` to tables of about ``limit`` bytes that split no group."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > limit:
            table = pa.Table.from_batches(held).combine_chunks()
            same = pa.array(np.ones(len(table), bool))
            for key in keys:
                same = pc.and_(same, pc.equal(table[key], table[key][-1]))
            last = len(table) - int(pc.sum(same).as_py() or len(table))
            if last:
                yield table.slice(0, last).combine_chunks()
            held, size = table.slice(last).to_batches(), table.slice(last).nbytes
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def local_links(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position that each of ``size`` positions reaches by the links a-b."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def stored(df: DataFrame, label: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder as Parquet and read it from there.

    Files are written and read many rows at a time; ``file_rows`` limits the rows of a file where each holds megabytes.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", file_rows).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a URI or plain path, and the path in it."""
    return pafs.FileSystem.from_uri(uri) if ":/" in uri else (pafs.LocalFileSystem(), uri)


def once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add costly columns that are computed once per row, however often later columns refer to them.

    The optimizer would put their expressions in place of each reference, also inside
    lambdas, where they run per element. It doesn't do so through an outer generator.
    """
    row = F.explode_outer(F.array(F.struct(*(c.alias(name) for name, c in columns.items()))))
    return df.select("*", row.alias("_once")).select(*df.columns, "_once.*")
