"""Landing folders on a file system: listing, staging copies and expanding archives.

Work is spread over executors with ``mapInPandas``: a DataFrame of folders
(or files) is repartitioned and each task lists, copies or unpacks its share
through ``pyarrow.fs``, so zero-byte ready markers are seen and no file
passes through the driver. Copies and unpacked members are written under a
temporary name and renamed, so a retried task leaves complete files only.
Results are checkpointed so the side effects run once per call.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from secmaster.session import checkpoint_dir, reliable_checkpoint

LISTING = "folder string, name string, path string, size bigint, modified timestamp"
_COPIES = "source string, target string, bytes bigint, ok boolean"
_MEMBERS = "archive string, member string, path string, bytes bigint, error string"
_CHUNK = 1 << 20


def _fs_and_path(uri: str):
    from pyarrow import fs as pafs
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri


def _list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs as pafs
    for pdf in batches:
        rows = []
        for folder in pdf["folder"]:
            filesystem, path = _fs_and_path(folder)
            for info in filesystem.get_file_info(pafs.FileSelector(path, recursive=False, allow_not_found=True)):
                if info.type == pafs.FileType.File:
                    rows.append((folder, info.base_name, posixpath.join(folder, info.base_name), info.size,
                                 pd.Timestamp(info.mtime) if info.mtime is not None else None))
        yield pd.DataFrame(rows, columns=["folder", "name", "path", "size", "modified"])


def list_landing(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """One row per file directly inside each folder (not recursive), zero-byte files included."""
    frame = spark.createDataFrame([(f,) for f in folders], "folder string")
    frame = frame.repartition(max(1, min(len(folders), spark.sparkContext.defaultParallelism)), "folder")
    return frame.mapInPandas(_list_folders, LISTING)


def _copy_stream(src_fs, src: str, dst_fs, dst: str) -> int:
    tmp = f"{dst}.tmp-{uuid.uuid4().hex}"
    copied = 0
    with src_fs.open_input_stream(src) as reader, dst_fs.open_output_stream(tmp) as writer:
        while True:
            chunk = reader.read(_CHUNK)
            if not chunk:
                break
            writer.write(chunk)
            copied += len(chunk)
    dst_fs.move(tmp, dst)
    return copied


def _stage(work_dir: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dst_fs, dst_root = _fs_and_path(work_dir)
        dst_fs.create_dir(dst_root, recursive=True)
        for pdf in batches:
            rows = []
            for source, name in zip(pdf["path"], pdf["name"]):
                target = posixpath.join(work_dir, name)
                try:
                    src_fs, src = _fs_and_path(source)
                    copy = posixpath.join(dst_root, name)
                    dst_fs.create_dir(posixpath.dirname(copy), recursive=True)
                    copied = _copy_stream(src_fs, src, dst_fs, copy)
                    rows.append((source, target, copied, True))
                except OSError:
                    rows.append((source, target, 0, False))
            yield pd.DataFrame(rows, columns=["source", "target", "bytes", "ok"])
    return run


def _tasks(paths: DataFrame) -> int:
    """Tasks for work on files: stated, as a list of paths is small and would be merged into one."""
    return max(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), paths.sparkSession.sparkContext.defaultParallelism)


def stage_files(files: DataFrame, work_dir: str) -> DataFrame:
    """Copy each file ``(path, name)`` byte for byte to ``work_dir/name`` and report the copy.

    A name may hold folders, which keeps files of the same name apart. Folders
    are created if absent and existing targets are overwritten; an unreadable source gives ``ok`` false and 0 bytes.
    """
    checkpoint_dir(files.sparkSession)
    spread = files.select("path", "name").repartition(_tasks(files), "path")
    return reliable_checkpoint(spread.mapInPandas(_stage(work_dir), _COPIES))


def without_missing(paths: DataFrame) -> DataFrame:
    """Rows of ``paths`` (with a column ``path``) less those whose file or folder does not exist.

    Executors look the paths up. Paths in a store that only Spark's readers can open are kept.
    """
    default = paths.sparkSession.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"

    def found(path: str) -> bool:
        from pyarrow import fs as pafs
        try:
            if ":/" in path:
                filesystem, path = pafs.FileSystem.from_uri(path)
            elif default.startswith("file:"):
                filesystem = pafs.LocalFileSystem()
            else:
                filesystem, path = pafs.FileSystem.from_uri(default.rstrip("/") + path)
            return filesystem.get_file_info(path).type != pafs.FileType.NotFound
        except (OSError, ValueError):
            return True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([found(path) for path in batch["path"].to_pylist()], pa.bool_()))

    return paths.repartition(_tasks(paths), "path").mapInArrow(run, paths.schema)


def _safe_member(name: str) -> bool:
    parts = name.replace("\\", "/").split("/")
    return not (name.startswith("/") or name.startswith("\\") or ".." in parts or (len(name) > 1 and name[1] == ":"))


def _expand_one(archive: str, work_dir: str, dst_fs, dst_root: str) -> list[tuple]:
    """Unpack one archive under temporary names; its members get their own only when all are sound."""
    rejected, unpacked = [], []
    try:
        src_fs, src = _fs_and_path(archive)
        with src_fs.open_input_file(src) as handle, zipfile.ZipFile(handle) as zf:
            for info in zf.infolist():
                if info.is_dir():
                    continue
                if not _safe_member(info.filename):
                    rejected.append((archive, info.filename, None, None, "rejected member name"))
                    continue
                target = posixpath.join(dst_root, info.filename)
                dst_fs.create_dir(posixpath.dirname(target), recursive=True)
                tmp = f"{target}.tmp-{uuid.uuid4().hex}"
                unpacked.append((info.filename, tmp, target, info.file_size))
                with zf.open(info) as member, dst_fs.open_output_stream(tmp) as out:
                    while chunk := member.read(_CHUNK):
                        out.write(chunk)
    except (OSError, ValueError, RuntimeError, NotImplementedError, EOFError, zipfile.BadZipFile, zlib.error) as err:
        from pyarrow import fs as pafs
        for _, tmp, _, _ in unpacked:
            if dst_fs.get_file_info(tmp).type == pafs.FileType.File:
                dst_fs.delete_file(tmp)
        return [(archive, None, None, None, f"corrupt archive: {err}")]
    for _, tmp, target, _ in unpacked:
        dst_fs.move(tmp, target)
    return rejected + [(archive, name, posixpath.join(work_dir, name), size, None) for name, _, _, size in unpacked]


def _expand(work_dir: str, apart: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dst_fs, dst_root = _fs_and_path(work_dir)
        dst_fs.create_dir(dst_root, recursive=True)
        for pdf in batches:
            rows = []
            for archive in pdf["archive"]:
                own = f"/{hashlib.sha256(archive.encode()).hexdigest()}" if apart else ""
                rows += _expand_one(archive, work_dir + own, dst_fs, dst_root + own)
            yield pd.DataFrame(rows, columns=["archive", "member", "path", "bytes", "error"])
    return run


def expand_archives(archives: DataFrame, work_dir: str, apart: bool = False) -> tuple[DataFrame, DataFrame]:
    """Unpack every member of each ZIP ``archive`` into ``work_dir``.

    Returns ``(members, problems)``: members ``(archive, member, path,
    bytes)`` with uncompressed sizes, and rejected member names or corrupt
    archives ``(archive, member, error)``. A name that is absolute or
    contains ``..`` is never written; earlier copies are overwritten. With ``apart``, each archive's members get a
    folder of their own, so that archives may hold members of the same name.
    """
    checkpoint_dir(archives.sparkSession)
    spread = archives.select("archive").repartition(_tasks(archives), "archive")
    result = reliable_checkpoint(spread.mapInPandas(_expand(work_dir, apart), _MEMBERS))
    members = result.filter(F.col("error").isNull()).select("archive", "member", "path", "bytes")
    problems = result.filter(F.col("error").isNotNull()).select("archive", "member", "error")
    return members, problems


def _local_path(col):
    return F.regexp_replace(col, r"^file:/*", "/")


def _read_path():
    """Path of the file a row was read from; the metadata column has it URL-encoded."""
    return _local_path(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))))


def read_extract_files(spark: SparkSession, members: DataFrame) -> DataFrame:
    """Lines ``(archive, member, line_no, value)`` of expanded extract files.

    Files are read with Spark's text reader, split across tasks. Line numbers
    are rebuilt without gathering a file in one task: lines are counted per
    file split, a window over the (few) splits of each file gives each
    split's first line number, and a window bounded by the split numbers
    its lines.
    """
    paths = [r["path"] for r in members.select("path").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], "archive string, member string, line_no bigint, value string")
    return _numbered_lines(spark.read.text(paths), members)


def read_extract_folder(spark: SparkSession, members: DataFrame, folder: str) -> DataFrame:
    """Like :func:`read_extract_files`, for any number of ``members`` that were all expanded into ``folder``."""
    return _numbered_lines(spark.read.option("recursiveFileLookup", True).text(folder), members)


def _numbered_lines(text: DataFrame, members: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    text = text.select(
        "value", _read_path().alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_pos"))
    blocks = text.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("_file", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("_file", "_block").orderBy("_pos"))
    numbered = text.join(starts, ["_file", "_block"]).withColumn("line_no", F.col("_first") + within)
    names = members.select("archive", "member", _local_path(F.col("path")).alias("_file"))
    return numbered.join(names, "_file").select("archive", "member", F.col("line_no").cast("bigint"), "value")


def read_bcp_files(spark: SparkSession, paths: Sequence[str], framing: str = "lines") -> DataFrame:
    """Normalised records ``(file, record)`` of bulk-copy files.

    ``framing="lines"`` reads line by line (a line end also ends a record)
    and splits each line at the row terminator after turning field
    separators into U+0001. ``framing="terminator"`` lets the text reader
    split at the terminator itself, for very large files without line breaks
    or with line breaks inside fields; the line break that usually follows
    each terminator is stripped. With that framing a field whose whole value
    is ``!`` ends a record early, because ``|^|!|^|`` contains the
    terminator, so ``"lines"`` is the default.
    """
    from secmaster.functions.bcp import ROW_TERMINATOR, normalise_line, records_of_line
    file_col = _read_path().alias("file")
    if framing == "lines":
        text = spark.read.text(list(paths)).select(file_col, "value")
        return text.select("file", F.explode(records_of_line(F.col("value"))).alias("record"))
    if framing == "terminator":
        text = spark.read.option("lineSep", ROW_TERMINATOR).text(list(paths)).select(file_col, "value")
        record = normalise_line(F.regexp_replace(F.col("value"), r"^[\r\n]+", ""))
        return text.select("file", record.alias("record")).filter(F.col("record") != "")
    raise ValueError(f"unknown framing: {framing}")


def write_empty_tables(folders: DataFrame, schema: StructType) -> None:
    """Put a Parquet file without rows into each folder ``path`` that holds none, so that it can be read as a table."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs
        for pdf in batches:
            for folder in pdf["path"]:
                filesystem, path = _fs_and_path(folder)
                held = filesystem.get_file_info(pafs.FileSelector(path, allow_not_found=True))
                if not any(info.base_name.endswith(".parquet") for info in held):
                    filesystem.create_dir(path, recursive=True)
                    pq.write_table(arrow.empty_table(), f"{path}/part-empty.parquet", filesystem=filesystem)
            yield pdf.iloc[:0]

    folders.select("path").repartition(_tasks(folders), "path").mapInPandas(run, "path string").count()
