"""Web archives (WARC): writing pages, making single-stream files addressable, and reading records.

Some tools compress a whole archive as one gzip stream, so that reading one record means inflating
everything before it. ``normalise`` inflates such a file once, writes each record as a gzip
member of its own and puts an index of their offsets beside it (``<name>.index.json``, one line per record). Readers
then fetch any record by its offset, and Spark can split an archive between tasks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secmaster.llm.tables import open_folder, stored, with_part

FILE_BYTES = 1 << 30  # of records before compression; a larger record stands alone
CHUNK = 1 << 20
TASK_BYTES = 64 << 20  # of compressed records that one task reads
SPREAD = 16  # tasks that share the copies of one payload
DATE = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "path string, offset long, length long, record_id string, type string"
RECORD = ("record_id string, type string, uri string, refers_to string, payload_bytes long, payload_digest string, "
          "intact boolean, payload binary")


def _lines(first: str, fields: dict) -> bytes:
    """Header lines with their closing blank line; breaks within a value are percent-encoded, nulls left out."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first, *(v.replace("\r", "%0D").replace("\n", "%0A") for v in lines), "", ""]).encode()


def _record(page: dict, date: str) -> bytes:
    """A response with its page, or a revisit that only names the response with the same payload."""
    other = page["other"]
    http = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["size"]})
    block = http if other else http + page["body"]
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    head = _lines("WARC/1.1", {
        "WARC-Type": "revisit" if other else "response", "WARC-Record-ID": f"<{page['record']}>", "WARC-Date": date,
        "WARC-Target-URI": page["url"], "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Profile": SAME_PAYLOAD if other else None,
        "WARC-Refers-To": f"<{other}>" if other else None, "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)})
    return head + block + b"\r\n\r\n"


class _Output:
    """A file that gets its name when it is complete, so that a task run again leaves whole files only."""

    def __init__(self, uri: str):
        self.files, self.path = open_folder(uri)
        self.part, self.offset = f"{self.path}.{uuid.uuid4().hex}", 0
        self.files.create_dir(posixpath.dirname(self.path), recursive=True)
        self.stream = self.files.open_output_stream(self.part)

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.offset += len(data)

    def finish(self) -> None:
        self.stream.close()
        self.files.move(self.part, self.path)


def _gzip():
    return zlib.compressobj(6, zlib.DEFLATED, 31)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                   date: str = DATE, revisit_bytes: int = 0, one_stream: bool = False) -> DataFrame:
    """Write one record per page to archives in ``folder`` and return their paths and record counts.

    Of pages with the same payload of ``revisit_bytes`` or more, the one with the largest id is stored as
    a response and the others as revisits of it. Records are named ``urn:page:<id>``, with ``:<n>`` added
    for further rows of one id. A null body is an empty one; a null url is left out. ``one_stream`` compresses each file
    as a whole instead of record by record.
    """
    body = F.coalesce(F.col(f"`{body_col}`").cast("binary"), F.lit(b""))
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{url_col}`").alias("url"), body.alias("body"))
    rows = with_part(rows, "id", "body", "part").withColumns({"digest": F.sha1("body"), "size": F.octet_length("body")})
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("none")),
                    F.when(F.col("part") > 0, F.concat(F.lit(":"), "part")).otherwise(""))
    rows = rows.withColumn("record", name).withColumn("share", F.pmod(F.hash("record"), F.lit(SPREAD)))
    copies = (rows.where(F.col("size") >= revisit_bytes).groupBy("digest")
              .agg(F.max_by("record", F.struct("id", "part")).alias("kept"), F.count("*").alias("n")).where("n > 1")
              .select("digest", "kept", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("share")))
    other = F.when(F.col("kept") != F.col("record"), F.col("kept"))
    joined = (rows.join(copies, ["digest", "share"], "left").withColumn("other", other)
              .select("record", "url", "digest", "size", "other", F.when(other.isNull(), F.col("body")).alias("body")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, done, out = TaskContext.get().partitionId(), [], None

        def close() -> None:
            out.write(stream.flush())
            out.finish()
            done.append((target, records))

        for batch in batches:
            for row in range(len(batch)):
                record = _record({c: batch[c][row].as_py() for c in batch.schema.names}, date)
                if out and held + len(record) > FILE_BYTES:
                    close()
                    out = None
                if not out:
                    target, records, held = f"{folder}/{task:08d}-{len(done):05d}.warc.gz", 0, 0
                    out, stream = _Output(target), _gzip()
                elif not one_stream:
                    out.write(stream.flush())
                    stream = _gzip()
                out.write(stream.compress(record))
                records, held = records + 1, held + len(record)
        if out:
            close()
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())],
                                         names=["path", "records"])

    return stored(joined.mapInArrow(run, "path string, records long"), "archives")


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is skipped."""
    fields, name = {}, ""
    for line in head.decode("utf-8", "replace").splitlines()[1:]:
        if line[:1] in " \t":  # continues the line before
            fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _rewrite(source: str, target: str) -> tuple[int, str | None]:
    """Copy the records of one archive to members of their own; the number of whole records, and what stopped it."""
    files, path = open_folder(source)
    out, index, records, error = _Output(target), _Output(f"{target}.index.json"), 0, None
    with files.open_input_stream(path, compression=None, buffer_size=CHUNK) as raw:
        plain = gzip.GzipFile(fileobj=raw)
        try:
            while line := plain.readline():
                if not line.strip():
                    continue
                if not line.startswith(b"WARC/"):
                    raise ValueError("no record starts where one is due")
                head = [line]
                while head[-1].strip():
                    head.append(plain.readline())
                    if not head[-1]:
                        raise EOFError("the archive ends within a header")
                fields = _fields(b"".join(head))
                start, member, left = out.offset, _gzip(), int(fields["content-length"])
                pieces = [member.compress(b"".join(head))]
                while left:
                    data = plain.read(min(left, CHUNK))
                    if not data:
                        raise EOFError("the archive ends within a record")
                    pieces.append(member.compress(data))
                    left -= len(data)
                for piece in [*pieces, member.compress(b"\r\n\r\n"), member.flush()]:
                    out.write(piece)
                row = {"path": target, "offset": start, "length": out.offset - start,
                       "record_id": fields.get("warc-record-id", "").strip("<>"), "type": fields.get("warc-type")}
                index.write(json.dumps(row).encode() + b"\n")
                records += 1
        except (OSError, EOFError, ValueError, KeyError, zlib.error) as problem:
            error = f"{type(problem).__name__}: {problem}"
    out.finish()
    index.finish()
    return records, error


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite the gzip archives at ``path`` into ``folder`` with one member per record and an index beside each.

    Returns path, target, records and error. Of a damaged archive, the whole records before the damage
    are kept. Archives of one name in different folders get different targets. Each file is read once as a stream; only
    a record's compressed form is held in memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                parent, name = posixpath.split(path)
                target = f"{folder}/{hashlib.sha1(parent.encode()).hexdigest()[:12]}-{name}"
                records, error = _rewrite(path, target)
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(
                    (path, target, records, error), (pa.string(), pa.string(), pa.int64(), pa.string()))], names=["path", "target", "records", "error"])

    paths = stored(archives.select("path").where("path IS NOT NULL").distinct(), "archive-paths")
    return stored(paths.repartition(paths.count() or 1).mapInArrow(run, "path string, target string, records long, error string"), "normalised")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all normalised archives in ``folder``: path, offset, length, record_id and type."""
    return spark.read.schema(INDEX).option("pathGlobFilter", "*.index.json").json(folder)


def _read_member(data: bytes, with_payload: bool) -> tuple:
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = _fields(head)
    payload = block[:int(fields["content-length"])]
    kind, size = fields.get("warc-type"), None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _fields(http).get("content-length")
    named = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    ids = [fields[f].strip("<>") if f in fields else None for f in ("warc-record-id", "warc-refers-to")]
    if kind == "revisit":
        return ids[0], kind, fields.get("warc-target-uri"), ids[1], size and int(size), named, None, None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (ids[0], kind, fields.get("warc-target-uri"), ids[1], len(payload), digest, named in (None, digest),
            payload if with_payload else None)


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Fetch the records that ``index`` names (all of ``read_index``, or any choice of its rows).

    Size and digest are those of the payload as read; ``intact`` tells whether the digest is the one in the
    header. A revisit has no payload of its own: it gives the size and digest of the payload it repeats, and
    ``refers_to`` names the response that holds it.
    """
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, rows, held = None, [], 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[] for _ in schema]
            return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for path, offset, length in zip(*(batch[c].to_pylist() for c in ("path", "offset", "length"))):
                if path != opened:
                    files, inner = open_folder(path)
                    file, opened = files.open_input_file(inner), path
                file.seek(offset)
                rows.append(_read_member(file.read(length), with_payload))
                held += len(rows[-1][-1] or b"") + 200
                if held > 16 << 20:
                    yield batch_of(rows)
                    rows, held = [], 0
        yield batch_of(rows)

    places = index.select("path", "offset", "length")
    tasks = (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1  # the places are few bytes, what they name is not
    return places.repartitionByRange(tasks, "path", "offset").sortWithinPartitions("path", "offset").mapInArrow(run, RECORD)
