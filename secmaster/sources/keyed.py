"""Tables with one row per key, kept up to date by merges that rewrite only what they touch.

Rows lie in buckets by a hash of their key. A merge writes the buckets that its rows fall
into to a new folder, and then an index, which names for every bucket the folder that holds
it now. Readers go by the newest index, so they see whole merges, and a merge costs as much
as the buckets it touches, not as much as the table. Nothing is overwritten or removed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secmaster.session import path_exists

BUCKETS = 64
_INDEX = "bucket int, folder string, buckets int, attempt bigint"


def _index(spark: SparkSession, table: str, before: int | None = None) -> list:
    """The newest index (older than merge ``before`` when given): one row per filled bucket."""
    root = f"{table}/index"
    if before is not None and path_exists(spark, f"{root}/merge={before - 1}/_SUCCESS"):
        rows = spark.read.schema(_INDEX).parquet(f"{root}/merge={before - 1}").collect()
    elif path_exists(spark, root):
        merges = spark.read.schema(f"{_INDEX}, merge bigint").parquet(root)
        if before is not None:
            merges = merges.where(F.col("merge") < before)
        newest = merges.agg(F.max("merge")).first()[0]
        rows = merges.where(F.col("merge") == newest).collect()
    else:
        rows = []
    last = max((row.attempt for row in rows), default=None)  # a repeated merge has an index for each attempt
    return [row for row in rows if row.attempt == last]


def _read(spark: SparkSession, table: str, index: list) -> DataFrame:
    return spark.read.parquet(*[f"{table}/rows/{row.folder}/_bucket={row.bucket}" for row in index])


def merge_rows(rows: DataFrame, table: str, keys: Sequence[str], merge: int, buckets: int = BUCKETS) -> None:
    """Put ``rows`` into the table: each replaces the row of its key, or is added.

    ``keys`` must identify ``rows`` and not be null. ``merge`` numbers the merges of a table upwards; repeating
    the last one gives the same table. ``buckets`` counts for a new table only; an existing one keeps its number.
    """
    spark, table = rows.sparkSession, table.rstrip("/")
    index = _index(spark, table, before=merge)
    buckets = index[0].buckets if index else buckets
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    touched = {row[0] for row in rows.select(bucket).distinct().collect()}
    held = [row for row in index if row.bucket in touched]
    merged = rows
    if held:
        merged = _read(spark, table, held).join(rows.select(*keys), list(keys), "left_anti").unionByName(rows)
    folder, attempt = f"{merge}-{uuid.uuid4().hex}", time.time_ns()
    if touched:
        (merged.withColumn("_bucket", bucket).hint("rebalance", "_bucket")
         .write.partitionBy("_bucket").parquet(f"{table}/rows/{folder}"))
    entries = [(row.bucket, row.folder, buckets, attempt) for row in index if row.bucket not in touched]
    entries += [(b, folder, buckets, attempt) for b in sorted(touched)]
    spark.createDataFrame(entries, _INDEX).coalesce(1).write.mode("append").parquet(f"{table}/index/merge={merge}")


def read_rows(spark: SparkSession, table: str) -> DataFrame | None:
    """The table as its last merge left it, or None while it has no rows."""
    table = table.rstrip("/")
    index = _index(spark, table)
    return _read(spark, table, index) if index else None
