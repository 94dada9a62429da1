"""Snapshots of the ticker table and the catalog table that publishes one of them.

A snapshot is a Parquet folder ``<work_dir>/<name>-<yyyyMMdd-HHmmss>.parquet``;
earlier snapshots stay. The published table is an external, unpartitioned
table over one snapshot, switched to a newer one by changing its location,
so no data is copied.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from secmaster import schemas
from secmaster.functions.time import stamp

DEFAULT_SNAPSHOT_NAME = "TICKERDATA"

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class InvalidSnapshotPath(ValueError):
    """A snapshot path that cannot be published."""


def snapshot_path(work_dir: str, run_ts, name: str = DEFAULT_SNAPSHOT_NAME) -> str:
    """``<work_dir>/<name>-<yyyyMMdd-HHmmss of run_ts>.parquet``."""
    return f"{work_dir.rstrip('/')}/{name}-{stamp(run_ts)}.parquet"


def _same_columns(actual: T.StructType, expected: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in actual.fields] == [(f.name, f.dataType) for f in expected.fields]


def write_snapshot(df: DataFrame, work_dir: str, run_ts, name: str = DEFAULT_SNAPSHOT_NAME,
                   expected: T.StructType = schemas.TICKER_SCHEMA) -> str:
    """Write ``df`` as a new snapshot folder and return its path.

    Only that folder is replaced; other snapshots in ``work_dir`` are left
    alone. The written schema is checked against ``expected``.
    """
    path = snapshot_path(work_dir, run_ts, name)
    df.write.mode("overwrite").parquet(path)
    written = df.sparkSession.read.parquet(path).schema
    if not _same_columns(written, expected):
        raise ValueError(f"snapshot schema {written.simpleString()} differs from {expected.simpleString()}")
    return path


def query_snapshot(spark: SparkSession, path: str, view: str, sql: str) -> DataFrame:
    """Register a snapshot as a temporary view and run an ad hoc SQL question over it."""
    spark.read.parquet(path).createOrReplaceTempView(view)
    return spark.sql(sql)


def _qualified(db: str, table: str) -> str:
    for part in (db, table):
        if not _IDENTIFIER.match(part):
            raise ValueError(f"not a plain identifier: {part!r}")
    return f"`{db}`.`{table}`"


def validate_snapshot(spark: SparkSession, path: str,
                      expected: T.StructType = schemas.TICKER_SCHEMA) -> None:
    """Reject a path that contains a quote, does not exist or has another schema.

    Runs before any catalog change.
    """
    if "'" in path or '"' in path or "`" in path:
        raise InvalidSnapshotPath(f"path contains a quote character: {path!r}")
    try:
        actual = spark.read.parquet(path).schema
    except Exception as err:
        raise InvalidSnapshotPath(f"snapshot does not exist or cannot be read: {path!r}") from err
    if not _same_columns(actual, expected):
        raise InvalidSnapshotPath(f"snapshot {path!r} has schema {actual.simpleString()}")


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def publish_table(spark: SparkSession, db: str, table: str, path: str, db_location: str | None = None,
                  comment: str = schemas.TICKER_TABLE_COMMENT) -> str:
    """Create the database and the external table over ``path``, each only if absent.

    Publishing again with the same path changes nothing. Returns the table name.
    """
    validate_snapshot(spark, path)
    name = _qualified(db, table)
    location = f" LOCATION '{db_location}'" if db_location and "'" not in db_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{location}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns(schemas.TICKER_SCHEMA)}) USING parquet "
              f"COMMENT '{comment}' LOCATION '{path}'")
    return f"{db}.{table}"


def table_location(spark: SparkSession, db: str, table: str) -> str | None:
    """Current location of a table, or None when it does not exist."""
    name = _qualified(db, table)
    if not spark.catalog.tableExists(f"{db}.{table}"):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def repoint_table(spark: SparkSession, db: str, table: str, path: str) -> str:
    """Switch the published table to another snapshot without copying data.

    Path and schema are validated first; cached metadata is refreshed so
    readers in this session see the new snapshot.
    """
    validate_snapshot(spark, path)
    name = f"{db}.{table}"
    spark.sql(f"ALTER TABLE {_qualified(db, table)} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return name


def drop_table(spark: SparkSession, db: str, table: str) -> None:
    """Drop the published table if it exists; an external table's files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {_qualified(db, table)}")


def replace_table(spark: SparkSession, db: str, table: str, path: str, db_location: str | None = None) -> str:
    """Drop the table if it exists and create it again over ``path``; data files stay.

    An invalid path fails before the drop.
    """
    validate_snapshot(spark, path)
    drop_table(spark, db, table)
    return publish_table(spark, db, table, path, db_location)
