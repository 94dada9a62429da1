"""Jobs that write ticker snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from secmaster.operators import tickers as T
from secmaster.session import scratch_dir
from secmaster.sources import catalog
from secmaster.sources.tables import read_extract_tables

# Build time stamped on snapshots written without an explicit one.
DEFAULT_RUN_TS = "2024-06-30 12:00:00"


def write_ticker_snapshot(spark: SparkSession, base_dir: str, work_dir: str, run_ts=DEFAULT_RUN_TS,
                          as_of=None, name: str = catalog.DEFAULT_SNAPSHOT_NAME) -> str:
    """Write the ticker table (as of ``as_of``, default ``run_ts``) as a new snapshot; return its path."""
    tickers = T.ticker_table_from(read_extract_tables(spark, base_dir), run_ts if as_of is None else as_of)
    return catalog.write_snapshot(tickers, work_dir, run_ts, name)


def snapshot_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fresh snapshot of the ticker table, read back from its folder."""
    path = write_ticker_snapshot(spark, base_dir, scratch_dir(spark, "snapshots"))
    return spark.read.parquet(path)
