"""Reading the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXTRACT_VIEWS = ["organization", "instrument", "quotes", "market_identifier", "source_name"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_extract_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The five extract tables of a folder, keyed by table name."""
    return {name: read_table(spark, base_dir, name) for name in EXTRACT_VIEWS}
