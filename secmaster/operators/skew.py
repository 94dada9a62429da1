"""Equi-joins that split hot keys across tasks.

A single issuer or instrument may hold a large share of all rows. Before
joining, the big side's rows per key are counted (a grouped count with
map-side combining, reading only the key columns). Keys above ``hot_rows``
get ``ceil(rows / hot_rows)`` salts. Their big-side rows
take a salt from a hash of the row, and the small side's rows for those keys
are repeated once per salt. The join then also matches the salt, so one hot
key is spread over many tasks. Cold keys keep salt 0 and join as usual. The
salt is a deterministic hash, so a recomputed task gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secmaster.session import reliable_checkpoint

# Big-side rows per key above which a key is split.
HOT_KEY_ROWS = 2_000_000
# Most hot keys that are broadcast to both sides; a longer list is stored and joined by key.
HOT_BROADCAST_ROWS = 100_000


def hot_keys(big: DataFrame, key: str, keys: Sequence[str] = (), hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``(*keys, _hot_key, _salts)`` for every key of ``big`` holding more than ``hot_rows`` rows."""
    counts = (big.filter(F.col(key).isNotNull()).groupBy(*keys, key).agg(F.count(F.lit(1)).alias("_rows"))
              .filter(F.col("_rows") > hot_rows))
    salts = F.ceil(F.col("_rows") / F.lit(hot_rows)).cast("int")
    return counts.select(*keys, F.col(key).alias("_hot_key"), salts.alias("_salts"))


def _with_salts(df: DataFrame, key: str, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """Add ``_salts`` (NULL for cold keys) from the hot-key table."""
    renamed = hot
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_h_{k}")
    cond = df[key] == renamed["_hot_key"]
    for k in keys:
        cond = cond & (df[k] == renamed[f"_h_{k}"])
    return df.join(renamed, cond, "left").drop("_hot_key", *[f"_h_{k}" for k in keys])


def split_hot_join(small: DataFrame, big: DataFrame, small_key: str, big_key: str, keys: Sequence[str] = (),
                   hot_rows: int = HOT_KEY_ROWS, broadcast_rows: int = HOT_BROADCAST_ROWS) -> DataFrame:
    """Inner join of ``small`` to ``big`` on ``small_key = big_key`` (and equal ``keys``), hot keys split.

    Without hot keys this is the plain join. Up to ``broadcast_rows`` hot keys
    are broadcast; more are joined to both sides by key.
    """
    found = hot_keys(big, big_key, keys, hot_rows)
    # One job finds the hot keys; at most broadcast_rows + 1 small rows come back.
    rows = found.limit(broadcast_rows + 1).collect()
    if not rows:
        return _plain(small, big, small_key, big_key, keys, "inner")
    hot = (F.broadcast(big.sparkSession.createDataFrame(rows, found.schema)) if len(rows) <= broadcast_rows
           else reliable_checkpoint(found))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    big_s = (_with_salts(big, big_key, keys, hot)
             .withColumn("_salt", F.when(F.col("_salts").isNotNull(), F.pmod(row_hash, F.col("_salts")))
                         .otherwise(F.lit(0)).cast("int"))
             .drop("_salts"))
    pieces: Column = F.when(F.col("_salts").isNotNull(), F.sequence(F.lit(0), F.col("_salts") - 1)).otherwise(
        F.array(F.lit(0)))
    small_s = _with_salts(small, small_key, keys, hot).withColumn("_salt", F.explode(pieces)).drop("_salts")
    joined = _plain(small_s, big_s, small_key, big_key, [*keys, "_salt"], "inner")
    return joined.drop("_salt")


def _plain(left: DataFrame, right: DataFrame, left_key: str, right_key: str, keys: Sequence[str],
           how: str) -> DataFrame:
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = left[left_key] == renamed[right_key]
    for k in keys:
        cond = cond & (left[k] == renamed[f"_r_{k}"])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
