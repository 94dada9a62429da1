"""Running maxima over long ordered sequences without one task per sequence.

A topic partition, or the whole stream of announcements, can hold a large
share of all records, so a window over the full sequence would put it in a
single task. The sequence is cut into blocks instead: each block's maximum is
aggregated, a window over the (few) block summaries carries the maximum of
all earlier blocks, and a window bounded by the block finishes the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_before(df: DataFrame, value: str, partition_by: Sequence[str], block: Column,
               order_by: Sequence[str], out: str = "max_before") -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows strictly earlier in ``order_by``.

    Rows are ordered within ``partition_by``; ``block`` must be a coarse,
    non-decreasing function of the order (for example ``offset div n`` or the
    day of a timestamp). NULL when there is no earlier row.
    """
    keys = list(partition_by)
    blocked = df.withColumn("_block", block)
    summaries = blocked.groupBy(*keys, "_block").agg(F.max(value).alias("_block_max"))
    carry_window = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = summaries.select(*keys, "_block", F.max("_block_max").over(carry_window).alias("_carry"))
    within_window = (Window.partitionBy(*keys, "_block").orderBy(*order_by)
                     .rowsBetween(Window.unboundedPreceding, -1))
    joined = blocked.join(carried, [*keys, "_block"], "inner")
    within = F.max(value).over(within_window)
    best = F.greatest(within, F.col("_carry"))
    return joined.withColumn(out, best).drop("_block", "_carry")
