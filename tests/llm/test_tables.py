"""Helpers that the corpus operators share."""

from __future__ import annotations

import pyarrow.parquet as pq

from secmaster.llm.tables import stored


def test_stored_files_hold_no_more_rows_than_asked(spark):
    rows = stored(spark.range(50).repartition(2), "rows", file_rows=7)
    sizes = [pq.ParquetFile(path.removeprefix("file://")).metadata.num_rows for path in rows.inputFiles()]
    assert max(sizes) <= 7 and sum(sizes) == 50
    assert sorted(r.id for r in rows.collect()) == list(range(50))
    assert len(stored(spark.range(50).coalesce(1), "rows").inputFiles()) == 1
