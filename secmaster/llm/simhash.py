"""Near-duplicate documents by SimHash fingerprints and a table of pivot distances.

Fingerprints that differ in at most ``max_bits`` bits agree in one of ``max_bits`` + 1
blocks of bits, and the other bits again agree in one block of theirs. Distinct fingerprints
are therefore compared only where such a pair of blocks is equal. There, a table
holds each fingerprint's Hamming distance to many reference fingerprints. By the
triangle inequality, two fingerprints cannot be closer than the largest difference
between their rows of the table, which discards most pairs; the survivors are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secmaster.llm.graph import connected_components
from secmaster.llm.tables import local_links, stored, whole_groups, with_part

PIVOTS = np.random.default_rng(11).integers(-2**63, 2**63, 16).view(np.uint64)
_LINES = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of the word shingles of ``text``, A-Z in lower case; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    spans = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _LINES):
        bits = np.unpackbits(hashes[i:i + _LINES].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fp) per row; fp is the fingerprint as a signed long. A null text has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], names=["id", "fp"])

    return documents.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(run, "id long, fp long")


def _block_masks(max_bits: int) -> list[int]:
    """Masks of which one at least covers only equal bits of any two fingerprints within ``max_bits``."""
    masks = []
    for block in np.array_split(np.arange(64), max_bits + 1):
        rest = np.setdiff1d(np.arange(64), block)
        masks += [sum(1 << int(i) for i in (*block, *inner)) for inner in np.array_split(rest, max_bits + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _close_pairs(group: np.ndarray, fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints of one group within ``max_bits``; groups lie together."""
    pivots = np.bitwise_count(fps[:, None] ^ PIVOTS).astype(np.int8)
    near = np.arange(len(fps) - 1)
    step = 1
    while len(near := near[near + step < len(fps)]):
        near = near[group[near] == group[near + step]]
        far = near + step
        kept = np.abs(pivots[near] - pivots[far]).max(axis=1, initial=0) <= max_bits
        a, b = near[kept], far[kept]
        same = np.bitwise_count(fps[a] ^ fps[b]) <= max_bits
        yield a[same], b[same]
        step += 1


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between the ids of (id, fp), fps distinct, that join all within ``max_bits``.

    A group yields one link per fingerprint, to the smallest position that it reaches there,
    not its pairs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["block", "bits"]):
            ids, fps = table["id"].to_numpy(), table["fp"].to_numpy().view(np.uint64)
            changed = (np.diff(table["block"].to_numpy()) != 0) | (np.diff(table["bits"].to_numpy()) != 0)
            pairs = list(_close_pairs(np.append(0, np.cumsum(changed)), fps, max_bits))
            if pairs:
                root = local_links(len(ids), *(np.concatenate(p) for p in zip(*pairs)))
                linked = np.flatnonzero(root != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])

    blocks = [F.struct(F.lit(i).alias("block"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
              for i, m in enumerate(_block_masks(max_bits))]
    return (distinct.where("id IS NOT NULL").select("id", "fp", F.inline(F.array(*blocks)))
            .repartition("block", "bits").sortWithinPartitions("block", "bits")
            .mapInArrow(run, "a long, b long"))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``id_col``, fingerprint (16 hex digits), component_id.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest id reachable, itself included. Texts without words have
    fingerprint 0 and are linked like any other. Repeated rows stay. A row without an
    id takes part through its fingerprint and gets the component of rows that have one, else null.
    """
    rows = stored(fingerprints(documents, id_col, text_col, shingle), "fingerprints")
    distinct = rows.groupBy("fp").agg(F.min("id").alias("id"))
    components = connected_components(fingerprint_links(distinct, max_bits))
    classes = (distinct.join(components, distinct.id == components.node, "left")
               .select("fp", F.coalesce("component", "id").alias("component_id")))
    return rows.join(classes, "fp").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                           "component_id")


def without_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; the columns stay the same.

    Of rows that share this id, the first in order of text stays. Rows without an id all stay.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    groups = near_duplicates(rows.drop("row"), "id", "text", shingle, max_bits)
    first = groups.where("id = component_id").select("id").distinct()
    kept = with_part(rows, "id", "text", "part").where("part = 0").join(first, "id", "left_semi")
    return kept.select("row").unionByName(rows.where("id IS NULL").select("row")).select("row.*")
