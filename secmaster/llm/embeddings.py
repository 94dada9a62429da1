"""Near-duplicate vectors by cosine, compared in tiles with the strongest dimensions first.

Unit vectors are turned to their principal axes, which keeps all products and puts
most of each vector's length in its leading dimensions. Vectors whose cosine reaches the
threshold differ by a bounded distance there, so a grid over the first axes brings
together all that can match. In a tile, products are summed over the leading dimensions
first; what the others can add is at most the product of the remaining lengths, and
pairs that can't reach the threshold any more are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secmaster.llm.graph import connected_components
from secmaster.llm.tables import local_links, stored, whole_groups

GRID_AXES = 3
TILE_ROWS = 4_096  # vectors of one block; larger grid cells are compared block against block
PCA_SAMPLE = 20_000  # vectors that the axes are fitted on; they steer the order of work, never the result
STEPS = (8, 24)  # dimensions after which pairs are dropped


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Principal axes of a bounded sample of (size, embedding), strongest first, by vector size."""
    samples: dict[int, list] = {}
    for size, vector in vectors.select("size", "embedding").limit(PCA_SAMPLE).toLocalIterator():
        samples.setdefault(size, []).append(vector)
    axes = {}
    for size, rows in samples.items():
        unit = _unit(np.array(rows, float))
        axes[size] = np.linalg.eigh(unit.T @ unit)[1][:, ::-1]
    return axes


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # very large or small components don't overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _on_grid(vectors: DataFrame, threshold: float) -> DataFrame:
    """Turn (id, n, label, size, embedding) to the axes and send each vector to every grid cell where it may match.

    ``home`` marks its own cell; of two neighbouring cells, the vectors of one visit the other.
    """
    axes = principal_axes(vectors)
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-9
    forward = [d for d in product((-1, 0, 1), repeat=GRID_AXES) if d >= (0,) * GRID_AXES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                unit = _unit(rows["embedding"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size))
                turned = unit @ axes[size] if size in axes else unit
                lead = np.zeros((len(turned), GRID_AXES))
                lead[:, :min(size, GRID_AXES)] = turned[:, :GRID_AXES]
                cell = np.floor(lead / reach).astype(np.int64)
                inner = lead - cell * reach
                flat = pa.array(turned.ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(turned) + 1) * size, pa.int32()), flat)
                for step in forward:
                    gap = np.where(np.array(step) > 0, reach - inner, np.where(np.array(step) < 0, inner, 0))
                    near = np.flatnonzero((gap ** 2).sum(axis=1) <= reach ** 2 * (1 + 1e-9))
                    take = pa.array(near)
                    there = cell[near] + step
                    yield pa.RecordBatch.from_arrays(
                        [rows["id"].take(take), rows["n"].take(take), rows["label"].take(take), rows["size"].take(take),
                         pa.array([".".join(map(str, c)) for c in there.tolist()], pa.string()),
                         pa.array(np.full(len(near), not any(step))), lists.take(take)],
                        names=["id", "n", "label", "size", "cell", "home", "vector"])

    return vectors.mapInArrow(run, "id long, n long, label long, size int, cell string, home boolean, vector array<double>")


def _matches(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of rows of ``a`` and ``b`` with a product of at least ``threshold``."""
    rest = lambda x, k: np.sqrt(np.maximum(0, (x[:, k:] ** 2).sum(axis=1)))
    first, size = STEPS[0], a.shape[1]
    least = threshold - 1e-9
    dots = a[:, :first] @ b[:, :first].T
    i, j = np.nonzero(dots + rest(a, first)[:, None] * rest(b, first) >= least)
    dots = dots[i, j]
    for start, end in zip(STEPS, (*STEPS[1:], size)):
        if start < size:
            dots = dots + np.einsum("ij,ij->i", a[i, start:end], b[j, start:end])
            kept = dots + rest(a, end)[i] * rest(b, end)[j] >= (least if end < size else threshold)
            i, j, dots = i[kept], j[kept], dots[kept]
    kept = dots >= threshold
    return i[kept], j[kept]


def _tile_links(table: pa.Table, threshold: float) -> Iterator[pa.RecordBatch]:
    """Links inside one tile: each linked vector with the first one it reaches and how many it is linked to."""
    ids, weight = table["id"].to_numpy(), table["n"].to_numpy()
    home, block = table["home"].to_numpy(), table["block"].to_numpy()
    vectors = table["vector"].chunk(0).flatten().to_numpy().reshape(len(ids), -1)
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    found = []
    for at in range(0, len(left), 512):
        i, j = _matches(vectors[left[at:at + 512]], vectors[right], threshold)
        i, j = left[i + at], right[j]
        kept = (home[i] | home[j]) & ((i < j) if low == high else True)
        found.append((i[kept], j[kept]))
    i, j = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2
    if len(i):
        links = np.bincount(i, weight[j], len(ids)) + np.bincount(j, weight[i], len(ids))
        linked = np.flatnonzero(links)
        root = local_links(len(ids), i, j)
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]]), pa.array(links[linked].astype(np.int64))],
                                         names=["id", "root", "links"])


def _compared(on_grid: DataFrame, threshold: float) -> DataFrame:
    """Compare the vectors of each grid cell: rows (id, root, links)."""
    cell = ["label", "size", "cell"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, [*cell, "low", "high"]):
            keys = [table[k].to_pandas().to_numpy() for k in (*cell, "low", "high")]
            new = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
            starts = [0, *(np.flatnonzero(new) + 1).tolist(), len(table)]
            for a, b in zip(starts, starts[1:]):
                if b - a > 1:
                    yield from _tile_links(table.slice(a, b - a).combine_chunks(), threshold)

    blocks = on_grid.groupBy(*cell).agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("blocks"), F.max("home").alias("home"))
    tiles = (on_grid.join(blocks.where("home").drop("home"), cell)
             .withColumn("block", F.pmod(F.hash("id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    keys = [*cell, "low", "high"]
    return (tiles.select(*keys, "block", "id", "n", "home", "vector").repartition(*keys).sortWithinPartitions(*keys, "id")
            .mapInArrow(run, "id long, root long, links long"))


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns one row per input row: ``id_col``, n_links (other vectors linked directly),
    component_id (smallest id reachable, itself included) and kept, true for that
    smallest one. A null label, a null, empty or zero vector, one with null or non-finite
    components, and a null id link with nothing, nor do vectors of different length. Identical
    vectors are compared once and counted as often as they occur, repeated rows too.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = (F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
             & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False)) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec"), F.col(label_col).cast("long").alias("label"),
                             F.when(sound, vector).alias("embedding"))
    same = rows.where("embedding IS NOT NULL").groupBy("label", "embedding").agg(F.min("vec").alias("id"), F.count("*").alias("n"))
    same = stored(same.withColumn("size", F.size("embedding")), "vectors")
    tiles = stored(_compared(_on_grid(same, threshold), threshold), "vector-links")
    components = connected_components(tiles, "id", "root")
    classes = (same.join(tiles.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(components, F.col("id") == F.col("node"), "left")
               .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return (rows.join(classes, ["label", "embedding"], "left")
            .select(F.col("vec").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
