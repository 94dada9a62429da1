"""A Merkle manifest of a table: one hash that covers every row, and a proof for each of them.

Rows are hashed to leaves, which form one tree per group (such as a language) in order of
id; the groups' roots form a last tree. Every ``FANOUT`` consecutive hashes become one
parent. A block of ``WIDTH`` neighbouring leaves keeps each level of its part of the tree as
one string of hex digits: parents are hashes of fixed-width substrings, and a row's siblings are
the substrings beside it. The blocks' tops are the leaves of the next layer of blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secmaster.llm.tables import stored, with_part

FANOUT = 8
DEPTH = 3  # levels of parents within a block
WIDTH = FANOUT ** DEPTH
HEX = 64  # digits of a hash

_PARENTS = f"""aggregate(slice(array({', '.join(map(str, range(DEPTH)))}), 1, steps), array(level), (levels, step) -> concat(levels, array(
    array_join(transform(sequence(0, (length(element_at(levels, -1)) - 1) div {FANOUT * HEX}),
                         run -> sha2(substring(element_at(levels, -1), run * {FANOUT * HEX} + 1, {FANOUT * HEX}), 256)), ''))))"""

_SIBLINGS = f"""transform(slice(levels, 1, size(levels) - 1), (level, step) -> transform(array(at div int(pow({FANOUT}, step))), i -> struct(
    substring(level, (i - i % {FANOUT}) * {HEX} + 1, i % {FANOUT} * {HEX}) AS left,
    substring(level, (i + 1) * {HEX} + 1, ({FANOUT - 1} - i % {FANOUT}) * {HEX}) AS right))[0])"""


@dataclass
class Manifest:
    """The root hash, and what proofs are read from.

    ``leaves`` holds tree, id, part, leaf and position; ``blocks`` holds tree, block, levels, the
    siblings above the block's top, and the tree's subroot.
    """

    root: str | None
    leaves: DataFrame
    blocks: DataFrame
    columns: list[str]
    id_col: str


def leaf_hash(columns: list[str]) -> Column:
    """SHA-256 of a row: for each column ``-`` if null, else its text's length in bytes, ``:`` and the text."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's position in its tree and the tree's total, without bringing a tree into one task."""
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(ranged.withColumn("slot", F.monotonically_increasing_id()), "manifest-order")
    rows = rows.withColumn("task", F.shiftright("slot", 33))
    runs = rows.groupBy("tree", "task").agg(F.min("slot").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")  # one row per task that holds a part of the tree
    start = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    runs = runs.select("tree", "task", (start - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return rows.join(runs, ["tree", "task"]).withColumn("position", F.col("slot") + F.col("shift")).drop("slot", "task", "shift")


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """Blocks (tree, block, total, levels) over nodes (tree, position, total, node), bottom layer first."""
    layers = []
    while True:
        steps = sum((F.col("total") > FANOUT ** level).cast("int") for level in range(DEPTH))
        in_order = F.array_sort(F.collect_list(F.struct("position", "node")))
        blocks = (nodes.groupBy("tree", F.expr(f"position div {WIDTH}").alias("block"), "total")
                  .agg(F.array_join(in_order["node"], "").alias("level")).withColumn("steps", steps)
                  .select("tree", "block", "total", F.expr(_PARENTS).alias("levels")))
        layers.append(stored(blocks, "manifest-blocks"))
        unfinished = layers[-1].where(F.col("total") > WIDTH)
        if unfinished.isEmpty():
            return layers
        nodes = unfinished.select("tree", F.col("block").alias("position"), F.expr(f"(total + {WIDTH - 1}) div {WIDTH}").alias("total"),
                                  F.element_at("levels", -1).alias("node"))


def _with_siblings(nodes: DataFrame, blocks: DataFrame, position: str) -> DataFrame:
    """Join nodes to their blocks and add ``above``, the siblings from the node up to the root."""
    upper = blocks.select("tree", F.col("block").alias("in_block"), "levels", F.col("above").alias("higher"), "subroot")
    found = nodes.withColumn("in_block", F.expr(f"{position} div {WIDTH}")).withColumn("at", F.expr(f"int({position} % {WIDTH})"))
    return (found.join(upper, ["tree", "in_block"])
            .withColumn("above", F.concat(F.expr(_SIBLINGS), "higher")).drop("in_block", "at", "levels", "higher"))


def _with_above(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The bottom blocks with the siblings above them; ``tops`` has those above each tree, and its subroot."""
    upper = None
    for layer in reversed(layers):
        blocks = layer.where(F.col("total") <= WIDTH).join(tops, "tree").select("tree", "block", "levels", "above", "subroot")
        if upper is not None:
            inner = layer.where(F.col("total") > WIDTH).withColumnRenamed("levels", "own")
            inner = _with_siblings(inner, upper, "block").withColumnRenamed("own", "levels")
            blocks = blocks.unionByName(inner.select(*blocks.columns))
        upper = blocks
    return upper


def build_manifest(rows: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "lang") -> Manifest:
    """Hash all rows into one tree per value of ``group_col`` and the trees' roots into one root.

    ``columns`` are the columns that the hashes cover. Leaves stand in order of id, rows of one id
    in order of their hashes; a null id comes first. Trees stand in order of the group's bytes, that of null first. A
    table without rows has the root None.
    """
    group = F.col(f"`{group_col}`").cast("string")
    hashed = stored(rows.select(F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
                                F.col(f"`{id_col}`").alias("id"), leaf_hash(columns).alias("node")), "manifest-leaves")
    leaves = stored(_placed(with_part(hashed, "id", "node", "part"), ["id", "part"]), "manifest-leaves")
    layers = _layers(leaves)
    subroots = [layer.where(F.col("total") <= WIDTH).select("tree", F.element_at("levels", -1).alias("node")) for layer in layers]
    roots = subroots[0]
    for more in subroots[1:]:
        roots = roots.unionByName(more)
    roots = _placed(roots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "node"), ["id"])
    root_layers = _layers(roots)
    top = root_layers[-1].select(F.element_at("levels", -1)).first()
    none = F.expr("cast(array() AS array<struct<left string, right string>>)")
    over = _with_above(root_layers, root_layers[-1].select("tree", none.alias("above"), F.lit(None).cast("string").alias("subroot")))
    tops = _with_siblings(roots, over, "position").select(F.col("id").alias("tree"), "above", F.col("node").alias("subroot"))
    return Manifest(top and top[0], leaves.withColumnRenamed("node", "leaf").drop("total"),
                    stored(_with_above(layers, tops), "manifest-blocks"), columns, id_col)


def folded(leaf: str, above: str) -> Column:
    """The root that follows from a row's leaf and its siblings."""
    return F.aggregate(above, F.col(leaf), lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def audit(rows: DataFrame, manifest: Manifest) -> DataFrame:
    """Check a later state of the table against its manifest, row by row.

    Returns ``id``, part, leaf (by the manifest), subroot, root, above (the siblings, level by level),
    folded_root (from the row as it is now) and verified. A row that is gone has a null folded_root; one
    that the manifest doesn't know has a null leaf; neither is verified. Of several rows with one id,
    the n-th by hash is compared with the manifest's n-th.
    """
    now = stored(rows.select(F.col(f"`{manifest.id_col}`").alias("id"), leaf_hash(manifest.columns).alias("now")), "manifest-audit")
    now = with_part(now, "id", "now", "part").withColumnsRenamed({"id": "now_id", "part": "now_part"})
    known = manifest.leaves
    both = known.join(now, known["id"].eqNullSafe(now["now_id"]) & (known["part"] == now["now_part"]), "full_outer")
    both = stored(both, "manifest-audit")
    found = _with_siblings(both.where("leaf IS NOT NULL"), manifest.blocks, "position")
    new = both.where("leaf IS NULL").withColumns({"id": F.col("now_id"), "part": F.col("now_part")})
    columns = ["id", "part", "leaf", "subroot", F.lit(manifest.root).alias("root"), "above", "folded_root",
               (F.coalesce(F.col("folded_root") == manifest.root, F.lit(False)) if manifest.root else F.lit(False)).alias("verified")]
    return (found.withColumn("folded_root", folded("now", "above")).unionByName(new, allowMissingColumns=True).select(*columns))


def proof_hash(above: str) -> Column:
    """SHA-256 of all siblings of a row, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(above, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)
