"""Resolving PreferredID links to their final preferred record.

Each record points at its preferred record; a merged organization points at
the survivor, which points at itself. Resolution follows the links by
pointer doubling: every round joins the pointer table with itself, so each
pointer jumps twice as far, and a chain of length L resolves in about
log2(L) rounds. Each round is checkpointed to the shared checkpoint folder to
keep the lineage short. Chains that never reach a terminal are cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secmaster.session import checkpoint_dir, reliable_checkpoint

_TERMINAL_KINDS = ("root", "ambiguous", "broken")


def link_table(df: DataFrame, id_col: str, pref_col: str = "PreferredID") -> DataFrame:
    """One row per distinct non-NULL ID: ``kind`` (root, ambiguous, broken, step) and ``next``.

    Repeated rows count once. A target ID without rows is added as broken.
    """
    per_id = (df.select(F.col(id_col).alias("id"), F.col(pref_col).alias("pref"))
              .filter(F.col("id").isNotNull())
              .groupBy("id")
              .agg(F.count_distinct("pref").alias("_n"), F.max("pref").alias("pref")))
    kind = (F.when(F.col("_n") > 1, "ambiguous")
            .when(F.col("_n") == 0, "broken")
            .when(F.col("pref") == F.col("id"), "root")
            .otherwise("step"))
    nodes = per_id.select("id", kind.alias("kind"),
                          F.when(kind == "step", F.col("pref")).alias("next"))
    targets = nodes.filter(F.col("kind") == "step").select(F.col("next").alias("id")).distinct()
    missing = targets.join(nodes.select("id"), "id", "left_anti").select(
        "id", F.lit("broken").alias("kind"), F.lit(None).cast(nodes.schema["next"].dataType).alias("next"))
    return nodes.unionByName(missing)


def resolve_links(links: DataFrame) -> DataFrame:
    """Resolve every ID of a link table to ``(id, root_id, hops, status)``.

    status is root (points at itself), resolved (reaches a root), ambiguous
    or broken (the walk meets such a record) or cycle (the walk never ends).
    """
    spark = links.sparkSession
    checkpoint_dir(spark)
    kinds = reliable_checkpoint(links.select(F.col("id").alias("_t"), F.col("kind").alias("_tkind")))
    terminal = F.col("kind").isin(*_TERMINAL_KINDS)
    state = links.select("id", F.when(terminal, F.col("id")).otherwise(F.col("next")).alias("ptr"),
                         F.when(terminal, F.lit(0)).otherwise(F.lit(1)).alias("dist"))
    state = reliable_checkpoint(_mark(state, kinds))
    resolved = state.filter(F.col("done")).count()
    while True:
        hop = state.select(F.col("id").alias("_pid"), F.col("ptr").alias("_pptr"),
                           F.col("dist").alias("_pdist"))
        # Only unresolved pointers move; resolved ones are carried over unchanged.
        pending = state.filter(~F.col("done"))
        moved = (pending.join(hop, pending["ptr"] == hop["_pid"], "left")
                 .select("id", F.col("_pptr").alias("ptr"), (F.col("dist") + F.col("_pdist")).alias("dist")))
        settled = state.filter(F.col("done")).select("id", "ptr", "dist", "_tkind", "done")
        state = reliable_checkpoint(settled.unionByName(_mark(moved, kinds)))
        now = state.filter(F.col("done")).count()
        if now == resolved:
            break
        resolved = now
    status = (F.when(~F.col("done"), "cycle")
              .when(F.col("_tkind") == "root", F.when(F.col("dist") == 0, "root").otherwise("resolved"))
              .otherwise(F.col("_tkind")))
    good = F.col("done") & (F.col("_tkind") == "root")
    return state.select(
        "id", F.when(good, F.col("ptr")).alias("root_id"),
        F.when(good, F.col("dist")).cast("int").alias("hops"), status.alias("status"))


def _mark(state: DataFrame, kinds: DataFrame) -> DataFrame:
    """Add ``done`` (the pointer has reached a terminal) and that terminal's kind."""
    joined = state.join(kinds, state["ptr"] == kinds["_t"], "left")
    return joined.select("id", "ptr", "dist", F.col("_tkind"),
                         F.coalesce(F.col("_tkind").isin(*_TERMINAL_KINDS), F.lit(False)).alias("done"))


def preferred_resolution(df: DataFrame, id_col: str, pref_col: str = "PreferredID") -> DataFrame:
    """Final preferred record of every distinct non-NULL ID of ``df``."""
    links = link_table(df, id_col, pref_col)
    present = df.select(F.col(id_col).alias("id")).filter(F.col("id").isNotNull()).distinct()
    resolved = resolve_links(links).join(present, "id", "left_semi")
    return resolved.select(F.col("id").alias(id_col), "root_id", "hops", "status")
