"""Chat logs to training texts: drop logged snapshots that a longer conversation continues, then render."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from secmaster.llm.tables import stored

BLOCK_TURNS = 512


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """For each turn of (conv, block, turn, hash), the size and hash of its conversation up to it.

    The rolling hash is the exclusive or of the turns' hashes, which hold the turn number. It
    runs inside blocks and over block totals, so that a conversation with very many
    turns is not one sorted group.
    """
    conv = [F.coalesce("conv", F.lit(0)), F.col("conv").isNull()]
    blocks = turns.groupBy("conv", "block").agg(F.count("*").alias("n"), F.bit_xor("hash").alias("x"))
    before = Window.partitionBy(*conv).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(F.col("conv").alias("_c"), F.col("block").alias("_b"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n0"),
                           F.coalesce(F.bit_xor("x").over(before), F.lit(0)).alias("x0"))
    upto = Window.partitionBy("conv", "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = turns.select("conv", "block", F.count("*").over(upto).alias("n"), F.bit_xor("hash").over(upto).alias("x"))
    return (inside.distinct().join(blocks, F.col("conv").eqNullSafe(F.col("_c")) & (F.col("block") == F.col("_b")))
            .select("conv", (F.col("n0") + F.col("n")).alias("n"), F.col("x0").bitwiseXOR(F.col("x")).alias("x")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids (conv) of conversations that no longer one begins with; of equal ones, the smallest id."""
    prefixes = stored(turn_prefixes(turns), "turn-prefixes")
    whole = prefixes.groupBy("conv").agg(F.max(F.struct("n", "x")).alias("end")).select("conv", "end.n", "end.x")
    ends = whole.select(F.col("conv").alias("_c"), F.col("n").alias("size"))
    inner = prefixes.join(ends, F.col("conv").eqNullSafe(F.col("_c"))).where("n < size").select("n", "x").distinct()
    return (whole.groupBy("n", "x").agg(F.min(F.struct("conv")).alias("first"))
            .join(inner, ["n", "x"], "left_anti").select("first.conv"))


def format_chats(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Render every maximal conversation with role markers.

    Returns ``conv_col``, part, n_turns and text. A part holds the turns of up to 512 turn
    numbers, so long conversations come as parts 0, 1, ... to be joined in order. A turn reads
    ``<|im_start|>role\\ntext<|im_end|>\\n``; markers inside a text are broken up with a blank.
    Turns go by number, then role and text; a null number comes first, a null role reads
    "unknown" and a null text is empty. Exact repeats of a turn count once. Rows with
    a null id are one conversation.
    """
    turns = conversations.select(F.col(conv_col).cast("long").alias("conv"), F.coalesce(F.col(turn_col).cast("long"), F.lit(-1)).alias("turn"),
                                 F.coalesce(role_col, F.lit("unknown")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    turns = turns.distinct().withColumns({"block": F.floor(F.greatest("turn", F.lit(0)) / BLOCK_TURNS), "hash": F.xxhash64("turn", "role", "text")})
    kept = maximal_conversations(turns.select("conv", "block", "turn", "hash")).toDF("_c")
    said = F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), F.replace("text", F.lit("<|im_"), F.lit("<| im_")), F.lit("<|im_end|>\n"))
    return (turns.join(kept, F.col("conv").eqNullSafe(F.col("_c")), "left_semi")
            .groupBy("conv", "block").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", said.alias("said")))).alias("turns"))
            .select(F.col("conv").alias(conv_col), F.col("block").alias("part"), F.size("turns").alias("n_turns"),
                    F.array_join("turns.said", "").alias("text")))
