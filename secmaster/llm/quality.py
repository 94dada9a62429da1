"""Quality rules for documents: statistics of each text, and lines that recur across a host's documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secmaster.llm.tables import once, stored, with_part

_SPACES = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LINE_DOCUMENTS = 6  # a line in more distinct documents of a host is boilerplate, however large the host is
MIN_WORDS_LEFT = 0.5  # share of its words that a document must have left without boilerplate


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.filter(F.split(text, _SPACES), lambda w: w != "")


def _windows_in_order(words: str, mask: str) -> Column:
    """Hashes of all windows of three words, sorted; the bits outside ``mask`` give way to the window's position."""
    count = F.greatest(F.size(words) - 2, F.lit(0))
    windows = F.arrays_zip(F.slice(words, 1, count), F.slice(words, 2, count), F.slice(words, 3, count))
    return F.sort_array(F.transform(windows, lambda w, i: F.xxhash64(w).bitwiseAND(F.col(mask)).bitwiseOR(i.cast("long"))))


def _repeated_starts(ordered: str, mask: str) -> Column:
    """Positions of windows that occur twice or more, which are neighbours in order of their hashes."""
    same = lambda a, b: F.col(mask).bitwiseAND(a.bitwiseXOR(b)) == 0
    repeated = F.filter(ordered, lambda x, j: same(x, F.get(ordered, j + 1)) | same(x, F.get(ordered, j - 1)))
    return F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(F.bitwise_not(mask))))


def text_statistics(documents: DataFrame, text: str) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed and lines.

    ``lines`` has, for each line with a word, the hash of its words in lower case and their number.
    """
    lines = F.transform(F.split(text, "\n"), lambda line: F.struct(line.alias("text"), words_of(line).alias("words")))
    df = once(documents, {"_lines": F.filter(lines, lambda line: F.size(line["words"]) > 0)})
    df = once(df, {"_words": F.flatten("_lines.words")})
    bits = F.length(F.bin(F.size("_words")))
    df = once(df, {"n_words": F.size("_words").cast("long"), "_mask": F.call_function("shiftleft", F.lit(-1).cast("long"), bits)})
    df = once(df, {
        "_windows": _windows_in_order("_words", "_mask"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines.text"))).cast("long"),
        "lines": F.transform("_lines", lambda line: F.struct(
            F.xxhash64(F.lower(F.array_join(line["words"], " "))).alias("line"), F.size(line["words"]).alias("words")))})
    df = once(df, {"_starts": _repeated_starts("_windows", "_mask")})
    reach = F.transform("_starts", lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("_starts", i + 1) - x, F.lit(3).cast("long"))))
    df = df.withColumn("n_repeat_words", F.aggregate(reach, F.lit(0).cast("long"), lambda a, b: a + b))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return df.withColumn("base_failed", failed).drop("_words", "_lines", "_windows", "_starts", "_mask")


def boilerplate_lines(lines: DataFrame) -> DataFrame:
    """(host, line) of lines in more than ``MAX_LINE_DOCUMENTS`` documents, from (host, text_hash, line).

    Exact copies of a document count once, so a text isn't boilerplate because it was copied.
    """
    counts = lines.distinct().groupBy("host", "line").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") > MAX_LINE_DOCUMENTS).select("host", "line")


def judge(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Judge every document by its statistics and by what is left without its host's boilerplate.

    Returns one row per input row: ``id_col``, part (tells rows of one id apart), n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and boilerplate, the hashes
    of the document's lines that are above the limit. A document is kept if it passes the base
    rules and keeps at least half its words without such lines. A null text has no words
    and fails; a null host is a host of its own. Repeated rows are judged alike.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.col(host_col).alias("host"))
    rows = text_statistics(with_part(rows, "id", "text", "part"), "text")
    rows = stored(rows.withColumn("text_hash", F.xxhash64("text")).drop("text"), "quality")
    lines = rows.select("id", "part", "host", "text_hash", F.inline("lines"))
    flagged = boilerplate_lines(lines.select("host", "text_hash", "line")).toDF("_h", "_line")
    found = (lines.join(flagged, F.col("host").eqNullSafe(F.col("_h")) & (F.col("line") == F.col("_line")))
             .groupBy(F.col("id").alias("_i"), F.col("part").alias("_p"))
             .agg(F.sum("words").alias("lost"), F.collect_set("line").alias("boilerplate")))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    kept = ~F.col("base_failed") & (left >= MIN_WORDS_LEFT * F.col("n_words"))
    return (rows.join(found, F.col("id").eqNullSafe(F.col("_i")) & (F.col("part") == F.col("_p")), "left")
            .select(F.col("id").alias(id_col), "part", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", kept.alias("kept"), "boilerplate"))


def apply_rules(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents that are kept, without their boilerplate lines; the columns stay the same."""
    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(host_col).alias("host"))
    verdicts = judge(rows.drop("row"), "id", "text", "host").where("kept").select(F.col("id").alias("_i"), F.col("part").alias("_p"), "boilerplate")
    numbered = with_part(rows.drop("host"), "id", "text", "part")
    kept = numbered.join(verdicts, F.col("id").eqNullSafe(F.col("_i")) & (F.col("part") == F.col("_p")))
    wanted = lambda line: ~F.array_contains("boilerplate", F.xxhash64(F.lower(F.array_join(words_of(line), " "))))
    cleaned = F.array_join(F.filter(F.split("text", "\n"), wanted), "\n")
    text = F.when(F.col("boilerplate").isNull(), F.col("text")).otherwise(cleaned)
    return kept.select(*((text if c == text_col else F.col("row").getField(c)).alias(c) for c in documents.columns))
