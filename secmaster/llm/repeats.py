"""Removal of passages that already stand earlier in the corpus, found by prefix-free parsing.

The corpus is cut into phrases by a rolling hash: the trigger of a string of ``length``
bytes is the smallest hash of the ``gram``-byte windows in it, and a phrase runs for as
long as neighbouring strings share their trigger. A trigger depends on the string alone,
so equal strings lie in phrases of the same trigger, wherever they stand.

- The parse is the table of phrase occurrences, the dictionary its distinct phrases, each
  with its first occurrence. Every later occurrence of a phrase is a repeat as a whole.
- Phrases that differ can still share strings, at the edges of copied passages. These are
  found in a suffix array of the dictionary phrases of a trigger. Phrases overlap by
  ``length`` - 1 bytes, so each string lies whole in one phrase, and the order of the
  dictionary's suffixes together with first occurrences from the parse gives the
  corpus order down to ``length`` bytes.
- Phrases whose trigger occurs once in the corpus share nothing and are left out early.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from secmaster.llm.tables import slices, stored, text_bytes, whole_groups, with_part

PART_SHIFT = 40  # a position is the row's part shifted by this, plus the byte offset
HOT_PHRASES = 4_000  # a trigger with more distinct phrases has its strings compared one by one, by hash
SORT_BYTES = 1 << 20  # of phrases that are sorted at a time; their strings take some thirty times as much

_BYTE = np.random.default_rng(7).integers(0, 2**62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_MASK = 2**64 - 1


def rolling_hash(data: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hash modulo 2**64 of every window of ``width`` bytes, by doubling."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    out, done, span, power, block = None, 0, 1, _BASE, _BYTE[data]
    while span <= width:
        if width & span:
            out = block if out is None else out[:len(block) - done] * np.uint64(power) + block[done:]
            done += span
        if span * 2 <= width:
            block = block[:-span] * np.uint64(power) + block[span:]
            power = power * power & _MASK
        span *= 2
    return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[:-(width - span)], values[width - span:]) if span < width else values


class SpanHash:
    """Hash of any span of a byte buffer from two prefix arrays; equal bytes hash alike wherever they stand."""

    def __init__(self, data: np.ndarray):
        power = np.full(len(data) + 1, np.uint64(_STEP))
        power[0] = 1
        inverse = np.full(len(data) + 1, np.uint64(pow(_STEP, -1, 2**64)))
        inverse[0] = 1
        self.back = np.cumprod(inverse)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * np.cumprod(power)[:-1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return ((self.sums[end] - self.sums[start]) * self.back[start]).view(np.int64)


def _cut(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> dict[str, np.ndarray] | None:
    """The phrases of the texts at ``offsets`` of ``data``."""
    hashes = rolling_hash(data, gram)
    if len(data) < length:
        return None
    trigger = sliding_min(hashes, length - gram + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(trigger)]
    inside = np.arange(len(trigger)) + length <= offsets[row + 1]
    goes_on = (trigger[1:] == trigger[:-1]) & (row[1:] == row[:-1]) & inside[1:]
    start = np.flatnonzero(inside & np.append(True, ~goes_on))
    if not len(start):
        return None
    end = np.flatnonzero(inside & np.append(~goes_on, True)) + 1
    # A window that leaves while the trigger stays means that the trigger stands there twice.
    twice = np.append(0, np.cumsum(np.append(goes_on & (hashes[:len(goes_on)] == trigger[:-1]), False)))
    return {"row": row[start], "at": start - offsets[row[start]], "strings": end - start,
            "trigger": trigger[start].view(np.int64), "phrase": SpanHash(data)(start, end + length - 1),
            "inner": twice[end] > twice[start]}


def parse(documents: DataFrame, length: int, gram: int) -> DataFrame:
    """Phrase occurrences of (id, part, text as binary): id, at, strings, trigger, phrase, inner.

    ``strings`` counts the strings of ``length`` bytes that start in the phrase;
    ``inner`` says that some of them may repeat within it. Texts shorter than
    ``length`` have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            for a, b in slices(offsets):
                cut = _cut(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length, gram)
                if cut:
                    row = pa.array(cut.pop("row") + a)
                    part = batch.column(1).take(row).to_numpy()
                    cut["at"] = cut["at"] + (part << PART_SHIFT)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(row), *map(pa.array, cut.values())],
                                                     names=["id", *cut])

    return documents.mapInArrow(run, "id long, at long, strings long, trigger long, phrase long, inner boolean")


def _phrase_texts(wanted: DataFrame, length: int) -> DataFrame:
    """The text of dictionary phrases, from (id, part, text, phrases): key, other, id, at, text.

    Phrases of a hot trigger are given as single strings without text, keyed by two hashes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            lists = batch.column(3)
            bounds, asked = lists.offsets.to_numpy(), lists.values
            at, strings, trigger, hot = (asked.field(i).to_numpy(zero_copy_only=False) for i in range(4))
            for i in range(len(batch)):
                text = data[offsets[i]:offsets[i + 1]]
                mine = np.arange(bounds[i], bounds[i + 1])
                byte = at[mine] & ((1 << PART_SHIFT) - 1)
                whole, cut = np.flatnonzero(~hot[mine]), np.flatnonzero(hot[mine])
                if len(whole):
                    texts = [text[s:s + n + length - 1].tobytes() for s, n in zip(byte[whole], strings[mine[whole]])]
                    yield _texts(trigger[mine[whole]], None, batch, i, at[mine[whole]], texts)
                if len(cut):
                    n = strings[mine[cut]]
                    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    start = np.repeat(byte[cut], n) + step
                    other = rolling_hash(text, length)[start].view(np.int64)
                    yield _texts(SpanHash(text)(start, start + length), other, batch, i,
                                 np.repeat(at[mine[cut]], n) + step, None)

    return wanted.mapInArrow(run, "key long, other long, id long, at long, text binary")


def _texts(key, other, batch, row, at, texts) -> pa.RecordBatch:
    size = len(at)
    return pa.RecordBatch.from_arrays(
        [pa.array(key), pa.array(other) if other is not None else pa.nulls(size, pa.int64()),
         pa.array([batch.column(0)[row].as_py()] * size, pa.int64()), pa.array(at),
         pa.array(texts, pa.binary()) if texts is not None else pa.nulls(size, pa.binary())],
        names=["key", "other", "id", "at", "text"])


def _later_strings(phrases: pa.Table, length: int) -> pa.RecordBatch:
    """Strings that are not the first of their kind among ``phrases``, ordered by key, id and position.

    The suffix array orders all starts by their next ``length`` bytes; as the sort is
    stable, the first of equal neighbours is the earliest in the corpus.
    """
    text, ends = text_bytes(phrases["text"].chunk(0))
    n = np.diff(ends) - length + 1
    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    strings = np.lib.stride_tricks.sliding_window_view(text, length)[np.repeat(ends[:-1], n) + step]
    suffix_array = np.argsort(strings.view(f"V{length}").ravel(), kind="stable")
    ordered = strings[suffix_array]
    later = np.sort(suffix_array[1:][(ordered[1:] == ordered[:-1]).all(axis=1)])
    source = np.repeat(np.arange(len(n)), n)[later]
    at = phrases["at"].to_numpy()[source] + step[later]
    return pa.RecordBatch.from_arrays([phrases["id"].chunk(0).take(pa.array(source)), pa.array(at)], names=["id", "at"])


def _shared_strings(texts: DataFrame, length: int) -> DataFrame:
    """Starts (id, at) of strings that stand earlier in another phrase of the same trigger."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases in whole_groups(batches, ["key"], SORT_BYTES):
            yield _later_strings(phrases, length)

    whole = texts.where("text IS NOT NULL").select("key", "id", "at", "text")
    by_order = whole.repartition("key").sortWithinPartitions("key", "id", "at").mapInArrow(run, "id long, at long")
    single = texts.where("text IS NULL")
    first = single.groupBy("key", "other").agg(F.min(F.struct("id", "at")).alias("first"))
    by_hash = single.join(first, ["key", "other"]).where(~F.struct("id", "at").eqNullSafe(F.col("first")))
    return by_order.union(by_hash.select("id", "at"))


def repeated_ranges(documents: DataFrame, length: int = 100, gram: int = 24) -> DataFrame:
    """Byte ranges to remove from (id, part, text as binary), as rows (id, part, start, end).

    They cover every string of ``length`` bytes that also starts earlier: at a smaller
    id or part, or sooner in the same text. Ranges of one text may overlap.
    """
    occurrences = parse(documents, length, gram)
    seen = occurrences.groupBy("trigger").agg(F.sum(F.when(F.col("inner"), 2).otherwise(1)).alias("n"))
    repeated = stored(occurrences.join(seen.where("n > 1").select("trigger"), "trigger", "left_semi"), "phrases")

    place = F.struct("id", "at")
    dictionary = repeated.groupBy("trigger", "phrase").agg(
        F.min(place).alias("first"), F.first("strings").alias("strings"), F.first("inner").alias("inner"))
    later = (repeated.select("trigger", "phrase", "id", "at", "strings")
             .join(dictionary.select("trigger", "phrase", "first"), ["trigger", "phrase"])
             .where(~place.eqNullSafe(F.col("first"))).select("id", "at", "strings"))

    shared = dictionary.groupBy("trigger").agg(F.count("*").alias("phrases"), F.max("inner").alias("inner"))
    shared = shared.where("phrases > 1 OR inner").select("trigger", (F.col("phrases") > HOT_PHRASES).alias("hot"))
    asked = (dictionary.join(shared, "trigger").select("first.id", "first.at", "strings", "trigger", "hot")
             .groupBy("id", F.shiftright("at", PART_SHIFT).alias("part"))
             .agg(F.collect_list(F.struct("at", "strings", "trigger", "hot")).alias("phrases")))
    texts = stored(_phrase_texts(_of_rows(documents, asked, "inner"), length), "phrase-texts")
    found = later.union(_shared_strings(texts, length).select("id", "at", F.lit(1).cast("long")))
    start = F.col("at").bitwiseAND(F.lit((1 << PART_SHIFT) - 1))
    return found.select("id", F.shiftright("at", PART_SHIFT).alias("part"), start.alias("start"),
                        (start + F.col("strings") + length - 1).alias("end"))


def _of_rows(documents: DataFrame, facts: DataFrame, how: str) -> DataFrame:
    """Join per-row ``facts`` (id, part, one column) to documents; ids may be null."""
    value = facts.columns[-1]
    facts = facts.toDF("_i", "_p", value)
    same = documents.id.eqNullSafe(facts["_i"]) & (documents.part == facts["_p"])
    return documents.join(facts, same, how).drop("_i", "_p")


def _union_of_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 100, gram: int = 24, with_text: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier in the corpus.

    Returns one row per input row: ``id_col``, part (0, 1, ... tells rows of one id apart,
    in order of text), n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and
    kept, the remaining bytes (null unless ``with_text``). They may end in the middle of a character, so ``kept`` is
    binary. "Earlier" goes by id, then part, then position; a null id comes first. Strings
    never cross rows and are judged on the input. A null text counts as empty, and texts
    shorter than ``length`` stay whole. Other columns are ignored.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
                            F.struct(F.lit(0).alias("_"), *carry).alias("other"))
    rows = with_part(rows, "id", "text", "part").select("id", "part", "text", "other")
    ranges = (repeated_ranges(rows.drop("other"), length, gram).groupBy("id", "part")
              .agg(F.collect_list(F.struct("start", "end")).alias("ranges")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch["text"], batch["ranges"]):
                text, removed, spans = text.as_py(), 0, 0
                size = len(text)
                if ranges.is_valid:
                    starts, ends = (ranges.values.field(i).to_numpy() for i in (0, 1))
                    starts, ends = _union_of_ranges(starts, ends)
                    removed, spans = int((ends - starts).sum()), len(starts)
                    text = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, size]))
                out.append((size, removed, spans, hashlib.sha256(text).hexdigest(), text if with_text else None))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]
            if out:
                yield pa.RecordBatch.from_arrays([batch["id"], batch["part"], batch["other"], *columns],
                                                 names=["id", "part", "other", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    found = StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    schema = StructType([*(rows.schema[c] for c in ("id", "part", "other")), *found])
    return _of_rows(rows, ranges, "left").mapInArrow(run, schema).withColumnRenamed("id", id_col)


def without_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """The documents without passages that stand earlier; the columns stay the same.

    Characters that a removed passage cut through go with it, and so do documents of which
    nothing but white space remains.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    left = remove_repeats(rows, "id", "text", length, carry=["row"])
    # A cut character shows as the replacement character, which texts that are cut don't keep either.
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    left = left.withColumn("text", F.when(F.col("n_removed") > 0, text).otherwise(F.col("kept").cast("string")))
    return (left.where(F.col("n_removed").eqNullSafe(0) | F.col("text").rlike(r"\S"))
            .select(*((F.col("text") if c == text_col else F.col("other.row").getField(c)).alias(c) for c in documents.columns)))
