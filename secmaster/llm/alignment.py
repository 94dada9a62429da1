"""Alignment of two tokenizers' tokens of the same texts, and how often their tokens meet.

A text's tokens under A and B cover the same bytes. Wherever tokens of both end at once, the text is
cut; between two cuts lies a group. Two tokens are linked when their bytes overlap. All texts of a chunk are
merged in lockstep: one pointer pair per text moves on with every NumPy step. Each chunk keeps a table of its distinct
token pairs, so counts of the whole corpus are exchanged per chunk and pair, not per link.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secmaster.llm.tables import slices, stored, text_bytes

CHUNK_BYTES = 3 << 19  # of text; a longer text is a chunk of its own
HELD_CHUNKS = 16  # in a file or a task's share; Spark passes them on all at once
LANE = 512  # tokens after which a long text gets a further pointer pair
CACHED_UNITS = 200_000
LONG_UNIT = 200
NO_TEXT = 2**32 - 1  # stands for a unit whose tokens don't give its bytes

_UNIT = re.compile(r"(?<=\S) ")
_PROBE = " Some words  of the probe,\n it's \t 12.5% été  日本  \n\n end of the  line "
_CHUNK = ("chunk long, pairs array<long>, pair_links array<long>, links binary, documents array<struct<id: long, "
          "n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string, groups: string>>")
_DOCUMENT = pa.struct([("id", pa.int64()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")),
                       ("groups_sha256", pa.string()), ("groups", pa.string())])


def _byte_level(definition: bytes) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """Encoder and token bytes of a byte-level tokenizer file, whose entries write each byte as a character."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    written = {b: c for c, b in value.items()}
    entries = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    model, marks = tokenizer.model, {m: tokenizer.encode(m, add_special_tokens=False).ids for m in ("", ".", ",", "\n")}

    def encode(text: str) -> list[int]:
        ids, before = [], written[32]
        for line in text.split("\n"):  # words of Latin letters are one piece to the model, marks and line ends are others
            word = line[:-1] if line[-1:] in marks else line
            if not word.isalpha() or max(word) >= "\u0250":
                return tokenizer.encode(" " + text, add_special_tokens=False).ids
            ids += marks["\n" if ids else ""]
            ids += [t.id for t in model.tokenize(before + word.encode().decode("latin-1").translate(written))] + marks[line[len(word):]]
            before = ""
        return ids

    return (lambda texts: [*map(encode, texts)]), [bytes(value.get(c, 0) for c in e) for e in entries]


def _pieces(model: bytes) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """Encoder and token bytes of a sentencepiece model that adds the leading blank itself."""
    from sentencepiece import SentencePieceProcessor
    pieces = SentencePieceProcessor(model_proto=model)
    texts = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
             for i, p in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]
    blank = [pieces.piece_to_id("▁")]
    return (lambda units: [ids or blank for ids in pieces.encode(units, num_threads=1)]), texts


class Units(dict):
    """Token ids of units of text, as native 32-bit integers.

    A unit is a word with the white space before it, less one blank. Units can be encoded one by one if no token has a
    blank after another character, and a probe agrees; otherwise a text is one unit.
    """

    def __init__(self, source: bytes):
        super().__init__()
        self.encode, self.texts = (_byte_level if source.lstrip()[:1] == b"{" else _pieces)(source)
        self.sizes, self.long = np.array([*map(len, self.texts)], np.int64), []
        apart = [i for ids in self.encode(_UNIT.split(_PROBE)) for i in ids]
        self.by_unit = apart == self.encode([_PROBE])[0] and not any(re.search(r"\S ", t.decode(errors="ignore")) for t in self.texts)

    def learn(self, units: set[str]) -> None:
        """Encode those of ``units`` that are not known; known ones are given up when they become too many."""
        for unit in self.long:
            self.pop(unit, None)
        new = units.difference(self)
        if len(self) + len(new) > CACHED_UNITS:
            self.clear()
            new = units
        new, texts = list(new), self.texts
        for unit, ids in zip(new, self.encode(new)):
            whole = b"".join([texts[i] for i in ids]) == b" " + unit.encode()
            self[unit] = array("I", ids if whole else [NO_TEXT]).tobytes()
        self.long = [unit for unit in new if len(unit) > LONG_UNIT]


@lru_cache(4)
def units_of(source: bytes) -> Units:
    """One cache per Python process and tokenizer."""
    return Units(source)


def _lanes(starts: np.ndarray, sizes: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token positions in A and B where pointer pairs start: at each text, and at a common end every ``LANE`` tokens or so."""
    extra = np.maximum(sizes - 1, 0) // LANE
    within = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    at, found = np.repeat(starts, extra) + within * LANE, [starts[sizes > 0]]
    while len(at):  # start after the next token that ends where one of B does
        before = ends_a[at - 1]
        common = ends_b[np.searchsorted(ends_b, before)] == before
        found.append(at[common])
        at = at[~common] + 1
        at = at[at < len(ends_a)]
    lanes = np.unique(np.concatenate(found))
    first = np.where(lanes > 0, ends_a[lanes - 1], 0)
    return lanes, np.searchsorted(ends_b, first, side="right")


def merge(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
    """Links (positions in A and B) and cuts (a mark per token of A and of B after which both end).

    ``ends`` are the tokens' ends in the bytes of all texts together; ``starts`` and ``sizes`` are those of the texts in A.
    """
    i, j = (p.astype(np.int32) for p in _lanes(starts, sizes, ends_a, ends_b))
    stop = np.append(i[1:], np.int32(len(ends_a)))
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    links_a, links_b = [i[:0]], [j[:0]]
    while len(i):
        links_a.append(i)
        links_b.append(j)
        a, b = ends_a[i], ends_b[j]
        both = a == b
        cut_a[i[both]] = cut_b[j[both]] = True
        i, j = i + (a <= b), j + (b <= a)
        open_ = i < stop
        if not open_.all():  # finished texts leave the vector
            i, j, stop = i[open_], j[open_], stop[open_]
    return np.concatenate(links_a), np.concatenate(links_b), cut_a, cut_b


@lru_cache(4)
def _numerals(size: int) -> np.ndarray:
    """Each id below ``size`` in decimal with each separator, as rows of bytes padded with zeros."""
    texts = np.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(size)])
    return texts.view(np.uint8).reshape(len(texts), -1)


def _group_texts(a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The groups of all texts as ``a1,a2|b1;a3|b2,b3;`` and the end of each token of B in it."""
    last_a, last_b = np.flatnonzero(cut_a), np.flatnonzero(cut_b)
    at_a = np.arange(len(a)) + np.append(0, last_b + 1)[np.cumsum(cut_a) - cut_a]
    at_b = np.arange(len(b)) + last_a[np.cumsum(cut_b) - cut_b] + 1
    entries = np.empty(len(a) + len(b), np.int64)
    entries[at_a] = a + np.where(cut_a, size, 0)
    entries[at_b] = b + np.where(cut_b, 2 * size, 0)
    rows = _numerals(size)[entries]
    used = rows != 0
    return rows[used], np.cumsum(np.count_nonzero(used, axis=1))[at_b]


def _chunk(number: int, ids: pa.Array, texts: list[str | None], first: Units, second: Units, with_groups: bool) -> tuple:
    """Align the texts of one chunk: its distinct pairs, their links, each link's pair in order of text, and the texts."""
    split, tokens = _UNIT.split if first.by_unit and second.by_unit else lambda text: [text], []
    parts = [split(t) if t else [] for t in texts]
    units = set(chain.from_iterable(parts))
    for side in (first, second):
        side.learn(units)
        tokens.append([np.frombuffer(b"".join(map(side.__getitem__, p)), np.uint32) for p in parts])
    del parts, units
    whole = [not ((a == NO_TEXT).any() or (b == NO_TEXT).any()) for a, b in zip(*tokens)]
    tokens = [[t if ok else t[:0] for t, ok in zip(side, whole)] for side in tokens]
    n_a, n_b = (np.array([*map(len, side)], np.int64) for side in tokens)
    a, b = (np.concatenate(side).astype(np.int64) for side in tokens)
    link_a, link_b, cut_a, cut_b = merge(np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b]), np.cumsum(n_a) - n_a, n_a)
    row_of = np.repeat(np.arange(len(texts)), n_a)
    which, pairs = pd.factorize(a[link_a] << 32 | b[link_b])
    pair_links = np.bincount(which, minlength=len(pairs))
    order = np.sort(row_of[link_a] * max(len(pairs), 1) + which) % max(len(pairs), 1)
    n_links = np.bincount(row_of[link_a], minlength=len(texts))
    n_groups = np.bincount(row_of[cut_a], minlength=len(texts))
    written, ends = _group_texts(a, b, cut_a, cut_b, max(len(first.sizes), len(second.sizes)))
    ends = np.append(0, ends)[np.append(0, np.cumsum(n_b))]
    groups = [written[s:max(e - 1, s)].tobytes() for s, e in zip(ends[:-1], ends[1:])]
    documents = pa.StructArray.from_arrays([
        ids, *(pa.array(v, pa.int64()) for v in (n_a, n_b, n_groups, n_links)), pa.array([sha256(g).hexdigest() if g else "" for g in groups]),
        pa.array([g.decode() if with_groups else None for g in groups], pa.string())], fields=list(_DOCUMENT))
    return number, pairs, pair_links, np.diff(order.astype("<u4"), prepend=np.uint32(0)).tobytes(), documents


def _aligned(documents: DataFrame, tokenizer_a: str, tokenizer_b: str, id_col: str, text_col: str, with_groups: bool) -> DataFrame:
    sources = []
    for path in (tokenizer_a, tokenizer_b):
        with open(path, "rb") as file:
            sources.append(documents.sparkSession.sparkContext.broadcast(file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = (units_of(s.value) for s in sources)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            _, offsets = text_bytes(batch.column(1).cast(pa.binary()).fill_null(b""))
            for start, end in slices(offsets, CHUNK_BYTES):
                rows = batch.slice(start, end - start)
                number, pairs, counts, links, docs = _chunk(number + 1, rows.column(0), rows.column(1).to_pylist(), first, second, with_groups)
                yield pa.RecordBatch.from_arrays([
                    pa.array([number]), *(pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for v in (pairs, counts)),
                    pa.array([links], pa.binary()), pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs)],
                    names=["chunk", "pairs", "pair_links", "links", "documents"])

    rows = documents.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return stored(rows.mapInArrow(run, _CHUNK), "aligned", HELD_CHUNKS)


def _pair_rows(chunks: DataFrame) -> DataFrame:
    rows = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "pair_links")).alias("at", "row"))
    return rows.select("chunk", "at", F.col("row.pairs").alias("pair"), F.col("row.pair_links").alias("links"))


def _counted(chunks: DataFrame) -> DataFrame:
    """Links of each pair in the whole corpus, and whether no other token of A has more with its token of B."""
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    counts = stored(_pair_rows(chunks).groupBy("pair").agg(F.sum("links").alias("total")).withColumn("b", b_id), "pair-links")
    most = counts.groupBy("b").agg(F.max("total").alias("most"))
    return counts.join(most, "b").select("pair", "b", "total", (F.col("total") == F.col("most")).alias("best"))


def matching_tokens(documents: DataFrame, tokenizer_a: str, tokenizer_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each token of B, the tokens of A that it is linked with most often: b_id, a_id and links; ties give several rows.

    Embeddings of one vocabulary can so be carried over to the other.
    """
    counts = _counted(_aligned(documents, tokenizer_a, tokenizer_b, id_col, text_col, False))
    return counts.where("best").select(F.col("b").alias("b_id"), F.shiftright("pair", 32).alias("a_id"), F.col("total").alias("links"))


def align(documents: DataFrame, tokenizer_a: str, tokenizer_b: str, id_col: str = "doc_id", text_col: str = "text",
          with_groups: bool = True) -> DataFrame:
    """Align the tokens of every text under a byte-level tokenizer (A) and a sentencepiece model (B).

    Both are paths of files on the driver; A reads each text with a blank before it, as B does by itself. Returns ``id_col``,
    n_a, n_b, n_groups, n_links, n_best (links whose pair is the most frequent of its token of B, in the whole corpus), count_sum
    (the corpus-wide links of each link's pair, summed), groups_sha256, and groups as ``a1,a2|b1;a3|b2,b3`` (null unless ``with_groups``).
    A text that is null, empty or not given back by its tokens has none: its numbers are 0 and its groups
    empty. Every row is aligned by itself, so repeated or missing ids do no harm.
    """
    chunks = _aligned(documents, tokenizer_a, tokenizer_b, id_col, text_col, with_groups)
    known = (_pair_rows(chunks).drop("links").join(_counted(chunks), "pair").groupBy("chunk")
             .agg(F.array_sort(F.collect_list(F.struct("at", "total", "best"))).alias("known"))
             .select("chunk", F.col("known.total").alias("totals"), F.col("known.best").alias("best")))
    columns = [("n_a", "long"), ("n_b", "long"), ("n_groups", "long"), ("n_links", "long"), ("n_best", "long"), ("count_sum", "long"),
               ("groups_sha256", "string"), ("groups", "string")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                docs = batch["documents"][row].values
                links = np.cumsum(np.frombuffer(batch["links"][row].as_py(), "<u4"), dtype="<u4")
                ends = np.append(0, np.cumsum(docs.field("n_links").to_numpy()))
                found = {}
                for name in ("best", "totals"):
                    values = batch[name][row].values
                    values = values.to_numpy(zero_copy_only=False).astype(np.int64) if values is not None else np.zeros(0, np.int64)
                    sums = np.append(0, np.cumsum(values[links]))
                    found[name] = pa.array(sums[ends[1:]] - sums[ends[:-1]])
                own = {n: docs.field(n) for n in ("id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups")}
                own |= {"n_best": found["best"], "count_sum": found["totals"]}
                yield pa.RecordBatch.from_arrays([own[n] for n in ("id", *(c for c, _ in columns))], names=["id", *(c for c, _ in columns)])

    shares = -(-chunks.count() // HELD_CHUNKS) or 1
    joined = (chunks.select("chunk", "links", "documents").repartition(shares, "chunk")
              .join(known.repartition(shares, "chunk"), "chunk", "left").select("links", "documents", "totals", "best"))
    return joined.mapInArrow(run, "id long, " + ", ".join(f"{n} {t}" for n, t in columns)).withColumnRenamed("id", id_col)
