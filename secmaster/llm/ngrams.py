"""Language-model scores from an n-gram trie in Elias-Fano levels that tasks map into memory.

A level is a sorted set of keys, each split in a slot and low bits. The slots' element
counts are a monotone sequence kept in unary: slot s ends at the s-th zero bit. The first level has the
words by hash; a word's rank is its id. Each further level has the word sequences that occur, one word longer:
the slot is the position of the words before in the level above, the low bits are the last word's id, and beside
each stands its smoothed probability, quantised. Levels are cut into buckets. The
successors of a sequence lie in the bucket that is numbered like its own; those of a very frequent one
are dealt over buckets of their own by ranges of word ids. Text touches nearly every file of a level, so in large
levels buckets that follow each other share a file.
"""

from __future__ import annotations

import io
import uuid
from collections import OrderedDict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secmaster.llm.repeats import SpanHash
from secmaster.llm.tables import open_folder, slices, stored, text_bytes, whole_groups

PRIOR = 200.0  # weight, in tokens, of the probability after a shorter context in that after a longer one
BUCKET = 1_000_000  # words, or training tokens, per bucket of a level, about
FILES = 256  # files per level, about, until each holds SHARED buckets
SHARED = 16
CACHE_BYTES = 256 << 20  # arrays of buckets that a worker keeps open
RUN_BYTES = 6 << 20  # text that a worker follows down the levels at a time; a longer text stands alone
STEPS = 4096  # quantisation steps per power of ten
END = np.uint64(0x6C62272E07BB0142)  # stands for the end of a text among word hashes

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_EACH, _TOP = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)  # one, and the highest bit, of each byte
_SELECT = np.array([[([i for i in range(8) if b >> i & 1] + [8] * 8)[r] for r in range(8)] for b in range(256)])


class Level:
    """Sorted keys (slot, low) with arrays beside them; finds the positions of many keys at once."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays, self.low = arrays, arrays["low"]
        self.bits, self.zeros = arrays["bits"], arrays["zeros"]

    @staticmethod
    def build(slot: np.ndarray, low: np.ndarray, slots: int, **beside: np.ndarray) -> dict[str, np.ndarray]:
        bits = np.zeros(-(-(len(slot) + slots) // 64) * 64, bool)
        bits[slot + np.arange(len(slot))] = True
        bits = np.packbits(bits, bitorder="little").view("<u8")
        zeros = np.cumsum(64 - np.bitwise_count(bits), dtype=np.int64)
        return {"bits": bits, "zeros": np.append(0, zeros), "low": low, **beside}

    def _ends(self, slot: np.ndarray) -> np.ndarray:
        """Elements in slots up to ``slot``: the position of its zero bit, less the zeros before it."""
        word = np.searchsorted(self.zeros, slot, side="right") - 1
        holes, rank = ~self.bits[word], (slot - self.zeros[word]).view(np.uint64)
        upto = np.bitwise_count(holes.view(np.uint8)).view("<u8") * _EACH  # byte by byte, the zeros up to its end
        byte = np.bitwise_count(((rank * _EACH | _TOP) - upto) & _TOP).astype(np.uint64) << np.uint64(3)
        before = upto << np.uint64(8) >> byte & np.uint64(255)
        return word * 64 + byte.view(np.int64) + _SELECT[holes >> byte & np.uint64(255), rank - before] - slot

    def find(self, slot: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Position of each key, -1 where it is absent: a binary search inside its slot."""
        if not len(self.low):
            return np.full(len(slot), -1)
        inside = np.minimum(slot, self.zeros[-1] - 1)
        ends = self._ends(np.concatenate([np.maximum(inside - 1, 0), inside]))
        at, left = np.where(inside > 0, ends[:len(slot)], 0), ends[len(slot):]
        left = np.where(slot == inside, left - at, 0)
        some = left > 0
        at = np.where(some, at, 0)
        for _ in range(int(left.max(initial=1) - 1).bit_length()):
            half = left >> 1
            at += half * (self.low[at + half] <= low)
            left -= half
        return np.where(some & (self.low[at] == low), at, -1)


def _store(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays to one Arrow file, each as a list in its only row."""
    files, path = open_folder(uri)
    files.create_dir(path.rsplit("/", 1)[0], recursive=True)
    lists = [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), pa.array(a)) for a in arrays.values()]
    batch, part = pa.RecordBatch.from_arrays(lists, names=list(arrays)), f"{path}.{uuid.uuid4().hex}"
    with files.open_output_stream(part) as file, pa.ipc.new_file(file, batch.schema) as out:
        out.write_batch(batch)
    files.move(part, path)


_held: OrderedDict[str, tuple[Level, int]] = OrderedDict()


def _load(uri: str) -> Level:
    """A bucket, mapped into memory where the shared folder is mounted, else read."""
    if uri in _held:
        _held.move_to_end(uri)
        return _held[uri][0]
    files, path = open_folder(uri)
    file = pa.memory_map(path) if isinstance(files, pafs.LocalFileSystem) else files.open_input_file(path).read()
    batch = pa.ipc.open_file(file).get_batch(0)
    level = Level({name: column.values.to_numpy() for name, column in zip(batch.schema.names, batch.columns)})
    _held[uri] = level, batch.nbytes
    size = sum(size for _, size in _held.values())
    while size > CACHE_BYTES and len(_held) > 1:
        size -= _held.popitem(last=False)[1][1]
    return level


def _distinct(keys: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct values of ``keys``, which are below ``bound``, the place of each key among them, and their counts."""
    shift = len(keys).bit_length()
    if int(bound).bit_length() + shift > 63:
        return np.unique(keys, return_inverse=True, return_counts=True)
    both = np.sort(keys << shift | np.arange(len(keys)))  # plain numbers sort much faster than positions by keys
    ordered, back = both >> shift, np.empty(len(keys), np.int64)
    new = np.diff(ordered, prepend=-1) > 0
    back[both & (1 << shift) - 1] = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    return ordered[first], back, np.diff(first, append=len(keys))


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of the texts at ``offsets``, A-Z in lower case, and END after each text; also tokens per text."""
    word = ~_SPACE[data]
    first = np.append(True, ~word[:-1])
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    last = np.append(first[1:], True) | np.append(~word[1:], True)
    starts, ends = np.flatnonzero(word & first[:len(word)]), np.flatnonzero(word & last[:len(word)]) + 1
    hashes = SpanHash(_LOWER[data])(starts, ends).view(np.uint64)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    upto = np.searchsorted(starts, offsets[1:])
    return np.insert(hashes, upto, END), np.diff(upto, prepend=0) + 1


def _batch_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    parts = [token_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in slices(offsets)]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, whose last column is the text, in pieces of about ``RUN_BYTES``."""
    for batch in batches:
        if len(batch):
            for a, b in slices(text_bytes(batch.column(batch.num_columns - 1))[1], RUN_BYTES):
                yield batch.slice(a, b - a)


@dataclass
class Split:
    """Contexts whose successors have buckets of their own: place, count and first bucket of each."""

    place: np.ndarray
    count: np.ndarray
    first: np.ndarray
    start: int  # the first of all these buckets


@dataclass
class Run:
    """Tokens in a row, and the sequences of one level that end at them.

    ``rank`` points from each token to its sequence in ``place`` and ``count``; the last one stands for none.
    """

    word: np.ndarray
    ids: np.ndarray
    end: int
    base: np.ndarray
    score: np.ndarray
    rank: np.ndarray
    place: np.ndarray
    count: np.ndarray


@dataclass
class Successors:
    """The distinct sequences, one word longer, of a run: bucket and key of each, ``one`` token that ends it, and where all stand."""

    bucket: np.ndarray
    slot: np.ndarray
    last: np.ndarray
    tokens: np.ndarray
    back: np.ndarray
    one: np.ndarray
    count: np.ndarray
    before: np.ndarray


class Model:
    """Where the levels are and how their keys are cut; small enough to send to every task."""

    def __init__(self, folder: str, order: int, word_bits: int):
        self.folder, self.order, self.word_bits, self.limit, self.prior = folder, order, word_bits, BUCKET, PRIOR
        self.sizes, self.tokens = np.zeros(1 << word_bits, np.int64), 0
        self.splits: dict[int, Split] = {}
        self.filled: dict[int, np.ndarray] = {}  # files of each level
        self.shared = 1  # buckets in a file

    @property
    def words(self) -> int:
        return int(self.sizes.sum())

    def finish_words(self, sizes: dict[int, int], tokens: int) -> None:
        for bucket, size in sizes.items():
            self.sizes[bucket] = size
        self.tokens = tokens
        self.firsts = np.append(0, np.cumsum(self.sizes))
        self.span = -(-self.words // (-(-tokens // self.limit) or 1)) or 1
        self.buckets = -(-self.words // self.span)
        self.shared = min(SHARED, -(-self.buckets // FILES) or 1)

    def split(self, level: int, place: np.ndarray, count: np.ndarray) -> None:
        """Give the successors of frequent sequences, in ``level``, buckets of their own."""
        order = np.argsort(place)
        ends = self.buckets + np.cumsum(-(-count[order] // self.limit))
        self.splits[level] = Split(place[order], count[order], np.append(self.buckets, ends)[:-1], self.buckets)
        self.buckets = int(ends[-1]) if len(ends) else self.buckets

    def word_key(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bucket, slot and low bits of word hashes; there are about as many slots as words."""
        rest = hashes << np.uint64(self.word_bits)
        slot = (rest >> np.uint64(44)).astype(np.int64)
        return (hashes >> np.uint64(64 - self.word_bits)).astype(np.int64) if self.word_bits else np.zeros(len(hashes), np.int64), \
            slot, (rest >> np.uint64(12)).astype(np.uint32)

    def find_words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id (-1 if unknown) and count of each word; ``hashes`` are sorted."""
        ids, counts = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        bucket, slot, low = self.word_key(hashes)
        for a, b in _runs(bucket):
            if self.sizes[bucket[a]]:
                level = _load(f"{self.folder}/1/{bucket[a]}")
                at = level.find(slot[a:b], low[a:b])
                ids[a:b] = np.where(at < 0, -1, at + self.firsts[bucket[a]])
                counts[a:b] = np.where(at < 0, 0, level.arrays["count"][at])
        return ids, counts

    def place(self, ids: np.ndarray) -> np.ndarray:
        """Bucket, in the upper half, and position there under which a word's successors are kept."""
        return (ids // self.span << 32) + ids % self.span

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Probability of a word by its own count."""
        return (counts + 1) / (self.tokens + self.words + 1)

    def start(self, hashes: np.ndarray) -> Run:
        """The words of a run of tokens. It follows an END and holds one."""
        coded = pa.array(hashes).dictionary_encode()
        unique = coded.dictionary.to_numpy()
        order = np.argsort(unique)
        unique, word = unique[order], np.argsort(order)[coded.indices.to_numpy()]
        ids, counts = self.find_words(unique)
        base = np.log10(self.base(counts))[word]
        return Run(word, ids, int(np.searchsorted(unique, END)), base, base, word, np.append(self.place(ids), 0), np.append(counts, 0))

    def successors(self, run: Run, level: int) -> Successors:
        """The sequences of ``level`` whose words before the last, and the last, are known. No context reaches back beyond an END."""
        if level == 2:
            before = np.append(run.end, run.rank[:-1])
        else:
            before = np.append(-1, np.where(run.word[:-1] == run.end, -1, run.rank[:-1]))
        tokens = np.flatnonzero((run.count[before] > 0) & (run.ids[run.word] >= 0))
        keys, back, count = _distinct(before[tokens] * len(run.ids) + run.word[tokens], len(run.count) * len(run.ids))
        one = np.empty(len(keys), np.int64)
        one[back] = tokens
        context, last = np.divmod(keys, len(run.ids))
        place, last = run.place[context], run.ids[last]
        bucket, slot = place >> 32, place & 0xFFFFFFFF
        often = np.flatnonzero(run.count[context] > self.limit)
        if len(often):
            split = self.splits[level]
            parts = -(-run.count[context[often]] // self.limit)
            bucket[often] = split.first[np.searchsorted(split.place, place[often])] + last[often] * parts // self.words
            slot[often] = 0
        return Successors(bucket, slot, last, tokens, back, one, count, before)

    def follow(self, run: Run, level: int) -> Run:
        """The same run with the sequences of ``level`` and the scores that they give."""
        new = self.successors(run, level)
        place, count, code = (np.zeros(len(new.slot) + 1, np.int64) for _ in range(3))
        order = np.argsort(new.bucket, kind="stable")
        bucket, slot, last = new.bucket[order], new.slot[order], new.last[order]
        file = bucket // self.shared
        filled = np.isin(file, self.filled[level])
        for a, b in _runs(file):
            if filled[a]:
                held, inner = _load(f"{self.folder}/{level}/{file[a]}"), bucket[a:b] % self.shared
                slots, first = held.arrays["slots"], held.arrays["first"]
                here = slot[a:b] + slots[inner]
                at = held.find(np.where(here < slots[inner + 1], here, held.zeros[-1]), last[a:b])
                seen = np.flatnonzero(at >= 0)
                rows, at = order[a + seen], at[seen]
                place[rows], code[rows] = (bucket[a + seen] << 32) + at - first[inner[seen]], held.arrays["code"][at]
                count[rows] = held.arrays["count"][at] if level < self.order else 1
        score = run.score + np.log10(self.prior / (run.count[new.before] + self.prior))
        seen = count[new.back] > 0
        score[new.tokens[seen]] = code[new.back[seen]] / -STEPS
        rank = np.full(len(run.word), -1)
        rank[new.tokens] = new.back
        return Run(run.word, run.ids, run.end, run.base, score, rank, place, count)

    def codes(self, level: int, bucket: int, keys: np.ndarray, counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Quantised probabilities of the sequences of a bucket.

        ``shorter`` tells the last word's probability after one word less: by its count in the second level, then by the code.
        """
        slot, split = keys // self.words, self.splits[level]
        if bucket >= split.start:
            context = split.count[np.searchsorted(split.first, bucket, side="right") - 1]
        else:
            context = np.bincount(slot, counts)[slot]  # each time it occurs, one word follows
        less = self.base(shorter) if level == 2 else 10 ** (shorter / -STEPS)
        chance = (counts + self.prior * less) / (context + self.prior)
        return np.minimum(np.round(-np.log10(chance) * STEPS), 65535).astype(np.uint16)

    def store(self, level: int, file: int, buckets: dict[int, dict[str, np.ndarray]]) -> None:
        """Write the buckets of a file: their sequences in a row, with the first slot and sequence of each."""
        slots, first = np.zeros((2, self.shared + 1), np.int64)
        for bucket, held in buckets.items():
            slots[bucket % self.shared + 1], first[bucket % self.shared + 1] = int(held["slot"][-1]) + 1, len(held["slot"])
        slots, first = np.cumsum(slots), np.cumsum(first)
        slot = np.concatenate([held.pop("slot") + slots[bucket % self.shared] for bucket, held in buckets.items()])
        beside = {name: np.concatenate([held.pop(name) for held in buckets.values()]) for name in list(next(iter(buckets.values())))}
        _store(f"{self.folder}/{level}/{file}", Level.build(slot, beside.pop("low"), int(slots[-1]), **beside) | {"slots": slots, "first": first})


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    cuts = np.flatnonzero(np.diff(values)) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)]) if len(values) else iter(())


def _word_counts(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                words, counts = np.unique(_batch_tokens(batch.column(0))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(texts: DataFrame, model: Model, level: int) -> DataFrame:
    """Counts of the word sequences of ``level``, as compressed sorted arrays by bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = zstandard.ZstdCompressor(3)
        pack = lambda numbers: zstd.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T))  # like bytes together
        for batch in _short(batches):
            tokens = model.start(_batch_tokens(batch.column(0))[0])
            for upper in range(2, level):
                tokens = model.follow(tokens, upper)
            new = model.successors(tokens, level)
            keys = new.slot * model.words + new.last
            order = np.lexsort((keys, new.bucket))
            keys, bucket, count = keys[order], new.bucket[order], new.count[order]
            one = new.one[order]
            shorter = tokens.count[tokens.word[one]] if level == 2 else np.round(tokens.score[one] * -STEPS).astype(np.int64)
            runs = list(_runs(bucket))
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(bucket[a]) for a, _ in runs], pa.int64()),
                 pa.array([pack(np.diff(keys[a:b], prepend=0)) for a, b in runs], pa.binary()),
                 pa.array([pack(count[a:b]) for a, b in runs], pa.binary()),
                 pa.array([pack(shorter[a:b]) for a, b in runs], pa.binary())], names=["bucket", "keys", "counts", "shorter"])

    return texts.mapInArrow(run, "bucket long, keys binary, counts binary, shorter binary")


def _add_level(texts: DataFrame, model: Model, level: int) -> list:
    """Write a level and return a row for each file (its number as ``bucket``, ``at`` is -1) and for each frequent sequence."""
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Each bucket with its keys, their counts and what ``shorter`` says of them."""
        unpack = zstandard.ZstdDecompressor()
        read = lambda column: [np.frombuffer(unpack.decompress(x.as_py()), np.uint8).reshape(8, -1).T.copy().view(np.int64)[:, 0] for x in column]
        for table in whole_groups(batches, ["bucket"]):
            buckets = table["bucket"].to_numpy()
            for a, b in _runs(buckets):
                part = table.slice(a, b - a)
                keys = np.concatenate([np.cumsum(x) for x in read(part["keys"])])
                counts, shorter = np.concatenate(read(part["counts"])), np.concatenate(read(part["shorter"]))
                order = np.argsort(keys, kind="stable")
                first = np.flatnonzero(np.diff(keys[order], prepend=-1))
                yield int(buckets[a]), keys[order[first]], np.add.reduceat(counts[order], first), shorter[order[first]]

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = np.min_scalar_type(model.words)
        for file, group in groupby(merged(batches), lambda bucket: bucket[0] // model.shared):
            buckets, often = {}, [(file, -1, 0)]
            for bucket, keys, counts, shorter in group:
                slot, last = np.divmod(keys, model.words)
                buckets[bucket] = {"slot": slot.astype(np.uint32), "low": last.astype(small), "code": model.codes(level, bucket, keys, counts, shorter)}
                if level < model.order:
                    buckets[bucket]["count"] = counts.astype(np.min_scalar_type(counts.max()))
                often += [(bucket, int(at), int(counts[at])) for at in np.flatnonzero(counts > model.limit)]
            model.store(level, file, buckets)
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*often)], names=["bucket", "at", "n"])

    return _counts(texts, model, level).repartition(F.expr(f"bucket div {model.shared}")).sortWithinPartitions("bucket") \
        .mapInArrow(store, "bucket long, at long, n long").collect()


def train(texts: DataFrame, folder: str, order: int) -> Model:
    """Count the words and the sequences of up to ``order`` words of all ``texts`` (one binary column) and write the levels to ``folder``.

    The driver gets one row per file and per sequence with more than ``BUCKET`` occurrences.
    """
    words = stored(_word_counts(texts), "word-counts")
    distinct, tokens = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    model = Model(folder, order, max(0, (distinct // BUCKET).bit_length()))

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket"]):
            hashes, counts = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
            by_hash = np.argsort(hashes)
            bucket, slot, low = model.word_key(hashes[by_hash])
            for a, b in _runs(bucket):
                _store(f"{folder}/1/{bucket[a]}", Level.build(slot[a:b], low[a:b], 1 << 20, count=counts[by_hash[a:b]]))
                yield pa.RecordBatch.from_arrays([pa.array([bucket[a]]), pa.array([b - a])], names=["bucket", "size"])

    bits = model.word_bits
    cut = words.withColumn("bucket", F.shiftrightunsigned("word", 64 - bits) if bits else F.lit(0).cast("long"))
    sizes = cut.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(store_words, "bucket long, size long").collect()
    model.finish_words({r.bucket: r["size"] for r in sizes}, tokens)

    often = np.sort(np.array([r.word for r in words.where(F.col("n") > BUCKET).select("word").collect()], np.int64).view(np.uint64))
    ids, counts = model.find_words(often)
    places = model.place(ids)
    for level in range(2, order + 1):
        model.split(level, places, counts)
        rows = _add_level(texts, model, level)
        model.filled[level] = np.array(sorted(r.bucket for r in rows if r["at"] < 0) or [-1])
        often = [r for r in rows if r["at"] >= 0]
        places, counts = np.array([(r.bucket << 32) + r["at"] for r in often], np.int64), np.array([r.n for r in often], np.int64)
    return model


def score_documents(documents: DataFrame, folder: str, held_out: F.Column, order: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all documents by a model of those that are not ``held_out``, which sees ``order`` - 1 words of context.

    Returns per row ``id_col``, held_out, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score and score, the log10 probabilities of the text by word counts with
    one added and by the model. The probability of a word after a context is its share there, with
    ``PRIOR`` tokens' weight given to that after one word less. A null text is empty. The levels are
    written to ``folder``, a URI that all executors share.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                            F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    model = train(rows.where("NOT held_out").select("text"), folder, order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _short(batches):
            hashes, sizes = _batch_tokens(batch["text"])
            starts = np.cumsum(sizes) - sizes
            tokens = model.start(hashes)
            known = tokens.ids[tokens.word] >= 0
            for level in range(2, order + 1):
                tokens = model.follow(tokens, level)
            known, base, score = (np.add.reduceat(x, starts, dtype=t) for x, t in ((known, np.int64), (tokens.base, float), (tokens.score, float)))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["held_out"], pa.array(sizes), pa.array(known), pa.array(np.full(len(batch), model.tokens)), pa.array(base), pa.array(score)],
                names=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return rows.mapInArrow(run, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double") \
        .withColumnRenamed("id", id_col)
