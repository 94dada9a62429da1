"""Packing and token-id files against whole-text encodings."""

from __future__ import annotations

import itertools
import os
import random
import string
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from secmaster.llm import idfiles, packing
from secmaster.llm.tokens import Encoder

SCHEMA = "doc_id long, text string, length string"
FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATH = os.path.join(FOLDER, "word_bpe_49k.json")
ODD = ["", " ", "It's a TEST, isn't it? we're 12.5% (done)...", "ÉCOLE déjà vu é ́x", "日本語 text 🎉🎉 ok", "a" * 500,
       "end<|endoftext|>next", "tab\tline\nbreak\x0bv\x1cfs\x85nel", "Σίσυφος ΟΔΟΣ", "İstanbul ﬁne Ǆ ǅ"]


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_whole_texts(name):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    with open(os.path.join(FOLDER, name), encoding="utf-8") as file:
        encode = Encoder(file.read())
    for text in [*ODD, " ".join(ODD), "\n".join(reversed(ODD))]:
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == whole(tokenizer, text)


def test_marks_after_words_are_encoded_once():
    tokenizer, asked = Tokenizer.from_file(PATH), []

    class Watched:
        def encode(self, text, **options):
            asked.append(text)
            return tokenizer.encode(text, **options)

    with open(PATH, encoding="utf-8") as file:
        encode = Encoder(file.read())
    assert encode.by_word
    encode.words.tokenizer = Watched()
    text = " ".join(word + marks for marks in ["%%%", "$$).", "'\"_"] for word in ["stone", "River", "d\u00e9j\u00e0"])
    assert np.frombuffer(encode(text.encode()), "<u4").tolist() == whole(tokenizer, text)
    assert asked == ["%%%", "$$).", "'\"_"]


def test_encoder_knows_every_latin_letter_and_mark():
    with open(PATH, encoding="utf-8") as file:
        encode = Encoder(file.read())
    text = " ".join(f"x{chr(c)}y{mark}" for c in range(65, 0x260) for mark in ["", *string.punctuation, "...", "'?"])
    assert np.frombuffer(encode(text.encode()), "<u4").tolist() == whole(Tokenizer.from_file(PATH), text)


def made_up_rows():
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["stone", "river", "Éa", "qx7"], k=rng.choice([0, 3, 50, 900, 2500])))) for i in range(120)]
    return [*rows, *((500 + i, t) for i, t in enumerate(ODD)), (700, None), (3, "again"), (3, "again"), (None, "no id")]


def test_packs_every_token_once(spark):
    rows, tokenizer = made_up_rows(), Tokenizer.from_file(PATH)
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).coalesce(2)
    pieces = packing.pack(df, PATH).collect()
    got, want = [], []
    for _, group in itertools.groupby(sorted((p for p in pieces if p.doc_id not in (None, 3)), key=lambda p: (p.doc_id, p.start)), lambda p: p.doc_id):
        group = list(group)
        assert [p.start for p in group] == list(itertools.accumulate([0, *(p.length for p in group)]))[:-1]
        assert all(p.ids_crc32 == zlib.crc32(p.ids) and p.length * 4 == len(p.ids) for p in group)
        got.append((group[0].doc_id, np.frombuffer(b"".join(p.ids for p in group), "<u4").tolist()))
    want = [(i, [*whole(tokenizer, t), 1]) for i, t in rows if i not in (None, 3)]
    assert sorted(got) == sorted(want)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == list(itertools.accumulate([0, *(n for _, n in parts)]))[:-1]
        assert sum(n for _, n in parts) <= 2048
    assert sum(p.length for p in pieces) == sum(len(whole(tokenizer, t)) + 1 for _, t in rows)
    assert len(sequences) <= 2 + -(-sum(p.length for p in pieces) // 2048)


def test_window_is_as_full_as_any_choice():
    rng = random.Random(2)
    for _ in range(200):
        lengths = [rng.randint(1, 40) for _ in range(rng.randint(1, 9))]
        counts = {n: lengths.count(n) for n in lengths}
        chosen = packing.fullest_window(counts, 60)
        assert all(0 < c <= counts[n] for n, c in chosen.items())
        rest = list(lengths)
        rest.remove(max(lengths))
        best = max(s + max(lengths) for r in range(len(lengths)) for c in itertools.combinations(rest, r) if (s := sum(c)) + max(lengths) <= 60)
        assert sum(n * c for n, c in chosen.items()) == best


def test_id_files_round_trip(spark, monkeypatch):
    monkeypatch.setattr(idfiles, "KEYS_PER_BUCKET", 40)
    rows, tokenizer = made_up_rows(), Tokenizer.from_file(PATH)
    folder = tempfile.mkdtemp(prefix="run-")
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    got = idfiles.round_trip(spark, df, folder, PATH).collect()
    start, want = 0, []
    for i, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*whole(tokenizer, t), 2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted((r[:4] for r in map(tuple, got)), key=lambda r: r[1]) == want
    absent = spark.createDataFrame([(10**9, 0, b) for b in range(4)], "id long, part long, bucket int")
    assert idfiles.find_ids(absent, folder).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(3).choice(10**7, 20_000, replace=False).astype(np.uint64)
    assert sorted(idfiles.PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack(empty, PATH).count() == 0
    assert idfiles.round_trip(spark, empty, tempfile.mkdtemp(prefix="run-"), PATH).count() == 0
