"""Language-model scores against counts in plain dictionaries."""

from __future__ import annotations

import math
import os
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from secmaster.llm import ngrams

SCHEMA = "doc_id long, text string, score string"


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def made_up_rows():
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)] + ["Été", "été", "🎉"]
    rows = []
    for i in range(200):
        at, text = rng.randrange(300), []
        for _ in range(rng.randint(0, 80)):  # each word is followed by one of few
            at = (at * 7 + rng.randrange(4)) % len(words)
            text.append(words[at])
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(text).title()))
    return [*rows, (300, None), (301, ""), (302, " \n"), (303, "unseen words only"), (None, "w1 w2"), (5, "w1"), (5, "w1")]


@pytest.mark.parametrize("order, bucket", [(2, 1_000_000), (2, 50), (3, 1_000_000), (3, 50), (4, 7)])
def test_matches_dictionaries_and_beats_base(spark, monkeypatch, order, bucket):
    monkeypatch.setattr(ngrams, "BUCKET", bucket)
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    held = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    got = ngrams.score_documents(df, "file://" + tempfile.mkdtemp(prefix="run-"), held, order).collect()
    out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    single, longer = Counter(), Counter()

    def grams(words):
        """Each word with up to order - 1 words before it; None marks both ends of a text."""
        row = [None, *words]
        return [tuple(row[max(0, i - order + 1):i + 1]) for i in range(1, len(row))]

    for i, text in rows:
        if not out(i):
            single.update(tokens(text))
            for gram in grams(tokens(text)):
                longer.update(gram[a:] for a in range(len(gram) - 1))
    contexts = Counter()
    for gram, n in longer.items():
        contexts[gram[:-1]] += n
    total = sum(single.values())
    own = lambda w: (single[w] + 1) / (total + len(single) + 1)

    def after(gram):
        if len(gram) == 1:
            return own(gram[0])
        return (longer[gram] + ngrams.PRIOR * after(gram[1:])) / (contexts[gram[:-1]] + ngrams.PRIOR)

    want = [(i, out(i), len(t), sum(single[w] > 0 for w in t), total, sum(math.log10(own(w)) for w in t),
             sum(math.log10(after(g)) for g in grams(t))) for i, t in ((i, tokens(text)) for i, text in rows)]
    key = lambda r: (str(r[0]), r[2])
    for a, b in zip(sorted(map(tuple, got), key=key), sorted(want, key=key), strict=True):
        assert a[:5] == b[:5] and abs(a[5] - b[5]) < 1e-6 and abs(a[6] - b[6]) <= b[2] * (order - 1) * 0.5 / ngrams.STEPS + 1e-9
    assert sum(r.score - r.base_score for r in got if r.held_out) > 0


def test_levels_find_keys():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 5000 * 256, 3000))
    level = ngrams.Level(ngrams.Level.build(keys >> 8, (keys & 255).astype(np.uint8), 5000))
    asked = np.arange(5000 * 256)
    found = level.find(asked >> 8, asked & 255)
    assert (found[keys] == np.arange(len(keys))).all() and (found >= 0).sum() == len(keys)


def test_large_levels_have_few_files(spark, monkeypatch):
    """Each piece of text opens nearly all files, so their number must not grow with the training text."""
    monkeypatch.setattr(ngrams, "BUCKET", 20)
    monkeypatch.setattr(ngrams, "FILES", 30)
    folder = tempfile.mkdtemp(prefix="run-")
    texts = spark.createDataFrame([((r[1] or "").encode(),) for r in made_up_rows()], "text binary")
    model = ngrams.train(texts, "file://" + folder, 3)
    assert model.buckets > 200
    for level in (2, 3):
        files = [name for name in os.listdir(f"{folder}/{level}") if not name.startswith(".")]
        assert 10 < len(files) < model.buckets / 8


def test_empty_table(spark):
    folder = "file://" + tempfile.mkdtemp(prefix="run-")
    assert ngrams.score_documents(spark.createDataFrame([], SCHEMA), folder, F.lit(False)).count() == 0
    folder = "file://" + tempfile.mkdtemp(prefix="run-")
    assert ngrams.score_documents(spark.createDataFrame([(1, "all held out", "")], SCHEMA), folder, F.lit(True)).first().n_known == 0
