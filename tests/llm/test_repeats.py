"""Removal of repeated passages against a plain dictionary of all strings."""

from __future__ import annotations

import hashlib
import random

import pytest

from secmaster.llm import repeats

SCHEMA = "doc_id long, text string, id string"


def brute_force(rows, length):
    """(id, size, removed, spans, digest) per row; rows in order of id, then text."""
    seen, out = set(), []
    for doc_id, text in sorted(((i, (t or "").encode()) for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if text[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(text[i:i + length])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((doc_id, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def made_up_rows(rng):
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(60)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passages = [prose(rng.randint(15, 60)) for _ in range(5)]
    rows = [(i, prose(rng.randint(0, 80)) + rng.choice([*passages, "", ""]) + prose(rng.randint(0, 30))) for i in range(80)]
    rows += [(100 + i, rows[i][1]) for i in range(0, 30, 3)]
    rows += [(200, "a" * 700), (201, "ab" * 300), (202, "a" * 150 + "ab" * 60), (203, None), (204, ""), (205, "x" * 99),
             (206, (prose(9) + " ") * 12), (None, passages[0]), (7, passages[1]), (7, rows[7][1]), (7, rows[7][1])]
    return rows


@pytest.mark.parametrize("hot", [4000, 1])
def test_matches_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT_PHRASES", hot)
    rows = made_up_rows(random.Random(hot))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(5)
    got = repeats.remove_repeats(df).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, 100)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
