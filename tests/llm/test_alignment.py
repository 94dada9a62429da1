"""Token alignment against a plain comparison of all token pairs."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from secmaster.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
ODD = [None, "", " ", "\n", "a  b", " \n x", "end \n", "▁ is not a blank", "a\u0085 b　 c", "<s>x</s> <|endoftext|> <0x41>", "日本語 🎉🎉 ok",
       "été \x00 \x1c x", "aaaa" * 300, "It's we'll  12,345.67% (done)...\n\n\tnext", "x" + " " * 70 + "y"]


def token_texts():
    """Ids with their bytes, found for whole texts by the libraries alone."""
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}

    def of(text):
        first = a.encode(" " + text, add_special_tokens=False)
        second = b.encode(text)
        pieces = [b.id_to_piece(i) for i in second]
        return ([(i, bytes(value[c] for c in t)) for i, t in zip(first.ids, first.tokens)],
                [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in zip(second, pieces)])
    return of


def spans(tokens):
    at = 0
    for number, text in tokens:
        yield number, at, at + len(text)
        at += len(text)


def expected(texts):
    of, plain = token_texts(), []
    for text in texts:
        a, b = of(text) if text else ([], [])
        if not text or any(b"".join(t for _, t in side) != b" " + text.encode() for side in (a, b)):
            a, b = [], []
        a, b = list(spans(a)), list(spans(b))
        links, low = [], 0
        for i, start, end in a:
            while low < len(b) and b[low][2] <= start:
                low += 1
            at = low
            while at < len(b) and b[at][1] < end:
                links.append((i, b[at][0]))
                at += 1
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ";".join("|".join(",".join(str(i) for i, _, e in side if s < e <= c) for side in (a, b)) for s, c in zip([0, *cuts], cuts))
        plain.append((len(a), len(b), len(cuts), links, groups))
    counts = Counter(link for row in plain for link in row[3])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(n_a, n_b, cuts, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
             sha256(groups.encode()).hexdigest() if groups else "", groups) for n_a, n_b, cuts, links, groups in plain], counts, most


def made_up_texts():
    rng = random.Random(8)
    words = ["stone", "Unbelievably", "été", "qx7-99", "naïve,", "日本", "don't", "a", "\n\n", "", "x\ty"]
    return [*ODD, *(" ".join(rng.choices(words, k=k)) for k in (1, 2, 30, 400, 5000) for _ in range(4))]


@pytest.mark.parametrize("chunk", [200, 8 << 20])
def test_alignment(spark, monkeypatch, chunk):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk)  # also one chunk per text
    texts = made_up_texts()
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, links string, `a.b` string").coalesce(2)
    want, counts, most = expected(texts)
    got = {r[0]: tuple(r[1:]) for r in alignment.align(df, A, B).collect()}
    assert len(got) == len(rows)
    for number, text in enumerate(texts):
        assert got[number] == want[number], repr(text)[:80]
    matches = {(r.a_id, r.b_id): r.links for r in alignment.matching_tokens(df, A, B).collect()}
    assert matches == {p: n for p, n in counts.items() if most[p[1]] == n}


def test_repeated_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(None, "one text"), (None, "one text"), (1, "one text"), (1, "another")]
    got = alignment.align(spark.createDataFrame(rows, schema), A, B, with_groups=False).collect()
    assert sorted(str(r.doc_id) for r in got) == ["1", "1", "None", "None"] and {r.groups for r in got} == {None}
    assert alignment.align(spark.createDataFrame([], schema), A, B).count() == 0
