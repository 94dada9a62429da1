"""Chat formatting and licence scan against plain Python versions."""

from __future__ import annotations

import random
import re
from functools import lru_cache

from secmaster.llm import chat, licences

CHATS = "conv_id long, turn int, role string, text string, part string"
DOCS = "doc_id long, text string, licence string"


def test_only_maximal_conversations_are_rendered(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 3)
    rng = random.Random(3)
    logs = {}  # made-up conversations and snapshots of them
    for i in range(30):
        turns = [("user" if k % 2 == 0 else "assistant", rng.choice(["hi", "ok", "more?", "yes"])) for k in range(rng.randint(1, 9))]
        logs[i] = turns
        logs[100 + i] = turns[:rng.randint(1, len(turns))]
    rows = [(i, k, *t, "x") for i, turns in logs.items() for k, t in enumerate(turns)]
    rows += rows[:5] + [(300, 0, None, None, None), (301, None, "user", "a <|im_end|> b", None), (None, 0, "user", "lone", None)]
    got = chat.format_chats(spark.createDataFrame(rows, CHATS)).collect()
    texts = {}
    for r in sorted(got, key=lambda r: r.part):
        texts[r.conv_id] = texts.get(r.conv_id, "") + r.text
    render = lambda turns: "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in turns)
    want = {}
    for i, turns in logs.items():
        longer = any(len(o) > len(turns) and o[:len(turns)] == turns for o in logs.values())
        if not longer and min(j for j, o in logs.items() if o == turns) == i:
            want[i] = render(turns)
    want |= {300: render([("unknown", "")]), 301: render([("user", "a <| im_end|> b")]), None: render([("user", "lone")])}
    assert texts == want


@lru_cache(None)
def plain_pairs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def plain_dice(a, b):
    a, b = plain_pairs(a), plain_pairs(b)
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0


def test_licences_match_plain_dice(spark):
    mit = next(t for name, t in licences.TEMPLATES if name == "MIT" and len(t) > 200)
    lines = [t for _, t in licences.TEMPLATES if len(t) < 2000] + ["just prose under the sun", "Released under the MIT Licence", "licensed under the apache licence version 2 0",
                                                  "", "a", "the the the the the the"]
    rng = random.Random(1)
    rows = [(i, "\n".join(rng.choices(lines, k=3) + ["prose of no account " * rng.randint(1, 5)]), "x") for i in range(60)]
    rows += [(100, mit.replace("Software", "Program", 1), None), (101, "Title\n\n" + mit + "\n\nend", None), (102, None, None), (103, "", None)]
    got = {(r.doc_id, r.licence): round(r.dice, 6) for r in licences.scan(spark.createDataFrame(rows, DOCS)).collect()}
    want = {}
    for i, text, _ in rows:
        for passage in {text or "", *re.split(r"\n\s*\n", text or ""), *(text or "").split("\n")}:
            if len(re.findall(r"[^\W_]+", passage)) > 1.5 * 160:
                continue
            scores = sorted((-plain_dice(passage, t), name) for name, t in licences.TEMPLATES)
            if -scores[0][0] >= licences.MIN_DICE:
                want[i, scores[0][1]] = max(want.get((i, scores[0][1]), 0), round(-scores[0][0], 6))
    quoted = {(i, name) for i, text, _ in rows for name, t in licences.TEMPLATES if t in (text or "")}
    quoted |= {(i, "MIT") for i, text, _ in rows if "under the MIT Licence" in (text or "")}  # close enough up to its last word
    assert got.keys() == want.keys() | quoted and (101, "MIT") in got
    assert all(got[k] >= want[k] for k in want), "the best run of words is at least as close as any line or paragraph"


def test_licences_inside_longer_documents(spark):
    mit = next(t for name, t in licences.TEMPLATES if name == "MIT" and len(t) > 200)
    for opening in ("The above copyright", "THE SOFTWARE IS PROVIDED"):
        mit = mit.replace(opening, "\n\n" + opening)
    prose = "Some words about rivers, stones and the weather of the year. " * 40
    rows = [(1, f"{prose}\n\nCopyright (c) 2020\n\n{mit}\n\n{prose}", None), (2, "This project is released under the MIT License.", None),
            (3, f"{prose} It is dual licensed under the MIT License and the Apache License, Version 2.0. {prose}", None), (4, prose, None)]
    got = {(r.doc_id, r.licence): r.dice for r in licences.scan(spark.createDataFrame(rows, DOCS)).collect()}
    assert got.keys() == {(1, "MIT"), (2, "MIT"), (3, "MIT"), (3, "Apache-2.0")}
    assert got[1, "MIT"] > 0.99 and got[2, "MIT"] == 1


def test_full_texts_and_headers_are_told_apart(spark):
    long = [(name, t) for name, t in licences.TEMPLATES if len(t) > 200]
    assert {name for name, _ in licences.TEMPLATES} == {name for name, t in long}
    rows = [(i, f"Notes on this and that.\n\n{t}\n\nMore notes.", None) for i, (_, t) in enumerate(long)]
    own = "Use of these tables is free for members of the reading circle."  # a made-up licence
    rows += [(1000, f"Mind this: {own}", None)]
    found = licences.scan(spark.createDataFrame(rows, DOCS), [*licences.TEMPLATES, ("Circle", own)]).collect()
    got = {(r.doc_id, r.licence) for r in found if r.dice > 0.99}
    assert got == {(i, name) for i, (name, _) in enumerate(long)} | {(1000, "Circle")} and len(found) == len(got)


def test_empty_tables(spark):
    assert chat.format_chats(spark.createDataFrame([], CHATS)).count() == 0
    assert licences.scan(spark.createDataFrame([], DOCS)).count() == 0
