"""SimHash fingerprints and their links against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from secmaster.llm import simhash

SCHEMA = "doc_id long, text string, fp string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    spans = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in spans]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(fps, bits):
    root = {i: i for i in fps}
    find = lambda i: i if root[i] == i else find(root[i])
    for i in fps:
        for j in fps:
            if i < j and bin(fps[i] ^ fps[j]).count("1") <= bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in fps}


def test_matches_all_pairs(spark):
    rng = random.Random(1)
    words = [f"w{i}É" for i in range(300)]
    rows = []
    for i in range(60):
        text = rng.choices(words, k=rng.choice([2, 3, 4, 40, 400]))
        for _ in range(rng.randint(1, 4)):  # near copies
            text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows), rng.choice([" ", "\n", " \x0b", "  "]).join(text).title()))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "One"), (905, rows[0][1]), (905, rows[0][1])]
    got = simhash.near_duplicates(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    fps = {i: plain_fingerprint(t) for i, t in rows}
    want = plain_components(fps, 2)
    assert sorted(map(tuple, got)) == sorted((i, f"{fps[i]:016x}", want[i]) for i, _ in rows)


def test_chain_of_fingerprints_is_one_component(spark):
    fps = {i: (1 << i) - 1 for i in range(0, 63)} | {100 + i: (0xABCDEF << 30) ^ (3 << i) for i in range(20)}
    from secmaster.llm.graph import connected_components
    links = simhash.fingerprint_links(spark.createDataFrame(list(fps.items()), "id long, fp long"), 2)
    found = {r.node: r.component for r in connected_components(links).collect()}
    want = plain_components(fps, 2)
    assert {i: found.get(i, i) for i in fps} == want


def test_empty_table_and_missing_id(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d", "x"), (5, "a b c d", "x"), (None, "lone words here now", "x")]
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(None, 5), (5, 5), (None, None)}
