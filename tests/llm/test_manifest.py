"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from secmaster.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, tree string, `a.b` string"


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of the nodes, and each one's siblings (left, right) level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i - i % 8
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 8])))
        at = [i // 8 for i in at]
        nodes = [hashed(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def made_up_rows():
    rng = random.Random(3)
    sizes = {"en": 1100, "de": 513, "fr": 512, "": 9, "é": 8, None: 1, "z": 65}
    ids = rng.sample(range(10_000), sum(sizes.values()))
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    return [(i, lang, rng.choice([None, "", "Some Text", f"Éa {i}"]), "x", "y") for i, lang in zip(ids, langs)]


def test_manifest_and_audit(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    built = manifest.build_manifest(df, COLUMNS)
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r for r in rows if r[1] == g), key=lambda r: r[0]) for g in groups}
    trees = {g: tree([leaf(r) for r in members[g]]) for g in groups}
    root, tops = tree([trees[g][0] for g in groups])
    assert built.root == root
    gone, altered = rows[5][0], {r[0] for r in rows[10:400:7]}
    later = [(*r[:2], "changed", *r[3:]) if r[0] in altered else r for r in rows if r[0] != gone] + [(20_000, "en", "new", "", "")]
    got = {r["id"]: r for r in manifest.audit(spark.createDataFrame(later, SCHEMA), built).collect()}
    assert len(got) == len(rows) + 1
    for group, top in zip(groups, tops):
        for row, path in zip(members[group], trees[group][1]):
            found = got[row[0]]
            assert (found.leaf, found.subroot, found.root) == (leaf(row), trees[group][0], root)
            assert [tuple(s) for s in found.above] == path + top
            assert found.verified == (row[0] not in altered | {gone}) == (found.folded_root == root)
    assert got[gone].folded_root is None and got[20_000].leaf is None and not got[20_000].verified


@pytest.mark.parametrize("rows", [[], [(1, None, None, "", "")], [(None, "en", "a", "", "")] * 3 + [(4, "en", "b", "", "")] * 2])
def test_empty_single_and_repeated_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    built = manifest.build_manifest(df, COLUMNS)
    checked = manifest.audit(df, built).collect()
    assert len(checked) == len(rows) and all(r.verified for r in checked)
    if not rows:
        assert built.root is None
    else:
        in_order = sorted(rows, key=lambda r: r[0] or 0)
        assert built.root == tree([leaf(r) for r in in_order])[0]
