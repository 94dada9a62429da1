"""Quality rules against a plain reading of each text."""

from __future__ import annotations

import random
import re
from collections import Counter

from secmaster.llm import quality

SCHEMA = "doc_id long, text string, source string, n_words long"
WORD = r"[^\x20\x09-\x0D]+"


def plain(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed)


def made_up_rows():
    rng = random.Random(4)
    words = ["été", "river", "a|b", "#x", "stone", "🎉"] + [f"w{i}" for i in range(200)]
    prose = lambda n: rng.choice([" ", "  ", "\t"]).join(rng.choices(words, k=n))
    rows = [(i, "\n".join(prose(rng.randint(0, 25)) for _ in range(rng.randint(1, 12))), f"host{i % 2}") for i in range(150)]
    rows = [(i, t + ("\nSubscribe  to our newsletter now" if i % 4 == 0 else ""), h) for i, t, h in rows]
    rows += [(300 + i, "\n".join(["Subscribe to our NEWSLETTER now"] * 3 + [prose(4)] + [" ".join(f"k{i}x{j}" for j in range(60))]), "host0") for i in range(3)]
    boiler = " ".join(f"menu{j}" for j in range(70))
    rows += [(400 + i, f"{boiler}\nonly item {i}", "host1") for i in range(40)]
    rows += [(500 + i, " ".join(f"copied{j}" for j in range(80)), "host0") for i in range(60)]
    rows += [(600, None, None), (601, "", "host0"), (602, " \n \x0b\n", "host0"), (603, "one two three " * 30, None), (604, "a b c a b c", None),
             (None, rows[3][1], "host0"), (7, rows[8][1], "host0"), (7, rows[7][1], "host0")]
    return rows


def test_statistics_and_verdicts(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    got = quality.judge(df).collect()
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted((tuple(r[c] for c in columns) for r in got), key=str) == sorted(((i, *plain(t)) for i, t, _ in rows), key=str)
    kept = {r.doc_id: r.kept for r in got}
    assert not any(kept[400 + i] for i in range(40)), "nothing but boilerplate"
    assert all(kept[500 + i] for i in range(60)), "copies of a sound text are no boilerplate"
    assert all(r.kept or r.base_failed or 400 <= r.doc_id < 440 for r in got)


def test_applied_rules_remove_lines_and_keep_columns(spark):
    df = spark.createDataFrame([(*r, 0) for r in made_up_rows()], SCHEMA)
    out = quality.apply_rules(df)
    assert out.columns == df.columns
    texts = {r.doc_id: r.text for r in out.collect()}
    assert texts and not any("newsletter" in t.lower() for t in texts.values())
    assert 500 in texts and 400 not in texts and 601 not in texts


def test_line_limit_is_the_same_at_every_host_size(spark):
    prose = lambda i: " ".join(f"d{i}x{j}" for j in range(60))
    rows = [(i, prose(i) + ("\nAll rights reserved here" if i < 7 else "\nSeen in six" if i < 13 else ""), "large") for i in range(1000)]
    rows += [(2000 + i, prose(2000 + i) + ("\nAll rights reserved here" if i < 7 else ""), "small") for i in range(8)]
    rows += [(3000 + i, prose(3000) + "\nOnly copied", "large") for i in range(20)]
    texts = {r.doc_id: r.text for r in quality.apply_rules(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)).collect()}
    assert len(texts) == len(rows) and not any("reserved" in t for t in texts.values())
    assert sum("Seen in six" in t for t in texts.values()) == 6 and sum("Only copied" in t for t in texts.values()) == 20


def test_empty_table(spark):
    assert quality.judge(spark.createDataFrame([], SCHEMA)).count() == 0
