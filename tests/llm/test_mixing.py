"""Mixing: held-out accuracy of the classifier and how well the mix meets its targets."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from secmaster.llm import mixing

SCHEMA = "doc_id long, text string, rate string"
DOMAINS = {"good": 0.8, "poor": 0.2, "toxic": 0.0}


def made_up_rows(n, seed):
    """Prose of common words; some domains add words of their own."""
    rng = random.Random(seed)
    words, own = [f"w{i}" for i in range(400)], {"good": [], "poor": ["BUY!!", "NOW!!", "FREE!!"], "toxic": ["idiot", "scum", "worthless"]}
    rows = []
    for i in range(n):
        domain = rng.choices(list(DOMAINS), [7, 2, 1])[0]
        text = rng.choices(words, k=rng.randint(20, 200)) + own[domain] * rng.randint(1, 3)
        rng.shuffle(text)
        rows.append((i, " ".join(text), domain))
    return rows


def test_mix_meets_targets(spark):
    labelled = spark.createDataFrame([(t, d) for _, t, d in made_up_rows(600, 1)], "text string, domain string")
    rows = made_up_rows(1500, 2)
    df = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(9000, None, None), (None, "", None)], SCHEMA)
    out = mixing.mix(df, labelled, DOMAINS)
    got = out.select(F.col("doc_id").alias("i"), "tokens", "p", F.col("rate").alias("r"), "copies").collect()
    assert len(got) == 1502
    truth = {i: d for i, _, d in rows}
    right = sum(max(zip(r.p, DOMAINS))[1] == truth[r.i] for r in got if r.i in truth)
    assert right > 0.97 * len(rows)
    expected = [sum(r.tokens * r.p[k] * r.r for r in got) for k in range(3)]
    assert abs(expected[0] / sum(expected) - 0.8) < 0.01 and expected[2] / sum(expected) < 0.005
    assert all(r.r >= 0 and abs(r.copies - r.r) < 1 for r in got)
    drawn = mixing.mixed_documents(df, labelled, DOMAINS)
    assert drawn.columns == df.columns and drawn.count() == sum(r.copies for r in got)


def test_style_is_learned_from_the_labels(spark):
    rng = random.Random(5)  # made-up texts that differ in the marks between their words only

    def text(domain):
        marks = ["~~", "^^ ", " <> "] if domain == "poor" else [" ", " ", ", ", ". "]
        return "".join(f"w{rng.choice('abcdefghij')}" + rng.choice(marks) for _ in range(60))

    labelled = spark.createDataFrame([(text(d), d) for d in ["good", "poor"] * 100], "text string, domain string")
    model = mixing.learn_domains(labelled, ["good", "poor"])
    rows = spark.createDataFrame([(i, text(["good", "poor"][i % 2]), "x") for i in range(100)], SCHEMA)
    assert all(r.p[r.doc_id % 2] > 0.9 for r in mixing.posteriors(rows, model).collect())


def test_nothing_known_or_empty(spark):
    none = spark.createDataFrame([], "text string, domain string")
    assert mixing.mix(spark.createDataFrame([], SCHEMA), none, DOMAINS).count() == 0
    assert mixing.mix(spark.createDataFrame([(1, "a b", None)], SCHEMA), none, {"good": 1.0}).first().copies >= 1


def test_true_shares_meet_targets_when_domains_overlap(spark):
    rng, domains = random.Random(11), {"good": 0.7, "poor": 0.3}  # made-up texts of which some could be either

    def document(i):
        domain = "poor" if rng.random() < 0.15 else "good"
        marked = rng.random() < (0.7 if domain == "poor" else 0.02)
        return i, " ".join([*rng.choices([f"w{n}" for n in range(50)], k=60), *(["CHEAP"] if marked else [])]), domain

    labelled = spark.createDataFrame([document(i)[1:] for i in range(3000)], "text string, domain string")
    rows = [document(i) for i in range(3000)]
    truth = {i: d for i, _, d in rows}
    used = {"good": 0.0, "poor": 0.0}
    for r in mixing.mix(spark.createDataFrame([(i, t, "x") for i, t, _ in rows], SCHEMA), labelled, domains).collect():
        used[truth[r["doc_id"]]] += r["tokens"] * r[3]
    assert abs(used["poor"] / sum(used.values()) - 0.3) < 0.03
