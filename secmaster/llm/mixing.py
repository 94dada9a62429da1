"""Mixing a corpus to target weights of domains that are known for some documents only.

A classifier learns the domains from labelled documents and gives every document a
probability for each. The mix is a rate per document: how often it is used on average.
Rates are fitted by projected gradient so that the tokens expected in each domain
match the targets.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secmaster.llm.tables import once, stored

MAX_LABELLED = 30_000  # labelled documents that the classifier learns from, picked by hash
LABELLED_TASKS = 64  # among which these are spread
WORD_BUCKETS = 1 << 16
LEAST_EVIDENCE = 2.5  # a word tells domains apart only beyond this log ratio; others would add noise
MIN_DOCUMENTS = 10  # labelled documents that must have a word
CALIBRATING = 4  # one labelled document in so many is kept from learning and shows what scores are worth
MARGINS = (1.0, 3.0, 6.0, 12.0)  # leads of the best domain's score over the next that are told apart
MAX_STEPS = 40
TOLERANCE = 1e-3


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS)).cast("int")


def _features(documents: DataFrame, text: Column, telling: Column | None = None) -> DataFrame:
    """Add tokens, the number of words, and words: the hash buckets of what a text has.

    That is its distinct words in lower case and, as they show style, its distinct runs of marks such as "," or "!!".
    With ``telling``, an array of booleans by bucket, only those of true buckets are kept.
    """
    df = once(documents, {"_all": F.array_remove(F.split(F.lower(text), r"[^\p{L}]+"), ""),
                          "_marks": F.array_distinct(F.split(text, r"[\p{L}\p{M}\p{N}\s]+"))})
    known = lambda c: c if telling is None else F.filter(c, lambda w: F.get(telling, _bucket(w)))
    found = F.array_distinct(F.concat(known(F.col("_all")), known(F.array_remove("_marks", ""))))
    return once(df, {"words": F.array_distinct(F.transform(found, _bucket)), "tokens": F.size("_all").cast("double")}).drop("_all", "_marks")


Model = dict[str, tuple[float, list[float]]]


def _sample(labelled: DataFrame, domains: list[str]) -> DataFrame:
    """Up to ``MAX_LABELLED`` labelled texts as domain, tokens, words and held, which marks those kept from learning."""
    by_hash = F.xxhash64("text")
    sample = labelled.where(F.col("domain").isin(domains)).orderBy(by_hash).limit(MAX_LABELLED).repartition(LABELLED_TASKS)
    sample = sample.select("domain", (F.pmod(F.xxhash64(F.lit("held"), "text"), F.lit(CALIBRATING)) == 0).alias("held"), F.coalesce("text", F.lit("")).alias("text"))
    return stored(_features(sample, F.col("text")).drop("text"), "labelled")


def learn_domains(labelled: DataFrame, domains: list[str]) -> Model:
    """Weights per domain from (text, domain): a base score and one weight per word bucket.

    A naive Bayes model of which words a document has and lacks, each domain against the
    rest. Only sums per domain and bucket reach the driver.
    """
    return _learn(_sample(labelled, domains), domains)


def _learn(sample: DataFrame, domains: list[str]) -> Model:
    documents = {r.domain: r["count"] for r in sample.groupBy("domain").count().collect()}
    seen = sample.select("domain", F.explode("words").alias("word")).groupBy("domain", "word").count()
    counts = {d: [0] * WORD_BUCKETS for d in domains}
    for row in seen.toLocalIterator():
        counts[row.domain][row.word] = row["count"]
    total = sum(documents.values())
    model = {}
    for domain in domains:
        own, rest = documents.get(domain, 0), total - documents.get(domain, 0)
        base, weights = math.log((own + 1) / (total + len(domains))), []
        for bucket in range(WORD_BUCKETS):
            here = counts[domain][bucket]
            there = sum(counts[d][bucket] for d in domains) - here
            present = math.log((here + 0.5) / (own + 1)) - math.log((there + 0.5) / (rest + 1))
            absent = math.log((own - here + 0.5) / (own + 1)) - math.log((rest - there + 0.5) / (rest + 1))
            strong = here + there >= MIN_DOCUMENTS and abs(present) > LEAST_EVIDENCE
            base += absent if strong else 0.0
            weights.append(round(present - absent, 3) if strong else 0.0)
        model[domain] = (base, weights)
    return model


def _constant(values: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")  # folded by the optimizer


def _scored(df: DataFrame, model: Model) -> DataFrame:
    """Add _scores by domain, from the buckets in ``words``, and _bin, the best domain with how far it leads."""
    def score(prior: float, weights: list[float]) -> Column:
        table = _constant(weights, "double")
        return F.aggregate("words", F.lit(prior), lambda total, word: total + F.get(table, word))

    df = once(df, {"_scores": F.array(*(score(*m) for m in model.values()))})
    in_order = F.sort_array("_scores", asc=False)
    lead = F.coalesce(F.get(in_order, 0) - F.get(in_order, 1), F.lit(0.0))
    steps = sum((lead > m).cast("int") for m in MARGINS)
    return df.withColumn("_bin", ((F.array_position("_scores", F.array_max("_scores")) - 1) * (len(MARGINS) + 1) + steps).cast("int"))


def calibrate(held: DataFrame, model: Model) -> list[list[float]]:
    """Shares of the domains' tokens per bin of scores, among labelled documents that the model hasn't learned from.

    A bin's shares lean on those of all bins by the weight of one document.
    """
    domains, bins = list(model), [[0.0] * len(model) for _ in range(len(model) * (len(MARGINS) + 1))]
    found = _scored(held, model).groupBy("_bin", "domain").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")).collect()
    for row in found:
        bins[row["_bin"]][domains.index(row["domain"])] = row["tokens"]
    whole, documents = [sum(by_domain) for by_domain in zip(*bins)], sum(row["n"] for row in found)
    size = sum(whole)
    overall = [w / size for w in whole] if size else [1 / len(domains)] * len(domains)
    one = size / documents if size else 1.0
    return [[(t + one * o) / (sum(tokens) + one) for t, o in zip(tokens, overall)] for tokens in bins]


def posteriors(documents: DataFrame, model: Model, text_col: str = "text", shares: list[list[float]] | None = None) -> DataFrame:
    """Add tokens (words) and p, an array with each domain's probability, in the model's order.

    With ``shares`` from ``calibrate``, p is what labelled documents with such scores were; the model's own
    probabilities are too sure of themselves to add up to a corpus's domains.
    """
    telling = _constant([any(by_domain) for by_domain in zip(*(weights for _, weights in model.values()))], "boolean")
    df = _scored(_features(documents, F.coalesce(text_col, F.lit("")), telling), model)
    if shares:
        df = once(df, {"p": F.get(_constant(shares, "array<double>"), F.col("_bin"))})
    else:
        df = once(df, {"_odds": F.transform("_scores", lambda s: F.exp(s - F.array_max("_scores")))})
        df = once(df, {"_total": F.aggregate("_odds", F.lit(0.0), lambda a, b: a + b)})
        df = once(df, {"p": F.transform("_odds", lambda x: x / F.col("_total"))})
    return df.drop("words", "_scores", "_bin", "_odds", "_total")


def _rate(steps: list[list[float]]) -> Column:
    """The rate after ``steps``: from 1, each step subtracts the domains' gradients by probability and stops at 0."""
    rate = F.lit(1.0)
    if not steps:
        return rate
    table = F.from_json(F.lit(json.dumps(steps)), "array<array<double>>")
    change = lambda step: F.aggregate(F.zip_with("p", step, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b)
    return F.aggregate(table, rate, lambda r, step: F.greatest(F.lit(0.0), r - change(step)))


def fit_rates(documents: DataFrame, weights: list[float], spare: float = 0.1) -> tuple[Column, list[float]]:
    """Fit nonnegative rates of (tokens, p) so that expected domain tokens stand to each other as ``weights``.

    The total is the one at which the domain that is most plentiful for its weight is used
    1 + ``spare`` times, so no domain with a weight is thinned out. Minimises the squared errors of the domain
    totals, each over its domain's size, for which a step of 1 always converges. Each step is
    one sum over the documents. Returns the rate and the target totals.
    """
    mass = lambda rate: [F.sum(F.col("tokens") * F.get("p", i) * rate).alias(f"t{i}") for i in range(len(weights))]
    have = [x or 0.0 for x in documents.agg(*mass(F.lit(1.0))).first()]
    total = (1 + spare) * max((h / w for h, w in zip(have, weights) if w > 0), default=0.0)
    targets, steps, now = [w * total for w in weights], [], have
    while len(steps) < MAX_STEPS and any(abs(n - t) > TOLERANCE * (total or 1) for n, t in zip(now, targets)):
        steps.append([(n - t) / h if h else 0.0 for n, t, h in zip(now, targets, have)])
        before, now = now, [x or 0.0 for x in documents.agg(*mass(_rate(steps))).first()]
        if all(abs(n - b) < TOLERANCE / 10 * total for n, b in zip(now, before)):
            break  # what is left comes from documents that can't be told apart
    return _rate(steps), targets


def _decided(scored: DataFrame, rate: Column, id_col: str) -> DataFrame:
    chance = F.pmod(F.xxhash64(F.lit("copies"), id_col), F.lit(1 << 32)) / float(1 << 32)
    return once(scored, {"rate": rate}).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mix(documents: DataFrame, labelled: DataFrame, weights: dict[str, float], id_col: str = "doc_id",
        text_col: str = "text") -> DataFrame:
    """Decide how often each document is used so that domains get their ``weights`` of all tokens.

    ``labelled`` has text and domain. Returns per row of ``documents`` ``id_col``, tokens, p (the
    probabilities of the domains in order of ``weights``), rate and copies: the rate rounded
    up or down by a hash of the id, so that copies average to it. A null text has no tokens
    and the probabilities of a text without known words. Repeated rows are decided alike.
    Without labelled rows all domains are equally likely.
    """
    return _mix(documents, labelled, weights, id_col, text_col)[0]


def _mix(documents, labelled, weights, id_col, text_col):
    sample = _sample(labelled, list(weights))
    model = _learn(sample.where(~F.col("held")), list(weights))
    shares = calibrate(sample.where("held"), model)
    rows = documents.select(F.col(id_col), F.col(text_col).alias("_text"))
    facts = stored(posteriors(rows, model, "_text", shares).select(id_col, "tokens", "p"), "domains")
    whole = sum(weights.values()) or 1.0
    rate, _ = fit_rates(facts, [w / whole for w in weights.values()])
    return _decided(facts, rate, id_col), model, shares, rate


def mixed_documents(documents: DataFrame, labelled: DataFrame, weights: dict[str, float], id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The documents, each repeated or left out as ``mix`` decides; the columns stay the same."""
    _, model, shares, rate = _mix(documents, labelled, weights, id_col, text_col)
    rows = documents.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text"), F.col(id_col).alias("_id"))
    decided = _decided(posteriors(rows, model, "_text", shares), rate, "_id").where("copies > 0")
    return decided.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")
