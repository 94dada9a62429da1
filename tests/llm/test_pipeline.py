"""The corpus queries and the pipeline over the small tables."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest

from secmaster.llm import queries

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_every_stage_keeps_columns_and_clean_documents(spark):
    docs = spark.read.parquet(f"{ODD if os.path.isdir(ODD) else FOLDER}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, FOLDER).cache()
        assert docs.columns == columns, name
        assert 0.5 * rows < docs.count() < 1.6 * rows, name
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, FOLDER)
    assert pieces.agg({"length": "sum"}).first()[0] > docs.count()


@pytest.mark.parametrize("query", ["repeated_passages", "near_duplicate_documents", "token_id_files", "language_model_scores", "quality_verdicts", "domain_mix"])
def test_one_row_per_document(spark, query):
    assert getattr(queries, query)(spark, FOLDER).count() == spark.read.parquet(f"{FOLDER}/documents.parquet").count()


CLASHING = ["_part", "_id", "_i", "_p", "part", "id", "row", "text_hash", "boilerplate", "_", "a.b", "rate", "p", "words", "other", "kept"]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_other_columns_keep_their_values(spark, name):
    """Made-up documents with repeated rows, ties, nulls and columns whose names the stages use themselves."""
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(words[i * 7 % 100:][:120]) + f" own {i}\na line of document {i}" for i in range(30)] + [None, "", "short"]
    rows = [(i % 25, text, "en", "host", 1, *(f"{i} {c}" for c in CLASHING)) for i, text in enumerate([*texts, *texts[:5]])] + [(None, texts[3], None, None, None, *CLASHING)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)
    docs = spark.createDataFrame(rows, schema)
    got = dict(corpus_pipeline.STAGES)[name](spark, docs, FOLDER)
    assert got.columns == docs.columns
    known, kept = {r[5:] for r in rows}, [tuple(r)[5:] for r in got.collect()]
    assert kept and set(kept) <= known
