"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns what the next one reads; all but the
last keep the columns of the documents table. ``run`` stores every stage's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secmaster.llm import mixing, packing, quality, repeats, simhash
from secmaster.llm.queries import DOMAIN_WEIGHTS, labelled_domains, tokenizer_path
from secmaster.llm.tables import stored


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return _with_length(quality.apply_rules(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=2)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that stand earlier in the corpus."""
    return _with_length(repeats.without_repeats(docs))


def domain_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the domains get their target weights."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return mixing.mixed_documents(docs, labelled_domains(docs, labels), DOMAIN_WEIGHTS)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("domain mix", domain_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
