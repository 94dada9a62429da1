"""The corpus operators over the tables of one folder, each taking (spark, folder).

They run over whole tables with the parameters a production corpus would use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secmaster.llm import alignment, chat, embeddings, idfiles, licences, mixing, ngrams, packing, quality, repeats, simhash
from secmaster.session import scratch_dir


DOMAIN_WEIGHTS = {"good": 0.85, "poor": 0.15, "toxic": 0.0}


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is passages of 100 bytes or more that stand earlier in the corpus."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return repeats.remove_repeats(documents, with_text=False).drop("kept", "part", "other")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=3, max_bits=2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of documents that make up training sequences of 2048 tokens."""
    return packing.pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path(), with_ids=False).drop("ids")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token-id files and report each document as read back from them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return idfiles.round_trip(spark, documents, scratch_dir(spark, "token-ids"), tokenizer_path()).drop("part")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document quotes or is put under."""
    return licences.scan(spark.read.parquet(f"{folder}/documents.parquet"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.98 or more."""
    return embeddings.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), 0.98)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of all conversations that no longer one continues."""
    return chat.format_chats(spark.read.parquet(f"{folder}/conversations.parquet"))


def labelled_domains(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, domain) of labelled documents: toxic, else good or poor.

    As many labels as the classifier learns from are picked by hash before the join, so the texts stay in place.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").otherwise("poor")
    picked = labels.select("doc_id", domain.alias("domain")).where("doc_id IS NOT NULL")
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(mixing.MAX_LABELLED)
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "domain")


def domain_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is used so that good, poor and toxic text get their target weights."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labelled = labelled_domains(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return mixing.mix(documents, labelled, DOMAIN_WEIGHTS)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each document by a trigram model that leaves out one document in seven."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return ngrams.score_documents(spark.read.parquet(f"{folder}/documents.parquet"), scratch_dir(spark, "ngrams"), held_out)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it."""
    return quality.judge(spark.read.parquet(f"{folder}/documents.parquet")).drop("part", "boilerplate")


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers meet in each document."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align(spark.read.parquet(f"{folder}/documents.parquet"), *paths, with_groups=False).drop("groups")
