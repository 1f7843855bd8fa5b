"""Prepare a text corpus for language-model training.

Each stage takes the documents that the one before kept:

1. quality: documents that the quality classifier rejects go.
2. toxicity: documents with significant toxic passages go.
3. near_duplicates: one document of each group of near-copies stays.
4. mixing: documents are repeated or left out so that sources meet their targets.
5. tokens: what is left becomes token ids.

The input folder holds ``documents.parquet`` (doc_id, text, lang, source,
n_chars) and ``labels.parquet`` (doc_id, quality, toxic).
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.config import checkpoint_root
from barwise.llm import bpe, mixing, quality, simhash, tables, toxicity

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose chance of good quality is 0.3 or more."""
    trees = quality.fit_labels(spark, docs, base_dir)
    return docs.select(*COLUMNS).where(quality.score(trees, F.col("text")) >= 0.3)


def keep_civil(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose chance of being toxic is below 0.5."""
    model = toxicity.fit_labels(spark, docs, base_dir)
    return docs.select(*COLUMNS).where(model.score(F.col("text"))["score"] < 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group.

    Rows that repeat both doc_id and text count as one document.
    """
    docs = docs.select(*COLUMNS)
    prints = tables.stored(docs.select("doc_id", simhash.fingerprints(F.col("text")).alias("fingerprint")))
    first = simhash.near_duplicates(prints).select("component_id").distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("component_id")), "left_semi").dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    mixed = mixing.mix(docs.select(*COLUMNS, mixing.word_count(F.col("text")).alias("size")))
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """doc_id, source, n_tokens and the token ids of each document."""
    ids = bpe.encode_texts(docs.select("doc_id", "source", "text"), bpe.tokenizer_definition())
    return ids.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``base_dir``'s documents.  What each stage keeps is written
    to the session's shared checkpoint folder and read back by the next."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid4().hex}"
    docs = tables.read(spark, base_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
