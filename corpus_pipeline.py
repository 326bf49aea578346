"""The corpus pipeline: from raw documents to token ids in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  It sees
only what its predecessor kept; all but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartflow.llm.byte_bpe import encode_texts
from cartflow.llm.exact import drop_copies
from cartflow.llm.mixing import mixed_documents
from cartflow.llm.near import drop_near_duplicates
from cartflow.llm.quality import keep_good
from cartflow.llm.queries import table, weights_in_turn
from cartflow.session import fresh_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs, weights_in_turn())


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return encode_texts(docs).select("doc.doc_id", "doc.source", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality", good_documents),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_contents),
    ("source_mix", weighted_mix),
    ("token_ids", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one returns."""
    docs, folder = table(spark, data_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
