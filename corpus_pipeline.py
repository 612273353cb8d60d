"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes the session, the documents that the one before kept and the
folder with the other tables. All but the last return documents with the columns
they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.contamination import contamination
from changeflow.llm.near_copies import near_copies
from changeflow.llm.pieces import encode
from changeflow.llm.quality import quality
from changeflow.llm.repeats import repeated_passages, without_repeats
from changeflow.llm.tables import saved


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi")


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return _only(docs, quality(docs).where("kept"))


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return _only(docs, near_copies(docs).where("doc_id = component"))


def no_shared_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take passages out of all documents but the first that has them."""
    found = without_repeats(docs, repeated_passages(docs))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else found


def no_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents with a twentieth or more of their words from benchmark passages."""
    found = contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return _only(docs, found.where("n_hit = 0 or 20 * n_hit < n_words"))


def token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the texts."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text")


STAGES = [
    ("quality rules", good_documents),
    ("near copies", one_of_each),
    ("shared passages", no_shared_passages),
    ("benchmark decontamination", no_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Send the ``documents`` table in folder ``tables`` through all stages, each written and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables))
    return docs
