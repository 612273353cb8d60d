"""The package's jobs over a folder of tables, one function each.

Every function takes a session and the folder that holds ``documents.parquet``
and the other tables, works on the whole of them and returns its result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.alignment import align
from changeflow.llm.contamination import contamination
from changeflow.llm.language_model import score_texts
from changeflow.llm.filter_audit import audit_filters
from changeflow.llm.languages import languages, learn
from changeflow.llm.near_copies import near_copies
from changeflow.llm.pieces import decode, encode
from changeflow.llm.quality import quality
from changeflow.llm.repeats import repeated_passages
from changeflow.llm.token_files import read_digests, write_tokens
from changeflow.llm.url_rules import judge_urls

#: Example rules for the ``pages`` table: verdict, host, start of the path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's group of near copies by two-word shingles, and whether it is the one to keep."""
    found = near_copies(_read(spark, tables, "documents"), n=2, threshold=80)
    return found.select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"),
        (F.col("doc_id") == F.col("component")).alias("kept"),
    )


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items.
    From a twentieth of its words on a document is contaminated."""
    found = contamination(_read(spark, tables, "documents"), _read(spark, tables, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
        F.expr("n_hit > 0 and 20 * n_hit >= n_words").alias("contaminated"), "spans",
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts over each document's text and whether it is fit for training."""
    return quality(_read(spark, tables, "documents"))


def token_file_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token ids, read the files back by key and sum them up."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_digests(write_tokens(_read(spark, tables, "documents"), path, end=2))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each crawled page may be used, by the rules for its own URL or its aliases."""
    return judge_urls(_read(spark, tables, "pages"), URL_RULES)


def piece_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Each document as SentencePiece ids, and whether they decode to its text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = decode(encode(_read(spark, tables, "documents").select("doc_id", "text"), path), path)
    same = F.translate(F.coalesce("text", F.lit("")), "\u2581", " ") == F.col("decoded")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("decodes"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents by a model learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = _read(spark, tables, "documents").select("doc_id", "text")
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that repeat passages of earlier ones, and where."""
    return repeated_passages(_read(spark, tables, "documents"))


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers meet in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align(_read(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The main language of each document and its share, learned from three quarters of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _read(spark, tables, "documents")
    found = languages(docs.select("doc_id", "text"), learn(docs.where(~held_out)))
    main = F.get("languages", F.lit(0))
    return found.select(
        "doc_id", held_out.alias("held_out"), F.coalesce(main.lang, F.lit("und")).alias("lang_pred"),
        F.coalesce(main.share, F.lit(0.0)).alias("score"), "languages",
    )


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What each filter removes in each order, by language."""
    docs = _read(spark, tables, "documents").select("doc_id", "text", F.col("lang").alias("part"))
    return audit_filters(docs, _read(spark, tables, "labels"))
