"""Prepare a corpus for training: filter, remove near-duplicates, mask secrets, mix sources, tokenize.

Each stage takes the documents that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playstyle.llm import bpe, jaccard, mixing, quality, secrets
from playstyle.llm.text import set_aside, unused_name
from playstyle.session import run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects.

    Null and empty texts have too few words and go; repeated rows are judged alike.
    """
    docs, own = set_aside(docs, "rejected_by")
    return quality.judge(docs).filter(F.col("rejected_by").isNull()).select(*own)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose texts are alike, the one with the smallest id.

    Each pair of an id and a text is linked under a key of its own, so different texts
    with one id are told apart, while repeated rows count as copies.  Null texts and texts
    without words are like no other.  Documents without an id are kept.
    """
    key, row = unused_name(docs, "text_of_id"), unused_name(docs, "row")
    named = docs.filter(F.col("doc_id").isNotNull()).withColumn(key, F.xxhash64("doc_id", "text"))
    linked = jaccard.link_documents(named.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id").distinct()
    least = F.min(F.struct("doc_id", key))[key]
    first = named.select(key, "doc_id").join(linked, key).groupBy("component_id").agg(least.alias(key)).select(key)
    same = Window.partitionBy(key, "doc_id").orderBy("source")
    kept = named.join(first, key, "left_semi").withColumn(row, F.row_number().over(same)).filter(F.col(row) == 1)
    return kept.select(*docs.columns).union(docs.filter(F.col("doc_id").isNull()))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets masked and ``n_chars`` to match; null texts stay null."""
    docs, own = set_aside(docs, "secrets")
    found = secrets.find_secrets(docs)
    masked = secrets.mask_secrets(F.col("text"), F.col("secrets"))
    n_chars = F.when(F.col("secrets").isNull(), F.col("n_chars")).otherwise(F.length(masked))
    return found.withColumn("n_chars", n_chars).withColumn("text", masked).select(*own)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights.

    A null source is a source of its own; repeated rows are taken alike.
    """
    docs, own = set_aside(docs, *mixing.MIX_COLUMNS)
    return mixing.take_copies(mixing.mix_sources(docs)).select(*own)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids instead of their text; null and empty texts have no ids."""
    encoded = bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encoded.withColumn("n_tokens", F.octet_length("ids") / 4).drop("text")


#: (name, function of (spark, docs, data_dir)) in the order in which they run.
STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixture", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each one's result is written and read again."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
