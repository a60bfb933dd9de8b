"""Corpus jobs over the tables of a data folder: each takes (spark, data_dir) and returns one row per input row or document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstyle.llm import bpe, copies, jaccard, lexical, lm, mixing, neighbours, pages, quality, secrets, shards
from playstyle.session import run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    line = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, line), ",")


def corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the pattern matches and all spans."""
    found = secrets.find_secrets(table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    spans = F.coalesce("secrets", F.array().cast("array<struct<start:int,end:int,kind:string,live:boolean>>"))
    base = [k.name for k in secrets.KINDS if k.sure]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", spans.alias("spans")).select(
        "doc_id",
        *map(count, base),
        F.sha2(span_list(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def corpus_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture by source takes."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    measured = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality.judge(table(spark, data_dir, "documents").select("doc_id", "text"), measured=measured)
    base = [rule.rejects(F.col) for rule in (quality.FEW_WORDS, quality.REPEATED_WINDOWS)]
    return judged.select("doc_id", *measured, (base[0] | base[1]).alias("base_failed"), F.col("rejected_by").isNull().alias("kept"), "rejected_by")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def corpus_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document, and what they decode to, as digests."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = bpe.encode_texts(docs, path).drop("text")
    return bpe.decode_ids(encoded, path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_shards(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, folder: str | None = None) -> DataFrame:
    """Write every document's token ids to compressed shards and read them back."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = folder or run_dir(spark, "token_shards")
    written = shards.write_token_shards(table(spark, data_dir, "documents").select("doc_id", "text"), folder, path)
    return shards.read_token_shards(spark, folder, written).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = pages.extract_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word 5-grams overlap by 80 % or more."""
    return jaccard.link_documents(table(spark, data_dir, "documents"))


def likeness_to_good_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document is like the texts labelled as good than like the whole corpus."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    good = table(spark, data_dir, "labels").filter("quality = 1 AND toxic = 0").select("doc_id")
    return lm.score_documents(docs, members=good).drop("text")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return copies.mark_copies(table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best, by its words."""
    return lexical.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
