"""The document operators as jobs over a folder of tables, with production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import new_run_folder, read_table
from . import decontamination, language, language_model, mixing, sharding, simhash, token_counts, token_files, toxicity, url_filter

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8
PERSONAL = r"[\w.+-]{1,64}@[\w-]+\.[\w.]+|\+?\d[\d -]{6,}\d"  # mail addresses and long numbers
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """A row's fold for held-out evaluation, from a checksum of its key as text."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into token files and index them: start, length and checksum of each document's ids."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    target = os.path.join(new_run_folder(spark, "token_files"), uuid.uuid4().hex)
    manifest = token_files.write_token_files(docs, target, tokenizer_path(), END_ID)
    return token_files.read_token_files(manifest, target)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return decontamination.find_leaks(docs, read_table(spark, folder, "benchmark", "item_id", "text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix as large as the corpus takes of each document, with sources at their target weights."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source", "times")


def masked_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document before and after mail addresses and long numbers are masked."""
    docs = token_counts.find_edits(read_table(spark, folder, "documents", "doc_id", "text"), PERSONAL, "[masked]")
    updated = token_counts.apply_edits(token_counts.with_count_trees(docs, tokenizer_path()), tokenizer_path())
    return updated.select(
        "doc_id", F.element_at("tree.sums", 2).alias("n_tokens"), F.size("edits").alias("edits"), F.col("edited.n_tokens").alias("n_tokens_after"),
        F.col("edited.encoded_chars").alias("encoded_chars"), F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out quarter."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    model = language.fit_languages(docs.where(~held_out))
    found = language.detect_languages(docs.select("doc_id", "text"), model, out="found")
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of documents with nearly equal bytes."""
    sharded = sharding.shard_by_bytes(read_table(spark, folder, "documents", "doc_id", "text"), SHARDS)
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    return sharded.select(
        "doc_id", "size", checksum.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page judged by the URL rules, aliases included."""
    pages = read_table(spark, folder, "pages", "page_id", "url", "html")
    rules = spark.createDataFrame(list(URL_RULES), "action string, host string, path string")
    return url_filter.judge_urls(pages, rules, url_filter.link_edges(pages))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out third."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    labels = read_table(spark, folder, "labels", "doc_id", "toxic").where(~held_out)
    model = toxicity.fit_toxicity(docs.where(~held_out), labels)
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model, out="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over four-word shingles chain within four bits."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents", "doc_id", "text"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under word pairs, by a model that never saw the held-out seventh."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    model = language_model.fit_word_pairs(docs.where(fold("doc_id", 7) != 2))
    scored = language_model.score_texts(docs, model)
    return scored.select(
        "doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )
