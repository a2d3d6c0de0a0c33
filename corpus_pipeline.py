"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, folder) and returns the documents that it
keeps, with the columns they came with; the last returns the index of the
token files.  ``run`` applies them to the ``documents`` table of a folder and
writes every stage's result as a table in the shared checkpoint folder, so a
later stage never repeats the work of an earlier one.  What a stage stored on
the way is removed once its result is written.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simrec.llm import decontamination, language, mixing, simhash, token_files
from simrec.llm.queries import END_ID, SOURCE_WEIGHTS, tokenizer_path
from simrec.sources.tables import materialize, new_run_folder, passing_tables, read_table, store


def _place(docs: DataFrame) -> Column:
    """What tells a row from all others: ids may be missing or repeated, and rows that are equal in all columns are interchangeable."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(*docs.columns).alias("checksum"))


def _repeated(docs: DataFrame, times: DataFrame) -> DataFrame:
    """Each place of ``times`` (place, times) that many times, however often it stands in ``docs``.

    Texts move once: the sort-merge join is asked for at any size, as the row that
    stands for equal ones is found in its order.
    """
    joined = docs.withColumn("_place", _place(docs)).join(times.withColumnRenamed("place", "_place").hint("merge"), "_place")
    nth = F.row_number().over(Window.partitionBy("_place").orderBy("_place"))
    return joined.withColumn("_nth", nth).where("_nth = 1").select(*docs.columns, F.explode(F.sequence(F.lit(1), "times"))).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language: null texts and texts without letters.

    All others stay, also when no document is labelled and no language can be learned.
    """
    model = language.fit_languages(docs)
    found = language.detect_languages(docs, model, out="_found")
    return found.where(F.size("_found.spans") > 0).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id, documents without one last."""
    groups = simhash.near_duplicate_groups(docs.select(_place(docs).alias("place"), "text"), shingle_words=4, max_bits=4, key="place")
    kept = groups.where("place = component_id").select("place").distinct()
    return _repeated(docs, materialize(kept.withColumn("times", F.lit(1))))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    placed = docs.withColumn("_place", _place(docs))
    leaks = decontamination.find_leaks(placed, read_table(spark, folder, "benchmark", "item_id", "text"), key="_place")
    return decontamination.drop_leaks(placed, materialize(leaks), key="_place").select(*docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources stand at their target weights."""
    mixed = mixing.mix_sources(docs.select(_place(docs).alias("place"), "text", "source"), SOURCE_WEIGHTS, key="place")
    times = mixed.where("times > 0").groupBy("place").agg(F.sum("times").cast("int").alias("times"))
    return _repeated(docs, materialize(times))


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files, and return where each document lies in them."""
    target = os.path.join(new_run_folder(spark, "corpus"), uuid.uuid4().hex)
    manifest = token_files.write_token_files(docs, target, tokenizer_path(), END_ID)
    return token_files.read_token_files(manifest, target)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_to_target_weights),
    ("token_files", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        with passing_tables(spark):
            docs = store(stage(spark, docs, folder))
    return docs
