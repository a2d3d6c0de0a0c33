"""Strict readers for delimited text files.

These read files as text, in parallel, and parse with ANSI casts, so an
unparsable number fails the job; :mod:`simrec.sources.ingest` is the
lenient counterpart that quarantines bad lines instead.

The header of a ratings file is its first line, and every line equal to it
is dropped.  The first line is found without a single-task pass: Spark's
file metadata gives each row's split offset, the split at offset 0 holds
the file's start, and within a split rows keep their order, so the header
is the row with the smallest row id among the rows of offset 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _lines(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    return raw.withColumn("_row", F.monotonically_increasing_id())


def _without_headers(lines: DataFrame) -> DataFrame:
    firsts = (
        lines.where(F.col("block") == 0)
        .groupBy("file")
        .agg(F.min_by("line", "_row").alias("header"))
    )
    return lines.join(firsts, "file", "left").where(
        F.col("header").isNull() | (F.col("line") != F.col("header"))
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """``user,item,rating`` text with a header; extra columns are ignored.

    Returns (user_id bigint, item_id bigint, rating double).
    """
    body = _without_headers(_lines(spark, path))
    f = F.split(F.col("line"), ",")
    return body.select(
        F.trim(f[0]).cast("bigint").alias("user_id"),
        F.trim(f[1]).cast("bigint").alias("item_id"),
        F.trim(f[2]).cast("double").alias("rating"),
    )


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Distinct ``a,b`` id pairs from headed CSV text: (item_a, item_b)."""
    body = _without_headers(_lines(spark, path))
    f = F.split(F.col("line"), ",")
    return body.select(
        F.trim(f[0]).cast("bigint").alias("item_a"), F.trim(f[1]).cast("bigint").alias("item_b")
    ).distinct()


def read_vectors(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """``label f1 ... fn`` lines without a header: (label string, vector array<double>)."""
    tokens = F.split(F.col("value"), rf"\Q{sep}\E")
    return spark.read.text(path).where(F.trim("value") != "").select(
        tokens[0].alias("label"),
        F.slice(tokens, 2, F.size(tokens) - 1).cast("array<double>").alias("vector"),
    )
