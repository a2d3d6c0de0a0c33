"""Evaluation: prediction error summaries and pair-set comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ratings import PAIR

ERROR_BUCKETS = ("lt1", "lt2", "lt3", "lt4", "ge4")


def prediction_errors(truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """Truth, prediction and absolute error for each scored pair."""
    t = truth.select(*PAIR, F.col("rating").alias("truth")).dropDuplicates(PAIR)
    return predictions.select(*PAIR, "prediction").join(t, PAIR).withColumn(
        "error", F.abs(F.col("prediction") - F.col("truth"))
    )


def error_report(truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row: targets, scored, RMSE and the five-bucket error histogram.

    ``targets`` counts distinct truth pairs and ``scored`` the predictions; the
    buckets count errors in [0,1), [1,2), [2,3), [3,4) and [4, inf) and sum
    to ``scored``.  RMSE is NULL when nothing was scored.
    """
    errors = prediction_errors(truth, predictions)
    e = F.col("error")
    summary = errors.agg(
        F.count(F.lit(1)).alias("scored"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.count_if(e < 1).alias("lt1"),
        F.count_if((e >= 1) & (e < 2)).alias("lt2"),
        F.count_if((e >= 2) & (e < 3)).alias("lt3"),
        F.count_if((e >= 3) & (e < 4)).alias("lt4"),
        F.count_if(e >= 4).alias("ge4"),
    )
    targets = truth.select(*PAIR).distinct().agg(F.count(F.lit(1)).alias("targets"))
    return targets.crossJoin(summary).select(
        F.col("targets").cast("bigint"),
        F.col("scored").cast("bigint"),
        "rmse",
        *[F.col(b).cast("bigint") for b in ERROR_BUCKETS],
    )


def canonical_pairs(pairs: DataFrame, a: str = "item_a", b: str = "item_b") -> DataFrame:
    """Distinct unordered pairs of different ids, smaller id first."""
    return (
        pairs.where(F.col(a) != F.col(b))
        .select(F.least(a, b).alias(a), F.greatest(a, b).alias(b))
        .distinct()
    )


def pair_labels(found: DataFrame, truth: DataFrame, keys: list[str]) -> DataFrame:
    """Label each pair in either set: tp (both), fp (found only), fn (truth only)."""
    f = found.select(*keys).distinct().withColumn("_f", F.lit(True))
    t = truth.select(*keys).distinct().withColumn("_t", F.lit(True))
    return f.join(t, keys, "full").select(
        *keys,
        F.when(F.col("_f") & F.col("_t"), "tp").when(F.col("_f"), "fp").otherwise("fn").alias("label"),
    )


def precision_recall(found: DataFrame, truth: DataFrame, keys: list[str], truth_name: str = "true_pairs") -> DataFrame:
    """One row: found, truth count, common, precision and recall (NULL when undefined)."""
    labels = pair_labels(found, truth, keys)
    counts = labels.agg(
        F.count_if(F.col("label") != "fn").alias("found"),
        F.count_if(F.col("label") != "fp").alias(truth_name),
        F.count_if(F.col("label") == "tp").alias("common"),
    )
    return counts.select(
        F.col("found").cast("bigint"),
        F.col(truth_name).cast("bigint"),
        F.col("common").cast("bigint"),
        F.try_divide(F.col("common"), F.col("found")).cast("double").alias("precision"),
        F.try_divide(F.col("common"), F.col(truth_name)).cast("double").alias("recall"),
    )
