"""Inputs shared by several jobs, derived from the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ratings as R
from ..sources import tables


def log(spark: SparkSession, folder: str) -> DataFrame:
    return tables.ratings(spark, folder, "rating_id", "user_id", "item_id", "rating", "rated_at")


def current(spark: SparkSession, folder: str) -> DataFrame:
    return R.current_ratings(log(spark, folder))


def holdout(spark: SparkSession, folder: str) -> DataFrame:
    return tables.holdout(spark, folder)


def train(spark: SparkSession, folder: str) -> DataFrame:
    """Training set of the CF jobs: current ratings minus held-out pairs."""
    return R.training_split(current(spark, folder), holdout(spark, folder))


def interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (item, user) interactions of the whole log, rating ignored."""
    return tables.ratings(spark, folder, "item_id", "user_id").distinct()
