"""Comparing the collaborative-filtering methods on the same held-out ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import als, cf
from ..operators.ratings import PAIR
from ..sources import tables
from . import inputs
from .cf_jobs import ITEM_BASED_CF_SQL, USER_BASED_CF_SQL
from .rating_jobs import TRAINING_SPLIT_SQL

# All columns but that of the factor model, which depends on the solver.
CF_METHOD_COMPARISON_SQL = f"""
WITH tr AS ({TRAINING_SPLIT_SQL}),
h AS (SELECT DISTINCT user_id, item_id, rating FROM holdout_ratings),
u AS (SELECT user_id, avg(rating) AS m FROM tr GROUP BY user_id),
i AS (SELECT item_id, avg(rating) AS m FROM tr GROUP BY item_id),
ub AS ({USER_BASED_CF_SQL}),
ib AS ({ITEM_BASED_CF_SQL})
SELECT (SELECT count(*) FROM h) AS targets, count(*) AS common,
       sqrt(avg(((SELECT avg(rating) FROM tr) - h.rating) ** 2)) AS global_mean_rmse,
       sqrt(avg((u.m - h.rating) ** 2)) AS user_mean_rmse,
       sqrt(avg((i.m - h.rating) ** 2)) AS item_mean_rmse,
       sqrt(avg((ub.prediction - h.rating) ** 2)) AS user_based_rmse,
       sqrt(avg((ib.prediction - h.rating) ** 2)) AS item_based_rmse
FROM h JOIN u USING (user_id) JOIN i USING (item_id)
LEFT JOIN ub USING (user_id, item_id) LEFT JOIN ib USING (user_id, item_id)
"""


def cf_method_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of three means and three CF methods over the held-out pairs that all of them can predict.

    Those are the pairs whose user and video both have training ratings.
    Every RMSE is NULL when there are none.
    """
    train = tables.materialize(inputs.train(spark, folder))
    holdout = inputs.holdout(spark, folder)
    scored = (
        holdout.select(*PAIR, "rating").dropDuplicates(PAIR)
        .join(train.groupBy("user_id").agg(F.avg("rating").alias("user_mean")), "user_id", "left")
        .join(train.groupBy("item_id").agg(F.avg("rating").alias("item_mean")), "item_id", "left")
        .crossJoin(train.agg(F.avg("rating").alias("global_mean")))
    )
    methods = {
        "user_based": cf.user_cf(train, holdout)[0],
        "item_based": cf.item_cf(train, holdout)["predictions"],
        "model_based": als.rescale(als.predict(als.fit(train), holdout)),
    }
    for name, predictions in methods.items():
        scored = scored.join(predictions.select(*PAIR, F.col("prediction").alias(name)), PAIR, "left")
    common = F.col("user_mean").isNotNull() & F.col("item_mean").isNotNull()

    def rmse(name: str):
        error = F.col(name) - F.col("rating")
        return F.sqrt(F.avg(F.when(common, error * error))).alias(f"{name}_rmse")

    return scored.agg(
        F.count(F.lit(1)).alias("targets"), F.count_if(common).alias("common"),
        *[rmse(name) for name in ("global_mean", "user_mean", "item_mean", *methods)],
    )
