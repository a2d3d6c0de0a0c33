"""User and item biases: the deviations from the mean rating that fit all ratings best.

The biases minimise the squared error over all ratings plus a penalty on their
squares.  That is a linear system with one row per user and item.  The users
are eliminated, as each user's bias follows from those of their items, and
conjugate gradients solve the rest.  A round needs the ratings twice, summed
by user and by item, and stores one row per item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .ratings import PAIR

PENALTY = 0.8
LARGEST_ERROR = 0.0002


def _through_users(train: DataFrame, value: str, penalty: float) -> DataFrame:
    """(item_id, back): ``value`` of the ratings averaged for each user, with the penalty, and summed over each item's users."""
    of_user = train.groupBy("user_id").agg((F.sum(value) / (F.count(F.lit(1)) + penalty)).alias("_mean"))
    return train.select(*PAIR).join(of_user, "user_id").groupBy("item_id").agg(F.sum("_mean").alias("back"))


def fit_biases(train: DataFrame, penalty: float = PENALTY, largest_error: float = LARGEST_ERROR) -> tuple[float | None, DataFrame, DataFrame]:
    """(mean rating, (user_id, user_bias), (item_id, item_bias)) of stored (user_id, item_id, rating) rows, one for each pair.

    Every sum of a user's and an item's bias lies within ``largest_error`` of
    its value at the minimum, in a table of any size: each row of the system
    exceeds the sum of its other entries by the penalty, so no bias is further off than
    the largest residual divided by the penalty.  Without ratings the mean
    is None and both tables are empty.
    """
    mean = train.agg(F.avg("rating")).first()[0]
    off = train.select(*PAIR, (F.col("rating") - F.lit(mean)).alias("off"))
    own = off.groupBy("item_id").agg((F.count(F.lit(1)) + penalty).alias("weight"), F.sum("off").alias("total"))
    left = F.col("total") - F.col("back")
    state = own.join(_through_users(off, "off", penalty), "item_id").select(
        "item_id", "weight", F.lit(0.0).alias("bias"), left.alias("residual"), (left / F.col("weight")).alias("step")
    )
    state = materialize(state)
    preconditioned = F.col("residual") * F.col("residual") / F.col("weight")
    progress = [F.sum(preconditioned), F.max(F.abs("residual"))]
    size, worst = state.agg(*progress).first()
    while worst and worst > largest_error * penalty / 2:
        back = _through_users(off.select(*PAIR).join(state.select("item_id", "step"), "item_id"), "step", penalty)
        applied = materialize(state.join(back, "item_id").withColumn("applied", F.col("weight") * F.col("step") - F.col("back")).drop("back"))
        length = size / applied.agg(F.sum(F.col("step") * F.col("applied"))).first()[0]
        moved = applied.select(
            "item_id", "weight", (F.col("bias") + length * F.col("step")).alias("bias"), (F.col("residual") - length * F.col("applied")).alias("residual"), "step"
        )
        before = size
        size, worst = moved.agg(*progress).first()
        state = materialize(moved.withColumn("step", F.col("residual") / F.col("weight") + size / before * F.col("step")))
    items = state.select("item_id", F.col("bias").alias("item_bias"))
    rest = off.join(items, "item_id").groupBy("user_id")
    users = rest.agg((F.sum(F.col("off") - F.col("item_bias")) / (F.count(F.lit(1)) + penalty)).alias("user_bias"))
    return mean, users, items


def predict_from_biases(mean: float | None, users: DataFrame, items: DataFrame, pairs: DataFrame) -> DataFrame:
    """(user_id, item_id, prediction) for every distinct pair; unknown users and items have bias 0."""
    known = pairs.select(*PAIR).distinct().join(users, "user_id", "left").join(items, "item_id", "left")
    bias = F.coalesce("user_bias", F.lit(0.0)) + F.coalesce("item_bias", F.lit(0.0))
    return known.select(*PAIR, (F.lit(mean).cast("double") + bias).alias("prediction"))
