"""Preparation of the ratings log: current ratings, training split, statistics.

All functions but ``dense_core`` are lazy transformations.  The log is skewed (one
bulk account may hold a large share of all rows), so per-user work is done
with partial aggregation followed by a join on the aggregated side, never
with a window over a user's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize

PAIR = ["user_id", "item_id"]


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per (user, item): the latest by ``rated_at``.

    Rows with a NULL rating are ignored; ties on ``rated_at`` go to the larger
    ``rating_id``; re-deliveries (same ``rating_id``) collapse.  ``max`` over a
    struct orders by its fields left to right, so this is a single hash
    aggregate with map-side partial aggregation, which also absorbs accounts
    that re-rate the same videos many times.
    """
    latest = F.max(F.struct("rated_at", "rating_id", "rating")).alias("latest")
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy(*PAIR)
        .agg(latest)
        .select(*PAIR, "latest.rating", "latest.rated_at", "latest.rating_id")
    )


def upsert_current(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge new log rows into a current-ratings table keyed by (user, item).

    A new row replaces the stored one when it is later by ``rated_at`` (ties by
    the larger ``rating_id``), whatever order the rows arrive in.
    """
    cols = [*PAIR, "rating", "rated_at", "rating_id"]
    return current_ratings(current.select(*cols).unionByName(new_rows.select(*cols)))


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct (user, item, rating) triples over non-NULL ratings."""
    return ratings.where(F.col("rating").isNotNull()).select(*PAIR, "rating").distinct()


def holdout_pairs(holdout: DataFrame) -> DataFrame:
    """Distinct held-out (user, item) pairs with their true rating."""
    return holdout.select(*PAIR, "rating").dropDuplicates(PAIR)


def training_split(current: DataFrame, holdout: DataFrame) -> DataFrame:
    """Current ratings whose (user, item) pair is not held out."""
    return current.select(*PAIR, "rating").join(holdout.select(*PAIR), PAIR, "left_anti")


def rating_stats(current: DataFrame, key: str) -> DataFrame:
    """Count, mean, min and max rating per ``key`` (``user_id`` or ``item_id``)."""
    return current.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def user_sums(train: DataFrame) -> DataFrame:
    """Per user: number of training ratings and their sum (``n_u``, ``s_u``)."""
    return train.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_u"), F.sum("rating").alias("s_u")
    )


def center_ratings(train: DataFrame) -> DataFrame:
    """Each training rating, its user's mean and deviations from it.

    ``centered`` is ``rating - mean``.  ``scaled`` is ``n_u * rating - s_u``,
    ``n_u`` times the deviation: for ratings on a half-star grid it is exact in
    floating point, so a deviation that is zero stays exactly zero and
    correlation weights built from it do not pick up rounding noise.
    The mean comes from an aggregate joined back on the user, not from a
    window, and is stored first, so a heavy user's rows can be spread over many
    tasks.
    """
    sums = materialize(user_sums(train))
    return train.join(sums, "user_id").select(
        "user_id",
        "item_id",
        "rating",
        (F.col("s_u") / F.col("n_u")).alias("mean_rating"),
        (F.col("rating") - F.col("s_u") / F.col("n_u")).alias("centered"),
        (F.col("n_u") * F.col("rating") - F.col("s_u")).alias("scaled"),
    )


def holdout_coverage(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Held-out pairs by cold-start status; all four statuses always present."""
    users = train.select("user_id").distinct().withColumn("known_user", F.lit(True))
    items = train.select("item_id").distinct().withColumn("known_item", F.lit(True))
    pairs = holdout.select(*PAIR).distinct()
    labelled = (
        pairs.join(users, "user_id", "left")
        .join(items, "item_id", "left")
        .select(
            F.when(F.col("known_user") & F.col("known_item"), "both_known")
            .when(F.col("known_item"), "cold_user")
            .when(F.col("known_user"), "cold_item")
            .otherwise("cold_both")
            .alias("status")
        )
    )
    counts = labelled.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    statuses = labelled.sparkSession.createDataFrame(
        [("both_known",), ("cold_user",), ("cold_item",), ("cold_both",)], "status string"
    )
    return statuses.join(F.broadcast(counts), "status", "left").select(
        "status", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def matrix_shape(ratings: DataFrame) -> DataFrame:
    """Size of the rating matrix in one row (rows, events, pairs, users, ...).

    Each distinct count is its own aggregation over pre-deduplicated keys;
    the one-row results are combined at the end.
    """
    rows = ratings.agg(
        F.count(F.lit(1)).alias("rows"), F.max("user_id").alias("max_user_id")
    )
    events = ratings.select("rating_id", "rating").groupBy("rating_id").agg(
        F.max(F.col("rating").isNull().cast("int")).alias("is_null")
    ).agg(F.count(F.lit(1)).alias("events"), F.sum("is_null").alias("null_events"))
    pairs = ratings.select(*PAIR).distinct().agg(F.count(F.lit(1)).alias("pairs"))
    users = ratings.select("user_id").distinct().agg(F.count(F.lit(1)).alias("users"))
    items = ratings.select("item_id").distinct().agg(F.count(F.lit(1)).alias("items"))
    one = rows.crossJoin(events).crossJoin(pairs).crossJoin(users).crossJoin(items)
    return one.select(
        F.col("rows").cast("bigint"),
        F.col("events").cast("bigint"),
        F.col("pairs").cast("bigint"),
        F.col("users").cast("bigint"),
        F.col("items").cast("bigint"),
        F.coalesce(F.col("null_events"), F.lit(0)).cast("bigint").alias("null_events"),
        F.col("max_user_id").cast("bigint"),
        (F.col("pairs") / (F.col("users") * F.col("items"))).alias("density"),
    )


def uniform_hash(key: Column, seed: int) -> Column:
    """A repeatable value in [0, 1) from a key and a seed (53 bits of xxhash64)."""
    h = F.xxhash64(key, F.lit(int(seed)))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose key hashes below ``fraction``.

    The decision depends only on (key, seed, fraction): the same arguments keep
    the same rows on any layout, and a smaller fraction keeps a subset.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    if fraction == 1:
        return df
    return df.where(uniform_hash(F.col(key), seed) < F.lit(float(fraction)))


def dense_core(ratings: DataFrame, least: int) -> DataFrame:
    """The largest set of ``ratings`` in which every user and every item has at least ``least`` of them.

    Each round drops the users and items that the last one left with too few, and
    stores what stays, until nothing is dropped.
    """
    core = materialize(ratings)
    before, rows = -1, core.count()
    while rows != before:
        for key in ("user_id", "item_id"):
            kept = core.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least).select(key)
            core = core.join(materialize(kept), key, "left_semi")
        core = materialize(core)
        before, rows = rows, core.count()
    return core
