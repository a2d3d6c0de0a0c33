"""Jobs over the ratings log: current ratings, splits, statistics, indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluate as E
from ..operators import ordering as O
from ..operators import ratings as R
from ..sources import tables
from ..streaming.rating_streams import late_rows, mark_late
from . import inputs

SAMPLE_FRACTION = 0.2
SAMPLE_SEED = 42

# Latest non-NULL rating per (user, item) by rated_at, ties by larger rating_id.
CURRENT_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at, rating_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                               ORDER BY rated_at DESC, rating_id DESC) AS rn
  FROM ratings WHERE rating IS NOT NULL)
WHERE rn = 1
"""

DISTINCT_RATINGS_SQL = """
SELECT DISTINCT user_id, item_id, rating FROM ratings WHERE rating IS NOT NULL
"""

TRAINING_SPLIT_SQL = f"""
WITH cur AS ({CURRENT_RATINGS_SQL})
SELECT user_id, item_id, rating FROM cur
WHERE NOT EXISTS (SELECT 1 FROM holdout_ratings h
                  WHERE h.user_id = cur.user_id AND h.item_id = cur.item_id)
"""

USER_RATING_STATS_SQL = f"""
WITH cur AS ({CURRENT_RATINGS_SQL})
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM cur GROUP BY user_id
"""

ITEM_RATING_STATS_SQL = f"""
WITH cur AS ({CURRENT_RATINGS_SQL})
SELECT item_id, count(*) AS n, avg(rating) AS mean_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM cur GROUP BY item_id
"""

CENTERED_RATINGS_SQL = f"""
WITH tr AS ({TRAINING_SPLIT_SQL})
SELECT user_id, item_id, rating,
       rating - avg(rating) OVER (PARTITION BY user_id) AS centered
FROM tr
"""

HOLDOUT_COVERAGE_SQL = f"""
WITH tr AS ({TRAINING_SPLIT_SQL}),
     pairs AS (SELECT DISTINCT user_id, item_id FROM holdout_ratings),
     lab AS (
       SELECT CASE
         WHEN u.user_id IS NOT NULL AND i.item_id IS NOT NULL THEN 'both_known'
         WHEN i.item_id IS NOT NULL THEN 'cold_user'
         WHEN u.user_id IS NOT NULL THEN 'cold_item'
         ELSE 'cold_both' END AS status
       FROM pairs p
       LEFT JOIN (SELECT DISTINCT user_id FROM tr) u ON p.user_id = u.user_id
       LEFT JOIN (SELECT DISTINCT item_id FROM tr) i ON p.item_id = i.item_id),
     st AS (SELECT unnest(['both_known', 'cold_user', 'cold_item', 'cold_both']) AS status)
SELECT st.status, count(lab.status) AS n
FROM st LEFT JOIN lab ON st.status = lab.status GROUP BY st.status
"""

RATING_MATRIX_SHAPE_SQL = """
SELECT count(*) AS rows,
       count(DISTINCT rating_id) AS events,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings)) AS pairs,
       count(DISTINCT user_id) AS users,
       count(DISTINCT item_id) AS items,
       count(DISTINCT CASE WHEN rating IS NULL THEN rating_id END) AS null_events,
       max(user_id) AS max_user_id,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings))::DOUBLE
         / (count(DISTINCT user_id) * count(DISTINCT item_id)) AS density
FROM ratings
"""

DENSE_USER_INDEX_SQL = """
SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS idx
FROM (SELECT DISTINCT user_id FROM ratings)
"""

ITEM_USER_SETS_SQL = """
SELECT item_id, list_sort(list(DISTINCT user_id)) AS users, count(DISTINCT user_id) AS n_users
FROM ratings GROUP BY item_id
"""

ITEM_BINARY_VECTORS_SQL = f"""
WITH idx AS ({DENSE_USER_INDEX_SQL}),
     n AS (SELECT count(*)::INTEGER AS size FROM idx)
SELECT r.item_id, (SELECT size FROM n) AS size,
       list_sort(list(DISTINCT idx.idx::INTEGER)) AS indices
FROM ratings r JOIN idx ON r.user_id = idx.user_id GROUP BY r.item_id
"""

LATE_RATING_ROWS_SQL = """
WITH r AS (SELECT DISTINCT rating_id, user_id, item_id, rated_at, ingested_at FROM ratings),
m AS (SELECT *, max(rated_at) OVER (ORDER BY ingested_at, rating_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r)
SELECT rating_id, user_id, item_id, rated_at, ingested_at,
       (epoch_us(prior) - epoch_us(rated_at)) / 1e6 AS behind_seconds
FROM m WHERE prior IS NOT NULL AND epoch_us(prior) - epoch_us(rated_at) > 604800000000
"""

# Rows kept by the daily stream: distinct events, not 7 days behind, with a rating.
STREAM_DAILY_ITEM_RATINGS_SQL = """
WITH r AS (SELECT DISTINCT rating_id, item_id, rating, rated_at, ingested_at FROM ratings),
m AS (SELECT *, max(rated_at) OVER (ORDER BY ingested_at, rating_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r)
SELECT item_id, (rated_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n, avg(rating) AS mean_rating
FROM m
WHERE rating IS NOT NULL
  AND (prior IS NULL OR epoch_us(prior) - epoch_us(rated_at) <= 604800000000)
GROUP BY 1, 2
"""

LOAD_KNOWN_PAIRS_SQL = """
SELECT DISTINCT least(item_a, item_b) AS item_a, greatest(item_a, item_b) AS item_b
FROM known_pairs WHERE item_a <> item_b
"""


def current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """One current rating per (user, video): the latest non-NULL one by rating time."""
    return inputs.current(spark, folder)


def distinct_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user, video, rating) triples, as used before factor-model training."""
    return R.distinct_ratings(tables.ratings(spark, folder, "user_id", "item_id", "rating"))


def training_split(spark: SparkSession, folder: str) -> DataFrame:
    """Current ratings minus held-out pairs: the training set of the CF jobs."""
    return inputs.train(spark, folder)


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, min and max of each user's current ratings."""
    return R.rating_stats(inputs.current(spark, folder), "user_id")


def item_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, min and max of each video's current ratings."""
    return R.rating_stats(inputs.current(spark, folder), "item_id")


def centered_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Training ratings with their deviation from the user's mean training rating."""
    return R.center_ratings(inputs.train(spark, folder)).select("user_id", "item_id", "rating", "centered")


def holdout_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out pairs counted by cold-start status (both_known, cold_user, cold_item, cold_both)."""
    return R.holdout_coverage(inputs.train(spark, folder), inputs.holdout(spark, folder))


def rating_matrix_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, events, pairs, users, videos, NULL events and density of the log."""
    return R.matrix_shape(tables.ratings(spark, folder, "rating_id", "user_id", "item_id", "rating"))


def dense_user_index(spark: SparkSession, folder: str) -> DataFrame:
    """Users numbered 0..n-1 in id order, for jobs that need compact indexes."""
    return O.dense_index(tables.ratings(spark, folder, "user_id"), "user_id")


def sample_users(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable Bernoulli sample of the users (fraction 0.2, seed 42)."""
    users = tables.ratings(spark, folder, "user_id").distinct()
    return R.bernoulli_sample(users, "user_id", SAMPLE_FRACTION, SAMPLE_SEED)


def load_known_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Declared similar video pairs as distinct unordered pairs of two different videos."""
    return E.canonical_pairs(tables.known_pairs(spark, folder).select("item_a", "item_b"))


def item_user_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each video's distinct raters in ascending order, and their number."""
    pairs = inputs.interactions(spark, folder)
    return pairs.groupBy("item_id").agg(
        F.sort_array(F.collect_list("user_id")).alias("users"),
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
    )


def item_binary_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each video as a sparse 0/1 vector over dense user indexes."""
    pairs = inputs.interactions(spark, folder)
    index = O.dense_index(pairs, "user_id")
    size = index.agg(F.count(F.lit(1)).cast("int").alias("size"))
    vectors = pairs.join(index, "user_id").groupBy("item_id").agg(
        F.sort_array(F.collect_list(F.col("idx").cast("int"))).alias("indices")
    )
    return vectors.crossJoin(F.broadcast(size)).select("item_id", "size", "indices")


def late_rating_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings more than 7 days behind the latest rating time seen before them in arrival order."""
    rows = tables.ratings(spark, folder, "rating_id", "user_id", "item_id", "rated_at", "ingested_at")
    return late_rows(mark_late(rows.dropDuplicates(["rating_id"]), None))


def dense_core_ratings(spark: SparkSession, folder: str, least: int = 6) -> DataFrame:
    """Current ratings of the users and videos that keep at least six of them among themselves, the usual base for comparing recommenders."""
    return R.dense_core(inputs.current(spark, folder).select("user_id", "item_id", "rating"), least)
