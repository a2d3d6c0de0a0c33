"""Collaborative-filtering jobs: user-based and item-based predictions.

The whole jobs (``user_based_cf``, ``item_based_cf``) write their
predictions as sorted headerless CSV and an evaluation table to a fresh run
folder, and return the predictions read back from the CSV.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import biases as B
from ..operators import cf as C
from ..operators import evaluate as E
from ..operators.ratings import PAIR, training_split
from ..sources import sinks, tables
from . import inputs
from .rating_jobs import TRAINING_SPLIT_SQL

PREDICTION_SCHEMA = "user_id bigint, item_id bigint, prediction double"

# Training ratings with user means, scaled deviations and the target raters.
_USER_CF_BASE_SQL = f"""
WITH tr AS ({TRAINING_SPLIT_SQL}),
us AS (SELECT user_id, count(*) AS n_u, sum(rating) AS s_u FROM tr GROUP BY user_id),
c AS (SELECT tr.user_id, tr.item_id, tr.rating, us.s_u / us.n_u AS m,
             tr.rating - us.s_u / us.n_u AS d, us.n_u * tr.rating - us.s_u AS z
      FROM tr JOIN us USING (user_id)),
t AS (SELECT DISTINCT h.user_id, h.item_id FROM holdout_ratings h
      WHERE h.user_id IN (SELECT user_id FROM us)),
tv AS (SELECT t.user_id, t.item_id, c.user_id AS v, c.d AS d_vi
       FROM t JOIN c ON c.item_id = t.item_id WHERE c.user_id <> t.user_id),
p AS (SELECT DISTINCT least(user_id, v) AS a, greatest(user_id, v) AS b FROM tv),
w AS (SELECT p.a, p.b, count(*) AS co_rated,
             CASE WHEN sum(ca.z * ca.z) * sum(cb.z * cb.z) > 0
                  THEN greatest(-1.0, least(1.0, sum(ca.z * cb.z) / (sqrt(sum(ca.z * ca.z)) * sqrt(sum(cb.z * cb.z)))))
                  ELSE 0.0 END AS weight
      FROM p JOIN c ca ON ca.user_id = p.a
             JOIN c cb ON cb.user_id = p.b AND cb.item_id = ca.item_id
      GROUP BY p.a, p.b),
wd AS (SELECT a AS u, b AS v, co_rated, weight FROM w
       UNION ALL SELECT b AS u, a AS v, co_rated, weight FROM w)
"""

USER_CF_WEIGHTS_SQL = _USER_CF_BASE_SQL + """
SELECT DISTINCT wd.u AS user_id, wd.v AS other_user_id, wd.co_rated, wd.weight
FROM wd JOIN (SELECT DISTINCT user_id, v FROM tv) n ON n.user_id = wd.u AND n.v = wd.v
"""

USER_BASED_CF_SQL = _USER_CF_BASE_SQL + """,
s AS (SELECT tv.user_id, tv.item_id, sum(wd.weight * tv.d_vi) AS num, sum(abs(wd.weight)) AS den
      FROM tv JOIN wd ON wd.u = tv.user_id AND wd.v = tv.v GROUP BY tv.user_id, tv.item_id),
m AS (SELECT DISTINCT user_id, m FROM c)
SELECT t.user_id, t.item_id,
       CASE WHEN s.den > 0 THEN m.m + s.num / s.den ELSE m.m END AS prediction
FROM t JOIN m USING (user_id) LEFT JOIN s USING (user_id, item_id)
"""

_EVALUATION_TAIL = """
, e AS (SELECT abs(p.prediction - h.rating) AS e
        FROM pred p JOIN (SELECT DISTINCT user_id, item_id, rating FROM holdout_ratings) h
        USING (user_id, item_id))
SELECT (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM holdout_ratings)) AS targets,
       count(*) AS scored, sqrt(avg(e * e)) AS rmse,
       count(*) FILTER (WHERE e < 1) AS lt1,
       count(*) FILTER (WHERE e >= 1 AND e < 2) AS lt2,
       count(*) FILTER (WHERE e >= 2 AND e < 3) AS lt3,
       count(*) FILTER (WHERE e >= 3 AND e < 4) AS lt4,
       count(*) FILTER (WHERE e >= 4) AS ge4
FROM e
"""

USER_CF_EVALUATION_SQL = (
    _USER_CF_BASE_SQL
    + """,
s AS (SELECT tv.user_id, tv.item_id, sum(wd.weight * tv.d_vi) AS num, sum(abs(wd.weight)) AS den
      FROM tv JOIN wd ON wd.u = tv.user_id AND wd.v = tv.v GROUP BY tv.user_id, tv.item_id),
m AS (SELECT DISTINCT user_id, m FROM c),
pred AS (SELECT t.user_id, t.item_id,
                CASE WHEN s.den > 0 THEN m.m + s.num / s.den ELSE m.m END AS prediction
         FROM t JOIN m USING (user_id) LEFT JOIN s USING (user_id, item_id))"""
    + _EVALUATION_TAIL
)

# Item CF: candidates, exact co-rater statistics, gate and top-5 neighbours.
_ITEM_CF_BASE_SQL = f"""
WITH tr AS ({TRAINING_SPLIT_SQL}),
ni AS (SELECT item_id, count(*) AS n FROM tr GROUP BY item_id),
t AS (SELECT DISTINCT user_id, item_id FROM holdout_ratings
      WHERE item_id IN (SELECT item_id FROM ni)),
cand AS (SELECT t.user_id, t.item_id, tr.item_id AS j, tr.rating AS r_uj
         FROM t JOIN tr ON tr.user_id = t.user_id WHERE tr.item_id <> t.item_id),
p AS (SELECT DISTINCT least(item_id, j) AS a, greatest(item_id, j) AS b FROM cand),
st AS (SELECT p.a, p.b, count(*) AS n, sum(x.rating) AS sx, sum(y.rating) AS sy,
              sum(x.rating * y.rating) AS sxy, sum(x.rating * x.rating) AS sxx,
              sum(y.rating * y.rating) AS syy
       FROM p JOIN tr x ON x.item_id = p.a JOIN tr y ON y.item_id = p.b AND y.user_id = x.user_id
       GROUP BY p.a, p.b),
w AS (SELECT st.a, st.b, st.n AS co_raters,
             st.n / (na.n + nb.n - st.n) AS jaccard,
             CASE WHEN st.n * st.sxx - st.sx * st.sx > 0 AND st.n * st.syy - st.sy * st.sy > 0
                  THEN greatest(-1.0, least(1.0, (st.n * st.sxy - st.sx * st.sy)
                       / (sqrt(st.n * st.sxx - st.sx * st.sx) * sqrt(st.n * st.syy - st.sy * st.sy))))
                  ELSE 0.0 END AS pearson
      FROM st JOIN ni na ON na.item_id = st.a JOIN ni nb ON nb.item_id = st.b),
wg AS (SELECT *, CASE WHEN jaccard >= 0.5 THEN pearson ELSE 0.0 END AS weight FROM w),
wd AS (SELECT a AS i, b AS j, co_raters, jaccard, pearson, weight FROM wg
       UNION ALL SELECT b AS i, a AS j, co_raters, jaccard, pearson, weight FROM wg),
ranked AS (SELECT cand.user_id, cand.item_id, cand.j, cand.r_uj, wd.weight,
                  row_number() OVER (PARTITION BY cand.user_id, cand.item_id
                                     ORDER BY wd.weight DESC, cand.j ASC) AS rk
           FROM cand JOIN wd ON wd.i = cand.item_id AND wd.j = cand.j),
top AS (SELECT * FROM ranked WHERE rk <= 5),
sc AS (SELECT user_id, item_id, sum(weight * r_uj) AS num, sum(abs(weight)) AS den
       FROM top GROUP BY user_id, item_id),
pred AS (SELECT t.user_id, t.item_id,
                CASE WHEN sc.den > 0 AND sc.num / sc.den <> 0 THEN sc.num / sc.den ELSE 4.0 END AS prediction
         FROM t LEFT JOIN sc USING (user_id, item_id))
"""

ITEM_CF_WEIGHTS_SQL = _ITEM_CF_BASE_SQL + """
SELECT DISTINCT wd.i AS item_id, wd.j AS other_item_id, wd.co_raters, wd.jaccard, wd.pearson, wd.weight
FROM wd JOIN (SELECT DISTINCT item_id, j FROM cand) n ON n.item_id = wd.i AND n.j = wd.j
"""

ITEM_CF_NEIGHBOURS_SQL = _ITEM_CF_BASE_SQL + """
SELECT user_id, item_id, rk::INTEGER AS rank, j AS neighbour_id, weight, r_uj AS rating FROM top
"""

ITEM_BASED_CF_SQL = _ITEM_CF_BASE_SQL + """
SELECT user_id, item_id, prediction FROM pred
"""

ITEM_CF_EVALUATION_SQL = _ITEM_CF_BASE_SQL.rstrip() + _EVALUATION_TAIL


def _user_cf(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return C.user_cf(tables.materialize(inputs.train(spark, folder)), inputs.holdout(spark, folder))


def _item_cf(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return C.item_cf(inputs.train(spark, folder), inputs.holdout(spark, folder))


def user_cf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Mean-centred Pearson user-user weights needed by the held-out targets."""
    return _user_cf(spark, folder)[1]


def user_cf_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """User-based predictions for the held-out targets (not written)."""
    return _user_cf(spark, folder)[0]


def item_cf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Jaccard-gated Pearson item-item weights needed by the held-out targets."""
    return _item_cf(spark, folder)["weights"]


def item_cf_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five rated videos with the highest signed weight for each held-out target."""
    return _item_cf(spark, folder)["neighbours"]


def item_cf_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Item-based predictions for the held-out targets (not written)."""
    return _item_cf(spark, folder)["predictions"]


def _write_and_evaluate(spark: SparkSession, job: str, predictions: DataFrame, holdout: DataFrame) -> DataFrame:
    run = tables.new_run_folder(spark, job)
    pred_path = sinks.write_predictions(predictions, os.path.join(run, "predictions"))
    written = sinks.read_csv(spark, pred_path, PREDICTION_SCHEMA)
    sinks.write_table(E.error_report(holdout, written), os.path.join(run, "evaluation"))
    return written


def user_based_cf(spark: SparkSession, folder: str) -> DataFrame:
    """Predict held-out ratings by user-based CF; write sorted CSV and an evaluation."""
    pred, _ = _user_cf(spark, folder)
    return _write_and_evaluate(spark, "user_based_cf", pred, inputs.holdout(spark, folder))


def item_based_cf(spark: SparkSession, folder: str) -> DataFrame:
    """Predict held-out ratings by gated item-based CF; write sorted CSV and an evaluation."""
    pred = _item_cf(spark, folder)["predictions"]
    return _write_and_evaluate(spark, "item_based_cf", pred, inputs.holdout(spark, folder))


def user_cf_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Scored count, RMSE and error histogram of the user-based predictions."""
    return E.error_report(inputs.holdout(spark, folder), _user_cf(spark, folder)[0])


def item_cf_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Scored count, RMSE and error histogram of the item-based predictions."""
    return E.error_report(inputs.holdout(spark, folder), _item_cf(spark, folder)["predictions"])


def item_based_cf_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Item-based predictions with neighbours ranked per user rather than per target.

    Neighbours compete per user across all of that user's targets, the score
    goes to the target of the last kept neighbour, and the Jaccard gate reads
    every current rating, held-out pairs included.
    """
    cur = tables.materialize(inputs.current(spark, folder).select(*PAIR, "rating"))
    hold = inputs.holdout(spark, folder)
    return C.item_cf_per_user(training_split(cur, hold), hold, gate_rows=cur.select(*PAIR))


def bias_based_cf(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every held-out rating, also of new users and videos, as mean plus user and video bias; write sorted CSV and an evaluation."""
    holdout = inputs.holdout(spark, folder)
    mean, users, items = B.fit_biases(tables.materialize(inputs.train(spark, folder)))
    return _write_and_evaluate(spark, "bias_based_cf", B.predict_from_biases(mean, users, items, holdout), holdout)
