"""Neighbourhood collaborative filtering: user-based and item-based.

Only the weights that the targets need are computed, from the ratings that both
ends of a pair share (``common.common_members``).

Weights are computed once per unordered pair (smaller id first) and used in
both directions, which makes them exactly symmetric.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .common import common_counts, common_members, members_beside, with_sizes
from .ratings import PAIR, center_ratings

DEFAULT_FALLBACK = 4.0
_AT_ONCE = 1 << 20  # shared ratings weighed at once
_MEETINGS = 1 << 24  # pairs of users, at most, that one group can hold


def _canonical(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct()


# ---------------------------------------------------------------- user-based


def user_pair_weights(train_centered: DataFrame, pairs: DataFrame) -> DataFrame:
    """Mean-centred Pearson weights for unordered user pairs (a < b).

    ``w = sum(d_a*d_b) / sqrt(sum(d_a^2) * sum(d_b^2))`` over co-rated items,
    with each user's deviations taken from their mean over all training
    ratings; 0 when the denominator is 0.  Pairs with no co-rated item have
    no row.  The scaled deviations ``n*r - s`` make zero exact.
    """
    rows = train_centered.select("user_id", "item_id", "scaled")
    co = common_members(pairs, rows, "user_id", "item_id", ("scaled",))
    sums = co.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("co_rated"),
        F.sum(F.col("scaled_a") * F.col("scaled_b")).alias("sab"),
        F.sum(F.col("scaled_a") * F.col("scaled_a")).alias("saa"),
        F.sum(F.col("scaled_b") * F.col("scaled_b")).alias("sbb"),
    )
    denom = F.sqrt(F.col("saa")) * F.sqrt(F.col("sbb"))
    weight = F.when(denom > 0, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("sab") / denom))).otherwise(
        F.lit(0.0)
    )
    return sums.select("a", "b", F.col("co_rated").cast("bigint"), weight.alias("weight"))


def _weigh_raters(own: pa.Table, raters: pa.Table) -> Iterator[dict]:
    """Weights between the users who have one item as their target and a part of the item's raters.

    ``own`` holds the users' other ratings and ``raters`` lists those of the item's raters.
    Each result covers some of the users and all raters who share an item with them.
    """
    raters = raters.combine_chunks()
    others = raters["others"].combine_chunks()
    item = others.flatten().to_numpy()
    order = np.argsort(item, kind="stable")
    item = item[order]
    rater_ids, row = np.unique(raters["member"].to_numpy(), return_inverse=True)
    scaled_v = raters["other_values"].combine_chunks().flatten().to_numpy()
    deviation = np.zeros(len(rater_ids))
    deviation[row] = raters["value"].to_numpy()
    rater = np.repeat(row, np.diff(others.offsets.to_numpy()))
    own = own.sort_by("user_id")
    user_ids, begin = np.unique(own["user_id"].to_numpy(), return_index=True)
    other, scaled_u = own["other_item_id"].to_numpy(), own["scaled_u"].to_numpy()
    low = np.searchsorted(item, other)
    count = np.searchsorted(item, other, side="right") - low
    ends = np.append(begin[1:], len(other))
    total = np.append(0, np.cumsum(count))[ends]  # shared ratings up to each user
    first = 0
    while first < len(user_ids):
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + _AT_ONCE, side="right")))
        rows = np.arange(begin[first], ends[last - 1])
        n = count[rows]
        x = np.repeat(rows, n)
        y = order[np.repeat(low[rows], n) + np.arange(len(x)) - np.repeat(np.cumsum(n) - n, n)]
        user = np.searchsorted(begin, x, side="right") - 1
        pair, at = np.unique(user * len(rater_ids) + rater[y], return_inverse=True)
        u, v = pair // max(1, len(rater_ids)), pair % max(1, len(rater_ids))
        a, b = scaled_u[x], scaled_v[y]
        sab, saa, sbb = (np.bincount(at, values, len(pair)) for values in (a * b, a * a, b * b))
        length = np.sqrt(saa) * np.sqrt(sbb)
        weight = np.where(length > 0, np.clip(sab / np.where(length > 0, length, 1.0), -1.0, 1.0), 0.0)
        others = user_ids[u] != rater_ids[v]
        u, v = u[others], v[others]
        yield {"user_id": user_ids[u], "other_user_id": rater_ids[v], "co_rated": np.bincount(at, minlength=len(pair))[others], "weight": weight[others], "d_vi": deviation[v]}
        first = last


def user_cf(train: DataFrame, targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """User-based predictions and the directed weights they used.

    prediction = m_u + sum(w_uv * d_vi) / sum(|w_uv|) over raters v of the item
    that share an item with u; m_u when there is no such rater or the sum of
    |w| is 0.  Targets of users without training ratings give no row.
    Returns ``(predictions, weights)``.

    Only raters who share an item with u are looked at: those that the target and one of
    u's items have in common.  They meet u in tasks that hold one target item and a part
    of its raters, so no pair of users is exchanged before it is summed.
    """
    centered = materialize(center_ratings(train))
    rated = centered.select("user_id", F.col("item_id").alias("other_item_id"), F.col("scaled").alias("scaled_u"))
    t = targets.select(*PAIR).distinct()
    own = materialize(t.join(rated, "user_id"))
    pairs = own.select(F.col("item_id").alias("key"), F.col("other_item_id").alias("other")).dropna().distinct()
    rows = centered.where("item_id IS NOT NULL").select(F.col("item_id").alias("key"), F.col("user_id").alias("member"), F.col("centered").alias("value"), F.col("scaled").alias("other_value"))
    shared = members_beside(pairs, rows).withColumnRenamed("key", "item_id")
    meetings = own.groupBy("item_id").agg(F.count_distinct("user_id").alias("users")).join(centered.groupBy("item_id").agg(F.count(F.lit(1)).alias("raters")), "item_id")
    parts = materialize(meetings.select("item_id", F.ceil(F.col("users") * F.col("raters") / _MEETINGS).cast("int").alias("parts")))

    split = materialize(parts.where("parts > 1"))  # so few that the listed raters need no exchange to find them

    def met(own: DataFrame, shared: DataFrame, work, schema: str) -> DataFrame:
        users = own.join(parts, "item_id").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        part = F.pmod(F.xxhash64("member"), F.coalesce("parts", F.lit(1))).cast("int")
        raters = shared.join(F.broadcast(split), "item_id", "left").withColumn("part", part).drop("parts")
        tasks = max(own.sparkSession.sparkContext.defaultParallelism, int(own.sparkSession.conf.get("spark.sql.shuffle.partitions"))) * 2
        sides = [side.repartition(tasks, "item_id", "part").groupBy("item_id", "part") for side in (users, raters)]
        return sides[0].cogroup(sides[1]).applyInArrow(work, schema)

    def sums(key: tuple, own: pa.Table, raters: pa.Table) -> pa.Table:
        found = {"user_id": [], "num": [], "den": []}
        for w in _weigh_raters(own, raters) if len(own) and len(raters) else ():
            users, at = np.unique(w["user_id"], return_inverse=True)
            found["user_id"].append(users)
            found["num"].append(np.bincount(at, w["weight"] * w["d_vi"], len(users)))
            found["den"].append(np.bincount(at, np.abs(w["weight"]), len(users)))
        columns = [np.concatenate([np.zeros(0, kind), *found[name]]).astype(kind) for name, kind in (("user_id", "int64"), ("num", "float64"), ("den", "float64"))]
        return pa.table([columns[0], np.full(len(columns[0]), key[0].as_py()), *columns[1:]], ["user_id", "item_id", "num", "den"])

    def weights(own: pa.Table, raters: pa.Table) -> pa.Table:
        schema = pa.schema([("user_id", pa.int64()), ("other_user_id", pa.int64()), ("co_rated", pa.int64()), ("weight", pa.float64())])
        found = _weigh_raters(own, raters) if len(own) and len(raters) else ()
        return pa.concat_tables([schema.empty_table(), *(pa.table({name: w[name] for name in schema.names}, schema) for w in found)])

    scored = met(own, shared, sums, "user_id bigint, item_id bigint, num double, den double").groupBy(*PAIR).agg(F.sum("num").alias("num"), F.sum("den").alias("den"))
    means = centered.select("user_id", "mean_rating").distinct()
    pred = t.join(means, "user_id").join(scored, PAIR, "left").select(
        *PAIR,
        F.when(F.col("den") > 0, F.col("mean_rating") + F.col("num") / F.col("den"))
        .otherwise(F.col("mean_rating"))
        .alias("prediction"),
    )
    # a pair of users can only come twice where the first one has several targets
    several = materialize(t.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("user_id"))
    directed = "user_id bigint, other_user_id bigint, co_rated bigint, weight double"
    once = met(own.join(several, "user_id", "left_anti"), shared, weights, directed)
    own_of_several = own.join(several, "user_id", "left_semi")
    again = met(own_of_several, shared.join(own_of_several.select("item_id").distinct(), "item_id", "left_semi"), weights, directed)
    return pred, once.unionByName(again.dropDuplicates(["user_id", "other_user_id"]))


# ---------------------------------------------------------------- item-based


def item_candidates(train: DataFrame, targets: DataFrame) -> DataFrame:
    """For targets (u, i) whose item has training ratings: items j != i u rated.

    Returns (user_id, item_id, other_item_id, rating_uj).
    """
    known_items = train.select("item_id").distinct()
    t = targets.select(*PAIR).distinct().join(known_items, "item_id", "left_semi")
    rated = train.select(
        "user_id", F.col("item_id").alias("other_item_id"), F.col("rating").alias("rating_uj")
    )
    return t.join(rated, "user_id").where(F.col("item_id") != F.col("other_item_id"))


def item_pair_weights(train: DataFrame, pairs: DataFrame, gate: float = 0.5, gate_rows: DataFrame | None = None) -> DataFrame:
    """Gated Pearson weights for unordered item pairs (a < b) with common raters.

    ``pearson`` is the correlation over the common raters with means over
    those raters only, computed as ``(n*sxy - sx*sy) / sqrt((n*sxx - sx^2) *
    (n*syy - sy^2))`` which is exact for half-star ratings; 0 when either
    variance is 0.  ``jaccard`` compares the items' training rater sets (or
    those of ``gate_rows`` when given); ``weight`` is ``pearson`` when
    ``jaccard >= gate`` else 0.
    """
    rows = train.select("item_id", "user_id", "rating")
    co = common_members(pairs, rows, "item_id", "user_id", ("rating",))
    x, y = F.col("rating_a"), F.col("rating_b")
    sums = co.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"),
        F.sum(x * x).alias("sxx"),
        F.sum(y * y).alias("syy"),
    )
    sums = with_sizes(sums, rows, "item_id")
    cov = F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = F.col("n") * F.col("syy") - F.col("sy") * F.col("sy")
    corr = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / (F.sqrt(vx) * F.sqrt(vy))))
    pearson = F.when((vx > 0) & (vy > 0), corr).otherwise(F.lit(0.0))
    stats = sums.select(
        "a",
        "b",
        F.col("n").cast("bigint").alias("co_raters"),
        (F.col("n") / (F.col("n_a") + F.col("n_b") - F.col("n"))).alias("jaccard"),
        pearson.alias("pearson"),
    )
    if gate_rows is not None:
        stats = materialize(stats)  # they name the pairs for the gate, too
        jac = set_jaccard(gate_rows, stats.select("a", "b"))
        stats = stats.drop("jaccard").join(jac, ["a", "b"], "left").select(
            "a", "b", "co_raters", F.coalesce("jaccard", F.lit(0.0)).alias("jaccard"), "pearson"
        )
    return stats.withColumn(
        "weight", F.when(F.col("jaccard") >= F.lit(float(gate)), F.col("pearson")).otherwise(F.lit(0.0))
    )


def set_jaccard(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Jaccard index of the rater sets of item pairs (a, b) in ``rows``."""
    members = materialize(rows.select("item_id", "user_id").distinct())
    inter = common_counts(pairs, members, "item_id", "user_id", "inter")
    inter = with_sizes(inter, members, "item_id")
    return inter.select(
        "a", "b", (F.col("inter") / (F.col("n_a") + F.col("n_b") - F.col("inter"))).alias("jaccard")
    )


def item_cf(
    train: DataFrame,
    targets: DataFrame,
    neighbours: int = 5,
    gate: float = 0.5,
    fallback: float | str = DEFAULT_FALLBACK,
    gate_rows: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Item-based predictions over the best ``neighbours`` gated Pearson weights.

    For target (u, i): candidates are items j != i that u rated in training and
    that share a training rater with i; the ``neighbours`` with the highest
    signed weight (ties by smaller j) are kept; score = sum(w*r_uj) /
    sum(|w|).  prediction = score when defined and non-zero, else
    ``fallback``: a constant, or ``"item_mean"`` for the item's mean
    training rating.  A target gets a row exactly when its item has training
    ratings.  Returns ``predictions``, ``weights`` and ``neighbours``.
    """
    train = materialize(train.select(*PAIR, "rating"))
    cand = materialize(item_candidates(train, targets))
    pairs = _canonical(cand, "item_id", "other_item_id")
    w = materialize(item_pair_weights(train, pairs, gate, gate_rows))  # used in both directions
    directed = w.select(
        F.col("a").alias("item_id"), F.col("b").alias("other_item_id"), "co_raters", "jaccard", "pearson", "weight"
    ).unionByName(
        w.select(
            F.col("b").alias("item_id"), F.col("a").alias("other_item_id"), "co_raters", "jaccard", "pearson", "weight"
        )
    )
    scored_cand = cand.join(directed.select("item_id", "other_item_id", "weight"), ["item_id", "other_item_id"])
    order = Window.partitionBy(*PAIR).orderBy(F.col("weight").desc(), F.col("other_item_id").asc())
    top = (
        scored_cand.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= neighbours)
        .select(
            *PAIR,
            F.col("rank").cast("int"),
            F.col("other_item_id").alias("neighbour_id"),
            "weight",
            F.col("rating_uj").alias("rating"),
        )
    )
    scores = top.groupBy(*PAIR).agg(
        F.sum(F.col("weight") * F.col("rating")).alias("num"), F.sum(F.abs("weight")).alias("den")
    )
    item_means = train.groupBy("item_id").agg(F.avg("rating").alias("_item_mean"))
    t = targets.select(*PAIR).distinct().join(item_means, "item_id")
    score = F.try_divide(F.col("num"), F.col("den"))
    backup = F.col("_item_mean") if fallback == "item_mean" else F.lit(float(fallback))
    pred = t.join(scores, PAIR, "left").select(
        *PAIR,
        F.when((F.col("den") > 0) & (score != 0), score).otherwise(backup).alias("prediction"),
    )
    needed = cand.select("item_id", "other_item_id").distinct()
    return {
        "predictions": pred,
        "weights": directed.join(needed, ["item_id", "other_item_id"], "left_semi"),
        "neighbours": top,
    }


def item_cf_per_user(
    train: DataFrame,
    targets: DataFrame,
    gate_rows: DataFrame,
    neighbours: int = 5,
    gate: float = 0.5,
    fallback: float = DEFAULT_FALLBACK,
) -> DataFrame:
    """Item-based predictions with neighbours ranked per user across all targets.

    All (target, candidate) rows of one user compete for the ``neighbours``
    places (highest signed weight, ties by target then neighbour id); the score
    of those rows goes to the target of the last kept row, and every other
    target of that user gets ``fallback``.  The gate reads ``gate_rows``,
    which may include held-out rows.
    """
    train = materialize(train.select(*PAIR, "rating"))
    cand = materialize(item_candidates(train, targets))
    pairs = _canonical(cand, "item_id", "other_item_id")
    w = materialize(item_pair_weights(train, pairs, gate, gate_rows))  # used in both directions
    directed = w.select(F.col("a").alias("item_id"), F.col("b").alias("other_item_id"), "weight").unionByName(
        w.select(F.col("b").alias("item_id"), F.col("a").alias("other_item_id"), "weight")
    )
    scored = cand.join(directed, ["item_id", "other_item_id"])
    order = Window.partitionBy("user_id").orderBy(
        F.col("weight").desc(), F.col("item_id").asc(), F.col("other_item_id").asc()
    )
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    per_user = top.groupBy("user_id").agg(
        F.sum(F.col("weight") * F.col("rating_uj")).alias("num"),
        F.sum(F.abs("weight")).alias("den"),
        F.max_by("item_id", "rank").alias("item_id"),
    )
    known_items = train.select("item_id").distinct()
    t = targets.select(*PAIR).distinct().join(known_items, "item_id", "left_semi")
    score = F.try_divide(F.col("num"), F.col("den"))
    return t.join(per_user, PAIR, "left").select(
        *PAIR,
        F.when((F.col("den") > 0) & (score != 0), score).otherwise(F.lit(float(fallback))).alias("prediction"),
    )
