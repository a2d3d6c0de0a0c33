"""Exact set-similarity joins over rater sets (Jaccard and binary cosine).

Each item's set is its distinct users.  All pairs at or above a threshold
are found with prefix filtering (the AllPairs / PPJoin family, as in Vernica
et al., "Efficient parallel set-similarity joins using MapReduce", 2010):

* users are ordered globally from rarest to most frequent (ties by id);
* a set of size n keeps only its first ``n - ceil(alpha(n)) + 1`` users,
  where ``alpha(n)`` is the least overlap any partner above the threshold
  must have with it (``t*n`` for Jaccard, ``t^2*n`` for cosine); two sets
  above the threshold always share a user in their prefixes;
* candidates are pairs sharing a prefix user, pruned by size and by the
  overlap still reachable from the shared user's positions;
* every candidate is verified by an exact intersection count.

Frequent users (such as a bulk import account) sort last and so rarely sit
in a prefix; the self-join therefore never runs over a popular user's whole
item list, and no pair is emitted that the filters can rule out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .common import common_counts, with_sizes
from .ordering import rank_within

_EPS = 1e-9


def members_of(interactions: DataFrame, set_col: str = "item_id", elem_col: str = "user_id") -> DataFrame:
    """Distinct (item_id, user_id) rows."""
    return interactions.select(F.col(set_col).alias("item_id"), F.col(elem_col).alias("user_id")).distinct()


def set_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def intersections(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """(a, b, n_a, n_b, inter) for pairs (a < b) whose sets intersect."""
    inter = common_counts(pairs, members, "item_id", "user_id", "inter")
    return with_sizes(inter, members, "item_id").select("a", "b", "n_a", "n_b", "inter")


def pair_overlaps(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Intersection and set sizes for given pairs (a, b), zero when a set is empty."""
    sizes = set_sizes(members)
    inter = intersections(members, pairs).select("a", "b", "inter")
    sa = sizes.select(F.col("item_id").alias("a"), F.col("n").alias("n_a"))
    sb = sizes.select(F.col("item_id").alias("b"), F.col("n").alias("n_b"))
    return (
        pairs.select("a", "b")
        .join(sa, "a", "left")
        .join(sb, "b", "left")
        .join(inter, ["a", "b"], "left")
        .select(
            "a",
            "b",
            F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"),
            F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"),
            F.coalesce("inter", F.lit(0)).cast("bigint").alias("inter"),
        )
    )


def _min_overlap(measure: str, t: float, n_a, n_b):
    if measure == "jaccard":
        return F.lit(t / (1.0 + t)) * (n_a + n_b)
    return F.lit(t) * F.sqrt(n_a * n_b)


def _prefix_length(measure: str, t: float, n):
    factor = t if measure == "jaccard" else t * t
    return n - F.ceil(F.lit(factor) * n - F.lit(_EPS)) + 1


def similarity_join(
    members: DataFrame, measure: str, threshold: float, groups: DataFrame | None = None
) -> DataFrame:
    """All pairs a < b with similarity >= threshold, exactly.

    ``measure`` is ``"jaccard"`` (|A and B| / |A or B|) or ``"cosine"``
    (|A and B| / sqrt(|A|*|B|)).  With ``groups`` (item_id plus group
    columns, an item may be in several groups) only pairs that share a group
    are considered; that is how a hashing scheme restricts the join.
    Returns (a, b, n_a, n_b, inter, similarity).
    """
    if measure not in ("jaccard", "cosine"):
        raise ValueError(measure)
    t = float(threshold)
    if not 0 < t <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    members = materialize(members.select("item_id", "user_id"))
    # both are stored before they are joined back, so that the rows of one large item or user can be split
    sizes = materialize(set_sizes(members))
    freq = materialize(members.groupBy("user_id").agg(F.count(F.lit(1)).alias("f")))
    ordered = members.join(freq, "user_id").join(sizes, "item_id")
    # each user's place in its item, rarest first
    positioned = rank_within(ordered, "item_id", [F.col("f"), F.col("user_id")], "pos")
    prefix = positioned.where(F.col("pos") < _prefix_length(measure, t, F.col("n"))).select(
        "item_id", "user_id", "n", "pos"
    )
    keys = ["user_id"]
    if groups is not None:
        extra = [c for c in groups.columns if c != "item_id"]
        prefix = prefix.join(groups, "item_id")
        keys = keys + extra
    left = prefix.select(
        F.col("item_id").alias("a"), *keys, F.col("n").alias("n_a"), F.col("pos").alias("pos_a")
    )
    right = prefix.select(
        F.col("item_id").alias("b"), *[F.col(k).alias(f"r_{k}") for k in keys], F.col("n").alias("n_b"), F.col("pos").alias("pos_b")
    )
    need = _min_overlap(measure, t, F.col("n_a"), F.col("n_b")) - F.lit(_EPS)
    reachable = F.least(F.col("n_a") - F.col("pos_a"), F.col("n_b") - F.col("pos_b"))
    factor = t if measure == "jaccard" else t * t
    size_ok = (F.col("n_b") >= F.lit(factor) * F.col("n_a") - _EPS) & (
        F.col("n_a") >= F.lit(factor) * F.col("n_b") - _EPS
    )
    same = None
    for k in keys:
        eq = F.col(k) == F.col(f"r_{k}")
        same = eq if same is None else same & eq
    cond = same & (F.col("a") < F.col("b")) & size_ok & (reachable >= need)
    candidates = left.join(right, cond).select("a", "b").distinct()
    inter = intersections(members, candidates)
    return score_pairs(inter, measure).where(F.col("similarity") >= F.lit(t))


def score_pairs(overlaps: DataFrame, measure: str) -> DataFrame:
    """Add ``similarity`` from (n_a, n_b, inter); 0 when a set is empty."""
    n_a, n_b, inter = F.col("n_a"), F.col("n_b"), F.col("inter")
    if measure == "jaccard":
        union = n_a + n_b - inter
        sim = F.when(union > 0, inter / union).otherwise(F.lit(0.0))
        return overlaps.withColumn("union_size", union.cast("bigint")).withColumn("similarity", sim)
    sim = F.when((n_a > 0) & (n_b > 0), inter / F.sqrt(n_a * n_b)).otherwise(F.lit(0.0))
    return overlaps.withColumn("similarity", sim)
