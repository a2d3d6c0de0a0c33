"""Set-similarity jobs over the videos' rater sets: exact joins, min-hash, groups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluate as E
from ..operators import graph as G
from ..operators import minhash as M
from ..operators import sets as S
from ..sources import sinks, tables
from . import inputs

THRESHOLD = 0.5
PAIR_SCHEMA = "item_a bigint, item_b bigint, similarity double"


def _members(spark: SparkSession, folder: str) -> DataFrame:
    return S.members_of(inputs.interactions(spark, folder))


def _known(spark: SparkSession, folder: str) -> DataFrame:
    return E.canonical_pairs(tables.known_pairs(spark, folder).select("item_a", "item_b"))


def _as_items(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("a", "item_a").withColumnRenamed("b", "item_b")


def _minhash_coefficients_sql(coefs: list[tuple[int, int]]) -> str:
    values = ", ".join(f"({k}, {a}, {b})" for k, (a, b) in enumerate(coefs))
    return f"coef(k, a, b) AS (VALUES {values})"


# Exact Jaccard of rater sets, all pairs at or above 0.5.
EXACT_ITEM_JACCARD_SQL = """
WITH m AS (SELECT DISTINCT item_id, user_id FROM ratings),
n AS (SELECT item_id, count(*) AS n FROM m GROUP BY item_id),
i AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS inter
      FROM m x JOIN m y ON x.user_id = y.user_id AND x.item_id < y.item_id
      GROUP BY 1, 2)
SELECT item_a, item_b, inter, na.n + nb.n - inter AS union_size,
       inter / (na.n + nb.n - inter) AS similarity
FROM i JOIN n na ON na.item_id = item_a JOIN n nb ON nb.item_id = item_b
WHERE inter / (na.n + nb.n - inter) >= 0.5
"""

EXACT_ITEM_COSINE_SQL = """
WITH m AS (SELECT DISTINCT item_id, user_id FROM ratings),
n AS (SELECT item_id, count(*) AS n FROM m GROUP BY item_id),
i AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS inter
      FROM m x JOIN m y ON x.user_id = y.user_id AND x.item_id < y.item_id
      GROUP BY 1, 2)
SELECT item_a, item_b, inter, inter / sqrt(na.n * nb.n) AS similarity
FROM i JOIN n na ON na.item_id = item_a JOIN n nb ON nb.item_id = item_b
WHERE inter / sqrt(na.n * nb.n) >= 0.5
"""

_KNOWN_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT item_id, user_id FROM ratings),
n AS (SELECT item_id, count(*) AS n FROM m GROUP BY item_id),
k AS (SELECT DISTINCT least(item_a, item_b) AS item_a, greatest(item_a, item_b) AS item_b
      FROM known_pairs WHERE item_a <> item_b),
o AS (SELECT k.item_a, k.item_b,
             (SELECT count(*) FROM m x JOIN m y ON x.user_id = y.user_id
              WHERE x.item_id = k.item_a AND y.item_id = k.item_b) AS inter,
             coalesce(na.n, 0) AS n_a, coalesce(nb.n, 0) AS n_b
      FROM k LEFT JOIN n na ON na.item_id = k.item_a LEFT JOIN n nb ON nb.item_id = k.item_b)
"""

KNOWN_PAIR_JACCARD_SQL = _KNOWN_OVERLAP_SQL + """
SELECT item_a, item_b, inter, n_a + n_b - inter AS union_size,
       CASE WHEN n_a + n_b - inter > 0 THEN inter / (n_a + n_b - inter) ELSE 0.0 END AS similarity
FROM o
"""

KNOWN_PAIR_COSINE_SQL = _KNOWN_OVERLAP_SQL + """
SELECT item_a, item_b, inter,
       CASE WHEN n_a > 0 AND n_b > 0 THEN inter / sqrt(n_a * n_b) ELSE 0.0 END AS similarity
FROM o
"""

KNOWN_PAIR_PRECISION_RECALL_SQL = f"""
WITH f AS ({EXACT_ITEM_COSINE_SQL}),
k AS (SELECT DISTINCT least(item_a, item_b) AS item_a, greatest(item_a, item_b) AS item_b
      FROM known_pairs WHERE item_a <> item_b),
c AS (SELECT count(*) AS common FROM f JOIN k USING (item_a, item_b))
SELECT (SELECT count(*) FROM f) AS found, (SELECT count(*) FROM k) AS known, common,
       CASE WHEN (SELECT count(*) FROM f) > 0 THEN common / (SELECT count(*) FROM f) END AS precision,
       CASE WHEN (SELECT count(*) FROM k) > 0 THEN common / (SELECT count(*) FROM k) END AS recall
FROM c
"""

KNOWN_PAIR_DIFF_SQL = f"""
WITH f AS ({EXACT_ITEM_COSINE_SQL}),
k AS (SELECT DISTINCT least(item_a, item_b) AS item_a, greatest(item_a, item_b) AS item_b
      FROM known_pairs WHERE item_a <> item_b),
u AS (SELECT coalesce(f.item_a, k.item_a) AS item_a, coalesce(f.item_b, k.item_b) AS item_b,
             CASE WHEN f.item_a IS NOT NULL AND k.item_a IS NOT NULL THEN 'tp'
                  WHEN f.item_a IS NOT NULL THEN 'fp' ELSE 'fn' END AS label
      FROM f FULL OUTER JOIN k ON f.item_a = k.item_a AND f.item_b = k.item_b),
m AS (SELECT DISTINCT item_id, user_id FROM ratings),
n AS (SELECT item_id, count(*) AS n FROM m GROUP BY item_id)
SELECT u.item_a, u.item_b, u.label,
       CASE WHEN coalesce(na.n, 0) > 0 AND coalesce(nb.n, 0) > 0 THEN
         (SELECT count(*) FROM m x JOIN m y ON x.user_id = y.user_id
          WHERE x.item_id = u.item_a AND y.item_id = u.item_b) / sqrt(na.n * nb.n)
       ELSE 0.0 END AS similarity
FROM u LEFT JOIN n na ON na.item_id = u.item_a LEFT JOIN n nb ON nb.item_id = u.item_b
"""

# Min-hash signatures under the default coefficients, listed as a literal table.
ITEM_MINHASH_SIGNATURES_SQL = f"""
WITH {_minhash_coefficients_sql(M.coefficients())},
m AS (SELECT DISTINCT item_id, user_id FROM ratings),
h AS (SELECT m.item_id, coef.k, min((coef.a * (m.user_id % 2147483647) + coef.b) % 2147483647) AS v
      FROM m CROSS JOIN coef GROUP BY m.item_id, coef.k)
SELECT item_id, list(v ORDER BY k) AS signature FROM h GROUP BY item_id
"""

MINHASH_BAND_BUCKETS_SQL = f"""
WITH s AS ({ITEM_MINHASH_SIGNATURES_SQL})
SELECT item_id, g.band::INTEGER AS band, s.signature[g.band * 3 + 1 : g.band * 3 + 3] AS bucket
FROM s CROSS JOIN (SELECT unnest(range(100)) AS band) g
"""

MINHASH_CANDIDATE_PAIRS_SQL = f"""
WITH s AS ({ITEM_MINHASH_SIGNATURES_SQL}),
b AS (SELECT item_id, g.band, s.signature[g.band * 3 + 1 : g.band * 3 + 3] AS bucket
      FROM s CROSS JOIN (SELECT unnest(range(100)) AS band) g)
SELECT x.item_id AS item_a, y.item_id AS item_b, count(*)::INTEGER AS n_bands
FROM b x JOIN b y ON x.band = y.band AND x.bucket = y.bucket AND x.item_id < y.item_id
GROUP BY 1, 2
"""


MINHASH_JACCARD_ESTIMATES_SQL = f"""
WITH c AS ({MINHASH_CANDIDATE_PAIRS_SQL}),
s AS ({ITEM_MINHASH_SIGNATURES_SQL}),
m AS (SELECT DISTINCT item_id, user_id FROM ratings),
n AS (SELECT item_id, count(*) AS n FROM m GROUP BY item_id),
i AS (SELECT c.item_a, c.item_b, count(*) AS inter
      FROM c JOIN m x ON x.item_id = c.item_a JOIN m y ON y.item_id = c.item_b AND y.user_id = x.user_id
      GROUP BY 1, 2)
SELECT c.item_a, c.item_b,
       len(list_filter(list_zip(sa.signature, sb.signature), lambda p: p[1] = p[2])) / 300 AS estimate,
       coalesce(i.inter, 0) / (na.n + nb.n - coalesce(i.inter, 0)) AS jaccard
FROM c JOIN s sa ON sa.item_id = c.item_a JOIN s sb ON sb.item_id = c.item_b
     JOIN n na ON na.item_id = c.item_a JOIN n nb ON nb.item_id = c.item_b
     LEFT JOIN i ON i.item_a = c.item_a AND i.item_b = c.item_b
"""

# Components of the Jaccard >= 0.5 graph, named by their smallest video.
SIMILAR_ITEM_GROUPS_SQL = f"""
WITH RECURSIVE p AS ({EXACT_ITEM_JACCARD_SQL}),
e AS (SELECT item_a AS u, item_b AS v FROM p UNION SELECT item_b, item_a FROM p),
walk(node, reach) AS (SELECT DISTINCT u, u FROM e
                      UNION SELECT e.v, walk.reach FROM walk JOIN e ON e.u = walk.node),
g AS (SELECT node AS item_id, min(reach) AS group_id FROM walk GROUP BY node)
SELECT item_id, group_id, count(*) OVER (PARTITION BY group_id) AS size FROM g
"""

SIMILAR_ITEM_GROUPS_COSINE_SQL = SIMILAR_ITEM_GROUPS_SQL.replace(EXACT_ITEM_JACCARD_SQL, EXACT_ITEM_COSINE_SQL)


def exact_item_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """All video pairs whose rater sets have Jaccard index at least 0.5, exactly."""
    pairs = S.similarity_join(_members(spark, folder), "jaccard", THRESHOLD)
    return _as_items(pairs.select("a", "b", "inter", "union_size", "similarity"))


def exact_item_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """All video pairs whose 0/1 rater vectors have cosine at least 0.5, exactly."""
    pairs = S.similarity_join(_members(spark, folder), "cosine", THRESHOLD)
    return _as_items(pairs.select("a", "b", "inter", "similarity"))


def _known_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    known = _known(spark, folder).select(F.col("item_a").alias("a"), F.col("item_b").alias("b"))
    return S.pair_overlaps(_members(spark, folder), known)


def known_pair_jaccard(spark: SparkSession, folder: str) -> DataFrame:
    """Jaccard similarity of each declared similar pair (0 when neither video was rated)."""
    scored = S.score_pairs(_known_overlaps(spark, folder), "jaccard")
    return _as_items(scored.select("a", "b", "inter", "union_size", "similarity"))


def known_pair_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Binary cosine of each declared similar pair (0 when a video was never rated)."""
    scored = S.score_pairs(_known_overlaps(spark, folder), "cosine")
    return _as_items(scored.select("a", "b", "inter", "similarity"))


def known_pair_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Exact cosine-similar pairs (0.5) against the declared pairs: counts, precision, recall."""
    found = exact_item_cosine(spark, folder).select("item_a", "item_b")
    pr = E.precision_recall(found, _known(spark, folder), ["item_a", "item_b"], truth_name="known")
    return pr


def known_pair_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair found by the exact cosine join or declared: tp, fp or fn, with its cosine."""
    members = tables.materialize(_members(spark, folder))
    found = S.similarity_join(members, "cosine", THRESHOLD).select(
        F.col("a").alias("item_a"), F.col("b").alias("item_b")
    )
    # stored, as they are read several times and the join behind them is long
    labels = tables.materialize(E.pair_labels(found, _known(spark, folder), ["item_a", "item_b"]))
    overlaps = S.pair_overlaps(members, labels.select(F.col("item_a").alias("a"), F.col("item_b").alias("b")))
    scored = _as_items(S.score_pairs(overlaps, "cosine").select("a", "b", "similarity"))
    return labels.join(scored, ["item_a", "item_b"]).select("item_a", "item_b", "label", "similarity")


def item_minhash_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """300-entry min-hash signatures of each video's rater set (seeded coefficients, published)."""
    run = tables.new_run_folder(spark, "item_minhash_signatures")
    sinks.write_table(M.coefficients_table(spark, M.coefficients()), os.path.join(run, "coefficients"))
    return M.signatures(_members(spark, folder), M.coefficients())


def minhash_band_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Each signature cut into 100 bands of 3 entries."""
    return M.band_buckets(item_minhash_signatures(spark, folder))


def minhash_candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Video pairs sharing a bucket in at least one band, with the number of shared bands."""
    cands = M.candidate_pairs(M.band_buckets(item_minhash_signatures(spark, folder)))
    return _as_items(cands)


def minhash_jaccard_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Signature agreement of each candidate pair beside its exact Jaccard index."""
    members = _members(spark, folder)
    sigs = M.signatures(members, M.coefficients())
    cands = M.candidate_pairs(M.band_buckets(sigs)).select("a", "b")
    est = M.agreement(sigs, cands)
    exact = S.score_pairs(S.pair_overlaps(members, cands), "jaccard").select("a", "b", F.col("similarity").alias("jaccard"))
    return _as_items(est.join(exact, ["a", "b"]).select("a", "b", "estimate", "jaccard"))


def jaccard_similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with Jaccard at least 0.5 found by banded min-hash (100 x 3), verified exactly."""
    pairs = M.lsh_jaccard_join(_members(spark, folder), THRESHOLD)
    return _as_items(pairs.select("a", "b", "similarity"))


def jaccard_similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """Banded min-hash similar videos (Jaccard >= 0.5), written as sorted headerless CSV."""
    run = tables.new_run_folder(spark, "jaccard_similar_items")
    path = sinks.write_pairs(jaccard_similar_pairs(spark, folder), os.path.join(run, "pairs"))
    M.coefficients_table(spark, M.coefficients()).write.parquet(os.path.join(run, "coefficients"))
    return sinks.read_csv(spark, path, PAIR_SCHEMA)


def jaccard_lsh_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Min-hash similar pairs measured against the exact Jaccard join."""
    found = jaccard_similar_pairs(spark, folder).select("item_a", "item_b")
    truth = exact_item_jaccard(spark, folder).select("item_a", "item_b")
    return E.precision_recall(found, truth, ["item_a", "item_b"])


def _groups(pairs: DataFrame) -> DataFrame:
    comp = G.connected_components(pairs.select(F.col("item_a").alias("u"), F.col("item_b").alias("v")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("item_id"), F.col("component").alias("group_id"), "size"
    )


def similar_item_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of videos linked by Jaccard at least 0.5, named by their smallest id."""
    return _groups(exact_item_jaccard(spark, folder))


def similar_item_groups_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of videos linked by binary cosine at least 0.5; each Jaccard cluster lies within one."""
    return _groups(exact_item_cosine(spark, folder))


def cosine_similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with binary cosine at least 0.5 found by banded min-hash (150 x 2), verified exactly."""
    pairs = M.lsh_cosine_join(_members(spark, folder), THRESHOLD)
    return _as_items(pairs.select("a", "b", "similarity"))


def cosine_similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine-similar videos by banded min-hash, written sorted, with precision and recall against known_pairs."""
    run = tables.new_run_folder(spark, "cosine_similar_items")
    path = sinks.write_pairs(cosine_similar_pairs(spark, folder), os.path.join(run, "pairs"))
    written = sinks.read_csv(spark, path, PAIR_SCHEMA)
    report = E.precision_recall(written.select("item_a", "item_b"), _known(spark, folder), ["item_a", "item_b"], "known")
    sinks.write_table(report, os.path.join(run, "known_pair_report"))
    return written


def cosine_lsh_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Min-hash cosine pairs measured against the exact cosine join."""
    found = cosine_similar_pairs(spark, folder).select("item_a", "item_b")
    truth = exact_item_cosine(spark, folder).select("item_a", "item_b")
    return E.precision_recall(found, truth, ["item_a", "item_b"])
