"""Jobs over word embeddings (term_vectors) and query vectors (probe_vectors).

Only valid vectors take part: non-NULL, exactly 100 values, all finite.
Cosine is ``dot / (norm * norm)`` in double precision and 0 when a norm is 0.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import DIMENSIONS, bit_string, is_valid_vector, unit_vector, vector_problem
from ..functions.words import folded_word
from ..operators import evaluate as E
from ..operators import hyperplanes as H
from ..operators import lsh
from ..operators import metric_join as MJ
from ..operators import ratings as R
from ..operators.ordering import global_rank
from ..sources import sinks, tables

THRESHOLD = 0.5
TOP_K = 10
SIGNATURE_BITS = 20
BLOCK_SIZE = 200
PLANE_SEED = 7
HAMMING_BITS = 500
SAMPLE_FRACTION = 0.3
SAMPLE_SEED = 11
SHORTEST_SUM = 1e-9


_VALID = "vector IS NOT NULL AND len(vector) = 100 AND len(list_filter(vector, lambda x: x IS NULL OR NOT isfinite(x))) = 0"

# valid rows are unchanged by this; it keeps DuckDB from evaluating dot products on rows it filters later
_SAFE = "list_transform(vector, lambda x: coalesce(x, 0.0))"

_COS = "list_dot_product(x.vector, y.vector) / (sqrt(list_dot_product(x.vector, x.vector)) * sqrt(list_dot_product(y.vector, y.vector)))"

VALIDATE_TERM_VECTORS_SQL = """
SELECT vec_id,
       vector IS NOT NULL AND len(vector) = 100
         AND len(list_filter(vector, lambda x: x IS NULL OR NOT isfinite(x))) = 0 AS valid,
       CASE WHEN vector IS NULL THEN 'null'
            WHEN len(vector) <> 100 THEN 'length'
            WHEN len(list_filter(vector, lambda x: x IS NULL OR NOT isfinite(x))) > 0 THEN 'not_finite'
       END AS reason
FROM term_vectors
"""

EXACT_TERM_PAIRS_SQL = f"""
WITH v AS (SELECT vec_id, {_SAFE} AS vector FROM term_vectors WHERE {_VALID}),
p AS (SELECT x.vec_id AS vec_a, y.vec_id AS vec_b,
             CASE WHEN list_dot_product(x.vector, x.vector) > 0 AND list_dot_product(y.vector, y.vector) > 0
                  THEN {_COS} ELSE 0.0 END AS similarity
      FROM v x JOIN v y ON x.vec_id < y.vec_id)
SELECT * FROM p WHERE similarity >= 0.5
"""

EXACT_PROBE_MATCHES_SQL = f"""
WITH q AS (SELECT probe_id, {_SAFE} AS vector FROM probe_vectors WHERE {_VALID}),
v AS (SELECT vec_id, {_SAFE} AS vector FROM term_vectors WHERE {_VALID}),
p AS (SELECT x.probe_id, y.vec_id,
             CASE WHEN list_dot_product(x.vector, x.vector) > 0 AND list_dot_product(y.vector, y.vector) > 0
                  THEN {_COS} ELSE 0.0 END AS similarity
      FROM q x CROSS JOIN v y)
SELECT * FROM p WHERE similarity >= 0.5
"""

EXACT_PROBE_TOP_K_SQL = f"""
WITH m AS ({EXACT_PROBE_MATCHES_SQL})
SELECT probe_id, rank::INTEGER AS rank, vec_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY similarity DESC, vec_id) AS rank FROM m)
WHERE rank <= 10
"""

EXACT_TERM_TOP_NEIGHBOURS_SQL = f"""
WITH p AS ({EXACT_TERM_PAIRS_SQL}),
b AS (SELECT vec_a AS vec_id, vec_b AS nb, similarity FROM p
      UNION ALL SELECT vec_b, vec_a, similarity FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY similarity DESC, nb) AS r FROM b),
t AS (SELECT r.vec_id, r.nb, r.r, tv.term AS nb_term FROM r JOIN term_vectors tv ON tv.vec_id = r.nb WHERE r.r <= 10)
SELECT t.vec_id, own.term, list(t.nb ORDER BY t.r) AS neighbour_ids,
       string_agg(t.nb_term, ',' ORDER BY t.r) AS neighbours
FROM t JOIN term_vectors own ON own.vec_id = t.vec_id GROUP BY t.vec_id, own.term
"""


def _terms(spark: SparkSession, folder: str) -> DataFrame:
    return tables.term_vectors(spark, folder)


def valid_terms(spark: SparkSession, folder: str) -> DataFrame:
    """(vid, term, vector) of the usable word vectors."""
    t = _terms(spark, folder)
    return t.where(is_valid_vector(F.col("vector"), DIMENSIONS)).select(
        F.col("vec_id").alias("vid"), "term", "vector"
    )


def valid_probes(spark: SparkSession, folder: str) -> DataFrame:
    p = tables.probe_vectors(spark, folder)
    return p.where(is_valid_vector(F.col("vector"), DIMENSIONS)).select(F.col("probe_id").alias("vid"), "vector")


def validate_term_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding row marked valid or not, with the first failing check; writes the quarantine."""
    t = _terms(spark, folder)
    checked = t.select("vec_id", "term", "vector", vector_problem(F.col("vector"), DIMENSIONS).alias("reason"))
    run = tables.new_run_folder(spark, "validate_term_vectors")
    sinks.write_table(checked.where(F.col("reason").isNotNull()), os.path.join(run, "quarantine"))
    return checked.select("vec_id", F.col("reason").isNull().alias("valid"), "reason")


def _publish_planes(spark: SparkSession, job: str, planes) -> None:
    """Write the hyperplanes a job used beside its results."""
    run = tables.new_run_folder(spark, job)
    sinks.write_table(H.planes_table(spark, planes), os.path.join(run, "planes"))


def term_projections(spark: SparkSession, folder: str) -> DataFrame:
    """Valid word vectors projected on 20 seeded Gaussian hyperplanes (published beside the result)."""
    planes = H.gaussian_planes(DIMENSIONS, SIGNATURE_BITS, PLANE_SEED)
    _publish_planes(spark, "term_projections", planes)
    v = valid_terms(spark, folder)
    return v.select(F.col("vid").alias("vec_id"), H.projection(F.col("vector"), planes).alias("projection"))


def term_sign_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """20-bit sign signatures of the valid word vectors, as '0'/'1' strings."""
    p = term_projections(spark, folder)
    return p.select("vec_id", bit_string(F.col("projection")).alias("bits"))


def signature_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """One round of sorted-signature search: permute, sort globally, cut into blocks of 200."""
    perm = H.permutations(SIGNATURE_BITS, 1, PLANE_SEED)[0]
    sig = term_sign_signatures(spark, folder).select(
        "vec_id", H.permute_bits(F.col("bits"), perm).alias("permuted")
    )
    ranked = global_rank(sig, [F.col("permuted"), F.col("vec_id")], "rank")
    return ranked.select("vec_id", "permuted", "rank", F.floor(F.col("rank") / BLOCK_SIZE).cast("bigint").alias("block"))


def _values(vectors: DataFrame, id_column: str = "id") -> DataFrame:
    return vectors.select(F.col("vid").alias(id_column), F.col("vector").alias("value"))


def exact_term_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of valid word vectors with cosine at least 0.5, exactly."""
    pairs = MJ.self_range_join(_values(valid_terms(spark, folder)), metric="angle", radius=math.acos(THRESHOLD), keep="ge", threshold=THRESHOLD)
    return pairs.select(F.col("a").alias("vec_a"), F.col("b").alias("vec_b"), F.col("score").alias("similarity"))


def sampled_term_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Exact pairs (cosine >= 0.5) whose smaller id is in a repeatable 30% sample."""
    v = valid_terms(spark, folder)
    sampled = R.bernoulli_sample(v, "vid", SAMPLE_FRACTION, SAMPLE_SEED)
    pairs = MJ.range_join(
        _values(sampled, "qid"),
        _values(v, "cid"),
        metric="angle",
        radius=math.acos(THRESHOLD),
        keep="ge",
        threshold=THRESHOLD,
        self_join=True,
    )
    return pairs.select(F.col("qid").alias("vec_a"), F.col("cid").alias("vec_b"), F.col("score").alias("similarity"))


def similar_term_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate self-join at 0.5 through rounds of fresh signatures, verified exactly."""
    pairs = lsh.signature_self_join(valid_terms(spark, folder).select("vid", "vector"), THRESHOLD, seed=PLANE_SEED)
    return pairs.select(F.col("a").alias("vec_a"), F.col("b").alias("vec_b"), "similarity")


def neighbour_lists(best: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per vec_id from (a, b, rank): its neighbours in order, as ids and as terms."""
    names = terms.select(F.col("vid").alias("b"), F.col("term").alias("nb_term"))
    lists = best.join(names, "b").groupBy("a").agg(F.sort_array(F.collect_list(F.struct("rank", "b", "nb_term"))).alias("l"))
    own = terms.select(F.col("vid").alias("a"), "term")
    return lists.join(own, "a").select(
        F.col("a").alias("vec_id"),
        "term",
        F.transform("l", lambda x: x["b"]).alias("neighbour_ids"),
        F.array_join(F.transform("l", lambda x: x["nb_term"]), ",").alias("neighbours"),
    )


def exact_term_top_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 10 nearest other words (cosine >= 0.5) per word vector, exactly."""
    terms = valid_terms(spark, folder)
    best = MJ.self_range_join(_values(terms), metric="angle", radius=math.acos(THRESHOLD), keep="ge", threshold=THRESHOLD, best=TOP_K)
    return neighbour_lists(best, terms)


def similar_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 10 nearest other words (cosine >= 0.5) per word vector, by signature search."""
    terms = valid_terms(spark, folder)
    best = lsh.signature_self_join(terms.select("vid", "vector"), THRESHOLD, seed=PLANE_SEED, best=TOP_K)
    return neighbour_lists(best, terms)


def term_lsh_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The signature self-join measured against the exact one."""
    found = similar_term_pairs(spark, folder).select("vec_a", "vec_b")
    truth = exact_term_pairs(spark, folder).select("vec_a", "vec_b")
    return E.precision_recall(found, truth, ["vec_a", "vec_b"])


def _probe_matches(spark: SparkSession, folder: str, best: int | None = None) -> DataFrame:
    q, c = _values(valid_probes(spark, folder), "qid"), _values(valid_terms(spark, folder), "cid")
    found = MJ.range_join(q, c, metric="angle", radius=math.acos(THRESHOLD), keep="ge", threshold=THRESHOLD, best=best)
    return found.withColumnsRenamed({"qid": "probe_id", "cid": "vec_id", "score": "similarity"})


def exact_probe_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every (probe, word vector) pair with cosine at least 0.5, exactly."""
    return _probe_matches(spark, folder).select("probe_id", "vec_id", "similarity")


def exact_probe_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most similar word vectors (cosine >= 0.5) for each probe."""
    return _probe_matches(spark, folder, TOP_K).select("probe_id", F.col("rank").cast("int"), "vec_id", "similarity")


def lsh_probe_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Probe-to-word matches at 0.5 through rounds of fresh signatures, verified exactly."""
    q = valid_probes(spark, folder).select(F.col("vid").alias("qid"), "vector")
    c = valid_terms(spark, folder).select(F.col("vid").alias("cid"), "vector")
    found = lsh.signature_query_join(q, c, THRESHOLD, seed=PLANE_SEED)
    return found.select(F.col("qid").alias("probe_id"), F.col("cid").alias("vec_id"), "similarity")


def probe_lsh_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The signature probe join measured against the exact one."""
    found = lsh_probe_matches(spark, folder).select("probe_id", "vec_id")
    truth = exact_probe_matches(spark, folder).select("probe_id", "vec_id")
    return E.precision_recall(found, truth, ["probe_id", "vec_id"])


def hamming_probe_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Per probe, the 10 word vectors nearest in 500-bit signature space with estimated cosine >= 0.5."""
    planes = H.gaussian_planes(DIMENSIONS, HAMMING_BITS, PLANE_SEED + 500)
    _publish_planes(spark, "hamming_probe_top_k", planes)
    q = valid_probes(spark, folder).select(
        F.col("vid").alias("qid"), H.packed_signature(F.col("vector"), planes).alias("value")
    )
    c = valid_terms(spark, folder).select(
        F.col("vid").alias("cid"), H.packed_signature(F.col("vector"), planes).alias("value")
    )
    top = MJ.hamming_top_k(q, c, HAMMING_BITS, THRESHOLD, TOP_K, per="query")
    return top.select(F.col("qid").alias("probe_id"), "rank", F.col("cid").alias("vec_id"), "hamming", "estimate")


def merged_term_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One unit vector for each word: the mean direction of the vectors of all its spellings.

    Case, outer white space and composed or decomposed accents do not tell words
    apart.  Invalid and all-zero vectors are left out; vectors that cancel out give zeros.
    Each position is summed on its own, so sums are formed before rows are exchanged.
    """
    rows = tables.term_vectors(spark, folder).where(is_valid_vector(F.col("vector")))
    units = rows.select(folded_word("term").alias("word"), "term", unit_vector(F.col("vector")).alias("unit")).where("word <> '' and unit is not null")
    sums = [F.sum(F.get("unit", F.lit(i))).alias(f"_{i}") for i in range(DIMENSIONS)]
    spellings = F.array_sort(F.collect_set("term")).alias("spellings")
    merged = units.groupBy("word").agg(F.count(F.lit(1)).alias("n"), spellings, *sums).withColumn("total", F.array(*[f"_{i}" for i in range(DIMENSIONS)]))
    length = F.sqrt(F.aggregate("total", F.lit(0.0), lambda total, x: total + x * x))
    vector = F.when(length < SHORTEST_SUM, F.array_repeat(F.lit(0.0), DIMENSIONS)).otherwise(unit_vector(F.col("total")))
    return merged.select("word", "n", "spellings", vector.alias("vector"))
