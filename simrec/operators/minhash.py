"""Min-hash signatures and banded locality-sensitive hashing for Jaccard joins.

Hash k of user x is ``(a_k * (x mod p) + b_k) mod p`` with the prime
``p = 2^31 - 1``; with ``a_k < p`` and ``x mod p < p`` the product stays below
2^62, so 64-bit arithmetic is exact.

Raters are sorted by item in ranges, which cut an item of any size between
raters, and each Arrow batch is hashed and reduced in NumPy.  The shuffle carries
ids, not signatures; only items at the edge of a batch need their parts merged.

The joins count in how many bands two items agree.  A pair at the threshold
agrees in many of them, an unrelated one in one or two by chance, so a least
number of bands and the ratio of the set sizes remove most candidates before any
raters are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .sets import intersections, score_pairs, set_sizes

PRIME = 2147483647  # 2^31 - 1
NUM_HASHES = 300
BANDS = 100
ROWS_PER_BAND = 3
DEFAULT_SEED = 20240101


def coefficients(num_hashes: int = NUM_HASHES, seed: int = DEFAULT_SEED) -> list[tuple[int, int]]:
    """``num_hashes`` pairs (a_k, b_k), 1 <= a_k < p and 0 <= b_k < p, drawn from ``seed``."""
    rng = np.random.default_rng(seed)
    a = rng.integers(1, PRIME, size=num_hashes, dtype=np.int64)
    b = rng.integers(0, PRIME, size=num_hashes, dtype=np.int64)
    return [(int(x), int(y)) for x, y in zip(a, b)]


def coefficients_table(spark: SparkSession, coefs: list[tuple[int, int]]) -> DataFrame:
    """The coefficients as a table (k, a, b), for publishing beside a result."""
    return spark.createDataFrame([(k, a, b) for k, (a, b) in enumerate(coefs)], "k int, a bigint, b bigint")


def _hashed_minima(users: np.ndarray, starts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest value of every hash over the users from each start to the next."""
    minima = np.empty((len(starts), len(a)), np.int64)
    for k in range(len(a)):
        # 2^31 is 1 modulo the prime, so the high bits are added to the low ones
        value = users * a[k] + b[k]
        value = (value & PRIME) + (value >> 31)
        value = (value & PRIME) + (value >> 31)
        minima[:, k] = np.minimum.reduceat(np.where(value == PRIME, 0, value), starts)
    return minima


def signatures(members: DataFrame, coefs: list[tuple[int, int]]) -> DataFrame:
    """(item_id, signature array<bigint>) from distinct (item_id, user_id) rows."""
    a, b = np.array(coefs, np.int64).T

    def minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, users = batch["item_id"].to_numpy(), batch["user_id"].to_numpy()
            if not len(items):
                continue
            starts = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]]))
            found = _hashed_minima(users % PRIME, starts, a, b)
            edge = np.zeros(len(starts), bool)
            edge[[0, -1]] = True
            offsets = np.arange(0, found.size + 1, len(a), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(items[starts]), pa.ListArray.from_arrays(offsets, found.ravel()), pa.array(edge)], ["item_id", "signature", "edge"])

    def merged(parts: pa.Table) -> pa.Table:
        found = parts["signature"].combine_chunks().flatten().to_numpy().reshape(len(parts), -1).min(axis=0)
        return pa.table({"item_id": parts["item_id"][:1], "signature": [found]})

    own = members.select(F.col("item_id").cast("bigint"), F.col("user_id").cast("bigint"))
    ranged = own.repartitionByRange("item_id", "user_id").sortWithinPartitions("item_id")
    parts = materialize(ranged.mapInArrow(minima, "item_id bigint, signature array<bigint>, edge boolean"))
    edges = parts.where("edge").groupBy("item_id").applyInArrow(merged, "item_id bigint, signature array<bigint>")
    return parts.where("NOT edge").select("item_id", "signature").unionByName(edges)


def merge_signatures(sigs: DataFrame, num_hashes: int = NUM_HASHES) -> DataFrame:
    """One signature per item from signatures of parts of its raters: the smallest of each entry."""
    mins = [F.min(F.get("signature", F.lit(k))).alias(f"h{k}") for k in range(num_hashes)]
    return sigs.groupBy("item_id").agg(*mins).select("item_id", F.array(*[F.col(f"h{k}") for k in range(num_hashes)]).alias("signature"))


def band_buckets(sigs: DataFrame, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """One row per (item_id, band): bucket = the band's ``rows`` signature entries."""
    slices = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.slice(F.col("signature"), b * rows + 1, rows),
    )
    return sigs.select("item_id", F.posexplode(slices).alias("band", "bucket")).select(
        "item_id", F.col("band").cast("int"), "bucket"
    )


def candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs a < b agreeing in at least one band, with the number of such bands."""
    left = buckets.select(F.col("item_id").alias("a"), "band", "bucket")
    right = buckets.select(F.col("item_id").alias("b"), "band", "bucket")
    joined = left.join(right, ["band", "bucket"]).where(F.col("a") < F.col("b"))
    return joined.groupBy("a", "b").agg(F.count(F.lit(1)).cast("int").alias("n_bands"))


def agreement(sigs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Fraction of equal signature entries for each pair (a, b)."""
    sa = sigs.select(F.col("item_id").alias("a"), F.col("signature").alias("sa"))
    sb = sigs.select(F.col("item_id").alias("b"), F.col("signature").alias("sb"))
    equal = F.aggregate(
        F.zip_with("sa", "sb", lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda acc, v: acc + v
    )
    return pairs.join(sa, "a").join(sb, "b").select("a", "b", (equal / F.size("sa")).alias("estimate"))


def least_bands(similarity: float, bands: int, rows: int, missed: float = 1e-3) -> int:
    """The largest number of bands that sets of Jaccard index ``similarity`` agree in but for a share ``missed``."""
    agree = similarity**rows
    below, count = (1 - agree) ** bands, 1
    while below <= missed and count < bands:
        below += math.comb(bands, count) * agree**count * (1 - agree) ** (bands - count)
        count += 1
    return max(1, count - 1)


def agreeing_pairs(sigs: DataFrame, sizes: DataFrame, bands: int, rows: int, least_ratio: float, least: int) -> DataFrame:
    """Pairs a < b that agree in at least ``least`` bands and whose smaller set has at least ``least_ratio`` of the larger one's size."""
    keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda band: F.xxhash64(band, F.slice("signature", band * rows + 1, rows)))
    placed = materialize(sigs.join(sizes, "item_id").select("item_id", "n", F.explode(keys).alias("key")))
    left = placed.select("key", F.col("item_id").alias("a"), F.col("n").alias("n_a"))
    right = placed.select("key", F.col("item_id").alias("b"), F.col("n").alias("n_b"))
    alike = F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * (least_ratio - 1e-9)
    met = left.join(right, "key").where((F.col("a") < F.col("b")) & alike)
    return met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_bands")).where(F.col("n_bands") >= least).select("a", "b")


def _lsh_join(members: DataFrame, measure: str, threshold: float, bands: int, rows: int, seed: int) -> DataFrame:
    members = materialize(members.select("item_id", "user_id"))
    sigs = signatures(members, coefficients(bands * rows, seed))
    # the sizes of sets above the threshold differ at most by this factor; then the cosine's square bounds the Jaccard index
    least_ratio = threshold if measure == "jaccard" else threshold**2
    pairs = agreeing_pairs(sigs, set_sizes(members), bands, rows, least_ratio, least_bands(least_ratio, bands, rows))
    scored = score_pairs(intersections(members, materialize(pairs)), measure)
    return scored.where(F.col("similarity") >= F.lit(float(threshold)))


def lsh_jaccard_join(
    members: DataFrame,
    threshold: float = 0.5,
    bands: int = BANDS,
    rows: int = ROWS_PER_BAND,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Similar pairs by banded min-hash, verified exactly.

    No false positives; a pair at the threshold is found with a probability of at
    least 0.999 where ``bands`` and ``rows`` allow it, and else if it agrees in any
    band.  Returns (a, b, n_a, n_b, inter, union_size, similarity).
    """
    return _lsh_join(members, "jaccard", threshold, bands, rows, seed)


COSINE_BANDS = 150
COSINE_ROWS = 2


def lsh_cosine_join(
    members: DataFrame,
    threshold: float = 0.5,
    bands: int = COSINE_BANDS,
    rows: int = COSINE_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Pairs with binary cosine of at least ``threshold`` by banded min-hash, verified exactly.

    Sets with cosine c have a Jaccard index of at least ``c * c``, so with the
    default bands a pair of cosine 0.5 is found with a probability of at least 0.999,
    whatever the number of items.  Returns (a, b, n_a, n_b, inter, similarity).
    """
    return _lsh_join(members, "cosine", threshold, bands, rows, seed)
