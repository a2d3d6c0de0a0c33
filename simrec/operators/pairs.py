"""Pair-table utilities: labels, symmetry, merging rounds, exact scores."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 63  # bits per signature word, so words stay non-negative


def restore_labels(pairs: DataFrame, index: DataFrame, a: str = "a", b: str = "b", key: str = "idx", label: str = "label") -> DataFrame:
    """Replace both ends of each pair by their labels from ``index`` (label, idx)."""
    la = index.select(F.col(key).alias(a), F.col(label).alias(f"{label}_a"))
    lb = index.select(F.col(key).alias(b), F.col(label).alias(f"{label}_b"))
    rest = [c for c in pairs.columns if c not in (a, b)]
    return pairs.join(la, a).join(lb, b).select(f"{label}_a", f"{label}_b", *rest)


def symmetrize_pairs(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Both directions of each pair with the same other columns."""
    rest = [c for c in pairs.columns if c not in (a, b)]
    return pairs.unionByName(
        pairs.select(F.col(b).alias(a), F.col(a).alias(b), *rest)
    )


def merge_pairs(*tables: DataFrame, a: str = "a", b: str = "b", score: str = "similarity") -> DataFrame:
    """Union pair tables from several rounds, keeping one row per pair (highest score)."""
    if not tables:
        raise ValueError("no pair tables")
    out = tables[0].select(a, b, score)
    for t in tables[1:]:
        out = out.unionByName(t.select(a, b, score))
    return out.groupBy(a, b).agg(F.max(score).alias(score))


def _dot(x: Column, y: Column) -> Column:
    return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda acc, v: acc + v)


def score_cosine(pairs: DataFrame, left: DataFrame, right: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Exact cosine for each pair; 0 when a vector has zero norm.

    ``left`` and ``right`` are (id, vector) tables for the two ends.  Norms
    are computed once per vector, not once per pair.
    """
    def normed(df: DataFrame, name: str) -> DataFrame:
        id_col, vec = df.columns[0], df.columns[1]
        return df.select(
            F.col(id_col).alias(name), F.col(vec).alias(f"v_{name}"), F.sqrt(_dot(F.col(vec), F.col(vec))).alias(f"n_{name}")
        )

    joined = pairs.join(normed(left, a), a).join(normed(right, b), b)
    denom = F.col(f"n_{a}") * F.col(f"n_{b}")
    cos = F.when(denom > 0, _dot(F.col(f"v_{a}"), F.col(f"v_{b}")) / denom).otherwise(F.lit(0.0))
    rest = [c for c in pairs.columns if c not in (a, b)]
    return joined.select(a, b, *rest, cos.alias("similarity"))


def signature_words(bits: Column, width: int) -> Column:
    """A '0'/'1' string of ``width`` characters as 63-bit words (bit 0 first)."""
    words = math.ceil(width / WORD_BITS)
    return F.array(
        *[F.conv(F.substring(bits, k * WORD_BITS + 1, WORD_BITS), 2, 10).cast("bigint") for k in range(words)]
    )


def score_hamming(pairs: DataFrame, signatures: DataFrame, width: int, a: str = "a", b: str = "b") -> DataFrame:
    """Hamming distance ``h`` and estimated cosine ``cos(pi*h/width)`` per pair.

    ``signatures`` is (id, bits) with '0'/'1' strings of ``width`` characters;
    words are compared with XOR and a bit count.  A short last word compares
    the same way, since both sides are cut at the same place.
    """
    id_col, bits = signatures.columns[0], signatures.columns[1]
    sa = signatures.select(F.col(id_col).alias(a), signature_words(F.col(bits), width).alias("_wa"))
    sb = signatures.select(F.col(id_col).alias(b), signature_words(F.col(bits), width).alias("_wb"))
    h = F.aggregate(
        F.zip_with("_wa", "_wb", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda acc, v: acc + v
    )
    rest = [c for c in pairs.columns if c not in (a, b)]
    return pairs.join(sa, a).join(sb, b).select(
        a, b, *rest, h.cast("int").alias("hamming"), F.cos(F.lit(math.pi) * h / F.lit(width)).alias("estimate")
    )
