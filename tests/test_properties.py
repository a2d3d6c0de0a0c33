"""Operators against brute-force versions on inputs built by the tests."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from simrec.operators.ordering import rank_within
from simrec.operators import graph as G
from simrec.operators import minhash as M
from simrec.operators import ratings as R
from simrec.operators import sets as S
from simrec.operators.ordering import dense_index, global_rank, running_max_before


def _clustered(rng, n, dim, clusters):
    centres = rng.standard_normal((clusters, dim))
    labels = rng.integers(0, clusters, n)
    return centres[labels] + 0.6 * rng.standard_normal((n, dim))


def test_minhash_signatures_match_numpy(spark):
    rng = np.random.default_rng(6)
    rows = {(int(i), int(u)) for i, u in zip(rng.integers(0, 30, 400), rng.integers(1, 10**12, 400))}
    members = spark.createDataFrame(sorted(rows), "item_id bigint, user_id bigint")
    coefs = M.coefficients(20, seed=9)
    got = {r["item_id"]: r["signature"] for r in M.signatures(members, coefs).collect()}
    for item in {i for i, _ in rows}:
        ys = np.array([u for i, u in rows if i == item], dtype=object)
        want = [min((a * (int(y) % M.PRIME) + b) % M.PRIME for y in ys) for a, b in coefs]
        assert got[item] == want


def test_set_joins_match_brute_force(spark):
    rng = np.random.default_rng(7)
    base = [set(rng.choice(60, size=rng.integers(1, 12), replace=False).tolist()) for _ in range(40)]
    sets = base + [set(list(s)[: max(1, len(s) - 1)]) for s in base[:15]]  # near copies
    rows = [(i, u) for i, s in enumerate(sets) for u in s]
    members = spark.createDataFrame(rows, "item_id bigint, user_id bigint")
    for measure, t in [("jaccard", 0.5), ("jaccard", 0.3), ("cosine", 0.5), ("cosine", 0.7)]:
        got = {(r["a"], r["b"]) for r in S.similarity_join(members, measure, t).collect()}
        want = set()
        for a in range(len(sets)):
            for b in range(a + 1, len(sets)):
                inter = len(sets[a] & sets[b])
                sim = inter / len(sets[a] | sets[b]) if measure == "jaccard" else inter / math.sqrt(len(sets[a]) * len(sets[b]))
                if sim >= t:
                    want.add((a, b))
        assert got == want, (measure, t)


def test_connected_components_match_union_find(spark):
    rng = np.random.default_rng(8)
    edges = {(int(a), int(b)) for a, b in rng.integers(0, 120, (90, 2)) if a != b}
    edges |= {(i, i + 1) for i in range(200, 230)}  # a long chain
    df = spark.createDataFrame(sorted(edges), "u bigint, v bigint")
    got = {r["node"]: r["component"] for r in G.connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    want = {n: min(members) for members in comp.values() for n in members}
    assert got == want


@pytest.mark.parametrize("partitions", [None, 1, 3, 16])
def test_global_rank_is_layout_independent(spark, partitions):
    rng = np.random.default_rng(9)
    keys = rng.integers(0, 50, 500).tolist()
    df = spark.createDataFrame([(int(k), i) for i, k in enumerate(keys)], "k bigint, id bigint").repartition(7)
    got = {r["id"]: r["rank"] for r in global_rank(df, [F.col("k"), F.col("id")], "rank", partitions).collect()}
    order = sorted(range(len(keys)), key=lambda i: (keys[i], i))
    assert got == {i: pos for pos, i in enumerate(order)}


def test_dense_index_and_running_max(spark):
    df = spark.createDataFrame([(9,), (3,), (3,), (2**40,), (7,)], "user_id bigint")
    assert {r["user_id"]: r["idx"] for r in dense_index(df, "user_id").collect()} == {3: 0, 7: 1, 9: 2, 2**40: 3}
    rows = [(i, v) for i, v in enumerate([5, 1, 7, 2, 9, 0])]
    t = spark.createDataFrame(rows, "o bigint, v bigint")
    got = {r["o"]: r["m"] for r in running_max_before(t, [F.col("o")], "v", "m", 3).collect()}
    assert got == {0: None, 1: 5, 2: 5, 3: 7, 4: 7, 5: 9}


def test_sample_is_repeatable_and_nested(spark):
    users = spark.range(0, 5000).withColumnRenamed("id", "user_id")
    small = {r[0] for r in R.bernoulli_sample(users, "user_id", 0.1, 5).collect()}
    large = {r[0] for r in R.bernoulli_sample(users, "user_id", 0.3, 5).collect()}
    again = {r[0] for r in R.bernoulli_sample(users.repartition(11), "user_id", 0.1, 5).collect()}
    assert small <= large and small == again
    assert abs(len(small) - 500) <= 4 * math.sqrt(5000 * 0.1 * 0.9)


def test_members_rank_within_large_and_small_items(spark):
    rows = [(1, u, 10 - u % 10) for u in range(50)] + [(2, u, 3) for u in range(5)]
    df = spark.createDataFrame(rows, "item_id bigint, user_id bigint, f bigint")
    got = sorted((r.item_id, r.pos, r.user_id) for r in rank_within(df, "item_id", ["f", "user_id"]).collect())
    want = [(i, n, u) for i in (1, 2) for n, (_, u) in enumerate(sorted((f, u) for item, u, f in rows if item == i))]
    assert got == want


def test_signatures_of_items_larger_than_a_batch(spark):
    members = spark.range(30_000).selectExpr("CASE WHEN id < 25000 THEN 7 ELSE id % 50 END AS item_id", "id * 1000003 - 5000 AS user_id")
    coefs = M.coefficients(5, seed=3)
    got = {r["item_id"]: r["signature"] for r in M.signatures(members, coefs).collect()}
    rows = {}
    for r in members.collect():
        rows.setdefault(r["item_id"], []).append(r["user_id"] % M.PRIME)
    assert got == {i: [min((a * y + b) % M.PRIME for y in ys) for a, b in coefs] for i, ys in rows.items()}
    assert M.signatures(members.where("item_id < 0"), coefs).count() == 0


def test_candidates_below_the_threshold_are_dropped_before_sets_are_compared(spark):
    rng = np.random.default_rng(31)
    rows = []
    for item in range(60):
        twin = set(range(item * 100, item * 100 + 40)) | set(rng.integers(0, 600, 20).tolist())
        rows += [(2 * item, int(u)) for u in twin] + [(2 * item + 1, int(u)) for u in sorted(twin)[: 45]]
    members = spark.createDataFrame(rows, "item_id bigint, user_id bigint")
    sigs, sizes = M.signatures(members, M.coefficients(300, 1)), S.set_sizes(members)
    least = M.least_bands(0.25, M.COSINE_BANDS, M.COSINE_ROWS)
    assert least >= 2 and M.least_bands(0.5, 1, 1) == 1
    kept, met = (M.agreeing_pairs(sigs, sizes, 150, 2, 0.25, n).count() for n in (least, 1))
    assert kept < met
    for measure, join in (("jaccard", M.lsh_jaccard_join), ("cosine", M.lsh_cosine_join)):
        got = {(r["a"], r["b"]) for r in join(members).collect()}
        want = {(r["a"], r["b"]) for r in S.similarity_join(members, measure, 0.5).collect()}
        assert got <= want and len(got) >= 0.95 * len(want) > 0


@pytest.mark.parametrize("least", [1, 3, 4, 9])
def test_dense_core_drops_sparse_rows_until_none_is_left(spark, least):
    rng = np.random.default_rng(41)
    pairs = {(int(u), int(i)) for u, i in zip(rng.integers(0, 60, 260), rng.zipf(1.4, 260) % 50)}
    pairs |= {(100 + n + d, 200 + n) for n in range(12) for d in (0, 1)}  # a chain that comes apart link by link
    table = spark.createDataFrame([(u, i, 3.0) for u, i in sorted(pairs)], "user_id bigint, item_id bigint, rating double")
    want = set(pairs)
    while True:
        users, items = Counter(u for u, _ in want), Counter(i for _, i in want)
        left = {(u, i) for u, i in want if users[u] >= least and items[i] >= least}
        if left == want:
            break
        want = left
    assert sorted((r.user_id, r.item_id) for r in R.dense_core(table, least).collect()) == sorted(want)
