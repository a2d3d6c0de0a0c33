"""Hand-computed values on small ratings and vectors built by the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from simrec.operators import cf as C
from simrec.operators import evaluate as E
from simrec.operators import minhash as M
from simrec.operators import sets as S
from simrec.operators.ordering import global_rank

# user -> {item: rating}; bracketed cells of the grid are the held-out ones
TRAIN = {
    1: {10: 5, 20: 3, 30: 4},
    2: {10: 4, 20: 2, 30: 5, 40: 3, 50: 1},
    3: {10: 2, 20: 4, 40: 5},
    4: {10: 3, 20: 3, 30: 3},
    5: {20: 5, 40: 1, 60: 4},
    7: {10: 1},
}
HELD = {(1, 40): 4, (1, 50): 2, (3, 30): 1, (6, 70): 2}
TARGETS = [(1, 40, 4), (1, 50, 2), (2, 80, 3), (3, 30, 1), (4, 40, 2), (5, 10, 4), (6, 70, 2), (7, 60, 3), (8, 10, 5)]


@pytest.fixture(scope="module")
def train(spark):
    rows = [(u, i, float(r)) for u, items in TRAIN.items() for i, r in items.items()]
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")


@pytest.fixture(scope="module")
def all_rows(spark):
    rows = [(u, i) for u, items in TRAIN.items() for i in items] + [(u, i) for (u, i) in HELD]
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint")


@pytest.fixture(scope="module")
def targets(spark):
    return spark.createDataFrame([(u, i, float(r)) for u, i, r in TARGETS], "user_id bigint, item_id bigint, rating double")


def as_dict(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols): r[value_col] for r in df.collect()}


def test_exact_jaccard_pairs(all_rows):
    got = as_dict(S.similarity_join(S.members_of(all_rows), "jaccard", 0.5), ["a", "b"], "similarity")
    want = {(10, 20): 2 / 3, (10, 30): 0.8, (10, 40): 0.5, (20, 30): 0.8, (20, 40): 0.8, (30, 40): 0.6, (30, 50): 0.5, (40, 50): 0.5}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_minhash_banding_finds_the_same_pairs(all_rows):
    got = as_dict(M.lsh_jaccard_join(S.members_of(all_rows), 0.5), ["a", "b"], "similarity")
    assert set(got) == {(10, 20), (10, 30), (10, 40), (20, 30), (20, 40), (30, 40), (30, 50), (40, 50)}


def test_exact_binary_cosine_pairs(all_rows):
    got = as_dict(S.similarity_join(S.members_of(all_rows), "cosine", 0.5), ["a", "b"], "similarity")
    want = {
        (10, 20): 0.8, (10, 30): 0.894427, (10, 40): 0.670820, (10, 50): 0.632456, (20, 30): 0.894427,
        (20, 40): 0.894427, (20, 50): 0.632456, (30, 40): 0.75, (30, 50): 0.707107, (40, 50): 0.707107,
        (40, 60): 0.5,
    }
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_user_weights(train, spark):
    centered = C.center_ratings(train)
    pairs = spark.createDataFrame([(a, b) for a in range(1, 8) for b in range(a + 1, 8)], "a bigint, b bigint")
    got = as_dict(C.user_pair_weights(centered, pairs), ["a", "b"], "weight")
    want = {(1, 2): 0.577350, (1, 3): -0.832050, (1, 5): -1.0, (2, 3): -0.654654, (2, 5): -0.581238, (3, 5): -0.648466}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    for (a, b), w in got.items():
        if 4 in (a, b) or 7 in (a, b):
            assert w == 0.0
    assert (5, 7) not in got


def test_user_cf_predictions_and_report(train, targets):
    pred, _ = C.user_cf(train, targets)
    got = as_dict(pred, ["user_id", "item_id"], "prediction")
    want = {(1, 40): 4.507982, (1, 50): 2, (2, 80): 3, (3, 30): 2.785989, (4, 40): 3, (5, 10): 3.108882, (7, 60): 1}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    report = E.error_report(targets, pred).first()
    assert report["targets"] == 9 and report["scored"] == 7
    assert report["rmse"] == pytest.approx(1.149030, abs=1e-6)
    assert [report[b] for b in E.ERROR_BUCKETS] == [4, 2, 1, 0, 0]


def test_item_weights(train, spark):
    pairs = spark.createDataFrame([(a, b) for a in (10, 20, 30, 40, 50, 60) for b in (10, 20, 30, 40, 50, 60) if a < b], "a bigint, b bigint")
    w = C.item_pair_weights(train, pairs, gate=0.0)
    got = as_dict(w, ["a", "b"], "pearson")
    want = {(10, 20): -0.632456, (10, 30): 0.5, (10, 40): -1.0, (20, 30): -0.866025, (20, 40): -0.327327}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    for k in [(10, 50), (20, 50), (20, 60), (30, 40), (30, 50), (40, 50), (40, 60)]:
        assert got[k] == 0.0


def test_item_cf_defaults(train, targets):
    out = C.item_cf(train, targets)
    got = as_dict(out["predictions"], ["user_id", "item_id"], "prediction")
    want = {(1, 40): -3, (1, 50): 4, (3, 30): -1.803848, (4, 40): -3, (5, 10): -5, (7, 60): 4, (8, 10): 4}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    report = E.error_report(targets, out["predictions"]).first()
    assert report["rmse"] == pytest.approx(4.911525, abs=1e-6)
    assert [report[b] for b in E.ERROR_BUCKETS] == [0, 2, 2, 0, 3]


def test_item_cf_per_user_ranking(train, targets, all_rows):
    got = as_dict(C.item_cf_per_user(train, targets, gate_rows=all_rows), ["user_id", "item_id"], "prediction")
    want = {(1, 40): -3, (1, 50): 4, (3, 30): -1.803848, (4, 40): -3, (5, 10): -2.549704, (7, 60): 4, (8, 10): 4}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_top_five_drops_the_weakest(spark):
    # one target whose six candidates have positive weights; made-up values
    weights = [(0.9, 5), (0.8, 4), (0.5, 3), (0.4, 2), (0.4, 1), (0.1, 5)]
    rows = [(1, 100, 200 + j, float(r)) for j, (_, r) in enumerate(weights)]
    cand = spark.createDataFrame(rows, "user_id bigint, item_id bigint, other_item_id bigint, rating_uj double")
    w = spark.createDataFrame([(100, 200 + j, wt) for j, (wt, _) in enumerate(weights)], "item_id bigint, other_item_id bigint, weight double")
    from pyspark.sql import Window

    scored = cand.join(w, ["item_id", "other_item_id"])
    order = Window.partitionBy("user_id", "item_id").orderBy(F.col("weight").desc(), F.col("other_item_id"))
    top = scored.withColumn("r", F.row_number().over(order)).where("r <= 5")
    s = top.agg((F.sum(F.col("weight") * F.col("rating_uj")) / F.sum(F.abs("weight"))).alias("p")).first()["p"]
    assert s == pytest.approx(3.466667, abs=1e-6)


def test_signature_rank_orders_bits_then_id(spark):
    rows = [(1, "1011"), (2, "1110"), (3, "0110"), (4, "0000"), (5, "0000")]
    df = spark.createDataFrame(rows, "vid bigint, bits string")
    ranked = as_dict(global_rank(df, [F.col("bits"), F.col("vid")], "rank"), ["vid"], "rank")
    assert ranked == {(4,): 0, (5,): 1, (3,): 2, (1,): 3, (2,): 4}
