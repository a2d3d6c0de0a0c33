"""Hard negatives against a comparison of all pairs.  All vectors are made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from simrec.llm import hard_negatives as hn

ROWS = "vec_id long, embedding array<float>, label int, score string"


def _expected(rows: list[tuple], every: int) -> list[tuple]:
    usable = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label, _ in rows
        if i is not None and v is not None and label is not None and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for anchor, vector, label in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, other == label) for i, v, other in usable)
        for best, positive in [(-s, i) for s, i, same in scored if same and i != anchor][:5]:
            near = [(-s, i) for s, i, same in scored if not same and 80 * best <= -100 * s <= 100 * best][:5]
            out += [(anchor, positive, rank, i, best, s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


def _clustered(seed: int, n: int) -> list[tuple]:
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, 8))
    vectors = (centres[draw.integers(0, 6, n)] + draw.normal(scale=0.2, size=(n, 8))) * draw.uniform(0.1, 3, (n, 1))
    return [(int(i), [float(np.float32(x)) for x in v], int(draw.integers(0, 4)), "clash") for i, v in enumerate(vectors)]


@pytest.fixture(scope="module")
def rows():
    found = _clustered(1, 3000)
    same = found[7][1]
    ties = [(3000 + i, same, i % 3, "clash") for i in range(900)]  # a third of all rows hold one vector
    odd = [(4000, None, 1, ""), (4010, [0.0] * 8, 1, ""), (4020, [0.5] * 7, 1, ""), (4030, [float("nan")] * 8, 1, ""), (4040, [float("inf")] * 8, 1, "")]
    return [*found, *ties, *odd, (4050, [0.5] * 7 + [None], 1, ""), (4060, same, None, ""), (None, same, 1, ""), (4070, same, 99, "")]


@pytest.mark.parametrize("at_once", [hn.ANCHORS_AT_ONCE, 40])
def test_equal_to_all_pairs(spark, rows, monkeypatch, at_once):
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", at_once)
    table = spark.createDataFrame(rows, ROWS).repartition(5)
    got = hn.mine_hard_negatives(table, F.col("vec_id") % 30 == 0, 8)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = _expected(rows, 30)
    assert len(want) > 500
    assert sorted(map(tuple, got.collect())) == want


def test_bounds_hold_every_score():
    draw = np.random.default_rng(2)
    vectors = np.floor(draw.normal(size=(400, 8)) * draw.uniform(0, 500, (400, 1)))
    vectors[:5] = 0
    references = draw.normal(size=(4, 8))
    references /= np.linalg.norm(references, axis=1)[:, None]
    lengths = np.linalg.norm(vectors, axis=1)
    angles = np.arccos(np.clip(vectors @ references.T / np.maximum(lengths, 1)[:, None], -1, 1)).astype(np.float32).astype(float)
    for at in range(0, 400, 20):
        run = slice(at, at + 20)
        least, most = hn.score_bounds(angles, lengths, angles[run], lengths[run])
        scores = vectors @ vectors[run].T
        assert (least[:, None] <= scores).all() and (scores <= most[:, None]).all()


def test_tables_without_anchors_or_rows(spark, rows):
    assert hn.mine_hard_negatives(spark.createDataFrame([], ROWS), F.col("vec_id") % 30 == 0, 8).count() == 0
    assert hn.mine_hard_negatives(spark.createDataFrame(rows[:50], ROWS), F.lit(False), 8).count() == 0
    zeros = [(i, [0.0] * 8, i % 2, "") for i in range(4)]
    got = hn.mine_hard_negatives(spark.createDataFrame(zeros, ROWS), F.col("vec_id") == 0, 8)
    assert sorted(map(tuple, got.collect())) == _expected(zeros, 5)
