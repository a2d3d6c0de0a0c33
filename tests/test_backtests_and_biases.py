"""Biases against the exact solution, backtests against SQL, merged word vectors against plain Python."""

from __future__ import annotations

import random
import unicodedata

import duckdb
import numpy as np
import pytest

from oracle import run_sql, scale_folder
from simrec.operators import biases
from simrec.plans import cf_jobs, vector_jobs
from simrec.plans.rating_jobs import TRAINING_SPLIT_SQL


def _solved(rows: list[tuple]) -> tuple[float, dict, dict]:
    """Mean, user biases and item biases at the minimum, from the normal equations."""
    users, items = (sorted({r[k] for r in rows}) for k in (0, 1))
    mean = sum(r[2] for r in rows) / len(rows)
    design = np.zeros((len(rows), len(users) + len(items)))
    for n, (u, i, _) in enumerate(rows):
        design[n, users.index(u)] = design[n, len(users) + items.index(i)] = 1
    off = np.array([r[2] for r in rows]) - mean
    found = np.linalg.solve(design.T @ design + 0.8 * np.eye(design.shape[1]), design.T @ off)
    return mean, dict(zip(users, found, strict=False)), dict(zip(items, found[len(users) :], strict=True))


def test_biases_reach_the_minimum(spark):
    draw = random.Random(4)
    # two groups that hardly share videos, one user with all of them, and one lonely pair
    rows = {(u, i): draw.randint(1, 5) for u in range(60) for i in range(40) if u % 2 == i % 2 and draw.random() < 0.5}
    rows |= {(99, i): 5 for i in range(40)} | {(100, 100): 1}
    ratings = [(u, i, float(r)) for (u, i), r in rows.items()]
    train = spark.createDataFrame(ratings, "user_id long, item_id long, rating double")
    mean, users, items = biases.fit_biases(train)
    want_mean, want_users, want_items = _solved(ratings)
    pairs = spark.createDataFrame([(u, i) for u in (0, 7, 99, 100, 555) for i in (0, 3, 100, 555)] * 2, "user_id long, item_id long")
    got = biases.predict_from_biases(mean, users, items, pairs).collect()
    assert len(got) == 20
    for r in got:
        assert r.prediction == pytest.approx(want_mean + want_users.get(r.user_id, 0) + want_items.get(r.item_id, 0), abs=0.0002)


def test_no_ratings_give_no_prediction(spark):
    nothing = spark.createDataFrame([], "user_id long, item_id long, rating double")
    pairs = spark.createDataFrame([(1, 2)], "user_id long, item_id long")
    assert [tuple(r) for r in biases.predict_from_biases(*biases.fit_biases(nothing), pairs).collect()] == [(1, 2, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bias_predictions_of_a_folder(spark, folder):
    path = scale_folder(folder)
    train = run_sql(path, f"SELECT user_id, item_id, rating FROM ({TRAINING_SPLIT_SQL})")
    mean, users, items = _solved(list(train.itertuples(index=False, name=None)))
    pairs = run_sql(path, "SELECT DISTINCT user_id, item_id FROM holdout_ratings")
    got = {(r.user_id, r.item_id): r.prediction for r in cf_jobs.bias_based_cf(spark, path).collect()}
    want = {(u, i): mean + users.get(u, 0) + items.get(i, 0) for u, i in pairs.itertuples(index=False)}
    assert got == pytest.approx(want, abs=0.0003)


def _merged(rows: list[tuple]) -> dict[str, tuple]:
    """word -> (n, spellings, vector), one row at a time."""
    found: dict[str, list] = {}
    for term, vector in rows:
        if vector is None or len(vector) != 100 or not all(x is not None and np.isfinite(x) for x in vector) or not any(vector):
            continue
        word = unicodedata.normalize("NFC", term.strip().casefold())
        if word:
            v = np.array(vector) / max(map(abs, vector))
            found.setdefault(word, []).append((term, v / np.linalg.norm(v)))
    merged = {}
    for word, entries in found.items():
        total = sum(v for _, v in entries)
        length = np.linalg.norm(total)
        merged[word] = len(entries), sorted({t for t, _ in entries}), total / length if length >= 1e-9 else np.zeros(100)
    return merged


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "made"])
def test_spellings_of_a_word_are_merged(spark, folder, tmp_path):
    path = scale_folder(folder)
    if folder == "made":
        e = [[float(i == k) for i in range(100)] for k in range(3)]
        terms = [("Straße", e[0]), ("STRASSE\u3000", e[1]), ("café", e[0]), ("Café", [-x for x in e[0]]), ("  ", e[0]), ("big", [1e200 * x for x in e[2]])]
        terms += [("big ", [1e-200 * x for x in e[1]]), ("zero", [0.0] * 100), ("short", [1.0]), ("none", None)]
        path = str(tmp_path)
        table = spark.createDataFrame([(i, *t) for i, t in enumerate(terms)], "vec_id long, term string, vector array<double>")
        table.write.parquet(f"{path}/term_vectors.parquet")
        rows = terms
    else:
        rows = duckdb.sql(f"SELECT term, vector FROM '{path}/term_vectors.parquet'").fetchall()
    want = _merged(rows)
    got = vector_jobs.merged_term_vectors(spark, path).collect()
    assert len(got) == len(want)
    for r in got:
        n, spellings, vector = want[r.word]
        assert (r.n, r.spellings) == (n, spellings)
        assert r.vector == pytest.approx(vector.tolist(), abs=1e-9)
