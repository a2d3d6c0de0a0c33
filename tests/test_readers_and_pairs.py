"""Text readers, pair utilities and pair scoring against direct computation."""

from __future__ import annotations

import math
import os
import tempfile
from types import SimpleNamespace

import numpy as np
import pytest

from simrec.operators import cf as C
from simrec.operators import pairs as P
from simrec.sources import sinks, tables, text


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_read_ratings_drops_every_header_and_extra_columns(spark):
    folder = tempfile.mkdtemp(prefix="simrec-text-")
    # made-up rating files; the second repeats its header inside
    _write(os.path.join(folder, "a.csv"), ["user,item,rating", "1,10,4.0", "2,10,3.5,2024-01-01", "user,item,rating", "3,20,5"])
    _write(os.path.join(folder, "b.csv"), ["u,i,r", "4,30,1"])
    got = sorted(tuple(r) for r in text.read_ratings(spark, folder).collect())
    assert got == [(1, 10, 4.0), (2, 10, 3.5), (3, 20, 5.0), (4, 30, 1.0)]


def test_read_ratings_fails_on_bad_numbers(spark):
    folder = tempfile.mkdtemp(prefix="simrec-text-")
    _write(os.path.join(folder, "a.csv"), ["user,item,rating", "1,10,four"])
    with pytest.raises(Exception):
        text.read_ratings(spark, folder).collect()


def test_read_pairs_and_vectors(spark):
    folder = tempfile.mkdtemp(prefix="simrec-text-")
    _write(os.path.join(folder, "p.csv"), ["a,b", "1,2", "1,2", "3,4"])
    assert sorted(tuple(r) for r in text.read_pairs(spark, folder).collect()) == [(1, 2), (3, 4)]
    vfolder = tempfile.mkdtemp(prefix="simrec-text-")
    _write(os.path.join(vfolder, "v.txt"), ["cat 1 2 3", "dog 0.5 -1 2e1"])
    got = {r["label"]: r["vector"] for r in text.read_vectors(spark, vfolder).collect()}
    assert got == {"cat": [1.0, 2.0, 3.0], "dog": [0.5, -1.0, 20.0]}


def test_sorted_csv_round_trip(spark):
    rows = [(10, 2, 0.5), (9, 3, 0.25), (10, 1, 1 / 3)]
    df = spark.createDataFrame(rows, "item_a bigint, item_b bigint, similarity double")
    path = sinks.write_pairs(df, os.path.join(tempfile.mkdtemp(prefix="simrec-csv-"), "pairs"))
    lines = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as fh:
                lines += fh.read().splitlines()
    assert lines[0].startswith("9,3,") and lines[1].startswith("10,1,") and lines[2].startswith("10,2,")
    back = sinks.read_csv(spark, path, "item_a bigint, item_b bigint, similarity double")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_pair_utilities(spark):
    pairs = spark.createDataFrame([(0, 1, 0.5), (1, 2, 0.7)], "a bigint, b bigint, similarity double")
    index = spark.createDataFrame([("x", 0), ("y", 1), ("z", 2)], "label string, idx bigint")
    assert sorted(tuple(r) for r in P.restore_labels(pairs, index).collect()) == [("x", "y", 0.5), ("y", "z", 0.7)]
    assert P.symmetrize_pairs(pairs).count() == 4
    other = spark.createDataFrame([(0, 1, 0.9), (5, 6, 0.1)], "a bigint, b bigint, similarity double")
    merged = {(r["a"], r["b"]): r["similarity"] for r in P.merge_pairs(pairs, other).collect()}
    assert merged == {(0, 1): 0.9, (1, 2): 0.7, (5, 6): 0.1}


def test_item_mean_fallback(spark):
    train = spark.createDataFrame([(1, 10, 5.0), (2, 10, 3.0), (2, 20, 4.0)], "user_id bigint, item_id bigint, rating double")
    targets = spark.createDataFrame([(3, 10, 4.0)], "user_id bigint, item_id bigint, rating double")
    got = C.item_cf(train, targets, fallback="item_mean")["predictions"].first()
    assert got["prediction"] == pytest.approx(4.0)
    const = C.item_cf(train, targets, fallback=2.5)["predictions"].first()
    assert const["prediction"] == 2.5
    assert math.isfinite(got["prediction"])


def test_a_cluster_needs_a_shared_folder():
    settings = {"spark.sql.warehouse.dir": "/warehouse"}

    def session(master: str) -> SimpleNamespace:
        return SimpleNamespace(conf=SimpleNamespace(get=lambda name, *default: settings.get(name, *default)), sparkContext=SimpleNamespace(master=master))

    assert tables.output_root(session("local[4]")) == "/warehouse/_checkpoints/simrec-output"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        tables.output_root(session("spark://host:7077"))
