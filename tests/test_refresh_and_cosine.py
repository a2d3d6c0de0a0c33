"""The scheduled refresh after a stop and with late rows; cosine search among many unrelated items."""

from __future__ import annotations

import datetime as dt
import os

from simrec.operators import minhash as M
from simrec.operators import sets as S
from simrec.plans import refresh_jobs, set_jobs
from simrec.sources import tables

RATINGS = "rating_id long, user_id long, item_id long, rating double, rated_at timestamp, ingested_at timestamp, client string"


def _folder(spark, path, rows):
    made = [(i, u, v, r, dt.datetime(2024, 1, day), dt.datetime(2024, 1, day), "web") for i, u, v, r, day in rows]
    spark.createDataFrame(made, RATINGS).write.parquet(os.path.join(path, "ratings.parquet"))
    spark.createDataFrame([(1, 10, 4.0)], "user_id long, item_id long, rating double").write.parquet(os.path.join(path, "holdout_ratings.parquet"))
    return str(path)


def test_refresh_survives_a_broken_manifest_and_takes_late_rows(spark, tmp_path):
    rows = [(1, 1, 10, 4.0, 5), (2, 1, 11, 3.0, 6), (3, 2, 10, 5.0, 7), (4, 2, 11, 1.0, 8)]
    root = str(tmp_path / "root")
    first = refresh_jobs.refresh(spark, _folder(spark, tmp_path / "a", rows), root)
    (tmp_path / "root" / "published" / "v99999999999999999999.json").write_text("")
    late = [*rows, (5, 3, 11, 2.0, 2)]  # arrives after the run with an earlier time
    second = refresh_jobs.refresh(spark, _folder(spark, tmp_path / "b", late), root)
    assert second["version"] != first["version"]
    current = spark.read.parquet(second["tables"]["current_ratings"])
    assert {(r.user_id, r.item_id) for r in current.collect()} == {(u, v) for _, u, v, _, _ in late}


def test_only_days_with_other_rows_are_read_again(spark):
    old = [(1, 1), (2, 2), (2, 2), (3, 3), (4, 4)]
    new = [(1, 1), (2, 2), (2, 2), (3, 3), (9, 3), (5, 4), (6, 5)]
    before, now = (
        spark.createDataFrame([(i, dt.datetime(2024, 1, day, 12)) for i, day in rows], "rating_id long, ingested_at timestamp") for rows in (old, new)
    )
    found = refresh_jobs.changed_rows(now, refresh_jobs.arrivals(now), refresh_jobs.arrivals(before))
    assert sorted(r.rating_id for r in found.collect()) == [3, 5, 6, 9]
    assert refresh_jobs.changed_rows(now, refresh_jobs.arrivals(now), refresh_jobs.arrivals(now)).count() == 0


def test_passing_tables_are_removed_and_results_stay(spark):
    with tables.passing_tables(spark):
        passing = tables.materialize(spark.range(5))
        path = passing.inputFiles()[0].removeprefix("file://")
        assert os.path.exists(path)
        kept = tables.store(passing.where("id > 2"))
    assert not os.path.exists(os.path.dirname(path))
    assert kept.count() == 2
    assert tables.materialize(spark.range(3)).count() == 3


def test_cosine_search_keeps_its_recall_among_unrelated_items(spark):
    # twenty pairs that share half of their raters, among 2000 items with raters of their own
    rows = [(2 * p + side, 1000 * p + k + 10 * side) for p in range(20) for side in (0, 1) for k in range(20)]
    rows += [(1000 + i, 10**6 + 10 * i + k) for i in range(2000) for k in range(8)]
    members = spark.createDataFrame(rows, "item_id long, user_id long")
    found = {(r.a, r.b) for r in M.lsh_cosine_join(members, 0.5).collect()}
    exact = {(r.a, r.b) for r in S.similarity_join(members, "cosine", 0.5).collect()}
    assert exact == {(2 * p, 2 * p + 1) for p in range(20)}
    assert len(found & exact) >= 0.9 * len(exact) and found <= exact


def test_labels_of_declared_pairs_are_stored_before_they_are_scored(spark, tmp_path, monkeypatch):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # made-up ratings: videos 1 and 2 have the same raters, video 3 has another one
    rows = [(10 * item + user, user, item, 4.0, at, at, "app") for item, user in ((1, 1), (1, 2), (2, 1), (2, 2), (3, 3))]
    spark.createDataFrame(rows, RATINGS).write.parquet(str(tmp_path / "ratings.parquet"))
    spark.createDataFrame([(3, 1, "made up")], "item_a bigint, item_b bigint, source string").write.parquet(str(tmp_path / "known_pairs.parquet"))
    stored, materialize = [], tables.materialize
    monkeypatch.setattr(tables, "materialize", lambda df: stored.append(df.columns) or materialize(df))
    found = {tuple(r) for r in set_jobs.known_pair_diff(spark, str(tmp_path)).collect()}
    assert found == {(1, 2, "fp", 1.0), (1, 3, "fn", 0.0)}
    assert stored.count(["item_a", "item_b", "label"]) == 1
