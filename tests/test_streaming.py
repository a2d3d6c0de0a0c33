"""Streaming jobs end equal to their batch versions, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from simrec.operators import minhash as M
from simrec.operators import ordering
from simrec.operators import ratings as R
from simrec.operators import sets as S
from simrec.sources import batches, tables
from simrec.streaming import rating_streams as RS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _log():
    # made-up log rows: (rating_id, user, item, rating, rated_at hours, ingested_at hours)
    rows = [
        (1, 1, 10, 4.0, 0, 1),
        (2, 1, 10, 2.0, 5, 6),       # re-rating wins
        (2, 1, 10, 2.0, 5, 6),       # re-delivery
        (3, 2, 10, 5.0, 30, 31),
        (4, 2, 20, None, 40, 41),    # no star
        (5, 1, 20, 3.0, 300, 301),
        (6, 2, 10, 1.0, 2, 400),     # arrives late but is older: loses, and is 7+ days behind
        (7, 3, 30, 4.5, 390, 402),
        (8, 1, 10, 5.0, 410, 410),   # newest rating wins again
    ]
    return [
        (rid, u, i, r, T0 + dt.timedelta(hours=a), T0 + dt.timedelta(hours=b), "web")
        for rid, u, i, r, a, b in rows
    ]


def _land(spark, log_dir, rows, name):
    df = spark.createDataFrame(rows, RS.RATING_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(log_dir, name))


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="simrec-stream-")
    return {k: os.path.join(root, k) for k in ("log", "sink", "checkpoint")}


def _two_runs(spark, folders, run):
    rows = _log()
    _land(spark, folders["log"], rows[:4], "part-000")
    run(spark, os.path.join(folders["log"], "*"), folders["sink"], folders["checkpoint"], max_files=1)
    _land(spark, folders["log"], rows[4:6], "part-001")
    _land(spark, folders["log"], rows[6:], "part-002")
    run(spark, os.path.join(folders["log"], "*"), folders["sink"], folders["checkpoint"], max_files=1)
    # a third run with nothing new changes nothing
    run(spark, os.path.join(folders["log"], "*"), folders["sink"], folders["checkpoint"], max_files=1)
    return spark.createDataFrame(rows, RS.RATING_SCHEMA)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_current_ratings(spark, folders):
    batch = _two_runs(spark, folders, RS.run_current_ratings)
    got = RS.read_current_ratings(spark, folders["sink"])
    cols = ["user_id", "item_id", "rating", "rating_id"]
    assert _rows(got, cols) == _rows(R.current_ratings(batch), cols)


def test_stream_user_rating_stats(spark, folders):
    batch = _two_runs(spark, folders, RS.run_user_rating_stats)
    got = RS.read_user_rating_stats(spark, folders["sink"])
    cols = ["user_id", "n", "mean_rating", "min_rating", "max_rating"]
    assert _rows(got, cols) == _rows(R.rating_stats(R.current_ratings(batch), "user_id"), cols)


def test_stream_item_minhash(spark, folders):
    batch = _two_runs(spark, folders, RS.run_item_minhash)
    got = RS.read_item_minhash(spark, folders["sink"])
    want = M.signatures(S.members_of(batch), M.coefficients())
    assert sorted((r["item_id"], tuple(r["signature"])) for r in got.collect()) == sorted(
        (r["item_id"], tuple(r["signature"])) for r in want.collect()
    )


def test_stream_daily_item_ratings(spark, folders):
    batch = _two_runs(spark, folders, RS.run_daily_item_ratings)
    got = RS.read_daily_item_ratings(spark, folders["sink"])
    flagged = RS.mark_late(batch.dropDuplicates(["rating_id"]), None)
    kept = flagged.where(~F.col("late") & F.col("rating").isNotNull())
    want = kept.groupBy("item_id", F.to_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")
    )
    cols = ["item_id", "day", "n", "mean_rating"]
    assert _rows(got, cols) == _rows(want, cols)
    late = {r["rating_id"] for r in flagged.where("late").collect()}
    assert late == {6}
    # the last rating seen is of hour 410, so days that ended by hour 242 are closed
    closed = _rows(RS.read_closed_windows(spark, folders["sink"]), cols)
    assert closed == [r for r in _rows(want, cols) if r[1] < dt.date(2024, 1, 11)]


def test_stream_late_rating_rows(spark, folders):
    _two_runs(spark, folders, RS.run_late_rating_rows)
    got = RS.read_late_rating_rows(spark, folders["sink"])
    assert _rows(got, ["rating_id", "behind_seconds"]) == [(6, 298 * 3600.0)]


def test_first_deliveries_count_however_late_they_land(spark, folders):
    def row(rating_id, day, landed):
        return (rating_id, 1, 10, 4.0, T0 + dt.timedelta(days=day), T0 + dt.timedelta(days=landed), "web")

    first, later = [row(1, 0, 1), row(2, 9, 10)], [row(3, 8, 8), row(1, 0, 1), row(4, 1, 2), row(5, 10, 11), row(5, 10, 11)]
    _land(spark, folders["log"], first, "part-000")
    _land(spark, folders["log"], later, "part-001")
    for run, name in ((RS.run_daily_item_ratings, "daily"), (RS.run_late_rating_rows, "late")):
        sink, checkpoint = (os.path.join(folders[k], name) for k in ("sink", "checkpoint"))
        run(spark, os.path.join(folders["log"], "*"), sink, checkpoint, max_files=1)
    daily = RS.read_daily_item_ratings(spark, os.path.join(folders["sink"], "daily"))
    assert _rows(daily, ["day", "n"]) == [(dt.date(2024, 1, 1 + d), 1) for d in (0, 8, 9, 10)]
    assert _rows(RS.read_late_rating_rows(spark, os.path.join(folders["sink"], "late")), ["rating_id"]) == [(4,)]


def test_a_replayed_batch_keeps_its_first_deliveries(spark, folders):
    batch = spark.createDataFrame(_log(), RS.RATING_SCHEMA)
    for batch_id, expected in ((15, 8), (15, 8), (16, 0)):  # a fold follows batch 15
        assert RS._first_deliveries(batch, batch_id, folders["sink"]).count() == expected


def test_folded_table_equals_all_changes(spark, folders):
    batch = spark.createDataFrame(_log(), RS.RATING_SCHEMA)
    for n in range(5):
        part = R.current_ratings(batch.where(F.col("rating_id") % 5 == n))
        batches.merge_batch(part, folders["sink"], n, RS.CURRENT_SCHEMA, R.current_ratings, fold_every=2)
    paths = batches.committed_paths(spark, folders["sink"])
    assert [p.split("/")[-2] for p in paths] == ["folded_to=3", "batch_id=4"]
    # a batch that is written again after its fold changes nothing
    batches.write_batch(R.current_ratings(batch.where("rating_id % 5 = 3")), folders["sink"], 3)
    cols = ["user_id", "item_id", "rating", "rating_id"]
    assert _rows(RS.read_current_ratings(spark, folders["sink"]), cols) == _rows(R.current_ratings(batch), cols)


def test_the_first_batch_is_stored_once(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(RS, "materialize", lambda df: stored.append(df.columns) or tables.materialize(df))
    root = tempfile.mkdtemp()
    # made-up ratings; the last one is a re-delivery
    rows = [(i, i, 10, 4.0, T0 + dt.timedelta(hours=i), T0 + dt.timedelta(hours=i), "app") for i in (1, 2, 3, 3)]
    df = spark.createDataFrame(rows, RS.RATING_SCHEMA)
    for batch, new in ((0, 3), (0, 3), (1, 0)):
        assert RS._first_deliveries(df, batch, os.path.join(root, "delivered")).count() == new
    assert len(stored) == 4  # once for the first batch and its replay, twice for the next


def test_a_ranked_row_is_stored_with_one_number(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(ordering, "materialize", lambda df: stored.append(df.columns) or tables.materialize(df))
    ranked = ordering.global_rank(spark.range(40).select((39 - F.col("id")).alias("id")), ["id"], partitions=4)
    assert all(r["id"] == r["rank"] for r in ranked.collect())
    assert stored == [["id", "_pos"]]
