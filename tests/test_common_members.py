"""Common members of key pairs equal a brute-force count, and what is listed follows the wanted pairs."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from simrec.operators import cf, common


def test_equal_to_brute_force_with_a_member_of_all_keys(spark):
    rng = np.random.default_rng(3)
    big = 1 << 40  # ids beyond 32 bits
    rated = {(big + int(i), int(u)): float(rng.integers(1, 11)) / 2 for u in range(60) for i in rng.choice(90, 4, replace=False)}
    rated |= {(big + i, 999): 1.0 + i for i in range(90)}  # has more pairs than are wanted
    rows = spark.createDataFrame([(*k, v) for k, v in rated.items()], "item_id long, user_id long, rating double")
    wanted = {(big + int(min(p)), big + int(max(p))) for p in rng.integers(0, 90, (300, 2)) if p[0] != p[1]}
    pairs = spark.createDataFrame(sorted(wanted), "a long, b long")
    got = common.common_members(pairs, rows, "item_id", "user_id", ("rating",))
    expected = sorted((a, b, u, rated[a, u], rated[b, u]) for a, b in wanted for u in [*range(60), 999] if (a, u) in rated and (b, u) in rated)
    assert sorted(map(tuple, got.select("a", "b", "user_id", "rating_a", "rating_b").collect())) == expected
    assert {r[2] for r in expected} > {999}
    counts = common.common_counts(pairs, rows, "item_id", "user_id", "n")
    assert {(r.a, r.b): r.n for r in counts.collect()} == Counter(e[:2] for e in expected)
    sized = common.with_sizes(pairs, rows, "item_id").collect()
    assert all(r.n_a == sum(k[0] == r.a for k in rated) for r in sized)


def test_members_hand_on_wanted_pairs_only():
    # ten thousand members with the same three keys, of which one pair is wanted
    keys = pa.array([[{"key": k, "spot": 1 << k} for k in (1, 2, 3)]] * 10_000, pa.list_(pa.struct([("key", pa.int64()), ("spot", pa.int64())])))
    wanted = np.zeros(4, np.uint8)
    wanted[(2 ^ 8) >> 3] |= 1 << ((2 ^ 8) & 7)
    batch = pa.RecordBatch.from_arrays([pa.array(range(10_000)), keys], ["member", "keys"])
    found = pa.Table.from_batches(common._listed_pairs(batch, wanted, []))
    assert found.num_rows == 10_000
    assert set(zip(found["a"].to_pylist(), found["b"].to_pylist(), strict=True)) == {(1, 3)}


def test_members_list_their_wanted_other_keys_in_one_row(spark, monkeypatch):
    monkeypatch.setattr(common, "_AT_ONCE", 50)
    rng = np.random.default_rng(5)
    rated = {(int(i), int(u)) for u in range(60) for i in rng.choice(90, 4, replace=False)} | {(i, 999) for i in range(90)}
    rows = spark.createDataFrame([(i, u, i + u / 1000, -i - u / 1000) for i, u in sorted(rated)], "key long, member long, value double, other_value double")
    wanted = {(int(a), int(b)) for a, b in rng.integers(0, 90, (300, 2))} | {(4, 4)}
    got = common.members_beside(spark.createDataFrame(sorted(wanted), "key long, other long"), rows).collect()
    assert all(r.value == r.key + r.member / 1000 and list(r.other_values) == [-o - r.member / 1000 for o in r.others] for r in got)
    found = [(r.key, o, r.member) for r in got for o in r.others]
    assert len(found) == len(set(found))
    # the filter may let a few others pass
    expected = {(a, b, u) for a, b in wanted for u in [*range(60), 999] if (a, u) in rated and (b, u) in rated}
    assert {f for f in found if f[:2] in wanted} == expected
    assert {u for _, _, u in expected} > {999}


def test_listed_keys_share_the_row_of_their_member():
    # one member with a thousand keys, all wanted beside the first: one row, not a thousand
    keys = pa.array([[{"key": k, "spot": k, "value": 1.0, "other_value": 2.0} for k in range(1000)]], pa.list_(pa.struct([("key", pa.int64()), ("spot", pa.int64()), ("value", pa.float64()), ("other_value", pa.float64())])))
    wanted = np.zeros(1 << 17, np.uint8)
    for k in range(1000):
        wanted[3 * k >> 3] |= 1 << (3 * k & 7)
    found = pa.Table.from_batches(common._listed_others(pa.RecordBatch.from_arrays([pa.array([7]), keys], ["member", "keys"]), wanted))
    assert found.filter(pc.equal(found["key"], 0))["others"].to_pylist() == [list(range(1000))]


def test_counts_are_added_up_before_they_are_exchanged(spark):
    rows = spark.createDataFrame([(i, u) for u in range(20) for i in range(5)], "item_id long, user_id long")
    pairs = spark.createDataFrame([(0, 1), (2, 4)], "a long, b long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many pairs
    try:
        counts = common.common_counts(pairs, rows, "item_id", "user_id", "n")
        plan = counts._jdf.queryExecution().sparkPlan().toString()
        assert plan.index("LeftSemi") < plan.index("partial_count") < plan.index("MapInArrow")
        assert sorted(map(tuple, counts.collect())) == [(0, 1, 20), (2, 4, 20)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_pairs_for_another_gate_are_weighed_once(spark):
    train = spark.createDataFrame([(u, i, float((u * i) % 5 + 1)) for u in range(20) for i in range(5)], "user_id long, item_id long, rating double")
    pairs = spark.createDataFrame([(0, 1), (2, 4)], "a long, b long")
    weights = cf.item_pair_weights(train, pairs, gate_rows=train.where("user_id < 10 or item_id < 2"))
    # only the raters for the gate are still to be listed
    assert weights._jdf.queryExecution().sparkPlan().toString().count("MapInArrow") == 1
    assert {(r.a, r.b, r.co_raters, r.jaccard) for r in weights.collect()} == {(0, 1, 20, 1.0), (2, 4, 20, 1.0)}
