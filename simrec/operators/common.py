"""Members that two keys have in common, for a given table of key pairs.

With items as keys and users as members these are the users who rated both items of
a pair.  Each member lists its own pairs, and only those that a hashed filter of the
wanted pairs lets pass are exchanged.  The work grows with the lists of the members,
and what is exchanged with the result, not with the popularity of the keys.  A member
with so many keys that it has more pairs than are wanted is looked up from the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize

_FILTER_BITS = 1 << 28  # the filter takes 32 MiB at most
_BITMAP_BYTES = 4096  # of Spark's bitmap functions
_AT_ONCE = 1 << 20  # pairs listed at once


def _listed_pairs(batch: pa.RecordBatch, wanted: np.ndarray, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The pairs (a < b) within each list of ``batch`` whose bit is set in ``wanted``."""
    lengths = np.diff(batch["keys"].offsets.to_numpy())
    flat = batch["keys"].flatten()
    key, spot = flat.field("key").to_numpy(), flat.field("spot").to_numpy()
    owner = np.repeat(np.arange(len(lengths)), lengths)
    after = np.cumsum(lengths)[owner] - np.arange(len(key)) - 1
    total = np.cumsum(after)
    start = 0
    while start < len(key):
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + _AT_ONCE, side="right")))
        count = after[start:stop]
        x = np.repeat(np.arange(start, stop), count)
        y = x + 1 + np.arange(len(x)) - np.repeat(np.cumsum(count) - count, count)
        bit = spot[x] ^ spot[y]
        kept = np.flatnonzero((wanted[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1)
        x, y = x[kept], y[kept]
        a, b = np.where(key[x] < key[y], x, y), np.where(key[x] < key[y], y, x)
        columns = [pa.array(key[a]), pa.array(key[b]), batch["member"].take(pa.array(owner[x]))]
        for name in names:
            columns += [flat.field(name).take(pa.array(a)), flat.field(name).take(pa.array(b))]
        yield pa.RecordBatch.from_arrays(columns, ["a", "b", "member", *[f"{v}_{end}" for v in names for end in "ab"]])
        start = stop


def _spot(column: str, bits: int) -> Column:
    return F.xxhash64(column).bitwiseAND(F.lit(bits - 1))


def _filter_bits(n_pairs: int) -> int:
    return min(_FILTER_BITS, 1 << max(15, (16 * n_pairs).bit_length()))


def _hashed_filter(pairs: DataFrame, place: Column, bits: int) -> Broadcast:
    """A bit for the ``place`` of each of ``pairs``, sent to all tasks."""
    place = place + 1  # Spark's bitmaps begin at 1
    bitmaps = pairs.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap"))
    wanted = np.zeros(bits // 8, np.uint8)
    for part, bitmap in bitmaps.toLocalIterator():
        wanted[(part - 1) * _BITMAP_BYTES : part * _BITMAP_BYTES] = np.frombuffer(bitmap, np.uint8)
    return pairs.sparkSession.sparkContext.broadcast(wanted)


def _tasks(spark: SparkSession) -> int:
    """Partitions by number, so that adaptive execution does not merge the lists into a few long tasks."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))) * 2


def common_members(pairs: DataFrame, rows: DataFrame, key: str, member: str, values: tuple[str, ...] = ()) -> DataFrame:
    """(a, b, member) for distinct ``pairs`` (a < b) of ``key`` values, with each value of both ends (``<v>_a``, ``<v>_b``).

    ``rows`` holds one row per (key, member) with ``values``.
    """
    pairs, met, looked_up = _meet(pairs, rows, key, member, values)
    # the filter lets some other pairs pass
    return met.join(pairs, ["a", "b"], "left_semi").unionByName(looked_up)


def common_counts(pairs: DataFrame, rows: DataFrame, key: str, member: str, name: str) -> DataFrame:
    """(a, b, ``name``): how many members both ends of each of ``pairs`` share, without the pairs that share none.

    Each task adds up its members before anything is exchanged.
    """
    pairs, met, looked_up = _meet(pairs, rows, key, member, ())
    counts = met.unionByName(looked_up).groupBy("a", "b").agg(F.count(F.lit(1)).alias(name))
    return counts.join(pairs, ["a", "b"], "left_semi")


def _meet(pairs: DataFrame, rows: DataFrame, key: str, member: str, values: tuple[str, ...]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored pairs, the common members that the filter lets pass, and those of members with very many keys."""
    spark = rows.sparkSession
    pairs = materialize(pairs.select("a", "b"))
    n_pairs = pairs.count()
    bits = _filter_bits(n_pairs)
    shared = _hashed_filter(pairs, _spot("a", bits).bitwiseXOR(_spot("b", bits)), bits)

    ends = pairs.select(F.explode(F.array("a", "b")).alias(key)).distinct()
    rows = materialize(rows.select(key, member, *values).join(ends, key, "left_semi"))
    sizes = rows.groupBy(member).agg(F.count(F.lit(1)).alias("n"))
    large = materialize(sizes.where(F.col("n") * (F.col("n") - 1) > 2 * n_pairs).select(member))

    kinds = dict(rows.dtypes)
    names = [f"v{i}" for i in range(len(values))]
    fields = [F.col(key).alias("key"), _spot(key, bits).alias("spot"), *[F.col(v).alias(name) for v, name in zip(values, names, strict=True)]]
    small = rows.join(large, member, "left_anti").repartition(_tasks(spark), member)
    lists = small.groupBy(F.col(member).alias("member")).agg(F.collect_list(F.struct(*fields)).alias("keys")).where(F.size("keys") > 1)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _listed_pairs(batch, shared.value, names)

    schema = ", ".join([f"a {kinds[key]}, b {kinds[key]}, member {kinds[member]}", *[f"{name}_{end} {kinds[v]}" for v, name in zip(values, names, strict=True) for end in "ab"]])
    both = [F.col(f"{name}_{end}").alias(f"{v}_{end}") for v, name in zip(values, names, strict=True) for end in "ab"]
    met = lists.mapInArrow(listed, schema).select("a", "b", F.col("member").alias(member), *both)

    of_large = rows.join(large, member, "left_semi")
    a = of_large.select(F.col(key).alias("a"), member, *[F.col(v).alias(f"{v}_a") for v in values])
    b = of_large.select(F.col(key).alias("b"), member, *[F.col(v).alias(f"{v}_b") for v in values])
    looked_up = pairs.join(a, "a").join(b, ["b", member]).select(*met.columns)
    return pairs, met, looked_up


def _listed_others(batch: pa.RecordBatch, wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each key of each list of ``batch``, the keys of the list whose bit beside it is set in ``wanted``."""
    lengths = np.diff(batch["keys"].offsets.to_numpy())
    flat = batch["keys"].flatten()
    spot = flat.field("spot").to_numpy()
    other_spot = 3 * spot & (8 * len(wanted) - 1)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    begin, count = (np.cumsum(lengths) - lengths)[owner], lengths[owner]
    total = np.cumsum(count, dtype=np.int64)
    start = 0
    while start < len(spot):
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + _AT_ONCE, side="right")))
        n = count[start:stop]
        x = np.repeat(np.arange(start, stop), n)
        y = np.repeat(begin[start:stop] - np.cumsum(n) + n, n) + np.arange(len(x))
        bit = spot[x] ^ other_spot[y]
        kept = np.flatnonzero((wanted[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1)
        x, y = x[kept], y[kept]
        own, first = np.unique(x, return_index=True)
        offsets = pa.array(np.append(first, len(x)).astype(np.int32))
        others = [pa.ListArray.from_arrays(offsets, flat.field(name).take(pa.array(y))) for name in ("key", "other_value")]
        columns = [flat.field("key").take(pa.array(own)), batch["member"].take(pa.array(owner[own])), flat.field("value").take(pa.array(own)), *others]
        yield pa.RecordBatch.from_arrays(columns, ["key", "member", "value", "others", "other_values"])
        start = stop


def members_beside(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """(key, member, value, others, other_values): each member of a key, with the member's other keys that ``pairs`` want beside it.

    ``pairs`` holds distinct (key, other), in this order; both may be equal.  ``rows`` is
    stored and holds one row per (key, member) with a ``value`` for the first place of a
    pair and an ``other_value`` for the second.  A few keys that are not wanted may be
    listed too, as the filter lets them pass.
    """
    spark = rows.sparkSession
    pairs = materialize(pairs.select("key", "other"))
    n_pairs = pairs.count()
    bits = _filter_bits(n_pairs)
    place = _spot("key", bits).bitwiseXOR((_spot("other", bits) * 3).bitwiseAND(F.lit(bits - 1)))
    wanted = _hashed_filter(pairs, place, bits)
    sizes = rows.groupBy("member").agg(F.count(F.lit(1)).alias("n"))
    large = materialize(sizes.where(F.col("n") * F.col("n") > F.greatest(F.lit(_AT_ONCE), F.lit(2 * n_pairs))).select("member"))
    small = rows.join(F.broadcast(large), "member", "left_anti").repartition(_tasks(spark), "member")
    lists = small.groupBy("member").agg(F.collect_list(F.struct("key", _spot("key", bits).alias("spot"), "value", "other_value")).alias("keys"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _listed_others(batch, wanted.value)

    kinds = dict(rows.dtypes)
    met = lists.mapInArrow(listed, f"key {kinds['key']}, member {kinds['member']}, value {kinds['value']}, others array<{kinds['key']}>, other_values array<{kinds['other_value']}>")
    of_large = rows.join(F.broadcast(large), "member", "left_semi")
    others = of_large.select(F.col("key").alias("other"), "member", "other_value")
    looked_up = pairs.join(of_large.select("key", "member", "value"), "key").join(others, ["other", "member"])
    return met.unionByName(looked_up.select("key", "member", "value", F.array("other").alias("others"), F.array("other_value").alias("other_values")))


def with_sizes(pairs: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Add the number of ``rows`` of both ends of each pair (``n_a``, ``n_b``)."""
    # stored, so that the joins of a key with very many pairs can be split
    sizes = materialize(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")))
    for end in "ab":
        pairs = pairs.join(sizes.select(F.col(key).alias(end), F.col("n").alias(f"n_{end}")), end)
    return pairs
