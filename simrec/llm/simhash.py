"""Near-duplicate groups by SimHash fingerprints within a few bits of each other.

Comparing all fingerprints with each other does not scale, so they meet at
anchors.  The 64 bits are cut into three blocks; two fingerprints that differ
in at most ``max_bits`` bits differ in at most a third of them in some block.
The anchors of a block are a covering code: every block value lies within
``RADIUS`` bits of some anchor.  Each fingerprint has a home anchor and is also
copied to every anchor within that radius plus the block's share of the
distance, so a close pair always meets at the home anchor of either one, where
the full 64-bit distance is checked.

A group of thousands of near copies is never written out as pairs: each task
keeps one link per fingerprint and group, and anchors that are home to very
many fingerprints are dealt out to several tasks.
"""

from __future__ import annotations

from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..sources.tables import materialize

BLOCKS = ((0, 22), (22, 21), (43, 21))  # first bit and width
CODE_BITS = 15  # the Hamming code of length 15 covers these bits, the rest of a block is taken as it is
RADIUS = 1
HOMES_PER_TASK = 4096
PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash over the word shingles of a text, repeats included; 0 for a text without words.

    ASCII letters are lower-cased, words are runs of anything but ASCII white
    space, and a text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [x - 1 for x in accumulate(map((1).__add__, map(len, words)))]
    last = ends[min(shingle_words, len(words)) - 1 :]
    first = [0, *(x + 1 for x in ends[: len(last) - 1])]
    parts = [joined[a:b] for a, b in zip(first, last, strict=True)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), np.uint64, len(parts))
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(parts)
    return int.from_bytes(np.packbits(majority, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, shingle_words: int, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of every whole text as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return docs.withColumn(out, simhash(F.col(text)))


def _syndrome(value: int) -> int:
    """Of the Hamming code of length 15: the sum, bit by bit, of the 1-based places that are set."""
    out = 0
    for place in range(CODE_BITS):
        if value >> place & 1:
            out ^= place + 1
    return out


def _flips(width: int, reach: int) -> list[list[int]]:
    """For each syndrome, the bit flips of weight up to ``reach`` that lead to an anchor, nearest first."""
    flips: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    level = {0}
    for _ in range(reach + 1):
        for flip in sorted(level):
            flips[_syndrome(flip)].append(flip)
        level = {flip | 1 << b for flip in level for b in range(width) if not flip >> b & 1}
    return flips


def _visits(prints: DataFrame, max_bits: int) -> DataFrame:
    """(anchor, print, home): a row for each anchor that a fingerprint is copied to."""
    visits = []
    for number, (first, width) in enumerate(BLOCKS):
        block = F.shiftrightunsigned("print", first).bitwiseAND(F.lit((1 << width) - 1))
        syndrome = F.lit(0).cast("bigint")
        for row in range(4):
            checked = sum(1 << place for place in range(CODE_BITS) if (place + 1) >> row & 1)
            odd = F.bit_count(F.col("block").bitwiseAND(F.lit(checked))).bitwiseAND(F.lit(1)).cast("bigint")
            syndrome = syndrome + odd * (1 << row)
        flips = _flips(width, RADIUS + max_bits // len(BLOCKS))
        table = F.array(*[F.array(*[F.lit(x).cast("bigint") for x in own]) for own in flips])
        place = F.posexplode(F.element_at(table, (syndrome + 1).cast("int"))).alias("nth", "flip")
        visits.append(
            prints.select("print", block.alias("block"))
            .select("print", "block", place)
            .select((F.col("block").bitwiseXOR(F.col("flip")) * len(BLOCKS) + number).alias("anchor"), "print", (F.col("nth") == 0).alias("home"))
        )
    return visits[0].unionByName(visits[1]).unionByName(visits[2])


def _spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect what the pairs (a, b) connect: each value with the smallest of its group."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    label = np.arange(len(values))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        for end in (x, y, label[x], label[y]):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(values))
    return values[linked], values[label[linked]]


def _compare(max_bits: int):
    """Links among the fingerprints of each meeting place; rows arrive sorted by it."""

    def links(keys: np.ndarray, prints: np.ndarray, home: np.ndarray):
        homes = np.flatnonzero(home)
        first, last = np.searchsorted(keys, keys[homes], "left"), np.searchsorted(keys, keys[homes], "right")
        todo = np.cumsum(last - first)
        at = 0
        found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while at < len(homes):
            upto = max(at + 1, int(np.searchsorted(todo, (todo[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
            n = (last - first)[at:upto]
            left = np.repeat(homes[at:upto], n)
            right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[at:upto], n)
            a, b = prints[left], prints[right]
            near = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits) & (a != b)
            a, b = _spanning_links(a[near], b[near]) if near.any() else (a[:0], b[:0])
            found_a.append(a)
            found_b.append(b)
            at = upto
        a, b = np.concatenate(found_a), np.concatenate(found_b)
        return _spanning_links(a, b) if len(a) else (a, b)

    def run(batches):
        held: list[pa.RecordBatch] = []  # of the meeting place whose rows may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch["place"].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1], "left"))
            if whole:
                yield found([*held, batch.slice(0, whole)])
                held = [batch.slice(whole)]
            elif held and held[0]["place"][0].as_py() != keys[0]:
                yield found(held)
                held = [batch]
            else:
                held.append(batch)
        if held:
            yield found(held)

    def found(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts)
        a, b = links(*(rows[c].to_numpy() for c in ("place", "print", "home")))
        return pa.RecordBatch.from_pydict({"u": pa.array(a, pa.int64()), "v": pa.array(b, pa.int64())})

    return run


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (u, v) that connect all distinct values of ``print`` within ``max_bits`` bits of each other."""
    visits = materialize(_visits(prints, max_bits))
    busy = (
        visits.where("home").groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / HOMES_PER_TASK).alias("parts")).where("parts > 1")
    )
    # a busy anchor deals its homes out to several places, and its visitors go to all of them
    dealt = visits.join(materialize(busy), "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("print"), F.col("parts"))
    part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part")
    placed = dealt.select("anchor", "print", (F.col("home")).alias("at_home"), own.alias("own"), part).select(
        F.xxhash64("anchor", "part").alias("place"), "print", (F.col("at_home") & (F.col("own") == F.col("part"))).alias("home")
    )
    sorted_places = placed.repartition("place").sortWithinPartitions("place")
    return sorted_places.mapInArrow(_compare(max_bits), "u bigint, v bigint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    Rows are in one group when a chain of fingerprints, each within
    ``max_bits`` bits of the next, connects them; ``component_id`` is the
    smallest key of the group.  Null texts and texts without words share the
    fingerprint zero, which links like any other.  Repeated rows stay repeated,
    and a null key is ignored when the smallest key is chosen.
    """
    if max_bits // len(BLOCKS) + RADIUS > CODE_BITS:
        raise ValueError("max_bits is too large for the anchors")
    prints = materialize(with_fingerprints(docs.select(key, text), shingle_words, text, "print").select(key, "print"))
    distinct = materialize(prints.groupBy("print").agg(F.min(key).alias("first_key")))
    groups = connected_components(close_links(distinct, max_bits))
    grouped = distinct.join(groups, distinct["print"] == groups["node"], "left").select(
        "print", "first_key", F.coalesce("component", "print").alias("component")
    )
    grouped = materialize(grouped)
    smallest = materialize(grouped.groupBy("component").agg(F.min("first_key").alias("component_id")))
    named = materialize(grouped.join(smallest, "component").select("print", "component_id"))
    return prints.join(named, "print").select(key, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
