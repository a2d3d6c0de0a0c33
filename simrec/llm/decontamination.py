"""Finding passages of benchmark items in training documents.

Documents are searched with windows of the size of an item.  A passage that is
similar enough shares most of its shingles with the item, in whatever order, and
moving its window to the first shared shingle loses none of them.  So windows are
laid at every shingle of a document that stands in an item of that size, where
enough others follow within the window; no other window can pass.  Each window
gets a SimHash fingerprint.  The fingerprints of the items are indexed by
blocks of bits, under every value within the block's share of the radius, which
finds all items within ``RADIUS`` bits.  The candidates are then verified by
their exact similarity over shingles, weighted by how often each occurs.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .columns import let, shingle_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At similarity 0.8 two fingerprints differ in 10 of 64 bits on average; one pair in a few hundred is further apart.
RADIUS = 17
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))  # first bit and width


def _shingles(text: Column) -> Column:
    """Hashes of the word shingles, without regard to case, punctuation and white space."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return shingle_hashes(F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " ")), SHINGLE_WORDS)


def _simhash(shingles: Column) -> Column:
    def bit(number: Column) -> Column:
        ones = F.size(F.filter(shingles, lambda x: F.getbit(x, number) == 1))
        return F.when(ones * 2 > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("bigint"), number)).otherwise(F.lit(0).cast("bigint"))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(b))


def _blocks(fingerprint: Column, reach: int) -> Column:
    """The block values of a fingerprint, each with every value up to ``reach`` bits away, as one array of keys."""

    def keys(number: int, first: int, width: int) -> Column:
        value = F.shiftrightunsigned(fingerprint, first).bitwiseAND(F.lit((1 << width) - 1))
        flips = [sum(1 << b for b in some) for n in range(reach + 1) for some in combinations(range(width), n)]
        near = F.array(*[F.lit(x).cast("bigint") for x in flips])
        return F.transform(near, lambda flip: value.bitwiseXOR(flip) * len(BLOCKS) + number)

    return F.flatten(F.array(*[keys(number, *block) for number, block in enumerate(BLOCKS)]))


def _similarity(a: Column, b: Column) -> Column:
    """Shared weight over total weight; a shingle weighs as much as it occurs."""

    def times(x: Column, own: Column) -> Column:
        return F.size(F.filter(own, lambda y: y == x))

    both = F.transform(F.array_intersect(a, b), lambda x: F.least(times(x, a), times(x, b)))
    return let(F.aggregate(both, F.lit(0), lambda s, n: s + n), lambda shared: shared / (F.size(a) + F.size(b) - shared))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """(key, item, similarity, first_word, words) for each document that holds a passage like a benchmark item.

    A passage counts from a similarity of 0.8 over shingles of five words; the
    best passage is given for each document and item.  Texts of fewer words
    are one shingle and match only as a whole.  Null and empty texts match
    nothing.  Documents that repeat a key, and null keys, are reported once.
    """
    items = benchmark.select(F.col(item).alias("item"), _shingles(F.col("text")).alias("item_shingles"))
    items = materialize(items.where(F.size("item_shingles") > 0))
    places = items.select(F.size("item_shingles").alias("length"), F.explode("item_shingles").alias("shingle"))
    places = materialize(places.distinct())

    spread = docs.select(F.col(key).alias("key"), F.posexplode(_shingles(F.col(text))).alias("place", "shingle"))
    shared = spread.join(places, "shingle").groupBy("key", "length").agg(F.sort_array(F.collect_set("place")).alias("shared"))
    least = F.ceil(F.col("length") * SIMILARITY - 1e-9).cast("int")
    enough = F.filter("shared", lambda start, i: F.get("shared", i + least - 1) - start < F.col("length"))
    starts = shared.select("key", "length", F.explode(enough).alias("start"))
    laid = materialize(starts.groupBy("key").agg(F.collect_list(F.struct("start", "length")).alias("windows")))

    held = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(laid, F.col("_key").eqNullSafe(F.col("key")))
    cut = let(
        _shingles(F.col("_text")),
        lambda all_: F.transform(
            "windows",
            lambda w: F.struct(w["start"].alias("first_word"), F.slice(all_, w["start"] + 1, w["length"]).alias("shingles")),
        ),
    )
    passages = held.select("key", F.inline(cut))
    passages = materialize(passages.withColumn("print", _simhash(F.col("shingles"))))

    index = items.withColumn("item_print", _simhash(F.col("item_shingles")))
    index = materialize(index.select("item", "item_shingles", "item_print", F.explode(_blocks(F.col("item_print"), RADIUS // len(BLOCKS))).alias("block")))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    candidates = passages.withColumn("block", F.explode(_blocks(F.col("print"), 0))).join(index, "block").where(near)
    scored = candidates.withColumn("similarity", _similarity(F.col("shingles"), F.col("item_shingles"))).where(F.col("similarity") >= SIMILARITY)
    best = scored.groupBy("key", "item").agg(
        F.max(F.struct("similarity", (-F.col("first_word")).alias("_back"), F.size("shingles").alias("_n"))).alias("best")
    )
    return best.select(
        F.col("key").alias(key), F.col("item").alias(item), F.col("best.similarity").alias("similarity"),
        (-F.col("best._back")).alias("first_word"), (F.col("best._n") + SHINGLE_WORDS - 1).alias("words"),
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents of which ``leaks`` names no passage."""
    named = leaks.select(F.col(key).alias("_leaked")).distinct()
    return docs.join(named, F.col(key).eqNullSafe(F.col("_leaked")), "left_anti")
