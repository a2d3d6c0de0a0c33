"""Mixing sources to target weights by weighted fair queueing.

Each source may be read up to ``epochs`` times, always in the same shuffled
order.  A document's virtual finish time is the number of words that its source
has served with it, divided by the source's target.  Serving the documents of
all sources in the order of these times keeps every source at its share at any
moment, so the mix is that order, cut where the total budget is reached.

Running sums are taken over sorted ranges (counted per range, then offset), so
a source that holds a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .columns import words


def running_total(df: DataFrame, order: Sequence[Column | str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including each row in ``order``."""
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    stored = materialize(ranged)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # one row per range
    sums = stored.groupBy("_range").agg(F.sum(value).alias("_sum"))
    offsets = materialize(sums.select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = stored.withColumn("_inside", F.sum(value).over(inside))
    return summed.join(F.broadcast(offsets), "_range").withColumn(out, F.col("_before") + F.col("_inside")).drop("_range", "_inside", "_before")


def source_targets(sizes: DataFrame, weights: Sequence[float], epochs: int) -> DataFrame:
    """(source, source_size, target) for a table (source, source_size).

    Sources take the ``weights`` in turn by name, null last.  Targets share
    the total size by weight; none exceeds ``epochs`` times its source, and
    what that frees is shared by weight among the others.
    """
    by_name = sizes.withColumn("_last", F.col("source").isNull().cast("int")).withColumn("_one", F.lit(1))
    ranked = running_total(by_name, ["_last", "source"], "_one", "_place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = ranked.select(
        "source",
        "source_size",
        F.element_at(cycle, (F.pmod(F.col("_place") - 1, F.lit(len(weights))) + 1).cast("int")).alias("weight"),
    ).withColumns({"limit": F.col("source_size") * float(epochs), "_fill": F.col("source_size") * float(epochs) / F.col("weight")})
    # pour by weight: sources are full in the order of limit / weight
    order = ["_fill", F.col("source").isNull(), "source"]
    filled = running_total(running_total(weighted, order, "limit", "_limits"), order, "weight", "_weights")
    filled = materialize(filled)
    total, weight_sum = filled.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (F.lit(float(total or 0)) - (F.col("_limits") - F.col("limit"))) / (F.lit(float(weight_sum or 1)) - (F.col("_weights") - F.col("weight")))
    # the level at which the first source that does not fill up stands holds for all that follow
    final = filled.select(F.min(F.when(F.col("_fill") >= level, F.struct("_fill", level.alias("level")))).alias("at")).first()["at"]
    share = F.least(F.col("limit"), F.col("weight") * F.lit(float(final["level"]) if final else float("inf")))
    return filled.select("source", "source_size", share.alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float], epochs: int = 3, key: str = "doc_id", text: str = "text", source: str = "source", row: str | None = None
) -> DataFrame:
    """(key, source, size, source_size, target, times) for every row of ``docs``.

    ``size`` counts the words of the whole text, and ``times`` tells how often
    the mix holds the document (0 to ``epochs``).  Null sources are a source of
    their own.  Null and empty texts have size 0 and are never taken.  The
    order is a seeded hash of the key and the text, so reruns agree; rows that
    repeat both may swap places.  ``row`` names a column of stored unique
    numbers, which the result then has too, to join it to rows whose keys are
    missing or repeated.
    """
    number = F.monotonically_increasing_id() if row is None else F.col(row)
    rows = docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"), F.size(words(F.col(text))).cast("bigint").alias("size"),
        F.xxhash64(F.lit("shuffle"), F.col(key), F.col(text)).alias("_shuffled"),
        number.alias("_row"),
    )
    rows = materialize(rows)
    sizes = materialize(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = materialize(source_targets(sizes, weights, epochs))

    order = [F.col("source").isNull(), "source", "_shuffled", "_row"]
    served = running_total(rows, order, "size", "_served")
    # what all sources before this one hold, to count each source from zero
    by_source = running_total(sizes, [F.col("source").isNull(), "source"], "source_size", "_upto")
    starts = by_source.select("source", (F.col("_upto") - F.col("source_size")).alias("_start"))
    known = materialize(targets.withColumnRenamed("source", "_s").join(starts, F.col("_s").eqNullSafe(F.col("source"))).drop("_s"))
    of_source = known.withColumnRenamed("source", "_source")
    joined = served.join(of_source, served["source"].eqNullSafe(of_source["_source"])).drop("_source")

    epoch = F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("_epoch")
    turns = joined.where("size > 0").select("*", epoch)
    finish = (F.col("_epoch") * F.col("source_size") + F.col("_served") - F.col("_start")) / F.col("target")
    queue = turns.select("_row", "_shuffled", "size", finish.alias("_finish"))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    queued = running_total(queue, ["_finish", "_shuffled", "_row"], "size", "_total")
    taken = queued.where(F.col("_total") <= F.lit(float(budget))).groupBy("_row").agg(F.count(F.lit(1)).cast("int").alias("times"))
    joined = joined.join(materialize(taken), "_row", "left")
    numbers = [] if row is None else [F.col("_row").alias(row)]
    return joined.select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", F.coalesce("times", F.lit(0)).alias("times"), *numbers
    )
