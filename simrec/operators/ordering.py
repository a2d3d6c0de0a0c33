"""Global order statistics without funnelling rows through one task.

A window with an ``ORDER BY`` but no ``PARTITION BY`` moves every row into a
single task.  Instead the rows are range-partitioned on the order key, sorted
within each range, numbered locally, and the per-range counts (one row per
range, a bounded table) are turned into offsets that are broadcast back.

Range bounds are sampled, and a re-executed sample could draw other bounds,
so the numbered rows are written once to the shared checkpoint folder before
they are used twice.  That also cuts the lineage, so a lost executor does not
re-run the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import checkpoint_dir, materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _range_numbered(df: DataFrame, order: Sequence[Column | str], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    # Without an explicit count the range shuffle uses spark.sql.shuffle.partitions and
    # adaptive execution may merge neighbouring small ranges; merged ranges stay in
    # order, and the ranks below are taken from the partitions as they run.
    ranged = df.repartitionByRange(*order) if partitions is None else df.repartitionByRange(max(1, partitions), *order)
    numbered = materialize(ranged.sortWithinPartitions(*order).withColumn("_pos", F.monotonically_increasing_id()))
    # both follow from the stored number, so they take no room in the folder
    return numbered.withColumn("_part", F.shiftright("_pos", _LOCAL_BITS)).withColumn(
        "_local", F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )


def global_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 0-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for the ranks
    to be repeatable.
    """
    numbered = _range_numbered(df, order, partitions)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # one row per range partition: a bounded table
    return numbered.join(F.broadcast(offsets), "_part").select(
        *[c for c in df.columns],
        (F.col("_offset") + F.col("_local")).cast("bigint").alias(rank_col),
    )


def running_max_before(
    df: DataFrame,
    order: Sequence[Column | str],
    value: str,
    out_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = max of ``value`` over all rows strictly before each row.

    NULL for the first row.  Computed as a prefix maximum over range
    partitions (bounded table, broadcast) combined with a running maximum
    inside each range.
    """
    numbered = _range_numbered(df, order, partitions)
    part_max = numbered.groupBy("_part").agg(F.max(value).alias("_pmax"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prefix = part_max.select("_part", F.max("_pmax").over(before).alias("_prev_parts"))
    inside = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
    with_local = numbered.withColumn("_prev_local", F.max(value).over(inside))
    joined = with_local.join(F.broadcast(prefix), "_part")
    return joined.select(
        *[c for c in df.columns],
        F.greatest(F.col("_prev_parts"), F.col("_prev_local")).alias(out_col),
    )


def dense_index(df: DataFrame, key: str, idx_col: str = "idx") -> DataFrame:
    """Number the distinct values of ``key`` 0..n-1 in ascending order."""
    return global_rank(df.select(key).distinct(), [F.col(key)], idx_col)


def rank_within(
    df: DataFrame,
    group: str,
    order: Sequence[Column | str],
    rank_col: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 0-based position of each row within its ``group`` by ``order``.

    Unlike a window partitioned by ``group``, this ranks through one range
    partitioning on (group, order), so a group holding a large share of the
    rows is spread over many ranges instead of one task; each group's first
    global rank (one row per group) is subtracted afterwards.
    """
    ranked = global_rank(df, [F.col(group), *order], "_grank", partitions)
    first = materialize(ranked.groupBy(group).agg(F.min("_grank").alias("_gfirst")))
    return ranked.join(first, group).select(
        *[c for c in df.columns], (F.col("_grank") - F.col("_gfirst")).alias(rank_col)
    )
