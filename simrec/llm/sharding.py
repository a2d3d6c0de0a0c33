"""Shards of nearly equal size in bytes, with copies of a text side by side.

Rows are ordered by a hash of the text, then of the key, which shuffles them
and keeps equal texts together.  Exact byte counts find the places where this
order must be cut (see ``ranges``), and one exchange brings every row to its
place.  Shards are cut further for the work itself, so no task holds a whole
shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .ranges import equal_weight_ranges


def shard_by_bytes(
    docs: DataFrame,
    shards: int,
    tolerance: float = 0.01,
    pieces_per_shard: int | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and ``slot``.

    Shard sizes differ from an even share by ``tolerance`` at most, unless a
    single row is larger.  Copies of a text share a shard, except where a
    group of copies is larger than the tolerance and lies on a cut.  Slots
    number the rows of a shard from 0 without gaps.  A null text counts as
    empty; null keys and repeated rows are placed like any other.  Existing
    columns named size, shard or slot are replaced.
    """
    pieces = pieces_per_shard or max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    place = F.concat(F.lpad(F.hex(F.xxhash64(F.coalesce(text, F.lit("")))), 16, "0"), F.lpad(F.hex(F.xxhash64(F.lit("key"), F.col(key))), 16, "0"))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1
    keyed = materialize(docs.select(place.alias("key"), size.alias("weight")))
    ranges = equal_weight_ranges(keyed, shards * pieces, tolerance)
    total = keyed.agg(F.sum("weight")).first()[0] or 1
    # a cut stands for the even place that it is nearest to, on whichever side of it a large row left it
    shard_of = [min(shards - 1, int(below * shards * pieces / total + 0.5) // pieces) for below in ranges.weight_before]
    first_rows = {s: r for s, r in reversed(list(zip(shard_of, ranges.rows_before, strict=True)))}
    before = [r - first_rows[s] for s, r in zip(shard_of, ranges.rows_before, strict=True)]

    def looked_up(values: list[int], kind: str):
        return F.element_at(F.array(*[F.lit(v).cast(kind) for v in values]), F.col("_range") + 1)

    in_range = Window.partitionBy("_range").orderBy("_place")
    return (
        docs.withColumns({"size": size, "_place": place})
        .withColumn("_range", ranges.index(F.col("_place")))
        .withColumn("_nth", F.row_number().over(in_range) - 1)
        .withColumns({"shard": looked_up(shard_of, "int"), "slot": looked_up(before, "bigint") + F.col("_nth")})
        .drop("_place", "_range", "_nth")
    )
