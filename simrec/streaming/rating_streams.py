"""Streaming versions of current ratings, user statistics, min-hash signatures,
daily item ratings and late rows.

Sources are Parquet folders of the ratings log, landed in ``ingested_at``
order.  ``run_*`` functions process everything available and return
(``availableNow`` trigger), which is also how a scheduled job resumes after a
stop.  ``max_files`` bounds the files per micro-batch; without it, all new files
form one batch.

Every batch is merged into a keyed table in the sink folder, which its
``read_*`` function returns at any time.  The merges are maxima, minima or
"the latest batch wins", so a batch that is replayed after a stop changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import minhash as M
from ..operators import ratings as R
from ..operators.ordering import running_max_before
from ..sources import batches
from ..sources.tables import materialize, passing_tables

RATING_SCHEMA = (
    "rating_id bigint, user_id bigint, item_id bigint, rating double, "
    "rated_at timestamp, ingested_at timestamp, client string"
)
LATE_AFTER_SECONDS = 7 * 24 * 3600
_DAY_US = 86_400_000_000


def rating_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RATING_SCHEMA)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    def run_batch(df: DataFrame, batch_id: int) -> None:
        with passing_tables(df.sparkSession):
            on_batch(df, batch_id)

    writer = stream.writeStream.outputMode("append").foreachBatch(run_batch)
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# ------------------------------------------------------------ current ratings

CURRENT_SCHEMA = "user_id bigint, item_id bigint, rating double, rated_at timestamp, rating_id bigint"


def run_current_ratings(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = None) -> None:
    """Merge each batch into the table of the latest non-NULL rating per (user, item)."""

    def on_batch(df: DataFrame, batch_id: int) -> None:
        batches.merge_batch(R.current_ratings(df), sink, batch_id, CURRENT_SCHEMA, R.current_ratings)

    _run(rating_stream(spark, source, max_files), on_batch, checkpoint)


def read_current_ratings(spark: SparkSession, sink: str) -> DataFrame:
    """The current-ratings table, one row per (user, item)."""
    return R.current_ratings(batches.read_batches(spark, sink, CURRENT_SCHEMA))


# ------------------------------------------------------------ user statistics

STATS_SCHEMA = "user_id bigint, n bigint, mean_rating double, min_rating double, max_rating double"


def _latest_stats(log: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("n", "mean_rating", "min_rating", "max_rating"), "batch_id").alias("s")
    return log.groupBy("user_id").agg(newest).select("user_id", "s.*")


def run_user_rating_stats(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = None) -> None:
    """Merge each batch into current ratings, then renew the statistics of the users it touched.

    A batch scans the stored current ratings once, so large batches are cheaper
    per row than small ones.
    """
    current, stats = os.path.join(sink, "current"), os.path.join(sink, "stats")

    def on_batch(df: DataFrame, batch_id: int) -> None:
        changes = materialize(R.current_ratings(df))
        batches.merge_batch(changes, current, batch_id, CURRENT_SCHEMA, R.current_ratings)
        touched = changes.select("user_id").distinct()
        theirs = read_current_ratings(df.sparkSession, current).join(touched, "user_id", "left_semi")
        batches.merge_batch(R.rating_stats(theirs, "user_id"), stats, batch_id, STATS_SCHEMA, _latest_stats)

    _run(rating_stream(spark, source, max_files), on_batch, checkpoint)


def read_user_rating_stats(spark: SparkSession, sink: str) -> DataFrame:
    """Per-user n, mean, min and max of current ratings."""
    return _latest_stats(batches.read_batches(spark, os.path.join(sink, "stats"), STATS_SCHEMA))


# ------------------------------------------------------------ min-hash signatures

SIGNATURE_SCHEMA = "item_id bigint, signature array<bigint>"


def run_item_minhash(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    coefs: list[tuple[int, int]] | None = None,
    max_files: int | None = None,
) -> None:
    """Merge each batch's signatures into the stored ones; entries only ever decrease."""
    coefs = coefs or M.coefficients()

    def on_batch(df: DataFrame, batch_id: int) -> None:
        signed = M.signatures(df.select("item_id", "user_id"), coefs)
        batches.merge_batch(signed, sink, batch_id, SIGNATURE_SCHEMA, lambda log: M.merge_signatures(log, len(coefs)))

    _run(rating_stream(spark, source, max_files), on_batch, checkpoint)


def read_item_minhash(spark: SparkSession, sink: str, num_hashes: int = M.NUM_HASHES) -> DataFrame:
    """The signature table, one row per item."""
    return M.merge_signatures(batches.read_batches(spark, sink, SIGNATURE_SCHEMA), num_hashes)


# ------------------------------------------------------------ late rows and daily item ratings

_PARTIAL_SCHEMA = "item_id bigint, day date, n bigint, total double"
_MARK_SCHEMA = "max_rated_us bigint"
_DELIVERED_SCHEMA = "rating_id bigint, ingested_at timestamp, first_batch bigint"
LATE_SCHEMA = "rating_id bigint, user_id bigint, item_id bigint, rated_at timestamp, ingested_at timestamp, behind_seconds double"


def mark_late(rows: DataFrame, seen_max_us: int | None) -> DataFrame:
    """Add ``behind_us`` and ``late`` for rows in (ingested_at, rating_id) order.

    ``behind_us`` is the largest earlier ``rated_at`` (including
    ``seen_max_us`` from earlier batches) minus this row's ``rated_at``; a row
    is late when it is more than 7 days behind.
    """
    keyed = rows.withColumn("rated_us", F.unix_micros("rated_at"))
    ordered = running_max_before(keyed, [F.col("ingested_at"), F.col("rating_id")], "rated_us", "_prior")
    prior = F.col("_prior") if seen_max_us is None else F.greatest(F.col("_prior"), F.lit(int(seen_max_us)))
    behind = prior - F.col("rated_us")
    return ordered.withColumn("behind_us", behind).withColumn(
        "late", F.coalesce(behind > F.lit(LATE_AFTER_SECONDS * 1_000_000), F.lit(False))
    )


def late_rows(flagged: DataFrame) -> DataFrame:
    """The late ones among rows from :func:`mark_late`, with how far they are behind."""
    behind = (F.col("behind_us") / F.lit(1_000_000.0)).alias("behind_seconds")
    return flagged.where("late").select("rating_id", "user_id", "item_id", "rated_at", "ingested_at", behind)


def _by_arrival(log: DataFrame) -> DataFrame:
    """Each delivery with its first batch, stored in the order of arrival so that a few days can be read alone."""
    first = log.groupBy("rating_id", "ingested_at").agg(F.min("first_batch").alias("first_batch"))
    return first.repartitionByRange("ingested_at").sortWithinPartitions("ingested_at")


def _first_deliveries(df: DataFrame, batch_id: int, delivered: str) -> DataFrame:
    """The batch without re-deliveries, however long after the first one they land.

    A re-delivery repeats ``ingested_at``, so only deliveries of the batch's own
    time range are compared.  Those first seen in this batch do not count as
    known, so a batch that is replayed gives the same rows again.
    """
    rows = materialize(df.dropDuplicates(["rating_id", "ingested_at"]))
    low, high = rows.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    new = rows
    if batch_id:  # nothing is known before the first batch
        known = batches.read_batches(df.sparkSession, delivered, _DELIVERED_SCHEMA)
        known = known.where(F.col("ingested_at").between(F.lit(low), F.lit(high)) & (F.col("first_batch") < batch_id))
        new = materialize(rows.join(known, ["rating_id", "ingested_at"], "left_anti"))
    ids = new.select("rating_id", "ingested_at", F.lit(batch_id).cast("bigint").alias("first_batch"))
    batches.merge_batch(ids.sortWithinPartitions("ingested_at"), delivered, batch_id, _DELIVERED_SCHEMA, _by_arrival)
    return new


def _flag_batch(df: DataFrame, batch_id: int, sink: str) -> tuple[DataFrame, int | None, int | None]:
    """The batch's first deliveries with late rows marked, and the largest ``rated_at`` seen before and after it.

    That mark is stored per batch, so lateness does not depend on where batches start.
    """
    spark = df.sparkSession
    marks = os.path.join(sink, "marks")
    rows = _first_deliveries(df.drop("client"), batch_id, os.path.join(sink, "delivered"))
    before = batches.read_batch(spark, marks, batch_id - 1, _MARK_SCHEMA).first()[0] if batch_id else None
    newest = rows.agg(F.max(F.unix_micros("rated_at"))).first()[0]
    after = max((v for v in (before, newest) if v is not None), default=None)
    batches.write_batch(spark.createDataFrame([(after,)], _MARK_SCHEMA), marks, batch_id)
    return mark_late(rows, before), before, after


def run_late_rating_rows(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = None) -> None:
    """Append the rows of each batch that are more than 7 days behind the latest rating seen before them."""

    def on_batch(df: DataFrame, batch_id: int) -> None:
        flagged, _, _ = _flag_batch(df, batch_id, sink)
        batches.write_batch(late_rows(flagged), os.path.join(sink, "late"), batch_id)

    _run(rating_stream(spark, source, max_files), on_batch, checkpoint)


def read_late_rating_rows(spark: SparkSession, sink: str) -> DataFrame:
    """All late rows so far."""
    return batches.read_batches(spark, os.path.join(sink, "late"), LATE_SCHEMA).drop("batch_id")


def _summed(log: DataFrame) -> DataFrame:
    return log.groupBy("item_id", "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def run_daily_item_ratings(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = None) -> None:
    """Count and average ratings per (item, UTC day), dropping rows 7 days late.

    Each batch adds its counts to the table of windows.  A window is final once
    the latest rating seen is more than 7 days past its day's end, and each
    final window is recorded once.
    """
    partials, final = (os.path.join(sink, name) for name in ("partials", "final"))

    def closed_before(mark: int) -> int:
        return (mark - LATE_AFTER_SECONDS * 1_000_000) // _DAY_US

    def on_batch(df: DataFrame, batch_id: int) -> None:
        flagged, before, after = _flag_batch(df, batch_id, sink)
        day = F.date_from_unix_date(F.floor(F.col("rated_us") / F.lit(_DAY_US)).cast("int")).alias("day")
        kept = flagged.where(~F.col("late") & F.col("rating").isNotNull()).select("item_id", day, F.lit(1).alias("n"), F.col("rating").alias("total"))
        batches.merge_batch(_summed(kept), partials, batch_id, _PARTIAL_SCHEMA, _summed)
        if after is None:
            return
        closing = batches.read_batches(df.sparkSession, partials, _PARTIAL_SCHEMA).where(F.unix_date("day") < F.lit(closed_before(after)))
        if before is not None:
            closing = closing.where(F.unix_date("day") >= F.lit(closed_before(before)))
        batches.write_batch(_summed(closing), final, batch_id)

    _run(rating_stream(spark, source, max_files), on_batch, checkpoint)


def _with_means(windows: DataFrame) -> DataFrame:
    return windows.select("item_id", "day", "n", (F.col("total") / F.col("n")).alias("mean_rating"))


def read_daily_item_ratings(spark: SparkSession, sink: str) -> DataFrame:
    """All windows so far, closed and still open."""
    return _with_means(_summed(batches.read_batches(spark, os.path.join(sink, "partials"), _PARTIAL_SCHEMA)))


def read_closed_windows(spark: SparkSession, sink: str) -> DataFrame:
    """Windows recorded as final."""
    return _with_means(batches.read_batches(spark, os.path.join(sink, "final"), _PARTIAL_SCHEMA))
