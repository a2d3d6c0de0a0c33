"""The scheduled refresh: upsert ratings, rebuild similarity tables and predictions, publish.

One run works on one *version*, named after the newest arrival time in the
log, so re-running after a stop resumes the same version.  Each step writes
its table into its own attempt folder; a step whose earlier attempt finished
(Spark's ``_SUCCESS`` marker) is not run again.  When every step is done, a
manifest naming the exact attempt folders is written as one small JSON file
under ``published/``; readers take the newest manifest, so they see either
the previous complete set of tables or the new one, never a mix.
Published tables are never overwritten or deleted.

Each version also stores how many ratings arrived on each day, with a checksum
of their ids.  The next run reads only the days on which that changed, however
late their rows landed.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cf as C
from ..operators import minhash as M
from ..operators import ratings as R
from ..operators import sets as S
from ..sources import tables
from . import inputs, set_jobs

CURRENT_COLUMNS = ["user_id", "item_id", "rating", "rated_at", "rating_id"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _finished_attempt(spark: SparkSession, step_root: str) -> str | None:
    fs, root, jvm = _fs(spark, step_root)
    if not fs.exists(root):
        return None
    done = sorted(
        st.getPath().toString()
        for st in fs.listStatus(root)
        if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    )
    return done[0] if done else None


def _step(spark: SparkSession, version_root: str, name: str, build) -> str:
    step_root = os.path.join(version_root, name)
    done = _finished_attempt(spark, step_root)
    if done:
        return done
    path = os.path.join(step_root, f"attempt={uuid.uuid4().hex}")
    with tables.passing_tables(spark):
        build().write.mode("errorifexists").parquet(path)
    return path


def _latest_manifest(spark: SparkSession, root: str) -> dict | None:
    fs, base, jvm = _fs(spark, os.path.join(root, "published"))
    if not fs.exists(base):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(base) if st.getPath().getName().endswith(".json"))
    for name in reversed(names):
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(base, name))
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = "\n".join(iter(reader.readLine, None))
        finally:
            stream.close()
        try:
            return json.loads(text)
        except ValueError:  # left by a run that was stopped while it wrote
            continue
    return None


def _publish(spark: SparkSession, root: str, manifest: dict) -> None:
    fs, _, jvm = _fs(spark, root)
    final = jvm.org.apache.hadoop.fs.Path(os.path.join(root, "published", f"{manifest['version']}.json"))
    # readers see the manifest under its own name only once it is complete
    draft = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".{manifest['version']}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(json.dumps(manifest, sort_keys=True).encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(draft, final) and not fs.exists(final):
        raise RuntimeError(f"could not publish {final}")


def arrivals(log: DataFrame) -> DataFrame:
    """(day, events, checksum): what tells whether the log's rows of a day are still the same."""
    checksum = F.sum(F.xxhash64("rating_id").cast("decimal(20,0)")).alias("checksum")
    return log.groupBy(F.to_date("ingested_at").alias("day")).agg(F.count(F.lit(1)).alias("events"), checksum)


def changed_rows(log: DataFrame, now: DataFrame, before: DataFrame) -> DataFrame:
    """The log's rows of all days whose ``arrivals`` differ between two runs; there is one row per day to compare."""
    days = now.join(before, ["day", "events", "checksum"], "left_anti").select("day")
    oldest = days.agg(F.min("day")).first()[0]
    recent = log.where(F.col("ingested_at") >= F.lit(oldest).cast("timestamp"))
    return recent.join(F.broadcast(days), F.to_date("ingested_at") == F.col("day"), "left_semi")


def refresh(spark: SparkSession, folder: str, root: str) -> dict:
    """Run (or resume) the refresh for the newest data in ``folder`` under ``root``."""
    log = tables.ratings(spark, folder, "rating_id", "user_id", "item_id", "rating", "rated_at", "ingested_at")
    newest, events = log.agg(F.max(F.unix_micros("ingested_at")), F.count(F.lit(1))).first()
    # late rows and new held-out ratings change the counts where they do not change the newest arrival
    version = f"v{newest or 0:020d}-{events:015d}-{inputs.holdout(spark, folder).count():012d}"
    previous = _latest_manifest(spark, root)
    if previous is not None and previous["version"] == version:
        return previous
    version_root = os.path.join(root, "versions", version)

    arrived = _step(spark, version_root, "arrivals", lambda: arrivals(log))

    def upserted() -> DataFrame:
        if previous is None or "arrivals" not in previous:
            return R.current_ratings(log)
        new_rows = changed_rows(log, spark.read.parquet(arrived), spark.read.parquet(previous["arrivals"]))
        old = spark.read.parquet(previous["tables"]["current_ratings"])
        return R.upsert_current(old.select(*CURRENT_COLUMNS), new_rows)

    paths = {"current_ratings": _step(spark, version_root, "current_ratings", upserted)}
    current = spark.read.parquet(paths["current_ratings"])
    members = S.members_of(log.select("item_id", "user_id"))
    paths["jaccard_similar_items"] = _step(
        spark, version_root, "jaccard_similar_items",
        lambda: M.lsh_jaccard_join(members, set_jobs.THRESHOLD).select(
            F.col("a").alias("item_a"), F.col("b").alias("item_b"), "similarity"
        ),
    )
    paths["cosine_similar_items"] = _step(
        spark, version_root, "cosine_similar_items", lambda: set_jobs.cosine_similar_pairs(spark, folder)
    )
    hold = inputs.holdout(spark, folder)
    train = R.training_split(current, hold)
    paths["user_cf_predictions"] = _step(
        spark, version_root, "user_cf_predictions", lambda: C.user_cf(train, hold)[0]
    )
    paths["item_cf_predictions"] = _step(
        spark, version_root, "item_cf_predictions", lambda: C.item_cf(train, hold)["predictions"]
    )
    manifest = {"version": version, "arrivals": arrived, "tables": paths}
    _publish(spark, root, manifest)
    return _latest_manifest(spark, root) or manifest


def daily_similarity_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled refresh and return the published tables with their row counts."""
    root = os.path.join(tables.output_root(spark), "daily_similarity_refresh")
    manifest = refresh(spark, folder, root)
    rows = [
        (name, path, spark.read.parquet(path).count(), manifest["version"])
        for name, path in sorted(manifest["tables"].items())
    ]
    return spark.createDataFrame(rows, "table string, path string, rows bigint, version string")
