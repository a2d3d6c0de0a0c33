"""Reading the Parquet tables a job works on, and locating shared folders.

Every job receives a folder that holds one ``<name>.parquet`` per table.
Readers select only the columns a job needs so that column pruning reaches
the Parquet scan.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Column order of the tables, as landed.
RATINGS_COLUMNS = ("rating_id", "user_id", "item_id", "rating", "rated_at", "ingested_at", "client")
HOLDOUT_COLUMNS = ("user_id", "item_id", "rating")
KNOWN_PAIRS_COLUMNS = ("item_a", "item_b", "source")
TERM_VECTORS_COLUMNS = ("vec_id", "term", "vector")
PROBE_VECTORS_COLUMNS = ("probe_id", "asked_at", "vector")
LINES_COLUMNS = ("file_name", "line_no", "line")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read one table of ``folder``; ``columns`` narrows the scan."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def ratings(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "ratings", *columns)


def holdout(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holdout_ratings", *HOLDOUT_COLUMNS)


def known_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "known_pairs", *KNOWN_PAIRS_COLUMNS)


def term_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "term_vectors", *TERM_VECTORS_COLUMNS)


def probe_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "probe_vectors", *PROBE_VECTORS_COLUMNS)


def _local_checkpoints(spark: SparkSession) -> str:
    """A folder under the SQL warehouse, for sessions on one machine only."""
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster names it.

    ``spark.checkpoint.dir`` is read from the session.  Where it is unset, a local
    session uses a folder under the SQL warehouse, and any other is refused.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _local_checkpoints(spark)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialize`` writes inside this block when it ends.

    Whatever is computed from them must be stored before that, by ``store`` or
    another write.  Blocks may be nested; each removes its own tables.
    """
    written: list[str] = []
    outer = _passing.set(written)
    try:
        yield
    finally:
        _passing.reset(outer)
        for name in written:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _write_new_table(df: DataFrame) -> str:
    path = os.path.join(checkpoint_dir(df.sparkSession), "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return path


def store(df: DataFrame) -> DataFrame:
    """Like ``materialize``, for a result that outlives the block of ``passing_tables`` around it."""
    return df.sparkSession.read.parquet(_write_new_table(df))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as Parquet in the shared checkpoint folder, read it back.

    Used for inputs that a job reads several times (training sets, rater
    sets, numbered rows): later stages scan the stored columns instead of
    recomputing the lineage, a lost executor does not send the job back to
    the source tables, and adaptive execution sees the real sizes.  The rows
    are computed exactly once, so anything non-deterministic in them (row
    numbers from a sampled range partitioning) is fixed by the write.  The
    table stays, unless ``passing_tables`` removes it.
    """
    path = _write_new_table(df)
    written = _passing.get()
    if written is not None:
        written.append(path)
    return df.sparkSession.read.parquet(path)


def output_root(spark: SparkSession) -> str:
    """Root folder for written results.

    ``spark.simrec.outputDir`` when set, else a folder beside the checkpoint
    folder (shared storage on a cluster).
    """
    configured = spark.conf.get("spark.simrec.outputDir", None)
    if configured:
        return configured
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = _local_checkpoints(spark)
    return os.path.join(base.rstrip("/"), "simrec-output")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(output_root(spark), job, f"run-{stamp}-{uuid.uuid4().hex[:8]}")
