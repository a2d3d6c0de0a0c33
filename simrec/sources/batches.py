"""An append-only log of micro-batch outputs that tolerates replays.

A streaming sink may be asked to write the same batch again after a
restart.  Each attempt is written to its own folder
``<root>/batch_id=<n>/attempt=<uuid>``; Spark marks a finished write with
``_SUCCESS``.  Readers take exactly one finished attempt per batch id (the
first by name), so a replayed batch is neither lost nor counted twice, and
nothing is ever deleted or overwritten.

A log of changes to a keyed table is folded now and then: all changes so far
are merged into ``<root>/folded_to=<n>``, and readers start there.  The cost of
reading the table therefore does not grow with the number of past batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLD_EVERY = 16  # batches between two folds of a keyed table


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def _write_attempt(df: DataFrame, root: str, name: str) -> str:
    path = f"{root.rstrip('/')}/{name}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one attempt of batch ``batch_id`` under ``root``."""
    return _write_attempt(df, root, f"batch_id={int(batch_id)}")


def _finished_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first finished attempt, by name, in the folder of a batch or a fold."""
    fs, base, jvm = _fs(spark, folder)
    if not fs.exists(base):
        return None
    attempts = sorted(st.getPath().toString() for st in fs.listStatus(base) if st.getPath().getName().startswith("attempt="))
    return next((a for a in attempts if fs.exists(jvm.org.apache.hadoop.fs.Path(a, "_SUCCESS"))), None)


def committed_paths(spark: SparkSession, root: str) -> list[str]:
    """The newest finished fold, if any, and one finished attempt of each batch after it."""
    fs, base, _ = _fs(spark, root)
    if not fs.exists(base):
        return []
    numbered: dict[str, list[int]] = {"batch_id": [], "folded_to": []}
    for entry in fs.listStatus(base):
        kind, _, number = entry.getPath().getName().partition("=")
        if kind in numbered:
            numbered[kind].append(int(number))
    paths, folded = [], -1
    for n in sorted(numbered["folded_to"], reverse=True):
        fold = _finished_attempt(spark, f"{root.rstrip('/')}/folded_to={n}")
        if fold:
            paths, folded = [fold], n
            break
    later = (_finished_attempt(spark, f"{root.rstrip('/')}/batch_id={n}") for n in sorted(numbered["batch_id"]) if n > folded)
    return paths + [p for p in later if p]


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All committed rows as one table; ``batch_id`` is their batch, or the last batch of their fold."""
    paths = committed_paths(spark, root)
    if not paths:
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    df = spark.read.schema(schema).parquet(*paths)
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"(?:batch_id|folded_to)=([0-9]+)", 1).cast("bigint")
    return df.withColumn("batch_id", batch)


def read_batch(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """The committed rows of one batch."""
    path = _finished_attempt(spark, f"{root.rstrip('/')}/batch_id={int(batch_id)}")
    if path is None:
        raise FileNotFoundError(f"batch {batch_id} is missing from {root}")
    return spark.read.schema(schema).parquet(path)


def merge_batch(
    df: DataFrame, root: str, batch_id: int, schema: str, merge: Callable[[DataFrame], DataFrame], fold_every: int = FOLD_EVERY
) -> None:
    """Merge a batch of changes into the keyed table under ``root``.

    ``merge`` turns all committed rows into the table, one row per key, and must
    give the same result whether or not earlier rows were merged before.
    """
    write_batch(df, root, batch_id)
    if (batch_id + 1) % fold_every == 0:
        _write_attempt(merge(read_batches(df.sparkSession, root, schema)), root, f"folded_to={int(batch_id)}")
