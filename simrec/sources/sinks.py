"""Writing results: sorted headerless CSV, typed tables and quarantine tables.

Each writer puts its output in a folder it creates and returns the path, so
callers can read the written result back.  Sorted CSV uses a range
partitioning on the sort keys: part files are in key order and each is
sorted, so concatenating them in name order gives the sorted file without
funnelling rows through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_sorted_csv(df: DataFrame, path: str, order: Sequence[str]) -> str:
    """Write ``df`` as headerless CSV sorted by ``order`` (numeric columns sort numerically)."""
    df.orderBy(*order).write.mode("errorifexists").option("header", "false").csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST").csv(path)


def write_pairs(pairs: DataFrame, path: str, a: str = "item_a", b: str = "item_b") -> str:
    """Similar pairs as ``a,b,similarity`` in numeric (a, b) order, no header."""
    return write_sorted_csv(pairs.select(a, b, "similarity"), path, [a, b])


def write_predictions(preds: DataFrame, path: str) -> str:
    """Predictions as ``user_id,item_id,prediction`` in numeric order, no header."""
    return write_sorted_csv(preds.select("user_id", "item_id", "prediction"), path, ["user_id", "item_id"])


def write_table(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path
