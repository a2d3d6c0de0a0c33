"""Column helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where ``body`` uses it inside a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The runs of anything but ASCII white space; an empty array for null."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, ASCII_SPACE))


def shingle_hashes(tokens: Column, length: int) -> Column:
    """A 64-bit hash of each run of ``length`` words; a shorter text is one shingle, an empty one has none."""

    def hashed(parts: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(parts) - length, F.lit(0)))
        run = F.transform(starts, lambda i: F.xxhash64(*[F.get(parts, i + k) for k in range(length)]))
        return F.when(F.size(parts) > 0, run).otherwise(F.array().cast("array<bigint>"))

    return let(tokens, hashed)
