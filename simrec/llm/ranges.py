"""Cutting rows into key ranges of equal weight by counting, without sorting them.

This is the splitter search of a histogram sort.  Keys are fixed-length
strings of hexadecimal digits.  Each round counts the exact weight below
candidate boundaries, which are key prefixes, over all rows; only the ranges
that still hold a wanted boundary are probed again with longer prefixes.  Once
the boundaries are known, every row knows its range, and one exchange puts the
rows where they belong.  The counts also give the rows before each range, so
rows can be numbered without a further pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import let

PROBES = 1 << 16  # candidate boundaries counted in a round


@dataclass(frozen=True)
class Ranges:
    """Range i holds the keys from starts[i] (inclusive, "" for the first) to starts[i + 1]."""

    starts: list[str]
    rows_before: list[int]
    weight_before: list[int]

    def index(self, key: Column) -> Column:
        """The range of a key, found by halving the distance to it."""
        bounds = F.array(*[F.lit(s) for s in self.starts])
        strides = F.array(*[F.lit(1 << k) for k in reversed(range(len(self.starts).bit_length()))])
        return let(key, lambda k: F.aggregate(strides, F.lit(0), lambda at, by: F.when(F.get(bounds, at + by) <= k, at + by).otherwise(at)))


def hex_key(value: Column) -> Column:
    """16 hexadecimal digits that sort like the signed 64-bit ``value``, null first like the smallest value."""
    lowest = F.lit(-(1 << 63)).cast("bigint")
    return F.lpad(F.hex(F.coalesce(value, lowest).bitwiseXOR(lowest)), 16, "0")


def equal_weight_ranges(keyed: DataFrame, parts: int, tolerance: float) -> Ranges:
    """Find ``parts`` ranges of ``keyed`` (key string, weight long) with nearly equal weight.

    Each boundary lies within ``tolerance`` (a share of an even part) of its
    exact place, unless rows that share one whole key straddle it; then it is
    the nearer side of that key.  Boundaries that coincide leave fewer ranges.
    """
    total, length, low, high = keyed.agg(F.sum("weight"), F.max(F.length("key")), F.min("key"), F.max("key")).first()
    if not total or parts < 2:
        return Ranges([""], [0], [0])
    shared = next((i for i in range(length) if low[i] != high[i]), length)
    open_goals = {low[:shared]: [(0, 0, total * i / parts) for i in range(1, parts)]}  # prefix -> (weight, rows below it, goal)
    slack = tolerance * total / parts
    found = {"": (0, 0)}
    while open_goals and shared < length:
        more = 1
        while more < 4 and len(open_goals) * 16 ** (more + 1) <= PROBES:
            more += 1
        longer = min(length, shared + more)
        probed = keyed.where(F.substring("key", 1, shared).isin(list(open_goals))) if shared else keyed
        counts = probed.groupBy(F.substring("key", 1, longer).alias("prefix")).agg(F.sum("weight").alias("w"), F.count(F.lit(1)).alias("n"))
        children: dict[str, list] = {}
        for prefix, w, n in sorted(tuple(r) for r in counts.collect()):
            children.setdefault(prefix[:shared], []).append((prefix, w, n))
        deeper: dict[str, list] = {}
        for parent, goals in open_goals.items():
            weight, rows, _ = goals[0]
            waiting = [goal for _, _, goal in goals]
            own = children[parent]
            for i, (prefix, w, n) in enumerate(own):
                last = i == len(own) - 1
                while waiting and (waiting[0] <= weight + w or last):
                    goal = waiting.pop(0)
                    after = own[i + 1][0] if not last else None
                    ends = [(abs(goal - weight), prefix, weight, rows)]
                    if after is not None:
                        ends.append((abs(goal - weight - w), after, weight + w, rows + n))
                    miss, start, below, rows_below = min(ends)
                    if miss <= slack or longer == length:
                        found[start] = (below, rows_below)
                    else:
                        deeper.setdefault(prefix, []).append((weight, rows, goal))
                weight, rows = weight + w, rows + n
        open_goals, shared = deeper, longer
    starts = sorted(found)
    if len(starts) > 1 and not found[starts[1]][1]:
        starts = [""] + starts[2:]  # nothing lies below the first boundary
    return Ranges(starts, [found[s][1] for s in starts], [found[s][0] for s in starts])
