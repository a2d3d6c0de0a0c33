"""Stretches of a text in which the same words repeat over and over, without a gap.

A run is a stretch of words with a smallest period q, at least two periods
long, that cannot be made longer on either side without breaking the period.

Runs come from the suffix automaton of the words.  In its tree of suffix links,
the path from a prefix to the root holds all suffixes of that prefix.  Every
node remembers where it last ended, so reading the next word recolours one
path.  Where a part of the path that ended q words earlier holds a suffix of at
least q words, these words and the q before them form a square, and the longest
such suffix reaches back to the start of the run.

The tree is known before the words are read again, so the parts of equal colour
lie on fixed heavy paths, each with a stack of parts, and a word costs a
logarithmic number of steps on average however long and repetitive the text is.

Most texts have no runs.  A run of ``LEAST_WORDS`` words repeats some six words
at every place in it, so only stretches made up of six-word passages that stand
more than once in their text are searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .encoding import slices

LEAST_WORDS = 12
PASSAGE = LEAST_WORDS // 2  # a run of at least 12 words and two periods repeats at least 6 of them

RUNS = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """(suffix link of each state, length of its longest suffix, state of each prefix); state 0 is the root."""
    follow: list[dict[int, int]] = [{}]
    link, longest, prefixes = [-1], [0], []
    last = 0
    for n, word in enumerate(words, 1):
        state = len(link)
        follow.append({})
        link.append(0)
        longest.append(n)
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at >= 0:
            known = follow[at][word]
            if longest[known] > longest[at] + 1:
                copy = len(link)
                follow.append(follow[known].copy())
                link.append(link[known])
                longest.append(longest[at] + 1)
                link[known] = copy
                while at >= 0 and follow[at].get(word) == known:
                    follow[at][word] = copy
                    at = link[at]
                known = copy
            link[state] = known
        prefixes.append(state)
        last = state
    return link, longest, prefixes


def _heavy_paths(link: list[int], longest: list[int]) -> list[int]:
    """The top state of the heavy path that each state lies on."""
    order = np.argsort(longest, kind="stable").tolist()
    size, heavy = [1] * len(link), [0] * len(link)
    for state in reversed(order[1:]):
        parent = link[state]
        size[parent] += size[state]
        if not heavy[parent] or size[state] > size[heavy[parent]]:
            heavy[parent] = state
    top = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words``, shorter ones than ``LEAST_WORDS`` included, in order."""
    link, longest, prefixes = _suffix_automaton(words)
    top = _heavy_paths(link, longest)
    # parts of equal colour of each heavy path, the nearest to the root last: (length at their lower end, last end)
    parts: list[list[tuple[int, int]] | None] = [None] * len(link)
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        below = -1  # colour of the part that the path came from
        while state > 0:
            head, length = top[state], longest[state]
            own = parts[head]
            if own is None:
                parts[head] = [(length, end)]
            else:
                covered, first = 0, -1
                while own and covered < length:
                    low, seen = own[-1]
                    if low <= length:
                        own.pop()
                    covered = low if low < length else length
                    if first < 0:
                        first = seen
                    # a part that goes on further down was counted there
                    if end - seen <= covered and seen != below:
                        ends[seen - covered + 1, end - seen] = end
                below = first
                own.append((length, end))
            state = link[head]
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items())


def _repeated_stretches(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of at least ``LEAST_WORDS`` words in which all passages repeat within their text."""
    count = len(codes) - PASSAGE + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    passages = text[:count].astype(np.uint64)
    for at in range(PASSAGE):
        passages = (passages ^ (passages >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[at : at + count].astype(np.uint64)
    whole = np.flatnonzero(text[:count] == text[PASSAGE - 1 :])
    order = whole[np.argsort(passages[whole], kind="stable")]
    same = passages[order][1:] == passages[order][:-1]
    repeated = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    edges = np.bincount(repeated, minlength=len(codes) + 1) - np.bincount(repeated + PASSAGE, minlength=len(codes) + 1)
    inside = np.cumsum(edges[:-1]) > 0
    change = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    # stretches of neighbouring texts may touch
    new_text = np.flatnonzero((text[1:] != text[:-1]) & inside[1:] & inside[:-1]) + 1
    starts, ends = np.sort(np.concatenate([np.flatnonzero(change > 0), new_text])), np.sort(np.concatenate([np.flatnonzero(change < 0), new_text]))
    long = ends - starts >= LEAST_WORDS
    return starts[long], ends[long]


def _search(texts: pa.Array) -> pa.Array:
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    kept = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))[kept]
    words = words.filter(pa.array(kept))
    codes = words.dictionary_encode().indices.to_numpy()
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    found, dropped = [], np.zeros(len(words) + 1, np.int64)
    for start, end in zip(*_repeated_stretches(codes, text), strict=True):
        for offset, length, period in runs_of(codes[start:end].tolist()):
            if length >= LEAST_WORDS:
                at = int(start) + offset
                found.append((int(text[start]), at - int(first[text[start]]), length, period))
                dropped[at + period] += 1
                dropped[at + length] -= 1
    stay = np.cumsum(dropped[:-1]) == 0
    lengths = np.concatenate([[0], np.cumsum(stay)])[first].astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(lengths), words.filter(pa.array(stay))), " ")
    own = np.array(found, np.int64).reshape(-1, 4)
    runs = pa.StructArray.from_arrays([pa.array(c) for c in own.T[1:]], fields=list(_RUN))
    places = np.searchsorted(own[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(places), runs), collapsed], ["runs", "collapsed"])


def find_runs(text: Column) -> Column:
    """The runs of at least 12 words in each whole text, and the text with every run cut to its first period.

    A run is (start, length, period) in words, counted from 0, by start and
    period.  Words are runs of anything but ASCII white space.  ``collapsed`` joins
    the words that stay by single spaces; a word inside several runs stays only if it
    lies in the first period of each.  Null, empty and blank texts have no runs and
    an empty ``collapsed``.  Equal texts have equal results.
    """

    @F.arrow_udf(RUNS)
    def search(texts: pa.Array) -> pa.Array:
        parts = [_search(texts.slice(at, n)) for at, n in slices(texts)]
        return pa.concat_arrays(parts) if parts else _search(texts)

    return search(text)


def with_run_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its longest run and checksums of all its runs and of the collapsed text.

    (key, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256); the four figures of the longest run are null where there is
    none.  Of equally long runs the first counts, then the one of smaller period.
    """
    found = docs.select(F.col(key), find_runs(F.col(text)).alias("_found")).select(key, "_found.runs", "_found.collapsed")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("_longest", longest).select(
        key,
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("_longest.before")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.shorter")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.shorter")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
