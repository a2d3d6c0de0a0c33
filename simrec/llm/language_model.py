"""Log probabilities of texts under a word-pair model kept in a log-frequency Bloom filter.

A word follows the one before it with probability

    (pairs + prior * share) / (uses of the word before + prior),

where ``pairs`` counts how often the two stand together in the training texts
and ``share`` is the word's own smoothed share of all words.  Each text ends
with an end mark, which is also what stands before its first word.

There are far more pairs than words, so their counts are kept in a Bloom filter.
A pair is entered once for each step of a rising scale that its count reaches,
and the scale is probed upwards until a probe misses.  Counts are rounded down,
so the probabilities of all words in one place never sum to more than 1 but
for the filter's false hits.  Words have exact counts.

Everything that a word's factors need lies in the part of the model that
belongs to the word: its own count, and the pairs that end in it.  A text's
score is therefore a sum over parts.  Parts are sized by the amount of training
text and broadcast one after another, so no worker ever holds more than one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import materialize
from .encoding import slices

PART_BYTES = 1 << 30  # training text behind one part of the model: about 0.25 GB in memory
SHELF_BYTES = 8 << 20  # training text behind one shelf, the share of a part that one task builds
SCORED_BYTES = 4 << 20  # text scored together, beside a part of the model
PRIOR = 100.0  # weight of a word's own share, in uses of the word before
ENTRY_BITS = 12  # filter size for each entry: one probe in about a hundred hits falsely
OWNER_BITS = 16  # low bits of a word's hash, repeated in the pairs that end in it

END = np.uint64(xxhash.xxh3_64_intdigest(b""))
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


def _count_scale() -> np.ndarray:
    """1, 2, 3, 4, 5, 7, 9, ...: each step 1.4 times the last, in whole numbers."""
    steps = [1]
    while steps[-1] < 1 << 50:
        steps.append(max(steps[-1] + 1, int(steps[-1] * 1.4)))
    return np.array(steps, np.int64)


SCALE = _count_scale()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX[1]
    return values ^ (values >> np.uint64(29))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words, each text's end mark included; the place after each text's end mark)."""
    # a space on either side leaves an empty string there: the first is dropped, the last is the end mark
    spaced = pc.binary_join_element_wise("", pc.ascii_lower(pc.fill_null(texts, "")), "", " ")
    lists = pc.ascii_split_whitespace(spaced)
    words = lists.flatten().dictionary_encode()
    distinct = words.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    kept = np.ones(len(words), bool)
    kept[offsets[:-1]] = False
    return hashes[words.indices.to_numpy()[kept]], offsets[1:] - np.arange(1, len(offsets))


def _before(words: np.ndarray) -> np.ndarray:
    """The word before each word; before the first of a text, the end mark of the last."""
    return np.concatenate([[END], words[:-1]]) if len(words) else words


def _pairs(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash of each pair of words that ends in the low bits of the second one's hash."""
    low = np.uint64((1 << OWNER_BITS) - 1)
    return (_mixed(before * _MIX[0] + words) & ~low) | (words & low)


def _shelf(hashes: np.ndarray, shelves: int) -> np.ndarray:
    return ((hashes >> np.uint64(OWNER_BITS)) % np.uint64(shelves)).astype(np.int64)


def _probe(pairs: np.ndarray, step: int, size: np.ndarray | np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """(place in a shelf of ``size`` 64-bit cells, the four bits of a cell) that stand for a pair at a step."""
    mixed = _mixed(pairs + np.uint64((step + 1) * int(_MIX[0]) % (1 << 64)))
    bits = np.zeros(len(pairs), np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
    return ((mixed >> np.uint64(24)) % size).astype(np.int64), bits


def _summed(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order with their total counts."""
    if not len(hashes):
        return hashes, counts
    order = np.argsort(hashes, kind="stable")
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    return hashes[first], np.add.reduceat(counts, first)


def _filter_cells(pairs: np.ndarray, counts: np.ndarray, entry_bits: int = ENTRY_BITS) -> np.ndarray:
    """The cells of a Bloom filter that holds every pair at each step that its count reaches."""
    steps = np.searchsorted(SCALE, counts, "right")
    size = max(1, math.ceil(int(steps.sum()) * entry_bits / 64))
    cells = np.zeros(size, np.uint64)
    for step in range(int(steps.max(initial=0))):
        at, bits = _probe(pairs[steps > step], step, np.uint64(size))
        np.bitwise_or.at(cells, at, bits)
    return cells


@dataclass(frozen=True)
class WordPairModel:
    """``table`` has a row for each (part, shelf); ``tokens`` and ``vocabulary`` count training words and end marks."""

    table: DataFrame
    parts: int
    shelves: int
    tokens: int
    vocabulary: int


_COUNTED = "part int, shelf int, paired boolean, hashes binary, counts binary"
_SHELVED = "part int, shelf int, tokens bigint, vocabulary bigint, words binary, word_counts binary, cells binary"


def _record(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    types = {"int": pa.int32(), "bigint": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields, strict=True)], [name for name, _ in fields])


def fit_word_pairs(docs: DataFrame, text: str = "text", part_bytes: int = PART_BYTES, entry_bits: int = ENTRY_BITS) -> WordPairModel:
    """Count words and word pairs over every whole text of ``docs``.

    Null and empty texts count as an end mark alone; repeated rows count again.
    Each task adds up its own counts before they are exchanged, and the exchange
    spreads the pairs that end in one frequent word over all shelves of its part.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = 1 << max(0, math.ceil(math.log2(max(1, size) / part_bytes)))
    if parts > 1 << OWNER_BITS:
        raise ValueError("more parts than word hashes tell apart; raise part_bytes")
    shelves = max(1, math.ceil(size / parts / SHELF_BYTES))

    def shelved(hashes: np.ndarray, paired: bool) -> list[tuple]:
        hashes, counts = np.unique(hashes, return_counts=True)
        place = (hashes & np.uint64(parts - 1)).astype(np.int64) * shelves + _shelf(hashes, shelves)
        order = np.argsort(place, kind="stable")
        places, first = np.unique(place[order], return_index=True)
        own = zip(np.split(hashes[order], first[1:]), np.split(counts[order].astype(np.uint32), first[1:]), strict=True)
        return [(int(p) // shelves, int(p) % shelves, paired, h.tobytes(), c.tobytes()) for p, (h, c) in zip(places, own, strict=True)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            for at, n in slices(texts):
                words, _ = word_hashes(texts.slice(at, n))
                yield _record(_COUNTED, shelved(words, False) + shelved(_pairs(_before(words), words), True))

    def shelve(counted: pa.Table) -> pa.Table:
        def total(paired: bool) -> tuple[np.ndarray, np.ndarray]:
            own = counted.filter(pc.equal(counted["paired"], paired))
            hashes = np.frombuffer(b"".join(own["hashes"].to_pylist()), np.uint64)
            return _summed(hashes, np.frombuffer(b"".join(own["counts"].to_pylist()), np.uint32).astype(np.int64))

        words, counts = total(False)
        cells = _filter_cells(*total(True), entry_bits)
        place = (counted["part"][0].as_py(), counted["shelf"][0].as_py())
        row = (*place, int(counts.sum()), len(words), words.tobytes(), counts.tobytes(), cells.tobytes())
        return pa.Table.from_batches([_record(_SHELVED, [row])])

    counted = docs.select(text).mapInArrow(count, _COUNTED)
    table = materialize(counted.groupBy("part", "shelf").applyInArrow(shelve, _SHELVED))
    tokens, vocabulary = table.agg(F.sum("tokens"), F.sum("vocabulary")).first()
    return WordPairModel(table, parts, shelves, tokens or 0, vocabulary or 0)


@dataclass(frozen=True)
class _Part:
    """One part of a model in memory: words in order with their counts, and the filter cells of all shelves in a row."""

    number: int
    words: np.ndarray
    counts: np.ndarray
    cells: np.ndarray
    starts: np.ndarray  # of each shelf's cells, and the end of the last

    @staticmethod
    def load(model: WordPairModel, number: int) -> _Part:
        words, counts, cells = [], [], [np.zeros(0, np.uint64)] * model.shelves
        for row in model.table.where(F.col("part") == number).toLocalIterator():
            words.append(np.frombuffer(row["words"], np.uint64))
            counts.append(np.frombuffer(row["word_counts"], np.int64))
            cells[row["shelf"]] = np.frombuffer(row["cells"], np.uint64)
        own, seen = _summed(np.concatenate([np.zeros(0, np.uint64), *words]), np.concatenate([np.zeros(0, np.int64), *counts]))
        return _Part(number, own, seen, np.concatenate(cells), np.cumsum([0, *map(len, cells)]))

    def word_counts(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], 0)

    def pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        """Counts rounded down to the scale, 0 for pairs that the filter does not hold."""
        reached = np.zeros(len(pairs), np.int64)
        shelf = _shelf(pairs, len(self.starts) - 1)
        start, size = self.starts[shelf], np.diff(self.starts)[shelf]
        asked = np.flatnonzero(size)
        for step in range(len(SCALE)):
            at, bits = _probe(pairs[asked], step, size[asked].astype(np.uint64))
            asked = asked[self.cells[start[asked] + at] & bits == bits]
            if not len(asked):
                break
            reached[asked] = step + 1
        return np.concatenate([[0], SCALE])[reached]


def score_texts(docs: DataFrame, model: WordPairModel, key: str = "doc_id", text: str = "text", prior: float = PRIOR) -> DataFrame:
    """(key, n_tokens, n_known, base_score, score) for every whole text.

    ``base_score`` sums log10 of each word's smoothed share, ``score`` is the
    log10 probability under word pairs.  The end mark counts as a word, so null
    and empty texts have one.  ``n_known`` counts words seen in training.  Each
    row has its own result, also where rows or keys repeat; other columns of
    ``docs`` are not touched.
    """
    log_total = math.log10(model.tokens + model.vocabulary + 1)
    own = np.uint64(model.parts - 1)
    kind = docs.select(F.col(key).alias("key")).schema["key"].dataType
    schema = T.StructType().add("key", kind).add("checksum", "long").add("n_tokens", "long").add("n_known", "long").add("base", "double").add("score", "double")
    keyed = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("checksum"), F.col(text).alias("text"))

    def scorer(shared):
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = shared.value
            for batch in batches:
                for at, n in slices(batch.column(2), SCORED_BYTES):
                    words, ends = word_hashes(batch.column(2).slice(at, n))
                    before = _before(words)
                    ended, led = (words & own) == part.number, (before & own) == part.number
                    # each distinct pair is probed once
                    pairs, place = np.unique(_pairs(before[ended], words[ended]), return_inverse=True)
                    seen = np.zeros((2, len(words)))
                    seen[0, ended] = part.word_counts(words[ended])
                    seen[1, led] = part.word_counts(before[led])
                    base = np.where(ended, np.log10(seen[0] + 1), 0)
                    likely = np.zeros(len(words))
                    likely[ended] = np.log10(part.pair_counts(pairs)[place] + prior * (seen[0, ended] + 1) / 10**log_total)
                    likely[led] -= np.log10(seen[1, led] + prior)
                    starts = np.concatenate([[0], ends[:-1]])
                    totals = [np.add.reduceat(x, starts) for x in (seen[0] > 0, base, likely)]
                    lengths = np.diff(np.concatenate([[0], ends]))
                    columns = [batch.column(0).slice(at, n), batch.column(1).slice(at, n), pa.array(lengths), pa.array(totals[0].astype(np.int64)), *map(pa.array, totals[1:])]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)

        return score

    scored = None
    for number in range(model.parts):
        shared = docs.sparkSession.sparkContext.broadcast(_Part.load(model, number))
        sums = materialize(keyed.mapInArrow(scorer(shared), schema))
        shared.destroy()
        scored = sums if scored is None else scored.unionByName(sums)
    # every part scored every row once, so rows that share key and text stand for as many as there are rows to a part
    rows = (F.count(F.lit(1)) / model.parts).cast("int")
    summed = scored.groupBy("key", "checksum", "n_tokens").agg(rows.alias("rows"), *[(F.sum(c) / rows).alias(c) for c in ("n_known", "base", "score")])
    each = summed.withColumn("nth", F.explode(F.sequence(F.lit(1), "rows")))
    base = F.col("base") - F.col("n_tokens") * log_total
    return each.select(F.col("key").alias(key), "n_tokens", F.col("n_known").cast("bigint").alias("n_known"), base.alias("base_score"), "score")
