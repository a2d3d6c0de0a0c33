"""Hard negatives for contrastive training: rows of another label that score nearly as high as a true match.

A score is the inner product of two vectors in whole numbers.  Each row stores
its angles to a few reference rows.  By the triangle inequality the angle
between two rows is at least the difference and at most the sum of their angles
to any reference, which bounds their cosine and, times their lengths, their
score.  Rows are stored in order of label, nearest reference and angle to it, so
that a run of neighbouring rows has narrow bounds.  A run is scored only with the
anchors whose wanted range of scores overlaps the bounds.

Anchors are taken in groups of fixed size.  Each group is sent to all tasks, which
keep the best few rows for each anchor as they read; positives come first, and
their scores are the ranges in which negatives are wanted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize

ANCHORS_AT_ONCE = 16_384
REFERENCES = 16
RUN_ROWS = 512
LONGEST = 1 << 26  # products of shorter vectors are exact in double precision
SLACK = 2e-6  # on angles, which are stored in single precision
NONE = -(1 << 62)


@dataclass(frozen=True)
class _Wanted:
    """For each anchor, score ranges in which the best ``keep`` rows of the same or of any other label are wanted."""

    vectors: np.ndarray
    angles: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    anchor: np.ndarray  # of each range
    low: np.ndarray
    high: np.ndarray
    partner: np.ndarray  # the positive whose score set the range
    keep: int
    same_label: bool


def _rows(table: pa.Table, dimensions: int) -> tuple[np.ndarray, ...]:
    """(ids, labels, vectors, angles) of stored rows."""
    ids, labels = (np.asarray(table.column(c)) for c in ("id", "label"))
    vectors, angles = (np.asarray(table.column(c).combine_chunks().flatten(), np.float64) for c in ("vector", "angles"))
    return ids, labels, vectors.reshape(-1, dimensions), angles.reshape(len(ids), -1)


def score_bounds(angles: np.ndarray, lengths: np.ndarray, run_angles: np.ndarray, run_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(least, greatest) score that each anchor can have with any row of a run."""
    near, far = run_angles.min(axis=0) - SLACK, run_angles.max(axis=0) + SLACK
    apart = np.maximum(np.maximum(angles - SLACK - far, near - angles - SLACK), 0).max(axis=1, initial=0)
    together = np.minimum(angles + SLACK + far, np.pi).min(axis=1, initial=np.pi)
    ends = np.array([run_lengths.min(), run_lengths.max()])
    least = ((np.cos(together) * lengths)[:, None] * ends).min(axis=1)
    most = ((np.cos(apart) * lengths)[:, None] * ends).max(axis=1)
    return np.floor(least - 1e-9 * np.abs(least)) - 1, np.ceil(most + 1e-9 * np.abs(most)) + 1


def _best_rows(wanted: _Wanted, batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) of the best rows read for each range, smaller ids first among equals; ``NONE`` fills what is missing."""
    lengths = np.linalg.norm(wanted.vectors, axis=1)
    scores = np.full((len(wanted.anchor), wanted.keep), NONE, np.int64)
    ids = np.full_like(scores, np.iinfo(np.int64).max)
    for batch in batches:
        columns = _rows(pa.Table.from_batches([batch]), wanted.vectors.shape[1])
        for at in range(0, len(batch), RUN_ROWS):
            own_ids, labels, vectors, angles = (c[at : at + RUN_ROWS] for c in columns)
            least, most = score_bounds(wanted.angles, lengths, angles, np.linalg.norm(vectors, axis=1))
            open_to = np.maximum(wanted.low, scores[:, -1])
            asked = (most[wanted.anchor] >= open_to) & (least[wanted.anchor] <= wanted.high)
            if wanted.same_label:
                asked &= np.isin(wanted.labels, labels)[wanted.anchor]
            asked = np.flatnonzero(asked)
            if not len(asked):
                continue
            order = np.argsort(own_ids, kind="stable")
            own_ids, labels, vectors = own_ids[order], labels[order], vectors[order]
            anchors, which = np.unique(wanted.anchor[asked], return_inverse=True)
            found = (wanted.vectors[anchors] @ vectors.T).astype(np.int64)
            alike = wanted.labels[anchors][:, None] == labels
            fits = alike & (wanted.ids[anchors][:, None] != own_ids) if wanted.same_label else ~alike
            found = np.where(fits, found, NONE)[which]
            found[(found < wanted.low[asked][:, None]) | (found > wanted.high[asked][:, None])] = NONE
            # one number to order by: the score, then the place by id
            ranked = np.where(found > NONE, found * len(own_ids) - np.arange(len(own_ids)), NONE)
            if wanted.keep < ranked.shape[1]:
                best = np.argpartition(ranked, -wanted.keep, axis=1)[:, -wanted.keep :]
            else:
                best = np.broadcast_to(np.arange(ranked.shape[1]), ranked.shape)
            both = np.concatenate([scores[asked], np.take_along_axis(found, best, axis=1)], axis=1)
            both_ids = np.concatenate([ids[asked], own_ids[best]], axis=1)
            first = np.lexsort((both_ids, -both), axis=1)[:, : wanted.keep]
            scores[asked], ids[asked] = np.take_along_axis(both, first, axis=1), np.take_along_axis(both_ids, first, axis=1)
    return scores, ids


def _search(rows: DataFrame, wanted: _Wanted) -> DataFrame:
    """(anchor, anchor_id, partner, high, rank, id, score): the best ``keep`` rows of the table for each range."""
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        scores, ids = _best_rows(own, batches)
        at, nth = np.nonzero(scores > NONE)
        anchor = own.anchor[at]
        columns = (anchor, own.ids[anchor], own.partner[at], at, ids[at, nth], scores[at, nth])
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["anchor", "anchor_id", "partner", "range", "id", "score"])

    found = rows.mapInArrow(search, "anchor bigint, anchor_id bigint, partner bigint, range bigint, id bigint, score bigint")
    best_first = Window.partitionBy("range").orderBy(F.col("score").desc(), "id")
    best = materialize(found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= wanted.keep))
    shared.destroy()
    return best


def _angles_to(references: np.ndarray):
    @F.arrow_udf("array<float>")
    def angles(vectors: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
        lengths = np.linalg.norm(x, axis=1)
        cosines = x @ references.T / np.where(lengths > 0, lengths, 1)[:, None]
        found = np.arccos(np.clip(cosines, -1, 1)).astype(np.float32)
        return pa.ListArray.from_arrays(np.arange(0, found.size + 1, len(references), dtype=np.int32), found.ravel())

    return angles


def _measured(rows: DataFrame) -> DataFrame:
    """Stored rows with their angles to the references, neighbours together."""
    picked = rows.where(F.exists("vector", lambda x: x != 0)).orderBy(F.xxhash64("id"), "id").limit(REFERENCES).select("vector").collect()
    if not picked:  # nothing but zero vectors, if anything: every angle would do
        return materialize(rows.withColumn("angles", F.array(F.lit(0.0).cast("float"))))
    references = np.array([r["vector"] for r in picked], np.float64)
    references /= np.linalg.norm(references, axis=1)[:, None]
    measured = rows.withColumn("angles", _angles_to(references)(F.col("vector")))
    nearest = F.array_min("angles")
    order = ["label", F.array_position("angles", nearest), nearest, "id"]
    return materialize(measured.repartitionByRange(*order).sortWithinPartitions(*order))


def mine_hard_negatives(
    rows: DataFrame,
    anchors: Column,
    dimensions: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` marks the rows to search for.  An anchor's positives are the rows
    of its label with the highest scores, whole rows of the table considered.  For
    each positive, its negatives are the best rows of other labels that score at
    least ``least_percent`` of the positive's score and no more than it.  Ties go to
    the smaller id.  Components are multiplied by ``scale`` and rounded down first.

    Rows take no part if key, label, vector or a component is null, a component is
    not finite, the vector does not have ``dimensions`` components, or its scaled
    length is 2^26 or more.  Rows that repeat an id are rows of their own, but never
    positives of each other.  Fewer rows than asked for are returned as they are.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    short = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x) < float(LONGEST) ** 2
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) == dimensions) & finite
    clean = rows.where(usable).select(F.col(key).cast("bigint").alias("id"), F.xxhash64(label).alias("label"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    stored = _measured(clean.where(short))
    groups = -(-stored.where("anchor").count() // ANCHORS_AT_ONCE)
    found = None
    for group in range(groups):
        own = stored.where("anchor").where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups)) == group)
        ids, labels, vectors, angles = _rows(own.select("id", "label", "vector", "angles").toArrow(), dimensions)
        each, anywhere = np.arange(len(ids)), np.full(len(ids), 1 << 58)
        best = _search(stored, _Wanted(vectors, angles, ids, labels, each, -anywhere, anywhere, ids, positives, True)).toArrow()
        anchor, partner, high = (best[c].to_numpy() for c in ("anchor", "id", "score"))
        # the least whole score of the range; ranges below zero are empty
        low = -(-least_percent * high // 100)
        near = _search(stored, _Wanted(vectors, angles, ids, labels, anchor, low, high, partner, negatives, False))
        ranges = rows.sparkSession.createDataFrame(pa.table({"range": np.arange(len(high)), "positive_score": high}))
        near = near.join(F.broadcast(ranges), "range")
        found = near if found is None else found.unionByName(near)
    if found is None:
        return rows.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    return found.select("anchor_id", F.col("partner").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
