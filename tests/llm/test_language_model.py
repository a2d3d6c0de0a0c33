"""The word-pair model against counts in plain dictionaries.  All texts are made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from simrec.llm import language_model as lm

DOCS = "doc_id long, text string, score string"
END = None


def _words(text: str | None) -> list:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), END]


def _expected(training: list, text: str | None, prior: float) -> tuple:
    words, pairs = Counter(), Counter()
    for known in map(_words, training):
        words.update(known)
        pairs.update(zip([END, *known[:-1]], known, strict=True))
    total, own = words.total() + len(words) + 1, _words(text)
    base = sum(math.log10((words[w] + 1) / total) for w in own)
    score = 0.0
    for before, word in zip([END, *own[:-1]], own, strict=True):
        seen = max([0, *(int(s) for s in lm.SCALE if s <= pairs[before, word])])
        score += math.log10((seen + prior * (words[word] + 1) / total) / (words[before] + prior))
    return len(own), sum(words[w] > 0 for w in own), base, score


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    known = ["river", "Bridge", "stone", "old", "bread", "naïve", "über", "x y", "end\x85"]
    long = [" ".join(draw.choice(known) for _ in range(n)) for n in (1, 5, 40, 3000, 40_000)]
    return [None, "", " \n\t ", "River river\vRIVER\x00 stone", "  stone  ", *long, long[2], long[2]]


@pytest.mark.parametrize("part_bytes", [lm.PART_BYTES, 100_000])
def test_scores_equal_plain_counts(spark, texts, part_bytes):
    learned, unseen = texts[:10], "a stone bridge, unseen words"
    model = lm.fit_word_pairs(spark.createDataFrame([(i, t, "clash") for i, t in enumerate(learned)], DOCS), part_bytes=part_bytes, entry_bits=2000)
    assert (model.parts > 1) == (part_bytes < lm.PART_BYTES)
    asked = [*enumerate([*texts, unseen]), (3, texts[3]), (3, texts[3]), (None, unseen), (None, None)]
    got = lm.score_texts(spark.createDataFrame([(i, t, "clash") for i, t in asked], DOCS).repartition(3), model)
    order = lambda row: (row[0] is None, row[0] or 0, row[1:])
    rows = sorted(map(tuple, got.collect()), key=order)
    want = sorted(((i, *_expected(learned, t, lm.PRIOR)) for i, t in asked), key=order)
    assert len(rows) == len(want)
    for own, other in zip(rows, want, strict=True):
        assert own[:3] == other[:3]
        assert own[3:] == pytest.approx(other[3:], rel=1e-9)


def test_filter_returns_rounded_counts_and_few_false_hits():
    draw = random.Random(6)
    counts = {draw.getrandbits(64): min(int(draw.paretovariate(0.7)), 1 << 40) for _ in range(20_000)}
    pairs, seen = (np.array(list(x), t) for x, t in ((counts, np.uint64), (counts.values(), np.int64)))
    cells = lm._filter_cells(pairs, seen)
    part = lm._Part(0, pairs[:0], seen[:0], cells, np.array([0, len(cells)]))
    rounded = lm.SCALE[np.searchsorted(lm.SCALE, seen, "right") - 1]
    found = part.pair_counts(pairs)
    assert (found >= rounded).all() and (found > rounded).mean() < 0.03
    others = np.array([draw.getrandbits(64) for _ in range(20_000)], np.uint64)
    assert (part.pair_counts(others) > 0).mean() < 0.03


def test_empty_tables(spark, texts):
    nothing = spark.createDataFrame([], DOCS)
    model = lm.fit_word_pairs(nothing)
    assert (model.tokens, model.vocabulary) == (0, 0)
    assert lm.score_texts(nothing, model).count() == 0
    row = lm.score_texts(spark.createDataFrame([(1, "a b", "")], DOCS), model).first()
    assert tuple(row) == (1, 3, 0, 0.0, 0.0)
