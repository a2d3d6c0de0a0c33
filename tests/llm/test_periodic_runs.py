"""Periodic runs against a check of every period.  All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from simrec.llm import periodic_runs as pr

DOCS = "doc_id long, text string, runs string"


def _all_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i - start >= period:
                    found.setdefault((start, i + period - start), period)  # the smallest period of a stretch comes first
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _made_up(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    words = []
    while len(words) < n:
        part = [draw.choice("abcdefgh") for _ in range(draw.randint(1, 30))]
        words += part * draw.choice([1, 1, 2, 3, 7]) + part[: draw.randint(0, len(part))]
    return words


def test_runs_of_small_alphabets():
    draw = random.Random(1)
    for _ in range(400):
        words = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randint(0, 40))]
        assert pr.runs_of(words) == _all_runs(words), words


def test_long_repetitive_texts_take_few_steps():
    fibonacci, last = [0, 1], [0]
    while len(fibonacci) < 20_000:
        fibonacci, last = fibonacci + last, fibonacci
    assert pr.runs_of([7] * 50_000) == [(0, 50_000, 1)]
    assert len(pr.runs_of(fibonacci)) < len(fibonacci)


def test_texts(spark):
    texts = [None, "", " \n ", "once", "go " * 30_000, "Go go " * 6, " a\x85b\tc " * 4, *(" ".join(_made_up(i, 5 + 40 * i)) for i in range(12))]
    texts += [" ".join(str(i) for i in range(500)), "x y z " * 4 + "x y", texts[-1]]
    rows = [*((i, t, "clash") for i, t in enumerate(texts)), (8, texts[8], "clash"), (None, texts[9], "clash")]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    got = docs.select("doc_id", "text", pr.find_runs(F.col("text")).alias("found")).collect()
    digests = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli, r.runs_sha256, r.collapsed_sha256) for r in pr.with_run_digests(docs).collect()}
    assert len(got) == len(rows)
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else [r for r in _all_runs(words) if r[1] >= 12]
        assert [tuple(r) for r in row.found.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        figures = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        sums = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{a},{b},{c}\n" for a, b, c in runs), row.found.collapsed)]
        assert (row.doc_id, len(runs), *figures, *sums) in digests


def test_empty_table(spark):
    assert pr.with_run_digests(spark.createDataFrame([], DOCS)).count() == 0
