"""Stages of the corpus pipeline on documents whose ids or languages are missing or repeated.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string"


def _text(seed: int, length: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(length))


def test_one_document_of_each_group_stays(spark):
    a, b, c, d = (_text(i) for i in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (3, c), (3, d), (None, d)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], DOCS).repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, a), (None, b), (3, c), (3, d)])


def test_mix_repeats_rows_not_ids(spark):
    rows = [(7 if i % 2 else None, f"{_text(i, 10)} {i}", "en", "ab"[i % 4 // 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    mixed = corpus_pipeline.mix_to_target_weights(spark, docs, "").collect()
    assert abs(len(mixed) - 200) <= 2
    assert max(Counter(r.text for r in mixed).values()) <= 3
    assert {r.doc_id for r in mixed} == {7, None}


def test_unlabelled_documents_stay(spark):
    rows = [(1, "warm bread every morning", None, "s"), (2, None, None, "s"), (3, "12 %%", None, "s"), (4, "", None, "s")]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert [r.doc_id for r in kept] == [1]


def test_only_leaking_documents_go(spark, tmp_path):
    a, b, c = (_text(i) for i in range(10, 13))
    spark.createDataFrame([(1, a)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"{b} {a}"), (None, b), (None, c), (5, a), (5, c), (6, c), (6, c), (7, None)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], DOCS).repartition(3)
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(None, b), (None, c), (5, c), (6, c), (6, c), (7, None)])


@pytest.mark.parametrize("filled", [True, False])
def test_all_stages(spark, tmp_path, filled):
    item = _text(20)
    texts = [_text(30 + i, 20 + i) for i in range(40)]
    rows = [*enumerate(texts), (40, texts[3]), (41, f"{texts[4]} {item}"), (42, None), (43, ""), (None, _text(99))]
    docs = spark.createDataFrame([(i, t, "en", "s", "clash") for i, t in rows if filled], DOCS + ", _place string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    index = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in index} == ({*range(40), None} if filled else set())
