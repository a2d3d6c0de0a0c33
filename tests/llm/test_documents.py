"""Document operators against brute force, exact round trips and held-out accuracy, odd rows included.

All texts are made up for these tests.
"""

from __future__ import annotations

import bisect
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from simrec.llm import decontamination, encoding, language, mixing, queries, ranges, sharding, simhash, token_counts, token_files, toxicity, url_filter
from simrec.llm.columns import words
from simrec.llm.order_minhash import likeness, order_minhash

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, source string, size string"
ENGLISH = "the river runs past old stone houses while children play near bridges and merchants sell warm bread every morning".split()
GERMAN = "der fluss fließt an alten häusern vorbei während kinder spielen und händler jeden morgen warmes brot verkaufen".split()


def _texts(seed: int, n: int, words=ENGLISH, length=60) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choice(words) for _ in range(length)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, very long and repeated texts, null and repeated ids, and a column that clashes with a result."""
    texts = [None, "", " \n ", "word", "a  b   c ", "x\ty \n z", "naïve café, 東京 12 %%%", "go " * 30_000, *_texts(1, 12), *_texts(1, 4)]
    rows = [(i, t, [None, "a", "b"][i % 3], "clash") for i, t in enumerate(texts)]
    rows += [rows[5], rows[9], (None, "no id here at all", "a", "clash")]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_token_files_hold_every_text(spark, odd, empty, tmp_path):
    folder = str(tmp_path / "ids")
    manifest = token_files.write_token_files(odd, folder, TOKENIZER, 2)
    got = token_files.read_token_files(manifest, folder).orderBy("start").collect()
    reference = Tokenizer.from_file(TOKENIZER)
    ids = {(r.doc_id, r.text): [*reference.encode(r.text or "", add_special_tokens=False).ids, 2] for r in odd.collect()}
    want = sorted((k[0] if k[0] is not None else -1, len(v), zlib.crc32(np.array(v, "<u4").tobytes())) for k, v in ids.items())
    assert sorted({(r.doc_id if r.doc_id is not None else -1, r.n_tokens, r.ids_crc32) for r in got}) == want
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda x: (x is not None, x))
    nothing = token_files.write_token_files(empty, folder, TOKENIZER, 2)
    assert token_files.read_token_files(nothing, folder).count() == 0


def test_texts_with_white_space_of_all_kinds_are_encoded_whole():
    draw = random.Random(12)
    parts = ["price", "total", "über", "7", ".", " ", " ", " ", "  ", "\n", "\t", "\xa0", "\u2003", "\u3000", "\x85", "\x1c", "\x00"]
    texts = ["price \xa0 \xa0 \xa0 total", "a\n \n b", "end \n ", "   x", *("".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(4000))]
    flat, lengths = encoding.PieceEncoder(TOKENIZER).encode(pa.array(texts))
    reference = Tokenizer.from_file(TOKENIZER)
    for text, ids in zip(texts, np.split(flat, np.cumsum(lengths)[:-1]), strict=True):
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids, repr(text)


def test_edited_counts_equal_a_new_encoding(spark):
    draw = random.Random(3)
    rows = [(i, t + "\n\n  end. ") for i, t in enumerate(_texts(2, 20, length=400))] + [(90, None), (91, ""), (92, "abc")]
    edited = []
    for i, t in rows:
        places = sorted(draw.sample(range(len(t or "") + 1), min(6, len(t or "")) // 2 * 2))
        edits = [(a, b, draw.choice(["", " ", "new words", "x  ", "\n"])) for a, b in zip(places[::2], places[1::2], strict=True)]
        edited.append((i, t, edits or None))
    docs = spark.createDataFrame(edited, "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>")
    done = token_counts.apply_edits(token_counts.with_count_trees(docs, TOKENIZER), TOKENIZER).collect()
    reference = Tokenizer.from_file(TOKENIZER)
    for r in done:
        text = r.text or ""
        for e in reversed(r.edits or []):
            text = text[: e.start] + e.text + text[e.end :]
        assert r.edited.text == text
        assert r.edited.n_tokens == len(reference.encode(text).ids)
        assert r.edited.tree.sums[1] == r.edited.n_tokens


def test_a_text_full_of_numbers_is_masked_in_one_pass(spark):
    text = " ".join(f"call {10_000_000 + i} or a{i}@example.org" for i in range(50_000))  # made-up numbers and addresses
    docs = spark.createDataFrame([(1, text), (2, None), (3, "x" * 1_000_000), (4, "none")], "doc_id long, text string")
    marked = token_counts.find_edits(docs, queries.PERSONAL, "[masked]")
    done = {r.doc_id: r for r in token_counts.apply_edits(token_counts.with_count_trees(marked, TOKENIZER), TOKENIZER).collect()}
    masked = "call [masked] or [masked] " * 50_000
    assert done[1].edited.text == masked[:-1] and len(done[1].edits) == 100_000
    assert done[1].edited.n_tokens == len(Tokenizer.from_file(TOKENIZER).encode(masked[:-1]).ids)
    assert [len(done[i].edits) for i in (2, 3, 4)] == [0, 0, 0] and done[2].edited.text == ""


def test_near_duplicate_groups_equal_all_pairs(spark, odd, empty):
    base = _texts(4, 30, length=300)
    near = [t.replace("river", "stream", 1) for t in base[:10] for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate([*base, *near], 100)), "doc_id long, text string").unionByName(odd.select("doc_id", "text"))
    got = simhash.near_duplicate_groups(docs).collect()
    prints = sorted({int(r.fingerprint, 16) for r in got})
    group = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (a ^ b).bit_count() <= 4)
    smallest = {}
    for r in got:
        if r.doc_id is not None:
            g = group[int(r.fingerprint, 16)]
            smallest[g] = min(smallest.get(g, r.doc_id), r.doc_id)
    assert len(got) == docs.count()
    assert all(r.component_id == smallest.get(group[int(r.fingerprint, 16)]) for r in got)
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_leaks_are_found_and_clean_texts_left(spark, odd, empty):
    items = _texts(5, 8, length=30)
    clean = _texts(6, 20, length=80)
    held = [(i, f"{clean[i]} {item.upper()}! {clean[i + 1]}") for i, item in enumerate(items)]
    docs = spark.createDataFrame([*held, *enumerate(clean, 100)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, ""), (52, "two words")], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(8)}
    assert decontamination.drop_leaks(docs, found).count() == 20
    assert decontamination.find_leaks(odd, benchmark).count() == 0
    assert decontamination.find_leaks(empty, benchmark).count() == 0


def test_leaks_equal_a_comparison_of_all_windows(spark):
    draw = random.Random(13)
    vocabulary = ["".join(draw.choice("abcdefghij") for _ in range(4)) for _ in range(400)]
    items = [draw.choices(vocabulary, k=n) for n in (104, 104, 60, 9, 3)]
    docs = []
    for n in range(60):
        item = draw.choice(items)
        cut, middle = draw.randint(0, len(item) // 4), len(item) // 2
        passage = [item, item[cut:], item[middle:] + item[:middle], [w if draw.random() > 0.01 else "new" for w in item]][n % 4]
        docs.append(draw.choices(vocabulary, k=draw.choice([0, 5, 50])) + passage + draw.choices(vocabulary, k=draw.choice([0, 70])))

    def shingles(words):
        return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))]

    def most_alike(doc, item):
        own, wanted = shingles(doc), shingles(item)
        windows = (own[i : i + len(wanted)] for i in range(len(own)))
        return max((n := (Counter(w) & Counter(wanted)).total()) / (len(w) + len(wanted) - n) for w in windows)

    want = {(d, i): most_alike(doc, item) for d, doc in enumerate(docs) for i, item in enumerate(items)}
    tables = [spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_leaks(*tables).collect()}
    leaks = {k: v for k, v in want.items() if v >= 0.8}
    assert found.keys() <= leaks.keys() and len(found) >= 0.97 * len(leaks) > 20
    assert sum(found[k] == pytest.approx(leaks[k]) for k in found) >= 0.97 * len(found)


def test_more_languages_than_a_byte_holds():
    scores = np.zeros((3, 200), np.float32)
    scores[:, 170] = 5
    assert language.best_paths(scores, np.array([0, 3]), 1.0).tolist() == [170] * 3


def test_words_before_a_final_line_separator(spark):
    texts = ["a b \x85", "\u2028 a", " a \n", "", None, " \t"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(words(F.col("text")).alias("w")).collect()
    assert [r.w for r in rows] == [["a", "b", "\x85"], ["\u2028", "a"], ["a"], [], [], []]


def test_mix_meets_its_targets(spark, odd, empty):
    rows = [(i, "w " * (1 + i % 7), "abc"[0 if i < 30 else 1 + i % 2], "x") for i in range(2000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS), (5, 2, 1)).collect()
    total = sum(r.size for r in mixed)
    targets = {r.source: r.target for r in mixed}
    sizes = {r.source: r.source_size for r in mixed}
    assert targets["a"] == 3 * sizes["a"]  # capped, and the others share the rest two to one
    assert targets["b"] == pytest.approx(min(3 * sizes["b"], 2 * (total - targets["a"]) / 3))
    for source, target in targets.items():
        assert sum(r.size * r.times for r in mixed if r.source == source) == pytest.approx(target, abs=14)
    assert mixing.mix_sources(odd, (5, 2, 1)).count() == odd.count()
    assert mixing.mix_sources(empty, (5, 2, 1)).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, odd, empty):
    texts = [t for t in _texts(7, 3000, length=20) for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_by_bytes(docs, 4).collect()
    by_shard = [[r for r in rows if r.shard == s] for s in range(4)]
    even = sum(r.size for r in rows) / 4
    assert all(abs(sum(r.size for r in own) - even) < 0.03 * even for own in by_shard)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard)
    assert len({(r.text, r.shard) for r in rows}) <= len(set(texts)) + 3
    assert sharding.shard_by_bytes(odd, 4).count() == odd.count()
    assert sharding.shard_by_bytes(empty, 4).count() == 0


def test_keys_find_their_range(spark):
    draw = random.Random(16)
    keys = [f"{draw.getrandbits(16):04x}" for _ in range(500)]
    for n in (1, 2, 3, 8, 9, 100):
        starts = ["", *sorted(set(keys[:n]))[1:]]
        found = ranges.Ranges(starts, [0] * len(starts), [0] * len(starts)).index(F.col("key"))
        got = spark.createDataFrame([(k,) for k in keys], "key string").select("key", found.alias("at")).collect()
        assert all(r["at"] == bisect.bisect_right(starts, r.key) - 1 for r in got)


def test_languages_of_whole_and_mixed_texts(spark, odd):
    labelled = [(i, t, "en") for i, t in enumerate(_texts(8, 30))] + [(100 + i, t, "de") for i, t in enumerate(_texts(9, 30, GERMAN))]
    model = language.fit_languages(spark.createDataFrame([*labelled, (999, None, "en"), (998, "x", None)], "doc_id long, text string, lang string"))
    mixed = " ".join(ENGLISH * 2 + GERMAN)
    rows = [(1, " ".join(GERMAN), "en"), (2, mixed, "x"), (3, None, "x"), (4, "12 %%", "x"), (5, "東京", "x")]
    got = {r.doc_id: r.language for r in language.detect_languages(spark.createDataFrame(rows, "doc_id long, text string, language string"), model).collect()}
    assert got[1].lang == "de" and got[2].lang == "en" and [s.lang for s in got[2].spans] == ["en", "de"]
    assert got[3].lang == got[4].lang == "und" and got[5].lang in ("de", "en")
    assert language.detect_languages(odd, model).count() == odd.count()


@pytest.mark.parametrize("pieces", [1, 4])
def test_shards_stay_even_where_rows_are_larger_than_the_tolerance(spark, pieces):
    rows = [(i, f"{i} " + "x" * (i * 37 % 400)) for i in range(400)]
    sharded = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 8, pieces_per_shard=pieces)
    loads = [r.bytes for r in sharded.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(loads) == 8 and max(loads) - min(loads) <= 2 * 405


def test_toxicity_on_held_out_texts(spark, odd):
    # "grumbold" and its forms are invented insults
    draw = random.Random(10)
    rows = []
    for i, t in enumerate(_texts(11, 900)):
        toxic = i % 3 == 0
        words = t.split()
        if toxic:
            words[draw.randrange(60)] = "grumbold" + draw.choice(["", "s", "ish", "er"])
        rows.append((i, " ".join(words), "en", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 600"), docs.where("doc_id < 600").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs.where("doc_id >= 600"), model).collect()
    assert np.mean([(r.toxicity >= toxicity.THRESHOLD) == (r.toxic == 1) for r in scored]) > 0.95
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score_toxicity(odd, model).collect())


def test_toxicity_cuts_follow_the_mix_of_all_labels(spark):
    # "grumbold" is an invented insult; "snarfle" stands in half of the toxic texts, but in far more clean ones
    rows = []
    for i, t in enumerate(_texts(14, 4200, length=20)):
        toxic = i < 200
        sign = ("grumbold" if i % 2 else "snarfle") if toxic else ("snarfle" if i % 7 == 0 else "plain")
        rows.append((i, f"{t} {sign}", "en", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"), sample_per_label=200)
    called = {r.doc_id for r in toxicity.score_toxicity(docs, model).collect() if r.toxicity >= toxicity.THRESHOLD}
    assert len([i for i in called if i >= 200]) < 60
    assert len([i for i in called if i < 200 and i % 2]) > 90


def test_toxic_words_are_learned_from_very_long_texts(spark):
    # "grumbold" is an invented insult; every toxic text is over 100,000 bytes long
    rows = [(i, f"{t} {'grumbold ' * (i % 4 == 0)}{t}", i % 4 == 0) for i, t in enumerate(_texts(16, 48, length=10_000))]
    rows = [(i, t, "en", int(toxic)) for i, t, toxic in rows]
    short = [(100 + i, f"{t} {'grumbold' * (i % 2)}", "en", None) for i, t in enumerate(_texts(17, 40))]
    docs = spark.createDataFrame(rows + short, "doc_id long, text string, lang string, toxic int").repartition(4)
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"))
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs.where("toxic is null"), model).collect()}
    assert min(s for i, s in scores.items() if i % 2) > max(s for i, s in scores.items() if i % 2 == 0)


def test_training_texts_stay_whole_within_their_bytes(spark):
    drawn = spark.createDataFrame([(i, label, 10) for i in range(9) for label in (0, 1)] + [(9, 1, 10**6)], "order long, label int, bytes int")
    kept = toxicity._whole_texts(drawn, 35).groupBy("label").agg(F.max("order").alias("last"), F.count("*").alias("n"))
    assert {tuple(r) for r in kept.collect()} == {(0, 3, 4), (1, 3, 4)}


def test_fingerprints_follow_order_and_edits(spark, odd):
    text = _texts(12, 1, [f"w{i}" for i in range(5000)], 800)[0]
    words = text.split()
    half = " ".join(words[:400] + ["other"] * 400)
    turned = " ".join(words[400:] + words[:400])
    other = _texts(13, 1, [f"v{i}" for i in range(5000)], 800)[0]
    df = spark.createDataFrame([(text, x) for x in (text, " ".join(words[:780]), half, turned, other)], "a string, b string")
    same, little, much, moved, none = (r[0] for r in df.select(likeness(order_minhash(df.a), order_minhash(df.b))).collect())
    assert same == 1 and same > little > much > none == 0 and moved < little
    assert odd.select(order_minhash(odd.text).alias("f")).where("f is null").count() == 0


def test_equal_short_texts_have_equal_fingerprints(spark):
    df = spark.createDataFrame([(t,) for t in _texts(15, 50, length=4)], "text string")
    assert {r[0] for r in df.select(likeness(order_minhash(df.text), order_minhash(df.text))).collect()} == {1.0}


def test_url_rules_reach_aliases(spark):
    pages = [
        (1, "http://a.bad.com/x", ""), (2, "https://mirror.org/y", '<link rel="canonical" href="http://a.bad.com/x">'),
        (3, "https://www.mirror.org/y/?utm_source=1", ""), (4, "http://good.com/", ""), (5, None, None), (6, "no address", "x"), (7, "HTTP://SUB.Ok.com/en/a", '<link rel=canonical href="http://a.bad.com/x">'),
    ]
    rules = spark.createDataFrame([("block", "bad.com", "/"), ("allow", "ok.com", "/en/")], "action string, host string, path string")
    for kept, want in (([1, 2, 3, 4, 5, 6], {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow"}), ([1, 2, 7], {1: "block", 2: "allow", 7: "allow"})):
        df = spark.createDataFrame([p for p in pages if p[0] in kept], "page_id long, url string, html string")
        got = url_filter.judge_urls(df, rules, url_filter.link_edges(df)).collect()
        assert {r.page_id: r.verdict for r in got} == want
    assert {r.page_id: (r.host, r.path, r.rule) for r in got}[7] == ("sub.ok.com", "/en/a", "ok.com/en/")


def test_links_lead_to_the_addresses_they_mean(spark):
    page = "http://a.org/news/today.html?id=1"
    cases = {
        "page.html": "http://a.org/news/page.html", "../x/./y?b=2": "http://a.org/x/y?b=2", "?id=2": "http://a.org/news/today.html?id=2", "/top#a": "http://a.org/top#a",
        "//b.org/z": "http://b.org/z", "HTTPS://c.org": "HTTPS://c.org", "#part": None, "": None, "mailto:someone": None, "../../../up": "http://a.org/up",
    }
    rows = spark.createDataFrame([(k, page) for k in cases], "link string, url string")
    assert {r[0]: r[1] for r in rows.select("link", url_filter.resolved(F.col("link"), F.col("url"))).collect()} == cases
    same = ["https://www.a.org/topic/?id=1&utm_source=x", "http://a.org/topic?id=1#end", "http://a.org:80/topic.html?gclid=7&id=1"]
    other = ["http://a.org/topic?id=2", "http://a.org/topic", None]
    addresses = spark.createDataFrame([(u,) for u in same + other], "url string").select(url_filter.canonical_address(F.col("url"))).collect()
    assert len({r[0] for r in addresses[:3]}) == 1 and len({r[0] for r in addresses}) == 4
