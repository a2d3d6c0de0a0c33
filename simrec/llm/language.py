"""Language identification for texts that may mix languages.

Every word gets one score per language: the log-likelihood of its character
trigrams.  The scripts that a language was seen in narrow the candidates of a
word first, so a Cyrillic word never counts for a language written in Latin
letters.  A Viterbi pass over the words of a text then picks the best sequence
of languages, where every switch costs a fixed penalty, so single odd words do
not break a span but a quoted passage in another language forms its own.

Scoring runs on Arrow batches: a distinct word of a batch is scored once.
Training counts trigrams with Spark over a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .encoding import slices

UNDETERMINED = "und"
BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
WORD_LIMIT = 6.0  # no single word may weigh more than this, in nats
SLICE_BYTES = 4 << 20  # text scored together, which bounds a task's memory

# Unicode ranges of the scripts that tell languages apart: (first, last, script).
SCRIPT_RANGES = (
    (0x0041, 0x024F, "latin"),
    (0x0370, 0x03FF, "greek"),
    (0x0400, 0x052F, "cyrillic"),
    (0x0530, 0x058F, "armenian"),
    (0x0590, 0x05FF, "hebrew"),
    (0x0600, 0x077F, "arabic"),
    (0x0900, 0x097F, "devanagari"),
    (0x0980, 0x09FF, "bengali"),
    (0x0B80, 0x0BFF, "tamil"),
    (0x0E00, 0x0E7F, "thai"),
    (0x10A0, 0x10FF, "georgian"),
    (0x1E00, 0x1EFF, "latin"),
    (0x3040, 0x30FF, "kana"),
    (0x4E00, 0x9FFF, "han"),
    (0xAC00, 0xD7AF, "hangul"),
)
SCRIPTS = tuple(dict.fromkeys(name for _, _, name in SCRIPT_RANGES))
NO_SCRIPT = len(SCRIPTS)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log-probabilities (buckets x languages) and the scripts each language uses."""

    languages: tuple[str, ...]
    log_probs: np.ndarray
    uses_script: np.ndarray  # (scripts + 1) x languages
    usual: int  # index of the language with most training text


@dataclass(frozen=True)
class Words:
    """The words of a slice of texts: ``codes`` index ``vocabulary``; text i owns offsets[i]:offsets[i + 1]."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Lower-cased, white-space separated words; a null text has none."""
    lists = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    encoded = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy()
    return Words(encoded.indices.to_numpy(), (offsets - offsets[0]).astype(np.int64), encoded.dictionary)


@dataclass(frozen=True)
class _Letters:
    grams: np.ndarray  # hashed trigram that starts at each code point
    inside: np.ndarray  # whether the trigram lies within one word and its two borders
    starts: np.ndarray  # where each word's part begins
    script: np.ndarray  # of each word: its last-listed script, NO_SCRIPT without letters
    has_letter: np.ndarray


def _letters(vocabulary: pa.Array) -> _Letters:
    joined = " " + " ".join(vocabulary.to_pylist()) + "  "
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    a, b, c = points[:-2], points[1:-1], points[2:]
    mixed = (a * np.uint64(0x9E3779B1) + b) * np.uint64(0x85EBCA77) + c
    grams = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)
    lengths = pc.utf8_length(vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]]).astype(np.int64)
    distinct, where = np.unique(points, return_inverse=True)
    alphabetic = np.array([chr(p).isalpha() for p in distinct.tolist()])
    names = np.full(len(distinct), -1)
    for first, last, name in SCRIPT_RANGES:
        names[(distinct >= first) & (distinct <= last) & alphabetic] = SCRIPTS.index(name)
    per_word = np.maximum.reduceat(names[where], starts) if len(lengths) else np.empty(0, int)
    letters = np.maximum.reduceat(alphabetic[where].astype(np.int8), starts) if len(lengths) else np.empty(0, np.int8)
    return _Letters(grams, b != 32, starts, np.where(per_word < 0, NO_SCRIPT, per_word), letters.astype(bool))


def word_scores(model: LanguageModel, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(words x languages) scores, 0 for the likeliest language, and which words have a letter."""
    if not len(vocabulary):
        return np.zeros((0, len(model.languages)), np.float32), np.zeros(0, bool)
    letters = _letters(vocabulary)
    scores = np.add.reduceat(model.log_probs[letters.grams] * letters.inside[:, None], letters.starts, axis=0)
    allowed = model.uses_script[letters.script]
    scores = np.where(allowed, scores, -np.inf)
    top = scores.max(axis=1, keepdims=True)
    known = np.isfinite(top[:, 0]) & letters.has_letter
    scores = np.where(known[:, None], np.maximum(scores - np.where(np.isfinite(top), top, 0), -WORD_LIMIT), 0)
    return scores.astype(np.float32), letters.has_letter


def best_paths(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """The language of every word on the best path of its text (Viterbi, all texts step by step together)."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, sorted_lengths = offsets[:-1][order], lengths[order]
    steps = int(sorted_lengths[0]) if len(order) else 0
    alive = np.searchsorted(-sorted_lengths, -np.arange(steps), side="left")  # texts longer than step t
    n_languages = scores.shape[1]
    came_from = np.empty(len(scores), np.int32)  # best language one word earlier
    stayed = np.ones((len(scores), n_languages), bool)
    value = np.zeros((len(order), n_languages), np.float32)
    for t in range(steps):
        n = alive[t]
        at, v = starts[:n] + t, value[:n]
        if t:
            best = v.argmax(axis=1)
            switched = v[np.arange(n), best][:, None] - penalty
            came_from[at] = best
            stayed[at] = v >= switched
            np.maximum(v, switched, out=v)
        v += scores[at]
    path = np.empty(len(scores), np.int32)
    state = value.argmax(axis=1)
    for t in range(steps - 1, -1, -1):
        n = alive[t]
        at, s = starts[:n] + t, state[:n]
        path[at] = s
        if t:
            state[:n] = np.where(stayed[at, s], s, came_from[at])
    return path


SPAN = "struct<lang:string,first_word:int,words:int>"
RESULT = f"struct<lang:string,score:double,spans:array<{SPAN}>>"


def _detect(model: LanguageModel, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    by_word, has_letter = word_scores(model, words.vocabulary)
    path = best_paths(by_word[words.codes], words.offsets, SWITCH_PENALTY)
    counts_as = has_letter[words.codes] if len(words.codes) else np.zeros(0, bool)
    names = model.languages
    out = []
    for first, last in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
        own, letters = path[first:last], counts_as[first:last]
        shares = np.bincount(own[letters], minlength=len(names))
        total = int(shares.sum())
        if not total:
            out.append({"lang": UNDETERMINED, "score": 0.0, "spans": []})
            continue
        top = int(shares.argmax())
        cuts = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), len(own)]
        spans = [{"lang": names[own[a]], "first_word": a, "words": b - a} for a, b in zip(cuts, cuts[1:], strict=False)]
        out.append({"lang": names[top], "score": float(shares[top] / total), "spans": spans})
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("words", pa.int32())])))])
    return pa.array(out, kind)


def detect_languages(docs: DataFrame, model: LanguageModel, text: str = "text", out: str = "language") -> DataFrame:
    """Add ``out``: struct(lang, score, spans) for the whole text of every row.

    ``lang`` holds most of the words, ``score`` is its share of the words that
    have a letter (0 to 1), and ``spans`` lists the runs of words per language.
    A null text and a text without any letter give ``und``, score 0 and no
    spans.  A text whose scripts no learned language uses gives the first
    learned language.  All other columns stay; a column named ``out`` is
    replaced.
    """

    @F.arrow_udf(RESULT)
    def detect(texts: pa.Array) -> pa.Array:
        parts = [_detect(model, texts.slice(at, n)) for at, n in slices(texts, SLICE_BYTES)]
        return pa.concat_arrays(parts) if parts else _detect(model, texts)

    return docs.withColumn(out, detect(F.col(text)))


def hashed_sample(rows: DataFrame, group: str, key: str, per_group: int) -> DataFrame:
    """About ``per_group`` rows of each ``group``, the same ones on every run, picked by a hash of ``key``."""
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(F.broadcast(sizes), group).where(place * F.col("_rows") < per_group).drop("_rows")


def fit_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample_per_language: int = 2000
) -> LanguageModel:
    """Learn a model from about ``sample_per_language`` labelled texts of each language.

    Rows without a text or a language are not used.  The counts that reach the
    Spark driver are bounded by languages x ``BUCKETS``.
    """
    rows = labelled.select(text, lang, key).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sample = hashed_sample(rows, lang, key, sample_per_language)

    def count(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for name in pc.unique(table[lang]).to_pylist():
                texts = table.filter(pc.equal(table[lang], name))[text].combine_chunks()
                words = split_words(texts)
                if not len(words.vocabulary):
                    continue
                letters = _letters(words.vocabulary)
                seen = np.bincount(words.codes, minlength=len(words.vocabulary))
                per_gram = np.repeat(seen, np.diff([*letters.starts, len(letters.grams)])) * letters.inside
                grams = np.bincount(letters.grams, weights=per_gram, minlength=BUCKETS)
                scripts = np.bincount(letters.script, weights=seen, minlength=NO_SCRIPT + 1)
                counts = np.concatenate([grams, scripts]).astype(np.int64)
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(used), pa.string()), "cell": used, "n": counts[used]})

    cells = sample.select(text, lang).mapInArrow(count, "lang string, cell long, n long")
    table = cells.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(table["lang"].unique()))
    if not languages:
        return LanguageModel((UNDETERMINED,), np.zeros((BUCKETS, 1), np.float32), np.ones((NO_SCRIPT + 1, 1), bool), 0)
    counts = np.zeros((BUCKETS + NO_SCRIPT + 1, len(languages)))
    counts[table["cell"].to_numpy(), [languages.index(x) for x in table["lang"]]] = table["n"].to_numpy()
    grams, scripts = counts[:BUCKETS], counts[BUCKETS:]
    log_probs = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * BUCKETS)).astype(np.float32)
    uses_script = scripts / np.maximum(scripts[:NO_SCRIPT].sum(axis=0), 1) >= 0.01
    uses_script[NO_SCRIPT] = True
    return LanguageModel(languages, log_probs, uses_script, int(grams.sum(axis=0).argmax()))
