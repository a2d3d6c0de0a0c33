"""Toxicity scores from a small convolutional text classifier.

Words are hashed to embeddings, each the sum of one for the word and one for
every four letters in it, so that inflected and joined forms are known by their
stem.  Filters of several widths slide over the words, and the strongest response of each filter in the whole text feeds a logistic
output.  The network is trained in NumPy on a bounded sample of labelled texts.
Decision thresholds differ by language, so scores are shifted per language
until ``THRESHOLD`` is the best cut for each; the language is read from the
text itself.

A filter's response is a sum of one product per word, so the products are
computed once for each distinct word of a batch and then only added up.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .encoding import slices
from .language import LanguageModel, Words, fit_languages, hashed_sample, split_words, word_scores

THRESHOLD = 0.7
BUCKETS = 1 << 17
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8  # of each width
EPOCHS = 12
BATCH_TEXTS = 64
LEARNING_RATE = 0.02
TRAINING_BYTES = 16 << 20  # of each label, in whole texts; the driver holds them while it trains
SLICE_BYTES = 2 << 20  # text scored together, which bounds a task's memory
BINS_PER_LOGIT = 32  # how finely scores are counted to set the cuts
FEWEST_TOXIC = 10  # a language with fewer toxic texts to measure takes the common cut


@dataclass(frozen=True)
class ToxicityModel:
    """``filters[w]`` is (width x dimensions x filters); ``cuts`` are logits per language, the last one for any."""

    embeddings: np.ndarray
    filters: tuple[np.ndarray, ...]
    weights: np.ndarray
    bias: float
    languages: LanguageModel
    cuts: np.ndarray


@dataclass(frozen=True)
class Units:
    """Embedding rows of distinct words: word i has the rows[starts[i]:starts[i + 1]]."""

    rows: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> Units:
        joined = " ".join(["", *vocabulary.to_pylist()]) + "   "
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
        hashed = np.zeros(max(len(points) - 3, 0), np.uint64)
        for k in range(4):
            hashed = (hashed + points[k : k + len(hashed)]) * np.uint64(0x9E3779B97F4A7C15)
            hashed ^= hashed >> np.uint64(29)
        lengths = pc.utf8_length(vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
        slots = np.cumsum(lengths + 1) - lengths - 1  # the space before each word
        counts = np.maximum(lengths, 1)
        ends = np.cumsum(counts)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(slots - ends + counts, counts)
        rows = hashed[at]
        if len(ends):
            rows[ends - 1] = np.add.reduceat(rows, ends - counts) * np.uint64(0xD6E8FEB86659FD93)  # the whole word
        return cls((rows >> np.uint64(40)).astype(np.int64) % BUCKETS, np.append(ends - counts, len(rows)))

    def take(self, words: np.ndarray) -> Units:
        counts = self.starts[words + 1] - self.starts[words]
        ends = np.cumsum(counts)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[words] - ends + counts, counts)
        return Units(self.rows[at], np.append(ends - counts, len(at)))

    def vectors(self, embeddings: np.ndarray) -> np.ndarray:
        """One vector per word, and a last one of zeros for the places past the end of a text."""
        if len(self.starts) < 2:
            return np.zeros((1, DIMENSIONS), np.float32)
        return np.vstack([np.add.reduceat(embeddings[self.rows], self.starts[:-1], axis=0), np.zeros((1, DIMENSIONS), np.float32)])


def _pooled(model: ToxicityModel, vectors: np.ndarray, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Strongest response of every filter per text, and what training needs to find where it was.

    ``vectors`` are those of the distinct words and of padding.  Every text is
    followed by ``max(WIDTHS) - 1`` places of padding and so is never empty.
    """
    gap = max(WIDTHS) - 1
    lengths = np.diff(offsets)
    padded = np.full(len(codes) + gap * len(lengths), len(vectors) - 1, np.int64)
    padded[np.arange(len(codes)) + gap * np.repeat(np.arange(len(lengths)), lengths)] = codes
    starts = offsets[:-1] - offsets[0] + gap * np.arange(len(lengths))
    tops, places = [], []
    for width, filters in zip(WIDTHS, model.filters, strict=True):
        n = len(padded) - width + 1
        response = (vectors @ filters[0])[padded[:n]]
        for k in range(1, width):
            response += (vectors @ filters[k])[padded[k : k + n]]
        top = np.maximum.reduceat(response, starts, axis=0)
        tops.append(top)
        places.append((response, top, n))
    return np.concatenate(tops, axis=1), (padded, starts, places)


def _logits(model: ToxicityModel, pooled: np.ndarray) -> np.ndarray:
    return np.maximum(pooled, 0) @ model.weights + model.bias


def _strongest(response: np.ndarray, top: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """First place of each text where a filter reaches its maximum."""
    lengths = np.diff(np.append(starts, n))
    hit = response == np.repeat(top, lengths, axis=0)
    return np.minimum.reduceat(np.where(hit, np.arange(n)[:, None], n), starts, axis=0)


def _train(texts: pa.Array, labels: np.ndarray, languages: LanguageModel, seed: int = 7) -> ToxicityModel:
    """Logistic loss, Adam steps; only the words under a filter's maximum get a gradient."""
    draw = np.random.default_rng(seed)
    embeddings = draw.normal(0, 0.03, (BUCKETS, DIMENSIONS)).astype(np.float32)
    filters = tuple(draw.normal(0, 0.5, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS)
    weights = draw.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32)
    model = ToxicityModel(embeddings, filters, weights, 0.0, languages, np.zeros(len(languages.languages) + 1))
    words = split_words(texts)
    units = Units.of(words.vocabulary)
    params = [embeddings, *filters, weights, np.zeros(1, np.float32)]
    first = [np.zeros_like(p) for p in params]
    second = [np.zeros_like(p) for p in params]
    positive = np.clip(labels.mean(), 0.01, 0.99)
    balance = np.where(labels == 1, 0.5 / positive, 0.5 / (1 - positive))
    step = 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(labels))
        for at in range(0, len(order), BATCH_TEXTS):
            batch = order[at : at + BATCH_TEXTS]
            codes = np.concatenate([words.codes[words.offsets[i] : words.offsets[i + 1]] for i in batch])
            offsets = np.concatenate([[0], np.cumsum([words.offsets[i + 1] - words.offsets[i] for i in batch])])
            used, codes = np.unique(codes, return_inverse=True)
            model = replace(model, bias=float(params[-1][0]))
            own_units = units.take(used)
            vectors = own_units.vectors(embeddings)
            pooled, (padded, starts, places) = _pooled(model, vectors, codes, offsets)
            error = (1 / (1 + np.exp(-_logits(model, pooled))) - labels[batch]) * balance[batch] / len(batch)
            grads = [np.zeros((len(used) + 1, DIMENSIONS), np.float32), *(np.zeros_like(f) for f in filters)]
            grads += [np.maximum(pooled, 0).T @ error + 1e-4 * weights, np.array([error.sum()])]
            back = error[:, None] * weights * (pooled > 0)
            for w, (width, (response, top, n)) in enumerate(zip(WIDTHS, places, strict=True)):
                peak = _strongest(response, top, starts, n)
                own = back[:, w * FILTERS : (w + 1) * FILTERS].astype(np.float32)
                for k in range(width):
                    at_word = padded[peak + k]
                    grads[1 + w][k] = np.einsum("tf,tfd->df", own, vectors[at_word])
                    np.add.at(grads[0], at_word.ravel(), (own[:, :, None] * filters[w][k].T[None]).reshape(-1, DIMENSIONS))
            step += 1
            moved = np.flatnonzero(grads[0][:-1].any(axis=1))
            parts = own_units.take(moved)
            for i, (p, g) in enumerate(zip(params, grads, strict=True)):
                if i == 0:  # only the rows of words under a maximum move
                    where, inverse = np.unique(parts.rows, return_inverse=True)
                    summed = np.zeros((len(where), DIMENSIONS), np.float32)
                    np.add.at(summed, inverse, np.repeat(g[moved], np.diff(parts.starts), axis=0))
                    g = summed
                else:
                    where = slice(None)
                first[i][where] = 0.9 * first[i][where] + 0.1 * g
                second[i][where] = 0.99 * second[i][where] + 0.01 * g * g
                rate = LEARNING_RATE * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                p[where] -= rate * first[i][where] / (np.sqrt(second[i][where]) + 1e-6)
    return replace(model, bias=float(params[-1][0]))


def _score(model: ToxicityModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Logits and language indexes (the last index for texts without a known word)."""
    words = split_words(texts)
    pooled, _ = _pooled(model, Units.of(words.vocabulary).vectors(model.embeddings), words.codes, words.offsets)
    by_word, _ = word_scores(model.languages, words.vocabulary)
    sums = np.concatenate([np.zeros((1, by_word.shape[1])), np.cumsum(by_word[words.codes], axis=0, dtype=np.float64)])
    totals = sums[words.offsets[1:]] - sums[words.offsets[:-1]]
    return _logits(model, pooled), np.where(totals.any(axis=1), totals.argmax(axis=1), len(model.languages.languages))


def _score_slices(model: ToxicityModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``_score`` for any number of texts, a bounded number at a time."""
    parts = [_score(model, texts.slice(at, n)) for at, n in slices(texts, SLICE_BYTES)]
    logits, language = zip((np.empty(0), np.empty(0, np.int64)), *parts, strict=True)
    return np.concatenate(logits), np.concatenate(language)


def _best_cut(bins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The middle of the gap between score bins that gives the best F1; 0 without toxic texts."""
    if not labels.any():
        return 0.0
    falling, at = np.unique(-bins, return_inverse=True)
    hits = np.cumsum(np.bincount(at, weights=weights * labels))
    f1 = 2 * hits / (np.cumsum(np.bincount(at, weights=weights)) + hits[-1])
    best = int(f1.argmax())
    lowest = -falling[best]
    below = 1 - falling[best + 1] if best + 1 < len(falling) else lowest - BINS_PER_LOGIT
    return float(lowest + below) / 2 / BINS_PER_LOGIT


def _with_cuts(model: ToxicityModel, docs: DataFrame, known: DataFrame, trained: DataFrame, trained_labels: np.ndarray, text: str, key: str) -> ToxicityModel:
    """Set the cut of each language on all labelled texts that the network was not trained on.

    Texts are scored where they are stored, and only their score bins meet the
    labels.  Training takes a larger share of the rarer label, so what is left
    of each label is weighted to stand for all of it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language:int,bin:int>")
    def place(texts: pa.Array) -> pa.Array:
        logits, language = _score_slices(shared.value, texts)
        bins = np.floor(logits * BINS_PER_LOGIT).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(language.astype(np.int32)), pa.array(bins)], ["language", "bin"])

    placed = docs.where(F.col(text).isNotNull()).select(key, place(F.col(text)).alias("at"))
    own, used = placed.join(known, key).alias("own"), trained.alias("used")
    same = (F.col(f"own.{key}") == F.col(f"used.{key}")) & (F.col("own.label") == F.col("used.label"))
    unseen = own.join(F.broadcast(used), same, "left_anti")
    counts = unseen.groupBy("at.language", "at.bin", "label").agg(F.count(F.lit(1)).alias("n")).toPandas()
    language, bins, labels, n = (counts[c].to_numpy() for c in ("language", "bin", "label", "n"))
    weights = n.astype(np.float64)
    for value in (0, 1):
        left = labels == value
        weights[left] *= 1 + (trained_labels == value).sum() / max(n[left].sum(), 1)
    common = _best_cut(bins, labels, weights)
    cuts = []
    for i in range(len(model.languages.languages)):
        of = language == i
        enough = n[of & (labels == 1)].sum() >= FEWEST_TOXIC
        cuts.append(_best_cut(bins[of], labels[of], weights[of]) if enough else common)
    return replace(model, cuts=np.array([*cuts, common]))


def _whole_texts(drawn: DataFrame, most_bytes: int) -> DataFrame:
    """Rows (order, label, bytes, ...) of each label in their order, until ``most_bytes`` are reached."""
    before = F.sum("bytes").over(Window.partitionBy("label").orderBy("order", "bytes").rowsBetween(Window.unboundedPreceding, -1))
    sizes = drawn.select("label", "order", "bytes").withColumn("before", F.coalesce(before, F.lit(0)))
    last = sizes.where(F.col("before") < most_bytes).groupBy("label").agg(F.max("order").alias("last"))
    return drawn.join(F.broadcast(last), "label").where("order <= last")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", lang: str = "lang", key: str = "doc_id",
    sample_per_label: int = 4000, training_bytes: int = TRAINING_BYTES,
) -> ToxicityModel:
    """Train on about ``sample_per_label`` whole texts of each label, or the first ``training_bytes`` of them.

    ``labels`` has a key and a label; its rows are sampled before they meet the
    texts, so only the sampled texts move.  A fifth of them is kept out of
    training.  The text that reaches ``training_bytes`` is the last, so a very
    long text is as likely to be drawn as any other.  The cut of each language
    is set on all labelled texts that were not trained on; a language with fewer than
    ``FEWEST_TOXIC`` toxic texts there takes the common cut.  ``lang`` only
    teaches what the languages look like.  Rows without a text or a label are
    not used; without any, every score is below the threshold.
    """
    languages = fit_languages(docs, text, lang, key, sample_per_language=500)
    known = labels.select(key, F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    kept_out = F.pmod(F.xxhash64(F.lit("cut"), key), F.lit(5)) == 0
    # bounded by the sample size
    picked = materialize(hashed_sample(known, "label", key, sample_per_label).where(~kept_out).select(key, "label"))
    usable = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    drawn = usable.join(F.broadcast(picked.withColumnRenamed(key, "key")), "key")
    drawn = materialize(drawn.withColumns({"order": F.xxhash64("key"), "bytes": F.octet_length("text")}))
    sample = _whole_texts(drawn, training_bytes)
    table = sample.select("text", "label", "order").toArrow().sort_by("order")
    trained_labels = table["label"].to_numpy()
    if len(set(trained_labels.tolist())) < 2:
        blank = _train(pa.array([""]), np.zeros(1), languages)
        return replace(blank, weights=np.zeros_like(blank.weights), bias=0.0, cuts=blank.cuts + 1)
    model = _train(table["text"].combine_chunks(), trained_labels, languages)
    return _with_cuts(model, docs, known, sample.select(F.col("key").alias(key), "label"), trained_labels, text, key)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add ``out``, 0 to 1: from ``THRESHOLD`` on, a text counts as toxic in its language.

    Null and empty texts get the score of a text without words.  Other columns
    stay; a column named ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    shift = np.log(THRESHOLD / (1 - THRESHOLD))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own = shared.value
        logits, language = _score_slices(own, texts)
        return pa.array(1 / (1 + np.exp(-np.clip(logits - own.cuts[language] + shift, -50, 50))), pa.float64())

    return docs.withColumn(out, score(F.col(text)))
