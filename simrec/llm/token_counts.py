"""Token counts that follow edits without encoding whole texts again.

The pre-tokens of a document form the leaves of a segment tree, a few dozen to
a leaf, and every inner node holds the number of token ids below it.  An edit
changes the leaves that it touches; when it reaches the border of a leaf, the
neighbour is taken along as context, because the border itself may have moved.
Only those leaves are encoded again, and the sums above them are updated.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .encoding import SAFE_CUT, PieceEncoder, piece_encoder, slices

LEAF_PIECES = 48
BORDER = 2  # characters on either side of a leaf border that decide whether it is one

TREE = "struct<chars:array<int>,sums:array<int>>"
_TREE = pa.struct([("chars", pa.list_(pa.int32())), ("sums", pa.list_(pa.int32()))])
EDITS = "array<struct<start:int,end:int,text:string>>"
COUNTED = f"struct<text:string,tree:{TREE},n_tokens:int,encoded_chars:int>"


@dataclass
class CountTree:
    """``chars`` has the length of each leaf; ``sums[1]`` is the root, node i has the children 2i and 2i + 1."""

    chars: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, piece_chars: np.ndarray, piece_counts: np.ndarray) -> CountTree:
        starts = np.arange(0, len(piece_chars), LEAF_PIECES)
        chars = np.add.reduceat(piece_chars, starts)
        counts = np.add.reduceat(piece_counts, starts)
        width = 1 << (len(counts) - 1).bit_length()
        sums = np.zeros(2 * width, np.int32)
        sums[width : width + len(counts)] = counts
        level = width
        while level > 1:
            sums[level // 2 : level] = sums[level : 2 * level : 2] + sums[level + 1 : 2 * level : 2]
            level //= 2
        return cls(chars, sums)

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def _set(self, leaf: int, count: int) -> None:
        node = len(self.sums) // 2 + leaf
        change = count - self.sums[node]
        while change and node:
            self.sums[node] += change
            node //= 2

    def edit(self, text: str, edits: list[dict], encoder: PieceEncoder) -> tuple[str, int]:
        """Apply all edits of a text at once; returns the new text and how many characters were encoded."""
        edits = sorted(edits, key=lambda e: (e["start"], e["end"]))
        ends = np.cumsum(self.chars, dtype=np.int64)
        firsts = np.searchsorted(ends, [max(e["start"] - BORDER, 0) for e in edits], "right").clip(max=len(ends) - 1).tolist()
        lasts = np.searchsorted(ends, [e["end"] + BORDER for e in edits], "left").clip(max=len(ends) - 1).tolist()
        done, parts, encoded, i = 0, [], 0, 0
        while i < len(edits):
            # edits that touch a common leaf share a region
            after = i + 1
            while after < len(edits) and firsts[after] <= lasts[after - 1]:
                after += 1
            first, last = firsts[i], lasts[after - 1]
            left, right = int(ends[first - 1]) if first else 0, int(ends[last])
            at, changed = left, []
            for e in edits[i:after]:
                changed += text[at : e["start"]], e["text"] or ""
                at = e["end"]
            region = "".join([*changed, text[at:right]])
            self._fill(first, last, SAFE_CUT.split(region), encoder)
            parts += text[done:left], region
            done, encoded, i = right, encoded + len(region), after
        return "".join([*parts, text[done:]]), encoded

    def _fill(self, first: int, last: int, pieces: list[str], encoder: PieceEncoder) -> None:
        """Share ``pieces`` evenly among the leaves from ``first`` to ``last``."""
        counts = encoder.counts(pieces)
        bounds = np.linspace(0, len(pieces), last - first + 2).astype(int).tolist()
        for leaf, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), first):
            self.chars[leaf] = sum(map(len, pieces[a:b]))
            self._set(leaf, sum(counts[a:b]))

    def row(self) -> dict:
        return {"chars": self.chars, "sums": self.sums}


def with_count_trees(docs: DataFrame, tokenizer_file: str, text: str = "text", out: str = "tree") -> DataFrame:
    """Add the count tree of every whole text; a null text counts as empty."""

    @F.arrow_udf(TREE)
    def build(texts: pa.Array) -> pa.Array:
        encoder = piece_encoder(tokenizer_file)
        pieces = (p for at, n in slices(texts) for p in encoder.measured(texts.slice(at, n)))
        return pa.array([CountTree.of(*p).row() for p in pieces], _TREE)

    return docs.withColumn(out, build(F.col(text)))


def find_edits(docs: DataFrame, pattern: str, replacement: str, text: str = "text", out: str = "edits") -> DataFrame:
    """Add the edits that put ``replacement`` in the place of every match of ``pattern`` (ASCII classes); none for a null text."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())]))

    @F.arrow_udf(EDITS)
    def find(texts: pa.Array) -> pa.Array:
        matches = re.compile(pattern, re.ASCII).finditer
        return pa.array([[{"start": m.start(), "end": m.end(), "text": replacement} for m in matches(t.as_py() or "")] for t in texts], kind)

    return docs.withColumn(out, find(F.col(text)))


def apply_edits(
    docs: DataFrame, tokenizer_file: str, text: str = "text", tree: str = "tree", edits: str = "edits", out: str = "edited"
) -> DataFrame:
    """Add ``out``: the edited text, its tree and token count, and the number of characters encoded for it.

    ``edits`` lists replacements of text[start:end] in characters of the text
    before any of them; they must not overlap.  Null or empty edits leave text
    and count as they are, and a null text counts as empty.
    """
    kind = pa.struct([("text", pa.string()), ("tree", _TREE), ("n_tokens", pa.int32()), ("encoded_chars", pa.int32())])

    @F.arrow_udf(COUNTED)
    def update(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        encoder = piece_encoder(tokenizer_file)
        rows = []
        for text_, tree_, edits_ in zip(texts, trees, changes, strict=True):
            now = text_.as_py() or ""
            counted = CountTree(*(np.array(tree_[c].values.to_numpy()) for c in ("chars", "sums")))
            now, encoded = counted.edit(now, edits_.as_py() or [], encoder)
            rows.append({"text": now, "tree": counted.row(), "n_tokens": counted.total, "encoded_chars": encoded})
        return pa.array(rows, kind)

    return docs.withColumn(out, update(F.col(text), F.col(tree), F.col(edits)))
