"""Encoding many texts with a byte-level BPE file, spending the work once per distinct word.

A byte-level tokenizer never merges across a space that follows a word, so a
text can be cut there, each distinct piece encoded once and the ids put
together again.  Runs of white space of any kind belong together, so texts in which
a space stands inside or at the end of one are cut only at single spaces between
other characters.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KEPT_PIECES = 500_000  # encoded pieces that a Python worker remembers
SLICE_BYTES = 16 << 20  # texts encoded together
SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")
WHITE = r"[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
SPACE_IN_RUN = f"{WHITE} (?:{WHITE}|$)"
MARK = "\x00"  # stands before a text's first piece, which has no space in front


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    plain = [b for b in range(256) if chr(b).isprintable() and b != 32]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(rest)}


class PieceEncoder:
    """Encodes Arrow arrays of texts; null texts count as empty."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, models, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        if not isinstance(self._model, models.BPE) or not isinstance(self._tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel):
            raise ValueError(f"{tokenizer_file} is not a byte-level BPE tokenizer")
        self._letters = _byte_letters()
        self._line_break = array("I", self._tokenizer.encode("\n", add_special_tokens=False).ids).tobytes()
        self._kept: dict[str, bytes] = {}

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _word(self, word: str) -> bytes:
        """Ids of letters alone, with or without a space before them: always a single pre-token."""
        if word.isascii():
            spelled = self._letters[32] + word[1:] if word[0] == " " else word
        else:
            spelled = word.encode().decode("latin-1").translate(self._letters)
        return array("I", [t.id for t in self._model.tokenize(spelled)]).tobytes()

    def _simple(self, piece: str) -> bytes | None:
        """Ids of a word, with a stop or comma after it or a line break before another one; None for all else."""
        word = piece[1:] if piece[:1] == " " else piece
        if word.isalpha():
            return self._word(piece)
        if word[-1:] in (".", ",") and word[:-1].isalpha():
            return (self._kept.get(piece[:-1]) or self._word(piece[:-1])) + self._word(word[-1])
        before, line_break, after = piece.partition("\n")
        if line_break and before and after and not before[-1].isspace() and not after[0].isspace():
            first, second = (self._kept.get(part) or self._simple(part) for part in (before, after))
            if first and second:
                return first + self._line_break + second
        return None

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as unsigned 32-bit integers."""
        kept = self._kept
        new = [p for p in dict.fromkeys(pieces) if p not in kept]
        if len(kept) + len(new) > KEPT_PIECES:
            kept.clear()
            new = list(dict.fromkeys(pieces))
        others = []
        for piece in new:
            ids = self._simple(piece)
            if ids:
                kept[piece] = ids
            else:
                others.append(piece)
        for piece, encoding in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            kept[piece] = array("I", encoding.ids).tobytes()
        return [kept[p] for p in pieces]

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """(codes, offsets, distinct pieces): text i is made of the pieces codes[offsets[i]:offsets[i + 1]]."""
        lists = pc.split_pattern(pc.binary_join_element_wise(pa.scalar(MARK), texts, ""), " ")
        encoded = lists.flatten().dictionary_encode()
        pieces = [p[1:] if p[:1] == MARK else " " + p for p in encoded.dictionary.to_pylist()]
        offsets = lists.offsets.to_numpy()
        return encoded.indices.to_numpy(), offsets - offsets[0], pieces

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes, offsets, pieces = self._cut(texts)
        ids = self._pieces(pieces)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        n = sizes[codes]
        ends = np.cumsum(n)
        table = np.frombuffer(b"".join(ids), np.uint32)
        shifts = (starts[codes] - (ends - n)).astype(np.int32)
        flat = table[np.arange(ends[-1] if len(ends) else 0, dtype=np.int32) + np.repeat(shifts, n)]
        return flat, np.diff(np.concatenate([[0], ends])[offsets])

    @staticmethod
    def _irregular(texts: pa.Array) -> np.ndarray:
        return pc.or_(pc.match_substring_regex(texts, SPACE_IN_RUN), pc.match_substring(texts, MARK)).to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in order, number of ids of each text)."""
        texts = pc.fill_null(texts, "")
        irregular = self._irregular(texts)
        if not irregular.any():
            return self._encode(texts)
        flat, lengths = self._encode(texts.filter(pa.array(~irregular)))
        rest = iter(np.split(flat, np.cumsum(lengths)[:-1]) if len(lengths) else [])
        parts = [
            np.frombuffer(b"".join(self._pieces(SAFE_CUT.split(text.as_py()))), np.uint32) if alone else next(rest)
            for text, alone in zip(texts, irregular, strict=True)
        ]
        return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))

    def counts(self, pieces: list[str]) -> list[int]:
        """The number of ids of each piece."""
        return [len(ids) // 4 for ids in self._pieces(pieces)]

    def measured(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the characters and the ids of its pieces, in order."""
        texts = pc.fill_null(texts, "")
        irregular = self._irregular(texts)
        codes, offsets, pieces = self._cut(texts.filter(pa.array(~irregular)))
        chars = np.fromiter(map(len, pieces), np.int32, len(pieces))[codes]
        counts = np.array(self.counts(pieces), np.int32)[codes]
        rest = iter(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
        found = []
        for text, alone in zip(texts, irregular, strict=True):
            if alone:
                own = SAFE_CUT.split(text.as_py())
                found.append((np.fromiter(map(len, own), np.int32, len(own)), np.array(self.counts(own), np.int32)))
            else:
                a, b = next(rest)
                found.append((chars[a:b], counts[a:b]))
        return found


@lru_cache(maxsize=2)
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder for each Python worker and file."""
    return PieceEncoder(tokenizer_file)


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES):
    """Consecutive (start, length) runs of rows with about ``most_bytes`` of text, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        upto = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most_bytes, "right"))
        upto = max(at + 1, upto)
        yield at, upto - at
        at = upto
