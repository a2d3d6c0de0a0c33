"""Fingerprints that follow edit distance: order min-hash over word k-mers.

Plain min-hash ignores where words stand.  Here a text's k-mers are numbered
by occurrence, so the third "of the sea" differs from the first, and hashed
into ``BINS`` bins.  The smallest hash of each bin is selected, and each
selected k-mer is joined with that of the next filled bin, in the order in
which the two stand in the text.  The hashes of these tuples are the fingerprint: two texts
agree in a tuple when they share both k-mers and their order.

Everything is a column expression that is linear in the length of the text,
apart from two sorts of plain integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import let, shingle_hashes, words

KMER_WORDS = 3
BINS = 64
BIN_BITS = 6
PLACE_BITS = 24
_PLACES = (1 << PLACE_BITS) - 1


def _placed(hashed: Column, place: Column) -> Column:
    """One integer that sorts by hash, then by place; places past the last countable one are tied."""
    return hashed.bitwiseAND(F.lit(~_PLACES)).bitwiseOR(F.least(place.cast("bigint"), F.lit(_PLACES).cast("bigint")))


def _same_kmer(a: Column, b: Column) -> Column:
    return F.shiftright(a, PLACE_BITS) == F.shiftright(b, PLACE_BITS)


def _numbered_repeats(ordered: Column) -> Column:
    """The second and later occurrences of every k-mer, hashed again with their number."""
    repeats = F.filter(ordered, lambda x, i: (i > 0) & _same_kmer(x, F.get(ordered, i - 1)))

    def number(again: Column) -> Column:
        n = F.size(again)
        firsts = F.filter(
            F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | ~_same_kmer(F.get(again, i), F.get(again, i - 1))
        )

        def by_run(starts: Column) -> Column:
            def run(start: Column, nth: Column) -> Column:
                end = F.coalesce(F.get(starts, nth + 1), n)
                own = F.slice(again, start + 1, end - start)
                return F.transform(
                    own, lambda x, i: _placed(F.xxhash64(F.shiftright(x, PLACE_BITS), i), x.bitwiseAND(F.lit(_PLACES)))
                )

            return F.flatten(F.transform(starts, run))

        return F.when(n > 0, let(firsts, by_run)).otherwise(F.array().cast("array<bigint>"))

    return let(repeats, number)


def _bin(x: Column) -> Column:
    return F.shiftrightunsigned(x, 64 - BIN_BITS)


def _selected(text: Column) -> Column:
    """The smallest hash of each bin that has any, in the order of the hashes."""
    placed = F.transform(shingle_hashes(words(text), KMER_WORDS), _placed)

    def smallest(every: Column) -> Column:
        return F.filter(every, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(every, i - 1))))

    return let(F.sort_array(placed), lambda o: let(F.sort_array(F.concat(o, _numbered_repeats(o))), smallest))


def order_minhash(text: Column) -> Column:
    """Up to ``BINS`` tuple hashes as array<bigint>, one for each bin that holds a k-mer.

    Null and texts without words have an empty fingerprint.  A text with fewer
    words than a k-mer is one k-mer.
    """

    def tuples(chosen: Column) -> Column:
        def pair(first: Column, nth: Column) -> Column:
            second = F.get(chosen, F.pmod(nth + 1, F.size(chosen)))
            a, b = F.shiftright(first, PLACE_BITS), F.shiftright(second, PLACE_BITS)
            in_order = first.bitwiseAND(F.lit(_PLACES)) <= second.bitwiseAND(F.lit(_PLACES))
            return F.when(in_order, F.xxhash64(a, b)).otherwise(F.xxhash64(b, a))

        return F.transform(chosen, pair)

    return let(_selected(text), tuples)


def likeness(a: Column, b: Column) -> Column:
    """The share of distinct tuples that two fingerprints have in common, 0 to 1; two empty ones are alike.

    The two tuples of a text that fills two bins are the same.
    """
    most = F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / most)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each tuple."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.right(F.lpad(F.hex(x), 16, "0"), F.lit(8)))), "")
