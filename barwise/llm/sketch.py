"""Threshold-scaled sketches of documents, in Spark SQL functions only.

A sketch keeps every shingle hash below a fixed fraction of the hash range.  Its
size follows the text's, so sketches of very unequal texts can be compared, and
``merged`` gives the sketch of both texts' shingles together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE = 5
#: One hash in so many is kept; a power of two.
SCALE = 4


def sketch(text: Column, shingle: int = SHINGLE, scale: int = SCALE) -> Column:
    """The kept hashes, sorted and without repeats: array<long>.

    Shingles are runs of words between white space; a text of fewer words is one
    shingle.  A text none of whose hashes is below the threshold keeps its
    smallest one, so only texts without words, or NULL, have an empty sketch.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    last = F.greatest(F.size(hashed) - shingle, F.lit(0))

    def hashes(h: Column) -> Column:
        run = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(*[F.get(h, i + k - 1) for k in range(shingle)]))
        return F.transform(run, lambda x: F.shiftrightunsigned(x, 1))  # non-negative, in the order of unsigned hashes

    def kept(all_hashes: Column) -> Column:
        low = _low(all_hashes, scale)
        return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low))).otherwise(F.array(F.array_min(all_hashes)))

    found = _let(hashed, lambda h: _let(hashes(h), kept))
    return F.when(F.size(words) > 0, found).otherwise(F.array().cast("array<long>"))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def digits(hashes: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the two texts' shingles that both have, 0 to 1; two
    texts without words are alike."""
    common = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - common
    return F.when(either == 0, 1.0).otherwise(common / either)


def _low(hashes: Column, scale: int) -> Column:
    """The hashes below the threshold, which every sketch of the same scale keeps."""
    return F.filter(hashes, lambda x: x < (1 << 63) // scale)


def merged(a: Column, b: Column, scale: int = SCALE) -> Column:
    """The sketch of all shingles of two texts, from their sketches."""
    both = F.array_sort(F.array_union(a, b))
    low = _low(both, scale)
    return F.when(F.size(low) > 0, low).otherwise(F.slice(both, 1, 1))


def containment(a: Column, b: Column, scale: int = SCALE) -> Column:
    """Estimated share of the first text's shingles that the second has: 1 if the
    first has no words, NULL if it is too short to have a hash below the threshold,
    since longer texts don't keep others."""
    known = _low(a, scale)
    return F.when(F.size(a) == 0, 1.0).when(F.size(known) > 0, F.size(F.array_intersect(known, b)) / F.size(known))
