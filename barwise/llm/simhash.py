"""Near-duplicates by SimHash, found at the anchor points of a covering code.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit of one half.  The 32-bit halves are covered by a code: every half has one
nearest code word, its anchor.  A fingerprint is kept at its own anchor and
copied to every anchor that a half one bit away can have, so a close pair always
meets at an anchor, where it is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import tables
from barwise.llm.components import components, spanning_links

SHINGLE = 3
MAX_BITS = 3
#: Pairs compared at once, which bounds the memory of a task.
PAIRS = 1 << 21
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """A bit is 1 if it is set in over half the shingles' XXH64 hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A
    text of fewer words than a shingle is one shingle; one without words has 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [words[k:] for k in range(shingle)] if len(words) >= shingle else [[w] for w in words]
    hashes = np.fromiter(map(_hash, map(b" ".join, zip(*runs, strict=False))), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 16):
        octets = hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash as a long; the highest bit is the sign.  NULL counts as empty."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return hashed(text)


def _remainder(word: int, divisor: int) -> int:
    """Of binary polynomials."""
    while word.bit_length() >= divisor.bit_length():
        word ^= divisor << (word.bit_length() - divisor.bit_length())
    return word


@cache
def _nearest(length: int, divisor: int, radius: int) -> np.ndarray:
    """For each word of so many bits, the number of the nearest word of the
    cyclic code with this generator.  The code must be perfect."""
    check = divisor.bit_length() - 1
    repair = np.zeros(1 << check, dtype=np.int32)
    for weight in range(1, radius + 1):
        for bits in combinations(range(length), weight):
            error = sum(1 << b for b in bits)
            repair[_remainder(error, divisor)] = error
    words = np.arange(1 << length, dtype=np.int32)
    rest = np.zeros_like(words)
    for b in range(length):
        rest ^= np.where((words >> b) & 1, np.int32(_remainder(1 << b, divisor)), np.int32(0))
    return ((words ^ repair[rest]) >> check).astype(np.int16)


def anchors(half: np.ndarray) -> np.ndarray:
    """The anchors of 32-bit words: the nearest word of the binary Golay code on
    23 bits (at most 3 away) and of the Hamming code on 7 (at most 1 away); the
    last 2 bits stand for themselves."""
    half = half.astype(np.int64)
    golay = _nearest(23, 0b101011100011, 3)[half & 0x7FFFFF].astype(np.int64)
    hamming = _nearest(7, 0b1011, 1)[(half >> 23) & 127].astype(np.int64)
    return (golay << 6) | (hamming << 2) | (half >> 30)


def _spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each fingerprint at its own anchor (own) and at all within reach."""
    flips = np.concatenate([[0], 1 << np.arange(32, dtype=np.int64)])
    for batch in batches:
        for k in range(0, len(batch), 20_000):
            prints = batch["fingerprint"].to_numpy()[k : k + 20_000]
            for side in (0, 1):
                half = (prints.view(np.uint64) >> np.uint64(32 * side)).astype(np.int64) & 0xFFFFFFFF
                near = anchors(half[:, None] ^ flips)
                own = near[:, 0].copy()
                near.sort(axis=1)
                first = np.ones(near.shape, dtype=bool)
                first[:, 1:] = near[:, 1:] != near[:, :-1]
                at = np.repeat(np.arange(len(prints)), first.sum(axis=1))
                yield pd.DataFrame({"anchor": (near[first] << 1) | side, "own": near[first] == own[at], "fingerprint": prints[at]})


def _compare(max_bits: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each anchor of rows sorted by anchor, thinned to those that
    connect the same fingerprints."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        anchor = held["anchor"].to_numpy()
        whole = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
        if whole:
            yield from _links(held.iloc[:whole], max_bits)
            held = held.iloc[whole:]
    if held is not None and len(held):
        yield from _links(held, max_bits)


def _links(rows: pd.DataFrame, max_bits: int) -> Iterator[pd.DataFrame]:
    own = rows[rows["own"]]
    here, home = own["anchor"].to_numpy(), own["fingerprint"].to_numpy()
    anchor, visitor = rows["anchor"].to_numpy(), rows["fingerprint"].to_numpy()
    start, end = np.searchsorted(here, anchor), np.searchsorted(here, anchor, side="right")
    pairs = np.cumsum(end - start)
    at = 0
    while at < len(rows):
        done = int(pairs[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(pairs, done + PAIRS, side="right")))
        n = (end - start)[at:to]
        left = np.repeat(visitor[at:to], n)
        right = home[np.arange(n.sum()) + np.repeat(start[at:to] - (pairs[at:to] - n - done), n)]
        close = (left < right) & (np.bitwise_count((left ^ right).view(np.uint64)) <= max_bits)
        if close.any():
            node, root = spanning_links(left[close], right[close])
            yield pd.DataFrame({"a": node, "b": root})
        at = to


def linked(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(node, root) of the components of distinct fingerprints that differ in at
    most ``max_bits`` (3 or fewer) bits, without the roots themselves."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors find pairs of at most {MAX_BITS} differing bits, not {max_bits}")
    spread = prints.select("fingerprint").distinct().mapInPandas(_spread, "anchor long, own boolean, fingerprint long")
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = spread.repartition(parts, "anchor").sortWithinPartitions("anchor")
    return components(met.mapInPandas(partial(_compare, max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of rows (doc_id, fingerprint); the
    component is named by its smallest doc_id.

    Rows with equal fingerprints are always in one component.  NULL ids are kept
    and never name a component unless it has no other.
    """
    each = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    rooted = each.join(linked(docs, max_bits).withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return docs.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document.

    Columns: doc_id, fingerprint (16 hexadecimal digits), component_id (the
    smallest doc_id that links reach, the document's own included).
    """
    docs = tables.read(spark, base_dir, "documents").select("doc_id", fingerprints(F.col("text")).alias("fingerprint"))
    return near_duplicates(tables.stored(docs)).select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
