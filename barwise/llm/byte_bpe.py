"""Exact byte-level BPE with a two-tier lookup.

A text is split into pre-tokens by a pattern.  A minimal perfect hash over the
vocabulary tells at once which pre-tokens are tokens as they are.  Each of the
others starts as a linked list of bytes, and a heap yields the pair to merge
next until no neighbours form a token.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import eq

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm import tables

#: Letters and numbers that Unicode got after version 16.  The encoders that these
#: vocabularies were made for count them as neither.
NEWER = (
    r"՘֋-֌࢏౜೜₏₝-₟꟎-꟏꟒꟔꟝꟢꟱꭬-꭭"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB"
    r"\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8"
    r"\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20"
    r"\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6"
    r"\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE"
    r"\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF"
    r"\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
LETTER, NUMBER, MARK = rf"[\p{{L}}--[{NEWER}]]", rf"[\p{{N}}--[{NEWER}]]", rf"[[^\s\p{{L}}\p{{N}}]||[{NEWER}]]"


def pattern(letter: str, number: str, mark: str) -> str:
    """Contractions, words, numbers and marks, each with the blank before it, and
    white space."""
    return rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{mark}+|\s+(?!\S)|\s+"


_SPLIT = regex.compile(pattern(r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]")).findall
_SPLIT_NEWER = regex.compile(pattern(LETTER, NUMBER, MARK), regex.V1).findall
_SPLIT_ASCII = re.compile(pattern("[A-Za-z]", "[0-9]", r"[^\sA-Za-z0-9]"), re.ASCII).findall
_HAS_NEWER = re.compile(f"[{NEWER}]").search


def pre_tokens(text: str) -> list[str]:
    """The pieces of a text that are encoded apart.  ASCII texts have a faster
    pattern; few texts need the slowest, which leaves newer letters out."""
    if text.isascii():
        return _SPLIT_ASCII(text)
    return _SPLIT_NEWER(text) if _HAS_NEWER(text) else _SPLIT(text)


#: A task remembers so many merged pre-tokens, then forgets the newer half; what
#: is frequent was met early.
MOST_KNOWN = 400_000
#: Texts encoded at once.
ROWS = 500
_STEP, _SPREAD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


class PerfectHash:
    """Gives each of n different byte strings a place of its own from 0 to n - 1.

    Strings are hashed into buckets.  Each bucket has a shift that sends its
    strings to free places; a bucket of one string names its place directly, as
    -1 - place.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = len(keys), len(keys) // 2 + 1
        hashed = self._hashed(keys)
        if len(np.unique(hashed)) < len(keys):
            raise ValueError("the strings must differ")
        bucket = (hashed % np.uint64(self.buckets)).astype(np.int64)
        order, sizes = np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=self.buckets)
        starts, free = np.cumsum(sizes) - sizes, np.ones(self.size, dtype=bool)
        shifts = np.zeros(self.buckets, dtype=np.int64)
        by_size = np.argsort(-sizes, kind="stable")
        for b in by_size[: np.count_nonzero(sizes > 1)]:
            members, first = hashed[order[starts[b] : starts[b] + sizes[b]]], 0
            while True:
                tried = np.arange(first, first + 64)
                places = self._places(members[None, :], tried[:, None])
                fits = free[places].all(axis=1) & (np.diff(np.sort(places, axis=1), axis=1) > 0).all(axis=1)
                if fits.any():
                    break
                first += 64
            shifts[b] = tried[fits.argmax()]
            free[places[fits.argmax()]] = False
        single = np.flatnonzero(sizes == 1)
        shifts[single] = -1 - np.flatnonzero(free)
        self.shifts = shifts

    @staticmethod
    def _hashed(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), dtype=np.uint64, count=len(keys))

    def _places(self, hashed: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        mixed = (hashed ^ (shifts.astype(np.uint64) * np.uint64(_STEP))) * np.uint64(_SPREAD)
        return ((mixed >> np.uint64(32)) % np.uint64(self.size)).astype(np.int64)

    def places(self, keys: list[bytes]) -> np.ndarray:
        """The place of each string; others than the hash was built for get any place."""
        hashed = self._hashed(keys)
        shifts = self.shifts[(hashed % np.uint64(self.buckets)).astype(np.int64)]
        return np.where(shifts < 0, -1 - shifts, self._places(hashed, shifts))


class Vocabulary:
    """Tokens and their ranks, which are also their ids; lower ranks merge first.
    All 256 single bytes must be tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        keys = list(ranks)
        self.hash = PerfectHash(keys)
        places = self.hash.places(keys)
        self.ids = np.zeros(len(keys), dtype=np.int32)
        self.ids[places] = list(ranks.values())
        self.tokens: list[bytes] = [b""] * len(keys)
        for place, key in zip(places.tolist(), keys, strict=True):
            self.tokens[place] = key
        self.by_id = {i: t for t, i in ranks.items()}
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        # two neighbours, as one number that is kept small for speed, and the token that they form
        self.shift = max(ranks.values()).bit_length()
        cuts = ((ranks.get(k[:i]), ranks.get(k[i:]), r) for k, r in ranks.items() for i in range(1, len(k)))
        self.pairs = {(a << self.shift) | b: r for a, b, r in cuts if a is not None and b is not None}
        self.first_pairs = [self.pairs.get((a << self.shift) | b) for a in self.bytes for b in self.bytes]

    def ranks(self, pieces: list[bytes]) -> np.ndarray:
        """The rank of each piece that is a token, -1 for the others."""
        places = self.hash.places(pieces)
        same = np.fromiter(map(eq, map(self.tokens.__getitem__, places.tolist()), pieces), dtype=bool, count=len(pieces))
        return np.where(same, self.ids[places], -1)

    def merge(self, piece: bytes) -> list[int]:
        """The ids of a pre-token that is no token: of all neighbours that form a
        token, those of the lowest rank are merged first, from the left."""
        formed, shift, end = self.pairs.get, self.shift, len(piece)
        token = [self.bytes[b] for b in piece]
        pair = [self.first_pairs[(a << 8) | b] for a, b in zip(piece, piece[1:], strict=False)]
        pair.append(None)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        width = end.bit_length()  # an entry of the heap is a rank and a place in one number
        heap = [(r << width) | i for i, r in enumerate(pair) if r is not None]
        heapify(heap)
        while heap:
            least = heappop(heap)
            rank = least >> width
            i = least ^ (rank << width)
            if pair[i] != rank:  # one of the two has been merged since
                continue
            gone = after[i]
            after[i] = stop = after[gone]
            token[i], token[gone], pair[i], pair[gone] = rank, -1, None, None
            if stop < end:
                before[stop] = i
                found = formed((rank << shift) | token[stop])
                if found is not None:
                    pair[i] = found
                    heappush(heap, (found << width) | i)
            if i:
                left = before[i]
                found = pair[left] = formed((token[left] << shift) | rank)
                if found is not None:
                    heappush(heap, (found << width) | left)
        return [t for t in token if t >= 0]


class Encoder:
    """Encodes batches of texts; made once a task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.merged: dict[str, list[int]] = {}

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids end."""
        split = [pre_tokens(t or "") for t in texts]
        number = {form: k for k, form in enumerate(dict.fromkeys(chain.from_iterable(split)))}
        forms = list(number)
        whole = self.vocabulary.ranks([f.encode() for f in forms])
        missing = np.flatnonzero(whole < 0)
        pieces = [self._merged(forms[k]) for k in missing.tolist()]
        sizes = np.ones(len(forms), dtype=np.int64)
        sizes[missing] = [len(p) for p in pieces]
        starts = np.cumsum(sizes) - sizes
        table = np.repeat(whole, sizes)
        table[np.repeat(whole < 0, sizes)] = np.fromiter(chain.from_iterable(pieces), dtype=np.int32)
        used = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), dtype=np.int64, count=sum(map(len, split)))
        ends = np.cumsum(np.concatenate([[0], sizes[used]]))
        ids = table[np.arange(ends[-1]) + np.repeat(starts[used] - ends[:-1], sizes[used])]
        return ids.astype(np.int32), ends[np.cumsum([len(s) for s in split], dtype=np.int64)]

    def _merged(self, form: str) -> list[int]:
        found = self.merged.get(form)
        if found is None:
            if len(self.merged) >= MOST_KNOWN:
                for _ in range(MOST_KNOWN // 2):
                    self.merged.popitem()
            found = self.merged[form] = self.vocabulary.merge(form.encode())
        return found

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.vocabulary.by_id.__getitem__, ids.tolist()))


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The tokens and ranks of a rank file (a line each: the token in Base64, a
    blank, the rank), by default byte_bpe_multi_50k.tiktoken in the folder that the
    environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], decode: bool = False, packed: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each text, in place of ``text``.

    ``packed`` gives the ids as little-endian 32-bit integers in one binary, the
    layout of memory-mapped training files, instead of an array.  With ``decode``
    there is also ``decoded``, the bytes that the ids stand for.  A NULL or empty
    text has no ids, and an empty table gives no rows.  Repeated rows are encoded
    like any others.  Columns with the new names are replaced.
    """
    added = ["ids", "decoded"][: 1 + decode]
    kept = [c for c in docs.columns if c not in ("text", *added)]
    vocabulary = Vocabulary(ranks)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                part = batch.slice(k, ROWS)
                ids, ends = encoder.encode(part.column("text").to_pylist())
                edges = np.concatenate([[0], ends]).astype(np.int32)
                if packed:
                    columns = [pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(edges * 4), pa.py_buffer(ids.astype("<i4"))])]
                else:
                    columns = [pa.ListArray.from_arrays(edges, ids)]
                if decode:
                    columns.append(pa.array([encoder.decode(ids[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *columns], [*kept, *added])

    types = [T.StructField("ids", T.BinaryType() if packed else T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())]
    schema = T.StructType([*(docs.schema[c] for c in kept), *types[: 1 + decode]])
    return docs.select(*kept, "text").mapInArrow(coded, schema)


def document_byte_tokens(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document's byte-level tokens, as digests that two runs or two systems
    can compare.

    Columns: doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit
    integers) and decoded_sha256 (of the bytes that the ids decode to).
    """
    docs = tables.read(spark, base_dir, "documents").select("doc_id", "text")
    both = encode_texts(docs, read_ranks(ranks_path), decode=True, packed=True)
    return both.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
