"""Exact BPE encoding that reuses what documents share.

Texts are cut into chunks where a rolling hash of the last bytes says so, so a
passage is cut alike in every document.  Each task encodes a chunk once.  Where
two chunks meet, the words at the join are encoded together; if that differs from
what the chunks gave, the chunks are merged and encoded anew until all agree.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm import tables

#: Bytes that the rolling hash covers, and mean words of a chunk.
WINDOW, MEAN_WORDS = 12, 128
#: When a task knows more chunks or words than this, it forgets the newer half;
#: what is frequent was met early.
MOST_CHUNKS, MOST_WORDS = 8_000, 450_000
#: Texts encoded at once.
ROWS = 200
_MARKS = b".,!*%&$#"
_WORD_MARK = re.compile(rb"([a-z])([.,!*%&$#])")


def cut(data: bytes, mean_words: int = MEAN_WORDS) -> list[bytes]:
    """The chunks of a text, each up to and with a blank or a line end."""
    octets = np.frombuffer(data, np.uint8)
    gaps = np.flatnonzero((octets == 32) | (octets == 10))
    gaps = gaps[gaps >= WINDOW]
    rolled = np.zeros(len(gaps), dtype=np.uint32)
    for k in range(WINDOW, 0, -1):
        rolled = rolled * np.uint32(0x01000193) + octets[gaps - k]
    ends = gaps[((rolled * np.uint32(0x9E3779B1)) >> np.uint32(16)) % np.uint32(mean_words) == 0] + 1
    edges = [0, *ends.tolist(), len(data)]
    return [data[a:b] for a, b in zip(edges, edges[1:], strict=False) if b > a]


class Encoder:
    """Encodes batches of texts as the tokenizer would, without special tokens
    added, padding or truncation."""

    def __init__(self, definition: str, mean_words: int = MEAN_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task a core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.mean_words = mean_words
        self.chunks: dict[bytes, bytes] = {}
        self.words: dict[bytes, bytes] = {}
        self.pieces: list[str] | None = None
        self.by_word = self._words_stand_alone()
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.any_case = self.by_word and self._same([(a.upper(), a) for a in (b"ab", b"it's", b"x1y")])
        self.marks_apart = self.by_word and self._same([(b"ab" + m * n + e, b"ab " + m * n + e) for m in (bytes([c]) for c in _MARKS) for n in (1, 3) for e in (b"", b"c", b"1")])

    def _encoded(self, pieces: list[bytes]) -> list[bytes]:
        """Each piece's ids as packed 32-bit integers."""
        found = self.tokenizer.encode_batch([p.decode() for p in pieces], add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _words_stand_alone(self) -> bool:
        """Whether this tokenizer drops blanks and line ends and never joins
        words across them, so that words can be encoded one by one."""
        for a, b in ((b"ab", b"c"), (b"a.", b"1"), (b"1", b"2"), (b"'", b"s")):
            first, second, *both = self._encoded([a, b, a + b" " + b, a + b"\n" + b, b" " + a + b" \n " + b + b"\n"])
            if any(x != first + second for x in both):
                return False
        return True

    def _same(self, pairs: list[tuple[bytes, bytes]]) -> bool:
        found = self._encoded([x for pair in pairs for x in pair])
        return found[::2] == found[1::2]

    def _split(self, piece: bytes) -> list[bytes]:
        """The words of a chunk in as few different forms as this tokenizer
        allows: without capitals, and with marks apart from the word before."""
        if self.any_case:
            lower = piece.lower()
            if not any(t in lower for t in self.special):
                piece = lower
        if self.marks_apart:
            piece = _WORD_MARK.sub(rb"\1 \2", piece)
        return piece.replace(b"\n", b" ").split(b" ")

    def _learn(self, pieces: set[bytes]) -> None:
        new = [p for p in pieces if p not in self.chunks]
        if len(self.chunks) + len(new) > MOST_CHUNKS:
            _forget_half(self.chunks)
            new = [p for p in pieces if p not in self.chunks]
        if not self.by_word:
            self.chunks.update(zip(new, self._encoded(new), strict=True))
            return
        split = [self._split(p) for p in new]
        wanted = set(chain.from_iterable(split))
        unknown = [w for w in wanted if w not in self.words]
        if len(self.words) + len(unknown) > MOST_WORDS:
            _forget_half(self.words)
            unknown = [w for w in wanted if w not in self.words]
        for k in range(0, len(unknown), 20_000):
            part = unknown[k : k + 20_000]
            self.words.update(zip(part, self._encoded(part), strict=True))
        word = self.words.__getitem__
        self.chunks.update((p, b"".join(map(word, ws))) for p, ws in zip(new, split, strict=True))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        docs = [cut((t or "").encode(), self.mean_words) for t in texts]
        agrees: dict[tuple[bytes, bytes], bool] = {}
        while True:
            self._learn(set(chain.from_iterable(docs)))
            joins = {_join(a, b) for doc in docs for a, b in zip(doc, doc[1:], strict=False)}
            new = [j for j in joins if j not in agrees]
            if new:
                apart = self._encoded([side for join in new for side in join])
                together = self._encoded([a + b for a, b in new])
                agrees.update((j, apart[2 * i] + apart[2 * i + 1] == t) for i, (j, t) in enumerate(zip(new, together, strict=True)))
            if all(agrees[j] for j in joins):
                return [np.frombuffer(b"".join(map(self.chunks.__getitem__, doc)), dtype="<u4").astype(np.int32) for doc in docs]
            docs = [_merged(doc, agrees) for doc in docs]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The texts that the tokenizer gives for ids, special tokens included."""
        if self.tokenizer.decoder:
            return self.tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)
        if self.pieces is None:  # without a decoder, tokens are joined with blanks
            self.pieces = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        return [" ".join(map(self.pieces.__getitem__, x.tolist())) for x in ids]


def _forget_half(known: dict[bytes, bytes]) -> None:
    for _ in range(len(known) // 2):
        known.popitem()


def _join(a: bytes, b: bytes) -> tuple[bytes, bytes]:
    """The last word of one chunk, with what follows it, and the first of the next."""
    last = max(a.rfind(b" ", 0, -1), a.rfind(b"\n", 0, -1)) + 1
    ends = [k for k in (b.find(b" ", 1), b.find(b"\n", 1)) if k > 0]
    return a[last:], b[: min(ends, default=len(b))]


def _merged(doc: list[bytes], agrees: dict[tuple[bytes, bytes], bool]) -> list[bytes]:
    out = doc[:1]
    for before, piece in zip(doc, doc[1:], strict=False):
        if agrees[_join(before, piece)]:
            out.append(piece)
        else:
            out[-1] += piece
    return out


def encode_texts(docs: DataFrame, definition: str, decode: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each text, in place of ``text``.

    With ``decode`` there is also ``decoded``, the text that the ids give, special
    tokens included.  A NULL text has no ids.  Columns with the new names are
    replaced.  ``definition`` is the content of a tokenizer's JSON file, so
    workers need no access to the file.
    """
    added = ["ids", "decoded"][: 1 + decode]
    kept = [c for c in docs.columns if c not in ("text", *added)]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition)  # its memory goes with the task
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                part = batch.slice(k, ROWS)
                ids = encoder.encode(part.column("text").to_pylist())
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                columns = [pa.ListArray.from_arrays(ends, np.concatenate(ids))]
                if decode:
                    columns.append(pa.array(encoder.decode(ids), pa.string()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *columns], [*kept, *added])

    types = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    schema = T.StructType([*(docs.schema[c] for c in kept), *types[: 1 + decode]])
    return docs.select(*kept, "text").mapInArrow(coded, schema)


def tokenizer_definition(path: str | None = None) -> str:
    """The content of a tokenizer file, by default word_bpe_49k.json in the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens, as digests that two runs or two systems can
    compare.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids with blanks
    between) and decoded_sha256 (of the text that the ids decode to).
    """
    definition = tokenizer_definition(tokenizer)
    both = encode_texts(tables.read(spark, base_dir, "documents").select("doc_id", "text"), definition, decode=True)
    digits = F.array_join(F.col("ids").cast("array<string>"), " ")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(digits, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
