"""Language identification with a bit-sliced Bloom filter of n-grams.

Each row of the filter is a bit mask over all languages, so one lookup of an
n-gram tells every language that contains it.  Counting the bits of a language
over a text, less the hits that the filter's false positives explain, tells
how much of the text that language covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm import tables

UNKNOWN = "und"
#: N-grams are counted in so many hash cells, whatever the corpus holds.
CELLS = 1 << 20
GRAM = 3
#: So many n-grams are held as numbers at a time, however long a text is.
PART = 1 << 18
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9), np.uint64(0xD6E8FEB86659FD93))


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def gram_parts(text: str | None) -> Iterator[np.ndarray]:
    """The hash cell of every n-gram of a text, repeats included, in arrays of
    bounded length: lower-case letters, with each run of anything else as one
    blank, also at both ends.  Nothing if the text has no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), dtype=np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return
    codes = np.concatenate([[0], np.where(letter, codes, 0), [0]]).astype(np.uint32)
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    for at in range(0, len(codes) - GRAM + 1, PART):
        part = codes[at : at + PART + GRAM - 1].astype(np.uint64)
        mixed = np.zeros(len(part) - GRAM + 1, dtype=np.uint64)
        for k in range(GRAM):
            mixed = (mixed ^ part[k : k + len(mixed)]) * _MIX[0]
            mixed ^= mixed >> np.uint64(29)
        yield (mixed % np.uint64(CELLS)).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilter:
    """``masks[row, word]`` has bit b set if language 64 * word + b is in that
    row of the Bloom filter."""

    languages: tuple[str, ...]
    masks: np.ndarray
    hashes: int
    false_rate: np.ndarray

    def containing(self, cells: np.ndarray) -> np.ndarray:
        """For each n-gram, the bit mask of the languages that contain it."""
        found = np.full((len(cells), self.masks.shape[1]), np.uint64(0xFFFFFFFFFFFFFFFF))
        for k in range(self.hashes):
            found &= self.masks[_row(cells, k, len(self.masks))]
        return found

    def coverage(self, text: str | None) -> np.ndarray | None:
        """The share of the text's n-grams in each language, corrected for false
        positives; None if the text has no letter."""
        hits, grams = np.zeros(len(self.languages)), 0
        for cells in gram_parts(text):
            found = self.containing(cells)
            hits += [((found[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).sum() for i in range(len(self.languages))]
            grams += len(cells)
        if not grams:
            return None
        return np.clip((hits / grams - self.false_rate) / (1 - self.false_rate), 0, 1)

    def predict(self, text: Column) -> Column:
        """struct<lang, score>: the language that covers most of a text (of
        equals, the first by name) and its share of all coverage.  Without
        letters, or with no language learned, ``und`` and 0."""
        model = self

        @F.pandas_udf("lang string, score double")
        def predicted(texts: pd.Series) -> pd.DataFrame:
            rows = []
            for text in texts:
                share = model.coverage(text) if model.languages else None
                if share is None:
                    rows.append((UNKNOWN, 0.0))
                else:
                    rows.append((model.languages[int(share.argmax())], float(share.max() / max(share.sum(), 1e-12))))
            return pd.DataFrame(rows, columns=["lang", "score"])

        return predicted(text)


def _row(cells: np.ndarray, k: int, rows: int) -> np.ndarray:
    mixed = (cells.astype(np.uint64) + np.uint64(1)) * _MIX[k]
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(rows)).astype(np.int64)


def build_filter(grams: dict[str, np.ndarray], bits_per_gram: int = 16, hashes: int = 3) -> LanguageFilter:
    """A filter over the n-gram cells of each language."""
    languages = tuple(sorted(grams))
    rows = max(64, bits_per_gram * max((len(c) for c in grams.values()), default=0))
    masks = np.zeros((rows, max(1, -(-len(languages) // 64))), dtype=np.uint64)
    for i, language in enumerate(languages):
        for k in range(hashes):
            masks[_row(np.asarray(grams[language]), k, rows), i // 64] |= np.uint64(1 << (i % 64))
    filled = np.array([((masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))])
    return LanguageFilter(languages, masks, hashes, filled**hashes)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, texts in batch.groupby("lang")["text"]:
            total = totals.setdefault(language, np.zeros(CELLS, dtype=np.int64))
            waiting, grams = [], 0
            for cells in chain.from_iterable(map(gram_parts, texts)):
                waiting.append(cells)
                grams += len(cells)
                if grams >= PART:
                    total += np.bincount(np.concatenate(waiting), minlength=CELLS)
                    waiting, grams = [], 0
            if waiting:
                total += np.bincount(np.concatenate(waiting), minlength=CELLS)
    for language, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": language, "cell": seen, "n": counts[seen]})


def fit(labelled: DataFrame, noise: int = 3, stray: float = 0.01) -> LanguageFilter:
    """Learn from (text, lang) rows; NULLs are left out.

    N-grams are counted over all rows.  The filter holds every n-gram of a language
    but those that are noise there: fewer than ``noise`` occurrences, or a share
    below ``stray`` times that of the language where the n-gram is most frequent, as
    names and passages from other languages leave them.  A language with fewer
    n-grams than that in all keeps what it has.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    counts = known.mapInPandas(_count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    lang = Window.partitionBy("lang")
    share = counts.withColumns({"share": F.col("n") / F.sum("n").over(lang), "most_n": F.max("n").over(lang)})
    seen = share.where(F.col("n") >= F.least(F.lit(noise), F.col("most_n")))
    kept = seen.withColumn("most", F.max("share").over(Window.partitionBy("cell"))).where(F.col("share") >= stray * F.col("most"))
    rows = kept.select("lang", "cell").toPandas().sort_values(["lang", "cell"])
    return build_filter({language: cells.to_numpy() for language, cells in rows.groupby("lang")["cell"]})


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the documents' own labels.

    Columns: doc_id, held_out (not learned from), lang_pred, score in [0, 1].
    Documents whose CRC-32 fold of 3 is 1 are held out.
    """
    docs = tables.read(spark, base_dir, "documents")
    model = fit(docs.where(tables.fold(F.col("doc_id"), 3) != 1))
    found = docs.select("doc_id", tables.in_fold(F.col("doc_id"), 3, 1).alias("held_out"), model.predict(F.col("text")).alias("x"))
    return found.select("doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score")
