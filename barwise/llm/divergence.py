"""How the sources of a corpus differ in their words.

For each language, every source's word frequencies are compared with those of
each other source and of the whole language.  A term stands out in a source if it
is frequent there and rare in the language.  Each partition therefore keeps only
the terms that few others beat on both counts and in name (a dominance skyband),
and just these are merged and ranked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm import tables

#: Terms are runs of ASCII letters, in lower case, and of all characters beyond
#: ASCII.  This maps every other byte to a blank.
_AS_TERMS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: A task hands its counts on when it holds so many.
MOST_HELD = 1_000_000
#: Cells (terms times sources) of the frequency matrices compared at once.
CELLS = 2_000_000
_COUNTS = "lang string, source string, term binary, n long, documents long"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, and for each
    of these groups one row without a term."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def release() -> Iterator[pa.RecordBatch]:
        for (lang, source), (found, within) in held.items():
            terms = [None, *found]
            columns = [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), pa.array(terms, pa.binary()), pa.array([0, *found.values()], pa.int64()), pa.array([0, *map(within.__getitem__, found)], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text")), strict=True):
            words = text.encode().translate(_AS_TERMS).split()
            found, within = held.setdefault((lang, source), (Counter(), Counter()))
            found.update(words)
            within.update(set(words))
        if sum(len(found) for found, _ in held.values()) > MOST_HELD:
            yield from release()
    yield from release()


def term_counts(docs: DataFrame, least_documents: int = 30) -> DataFrame:
    """(lang, source, term, n, lang_n, leads) for every term in at least
    ``least_documents`` documents of its language, and a row with a NULL term for
    each source of a language.

    ``n`` and ``lang_n`` count occurrences in the source and in the language;
    ``leads`` is true in one row of each term and language.  NULLs count as ''.
    """
    filled = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = filled.mapInArrow(_count, _COUNTS).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term")
    totals = counted.withColumns({"lang_n": F.sum("n").over(term), "in_lang": F.sum("documents").over(term), "leads": F.row_number().over(term.orderBy("source")) == 1})
    known = totals.where(F.col("term").isNull() | (F.col("in_lang") >= least_documents))
    return known.select("lang", "source", F.col("term").cast("string").alias("term"), "n", "lang_n", F.col("leads") & F.col("term").isNotNull())


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed frequency in billionths, rounded down, plus 1.  Exact: the product
    is a decimal of up to 31 digits."""
    scaled = (count + 5).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    whole = F.call_function("div", scaled, (total + terms * 5).cast("decimal(20,0)"))
    return F.when(terms > 0, whole + 1).otherwise(0)


def dominated(more: np.ndarray, less: np.ndarray, name: np.ndarray, k: int) -> np.ndarray:
    """Which items at least ``k`` others beat: none of these is behind in any of
    ``more`` (higher is better), ``less`` (lower is better) and ``name``."""
    beaten = np.zeros(len(more), dtype=bool)
    order = np.lexsort((name, less, -more))  # whoever beats an item comes before it
    band = order[:0]
    for start in range(0, len(order), 512):
        new = order[start : start + 512]
        rivals = np.concatenate([band, new])
        wins = (more[rivals] >= more[new, None]) & (less[rivals] <= less[new, None]) & (name[rivals] < name[new, None])
        beaten[new] = wins.sum(axis=1) >= k
        band = np.concatenate([band, new[~beaten[new]]])
    return beaten


def skyband(terms: DataFrame, k: int) -> DataFrame:
    """The rows of (lang, source, term, n, lang_n, ...) that can be among a source's
    ``k`` most outstanding terms, and perhaps some more.

    A term that ``k`` others of the same partition beat is left out, first where
    the rows are, then where those of a source have come together.
    """

    def retained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = np.zeros(len(batch), dtype=bool)
            for rows in batch.groupby(["lang", "source"], sort=False).indices.values():
                part = batch.iloc[rows]
                name = np.argsort(np.argsort(part["term"].to_numpy(dtype=object), kind="stable"))
                out[rows] = dominated(part["n"].to_numpy(), part["lang_n"].to_numpy(), name, k)
            yield batch[~out]

    merged = terms.mapInPandas(retained, terms.schema).repartition("lang", "source")
    return merged.mapInPandas(retained, terms.schema)


def _distances(rows: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Summed differences between all sources of a language over a block of terms."""
    sources = sources.sort_values("source", ignore_index=True)
    terms, at = np.unique(rows["term"].to_numpy(dtype=object), return_inverse=True)
    share = np.tile(sources["absent"].to_numpy(dtype=np.int64), (len(terms), 1))
    share[at, sources["source"].searchsorted(rows["source"])] = rows["p"]
    parts = []
    for i, source in enumerate(sources["source"]):
        apart = np.abs(share - share[:, i : i + 1]).sum(axis=0)
        parts.append(pd.DataFrame({"lang": sources["lang"], "source": source, "item": sources["source"], "value": apart}).drop(index=i))
    return pd.concat(parts)


def divergence(docs: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """How far each source of a language is from the others, and what marks it.

    Columns: lang, source, part, item, value, rank.  In part ``pair`` the item is
    another source of the language and the value the sum of the differences in
    frequency over all terms that at least ``least_documents`` documents of the
    language hold.  In part ``term`` the item is a term more frequent in the source
    than in the language and the value that difference; only the first ``top``
    are listed.  Frequencies are smoothed and counted in billionths.

    NULL text, lang and source count as ''.  Repeated rows count each time.  A
    language without such terms has pairs of value 0.  No documents, no rows.
    """
    counts = tables.stored(term_counts(docs, least_documents).toDF("lang", "source", "term", "n", "lang_n", "leads"))
    by_source = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("leads").alias("leading"))
    lang = Window.partitionBy("lang")
    groups = tables.stored(by_source.select("lang", "source", "total", F.sum("total").over(lang).alias("lang_total"), F.sum("leading").over(lang).alias("terms"), F.count("*").over(lang).alias("sources")))
    blocks = F.ceil(F.col("terms") * F.col("sources") / CELLS) + 1
    known = counts.where("term is not null").join(groups, ["lang", "source"])
    shares = known.select("lang", "source", "term", "n", "lang_n", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"), F.pmod(F.xxhash64("term"), blocks).alias("block"))

    absent = _share(F.lit(0), F.col("total"), F.col("terms"))
    everywhere = groups.select("lang", "source", absent.alias("absent"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block")).toDF("lang", "source", "absent", "block")
    apart = shares.select("lang", "source", "term", "p", "block").groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInPandas(_distances, "lang string, source string, item string, value long")
    pairs = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    marked = skyband(shares.where("n > 0 and p > q").select("lang", "source", "term", "n", "lang_n", "p", "q"), top)
    terms = marked.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked_terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).union(ranked_terms)


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which sources of each language use other words than the rest, and which
    words: see ``divergence``."""
    return divergence(tables.read(spark, base_dir, "documents").select("lang", "source", "text"))


#: The same report in DuckDB's SQL.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc, lang, source, unnest(words) AS term FROM docs
), kept AS (
    SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), found AS (
    SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL
), cells AS (
    SELECT g.lang, g.source, k.term, coalesce(f.n, 0)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM docs) g JOIN kept k USING (lang) LEFT JOIN found f USING (lang, source, term)
), sums AS (
    SELECT *, sum(n) OVER (PARTITION BY lang, source) AS total, sum(n) OVER (PARTITION BY lang, term) AS lang_n,
        sum(n) OVER (PARTITION BY lang) AS lang_total, count(*) OVER (PARTITION BY lang, source) AS v
    FROM cells
), shares AS (
    SELECT lang, source, term, n, 1 + (1000000000 * (n + 5)) // (total + 5 * v) AS p, 1 + (1000000000 * (lang_n + 5)) // (lang_total + 5 * v) AS q
    FROM sums
), apart AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM (SELECT DISTINCT lang, source FROM docs) a JOIN (SELECT DISTINCT lang, source FROM docs) b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN apart x ON x.lang = a.lang AND x.source = a.source AND x.item = b.source
), both_parts AS (
    FROM pairs UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
FROM both_parts QUALIFY part = 'pair' OR rank <= 50
"""
