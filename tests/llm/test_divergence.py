"""The report on sources against the same report in SQL and against brute force."""

import random

import duckdb
import numpy as np

from barwise.llm import divergence

SCHEMA = "lang string, source string, text string, rank int"


def test_skyband_counts_who_beats_whom():
    rng = np.random.default_rng(1)
    for size, k in ((0, 1), (1, 1), (700, 1), (1300, 5)):
        more, less, name = rng.integers(0, 40, size), rng.integers(0, 40, size), rng.permutation(size)
        wins = (more[None] >= more[:, None]) & (less[None] <= less[:, None]) & (name[None] < name[:, None])
        assert (divergence.dominated(more, less, name, k) == (wins.sum(axis=1) >= k)).all()


def made_up_documents():
    """Sources with words of their own, one with a third of all rows, and a language
    whose words are all rare."""
    rng = random.Random(8)
    rows = []
    for i in range(600):
        source = "hot" if i % 3 == 0 else f"s{i % 7}"
        words = [f"w{'abcdefghij'[rng.randrange(10)]}{'xyz'[rng.randrange(3)]}" for _ in range(30)] + [f"only{source}"] * rng.randrange(4)
        rows.append(("en", source, " ".join(words).title(), i))
    rows += [("fr", s, "Été, ÉTÉ l'été", 0) for s in ("a", "b") for _ in range(20)]
    rows += [("xx", "a", "rare words", 0), ("xx", "b", None, 0), (None, None, "nothing known", None), ("en", "silent", "12 34", 1), ("en", None, "", 1)]
    return rows + rows[:5] * 3


def test_report_equals_the_sql(spark, monkeypatch):
    monkeypatch.setattr(divergence, "CELLS", 50)  # several blocks of terms a language
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in divergence.divergence(docs).collect())
    documents = spark.createDataFrame(rows, SCHEMA).toPandas()  # read by the SQL under this name
    assert len(documents) == len(rows)
    want = sorted(duckdb.sql(divergence.SOURCE_DIVERGENCE_SQL).fetchall())
    assert got == want
    assert ("xx", "a", "pair", "b", 0, 1) in got
    assert {r[3] for r in got if r[1] == "hot" and r[2] == "term"} >= {"onlyhot"}


def test_few_terms_are_listed_in_order(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    whole = [r for r in divergence.divergence(docs).collect() if r["part"] == "term"]
    few = [r for r in divergence.divergence(docs, top=3).collect() if r["part"] == "term"]
    assert sorted(few) == sorted(r for r in whole if r["rank"] <= 3)


def test_no_documents_no_rows(spark):
    assert divergence.divergence(spark.createDataFrame([], SCHEMA)).count() == 0
