"""The corpus operators against brute force, on small tables made for the tests.

All texts are made up, insults included.  Every table has NULLs, empty texts,
repeated rows and a column whose name an operator also uses.
"""

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from barwise.llm import bpe, components, langid, mixing, neighbours, ordering, quality, shards, simhash, sketch, toxicity, warc

WORDS = {"en": "the river and old house that stands near with many birds over water".split(), "de": "der alte fluss und das haus welches steht nahe mit vielen vögeln über wasser".split()}


def text(rng, lang="en", n=60):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "er"]) for _ in range(n))


def rows_of(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(1)
    docs = []
    for i in range(240):
        body = text(rng, "de" if i % 3 == 0 else "en", rng.randint(20, 90))
        if i % 6 == 1:
            body = " ".join(w + rng.choice([" idiot", "", " moron"]) for w in body.split())
        if i % 8 == 2:
            body = " ".join(w + "***" for w in body.upper().split())
        docs.append((i, body, "de" if i % 3 == 0 else "en", f"s{i % 4}", len(body), 7))
    docs += [docs[5], docs[5], (240, None, None, None, None, None), (241, "", "en", "s1", 0, 7), (None, "no id here", "en", None, 10, 7), (242, "word " * 30_000, "en", "s0", 150_000, 7)]
    base = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, shard int").write.parquet(f"{base}/documents.parquet")
    labels = [(i, int(i % 8 != 2), int(i % 6 == 1)) for i in range(240)] + [(3, None, None), (None, 1, 1), (5, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("empty"))
    for name, schema in {"documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int", "embeddings": "vec_id long, embedding array<float>", "pages": "page_id long, url string, html string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("job", [toxicity.toxicity_scores, quality.quality_scores, langid.document_languages, shards.document_shards, bpe.document_tokens, simhash.document_components, mixing.document_mix, neighbours.embedding_neighbours, warc.archived_pages], ids=lambda f: f.__name__)
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


@pytest.mark.parametrize("job, label", [(toxicity.toxicity_scores, lambda i: i % 6 == 1), (quality.quality_scores, lambda i: i % 8 != 2)], ids=["toxicity", "quality"])
def test_classifiers_hold_out_and_generalise(spark, corpus, job, label):
    got = rows_of(job(spark, corpus))
    assert len(got) == 246 and all(0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["held_out"] and r["doc_id"] < 240]
    assert len(held) > 20
    assert np.mean([r["predicted"] == label(r["doc_id"]) for r in held]) > 0.9


def test_words_that_begin_alike_have_scores_of_their_own(spark):
    # made-up insults and praise
    rng = random.Random(4)
    body = [" ".join(w + (" worthless" if i % 2 else " worthy") for w in text(rng).split()) for i in range(200)]
    model = toxicity.fit(spark.createDataFrame([(b, i % 2) for i, b in enumerate(body)], "text string, label int"))
    new = spark.createDataFrame([("the worthless worthless river " * 9,), ("the worthy worthy river " * 9,)], "text string")
    insult, praise = (r[0] for r in new.select(model.score(new["text"])["score"]).collect())
    assert insult > 0.9 and praise < 0.1


def test_segments_are_the_maximal_ones():
    """Recursive definition: the best stretch, then the same left and right of it."""

    def best(scores, at=0):
        options = [(sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        if not options or max(options)[0] <= 0:
            return []
        total, _, i, j = max(options, key=lambda o: (o[0], o[1]))
        return [*best(scores[:i], at), (at + i, at + j, total), *best(scores[j:], at + j)]

    rng = np.random.default_rng(3)
    for _ in range(200):
        scores = np.round(rng.normal(-0.3, 2, rng.integers(0, 14)), 3)
        want = best(scores.tolist())
        got = toxicity.segments(scores)
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert np.allclose([g[2] for g in got], [w[2] for w in want])


def test_language_of_held_out_texts(spark, corpus):
    got = rows_of(langid.document_languages(spark, corpus))
    assert {r["lang_pred"] for r in got if r["doc_id"] in (240, 241)} == {"und"}
    held = [r for r in got if r["held_out"] and r["doc_id"] < 240]
    assert all(r["lang_pred"] == ("de" if r["doc_id"] % 3 == 0 else "en") for r in held)


def test_bloom_filter_holds_every_gram_of_more_languages_than_a_word_has_bits():
    grams = {f"l{i:02}": np.arange(i * 50, i * 50 + 80) for i in range(70)}
    made = langid.build_filter(grams)
    for i, name in enumerate(made.languages):
        bits = made.containing(grams[name])[:, i // 64] >> np.uint64(i % 64)
        assert (bits & np.uint64(1)).all()


def test_filter_holds_every_gram_of_a_large_alphabet(spark):
    """Made-up languages of 4,000 characters each: no n-gram is left out for its rank."""
    rng = random.Random(6)
    alphabet = {"a": range(0x4E00, 0x5DA0), "b": range(0x5DA0, 0x6D40)}
    rows = [(" ".join("".join(chr(rng.choice(alphabet[lang])) for _ in range(2)) for _ in range(60)), lang) for lang in alphabet for _ in range(150)]
    model = langid.fit(spark.createDataFrame(rows * 3, "text string, lang string"))
    short = spark.createDataFrame([(" ".join(text.split()[:3]), lang) for text, lang in rows], "text string, lang string")
    assert short.where(model.predict(F.col("text"))["lang"] == F.col("lang")).count() == 300
    assert all((model.coverage(text)[model.languages.index(lang)] > 0.99) for text, lang in rows[::25])


def test_long_texts_are_read_in_parts(monkeypatch):
    text = "Ein Satz, 12 Wörter -- und noch ein Satz. " * 20
    whole = np.concatenate(list(langid.gram_parts(text)))
    monkeypatch.setattr(langid, "PART", 7)
    parts = list(langid.gram_parts(text))
    assert max(map(len, parts)) == 7
    assert np.array_equal(np.concatenate(parts), whole)
    assert not list(langid.gram_parts("12 -- 3")) and not list(langid.gram_parts(None))


def test_sources_that_begin_alike_lie_apart(spark):
    rows = [(i, f"common_crawl_{'ab'[i % 2]}", i % 7) for i in range(480)]
    got = rows_of(shards.hilbert_shards(spark.createDataFrame(rows, "doc_id long, source string, size long"), ["source", "size"], 24, ["doc_id"]))
    both = [k for k in range(24) if len({r["source"] for r in got if r["shard"] == k}) > 1]
    assert len(both) <= 1


def test_quantiles_of_words_with_a_hot_value(spark):
    words = ["m"] * 500 + [f"a{i:03}" for i in range(250)] + [f"z{i:03}" for i in range(250)] + [None] * 9
    df = spark.createDataFrame([(w,) for w in words], "w string").repartition(6)
    known, shares = sorted(w for w in words if w), [0.1, 0.25, 0.5, 0.75, 0.9]
    assert ordering.quantiles(df, "w", shares) == [known[int(s * 1000) - 1] for s in shares]
    assert ordering.quantiles(df.where("w is null"), "w", shares) == []


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    index = shards.hilbert_index(cells, 3)
    path = cells[np.argsort(index)]
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_gapless(spark, corpus):
    got = rows_of(shards.document_shards(spark, corpus))
    slots = [sorted(r["slot"] for r in got if r["shard"] == k) for k in range(24)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1 and sum(map(len, slots)) == 246


def test_row_numbers_follow_the_order(spark):
    df = spark.createDataFrame([(i * 7 % 50,) for i in range(50)], "x int").repartition(5)
    got, total = ordering.numbered(df, [F.col("x")], "n")
    assert total == 50 and all(r["x"] == r["n"] for r in rows_of(got))


def test_tokens_equal_the_tokenizers(spark, corpus):
    from tokenizers import Tokenizer

    definition = bpe.tokenizer_definition()
    plain = Tokenizer.from_str(definition)
    odd = ["It's  HERE\tnow\n\n...", "a<|endoftext|>b <|ENDOFTEXT|>", "ΑΣ ΟΔΟΣ İstanbul", "x,,y 1,000.5 !!! it'S", "\x1c a\x85b", None, ""] + ["one two, three. " * 900]
    assert [x.tolist() for x in bpe.Encoder(definition, mean_words=3).encode(odd)] == [plain.encode(t or "", add_special_tokens=False).ids for t in odd]
    texts = {r["doc_id"]: r["text"] or "" for r in rows_of(spark.read.parquet(f"{corpus}/documents.parquet"))}
    for r in rows_of(bpe.document_tokens(spark, corpus)):
        ids = plain.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(plain.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_joins_are_repaired_for_a_tokenizer_that_keeps_blanks():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    encoder = bpe.Encoder(definition, mean_words=2)
    assert not encoder.by_word
    texts = ["The old house  stands\n\n near  the river, and many birds fly. " * 20, " lead", "trail "]
    assert [x.tolist() for x in encoder.encode(texts)] == [Tokenizer.from_str(definition).encode(t).ids for t in texts]


def test_simhash_bits_by_definition():
    words = "A b\tc D e".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).lower(), seed=42) for i in range(3)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.simhash("A b\tc D e") == want
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0
    assert simhash.simhash("Two words") == xxhash.xxh64_intdigest("two words", seed=42)


def test_every_close_pair_is_linked(spark):
    """Against all pairs, with chains, a large close group and scattered bits."""
    rng = np.random.default_rng(5)
    prints = list(map(int, rng.integers(0, 2**63, 60)))
    for _ in range(400):
        prints.append(prints[rng.integers(len(prints))] ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)))
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= 3:
                root[max(find(a), find(b))] = min(find(a), find(b))
    ids = dict(enumerate(prints))
    least = {}
    for i, p in ids.items():
        least.setdefault(find(p), i)
    df = spark.createDataFrame([(i, p - 2**64 if p >= 2**63 else p) for i, p in ids.items()], "doc_id long, fingerprint long")
    got = {r["doc_id"]: r["component_id"] for r in rows_of(simhash.near_duplicates(df))}
    assert got == {i: least[find(p)] for i, p in ids.items()}


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 150)] + [(7, 7)]
    got = {r["node"]: r["root"] for r in rows_of(components.components(spark.createDataFrame(links, "a long, b long")))}
    assert got == {**{i: 0 for i in range(1, 41)}, **{k: 100 for k in range(101, 150)}}


def test_mix_meets_targets_worked_out_by_hand(spark):
    """Sizes 1000, 100, 100 and 400 (NULL source) with weights 5, 2, 1, 5: all want
    2400 words.  s1 stops at 200 and s2 at 200; s0 and NULL share 2000, where NULL
    stops at 800, so s0 gets 1200."""
    docs = [(i, "s0", 10) for i in range(100)] + [(i, "s1", 5) for i in range(100, 120)] + [(i, "s2", 4) for i in range(120, 145)] + [(i, None, 8) for i in range(145, 195)] + [(195, "s0", 0)]
    got = rows_of(mixing.mix(spark.createDataFrame(docs, "doc_id long, source string, size long")))
    assert {r["source"]: round(r["target"], 6) for r in got} == {"s0": 1200, "s1": 200, "s2": 200, None: 800}
    for source, target in (("s0", 1200), ("s1", 200), ("s2", 200), (None, 800)):
        assert sum(r["copies"] * r["size"] for r in got if r["source"] == source) == target
    assert all(0 <= r["copies"] <= 2 for r in got)


def test_mix_repeats_itself(spark, corpus):
    runs = [sorted((str(r["doc_id"]), r["size"], r["taken"]) for r in rows_of(mixing.document_mix(spark, corpus))) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 246


def test_sketch_estimates_shared_shingles(spark):
    rng = random.Random(2)
    words = [f"w{rng.random()}" for _ in range(4000)]
    whole, half = " ".join(words), " ".join(words[:2000])
    df = spark.createDataFrame([(whole, half), ("", None), ("one two", "one  two "), ("one two", "three")], "a string, b string").select(sketch.sketch(F.col("a")).alias("a"), sketch.sketch(F.col("b")).alias("b"))
    got = rows_of(df.select(sketch.likeness(F.col("a"), F.col("b")).alias("j"), sketch.containment(F.col("b"), F.col("a")).alias("c"), F.size("a").alias("n")))
    assert abs(got[0]["j"] - 0.5) < 0.06 and got[0]["c"] > 0.98 and abs(got[0]["n"] - 1000) < 150
    assert [r["j"] for r in got[1:]] == [1.0, 1.0, 0.0]


def test_short_texts_inside_long_ones(spark):
    rng = random.Random(12)
    words = [f"w{rng.random()}" for _ in range(1200)]
    rows = [(" ".join(words[i : i + 6]), " ".join(words)) for i in range(0, 1200, 6)]
    df = spark.createDataFrame(rows, "a string, b string").select(sketch.sketch(F.col("a")).alias("a"), sketch.sketch(F.col("b")).alias("b"))
    got = rows_of(df.select(sketch.containment(F.col("a"), F.col("b")).alias("c"), (sketch.merged(F.col("a"), F.col("b")) == F.col("b")).alias("same")))
    assert {r["c"] for r in got} == {None, 1.0} and all(r["same"] for r in got)
    pair = spark.createDataFrame([("one two", "three")], "a string, b string").select(sketch.merged(sketch.sketch(F.col("a")), sketch.sketch(F.col("b"))).alias("m"))
    assert len(pair.first()["m"]) in (1, 2)


def test_archives_give_back_every_page(spark, tmp_path):
    long, tail = "<p>" + "long " * 400, "P*M\x18\x00\x00\x00\x00"
    pages = [(1, "http://a", long), (2, "http://b\r\nX: y", long), (3, None, long), (4, "http://c", "short"), (5, "http://c", "short"), (6, "http://d", None), (None, "http://e", "é" * 700), (7, "http://f", tail * 3)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r["page_id"]: r for r in rows_of(warc.read_archives(spark, path))}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert got[page_id]["payload_bytes"] == len(data) and got[page_id]["payload_digest"] == hashlib.sha1(data).hexdigest()
        assert got[page_id]["refers_to"] == (3 if page_id in (1, 2) else None)
        assert got[page_id]["payload"] == (None if page_id in (1, 2) else data)


def test_archives_of_pages_that_share_the_separator(spark, tmp_path):
    shared = "menu " * 9 + warc.SEPARATOR.decode() * 3 + "footer " * 9
    pages = [(i, "http://a", f"{shared} page {i} {shared}") for i in range(300)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    assert {r["page_id"]: bytes(r["payload"]).decode() for r in rows_of(warc.read_archives(spark, path))} == {i: html for i, _, html in pages}


def test_archives_are_plain_zstandard_streams(spark, tmp_path):
    import zstandard

    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([(i, "http://a", f"page {i} " * 50) for i in range(40)], "page_id long, url string, html string").coalesce(1), path)
    data = next(p for p in (tmp_path / "archives").iterdir() if p.name.startswith("part-")).read_bytes()
    assert data[:4] == warc.DICTIONARY_MAGIC
    size = int.from_bytes(data[4:8], "little")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size])).stream_reader(data[8 + size :], read_across_frames=True)
    assert reader.read().count(b"WARC/1.1\r\n") == 40


def test_neighbours_match_brute_force(spark):
    """Clusters, ties, a vector repeated many times, and unusable vectors."""
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(12, 16))
    vectors = {i: (centres[i % 12] + 0.2 * rng.normal(size=16)).astype(np.float32).tolist() for i in range(600)}
    vectors |= {i: vectors[0] for i in range(600, 900)}
    bad = [(900, None), (1000, [0.0] * 16), (1100, [float("nan")] * 16), (1200, [None] * 16), (None, vectors[1])]
    df = spark.createDataFrame([*vectors.items(), *bad, (5, vectors[5])], "vec_id long, embedding array<float>")
    got = rows_of(neighbours.nearest(df, F.col("vec_id") % 100 == 0))
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()), dtype=float)
    hits = 0
    for q in range(0, 900, 100):
        distance = np.sqrt(((matrix - matrix[q]) ** 2).sum(axis=1))
        want = [int(i) for i in ids[np.lexsort((ids, distance))] if i != q][:10]
        mine = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert all(abs(r["score"] - distance[r["vec_id"]]) < 1e-12 for r in mine)
        hits += len(set(want) & {r["vec_id"] for r in mine})
    assert {r["query_id"] for r in got} == set(range(0, 900, 100))
    assert hits >= 85


def test_pipeline_stages_keep_the_table(spark, corpus):
    import corpus_pipeline

    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        assert docs.columns == list(corpus_pipeline.COLUMNS), name
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert not {i for i in ids if i is not None and i < 240 and (i % 8 == 2 or i % 6 == 1)}
    assert len(ids) > 60
    assert corpus_pipeline.STAGES[-1][1](spark, docs, corpus).count() == docs.count()
