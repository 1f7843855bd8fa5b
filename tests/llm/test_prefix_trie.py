"""The prefix trie against its definition, on made-up chats."""

import hashlib
import random
from collections import defaultdict

from barwise.llm import prefix_trie, tables

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def by_definition(chats):
    """The expected node rows and who ends where, from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    nodes, ends = [], []
    for node, of in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m != n and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        nodes.append((min(of), len(node), parent, len(of), len(children), len(leaves), saved))
        ends += [(min(of), len(node), c) for c in of if len(chats[c]) == len(node)]
    return nodes, ends


def chats():
    """A third of all chats are the same; many share their first turns; one is long."""
    rng = random.Random(5)
    made = {i: [("user", f"hello {rng.randrange(3)}"), ("bot", "how can I help")][: rng.randrange(3)] + [("user", f"word {rng.randrange(2)}") for _ in range(rng.randrange(4))] for i in range(200)}
    made |= {i: [("user", "same old question"), ("bot", "same answer")] for i in range(200, 300)}
    made |= {300: [("user", "same old question")] * 400, 301: [("", ""), ("user", "")], 302: []}
    return made


def rows_of(df):
    return sorted(df.collect(), key=lambda r: tuple(-1 if x is None else x for x in r))


def test_trie_equals_its_definition(spark):
    made = chats()
    rows = [(c, d, role or None, text or None, 7) for c, turns in made.items() for d, (role, text) in enumerate(turns)] + [(None, 1, "user", "nobody's", 7)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(6)
    ids = spark.createDataFrame([(c,) for c in [*made, 302, None]], "conv_id long")
    nodes, ends = prefix_trie.prefix_trie(turns, ids)
    want_nodes, want_ends = by_definition(made)
    assert [tuple(r) for r in rows_of(nodes)] == sorted(want_nodes, key=lambda r: tuple(-1 if x is None else x for x in r))
    assert [tuple(r) for r in rows_of(ends)] == sorted(want_ends)

    listed = defaultdict(list)
    for c, d, member in sorted(want_ends):
        listed[c, d].append(str(member))
    got = {(r["conv_id"], r["depth"]): r["ends_sha256"] for r in prefix_trie.end_digests(ends).collect()}
    assert got == {k: hashlib.sha256(",".join(v).encode()).hexdigest() for k, v in listed.items()}


def test_turns_without_numbers_come_first_and_repeats_count(spark):
    rows = [(1, 2, "u", "b", 0), (1, None, "u", "a", 0), (2, 5, "u", "a", 0), (2, 6, "u", "b", 0), (2, 6, "u", "b", 0)]
    nodes, _ = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert [(r["conv_id"], r["depth"], r["n_convs"]) for r in rows_of(nodes)] == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (2, 3, 1)]


def test_no_conversations_no_rows(spark):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == prefix_trie.end_digests(ends).count() == 0


def test_join_by_size_finds_large_and_small_groups(spark):
    rows = spark.createDataFrame([(1 if i % 3 else i,) for i in range(3000)], "k long")
    groups = rows.groupBy("k").count().where("k <> 6").selectExpr("k", "count as n", "k * 10 as v")
    got = tables.join_by_size(rows, groups, ["k"], "n", "v", most=50).collect()
    assert len(got) == 3000 and all(r["v"] == (None if r["k"] == 6 else r["k"] * 10) for r in got)
