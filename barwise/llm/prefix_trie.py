"""The trie of what conversations have in common from their start.

Identical conversations are first collapsed into one weighted sequence.  Only
sequences spread over their prefixes, and those that are no proper prefix of
another one are the leaves.  A turn is known by 128 bits of hashes, so texts are
hashed once and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm import tables
from barwise.llm.mixing import word_count

KEY = ["depth", "a", "b"]


def _steps(turns: DataFrame) -> DataFrame:
    """A row for each turn: the key of the sequence up to it (``a``, ``b``) and up
    to the one before (``up_a``, ``up_b``), its words, and whether it is the last."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    narrow = turns.where("conv_id is not null").select("conv_id", "turn", word_count(text).alias("words"), F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = narrow.withColumns({"depth": F.row_number().over(order), "last": F.lead("x").over(order).isNull()})
    placed = placed.withColumns({"x": F.xxhash64("depth", "x"), "y": F.xxhash64("depth", "y")})
    keyed = placed.withColumns({"a": F.bit_xor("x").over(so_far), "b": F.bit_xor("y").over(so_far)})
    return keyed.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("up_a"), F.col("b").bitwiseXOR(F.col("y")).alias("up_b"), "words", "last")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Every distinct beginning of a conversation, and where conversations end.

    ``turns`` has conv_id, turn, role and text.  Turns are in the order of
    ``turn``, NULL first; ties are in an order that depends on their contents only.
    NULL role or text counts as ''.  Repeated rows are repeated turns.  Turns
    without a conv_id are left out.  ``conversations`` (conv_id) may name further
    conversations, which have no turns.

    The first table has a row for each node, which is named by the smallest conv_id
    that begins so and its depth (0 for the root): conv_id, depth, parent_conv_id,
    n_convs, n_children, n_leaves (childless nodes in its subtree, which includes
    the node) and saved_tokens (words that the subtree's turns take beyond one copy
    each).  The second has a row for each conversation, ``member``, with conv_id and
    depth of the node where it ends.  No conversations, no rows.
    """
    steps = tables.stored(_steps(turns))
    ends = steps.where("last").select("conv_id", *KEY)
    if conversations is not None:
        named = conversations.select("conv_id").where("conv_id is not null").distinct()
        silent = named.join(ends.select("conv_id"), "conv_id", "left_anti")
        ends = ends.union(silent.selectExpr("conv_id", "0", "0L", "0L"))

    # identical conversations become one sequence; leaves are no proper prefix of any
    sequences = tables.stored(ends.groupBy(*KEY).agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id")))
    inner = steps.select((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).distinct()
    leaves = sequences.join(inner, KEY, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weighted = sequences.select("conv_id", "weight").join(leaves, "conv_id", "left").fillna(0, ["leaf"])
    below = steps.drop("last").join(weighted, "conv_id")
    root = weighted.selectExpr("conv_id", "0 as depth", "0L as a", "0L as b", "0L as up_a", "0L as up_b", "0L as words", "weight", "leaf")
    paths = tables.stored(below.unionByName(root))

    same = [F.any_value(c).alias(c) for c in ("up_a", "up_b", "words")]
    nodes = tables.stored(paths.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"), *same))

    # a node's savings count once on the path of the conversation that names it, and
    # from there for every node above
    savings = nodes.select("conv_id", *KEY, ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), F.lit(False).alias("path"))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    along = paths.select("conv_id", *KEY, F.lit(0).cast("long").alias("saved"), F.lit(True).alias("path")).union(savings)
    saved = along.withColumn("saved", F.sum("saved").over(deeper)).where("path").groupBy(*KEY).agg(F.sum("saved").alias("saved_tokens"))

    up = [(F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")]
    children = nodes.where("depth > 0").select(*up).groupBy(*KEY).agg(F.count("*").alias("n_children"))
    counted = nodes.join(saved, KEY).join(children, KEY, "left").fillna(0, ["n_children"])
    counted = tables.stored(counted)
    parents = counted.select(F.col("depth").alias("p"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    found = tables.join_by_size(counted.withColumn("p", F.col("depth") - 1), parents, ["p", "up_a", "up_b"], "n_children", "parent_conv_id")
    wanted = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]

    named = sequences.drop("conv_id").join(nodes.select(*KEY, F.col("conv_id").alias("first")), KEY)
    members = tables.join_by_size(ends.withColumnRenamed("conv_id", "member"), named, KEY, "weight", "first")
    return found.select(*[F.col(c).cast("long") for c in wanted]), members.select(F.col("first").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "member")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, sha = None, hashlib.sha256()
    for batch in batches:
        first, depth, member = (batch.column(c).to_numpy() for c in ("conv_id", "depth", "member"))
        new = np.flatnonzero((np.diff(first) != 0) | (np.diff(depth) != 0)) + 1
        done = []
        for a, b in zip([0, *new.tolist()], [*new.tolist(), len(first)], strict=True):
            if b == 0:
                continue
            if node == (first[a], depth[a]):
                sha.update(b",")
            else:
                if node:
                    done.append((*node, sha.hexdigest()))
                node, sha = (first[a], depth[a]), hashlib.sha256()
            sha.update(",".join(map(str, member[a:b].tolist())).encode())
        yield _digests(done)
    yield _digests([(*node, sha.hexdigest())] if node else [])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    types = {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], list(types))


def end_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256) for each node where conversations end: the
    SHA-256 of their ids in ascending order, with commas between.

    The ids of a node pass through one task as a stream, since the digest of a
    text can't be put together from parts; none are held.
    """
    sorted_ends = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
    return sorted_ends.select("conv_id", "depth", "member").mapInArrow(_digest, "conv_id long, depth long, ends_sha256 string")
