"""Mix sources to target sizes by entropy balancing.

Each document gets the rate that departs least, in relative entropy, from one
copy each while every source meets its target.  That rate is exponential in the
document's size, up to the limit on copies.  One parameter a source, found by
Newton's method on the convex dual, sets the tilt.  Rates are then rounded to
whole copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from barwise.llm import tables
from barwise.llm.ordering import numbered

#: Documents of a source are rounded in blocks of about so many.
BLOCK = 4000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code point order, NULL last, weigh ``weights``, repeated as often
    as needed, and share ``share`` times the size of all.  No target exceeds
    ``most`` times its source's size; the excess goes to the others by weight.
    """
    ranked, _ = numbered(sources, [F.col("source").asc_nulls_last()], "rank")
    weighed = ranked.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int")))
    full = F.col("source_size") * F.lit(float(most))
    total = share * float(weighed.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0])
    level, filled = 0.0, -1
    while True:
        over = F.col("weight") * level >= full if filled >= 0 else F.lit(False)
        row = weighed.agg(F.count_if(over).alias("filled"), F.sum(F.when(over, full).otherwise(0.0)).alias("taken"), F.sum(F.when(~over, F.col("weight"))).alias("open")).first()
        if row["filled"] == filled or not row["open"]:
            break
        filled, level = row["filled"], (total - row["taken"]) / row["open"]
    target = F.least(F.col("weight") * level, full) if row["open"] else full
    return weighed.select("source", "source_size", target.alias("target"))


def balance(sizes: DataFrame, targets: DataFrame, most: float, tolerance: float = 1e-6, steps: int = 60) -> DataFrame:
    """``targets`` with ``tilt``: a document of size s then has the rate
    min(most, exp(tilt * s / mean size of its source)).

    ``sizes`` has (source, size, n) with n documents each.  Every step adds up
    the sizes and their slopes over all documents, then moves each source's tilt.
    """
    mean = sizes.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean")).withColumnRenamed("source", "of")
    inf = float("inf")
    state = targets.join(mean, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    open_end = F.col("target") >= F.col("source_size") * most * (1 - 1e-12)
    start = F.when(open_end, F.lit(inf)).when(F.col("target") <= 0, F.lit(-inf)).otherwise(F.log(F.col("target") / F.col("source_size")))
    state = tables.stored(state.withColumns({"tilt": start, "low": F.lit(-inf), "high": F.lit(inf)}))
    for _ in range(steps):
        moving = state.where(F.abs("tilt") < inf)
        at = sizes.withColumnRenamed("source", "of").join(moving, F.col("source").eqNullSafe(F.col("of")))
        x = F.col("size") / F.col("mean")
        rate = F.least(F.exp(F.col("tilt") * x), F.lit(float(most)))
        words = F.col("n") * F.col("size") * rate
        sums = at.groupBy("of").agg(F.sum(words).alias("got"), F.sum(F.when(rate < most, words * x).otherwise(0.0)).alias("slope"))
        new = state.join(sums, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
        low = F.when(F.col("got") < F.col("target"), F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("got") >= F.col("target"), F.col("tilt")).otherwise(F.col("high"))
        reach = 1 + F.abs("tilt")
        move = F.log(F.col("target") / F.col("got")) * F.col("got") / F.greatest(F.col("slope"), F.lit(1e-300))
        moved = F.col("tilt") + F.greatest(-reach, F.least(reach, move))
        inside = (moved > low) & (moved < high)
        tilt = F.when(F.col("got").isNull(), F.col("tilt")).when(inside, moved).otherwise((low + high) / 2)
        off = F.abs(F.col("got") / F.col("target") - 1)
        state = tables.stored(new.select("source", "source_size", "target", "mean", F.when(off <= tolerance, F.col("tilt")).otherwise(tilt).alias("tilt"), low.alias("low"), high.alias("high"), off.alias("off")))
        if (state.agg(F.max("off")).first()[0] or 0) <= tolerance:
            break
        state = state.drop("off")
    return state.select("source", "source_size", "target", "mean", "tilt")


def _rounded(size: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Whole copies next to each rate.  From the largest document down, each
    takes the number that keeps the running total closest to what is due; single
    copies then make up for what is left."""
    low = np.floor(rate)
    copies, due = low.copy(), 0.0
    most = np.ceil(rate.max(initial=0))
    for i, (s, part) in enumerate(zip(size.tolist(), (rate - low).tolist(), strict=True)):
        due += part * s
        if part > 0 and due > s / 2:
            copies[i] += 1
            due -= s
    while True:  # while one more or one fewer copy of some document comes closer
        sign = np.sign(due)
        free = (copies + sign >= 0) & (copies + sign <= most) & (size > 0)
        left = np.where(free, np.abs(due - sign * size), np.inf)
        if not sign or left.min(initial=np.inf) >= abs(due) - 1e-9:
            return copies
        i = int(left.argmin())
        copies[i] += sign
        due -= sign * size[i]


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """``docs`` with source_size, target (both of the document's source) and
    ``copies``, the times that the mix takes the document (0 to ``most``).

    Needs the columns source and size; a NULL source is a source of its own.
    Columns with the new names are replaced.  Equal input gives equal output.
    """
    docs = docs.drop("source_size", "target", "copies")
    sizes = tables.stored(docs.groupBy("source", "size").agg(F.count("*").alias("n")))
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).cast("long").alias("source_size"), F.sum("n").alias("documents"))
    targets = weighted_targets(totals.drop("documents"), weights, share, most)
    tilts = balance(sizes, targets, most).join(totals.select(F.col("source").alias("of"), "documents"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    of = tilts.select(F.struct(*tilts.columns).alias("__mix"))
    joined = docs.join(of, F.col("source").eqNullSafe(F.col("__mix.source")))
    tilt = F.col("__mix.tilt")
    power = F.when(F.col("size") == 0, F.lit(0.0)).otherwise(tilt * F.col("size") / F.col("__mix.mean"))
    block = F.pmod(F.xxhash64(*[c for c in docs.columns if c in ("doc_id", "size")]), F.ceil(F.col("__mix.documents") / BLOCK))
    rated = joined.select(*docs.columns, F.col("__mix.source_size").alias("source_size"), F.col("__mix.target").alias("target"), F.least(F.exp(power), F.lit(float(most))).alias("__rate"), block.alias("__block"))

    def rounded(group: pd.DataFrame) -> pd.DataFrame:
        ties = [c for c in ("doc_id",) if c in group]
        group = group.sort_values(["size", *ties], ascending=[False] + [True] * len(ties), kind="stable")
        copies = _rounded(group["size"].to_numpy(dtype=float), group["__rate"].to_numpy(dtype=float))
        return group.drop(columns=["__rate", "__block"]).assign(copies=copies.astype(np.int32))

    kept = [f for f in rated.schema.fields if f.name not in ("__rate", "__block")]
    return rated.groupBy("source", "__block").applyInPandas(rounded, StructType([*kept, StructField("copies", IntegerType())]))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the
    corpus, in which sources weigh 5, 2, 1 in turn and repeat twice at most.

    Columns: doc_id, size (words), source_size and target of its source, taken
    (the words that the mix takes, repeats counted).
    """
    docs = tables.read(spark, base_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(tables.stored(docs)).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
