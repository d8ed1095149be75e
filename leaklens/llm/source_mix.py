"""Mixes the sources of a corpus to target weights by entropy balancing.

Each source gets a target number of words.  Among all rates at which its documents could be repeated,
entropy balancing takes those that meet the target and stay closest, in relative entropy, to taking every
document once.  They have the form ``exp(tilt * size)``, up to the most copies allowed, with one tilt for
each source: the solution of a convex problem in one unknown, which Newton's method finds.  The rates are
then rounded to whole copies, largest documents first, each size making up for what the ones before it
left over, so a source ends within a few words of its target (within 0.05% if its documents have more than
``SIZES_TOGETHER`` different sizes, as each run of so many is rounded on its own).

All sums run in Spark over (source, size) counts.  The driver holds one number per source, so sources
should be named collections, not thousands of hosts.

Defined results: a null text has no words and is never taken; documents without words likewise; rows with
a null source form a source of their own, the last one; rows that repeat an id or have none are drawn each
on its own.  The same input always gives the same mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leaklens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"

#: Documents of one source and size that are ranked together when some of them get one copy more.
RANKED_TOGETHER = 10_000
#: Sizes of one source that are rounded one after the other.
SIZES_TOGETHER = 1000


def words(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def target_words(sizes: dict[str | None, int], weights: Sequence[float], most: int) -> dict[str | None, float]:
    """Shares out the words of all sources by weight, none above ``most`` times its own.

    Weights go to the sources by name, null last, and repeat.  What a capped source can't take is shared
    out again among the others.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = dict(zip(names, cycle(weights)))
    left, open_names, targets = float(sum(sizes.values())), names, {}
    while open_names:
        unit = left / sum(weight[name] for name in open_names)
        full = [name for name in open_names if unit * weight[name] > most * sizes[name]]
        if not full:
            return targets | {name: unit * weight[name] for name in open_names}
        targets |= {name: float(most * sizes[name]) for name in full}
        left -= sum(targets[name] for name in full)
        open_names = [name for name in open_names if name not in full]
    return targets


def _by_source(spark: SparkSession, **columns: dict[str | None, float]) -> DataFrame:
    """A small table of driver-side numbers, one row per source."""
    names = next(iter(columns.values()))
    rows = [
        F.struct(F.lit(name).cast("string").alias("source"), *(F.lit(float(of[name])).alias(c) for c, of in columns.items()))
        for name in names
    ]
    return F.broadcast(spark.range(1).select(F.inline(F.array(*rows))))


def _join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join in which null matches null; keeps the left side's key columns."""
    renamed = right.withColumnsRenamed({c: f"right_{c}" for c in on})
    same = [F.col(c).eqNullSafe(F.col(f"right_{c}")) for c in on]
    return left.join(renamed, same, how).drop(*(f"right_{c}" for c in on))


def _rate(tilt: Column, most: int) -> Column:
    return F.exp(F.least(tilt * F.col("size"), F.lit(math.log(most))))


def solve_tilts(cells: DataFrame, sizes: dict[str | None, int], targets: dict[str | None, float], most: int) -> dict[str | None, float]:
    """The tilt of each source at which its expected words meet the target.

    Every pass sums the expected words and their slope over ``cells`` (source, size, documents) for the
    sources still open and takes a Newton step, or halves the bracket where that would leave it.
    """
    highest = math.log(most)  # at this tilt even documents of one word are repeated as often as allowed
    tilts = {name: highest if targets[name] >= most * sizes[name] else 0.0 for name in sizes}
    bracket = {name: (-math.inf, highest) for name in sizes}
    waiting = {name for name in sizes if tilts[name] < highest}
    while waiting:
        taken = F.col("documents") * F.col("size") * _rate(F.col("tilt"), most)
        slope = F.when(F.col("tilt") * F.col("size") < highest, taken * F.col("size")).otherwise(0.0)
        now = _by_source(cells.sparkSession, tilt={name: tilts[name] for name in waiting})
        for name, total, rise in _join(cells, now, ["source"]).groupBy("source").agg(F.sum(taken), F.sum(slope)).collect():
            over = total - targets[name]
            low, high = bracket[name]
            if abs(over) <= 0.5 or high - low <= 1e-15:
                waiting.discard(name)
                continue
            low, high = bracket[name] = (low, tilts[name]) if over > 0 else (tilts[name], high)
            step = tilts[name] - over / rise if rise else math.inf
            tilts[name] = step if low < step < high else (low + high) / 2
    return tilts


def _whole_copies(cells: DataFrame, most: int) -> DataFrame:
    """Copies that all documents of one source and size get together (``copies``)."""
    rank = F.row_number().over(Window.partitionBy("source").orderBy(F.col("size").desc()))
    listed = cells.withColumn("run", F.floor((rank - 1) / SIZES_TOGETHER)).groupBy("source", "run").agg(
        F.sort_array(F.collect_list(F.struct("size", "documents", "rate")), asc=False).alias("cells")
    )

    def step(state: Column, cell: Column) -> Column:
        wanted = state["left"] + cell["rate"] * cell["documents"] * cell["size"]
        copies = F.greatest(F.lit(0), F.least(cell["documents"] * most, F.round(wanted / cell["size"]).cast("bigint")))
        return F.struct((wanted - copies * cell["size"]).alias("left"), F.array_append(state["copies"], copies).alias("copies"))

    start = F.struct(F.lit(0.0).alias("left"), F.array().cast("array<bigint>").alias("copies"))
    copies = F.aggregate("cells", start, step, lambda state: state["copies"])
    return listed.select("source", F.inline(F.arrays_zip("cells", copies.alias("copies")))).select("source", "cells.*", "copies")


def _planned(docs: DataFrame, keep: Column, doc_id: str, text: str, source: str, weights: Sequence[float], most: int) -> DataFrame:
    """``keep`` of every document with its size, its source's size and target, its rate and copies."""
    sized = docs.select(
        keep.alias("document"),
        F.xxhash64(*(F.col(f"`{c}`") for c in (doc_id, text, source))).alias("draw"),
        F.col(f"`{source}`").cast("string").alias("source"),
        words(F.col(f"`{text}`").cast("string")).alias("size"),
    )
    narrow = materialize(sized.select("draw", "source", "size"))
    if not narrow.groupBy("draw").count().where("count > 1").isEmpty():
        # Equal rows are numbered, so that each has its own draw; which is which makes no difference.
        number = F.row_number().over(Window.partitionBy("draw").orderBy("size"))
        sized, narrow = sized.withColumn("draw", F.xxhash64("draw", number)), materialize(narrow.withColumn("draw", F.xxhash64("draw", number)))
    cells = materialize(narrow.groupBy("source", "size").agg(F.count("*").alias("documents")))
    sizes = {name: total for name, total in cells.groupBy("source").agg(F.sum(F.col("size") * F.col("documents"))).collect()}
    if not sizes:
        return sized.select("document", "size", F.col("size").alias("source_size"), F.lit(0.0).alias("target"), F.lit(0.0).alias("rate"), F.lit(0).cast("bigint").alias("copies"))
    targets = target_words(sizes, weights, most)
    filled = cells.where("size > 0")
    per_source = _by_source(docs.sparkSession, tilt=solve_tilts(filled, {n: s for n, s in sizes.items() if s}, targets, most) | {n: 0.0 for n, s in sizes.items() if not s}, source_size=sizes, target=targets)
    copies = materialize(_whole_copies(_join(filled, per_source, ["source"]).withColumn("rate", _rate(F.col("tilt"), most)), most))

    # Where copies don't divide evenly, the documents with the lowest draws get one more.
    share = F.pmod("draw", 1 + F.floor(F.col("documents") / RANKED_TOGETHER))
    together = Window.partitionBy("source", "size", "share")
    spare = F.col("copies") % F.col("documents")
    lucky = (
        _join(narrow, copies.where(spare > 0), ["source", "size"])
        .withColumn("share", share)
        .withColumn("place", F.row_number().over(together.orderBy("draw")))
        .withColumn("chosen", F.round(spare * F.count("*").over(together) / F.col("documents")))
        .where("place = chosen")
        .groupBy("source", "size")
        .agg(F.map_from_entries(F.collect_list(F.struct("share", "draw"))).alias("lowest"))
    )
    # Kept as a table of its own, so that Spark can split a very common size in the join.
    plan = materialize(_join(copies, lucky, ["source", "size"], "left"))
    more = F.coalesce(F.col("draw") <= F.element_at("lowest", share), F.lit(False)).cast("bigint")
    return _join(_join(sized, plan, ["source", "size"], "left"), per_source, ["source"]).select(
        "document",
        "size",
        F.col("source_size").cast("bigint").alias("source_size"),
        "target",
        F.coalesce("rate", F.lit(0.0)).alias("rate"),
        F.coalesce(F.floor(F.col("copies") / F.col("documents")) + more, F.lit(0)).cast("bigint").alias("copies"),
    )


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, doc_id: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: the id, ``size`` in words, ``source_size``, the source's ``target``, the
    balanced ``rate`` and the whole ``copies``.
    """
    planned = _planned(docs, F.col(f"`{doc_id}`"), doc_id, text, source, weights, most)
    return planned.withColumnRenamed("document", doc_id)


def mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, doc_id: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """The mixed corpus: every document as often as the plan takes it, with its own columns only."""
    planned = _planned(docs, F.struct("*"), doc_id, text, source, weights, most)
    return planned.where("copies > 0").select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("document.*")
