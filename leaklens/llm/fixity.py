"""Fixity audit of replicated archives with Merkle trees.

Every record's payload is hashed.  Records in a range of offsets give a digest of their own, several
ranges the next one, and so on up to the file, groups of files, and one root for the whole replica.  Equal
roots prove equal replicas.  Otherwise the audit compares the children of differing nodes only, level by
level, until it reaches the records that changed.

Defined results: a null payload is a record without content, distinct from an empty one; rows that repeat
a record count as several and make it differ from a single one; rows with a null file or offset form a
file or range of their own; empty replicas are equal.  Extra columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaklens.session import materialize

#: Bytes that the lowest ranges cover, children of a range, and levels of ranges, which span 4 TB.
RANGE_BYTES, CHILDREN, RANGE_LEVELS = 1 << 20, 64, 5
#: Groups of files below the root.
FILE_GROUPS = 1024


@dataclass
class Tree:
    """Levels of nodes, the root first and the records last: ``path`` (keys from the root down) and ``digest``."""

    levels: list[DataFrame]


def _keys() -> list[Column]:
    """The child a record belongs to at each level below the root."""
    spans = [RANGE_BYTES * CHILDREN**level for level in reversed(range(RANGE_LEVELS))]
    group = F.pmod(F.xxhash64("file"), F.lit(FILE_GROUPS))
    return [group.cast("string"), F.col("file"), *(F.floor(F.col("offset") / span).cast("string") for span in spans), F.col("offset").cast("string")]


def build_tree(records: DataFrame, file: str = "file", offset: str = "offset", payload: str = "payload") -> Tree:
    """Hash records and the ranges above them; only digests are kept."""
    leaves = records.select(
        F.col(f"`{file}`").cast("string").alias("file"),
        F.col(f"`{offset}`").cast("bigint").alias("offset"),
        F.coalesce(F.sha2(F.col(f"`{payload}`").cast("binary"), 256), F.lit("none")).alias("digest"),
    )
    path = F.array(*(F.coalesce(key, F.lit("")) for key in _keys()))
    level = materialize(leaves.select(path.alias("path"), "digest"))
    level = level.groupBy("path").agg(F.array_join(F.sort_array(F.collect_list("digest")), ",").alias("digest"))
    levels = [level]
    for depth in range(len(_keys()) - 1, -1, -1):
        # Offsets as text would sort 10 before 9, so the length comes first.
        child = F.struct(F.length(F.get("path", F.lit(depth))), F.get("path", F.lit(depth)), "digest")
        level = level.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            F.sha2(F.to_json(F.sort_array(F.collect_list(child))), 256).alias("digest")
        )
        if depth in (0, 1, 2, RANGE_LEVELS + 1):
            level = materialize(level)
        levels.append(level)
    return Tree(levels[::-1])


def compare(expected: Tree, found: Tree) -> DataFrame:
    """Records that differ: ``file``, ``offset``, ``status`` (changed, missing or extra), and both digests."""
    suspects = None
    for depth, (left, right) in enumerate(zip(expected.levels, found.levels, strict=True)):
        if suspects is not None:
            parent = F.slice("path", 1, depth - 1)
            left, right = (side.join(suspects, parent == F.col("suspect"), "left_semi") for side in (left, right))
        pairs = left.withColumnRenamed("digest", "expected").join(right.withColumnRenamed("digest", "found"), "path", "full")
        differing = materialize(pairs.where("not (expected <=> found)"))
        if depth == 0 and differing.isEmpty():
            break
        suspects = differing.select(F.col("path").alias("suspect"))
    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    return differing.select(
        F.get("path", F.lit(1)).alias("file"), F.element_at("path", -1).try_cast("bigint").alias("offset"), status.alias("status"), "expected", "found"
    )
