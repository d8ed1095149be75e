"""Connected components of a link table by alternating star contraction.

Each pass points the neighbours of every node at the smallest node around it, first the larger ones,
then the smaller ones.  Chains shrink geometrically, so even long ones take few passes.  Every pass is
an aggregation and a join on a checkpointed table; nothing but a count and a checksum reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaklens.session import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("upper", "lower"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has two columns of one orderable type; direction, repeats and self-links don't matter and
    links with a null end are ignored.  Returns ``node`` and ``root``, one row per node with a link to
    another one; an empty table gives an empty one.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = materialize(
        links.where(a != b).select(F.greatest(a, b).alias("upper"), F.least(a, b).alias("lower")).distinct()
    )
    state = _state(links)
    while True:
        around = links.select(F.col("upper").alias("node"), F.col("lower").alias("other")).union(
            links.select("lower", "upper")
        )
        lowest = around.groupBy("node").agg(F.min("other").alias("around")).select("node", F.least("node", "around").alias("root"))
        larger = around.where("other > node").join(lowest, "node").select(F.col("other").alias("upper"), F.col("root").alias("lower")).distinct()
        lowest = larger.groupBy("upper").agg(F.min("lower").alias("root"))
        links = materialize(
            larger.join(lowest, "upper")
            .select(F.explode(F.array("upper", "lower")).alias("upper"), F.col("root").alias("lower"))
            .where("upper != lower")
            .distinct()
        )
        before, state = state, _state(links)
        if state == before:
            return links.toDF("node", "root").union(links.select("lower", "lower").distinct())
