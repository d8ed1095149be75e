"""Pairs query vectors with all vectors of a table in tiles of bounded size.

A search of every query against every row is quadratic by nature.  Here both sides are dealt into tiles
by a hash of the id, and each pair of tiles is one group of a co-grouped table: a task holds one tile of
each side at a time, whatever the size of the table, and no key can gather more rows than others.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows in a tile, on average.
QUERY_ROWS, CANDIDATE_ROWS = 1024, 8192

#: Scores a pair of tiles: query ids, query vectors, candidate ids, candidate vectors, and how many to
#: keep.  Returns query position, candidate position and score of each hit.
Scorer = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def _own(tiles: int) -> Column:
    """The tile of a row."""
    return F.pmod(F.xxhash64("id"), F.lit(tiles).cast("bigint"))


def _every(tiles: int) -> Column:
    """A copy of the row for each tile of the other side."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(tiles - 1).cast("bigint")))


def _side(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order, each once (the first of equal ids by its components), and their vectors."""
    ids = table.column("id").to_numpy()
    vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.lexsort([*vectors.T[::-1], ids])
    order = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
    return ids[order], vectors[order]


def best_rows(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k lowest scores of each query, ties to the smaller id."""
    order = np.lexsort((ids, score, query))
    new = np.concatenate([[True], np.diff(query[order]) != 0]) if len(order) else np.zeros(0, bool)
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order[place < k]


def search(
    table: DataFrame, is_query: Column, scorer: Scorer, k: int, score_type: str, highest: bool, vec_id: str, vector: str
) -> DataFrame:
    """The k best other rows for each query row: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    rows = table.select(
        F.col(f"`{vec_id}`").cast("bigint").alias("id"),
        F.col(f"`{vector}`").cast("array<double>").alias("vector"),
        is_query.alias("asks"),
    ).where("id is not null").withColumn("length", F.size("vector"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    across, down = 1 + asking // QUERY_ROWS, 1 + total // CANDIDATE_ROWS
    queries = rows.where("asks").select("id", "vector", "length", _own(across).alias("x"), _every(down).alias("y"))
    others = rows.select("id", "vector", "length", _every(across).alias("x"), _own(down).alias("y"))

    def scored(asked: pa.Table, found: pa.Table) -> pa.Table:
        if not len(asked) or not len(found):
            return pa.table({n: pa.array([], t) for n, t in (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", kind))})
        (ids, vectors), (other_ids, other_vectors) = _side(asked), _side(found)
        q, c, score = scorer(ids, vectors, other_ids, other_vectors, k)
        return pa.table({"query_id": ids[q], "vec_id": other_ids[c], "score": pa.array(score, kind)})

    kind = {"bigint": pa.int64(), "double": pa.float64()}[score_type]
    keys = ["length", "x", "y"]
    hits = queries.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(scored, f"query_id bigint, vec_id bigint, score {score_type}")
    order = F.col("score").desc() if highest else F.col("score")
    return (
        hits.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id")))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
