"""Exact top-k search by inner product over integer vectors, pruned block by block.

Vectors are treated as documents whose terms are the dimensions and whose weights are integers.  Blocks
are ranges of neighbouring ids.  For each block the largest and smallest weight of every term give the
highest score that any of its rows could reach.  Every query visits blocks in descending order of that
bound, scores whole blocks through their rows' weights, and stops when the next bound is below its k-th
score, so the result is exact.

Defined results: vectors that are null, empty or hold a null or non-finite component take no part;
vectors only meet those of equal length; rows that repeat an id count once; a query with fewer than k
candidates gets all of them.  Scores beyond 64 bits wrap around, as bigint arithmetic does.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaklens.llm.vector_tiles import best_rows, search, usable

BLOCK_ROWS = 256


def score_blocks(
    ids: np.ndarray, queries: np.ndarray, other_ids: np.ndarray, others: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Top-k candidates of each query by inner product; candidates are in the order of their ids."""
    starts = np.arange(0, len(others), BLOCK_ROWS)
    exact = np.abs(queries).max() * np.abs(others).max() * queries.shape[1] < 2**53
    if exact:
        most, least = np.maximum.reduceat(others, starts), np.minimum.reduceat(others, starts)
        bound = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    else:  # floating point can't hold such sums: all blocks are scored in wrapping integers
        top = float(2**63 - 1024)
        queries, others = (np.clip(x, -top, top).astype(np.int64) for x in (queries, others))
        bound = np.full((len(queries), len(starts)), np.inf)
    visits = np.argsort(-bound, axis=1, kind="stable")
    kept_q, kept_c = np.empty(0, np.int64), np.empty(0, np.int64)
    kept_s = np.empty(0, queries.dtype)
    kth = np.full(len(queries), -np.inf)
    for step in range(len(starts)):
        block = visits[:, step]
        asking = np.flatnonzero(bound[np.arange(len(queries)), block] >= kth)
        if not len(asking):
            break
        new = [(kept_q, kept_c, kept_s)]
        for b in np.unique(block[asking]):
            rows = asking[block[asking] == b]
            own = slice(starts[b], starts[b] + BLOCK_ROWS)
            scores = queries[rows] @ others[own].T
            q, c = np.nonzero((scores >= kth[rows, None]) & (ids[rows, None] != other_ids[None, own]))
            new.append((rows[q], c + starts[b], scores[q, c]))
        kept_q, kept_c, kept_s = (np.concatenate(x) for x in zip(*new, strict=True))
        best = best_rows(kept_q, ~kept_s if kept_s.dtype == np.int64 else -kept_s, other_ids[kept_c], k)
        kept_q, kept_c, kept_s = kept_q[best], kept_c[best], kept_s[best]
        full = np.flatnonzero(np.bincount(kept_q, minlength=len(queries)) == k)
        last = np.searchsorted(kept_q, full, side="right") - 1
        kth[full] = kept_s[last] if exact else -np.inf
    return kept_q, kept_c, kept_s.astype(np.int64)


def top_k(table: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """The k other rows with the highest inner product for each query row, ties to the smaller id.

    Components are multiplied by ``scale`` and rounded down to integers first.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``.
    """
    column = F.col(f"`{vector}`").cast("array<double>")
    whole = table.where(usable(column)).select(
        F.col(f"`{vec_id}`").alias("vec_id"), is_query.alias("asks"), F.transform(column, lambda x: F.rint(F.floor(x * scale))).alias("weights")
    )
    return search(whole, F.col("asks"), score_blocks, k, "bigint", True, "vec_id", "weights")
