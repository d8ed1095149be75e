"""Nearest neighbours by Euclidean distance from a block matrix join over int8 codes.

Each vector is stored as one byte per component and a scale.  The product of two tiles of codes gives all
their distances at once, each off by no more than the lengths of the two rounding errors.  Only pairs
whose lowest possible distance is within the k-th lowest certain one are computed again from the original
vectors, so no neighbour is lost.  Heaps keep the k nearest of each query.

Defined results: vectors that are null, empty, all zero or hold a null or non-finite component take no
part; vectors only meet those of equal length; rows that repeat an id count once; a query with fewer than
k candidates gets all of them.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaklens.llm.vector_tiles import search, usable

#: Candidates whose codes are multiplied at once.
TILE_ROWS = 2048


def to_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes from -127 to 127, the scale of each row, and the length of what rounding left out."""
    scale = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(vectors - codes * scale[:, None], axis=1)


def lowest_ids(vectors: np.ndarray, copies: int) -> np.ndarray:
    """Positions of the rows, in order, without those that have ``copies`` equal ones before them."""
    whole = np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}").ravel()
    _, group, sizes = np.unique(whole, return_inverse=True, return_counts=True)
    order = np.argsort(group, kind="stable")
    place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.sort(order[place < copies])


def nearest(
    ids: np.ndarray, queries: np.ndarray, other_ids: np.ndarray, others: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest candidates of each query with their exact distances.  Candidates come by ascending id."""
    # Of equal vectors only the k with the lowest ids, and one for the query itself, can be among the nearest.
    kept = lowest_ids(others, k + 1)
    other_ids, others = other_ids[kept], others[kept]
    # Products of codes are whole numbers below 127 * 127 * length, which single precision holds up to 1040 components.
    number = np.float32 if queries.shape[1] <= 1024 else np.float64
    (codes, scale, error), (other_codes, other_scale, other_error) = to_codes(queries), to_codes(others)
    length, other_length = (np.linalg.norm(c * s[:, None], axis=1) for c, s in ((codes, scale), (other_codes, other_scale)))
    heaps: list[list[tuple[float, int, int]]] = [[] for _ in ids]  # of (-distance, -id, position): the farthest first
    certain = np.full((len(ids), k), np.inf)  # the k lowest upper bounds so far
    for start in range(0, len(others), TILE_ROWS):
        tile = slice(start, start + TILE_ROWS)
        product = (codes.astype(number) @ other_codes[tile].T.astype(number)).astype(float)
        square = length[:, None] ** 2 + other_length[tile] ** 2 - 2 * product * scale[:, None] * other_scale[tile]
        about = np.sqrt(np.maximum(square, 0))
        # Subtracting nearly equal squares leaves an error of about 1e-8 of the lengths.
        slack = error[:, None] + other_error[tile] + 1e-7 * (length[:, None] + other_length[tile])
        other = ids[:, None] != other_ids[tile]
        upper = np.where(other, about + slack, np.inf)
        certain = np.partition(np.concatenate([certain, upper], axis=1), k - 1, axis=1)[:, :k]
        for q, c in zip(*np.nonzero(other & (about - slack <= certain.max(axis=1)[:, None])), strict=True):
            difference = queries[q] - others[start + c]
            entry = (-float(np.sqrt(difference @ difference)), -int(other_ids[start + c]), start + int(c))
            (heapq.heappush if len(heaps[q]) < k else heapq.heappushpop)(heaps[q], entry)
    found = [(q, c, -far) for q, heap in enumerate(heaps) for far, _, c in heap]
    q, c, distance = zip(*found, strict=True) if found else ((), (), ())
    return np.array(q, np.int64), kept[np.array(c, np.int64)], np.array(distance, float)


def nearest_neighbours(table: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest other rows of each query row, nearest first, ties to the smaller id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance in double precision.
    """
    column = F.col(f"`{vector}`").cast("array<double>")
    kept = table.where(usable(column) & F.exists(column, lambda x: x != 0))
    return search(kept, is_query, nearest, k, "double", False, vec_id, vector)
