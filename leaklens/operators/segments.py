"""Segmentation of numeric points: multi-start k-means, Gaussian mixtures and agglomerative linkage.

k-means runs every start (and every k) at once: each Lloyd iteration is ONE distributed pass in
which ``mapInPandas`` assigns each row to its nearest centroid under every configuration and emits
per-partition sums, reduced by a small ``groupBy``.  Only centroids (starts x k x dims numbers) travel
between driver and executors.  Each start is seeded by k-means++ and run to convergence on a summary of
all points first, so the distributed passes only refine.

Mixtures use MLlib's distributed EM (``GaussianMixture``, full covariance).

Agglomerative linkage is quadratic by nature, so it runs on the same summary.

The summary is the finest grid that has at most ``SUMMARY_CELLS`` cells with points in them, each cell with
its mean point and its number of points.  While there are fewer distinct points than that, each has a cell
of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaklens import session

#: Most cells of a summary, and how often the range of each dimension may be halved to make them.
SUMMARY_CELLS, HALVINGS = 3_000, 24


@dataclass
class Summary:
    """Mean points and weights of grid cells, and the columns that give the cell of any point."""

    cells: pd.DataFrame
    keys: dict[str, Column]
    exact: bool


def summarize(points: DataFrame, dims: list[str], most: int = SUMMARY_CELLS) -> Summary:
    """Summarise all points by the finest nested grid with at most ``most`` occupied cells."""
    ends = points.agg(*[f(d).alias(f"{n}_{d}") for d in dims for n, f in (("lo", F.min), ("hi", F.max))]).first()
    keys = {}
    for d in dims:
        lo, hi = ends[f"lo_{d}"], ends[f"hi_{d}"]
        share = (F.col(d) - F.lit(lo)) / F.lit((hi - lo) or 1.0) if lo is not None else F.lit(0.0)
        keys[f"_cell_{d}"] = F.floor(share * (2**HALVINGS - 1)).cast("bigint")
    fine = session.materialize(points.select(*dims, *[c.alias(k) for k, c in keys.items()]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("w"), *[f(d).alias(f"{n}_{d}") for d in dims
                                        for n, f in (("sum", F.sum), ("lo", F.min), ("hi", F.max))]))
    # Coarser grids hold no more cells than finer ones, so the finest that fits is found by halving.
    low, high = 0, HALVINGS
    while low < high:
        middle = (low + high) // 2
        if fine.select(*[F.shiftright(k, middle) for k in keys]).distinct().count() <= most:
            high = middle
        else:
            low = middle + 1
    cells = fine.groupBy(*[F.shiftright(k, low).alias(k) for k in keys]).agg(
        F.sum("w").alias("w"), *[(F.sum(f"sum_{d}") / F.sum("w")).alias(d) for d in dims],
        F.every(reduce(and_, [F.col(f"lo_{d}") == F.col(f"hi_{d}") for d in dims])).alias("_one"),
        F.count(F.lit(1)).alias("_parts")).orderBy(*keys).toPandas()
    exact = bool((cells["_one"] & (cells["_parts"] == 1)).all())
    return Summary(cells, {k: F.shiftright(c, low) for k, c in keys.items()}, exact)


def _plus_plus(x: np.ndarray, w: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centres = [x[rng.choice(len(x), p=w / w.sum())]]
    for _ in range(1, k):
        d2 = w * np.min(((x[:, None, :] - np.array(centres)[None]) ** 2).sum(-1), axis=1)
        total = d2.sum()
        centres.append(x[rng.choice(len(x), p=d2 / total)] if total > 0 else x[rng.integers(len(x))])
    return np.array(centres)


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d2 = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
    j = np.argmin(d2, axis=1)
    return j, d2[np.arange(len(x)), j]


def _local_lloyd(x: np.ndarray, w: np.ndarray, centres: np.ndarray, max_iter: int = 100) -> np.ndarray:
    """Lloyd iterations on the weighted points of a summary (an empty cluster keeps its centre)."""
    c = centres.copy()
    for _ in range(max_iter):
        j, _ = _nearest(x, c)
        new = c.copy()
        for k in range(len(c)):
            if (j == k).any():
                new[k] = np.average(x[j == k], axis=0, weights=w[j == k])
        if np.array_equal(new, c):
            break
        c = new
    return c


def kmeans_multi(points: DataFrame, id_col: str, dims: list[str], ks: list[int], starts: int, seed: int,
                 max_iter: int = 100, tol: float = 1e-10) -> dict[int, tuple[np.ndarray, float]]:
    """Best (lowest within-cluster sum of squares) centroids for each k over ``starts`` starts."""
    pts = points.select(id_col, *[F.col(d).cast("double").alias(d) for d in dims]).where(
        F.greatest(*[F.col(d).isNull() for d in dims]) == F.lit(False))
    pts = pts.persist()
    summary = summarize(pts, dims)
    x, w = summary.cells[dims].to_numpy(dtype="float64"), summary.cells["w"].to_numpy(dtype="float64")
    configs = []
    for k in ks:
        for s in range(starts):
            rng = np.random.default_rng([seed, k, s])
            # Converged on the summary first; the distributed passes below then only refine.
            configs.append((k, _local_lloyd(x, w, _plus_plus(x, w, min(k, len(x)), rng))))
    sc = points.sparkSession.sparkContext
    active = list(range(len(configs)))
    cost = [math.inf] * len(configs)
    for _ in range(max_iter):
        shared = sc.broadcast([configs[i][1] for i in active])

        def step(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            cents = shared.value
            for pdf in batches:
                x = pdf[dims].to_numpy(dtype="float64")
                out = []
                for ci, c in enumerate(cents):
                    j, d2 = _nearest(x, c)
                    cnt = np.bincount(j, minlength=len(c))
                    sums = np.stack([np.bincount(j, weights=x[:, a], minlength=len(c)) for a in range(x.shape[1])], 1)
                    sse = np.bincount(j, weights=d2, minlength=len(c))
                    out.append(pd.DataFrame({"cfg": ci, "c": np.arange(len(c)), "n": cnt, "sse": sse,
                                             **{f"s{a}": sums[:, a] for a in range(x.shape[1])}}))
                if out:
                    yield pd.concat(out)

        schema = "cfg int, c long, n long, sse double, " + ", ".join(f"s{a} double" for a in range(len(dims)))
        agg = pts.mapInPandas(step, schema).groupBy("cfg", "c").agg(
            F.sum("n").alias("n"), F.sum("sse").alias("sse"), *[F.sum(f"s{a}").alias(f"s{a}") for a in range(len(dims))]
        ).toPandas()
        shared.unpersist()
        still = []
        for ci, idx in enumerate(active):
            rows = agg[agg["cfg"] == ci]
            old = configs[idx][1]
            new = old.copy()
            for r in rows.itertuples():
                if r.n > 0:
                    new[int(r.c)] = [getattr(r, f"s{a}") / r.n for a in range(len(dims))]
            total = float(rows["sse"].sum())
            moved = float(((new - old) ** 2).sum())
            configs[idx] = (configs[idx][0], new)
            if moved > tol and abs(cost[idx] - total) > tol * max(1.0, total):
                still.append(idx)
            cost[idx] = total
        active = still
        if not active:
            break
    pts.unpersist()
    # One last pass would recompute the cost at the final centroids; the difference is within tol.
    best: dict[int, tuple[np.ndarray, float]] = {}
    for (k, cents), c in zip(configs, cost):
        if k not in best or c < best[k][1]:
            best[k] = (cents, c)
    return best


def order_centres(centres: np.ndarray) -> np.ndarray:
    """Permutation giving labels 1..k by ascending first, then second coordinate."""
    return np.lexsort(tuple(centres[:, a] for a in reversed(range(centres.shape[1]))))


def assign(points: DataFrame, dims: list[str], centres: np.ndarray, label: str = "segment") -> DataFrame:
    """Label each row with its nearest centre (1-based, centres taken in the given order)."""
    d2 = [sum((F.col(d) - float(c[a])) ** 2 for a, d in enumerate(dims)) for c in centres]
    best = F.lit(1)
    best_d = d2[0]
    for j in range(1, len(d2)):
        closer = d2[j] < best_d
        best = F.when(closer, F.lit(j + 1)).otherwise(best)
        best_d = F.when(closer, d2[j]).otherwise(best_d)
    return points.withColumn(label, best.cast("int"))


def gaussian_mixture(points: DataFrame, dims: list[str], k: int, seed: int, max_iter: int = 100,
                     tol: float = 1e-3):
    """MLlib full-covariance mixture; returns the model and the assembled frame."""
    vec = VectorAssembler(inputCols=dims, outputCol="_features").transform(points)
    model = GaussianMixture(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_features",
                            predictionCol="_pred", probabilityCol="_prob").fit(vec)
    return model, vec


def mixture_labels(points: DataFrame, dims: list[str], k: int, seed: int) -> DataFrame:
    """Most probable component (1..k by ascending component mean) and its posterior."""
    model, vec = gaussian_mixture(points, dims, k, seed)
    means = np.array([g.mean.toArray() for g in model.gaussians])
    order = order_centres(means)
    rank = np.empty(k, dtype=int)
    rank[order] = np.arange(1, k + 1)
    mapping = F.create_map(*[x for j in range(k) for x in (F.lit(j), F.lit(int(rank[j])))])
    out = model.transform(vec)
    return out.select(*points.columns, mapping[F.col("_pred")].cast("int").alias("segment"),
                      F.array_max(vector_to_array("_prob")).alias("probability"))


def single_gaussian_loglik(points: DataFrame, dims: list[str]) -> tuple[float, int]:
    """Exact log-likelihood of one Gaussian with the sample mean and ML covariance (two dims)."""
    a, b = dims
    r = points.agg(F.count(F.lit(1)).alias("n"), F.var_pop(a).alias("va"), F.var_pop(b).alias("vb"),
                   F.covar_pop(a, b).alias("cab")).first()
    n = int(r["n"])
    det = r["va"] * r["vb"] - r["cab"] ** 2
    return -0.5 * n * (2 * math.log(2 * math.pi) + math.log(det) + 2), n


# --- agglomerative linkage of a summary ---------------------------------------------------------------

def linkage(x: np.ndarray, w: np.ndarray, method: str) -> list[tuple[int, int, float, int]]:
    """Merge steps (a, b, height, size) with SciPy-style ids: points 0..m-1, merges m, m+1, ..."""
    m = len(x)
    d = np.sqrt(((x[:, None, :] - x[None]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    ids = np.arange(m)
    size = w.astype("float64").copy()
    alive = np.ones(m, dtype=bool)
    row_min = d.min(axis=1)
    row_arg = d.argmin(axis=1)
    steps = []
    for step in range(m - 1):
        i = int(np.argmin(np.where(alive, row_min, np.inf)))
        j = int(row_arg[i])
        h = float(d[i, j])
        if method == "complete":
            new = np.maximum(d[i], d[j])
        elif method == "single":
            new = np.minimum(d[i], d[j])
        else:
            new = (size[i] * d[i] + size[j] * d[j]) / (size[i] + size[j])
        steps.append((int(min(ids[i], ids[j])), int(max(ids[i], ids[j])), h, int(size[i] + size[j])))
        new[i] = np.inf
        new[~alive] = np.inf
        new[j] = np.inf
        d[i], d[:, i] = new, new
        d[j], d[:, j] = np.inf, np.inf
        alive[j] = False
        size[i] += size[j]
        ids[i] = m + step
        row_min[j] = np.inf
        stale = np.flatnonzero(alive & ((row_arg == i) | (row_arg == j)))
        for k in (*stale, i):
            row_arg[k] = int(np.argmin(d[k]))
            row_min[k] = d[k, row_arg[k]]
        closer = alive & (new < row_min)
        row_min[closer] = new[closer]
        row_arg[closer] = i
    return steps


def cut(steps: list[tuple[int, int, float, int]], m: int, clusters: int) -> np.ndarray:
    """Cluster index (0..clusters-1, arbitrary order) of each summary point after m - clusters merges."""
    parent = list(range(m + len(steps)))

    def find(a: int) -> int:
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for s, (a, b, _, _) in enumerate(steps[: max(0, m - clusters)]):
        parent[find(a)] = m + s
        parent[find(b)] = m + s
    roots = [find(i) for i in range(m)]
    uniq = {r: c for c, r in enumerate(dict.fromkeys(roots))}
    return np.array([uniq[r] for r in roots])
