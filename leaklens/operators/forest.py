"""Isolation forest on Spark: per-tree subsamples drawn in one pass, trees grown in parallel, scoring
vectorised over Arrow batches.

Training never sees the whole table.  Each (row, tree) membership is decided by a seeded hash of the
row id and tree number, so a row joins each tree with probability ~1.3 psi / n and the candidates of
a tree are a few hundred rows; ``groupBy(tree).applyInPandas`` grows one tree per group from the psi
candidates with the smallest hash key.  The fitted forest is bounded by trees x (2 psi - 1) nodes,
whatever the data size, which is what makes broadcasting it to the scoring tasks safe.  Scoring is a
``mapInPandas`` pass that walks all rows of a batch down a tree level by level with NumPy.

The score is ``2 ** (-E[h(x)] / c(psi))`` (Liu, Ting and Zhou, 2008): ``h`` is the depth at which
a row reaches a leaf plus ``c(leaf size)``, the average unsuccessful-search path length of a binary
search tree on the rows left undivided there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

EULER_GAMMA = 0.5772156649015329
NODE_DDL = "tree int, node int, feature int, threshold double, left int, right int, size int"


def average_path(n) -> np.ndarray:
    """c(n): average path length of an unsuccessful search in a binary search tree of n keys."""
    n = np.asarray(n, dtype="float64")
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _unit(*cols: Column) -> Column:
    """A reproducible uniform number in [0, 1) from a hash of the given columns."""
    return F.shiftright(F.xxhash64(*cols), 11).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)


@dataclass
class Forest:
    feature: np.ndarray   # (trees, nodes) split feature, -1 at leaves
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    size: np.ndarray      # rows left at a leaf
    psi: int
    depth_limit: int

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """Mean path length of each row of x over all trees."""
        rows = np.arange(len(x))
        total = np.zeros(len(x))
        for t in range(self.feature.shape[0]):
            feat, thr, lft, rgt, size = self.feature[t], self.threshold[t], self.left[t], self.right[t], self.size[t]
            node = np.zeros(len(x), dtype=np.int64)
            depth = np.zeros(len(x))
            for _ in range(self.depth_limit + 1):
                f = feat[node]
                inner = f >= 0
                if not inner.any():
                    break
                go_left = x[rows, np.where(inner, f, 0)] < thr[node]
                nxt = np.where(go_left, lft[node], rgt[node])
                node = np.where(inner, nxt, node)
                depth += inner
            total += depth + average_path(size[node])
        return total / self.feature.shape[0]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.power(2.0, -self.path_lengths(x) / float(average_path(self.psi)))


def _grow_tree(x: np.ndarray, rng: np.random.Generator, depth_limit: int):
    """Random splits until a node holds one row, cannot be split, or reaches the depth limit."""
    feat, thr, left, right, size = [-1], [0.0], [-1], [-1], [len(x)]
    stack = [(np.arange(len(x)), 0, 0)]
    while stack:
        idx, depth, node = stack.pop()
        size[node] = len(idx)
        if len(idx) <= 1 or depth >= depth_limit:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            continue
        q = int(rng.choice(usable))
        p = float(rng.uniform(lo[q], hi[q]))
        if p <= lo[q]:
            p = float(np.nextafter(lo[q], hi[q]))
        mask = sub[:, q] < p
        li, ri = len(feat), len(feat) + 1
        for column, blank in ((feat, -1), (thr, 0.0), (left, -1), (right, -1), (size, 0)):
            column.extend([blank, blank])
        feat[node], thr[node], left[node], right[node] = q, p, li, ri
        stack.append((idx[mask], depth + 1, li))
        stack.append((idx[~mask], depth + 1, ri))
    return feat, thr, left, right, size


def _trainer(features: list[str], psi: int, seed: int, depth_limit: int):
    def train(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["_tree"].iloc[0])
        pdf = pdf.drop_duplicates("_rid").sort_values(["_key", "_rid"]).head(psi)
        x = pdf[features].to_numpy(dtype="float64")
        rng = np.random.default_rng([seed, tree])
        feat, thr, left, right, size = _grow_tree(x, rng, depth_limit)
        return pd.DataFrame({"tree": tree, "node": np.arange(len(feat), dtype="int32"), "feature": feat,
                             "threshold": thr, "left": left, "right": right, "size": size})
    return train


def fit(df: DataFrame, features: list[str], id_col: str, n_trees: int = 300, psi: int = 256,
        seed: int = 4052, n_rows: int | None = None) -> Forest:
    """Fit an isolation forest on the numeric ``features`` of ``df`` (NULL read as 0)."""
    if n_rows is None:
        n_rows = df.count()
    psi = max(1, min(psi, n_rows))
    depth_limit = max(1, math.ceil(math.log2(max(psi, 2))))
    base = df.select(id_col, *features)
    rid = F.col(id_col).cast("string")
    trees = F.sequence(F.lit(0), F.lit(n_trees - 1))
    if n_rows <= psi:
        pairs = base.withColumn("_tree", F.explode(trees))
    else:
        # Each row draws for every tree on its own; only the pairs drawn leave the row.
        q = min(1.0, 1.3 * psi / n_rows)
        chosen = F.filter(trees, lambda t: _unit(F.lit(seed), rid, t, F.lit("member")) < q)
        pairs = base.withColumn("_tree", F.explode(chosen))
    pairs = pairs.select(F.col("_tree").cast("int").alias("_tree"), rid.alias("_rid"),
                         _unit(F.lit(seed), rid, F.col("_tree"), F.lit("key")).alias("_key"),
                         *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features])
    nodes = pairs.groupBy("_tree").applyInPandas(_trainer(features, psi, seed, depth_limit), NODE_DDL)
    # Bounded by n_trees x (2 psi - 1) rows whatever the input size.
    pdf = nodes.toPandas()
    width = int(pdf["node"].max()) + 1 if len(pdf) else 1
    shape = (n_trees, width)
    arrays = {k: np.full(shape, -1 if k in ("feature", "left", "right") else 0,
                         dtype="float64" if k == "threshold" else "int64")
              for k in ("feature", "threshold", "left", "right", "size")}
    t, n = pdf["tree"].to_numpy(), pdf["node"].to_numpy()
    for k in arrays:
        arrays[k][t, n] = pdf[k].to_numpy()
    return Forest(psi=psi, depth_limit=depth_limit, **arrays)


def score(df: DataFrame, forest: Forest, features: list[str], out: str = "if_score") -> DataFrame:
    """Append the anomaly score of every row (NULL features read as 0), in Arrow batches."""
    sc = df.sparkSession.sparkContext
    shared = sc.broadcast(forest)
    schema = StructType([*df.schema.fields, StructField(out, DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for pdf in batches:
            x = pdf[features].astype("float64").fillna(0.0).to_numpy()
            pdf[out] = model.scores(x) if len(pdf) else np.zeros(0)
            yield pdf

    return df.mapInPandas(run, schema)
