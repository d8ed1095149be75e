"""L1-penalised least squares with k-fold cross-validation, fitted from sufficient statistics.

For squared error, the counts, sums and cross-products of the target and predictors are sufficient
statistics: every fold's training Gram matrix is the total minus that fold's share, and every
fold's validation error is a quadratic form in the fold's own moments.  So the whole data set is
read by ONE Spark aggregation (grouped by fold, combined map-side) after one pass for the centring
constants, and the path of penalties is solved exactly on p x p matrices by feature-sign search.  Nothing
the size of the data reaches the driver; predictions are plain column expressions.

Conventions follow the usual lasso definition: minimise ``1/(2n) |y - b0 - X b|^2 + lambda |b|_1``
with predictors standardised (population scale) inside the fit and coefficients reported on the
original scale; the penalty grid falls log-linearly from the smallest lambda that zeroes every
coefficient to 1e-4 of it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    n: float
    sx: np.ndarray     # sum of x (p)
    sy: float
    sxx: np.ndarray    # sum of x x^T (p, p)
    sxy: np.ndarray    # sum of x y (p)
    syy: float

    def __sub__(self, o: "Moments") -> "Moments":
        return Moments(self.n - o.n, self.sx - o.sx, self.sy - o.sy, self.sxx - o.sxx, self.sxy - o.sxy,
                       self.syy - o.syy)

    def __add__(self, o: "Moments") -> "Moments":
        return Moments(self.n + o.n, self.sx + o.sx, self.sy + o.sy, self.sxx + o.sxx, self.sxy + o.sxy,
                       self.syy + o.syy)


@dataclass
class LassoFit:
    terms: list[str]
    intercept: float
    coefficients: np.ndarray   # original scale
    lam: float
    path: list[tuple[float, float]]   # (lambda, mean cross-validated squared error)

    def prediction(self) -> Column:
        expr = F.lit(self.intercept)
        for name, b in zip(self.terms, self.coefficients):
            if b != 0.0:
                expr = expr + F.lit(float(b)) * F.col(name).cast("double")
        return expr


def fold_moments(df: DataFrame, target: str, predictors: list[str], fold: Column,
                 k: int) -> tuple[list[Moments], np.ndarray, np.ndarray]:
    """Per-fold moments of globally centred and scaled columns, plus the centres and scales used."""
    cols = [*predictors, target]
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    centre = np.array([stats[f"m{i}"] or 0.0 for i in range(len(cols))])
    scale = np.array([stats[f"s{i}"] or 0.0 for i in range(len(cols))])
    scale[scale == 0] = 1.0
    z = [((F.col(c).cast("double") - float(centre[i])) / float(scale[i])) for i, c in enumerate(cols)]
    p = len(predictors)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(z[i]).alias(f"x{i}") for i in range(p + 1)]
    aggs += [F.sum(z[i] * z[j]).alias(f"xx{i}_{j}") for i in range(p + 1) for j in range(i, p + 1)]
    rows = {r["_fold"]: r for r in df.groupBy(fold.alias("_fold")).agg(*aggs).collect()}
    out = []
    for f in range(k):
        r = rows.get(f)
        sxx = np.zeros((p + 1, p + 1))
        sx = np.zeros(p + 1)
        n = 0.0
        if r is not None:
            n = float(r["n"])
            sx = np.array([r[f"x{i}"] for i in range(p + 1)], dtype="float64")
            for i in range(p + 1):
                for j in range(i, p + 1):
                    sxx[i, j] = sxx[j, i] = r[f"xx{i}_{j}"]
        out.append(Moments(n, sx[:p], float(sx[p]), sxx[:p, :p], sxx[:p, p], float(sxx[p, p])))
    return out, centre, scale


def _standardised(m: Moments):
    mx, my = m.sx / m.n, m.sy / m.n
    cxx = m.sxx / m.n - np.outer(mx, mx)
    cxy = m.sxy / m.n - mx * my
    sd = np.sqrt(np.clip(np.diag(cxx), 0, None))
    live = sd > 1e-12 * max(1.0, float(sd.max(initial=0.0)))
    sd_safe = np.where(live, sd, 1.0)
    gram = cxx / np.outer(sd_safe, sd_safe)
    corr = cxy / sd_safe
    gram[~live, :] = 0.0
    gram[:, ~live] = 0.0
    corr[~live] = 0.0
    return mx, my, sd_safe, live, gram, corr


def _objective(gram: np.ndarray, corr: np.ndarray, lam: float, b: np.ndarray) -> float:
    return float(0.5 * b @ gram @ b - corr @ b + lam * np.abs(b).sum())


def _feature_sign(gram: np.ndarray, corr: np.ndarray, live: np.ndarray, lam: float, beta: np.ndarray,
                  tol: float = 1e-10, max_iter: int = 500) -> np.ndarray:
    """Exact lasso solution by feature-sign search (Lee, Battle, Raina and Ng, 2007).

    Minimises ``b'Gb / 2 - c'b + lam |b|_1``: guess the signs of the active coefficients, solve the
    resulting least-squares system exactly, and step back to the best sign change when a guess is
    wrong.  Exact on near-collinear predictors, where coordinate descent crawls.
    """
    b = np.where(live, beta, 0.0)
    theta = np.sign(b)
    scale = max(1.0, float(np.abs(corr).max(initial=0.0)))
    for _ in range(max_iter):
        g = gram @ b - corr
        inactive = (b == 0) & live
        if inactive.any():
            viol = np.where(inactive, np.abs(g), 0.0)
            j = int(np.argmax(viol))
            if viol[j] > lam + tol * scale:
                theta[j] = -np.sign(g[j])
        for _ in range(max_iter):
            act = np.flatnonzero(theta != 0)
            if act.size == 0:
                break
            sub = gram[np.ix_(act, act)]
            new_a = np.linalg.lstsq(sub, corr[act] - lam * theta[act], rcond=None)[0]
            new = b.copy()
            new[act] = new_a
            if np.all(np.sign(new_a) == theta[act]):
                b = new
                break
            best, best_obj = b, np.inf
            old_a = b[act]
            for k, i in enumerate(act):
                if np.sign(new_a[k]) != theta[i]:
                    t = old_a[k] / (old_a[k] - new_a[k]) if old_a[k] != new_a[k] else 0.0
                    point = b.copy()
                    point[act] = old_a + t * (new_a - old_a)
                    point[i] = 0.0
                    obj = _objective(gram, corr, lam, point)
                    if obj < best_obj:
                        best, best_obj = point, obj
            b = best
            theta = np.sign(b)
        g = gram @ b - corr
        nz = b != 0
        ok_nz = np.all(np.abs(g[nz] + lam * np.sign(b[nz])) <= tol * scale * 1e3)
        ok_z = np.all(np.abs(g[(~nz) & live]) <= lam + tol * scale)
        if ok_nz and ok_z:
            break
    return b


def _solve(m: Moments, lam: float, beta: np.ndarray):
    mx, my, sd, live, gram, corr = _standardised(m)
    b = _feature_sign(gram, corr, live, lam, beta)
    coef = np.where(live, b / sd, 0.0)
    return float(my - mx @ coef), coef, b


def _sse(m: Moments, b0: float, b: np.ndarray) -> float:
    return float(m.syy - 2 * b0 * m.sy - 2 * b @ m.sxy + m.n * b0 * b0 + 2 * b0 * b @ m.sx + b @ m.sxx @ b)


def lasso_cv(df: DataFrame, target: str, predictors: list[str], fold: Column, k: int = 5,
             n_lambda: int = 100, min_ratio: float = 1e-4) -> LassoFit:
    """Cross-validated lasso; ``fold`` is a column with values 0..k-1 assigning each row its fold."""
    folds, centre, scale = fold_moments(df, target, predictors, fold, k)
    total = folds[0]
    for f in folds[1:]:
        total = total + f
    _, _, _, live, _, corr = _standardised(total)
    lam_max = float(np.max(np.abs(corr))) if corr.size else 0.0
    grid = lam_max * np.power(min_ratio, np.arange(n_lambda) / max(n_lambda - 1, 1)) if lam_max > 0 else np.zeros(1)
    p = len(predictors)
    beta = np.zeros(p)
    fits = []
    for lam in grid:
        b0, coef, beta = _solve(total, lam, beta)
        fits.append((b0, coef))
    sse = np.zeros(len(grid))
    n_total = sum(f.n for f in folds if f.n > 0)
    for f in folds:
        if f.n == 0 or total.n - f.n < 2:
            continue
        train = total - f
        beta = np.zeros(p)
        for i, lam in enumerate(grid):
            b0_k, coef_k, beta = _solve(train, lam, beta)
            sse[i] += _sse(f, b0_k, coef_k)
    best = int(np.argmin(sse)) if n_total else 0
    b0, coef = fits[best]
    # Back from the globally centred and scaled columns to the original units.
    sy, my = scale[-1], centre[-1]
    coef_orig = coef * sy / scale[:-1]
    intercept = float(my + sy * b0 - coef_orig @ centre[:-1])
    path = [(float(l * sy), float(e * sy * sy / n_total) if n_total else float("nan")) for l, e in zip(grid, sse)]
    return LassoFit(list(predictors), intercept, coef_orig + 0.0, float(grid[best] * sy), path)
