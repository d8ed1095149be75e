"""Account anomaly detection: feature preparation, z-score, Tukey-fence, isolation-forest and
LASSO-residual detectors, and the comparisons between them.

All detectors work on the prepared accounts (one row per address, ten numeric features).  Centres,
scales, fences and thresholds are one-row (or one-row-per-feature) aggregates joined back to the
rows, so every flag is a column expression evaluated in the scan that produces the rows.
Percentile thresholds are exact (type 7) via the distributed ranking of ``functions.ranking``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from leaklens.functions import numeric, ranking
from leaklens.operators import forest, profiling, regression

log = logging.getLogger(__name__)

# The ten account features the detectors use, in their table order.
FEATURES = [
    "avg_val_sent", "avg_val_received", "total_ether_sent", "total_ether_received", "total_ether_balance",
    "sent_tnx", "received_tnx", "total_transactions_including_tnx_to_create_contract",
    "unique_sent_to_addresses", "unique_received_from_addresses",
]
LASSO_TARGET = "total_ether_sent"
SEED = 4052
CONTAMINATION = 0.02


def _present(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def complete_cases(raw: DataFrame, id_col: str = "address", features: list[str] = FEATURES) -> DataFrame:
    """Drop rows with a NULL or NaN in any column, collapse repeats, keep the id and the features."""
    keep = raw.where(_all_present(raw))
    return keep.dropDuplicates([id_col]).select(id_col, *[F.col(f).cast("double").alias(f) for f in features])


def _all_present(df: DataFrame) -> Column:
    cond = F.lit(True)
    for c in df.columns:
        cond = cond & _present(df, c)
    return cond


def preparation_counts(raw: DataFrame, prepared: DataFrame) -> DataFrame:
    """Rows read, rows kept and rows removed by preparation."""
    read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
    kept = prepared.agg(F.count(F.lit(1)).alias("rows_kept"))
    return read.crossJoin(kept).withColumn("rows_removed", F.col("rows_read") - F.col("rows_kept"))


def feature_stats(prepared: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One row: mean and sample standard deviation of every feature."""
    return prepared.agg(*[F.avg(f).alias(f"{f}__center") for f in features],
                        *[F.stddev_samp(f).alias(f"{f}__scale") for f in features])


def _z(f: str) -> Column:
    scale = F.col(f"{f}__scale")
    return F.when(scale > 0, (F.col(f) - F.col(f"{f}__center")) / scale)


def standardized_wide(prepared: DataFrame, id_col: str = "address", features: list[str] = FEATURES) -> DataFrame:
    """id plus one z column per feature (NULL where the feature is constant)."""
    stats = F.broadcast(feature_stats(prepared, features))
    return prepared.crossJoin(stats).select(id_col, *[_z(f).alias(f) for f in features])


def standardize(prepared: DataFrame, id_col: str = "address", features: list[str] = FEATURES) -> DataFrame:
    """Long form: (id, feature, value, z, center, scale) per row and feature."""
    stats = feature_stats(prepared, features)
    per_feature = stats.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__center").alias("center"), F.col(f"{f}__scale").alias("scale"))
        for f in features])).alias("s")).select("s.*")
    long = profiling.long_form(prepared, features, [id_col])
    return long.join(F.broadcast(per_feature), "feature").select(
        id_col, "feature", "value",
        F.when(F.col("scale") > 0, (F.col("value") - F.col("center")) / F.col("scale")).alias("z"),
        "center", "scale")


def zscore_flags(prepared: DataFrame, id_col: str = "address", features: list[str] = FEATURES,
                 limit: float = 3.0) -> DataFrame:
    z = standardized_wide(prepared, id_col, features)
    max_abs = F.greatest(*[F.abs(F.col(f)) for f in features])
    return z.select(id_col, max_abs.alias("max_abs_z"),
                    F.coalesce(max_abs > limit, F.lit(False)).alias("z_anomaly"))


def tukey_fences(prepared: DataFrame, features: list[str] = FEATURES, k: float = 1.5) -> DataFrame:
    """Per feature: type-7 p25 and p75 and the fences p25 - k IQR, p75 + k IQR."""
    long = profiling.long_form(prepared, features)
    q = ranking.exact_quantile_row(long, "value", [0.25, 0.75], ["p25", "p75"], "feature")
    return q.select("feature", "p25", "p75", (F.col("p25") - k * (F.col("p75") - F.col("p25"))).alias("lower"),
                    (F.col("p75") + k * (F.col("p75") - F.col("p25"))).alias("upper"))


def _fence_row(fences: DataFrame, features: list[str]) -> DataFrame:
    """The fences of all features as one row (lo__f, hi__f columns)."""
    return fences.agg(*[F.max(F.when(F.col("feature") == f, F.col(b))).alias(f"{b}__{f}")
                        for f in features for b in ("lower", "upper")])


def iqr_violations(prepared: DataFrame, id_col: str = "address", features: list[str] = FEATURES) -> DataFrame:
    """id plus one boolean per feature: strictly outside its fences."""
    row = F.broadcast(_fence_row(tukey_fences(prepared, features), features))
    return prepared.crossJoin(row).select(id_col, *[
        ((F.col(f) < F.col(f"lower__{f}")) | (F.col(f) > F.col(f"upper__{f}"))).alias(f) for f in features])


def iqr_flags(prepared: DataFrame, id_col: str = "address", features: list[str] = FEATURES) -> DataFrame:
    v = iqr_violations(prepared, id_col, features)
    n = sum(F.col(f).cast("int") for f in features)
    return v.select(id_col, (n > 0).alias("iqr_anomaly"), n.cast("int").alias("n_violations"))


def outlier_counts(prepared: DataFrame, id_col: str = "address", features: list[str] = FEATURES) -> DataFrame:
    z = standardized_wide(prepared, id_col, features)
    v = iqr_violations(prepared, id_col, features)
    zc = z.agg(*[F.count(F.when(F.abs(F.col(f)) > 3, 1)).alias(f) for f in features])
    ic = v.agg(*[F.count(F.when(F.col(f), 1)).alias(f) for f in features])
    zl = zc.withColumn("_k", F.lit(0)).unpivot(["_k"], features, "feature", "z_violations").drop("_k")
    il = ic.withColumn("_k", F.lit(0)).unpivot(["_k"], features, "feature", "iqr_violations").drop("_k")
    return zl.join(il, "feature").select("feature", F.col("z_violations").cast("bigint"),
                                         F.col("iqr_violations").cast("bigint"))


# --- isolation forest ------------------------------------------------------------------------------

def isolation_scores(prepared: DataFrame, id_col: str = "address", features: list[str] = FEATURES,
                     n_trees: int = 300, seed: int = SEED) -> DataFrame:
    """Forest fitted on the standardised features (constant features read as 0), scoring every row."""
    z = standardized_wide(prepared, id_col, features)
    model = forest.fit(z, features, id_col, n_trees=n_trees, seed=seed)
    return forest.score(z, model, features).select(id_col, "if_score")


def flag_at_least(scores: DataFrame, score: str, q: float = 1 - CONTAMINATION, flag: str = "anomaly",
                  strict: bool = False) -> DataFrame:
    """Add the type-7 q-quantile of ``score`` as ``threshold`` and flag rows at or above it (above if strict)."""
    thr = ranking.exact_quantile_row(scores, score, [q], ["threshold"])
    out = scores.crossJoin(F.broadcast(thr))
    cond = (F.col(score) > F.col("threshold")) if strict else (F.col(score) >= F.col("threshold"))
    return out.withColumn(flag, F.coalesce(cond, F.lit(False)))


def score_correlations(prepared: DataFrame, scores: DataFrame, id_col: str = "address",
                       features: list[str] = FEATURES) -> DataFrame:
    j = prepared.join(scores, id_col)
    # A constant column has no correlation: its deviation of zero gives NULL.
    r = j.agg(*[F.try_divide(F.covar_pop(f, "if_score"), F.stddev_pop(f) * F.stddev_pop("if_score")).alias(f)
                for f in features])
    long = r.withColumn("_k", F.lit(0)).unpivot(["_k"], features, "feature", "r").drop("_k")
    long = long.withColumn("abs_r", F.abs("r"))
    order = Window.orderBy(F.col("abs_r").desc_nulls_last(), "feature")
    return long.select("*", F.row_number().over(order).cast("int").alias("position"))


def score_curve(scores: DataFrame, id_col: str = "address", score: str = "if_score") -> DataFrame:
    """Ascending score order with successive differences and the first largest jump marked."""
    ranked = ranking.positions(scores.select(id_col, score), [score, id_col], name="idx", previous_name="_prev")
    d = ranked.withColumn("diff", F.col(score) - F.col("_prev"))
    top = d.where(F.col("diff").isNotNull()).agg(
        F.max(F.struct(F.col("diff"), -F.col("idx"))).alias("_m")).select((-F.col("_m.col2")).alias("_best"))
    return d.crossJoin(F.broadcast(top)).select(
        F.col("idx").cast("bigint"), id_col, score, "diff",
        F.coalesce(F.col("idx") == F.col("_best"), F.lit(False)).alias("is_max_jump"))


def log_projection(prepared: DataFrame, flags: DataFrame, id_col: str = "address") -> DataFrame:
    def lg(c: str) -> Column:
        arg = F.col(c) + 1
        return F.when(arg > 0, F.log10(arg))
    return prepared.join(flags.select(id_col, "anomaly"), id_col).select(
        id_col, lg("total_ether_sent").alias("log_sent"), lg("total_ether_received").alias("log_received"), "anomaly")


# --- LASSO residuals -------------------------------------------------------------------------------

def fold_of(id_col: str, k: int = 5, seed: int = SEED) -> Column:
    """Reproducible fold 0..k-1 from the seed and the row id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col).cast("string")), F.lit(k)).cast("int")


def fit_lasso(prepared: DataFrame, id_col: str = "address", target: str = LASSO_TARGET,
              features: list[str] = FEATURES, k: int = 5, seed: int = SEED) -> regression.LassoFit:
    predictors = [f for f in features if f != target]
    return regression.lasso_cv(prepared, target, predictors, fold_of(id_col, k, seed), k)


def lasso_terms(model: regression.LassoFit, spark) -> DataFrame:
    rows = [("(Intercept)", float(model.intercept), model.lam)]
    rows += [(t, float(b), model.lam) for t, b in zip(model.terms, model.coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double, lambda double")


def lasso_residuals(prepared: DataFrame, model: regression.LassoFit, id_col: str = "address",
                    target: str = LASSO_TARGET) -> DataFrame:
    pred = model.prediction()
    return prepared.select(id_col, pred.alias("predicted"), (F.col(target) - pred).alias("residual"))


def residual_flags(prepared: DataFrame, model: regression.LassoFit, id_col: str = "address") -> DataFrame:
    res = lasso_residuals(prepared, model, id_col).withColumn("abs_residual", F.abs("residual"))
    flagged = flag_at_least(res, "abs_residual", 1 - CONTAMINATION, "lasso_anomaly", strict=True)
    return flagged.select(id_col, "predicted", "abs_residual", "threshold", "lasso_anomaly")


def normal_qq(residuals: DataFrame, id_col: str = "address", value: str = "residual") -> DataFrame:
    """Q-Q points of ``value`` against the standard normal, with the line through the quartiles."""
    ranked = ranking.positions(residuals.select(id_col, value), [value, id_col], name="i", size_name="_n")
    a = F.when(F.col("_n") <= 10, F.lit(3.0 / 8)).otherwise(F.lit(0.5))
    quart = ranking.exact_quantile_row(residuals, value, [0.25, 0.75], ["_q1", "_q3"])
    z1, z3 = ranking.normal_quantile_constants([0.25, 0.75])
    line = quart.select(((F.col("_q3") - F.col("_q1")) / (z3 - z1)).alias("line_slope"), "_q1") \
        .select("line_slope", (F.col("_q1") - F.col("line_slope") * z1).alias("line_intercept"))
    pts = ranked.withColumn("theoretical", numeric.normal_quantile((F.col("i") - a) / (F.col("_n") + 1 - 2 * a)))
    return pts.crossJoin(F.broadcast(line)).select(
        F.col("i").cast("bigint"), id_col, F.col(value).alias("sample"), "theoretical", "line_slope", "line_intercept")


# --- comparisons -------------------------------------------------------------------------------------

STUDY_METHODS = {"forest": "forest_flag", "z_score": "z_flag", "iqr": "iqr_flag", "lasso": "lasso_flag"}


def compare_detectors(study: DataFrame) -> DataFrame:
    flags = {"isolation_forest": F.col("forest_flag"), "z_score": F.col("z_flag"), "iqr": F.col("iqr_flag"),
             "lasso": F.col("lasso_flag"), "forest_or_lasso": F.col("forest_flag") | F.col("lasso_flag")}
    agg = study.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count(F.when(c, 1)).alias(m) for m, c in flags.items()])
    long = agg.unpivot(["_n"], list(flags), "method", "flagged")
    return long.select("method", F.col("flagged").cast("bigint"), (F.col("_n") - F.col("flagged")).cast("bigint").alias("normal"))


def detector_overlap(study: DataFrame) -> DataFrame:
    names = sorted(STUDY_METHODS)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    aggs = []
    for a, b in pairs:
        fa, fb = F.col(STUDY_METHODS[a]), F.col(STUDY_METHODS[b])
        aggs += [F.count(F.when(fa & fb, 1)).alias(f"{a}|{b}|both"),
                 F.count(F.when(fa & ~fb, 1)).alias(f"{a}|{b}|only_a"),
                 F.count(F.when(~fa & fb, 1)).alias(f"{a}|{b}|only_b")]
    agg = study.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(
        F.lit(a).alias("method_a"), F.lit(b).alias("method_b"),
        F.col(f"`{a}|{b}|both`").alias("both"), F.col(f"`{a}|{b}|only_a`").alias("only_a"),
        F.col(f"`{a}|{b}|only_b`").alias("only_b")) for a, b in pairs]))
    out = agg.select(rows.alias("r")).select("r.*")
    den = F.col("both") + F.col("only_a") + F.col("only_b")
    return out.select("method_a", "method_b", F.col("both").cast("bigint"), F.col("only_a").cast("bigint"),
                      F.col("only_b").cast("bigint"),
                      F.when(den > 0, F.col("both") / den).alias("jaccard"))
