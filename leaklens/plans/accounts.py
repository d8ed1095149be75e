"""Account anomaly jobs over ``wallet_accounts``: preparation, the four detectors and their comparison.

Every job takes the session and the folder holding the tables.  The study job fits the forest and
the LASSO model once, writes one flag row per account under the session's shared folder and reads
it back, so the comparisons built on it see one fixed set of flags and a short lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaklens import session
from leaklens.operators import outliers, profiling
from leaklens.sources import loaders

log = logging.getLogger(__name__)
TABLE = "wallet_accounts"


def raw_accounts(spark: SparkSession, root: str) -> DataFrame:
    return loaders.read_table(spark, root, TABLE, conformed=False)


def prepared(spark: SparkSession, root: str) -> DataFrame:
    """Prepared accounts, checkpointed: every detector reads them, some several times."""
    return session.materialize(outliers.complete_cases(raw_accounts(spark, root)))


def forest_scores(prep: DataFrame) -> DataFrame:
    """Forest scores, checkpointed so thresholds and flags see one scoring pass."""
    return session.materialize(outliers.isolation_scores(prep))


def complete_cases(spark: SparkSession, root: str) -> DataFrame:
    """Prepared accounts; logs rows read, kept and removed."""
    raw = raw_accounts(spark, root)
    out = outliers.complete_cases(raw)
    counts = outliers.preparation_counts(raw, out).first()
    log.info("account preparation: %d rows read, %d kept, %d removed",
             counts["rows_read"], counts["rows_kept"], counts["rows_removed"])
    return out


def preparation_report(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_accounts(spark, root)
    return outliers.preparation_counts(raw, outliers.complete_cases(raw))


def null_profile(spark: SparkSession, root: str, table: str = TABLE) -> DataFrame:
    return profiling.null_profile(loaders.read_table(spark, root, table, conformed=False))


def standardize(spark: SparkSession, root: str) -> DataFrame:
    return outliers.standardize(prepared(spark, root))


def zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    return outliers.zscore_flags(prepared(spark, root))


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return outliers.iqr_flags(prepared(spark, root))


def outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    return outliers.outlier_counts(prepared(spark, root))


def histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    return profiling.histogram(outliers.zscore_flags(prepared(spark, root)), "max_abs_z", bins)


def approx_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiling.approx_summary(profiling.long_form(prepared(spark, root), outliers.FEATURES))


def isolation_scores(spark: SparkSession, root: str) -> DataFrame:
    return forest_scores(prepared(spark, root))


def flag_top_fraction(spark: SparkSession, root: str) -> DataFrame:
    """Forest flags at the 98th percentile; logs the flagged and clean counts."""
    flags = outliers.flag_at_least(isolation_scores(spark, root), "if_score")
    flags = session.materialize(flags.select("address", "if_score", "threshold", "anomaly"))
    counts = flags.agg(F.count(F.when(F.col("anomaly"), 1)).alias("flagged"),
                       F.count(F.when(~F.col("anomaly"), 1)).alias("clean")).first()
    log.info("forest flags: %d flagged, %d clean", counts["flagged"], counts["clean"])
    return flags


def score_correlations(spark: SparkSession, root: str) -> DataFrame:
    prep = prepared(spark, root)
    return outliers.score_correlations(prep, forest_scores(prep))


def score_curve(spark: SparkSession, root: str) -> DataFrame:
    return outliers.score_curve(isolation_scores(spark, root))


def log_projection(spark: SparkSession, root: str) -> DataFrame:
    return outliers.log_projection(prepared(spark, root), flag_top_fraction(spark, root))


def lasso_cv(spark: SparkSession, root: str) -> DataFrame:
    return outliers.lasso_terms(outliers.fit_lasso(prepared(spark, root)), spark)


def residual_outliers(spark: SparkSession, root: str) -> DataFrame:
    prep = prepared(spark, root)
    return outliers.residual_flags(prep, outliers.fit_lasso(prep))


def normal_qq(spark: SparkSession, root: str) -> DataFrame:
    prep = prepared(spark, root)
    return outliers.normal_qq(outliers.lasso_residuals(prep, outliers.fit_lasso(prep)))


def study_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per-account flags of all four detectors, one plan over the prepared accounts."""
    prep = prepared(spark, root)
    forest_flags = outliers.flag_at_least(forest_scores(prep), "if_score")
    lasso = outliers.residual_flags(prep, outliers.fit_lasso(prep))
    return (prep.select("address")
            .join(forest_flags.select("address", F.col("if_score").alias("forest_score"),
                                      F.col("anomaly").alias("forest_flag")), "address")
            .join(outliers.zscore_flags(prep).select("address", "max_abs_z", F.col("z_anomaly").alias("z_flag")),
                  "address")
            .join(outliers.iqr_flags(prep).select("address", F.col("iqr_anomaly").alias("iqr_flag")), "address")
            .join(lasso.select("address", F.col("abs_residual").alias("lasso_residual"),
                               F.col("lasso_anomaly").alias("lasso_flag")), "address"))


def account_outlier_study(spark: SparkSession, root: str) -> DataFrame:
    """Prepare, score with four detectors, write the flags per account and return them."""
    path = session.work_path(spark, "account_flags")
    study_flags(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def compare_detectors(spark: SparkSession, root: str) -> DataFrame:
    return outliers.compare_detectors(account_outlier_study(spark, root))


def detector_overlap(spark: SparkSession, root: str) -> DataFrame:
    return outliers.detector_overlap(account_outlier_study(spark, root))
