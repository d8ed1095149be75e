"""Account jobs: exact ones against reference SQL, fitted ones by the laws their results must obey."""

import math
import os

import numpy as np
import pytest

from leaklens.operators import outliers
from leaklens.plans import accounts, accounts_sql
from tests.oracle import assert_same

EXACT = [
    ("complete_cases", accounts.complete_cases, accounts_sql.COMPLETE_CASES),
    ("standardize", accounts.standardize, accounts_sql.STANDARDIZE),
    ("zscore_outliers", accounts.zscore_outliers, accounts_sql.ZSCORE_OUTLIERS),
    ("iqr_outliers", accounts.iqr_outliers, accounts_sql.IQR_OUTLIERS),
    ("outlier_counts", accounts.outlier_counts, accounts_sql.OUTLIER_COUNTS),
    ("histogram", accounts.histogram, accounts_sql.HISTOGRAM),
    ("null_profile", accounts.null_profile, accounts_sql.NULL_PROFILE),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[c[0] for c in EXACT])
def test_exact_jobs_match_sql(spark, root, name, job, sql):
    assert_same(job(spark, root), root, sql)


def test_study_laws(spark, root):
    study = accounts.account_outlier_study(spark, root).toPandas()
    prepared = accounts.prepared(spark, root).count()
    assert len(study) == prepared and study["address"].is_unique
    assert ((study["forest_score"] > 0) & (study["forest_score"] <= 1)).all()
    thr = np.quantile(study["forest_score"], 0.98)
    assert (study["forest_flag"] == (study["forest_score"] >= thr - 1e-12)).all()
    lthr = np.quantile(study["lasso_residual"], 0.98)
    assert (study["lasso_flag"] == (study["lasso_residual"] > lthr + 1e-12)).all() or \
        (study["lasso_flag"] == (study["lasso_residual"] > lthr)).all()
    assert study["forest_flag"].sum() <= math.ceil(0.02 * len(study)) + 2


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_lasso_signs(spark, data_root, size):
    terms = {r.term: r.coefficient for r in accounts.lasso_cv(spark, os.path.join(data_root, size)).collect()}
    assert terms["total_ether_received"] > 0.5 and terms["total_ether_balance"] < -0.5


def test_planted_accounts_score_high(spark, sf001):
    prep = accounts.prepared(spark, sf001)
    scores = outliers.isolation_scores(prep).toPandas()
    z = outliers.zscore_flags(prep).toPandas()
    both = scores.merge(z, on="address")
    top = both.nlargest(max(1, len(both) // 50), "max_abs_z")
    thr = np.quantile(both["if_score"], 0.9)
    assert (top["if_score"] >= thr).mean() >= 0.5


def test_score_curve_and_qq(spark, sf001):
    curve = accounts.score_curve(spark, sf001).toPandas().sort_values("idx")
    assert list(curve["idx"]) == list(range(1, len(curve) + 1))
    assert curve["is_max_jump"].sum() == 1
    assert (curve["if_score"].diff().dropna() >= 0).all()
    qq = accounts.normal_qq(spark, sf001).toPandas().sort_values("i")
    assert (qq["sample"].diff().dropna() >= 0).all() and (qq["theoretical"].diff().dropna() > 0).all()
    q1, q3 = np.quantile(qq["sample"], [0.25, 0.75])
    assert abs(qq["line_slope"].iloc[0] * 0.6744897501960817 * 2 - (q3 - q1)) < 1e-9 * max(1, abs(q3 - q1))


def test_approx_summary_within_rank_error(spark, sf001):
    got = accounts.approx_numeric_summary(spark, sf001).toPandas().set_index("feature")
    prep = accounts.prepared(spark, sf001).toPandas()
    for f in outliers.FEATURES:
        v = np.sort(prep[f].to_numpy())
        n = len(v)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            want = math.ceil(q * n)
            ranks = np.flatnonzero(v == got.loc[f, col]) + 1
            assert ranks.size and np.min(np.abs(ranks - want)) <= 0.01 * n + 1, (f, col)


def test_constant_feature_has_no_correlation(spark):
    prepared = spark.createDataFrame([("a", 1.0, 5.0), ("b", 2.0, 5.0), ("c", 4.0, 5.0)], "address string, x double, y double")
    scores = spark.createDataFrame([("a", 0.1), ("b", 0.2), ("c", 0.4)], "address string, if_score double")
    found = outliers.score_correlations(prepared, scores, features=["y", "x"]).collect()
    assert [(r.feature, r.position) for r in found] == [("x", 1), ("y", 2)]
    assert abs(found[0].r - 1) < 1e-12 and found[1].r is None
