"""Digit jobs: exact ones against reference SQL, the rest by their laws."""

import math
import os

import numpy as np
import pytest

from leaklens.operators import uncertainty
from leaklens.plans import digits, digits_sql
from tests.oracle import assert_same

EXACT = [
    ("normalize_images", digits.normalize_images, digits_sql.NORMALIZE_IMAGES),
    ("score_members", digits.score_members, digits_sql.SCORE_MEMBERS),
    ("softmax_predict", digits.softmax_predict, digits_sql.SOFTMAX_PREDICT),
    ("classification_metrics", digits.classification_metrics, digits_sql.CLASSIFICATION_METRICS),
    ("evidential_predict", digits.evidential_predict, digits_sql.EVIDENTIAL_PREDICT),
    ("ensemble_uncertainty", digits.ensemble_uncertainty, digits_sql.ENSEMBLE_UNCERTAINTY),
    ("confusion_matrix", digits.confusion_matrix, digits_sql.CONFUSION_MATRIX),
    ("per_class_accuracy", digits.per_class_accuracy, digits_sql.PER_CLASS_ACCURACY),
    ("uncertainty_summary", digits.uncertainty_summary, digits_sql.UNCERTAINTY_SUMMARY),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[c[0] for c in EXACT])
def test_exact_jobs_match_sql(spark, root, name, job, sql):
    assert_same(job(spark, root), root, sql)


def test_member_logits_in_plain_python(spark):
    pixels = [(7 * j % 64) / 9 - 3 for j in range(64)]
    hole = [*pixels[:-1], None]
    rows = spark.createDataFrame([(1, pixels), (1, pixels), (None, pixels), (2, hole), (3, None)], "sample_id long, pixels array<double>")
    scored = uncertainty.score_members(rows.selectExpr("*", "1 AS label")).collect()
    assert len(scored) == 25
    for row in scored:
        expected = [None] * 10
        if row.sample_id not in (2, 3):
            expected = [0.0] * 10
            for c in range(10):
                for j, pixel in enumerate(pixels):
                    expected[c] += pixel * ((row.member + 1) * (c + 3) * (j + 1) % 7 - 3) / 10.0
        assert row.logits == expected
    assert uncertainty.score_members(rows.selectExpr("*", "1 AS label").limit(0)).count() == 0


def test_images_are_scored_in_batches(spark, sf001):
    for job in (digits.score_members, digits.ensemble_uncertainty, digits.robustness_curves):
        assert "ArrowEvalPython" in job(spark, sf001)._jdf.queryExecution().executedPlan().toString()


def test_members_without_an_image_have_no_probabilities(spark):
    rows = spark.createDataFrame([(1, None), (2, [0.5] * 64)], "sample_id long, pixels array<double>")
    found = {r.sample_id: r.members for r in uncertainty.member_probabilities(rows).collect()}
    assert found[1] == [[None] * 10] * 5
    assert all(abs(sum(p) - 1) < 1e-12 for p in found[2])


def test_dirichlet_check_value(spark):
    # alpha (1, 1) with label 0: data term 1, divergence from the flat Dirichlet 0.
    import pandas as pd
    out = next(uncertainty.dirichlet_terms(iter([pd.DataFrame({"alpha": [[1.0, 1.0]], "label": [0]})])))
    assert abs(out["data"][0] - 1.0) < 1e-12 and abs(out["kl"][0]) < 1e-12
    assert abs(uncertainty._digamma(np.array([1.0]))[0] + 0.5772156649015329) < 1e-12


def test_rotation_sources_laws():
    assert uncertainty.rotation_sources(0) == list(range(64))
    # A 2 x 2 image (a, b), (c, d) turned 90 degrees becomes (b, d), (a, c).
    assert uncertainty.rotation_sources(90, side=2) == [1, 3, 0, 2]


def test_noise_laws(spark, sf001):
    rows = digits.perturb_noise(spark, sf001).toPandas()
    base = rows[rows["sigma"] == 0.0].set_index("sample_id")["pixels"]
    imgs = digits.normalize_images(spark, sf001).toPandas().set_index("sample_id")["pixels"]
    assert all(np.array_equal(base[i], imgs[i]) for i in imgs.index)
    eps = []
    for sid, grp in rows[rows["sigma"] > 0].groupby("sample_id"):
        draws = [(np.array(p) - np.array(base[sid])) / s for p, s in zip(grp["pixels"], grp["sigma"])]
        assert all(np.allclose(d, draws[0], atol=1e-6) for d in draws)
        eps.append(draws[0])
    allv = np.concatenate(eps)
    assert abs(allv.mean()) < 0.05 and abs(allv.var() - 1) < 0.05


def test_split_and_samples(spark, sf001):
    split = digits.train_val_split(spark, sf001).toPandas()
    assert split["is_val"].sum() == math.floor(0.1 * len(split))
    assert split.equals(digits.train_val_split(spark, sf001).toPandas())
    wrong = digits.sample_misclassified(spark, sf001).toPandas()
    assert len(wrong) <= 24 and (wrong["true_class"] != wrong["pred_class"]).all() and wrong["sample_id"].is_unique
    right = digits.sample_correct(spark, sf001).toPandas()
    assert 1 <= len(right) <= 5


def test_ensemble_laws_under_perturbation(spark, sf001):
    curves = digits.robustness_curves(spark, sf001).toPandas()
    assert len(curves) == digits.normalize_images(spark, sf001).count() * 17
    assert ((curves["mi"] >= -1e-9) & (curves["mi"] <= curves["entropy"] + 1e-9)
            & (curves["entropy"] <= math.log(10) + 1e-9)).all()
    hist = digits.confidence_histogram(spark, sf001).toPandas()
    assert set(hist.groupby("grp")["bin"].count()) <= {1, 20}


def test_training_history_laws(spark, sf001):
    hist = digits.fit_ensemble(spark, sf001).toPandas()
    for _, h in hist.groupby("member"):
        h = h.sort_values("epoch")
        assert list(h["epoch"]) == list(range(1, len(h) + 1))
        assert h[["train_acc", "val_acc"]].apply(lambda c: c.between(0, 1)).all().all()
        assert (h[["train_loss", "val_loss"]] >= 0).all().all()
        best = int(h.loc[h["val_loss"].idxmin(), "epoch"])
        assert len(h) <= best + 3 or len(h) == 30


def test_study_laws(spark, data_root):
    out = {r.method: r for r in digits.digit_uncertainty_study(spark, os.path.join(data_root, "sf0.1")).collect()}
    assert set(out) == {"baseline", "evidential", "ensemble"}
    assert out["baseline"].accuracy > 0.3 and out["ensemble"].accuracy > 0.3
    ens = out["ensemble"]
    assert 0 <= ens.mean_mi <= ens.mean_entropy <= math.log(10)
