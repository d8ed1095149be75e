"""Reports over fitted models, recomputed from the labels and flags they summarise."""

import logging
import math

import numpy as np
import pytest

from leaklens.operators import outliers, uncertainty
from leaklens.plans import accounts, digits, films


def test_detector_counts_and_overlaps(spark):
    # Made-up flags of five accounts.
    flags = [(True, True, False, False), (True, False, False, True), (False, False, False, True), (False, True, False, True), (False, False, False, False)]
    study = spark.createDataFrame(flags, "forest_flag boolean, z_flag boolean, iqr_flag boolean, lasso_flag boolean")
    counts = {r.method: (r.flagged, r.normal) for r in outliers.compare_detectors(study).collect()}
    assert counts == {"isolation_forest": (2, 3), "z_score": (2, 3), "iqr": (0, 5), "lasso": (3, 2), "forest_or_lasso": (4, 1)}
    overlaps = {(r.method_a, r.method_b): tuple(r)[2:] for r in outliers.detector_overlap(study).collect()}
    assert len(overlaps) == 6
    assert overlaps["forest", "lasso"] == (1, 1, 2, 0.25) and overlaps["forest", "iqr"] == (0, 2, 0, 0.0)


def test_log_projection_follows_the_accounts(spark, sf001):
    prepared = accounts.prepared(spark, sf001).toPandas().set_index("address")
    found = accounts.log_projection(spark, sf001).toPandas().set_index("address")
    assert set(found.index) == set(prepared.index)
    for column, source in (("log_sent", "total_ether_sent"), ("log_received", "total_ether_received")):
        assert np.allclose(found[column], np.log10(prepared.loc[found.index, source] + 1), equal_nan=True)


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    return films.kmeans_labels(films._points(spark, sf001)).toPandas()


def test_best_titles_of_each_segment(spark, sf001, labelled):
    found = films.top_per_segment(spark, sf001).toPandas().sort_values(["segment", "position"])
    want = labelled.sort_values(["segment", "rating", "film_id"], ascending=[True, False, True]).groupby("segment").head(5)
    assert list(found["film_id"]) == list(want["film_id"]) and list(found["position"]) == [*range(1, 6)] * 3


def test_segment_profiles_are_means_of_their_films(spark, sf001, labelled, caplog):
    with caplog.at_level(logging.INFO, "leaklens.plans.films"):
        found = films.segment_profile(spark, sf001).toPandas()
    assert any("removed by missing values" in r.getMessage() for r in caplog.records)
    assert (found.groupby("method")["films"].sum() == len(labelled)).all()
    own = labelled.groupby("segment")[["duration_min", "rating"]].mean()
    rows = found[found["method"] == "kmeans"].set_index("segment")
    assert np.allclose(rows.loc[own.index, "mean_duration"], own["duration_min"]) and np.allclose(rows.loc[own.index, "mean_rating"], own["rating"])


def test_perturbed_images_are_scored_by_the_first_member(spark, sf001):
    found = digits.perturbation_probe(spark, sf001).toPandas()
    assert set(found.groupby("sample_id")["variant"].agg(frozenset)) == {frozenset({"original", "noise", "rotation"})}
    assert found["entropy"].between(0, math.log(uncertainty.CLASSES) + 1e-9).all() and found["confidence"].between(0.1, 1).all()
    plain = digits.softmax_predict(spark, sf001).toPandas().set_index("sample_id")
    original = found[found["variant"] == "original"].set_index("sample_id")
    assert (original["pred"] == plain.loc[original.index, "pred"]).all()
    assert np.allclose(original["confidence"], plain.loc[original.index, "confidence"])
    turned = found[found["variant"] == "rotation"].set_index("sample_id")
    assert not np.allclose(turned["confidence"], original.loc[turned.index, "confidence"])
