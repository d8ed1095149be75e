"""Film jobs: exact ones against reference SQL; clusterings by their laws and a brute-force linkage."""

import os

import numpy as np
import pytest

from leaklens.operators import segments
from leaklens.plans import films, films_sql
from tests.oracle import assert_same

EXACT = [
    ("iqr_trim", films.iqr_trim, films_sql.IQR_TRIM),
    ("numeric_summary", films.numeric_summary, films_sql.NUMERIC_SUMMARY),
    ("cold_start_film_picks", films.cold_start_film_picks, films_sql.COLD_START_FILM_PICKS),
    ("box_stats", films.box_stats, films_sql.BOX_STATS),
    ("pairwise_distances", films.pairwise_distances, films_sql.PAIRWISE_DISTANCES),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[c[0] for c in EXACT])
def test_exact_jobs_match_sql(spark, root, name, job, sql):
    assert_same(job(spark, root), root, sql)


def test_box_stats_small_case(spark):
    long = spark.createDataFrame([("x", float(v)) for v in (1, 2, 3, 4)], "feature string, value double")
    row = films.profiling.box_stats(long).first()
    assert (row.lower_hinge, row.median, row.upper_hinge) == (1.5, 2.5, 3.5)


def test_pairs_without_radius_are_all_pairs(spark):
    pts = spark.createDataFrame([(i, float(i % 3), float(i // 3)) for i in range(7)], "film_id long, z_year double, z_duration double")
    assert films.distance_pairs(pts, "film_id", films.DIMS, None).count() == 21
    got = {(r.film_id_a, r.film_id_b) for r in films.distance_pairs(pts, "film_id", films.DIMS, 1.0).collect()}
    want = {(a, b) for a in range(7) for b in range(a + 1, 7)
            if np.hypot(a % 3 - b % 3, a // 3 - b // 3) <= 1.0}
    assert got == want


def _brute_linkage(x, method):
    clusters = {i: [i] for i in range(len(x))}
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    heights = []
    while len(clusters) > 1:
        best = None
        keys = sorted(clusters)
        for i, a in enumerate(keys):
            for b in keys[i + 1:]:
                block = d[np.ix_(clusters[a], clusters[b])]
                h = {"complete": block.max(), "single": block.min(), "average": block.mean()}[method]
                if best is None or h < best[0]:
                    best = (h, a, b)
        h, a, b = best
        clusters[a] = clusters[a] + clusters.pop(b)
        heights.append(h)
    return heights


@pytest.mark.parametrize("method", ["complete", "single", "average"])
def test_linkage_heights_match_brute_force(method):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(40, 2))
    steps = segments.linkage(x, np.ones(len(x)), method)
    assert np.allclose([s[2] for s in steps], _brute_linkage(x, method))


def test_weighted_linkage_equals_linkage_of_repeated_points():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(12, 2))
    w = rng.integers(1, 4, size=12)
    full = np.repeat(x, w, axis=0)
    a = [s[2] for s in segments.linkage(x, w, "average")]
    b = [s[2] for s in segments.linkage(full, np.ones(len(full)), "average") if s[2] > 0]
    assert np.allclose(a, b)


def test_summary_keeps_few_points_apart_and_many_whole(spark):
    few = spark.range(400).selectExpr("cast(id % 20 as double) x", "id % 10 / 7.0D y")
    summary = segments.summarize(few, ["x", "y"])
    assert summary.exact and len(summary.cells) == 20 and set(summary.cells["w"]) == {20}
    assert np.allclose(sorted(summary.cells["x"]), range(20))
    many = spark.range(20_000).selectExpr("rand(1) x", "rand(2) y")
    summary = segments.summarize(many, ["x", "y"], most=500)
    assert not summary.exact and 100 < len(summary.cells) <= 500 and summary.cells["w"].sum() == 20_000
    assert many.select(*summary.keys.values()).distinct().count() == len(summary.cells)


def test_clustering_laws(spark, sf001):
    prep = films.prepared(spark, sf001).toPandas()
    km = films.kmeans_segments(spark, sf001).toPandas().merge(prep, on="film_id")
    assert set(km["segment"]) == {1, 2, 3}
    cents = km.groupby("segment")[films.DIMS].mean().sort_index().to_numpy()
    x = km[films.DIMS].to_numpy()
    d2 = ((x[:, None] - cents[None]) ** 2).sum(-1)
    own = d2[np.arange(len(x)), km["segment"].to_numpy() - 1]
    assert (own <= d2.min(axis=1) + 1e-9).all()
    assert list(cents[:, 0]) == sorted(cents[:, 0])
    gm = films.gmm_segments(spark, sf001).toPandas()
    assert len(gm) == len(prep) and ((gm["probability"] >= 1 / 3 - 1e-9) & (gm["probability"] <= 1 + 1e-9)).all()
    hc = films.hierarchical_segments(spark, sf001).toPandas().merge(prep, on="film_id")
    assert len(hc) == len(prep) and hc.groupby(films.DIMS)["segment"].nunique().max() == 1


def test_elbow_and_selection(spark, sf001):
    elbow = films.elbow_curve(spark, sf001).toPandas().set_index("k")["wss"]
    n = films.prepared(spark, sf001).count()
    assert abs(elbow[1] - 2 * (n - 1)) < 1e-6 * n
    assert (elbow > 0).all() and (elbow <= elbow[1] + 1e-9).all()
    sel = films.gmm_select(spark, sf001).toPandas()
    assert sel["chosen"].sum() == 1
    assert sel.loc[sel["chosen"], "bic"].iloc[0] == sel["bic"].max()


def test_study_sizes_sum(spark, sf001):
    n = films.prepared(spark, sf001).count()
    study = films.film_segment_study(spark, sf001).toPandas()
    assert (study.groupby("method")["size"].sum() == n).all()
    agreement = films.segment_agreement(spark, sf001).toPandas()
    assert len(agreement) == 27 and (agreement.groupby(["method_a", "method_b"])["films"].sum() == n).all()
