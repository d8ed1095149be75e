"""Film segmentation jobs over ``films``: preparation with Tukey fences, three clusterings, profiles
and recommendations per segment.

Points are the standardised (year, duration) of the prepared films.  The study job computes the
three label sets once, writes them per film under the session's shared folder and profiles them.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaklens import session
from leaklens.functions import ranking
from leaklens.operators import profiling, segments
from leaklens.sources import loaders

log = logging.getLogger(__name__)
TABLE = "films"
DIMS = ["z_year", "z_duration"]
KMEANS_SEED, KMEANS_STARTS, MIXTURE_SEED = 10000, 50, 10000
SUMMARY_COLUMNS = ["year", "duration_min", "rating"]


def raw_films(spark: SparkSession, root: str) -> DataFrame:
    return loaders.read_table(spark, root, TABLE, conformed=False)


def complete_films(raw: DataFrame) -> DataFrame:
    """Repeats collapsed (rows sharing an id are copies), year, duration and rating present."""
    return raw.dropDuplicates(["film_id"]).where(
        F.col("year").isNotNull() & F.col("duration_min").isNotNull() & F.col("rating").isNotNull())


def trim(complete: DataFrame) -> DataFrame:
    """Keep films inside the inclusive year and duration fences, adding z_year and z_duration."""
    long = profiling.long_form(complete, ["year", "duration_min"])
    q = ranking.exact_quantile_row(long, "value", [0.25, 0.75], ["p25", "p75"], "feature")
    fence = q.agg(*[F.max(F.when(F.col("feature") == c, F.col("p25") - 1.5 * (F.col("p75") - F.col("p25")))).alias(f"lo_{c}")
                    for c in ("year", "duration_min")],
                  *[F.max(F.when(F.col("feature") == c, F.col("p75") + 1.5 * (F.col("p75") - F.col("p25")))).alias(f"hi_{c}")
                    for c in ("year", "duration_min")])
    kept = complete.crossJoin(F.broadcast(fence)).where(
        F.col("year").between(F.col("lo_year"), F.col("hi_year"))
        & F.col("duration_min").between(F.col("lo_duration_min"), F.col("hi_duration_min")))
    kept = kept.select("film_id", "title", F.col("year").cast("double"), F.col("duration_min").cast("double"),
                       F.col("rating").cast("double"))
    stats = kept.agg(F.avg("year").alias("my"), F.stddev_samp("year").alias("sy"),
                     F.avg("duration_min").alias("md"), F.stddev_samp("duration_min").alias("sd"))
    return kept.crossJoin(F.broadcast(stats)).select(
        "film_id", "title", "year", "duration_min", "rating",
        F.when(F.col("sy") > 0, (F.col("year") - F.col("my")) / F.col("sy")).alias("z_year"),
        F.when(F.col("sd") > 0, (F.col("duration_min") - F.col("md")) / F.col("sd")).alias("z_duration"))


def prepared(spark: SparkSession, root: str) -> DataFrame:
    """Prepared films; logs the rows removed by missing values and by the fences.

    They are checkpointed: every later job reuses them, and the fence computation is a ranking plan that
    would otherwise be re-planned inside each consumer.
    """
    raw = raw_films(spark, root)
    complete = complete_films(raw)
    kept = session.materialize(trim(complete))
    distinct_n, complete_n, kept_n = raw.select("film_id").distinct().count(), complete.count(), kept.count()
    log.info("film preparation: %d distinct films, %d removed by missing values, %d removed by fences",
             distinct_n, distinct_n - complete_n, complete_n - kept_n)
    return kept


def iqr_trim(spark: SparkSession, root: str) -> DataFrame:
    return prepared(spark, root)


def _stages(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    raw = raw_films(spark, root)
    complete = complete_films(raw)
    return {"raw": raw, "complete": complete, "prepared": session.materialize(trim(complete))}


def _stage_long(stages: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    parts = [profiling.long_form(df, columns, None, "column_name", "value").withColumn("stage", F.lit(stage))
             for stage, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("_key", F.concat_ws("|", "stage", "column_name"))


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    long = _stage_long(_stages(spark, root), SUMMARY_COLUMNS)
    exact = profiling.exact_summary(long.where(F.col("value").isNotNull()), "_key", "value")
    missing = long.groupBy("_key", "stage", "column_name").agg(F.count(F.when(F.col("value").isNull(), 1)).alias("missing"))
    return missing.join(exact, "_key", "left").select(
        "stage", "column_name", "min", "p25", "median", "p75", "mean", "max", F.col("missing").cast("bigint"))


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    stages = _stages(spark, root)
    long = _stage_long({k: stages[k] for k in ("complete", "prepared")}, ["year", "duration_min"])
    keys = long.select("_key", "stage", "column_name").distinct()
    return profiling.box_stats(long, "_key", "value").join(keys, "_key").select(
        "stage", "column_name", "n", "lower_hinge", "median", "upper_hinge", "whisker_lo", "whisker_hi", "n_outliers")


def distance_pairs(points: DataFrame, id_col: str, dims: list[str], radius: float | None) -> DataFrame:
    """Unordered pairs within ``radius`` by a grid join: each point meets only the 3 x 3 cells around it.

    A crowded cell is split by adaptive skew-join handling; with no radius every pair is returned,
    which is quadratic by definition.
    """
    base = points.select(id_col, *dims)
    if radius is None:
        a = base.select(*[F.col(c).alias(f"{c}_a") for c in base.columns])
        b = base.select(*[F.col(c).alias(f"{c}_b") for c in base.columns])
        pairs = a.join(b, F.col(f"{id_col}_a") < F.col(f"{id_col}_b"))
    else:
        def cells(tag: str):
            return [F.floor(F.col(d) / radius).cast("bigint").alias(f"_c{i}{tag}") for i, d in enumerate(dims)]
        left = base.select(*[F.col(c).alias(f"{c}_a") for c in base.columns], *cells("a"))
        shifts = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
        right = (base.select(*[F.col(c).alias(f"{c}_b") for c in base.columns], *cells("b"))
                 .withColumn("_s", F.explode(shifts))
                 .select("*", (F.col("_c0b") + F.col("_s.dx")).alias("_n0"), (F.col("_c1b") + F.col("_s.dy")).alias("_n1")))
        pairs = left.join(right, (F.col("_c0a") == F.col("_n0")) & (F.col("_c1a") == F.col("_n1"))
                          & (F.col(f"{id_col}_a") < F.col(f"{id_col}_b")))
    dist = F.sqrt(sum((F.col(f"{d}_a") - F.col(f"{d}_b")) ** 2 for d in dims))
    out = pairs.select(F.col(f"{id_col}_a").alias(f"{id_col}_a"), F.col(f"{id_col}_b").alias(f"{id_col}_b"),
                       dist.alias("distance"))
    return out if radius is None else out.where(F.col("distance") <= radius)


def pairwise_distances(spark: SparkSession, root: str, radius: float | None = 0.1) -> DataFrame:
    return distance_pairs(prepared(spark, root), "film_id", DIMS, radius)


# --- clusterings --------------------------------------------------------------------------------------

def _points(spark: SparkSession, root: str) -> DataFrame:
    return prepared(spark, root).where(F.col("z_year").isNotNull() & F.col("z_duration").isNotNull())


def kmeans_labels(points: DataFrame, k: int = 3) -> DataFrame:
    best = segments.kmeans_multi(points, "film_id", DIMS, [k], KMEANS_STARTS, KMEANS_SEED)
    centres = best[k][0]
    return segments.assign(points, DIMS, centres[segments.order_centres(centres)])


def kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    return kmeans_labels(_points(spark, root)).select("film_id", "segment")


def elbow_curve(spark: SparkSession, root: str, max_k: int = 10, starts: int = 10) -> DataFrame:
    points = _points(spark, root)
    ks = list(range(2, max_k + 1))
    best = segments.kmeans_multi(points, "film_id", DIMS, ks, starts, KMEANS_SEED)
    total = points.agg(*[F.var_samp(d).alias(d) for d in DIMS], F.count(F.lit(1)).alias("n")).first()
    wss1 = sum((total[d] or 0.0) for d in DIMS) * (total["n"] - 1)
    rows = [(1, float(wss1))] + [(k, float(best[k][1])) for k in ks]
    return spark.createDataFrame(rows, "k int, wss double")


def gmm_labels(points: DataFrame, k: int = 3) -> DataFrame:
    return segments.mixture_labels(points, DIMS, k, MIXTURE_SEED)


def gmm_segments(spark: SparkSession, root: str) -> DataFrame:
    return gmm_labels(_points(spark, root)).select("film_id", "segment", "probability")


def gmm_select(spark: SparkSession, root: str, max_k: int = 9) -> DataFrame:
    points = _points(spark, root)
    ll1, n = segments.single_gaussian_loglik(points, DIMS)
    rows = [(1, ll1)]
    for k in range(2, max_k + 1):
        model, _ = segments.gaussian_mixture(points, DIMS, k, MIXTURE_SEED)
        rows.append((k, float(model.summary.logLikelihood)))
    out = []
    for k, ll in rows:
        params = k - 1 + 2 * k + 3 * k
        out.append((k, ll, params, 2 * ll - params * float(np.log(n))))
    best = max(out, key=lambda r: (r[3], -r[0]))[0]
    return spark.createDataFrame([(*r, r[0] == best) for r in out],
                                 "k int, loglik double, n_params int, bic double, chosen boolean")


def hierarchical_labels(points: DataFrame, clusters: int = 3) -> DataFrame:
    """Complete linkage of the points' summary, cut into ``clusters``; a point has the segment of its cell."""
    summary = segments.summarize(points, DIMS)
    x, w = summary.cells[DIMS].to_numpy(dtype="float64"), summary.cells["w"].to_numpy(dtype="float64")
    groups = segments.cut(segments.linkage(x, w, "complete"), len(x), clusters)
    centres = np.array([np.average(x[groups == g], axis=0, weights=w[groups == g]) for g in range(groups.max() + 1)])
    rank = np.empty(len(centres), dtype=int)
    rank[segments.order_centres(centres)] = np.arange(1, len(centres) + 1)
    keys = list(summary.keys)
    cells = points.sparkSession.createDataFrame(
        summary.cells[keys].assign(segment=rank[groups]), ", ".join(f"{k} bigint" for k in keys) + ", segment int")
    # At most segments.SUMMARY_CELLS rows.
    return points.withColumns(summary.keys).join(F.broadcast(cells), keys).drop(*keys)


def hierarchical_segments(spark: SparkSession, root: str) -> DataFrame:
    return hierarchical_labels(_points(spark, root)).select("film_id", "segment")


def linkage_tree(spark: SparkSession, root: str) -> DataFrame:
    """Merge steps of complete, single and average linkage; ``exact`` if no cell merged different points."""
    summary = segments.summarize(_points(spark, root), DIMS)
    x, w = summary.cells[DIMS].to_numpy(dtype="float64"), summary.cells["w"].to_numpy()
    rows = []
    for method in ("complete", "single", "average"):
        for s, (a, b, h, size) in enumerate(segments.linkage(x, w, method), start=1):
            rows.append((method, s, a, b, h, size, summary.exact))
    return spark.createDataFrame(rows, "method string, step int, cluster_a int, cluster_b int, height double, "
                                       "size bigint, exact boolean")


def all_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every prepared film with its k-means, hierarchical and mixture segment."""
    base = prepared(spark, root)
    points = base.where(F.col("z_year").isNotNull() & F.col("z_duration").isNotNull())
    km = kmeans_labels(points).select("film_id", F.col("segment").alias("kmeans"))
    hc = hierarchical_labels(points).select("film_id", F.col("segment").alias("hierarchical"))
    gm = gmm_labels(points).select("film_id", F.col("segment").alias("gmm"))
    return base.join(km, "film_id", "left").join(hc, "film_id", "left").join(gm, "film_id", "left")


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    path = session.work_path(spark, "film_labels")
    all_labels(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


METHODS = ("kmeans", "hierarchical", "gmm")


def _by_method(labels: DataFrame) -> DataFrame:
    return labels.select("*", F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("segment"))
                                                  for m in METHODS])).alias("_m")).select("*", "_m.*").drop("_m")


def segment_profile(spark: SparkSession, root: str) -> DataFrame:
    long = _by_method(_labelled(spark, root))
    prof = long.groupBy("method", "segment").agg(
        F.count(F.lit(1)).alias("films"), F.avg("year").alias("_my"), F.avg("duration_min").alias("mean_duration"),
        F.avg("rating").alias("mean_rating"))
    return prof.select("method", F.col("segment").cast("int"), F.col("films").cast("bigint"),
                       F.when(F.col("method") == "hierarchical", F.col("_my")).otherwise(F.bround("_my", 0)).alias("mean_year"),
                       "mean_duration", "mean_rating")


def top_titles(labelled: DataFrame, method: str, n: int = 5) -> DataFrame:
    w = Window.partitionBy(method).orderBy(F.col("rating").desc(), "film_id")
    return labelled.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)


def top_per_segment(spark: SparkSession, root: str) -> DataFrame:
    labelled = kmeans_labels(_points(spark, root))
    return top_titles(labelled, "segment").select(
        F.col("segment").cast("int"), F.col("position").cast("int"), "film_id", "title", "year", "duration_min", "rating")


def segment_agreement(spark: SparkSession, root: str) -> DataFrame:
    labels = _labelled(spark, root)
    pairs = [(a, b) for i, a in enumerate(sorted(METHODS)) for b in sorted(METHODS)[i + 1:]]
    parts = []
    for a, b in pairs:
        counts = labels.groupBy(F.col(a).alias("segment_a"), F.col(b).alias("segment_b")).agg(F.count(F.lit(1)).alias("films"))
        grid = spark.range(1, 4).select(F.col("id").cast("int").alias("segment_a")).crossJoin(
            spark.range(1, 4).select(F.col("id").cast("int").alias("segment_b")))
        parts.append(grid.join(counts, ["segment_a", "segment_b"], "left").select(
            F.lit(a).alias("method_a"), F.lit(b).alias("method_b"), "segment_a", "segment_b",
            F.coalesce(F.col("films"), F.lit(0)).cast("bigint").alias("films")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def film_segment_study(spark: SparkSession, root: str) -> DataFrame:
    """Prepare, label every film three ways (written per film), then profile each segment."""
    labels = _labelled(spark, root)
    long = _by_method(labels)
    w = Window.partitionBy("method", "segment").orderBy(F.col("rating").desc(), "film_id")
    top = long.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= 5).groupBy("method", "segment").agg(
        F.sort_array(F.collect_list(F.struct("_pos", "title"))).alias("_t"))
    prof = long.groupBy("method", "segment").agg(
        F.count(F.lit(1)).alias("size"), F.avg("year").alias("mean_year"), F.avg("duration_min").alias("mean_duration"),
        F.avg("rating").alias("mean_rating"))
    return prof.join(top, ["method", "segment"], "left").select(
        "method", F.col("segment").cast("int"), F.col("size").cast("bigint"), "mean_year", "mean_duration", "mean_rating",
        F.transform("_t", lambda s: s["title"]).alias("top_titles"))


def weighted_ratings(films: DataFrame) -> DataFrame:
    """Films with a rating pulled towards the mean of all films, the more so the fewer votes they have."""
    known = films.dropDuplicates(["film_id"]).where(
        F.col("rating").isNotNull() & F.col("votes").isNotNull() & F.col("genre").isNotNull())
    centre = known.agg(F.avg("rating").alias("mean")).crossJoin(
        ranking.exact_quantile_row(known, "votes", [0.5], ["half"]))
    votes = F.col("votes")
    weighted = (votes * F.col("rating") + F.col("half") * F.col("mean")) / F.nullif(votes + F.col("half"), F.lit(0.0))
    return known.crossJoin(F.broadcast(centre)).select(
        "film_id", "title", "genre", "rating", "votes", F.coalesce(weighted, F.col("mean")).alias("weighted_rating"))


def cold_start_film_picks(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n best films of each genre for viewers without history."""
    names = F.array_distinct(F.transform(F.split("genre", ","), lambda g: F.btrim(g, F.lit(" "))))
    listed = weighted_ratings(raw_films(spark, root)).withColumn("genre", F.explode(names)).where("genre <> ''")
    # Spark keeps only n films of a genre in each partition before it shuffles, so no genre is too large.
    best = Window.partitionBy("genre").orderBy(F.desc("weighted_rating"), "film_id")
    return listed.withColumn("pick", F.row_number().over(best)).where(F.col("pick") <= n).select(
        "genre", "pick", "film_id", "title", "rating", "votes", "weighted_rating")
