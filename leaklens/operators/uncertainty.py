"""Classification uncertainty on image rows: normalisation, member scoring, softmax and evidential
predictions, ensemble uncertainty, perturbations and their summaries.

Images are 1 x 8 x 8 pixel arrays in row-major order.  Most per-sample computations are array
expressions (``transform`` / ``aggregate`` / ``zip_with``), and the members of an ensemble are scored
inside the row.  Two run on Arrow batches: the logits, as Spark interprets such expressions element by
element and a logit takes one step per pixel, and the log-gamma and digamma functions of the evidential
loss, which Spark lacks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

# Normalisation constants of the digit images (mean and standard deviation of the pixel scale).
PIXEL_MEAN, PIXEL_STD = 0.1307, 0.3081
SIDE, CLASSES, MEMBERS = 8, 10, 5
PIXELS = SIDE * SIDE
NOISE_LEVELS = [0.0, 0.025, 0.05, 0.075, 0.1, 0.125, 0.15]
ANGLES = list(range(0, 100, 10))
EPS = 1e-12


def _lit(v) -> Column:
    return F.lit(v)


def pinned(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name`` computed once per row.

    Array results are consumed by several expressions, some inside lambdas; a plain projection
    would let the optimizer inline the array expression into every use (and every lambda call).
    A one-element ``explode`` is a generator the optimizer does not inline through.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def normalize_images(embeddings: DataFrame) -> DataFrame:
    """Stand-in images from embedding rows with a label and 64 non-NULL values, normalised."""
    ok = (F.col("label").isNotNull() & (F.size("embedding") == PIXELS)
          & F.forall("embedding", lambda e: e.isNotNull()))

    def pixel(e: Column, j: Column) -> Column:
        bump = F.when(j % CLASSES == F.col("label"), _lit(0.15)).otherwise(_lit(0.0))
        x = F.least(_lit(1.0), F.greatest(_lit(0.0), e.cast("double") + 0.5 + bump))
        return (x - PIXEL_MEAN) / PIXEL_STD

    return embeddings.where(ok).select(F.col("vec_id").cast("bigint").alias("sample_id"),
                                       F.transform("embedding", pixel).alias("pixels"),
                                       F.col("label").cast("int").alias("label"))


def denormalize(pixels: Column) -> Column:
    """Back to [0, 1] pixel values."""
    return F.transform(pixels, lambda p: F.least(_lit(1.0), F.greatest(_lit(0.0), p * PIXEL_STD + PIXEL_MEAN)))


def renormalize(x: Column) -> Column:
    return F.transform(x, lambda v: (v - PIXEL_MEAN) / PIXEL_STD)


@F.arrow_udf(ArrayType(DoubleType()))
def member_logits(pixels: pa.Array, member: pa.Array) -> pa.Array:
    """Logits of the fixed stand-in member ``member``: z_c = sum_j p_j (((m+1)(c+3)(j+1) mod 7) - 3) / 10.

    Every logit adds its pixels in order, so classes with equal weights get equal logits.
    """
    values = pc.list_slice(pixels, 0, PIXELS, return_fixed_size_list=True).values
    known = values.is_valid().to_numpy(zero_copy_only=False).reshape(-1, PIXELS).all(axis=1)
    images = values.to_numpy(zero_copy_only=False).reshape(-1, PIXELS)
    members, classes, places = member.to_numpy(), np.arange(CLASSES)[:, None], np.arange(1, PIXELS + 1)
    logits = np.zeros((len(pixels), CLASSES))
    for m in np.unique(members):
        rows = members == m
        scored = np.zeros((CLASSES, rows.sum()))
        weights = (m + 1) * (classes + 3) * places % 7 - 3
        for pixel, weight in zip(images[rows].T.copy(), weights.T, strict=True):
            scored += pixel * weight[:, None] / 10.0
        logits[rows] = scored.T
    starts = np.arange(0, logits.size + 1, CLASSES, dtype="int32")
    return pa.ListArray.from_arrays(starts, pa.array(logits.ravel(), mask=np.repeat(~known, CLASSES)))


def score_members(images: DataFrame, members: int = MEMBERS) -> DataFrame:
    """One logit vector per (sample, member)."""
    per = images.select("sample_id", F.explode(F.sequence(_lit(0), _lit(members - 1))).alias("member"),
                        "pixels", "label")
    return pinned(per, "logits", member_logits(F.col("pixels"), F.col("member"))).select(
        "sample_id", F.col("member").cast("int"), "logits", "label")


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, _lit(0.0), lambda a, v: a + v)


def each_with(values: Column, shared: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine(value, shared)`` for each of the class values.

    Inside ``transform``, an expression over the whole array would be computed again for every value.
    """
    return F.zip_with(values, F.array_repeat(shared, CLASSES), combine)


def softmax(z: Column) -> Column:
    mx = F.array_max(z)
    ex = F.transform(z, lambda v: F.exp(v - mx))
    total = _sum(ex)
    return F.transform(ex, lambda v: v / total)


def first_argmax(arr: Column) -> Column:
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def entropy(p: Column) -> Column:
    return -_sum(F.transform(p, lambda v: v * F.log(F.greatest(v, _lit(EPS)))))


def row_entropy(p: np.ndarray) -> np.ndarray:
    """Entropy over the last axis, as ``entropy`` computes it for a column."""
    return -(p * np.log(np.maximum(p, EPS))).sum(axis=-1)


def softmax_predict(logits: DataFrame) -> DataFrame:
    probs = pinned(logits, "probs", softmax(F.col("logits")))
    return probs.select(
        "sample_id", "probs", first_argmax(F.col("probs")).alias("pred"),
        F.array_max("probs").alias("confidence"), "label")


def classification_metrics(logits: DataFrame) -> DataFrame:
    z = F.col("logits")
    mx = F.array_max(z)
    lse = mx + F.log(_sum(F.transform(z, lambda v: F.exp(v - mx))))
    loss = lse - F.element_at(z, F.col("label") + 1)
    correct = (first_argmax(z) == F.col("label")).cast("int")
    return logits.groupBy("member").agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("loss"),
                                        F.avg(correct).alias("accuracy"))


def evidential_alpha(z: Column) -> Column:
    """alpha_c = softplus(z_c) + 1, computed without overflow."""
    return F.transform(z, lambda v: F.greatest(v, _lit(0.0)) + F.log1p(F.exp(-F.abs(v))) + 1)


def evidential_predict(logits: DataFrame) -> DataFrame:
    d = pinned(logits, "alpha", evidential_alpha(F.col("logits")))
    d = pinned(d, "_s", _sum(F.col("alpha")))
    d = pinned(d, "probs", F.transform("alpha", lambda a: a / F.col("_s")))
    return d.select(
        "sample_id", "probs", first_argmax(F.col("probs")).alias("pred"),
        (F.lit(float(CLASSES)) / F.col("_s")).alias("uncertainty"), "label")


def _digamma(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype="float64").copy()
    out = np.zeros_like(x)
    while True:
        small = x < 10
        if not small.any():
            break
        out[small] -= 1.0 / x[small]
        x[small] += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    series = inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (1 / 240 - inv2 / 132))))
    return out + np.log(x) - 0.5 * inv - series


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function of positive numbers: Stirling's series, moved up to 10 where smaller."""
    x = np.array(x, dtype="float64")
    out = np.zeros_like(x)
    while (small := x < 10).any():
        out[small] -= np.log(x[small])
        x[small] += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    series = inv * (1 / 12 - inv2 * (1 / 360 - inv2 * (1 / 1260 - inv2 * (1 / 1680 - inv2 / 1188))))
    return out + (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + series


LOSS_TYPE = StructType([StructField("data", DoubleType()), StructField("kl", DoubleType())])


def dirichlet_terms(batches):
    """Per sample: psi(S) - psi(alpha_y) and KL(Dir(alpha) || Dir(1)), over Arrow batches."""
    for pdf in batches:
        if pdf.empty:
            yield pd.DataFrame({"data": [], "kl": []})
            continue
        a = np.stack(pdf["alpha"].to_numpy()).astype("float64")
        y = pdf["label"].to_numpy().astype(int)
        s = a.sum(axis=1)
        data = _digamma(s) - _digamma(a[np.arange(len(a)), y])
        kl = (log_gamma(s) - log_gamma(a).sum(axis=1) - math.lgamma(a.shape[1])
              + ((a - 1) * (_digamma(a) - _digamma(s)[:, None])).sum(axis=1))
        yield pd.DataFrame({"data": data, "kl": kl})


def evidential_loss(logits: DataFrame, epoch: int = 9, kl_coef: float = 1.0, anneal: int = 30) -> DataFrame:
    """Mean data term, mean KL term and the annealed loss of one epoch's evidential outputs."""
    w = min(1.0, (epoch + 1) / anneal) if anneal > 0 else 1.0
    alpha = logits.select(evidential_alpha(F.col("logits")).alias("alpha"), "label")
    terms = alpha.mapInPandas(dirichlet_terms, LOSS_TYPE)
    return terms.agg(F.avg("data").alias("data_term"), F.avg("kl").alias("kl_term")).select(
        "data_term", "kl_term", (F.col("data_term") + kl_coef * w * F.col("kl_term")).alias("loss"))


def ensemble_summary(table: DataFrame, keys: list[str], members: str = "members") -> DataFrame:
    """Per row: mean probabilities, prediction, confidence, entropy, expected entropy, MI, variance.

    ``members`` is a column with one array of class probabilities per member, so nothing is shuffled.
    """
    m = F.size(members).cast("double")
    mean = F.transform(F.sequence(_lit(1), _lit(CLASSES)),
                       lambda c: F.aggregate(members, _lit(0.0), lambda a, p: a + F.element_at(p, c)) / m)
    out = pinned(table.select(*keys, members), "mean_probs", mean)
    spread = F.aggregate(members, _lit(0.0), lambda a, p: a + _sum(F.zip_with(p, "mean_probs", lambda x, y: (x - y) * (x - y))))
    expected = F.aggregate(members, _lit(0.0), lambda a, p: a + entropy(p)) / m
    out = out.select(*keys, "mean_probs", expected.alias("expected_entropy"), (spread / (m - 1) / CLASSES).alias("prob_var"))
    out = pinned(out, "entropy", entropy(F.col("mean_probs")))
    return out.select(*keys, "mean_probs", first_argmax(F.col("mean_probs")).alias("pred"),
                      F.array_max("mean_probs").alias("confidence"), "entropy", "expected_entropy",
                      (F.col("entropy") - F.col("expected_entropy")).alias("mi"), "prob_var")


def member_probabilities(images: DataFrame, members: int = MEMBERS) -> DataFrame:
    """Adds ``members``: the class probabilities of the stand-in members for each row's ``pixels``."""
    logits = F.array(*(member_logits(F.col("pixels"), F.lit(m)) for m in range(members)))
    scaled = F.transform("_z", lambda z: each_with(z, F.array_max(z), lambda v, top: F.exp(v - top)))
    rows = pinned(pinned(images, "_z", logits), "_e", scaled)
    return pinned(rows, "members", F.transform("_e", lambda e: each_with(e, _sum(e), lambda v, total: v / total))).drop("_z", "_e")


def ensemble_uncertainty(images: DataFrame) -> DataFrame:
    return ensemble_summary(member_probabilities(images), ["sample_id", "label"]).select(
        "sample_id", "mean_probs", "pred", "confidence", "entropy", "expected_entropy", "mi", "prob_var", "label")


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    spark = predictions.sparkSession
    grid = spark.range(CLASSES).select(F.col("id").cast("int").alias("true_class")).crossJoin(
        spark.range(CLASSES).select(F.col("id").cast("int").alias("pred_class")))
    counts = predictions.groupBy(F.col("label").alias("true_class"), F.col("pred").alias("pred_class")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["true_class", "pred_class"], "left").select(
        "true_class", "pred_class", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def per_class_accuracy(confusion: DataFrame) -> DataFrame:
    return confusion.groupBy(F.col("true_class").alias("class_id")).agg(
        F.sum("n").alias("total"), F.sum(F.when(F.col("true_class") == F.col("pred_class"), F.col("n"))
                                         .otherwise(0)).alias("correct")).select(
        F.col("class_id").cast("int"), F.col("total").cast("bigint"), F.col("correct").cast("bigint"),
        (F.col("correct") / F.greatest(F.col("total"), F.lit(1))).alias("accuracy"))


def _hash_unit(seed: int, *cols: Column) -> Column:
    return F.shiftright(F.xxhash64(F.lit(seed), *cols), 11).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)


def shuffled(df: DataFrame, seed: int, key: str = "sample_id") -> Column:
    """A reproducible shuffle key independent of partitioning."""
    return _hash_unit(seed, F.col(key))


def sample_misclassified(predictions: DataFrame, n: int = 24, seed: int = 42) -> DataFrame:
    wrong = predictions.where(F.col("pred") != F.col("label"))
    return wrong.orderBy(shuffled(wrong, seed), "sample_id").limit(n).select(
        "sample_id", F.col("label").alias("true_class"), F.col("pred").alias("pred_class"), "confidence")


def sample_correct(predictions: DataFrame, n: int = 5, pool: int = 2000, seed: int = 42) -> DataFrame:
    order = [shuffled(predictions, seed), F.col("sample_id")]
    picked = predictions.orderBy(*order).limit(pool).where(F.col("pred") == F.col("label")) \
        .orderBy(*order).limit(n).select("sample_id", "label", "confidence")
    if picked.limit(1).count():
        return picked
    return predictions.orderBy("sample_id").limit(1).select("sample_id", "label", "confidence")


def normal_draws(seed: int) -> Column:
    """One standard-normal draw per (sample, pixel) by Box-Muller on two hash uniforms."""
    def eps(j: Column) -> Column:
        u1 = 1.0 - _hash_unit(seed, F.col("sample_id"), j, F.lit("u1"))
        u2 = _hash_unit(seed, F.col("sample_id"), j, F.lit("u2"))
        return F.sqrt(-2.0 * F.log(u1)) * F.cos(2 * math.pi * u2)
    return F.transform(F.sequence(_lit(0), _lit(PIXELS - 1)), eps)


def perturb_noise(images: DataFrame, levels: list[float] = NOISE_LEVELS, seed: int = 42) -> DataFrame:
    d = pinned(images.select("sample_id", "pixels", "label"), "_eps", normal_draws(seed))
    d = d.select("*", F.explode(F.array(*[F.lit(float(s)) for s in levels])).alias("sigma"))
    return d.select("sample_id", "sigma", F.zip_with("pixels", "_eps", lambda p, e: p + F.col("sigma") * e)
                    .alias("pixels"), "label")


def rotation_sources(angle: float, side: int = SIDE) -> list[int]:
    """Source index (or -1) of each output pixel for a counter-clockwise nearest-neighbour rotation."""
    t = math.radians(angle)
    c, s = math.cos(t), math.sin(t)
    mid = (side - 1) / 2
    out = []
    for r in range(side):
        for col in range(side):
            dy, dx = r - mid, col - mid
            sr = math.floor(mid + dy * c + dx * s + 0.5)
            sc = math.floor(mid - dy * s + dx * c + 0.5)
            out.append(sr * side + sc if 0 <= sr < side and 0 <= sc < side else -1)
    return out


def _rotate(values: Column, sources: Column) -> Column:
    return F.transform(sources, lambda k: F.when(k < 0, _lit(0.0)).otherwise(F.element_at(values, k + 1)))


def rotation_table(spark, angles: list[int]) -> DataFrame:
    return spark.createDataFrame([(int(a), rotation_sources(a)) for a in angles], "angle int, _src array<int>")


def perturb_rotation(images: DataFrame, angles: list[int] = ANGLES) -> DataFrame:
    """Rotate the de-normalised images (black fill), clamp and re-normalise."""
    table = F.broadcast(rotation_table(images.sparkSession, angles))
    x = pinned(images.select("sample_id", "label", "pixels"), "_x", denormalize(F.col("pixels"))).crossJoin(table)
    rotated = F.transform(_rotate(F.col("_x"), F.col("_src")),
                          lambda v: F.least(_lit(1.0), F.greatest(_lit(0.0), v)))
    return x.select("sample_id", "angle", renormalize(rotated).alias("pixels"), "label")


def robustness_curves(images: DataFrame, seed: int = 42) -> DataFrame:
    noise = perturb_noise(images, NOISE_LEVELS, seed).select(
        "sample_id", F.lit("noise").alias("kind"), F.col("sigma").alias("level"), "pixels")
    rot = perturb_rotation(images, ANGLES).select(
        "sample_id", F.lit("rotation").alias("kind"), F.col("angle").cast("double").alias("level"), "pixels")
    scored = ensemble_summary(member_probabilities(noise.unionByName(rot)), ["sample_id", "kind", "level"])
    return scored.select("sample_id", "kind", "level", "pred", "confidence", "entropy", "mi", "prob_var")


def perturbation_probe(images: DataFrame, seed: int = 42, sigma: float = 0.2, angle: int = 45) -> DataFrame:
    """Member 0 on the original, a noisy (clamped to [-3, 3]) and a rotated (normalised space) image."""
    d = pinned(images.select("sample_id", "pixels"), "_eps", normal_draws(seed))
    noisy = F.zip_with("pixels", "_eps", lambda p, e: F.least(_lit(3.0), F.greatest(_lit(-3.0), p + sigma * e)))
    src = F.array(*[F.lit(k) for k in rotation_sources(angle)])
    variants = d.select("sample_id", F.explode(F.array(
        F.struct(F.lit("original").alias("variant"), F.col("pixels").alias("px")),
        F.struct(F.lit("noise").alias("variant"), noisy.alias("px")),
        F.struct(F.lit("rotation").alias("variant"), _rotate(F.col("pixels"), src).alias("px")))).alias("v"))
    logits = pinned(variants.select("sample_id", "v.variant", "v.px"), "z", member_logits(F.col("px"), F.lit(0)))
    probs = pinned(logits, "p", softmax(F.col("z")))
    return probs.select("sample_id", "variant", first_argmax(F.col("p")).alias("pred"),
                        F.array_max("p").alias("confidence"), entropy(F.col("p")).alias("entropy"))


def uncertainty_summary(ensemble: DataFrame, evidential: DataFrame) -> DataFrame:
    ens = ensemble.agg(F.avg((F.col("pred") == F.col("label")).cast("double")).alias("accuracy"),
                       F.avg("entropy").alias("mean_entropy"), F.avg("mi").alias("mean_mi"),
                       F.avg("prob_var").alias("mean_prob_var")).select(
        F.lit("ensemble").alias("method"), "accuracy", "mean_entropy", "mean_mi", "mean_prob_var",
        F.lit(None).cast("double").alias("mean_uncertainty"))
    evi = evidential.agg(F.avg((F.col("pred") == F.col("label")).cast("double")).alias("accuracy"),
                         F.avg("uncertainty").alias("mean_uncertainty")).select(
        F.lit("evidential").alias("method"), "accuracy", F.lit(None).cast("double").alias("mean_entropy"),
        F.lit(None).cast("double").alias("mean_mi"), F.lit(None).cast("double").alias("mean_prob_var"),
        "mean_uncertainty")
    return ens.unionByName(evi)
