"""Digit-classification uncertainty jobs over ``embeddings``.

Each embedding row with a label and 64 values becomes a stand-in 8 x 8 image; five fixed stand-in
members score every image, and the jobs derive softmax and evidential predictions, ensemble
uncertainty (entropy, mutual information, member variance), confusion counts, samples for
inspection, and the same measures under Gaussian noise and rotation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaklens import session
from leaklens.functions import ranking
from leaklens.operators import ensembles, profiling, training, uncertainty
from leaklens.sources import loaders

TABLE = "embeddings"
SEED = 42


def images(spark: SparkSession, root: str) -> DataFrame:
    return uncertainty.normalize_images(loaders.read_table(spark, root, TABLE, conformed=False))


def normalize_images(spark: SparkSession, root: str) -> DataFrame:
    return images(spark, root)


def score_members(spark: SparkSession, root: str) -> DataFrame:
    return uncertainty.score_members(images(spark, root))


def _member0(spark: SparkSession, root: str) -> DataFrame:
    return score_members(spark, root).where(F.col("member") == 0)


def softmax_predict(spark: SparkSession, root: str) -> DataFrame:
    return uncertainty.softmax_predict(_member0(spark, root))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return uncertainty.classification_metrics(score_members(spark, root))


def evidential_predict(spark: SparkSession, root: str) -> DataFrame:
    return uncertainty.evidential_predict(_member0(spark, root))


def evidential_loss(spark: SparkSession, root: str) -> DataFrame:
    return uncertainty.evidential_loss(_member0(spark, root))


def ensemble_uncertainty(spark: SparkSession, root: str) -> DataFrame:
    return uncertainty.ensemble_uncertainty(images(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return uncertainty.confusion_matrix(ensemble_uncertainty(spark, root))


def per_class_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return uncertainty.per_class_accuracy(confusion_matrix(spark, root))


def confidence_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    ens = ensemble_uncertainty(spark, root).withColumn(
        "grp", F.when(F.col("pred") == F.col("label"), F.lit("correct")).otherwise(F.lit("wrong")))
    return profiling.histogram(ens, "confidence", bins, group="grp")


def sample_misclassified(spark: SparkSession, root: str) -> DataFrame:
    return uncertainty.sample_misclassified(ensemble_uncertainty(spark, root), 24, SEED)


def sample_correct(spark: SparkSession, root: str) -> DataFrame:
    return uncertainty.sample_correct(ensemble_uncertainty(spark, root), 5, 2000, SEED)


def with_validation(imgs: DataFrame, key: str, val_frac: float = 0.1, seed: int = SEED) -> DataFrame:
    """Adds ``is_val``, true for exactly floor(val_frac x n) rows: the first in a seeded hash order of ``key``."""
    order = imgs.select(key, uncertainty.shuffled(None, seed, key).alias("_key"))
    ranked = ranking.positions(order, ["_key", key], name="_pos", size_name="_n")
    return imgs.join(ranked.select(key, (F.col("_pos") <= F.floor(F.col("_n") * val_frac)).alias("is_val")), key)


def train_val_split(spark: SparkSession, root: str, val_frac: float = 0.1, seed: int = SEED) -> DataFrame:
    return with_validation(images(spark, root).select("sample_id"), "sample_id", val_frac, seed)


def perturb_noise(spark: SparkSession, root: str) -> DataFrame:
    return uncertainty.perturb_noise(images(spark, root), seed=SEED).drop("label")


def perturb_rotation(spark: SparkSession, root: str) -> DataFrame:
    return uncertainty.perturb_rotation(images(spark, root)).drop("label")


def robustness_curves(spark: SparkSession, root: str) -> DataFrame:
    return uncertainty.robustness_curves(images(spark, root), SEED)


def perturbation_probe(spark: SparkSession, root: str) -> DataFrame:
    return uncertainty.perturbation_probe(images(spark, root), SEED)


def uncertainty_summary(spark: SparkSession, root: str) -> DataFrame:
    return uncertainty.uncertainty_summary(ensemble_uncertainty(spark, root), evidential_predict(spark, root))


# --- trained classifiers ------------------------------------------------------------------------------

BASELINE_SEED, ENSEMBLE_SEEDS = 42, [1000, 1001, 1002, 1003, 1004]


def split_images(spark: SparkSession, root: str) -> DataFrame:
    return images(spark, root).join(train_val_split(spark, root), "sample_id")


def fit_classifier(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    runs = training.train(split_images(spark, root), [BASELINE_SEED])
    ensembles.store(spark, runs, location or session.work_path(spark, "baseline_model"))
    return training.history_frame(spark, runs, with_member=False)


def _ensemble_runs(spark: SparkSession, root: str) -> list:
    return training.train(split_images(spark, root), ENSEMBLE_SEEDS)


def fit_ensemble(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    runs = _ensemble_runs(spark, root)
    ensembles.store(spark, runs, location or session.work_path(spark, "ensemble_models"))
    return training.history_frame(spark, runs, with_member=True)


def fit_evidential(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    runs = training.train(split_images(spark, root), [BASELINE_SEED], objective="evidential", clip=5.0)
    ensembles.store(spark, runs, location or session.work_path(spark, "evidential_model"))
    return training.history_frame(spark, runs, with_member=False)


def early_stopping(spark: SparkSession, root: str) -> DataFrame:
    return training.early_stopping(fit_ensemble(spark, root))


def training_curve_summary(spark: SparkSession, root: str) -> DataFrame:
    return training.curve_summary(fit_ensemble(spark, root))


def digit_uncertainty_study(spark: SparkSession, root: str) -> DataFrame:
    """Train baseline, evidential and ensemble models, compare them on held-out images, and run the
    noise and rotation sweep with the trained ensemble (written under the shared folder)."""
    rows = split_images(spark, root)
    baseline = training.train(rows, [BASELINE_SEED])
    evidential = training.train(rows, [BASELINE_SEED], objective="evidential", clip=5.0)
    ensemble = training.train(rows, ENSEMBLE_SEEDS)
    for name, runs in (("baseline", baseline), ("evidential", evidential), ("ensemble", ensemble)):
        training.history_frame(spark, runs, with_member=True).write.parquet(session.work_path(spark, f"{name}_history"))
    held = rows.where("is_val").select("sample_id", "label", "pixels")
    methods = []
    for method, runs, measures in (
        ("baseline", baseline, {"mean_entropy": "entropy"}),
        ("evidential", evidential, {"mean_entropy": "entropy", "mean_uncertainty": "uncertainty"}),
        ("ensemble", ensemble, {"mean_entropy": "entropy", "mean_mi": "mi"}),
    ):
        scored = ensembles.score(held, [run.best_theta for run in runs], evidential=method == "evidential")
        correct = (F.col("pred") == F.col("label")).cast("double")
        means = scored.agg(F.avg(correct).alias("accuracy"), *(F.avg(measure).alias(mean) for mean, measure in measures.items()))
        methods.append(means.select(F.lit(method).alias("method"), "*"))
    robustness_sweep(held, ensemble).write.parquet(session.work_path(spark, "ensemble_robustness"))
    found = methods[2].unionByName(methods[1], allowMissingColumns=True).unionByName(methods[0], allowMissingColumns=True)
    return found.select("method", "accuracy", "mean_entropy", "mean_mi", "mean_uncertainty")


def robustness_sweep(imgs: DataFrame, runs: list, seed: int = SEED) -> DataFrame:
    """Ensemble summary of the trained members on every noise level and rotation of each image."""
    noise = uncertainty.perturb_noise(imgs.select("sample_id", "pixels", "label"), uncertainty.NOISE_LEVELS, seed).select(
        "sample_id", F.lit("noise").alias("kind"), F.col("sigma").alias("level"), "pixels")
    rot = uncertainty.perturb_rotation(imgs.select("sample_id", "pixels", "label"), uncertainty.ANGLES).select(
        "sample_id", F.lit("rotation").alias("kind"), F.col("angle").cast("double").alias("level"), "pixels")
    return ensembles.score(noise.unionByName(rot), [run.best_theta for run in runs]).drop("mean_probs")


def digit_ensemble_scoring(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Train an ensemble on the labelled digits, store it below ``location``, and score the test digits with it."""
    path = location or session.work_path(spark, "digit_ensemble")
    digits = ensembles.normalized(loaders.read_table(spark, root, "digit_images", conformed=False))
    labelled = digits.where((F.col("subset") == "train") & F.col("label").isNotNull())
    rows = with_validation(labelled.select("image_id", "pixels", "label"), "image_id")
    ensembles.store(spark, training.train(rows, ENSEMBLE_SEEDS, features=784), path)
    return ensembles.score(digits.where("subset = 'test'").select("image_id", "label", "pixels"), ensembles.load(spark, path))
