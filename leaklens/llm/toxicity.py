"""Toxicity scores of whole texts from a factorization machine over hashed terms.

A text's terms are its distinct words and their first letters, so that a stem counts whatever ending it
has.  Each term has a weight and a short vector; the product of two terms' vectors is the weight of the
pair, which lets the model learn that an insult beside the name of a group means more than the two
alone.  Terms are hashed, and the machine keeps those that differ most between the labels.

Fitting uses a sample of labelled texts of bounded size; scoring reads every text whole, in one pass
without a shuffle.

Defined results: null and empty texts, and those without known terms, get the score of a text that says
nothing; labels that are null are ignored; with no labels, or only one kind, every score is the share of
toxic ones (0 without labels); rows that repeat are scored each; extra columns don't matter.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaklens.session import materialize

WORD = re.compile(r"[^\W\d_]+")

#: Hash buckets for terms, and lengths of the word beginnings that count as terms.
BUCKETS, STEMS = 1 << 20, (4, 5, 6)
#: Labelled texts that the machine learns from, and terms that it keeps.
SAMPLE_ROWS, KEPT_TERMS = 20_000, 2048
#: Distinct words whose terms a task remembers before it starts afresh, which bounds its memory.
CACHED_WORDS = 100_000


@dataclass
class Machine:
    """Log-odds of a text: intercept + sum of its terms' weights + sum of the products of their vectors."""

    buckets: np.ndarray
    intercept: float
    weights: np.ndarray
    vectors: np.ndarray


def word_terms(word: str) -> set[int]:
    """Hash buckets of a lower-case word and its beginnings."""
    terms = {word} | {word[:n] + "*" for n in STEMS if len(word) >= n}
    return {xxhash.xxh32_intdigest(term) % BUCKETS for term in terms}


def hashed_terms(text: Column) -> Column:
    """Array of the distinct hash buckets of a text's terms."""

    @F.arrow_udf("array<int>")
    def hashed(texts: pa.Array) -> pa.Array:
        words = (set(WORD.findall((t.as_py() or "").lower())) for t in texts)
        return pa.array([sorted(set().union(*map(word_terms, w))) for w in words], pa.list_(pa.int32()))

    return hashed(text)


def _telling_terms(hashed: DataFrame, toxic: int, total: int) -> list[int]:
    """The terms whose presence says most about the label, by the likelihood-ratio statistic."""
    seen = hashed.select("label", F.explode("terms").alias("term")).groupBy("term")
    counts = seen.agg(F.sum("label").alias("toxic"), F.count("*").alias("seen")).where("seen > 2")

    def part(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

    gain = F.lit(0.0)
    for with_term, share in ((F.col("toxic"), toxic / total), (F.col("seen") - F.col("toxic"), 1 - toxic / total)):
        gain += part(with_term, F.col("seen") * share)
        gain += part(share * total - with_term, (total - F.col("seen")) * share)
    return [row.term for row in counts.orderBy(gain.desc(), "term").limit(KEPT_TERMS).select("term").collect()]


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic") -> Machine:
    """Learn from texts with labels 1 (toxic) and 0; pass a sample of about ``SAMPLE_ROWS`` rows."""
    rows = labelled.where(F.col(f"`{label}`").isin(0, 1)).select(
        F.col(f"`{label}`").cast("double").alias("label"), hashed_terms(F.col(f"`{text}`").cast("string")).alias("terms")
    )
    rows = materialize(rows)
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    kept = _telling_terms(rows, toxic, total) if 0 < toxic < total else []
    if not kept:
        share = min(max(toxic / max(total, 1), 1e-9), 1 - 1e-9)
        return Machine(np.empty(0, int), math.log(share / (1 - share)), np.empty(0), np.empty((0, 1)))
    present = CountVectorizerModel.from_vocabulary([str(t) for t in kept], inputCol="names", outputCol="features")
    present.setBinary(True)
    examples = present.transform(rows.withColumn("names", F.col("terms").cast("array<string>"))).select("label", "features")
    fitted = FMClassifier(factorSize=4, maxIter=100, stepSize=0.05, regParam=1e-4, initStd=0.01, seed=7).fit(examples)
    return Machine(np.array(kept), fitted.intercept, fitted.linear.toArray(), fitted.factors.toArray())


def score(text: Column, machine: Machine) -> Column:
    """Probability from 0 to 1 that a text is toxic."""
    place = {int(bucket): i for i, bucket in enumerate(machine.buckets)}
    known: dict[str, tuple[int, ...]] = {}

    def log_odds(text: str | None) -> float:
        if len(known) > CACHED_WORDS:
            known.clear()
        found: set[int] = set()
        for word in set(WORD.findall((text or "").lower())):
            terms = known.get(word)
            if terms is None:
                terms = known[word] = tuple(place[t] for t in word_terms(word) if t in place)
            found.update(terms)
        if not found:
            return machine.intercept
        terms = sorted(found)
        vectors = machine.vectors[terms]
        pairs = (vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum() / 2
        return machine.intercept + machine.weights[terms].sum() + pairs

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        odds = np.array([log_odds(t.as_py()) for t in texts], float)
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -700, 700))))

    return scored(text.cast("string"))


def sample(labelled: DataFrame, doc_id: str = "doc_id", rows: int = SAMPLE_ROWS) -> DataFrame:
    """A sample of labelled ids of bounded size, the same on every run and independent of the order of rows."""
    return labelled.orderBy(F.xxhash64(f"`{doc_id}`"), f"`{doc_id}`").limit(rows)


def learn(docs: DataFrame, labels: DataFrame) -> Machine:
    """Fit on the documents of a sample of ``labels`` (doc_id, toxic)."""
    chosen = sample(labels.where("toxic is not null").select(F.col("doc_id").alias("labelled_id"), F.col("toxic").alias("label")), "labelled_id")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    return fit(rows, "text", "label")
