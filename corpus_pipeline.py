"""Prepares a training corpus from raw documents, one stage after the other.

Toxic documents go, one of each group of near-duplicates stays, secrets are blanked out, the sources are
mixed to their target weights, and what is left is encoded as token ids.

Stages that run Python set the session's Arrow batches to ``BATCH_ROWS`` rows where they are larger: Spark's
default of 10,000 texts takes tens of megabytes in each Python worker and several times that in its executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaklens.llm import secret_scan, sentencepiece_codec, simhash, source_mix, toxicity
from leaklens.llm.queries import piece_model
from leaklens.session import work_path

BATCH_ROWS = 1000


def _small_batches(spark: SparkSession) -> None:
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half, by a model learned from the labelled ones."""
    _small_batches(spark)
    machine = toxicity.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.score(F.col("text"), machine) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group whose fingerprints differ by two bits or fewer."""
    _small_batches(spark)
    return simhash.keep_one_per_group(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with keys and passwords in their texts replaced and their lengths brought up to date."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source has its share of the words."""
    return source_mix.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the token ids of their texts in ``tokens``, or the first free name with more underscores."""
    _small_batches(spark)
    output, taken = "tokens", {c.lower() for c in docs.columns}
    while output in taken:
        output += "_"
    return sentencepiece_codec.encode(docs, piece_model(), output=output)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", blank_secrets),
    ("source_mix", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written and read again by the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
