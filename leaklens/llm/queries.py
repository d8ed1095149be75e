"""The operators of this package, each applied to a folder of Parquet tables.

Every function takes a session and the folder that holds ``documents.parquet``, ``embeddings.parquet`` and
the other tables, and reads its tables whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaklens.llm import (
    block_neighbours, block_topk, chunk_dedup, decontamination, secret_scan, sentencepiece_codec, simhash, source_mix, token_alignment, toxicity,
)


def piece_model() -> str:
    """Path of the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that a document shares with an earlier one."""
    return chunk_dedup.repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece token ids of every document, and whether they decode to its text."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    encoded = sentencepiece_codec.encode(docs, piece_model())
    return encoded.select("doc_id", F.size("tokens.ids").alias("n_tokens"), "tokens.round_trip", "tokens.ids")


def best_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vector the 20 others with the highest integer inner product."""
    return block_topk.top_k(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0, 20)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth vector its 10 nearest others by Euclidean distance."""
    return block_neighbours.nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0, 10)


def source_mix_plan(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes from every document."""
    planned = source_mix.plan_mix(spark.read.parquet(f"{root}/documents.parquet"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return planned.select("doc_id", "size", "source_size", "target", taken, "rate", "copies")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned without the fifth of the labels that is held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    machine = toxicity.learn(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every string in the documents that could be a secret, judged; its text is given as a digest only."""
    found = secret_scan.scan(spark.read.parquet(f"{root}/documents.parquet"), doc_id=F.col("doc_id"))
    return found.select("doc_id", "start", F.length("found").alias("length"), F.sha2("found", 256).alias("found_sha256"), "probability", "is_secret")


def leaked_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat ten words of a test item in a row, and which items those are."""
    docs, tests = (spark.read.parquet(f"{root}/{table}.parquet") for table in ("documents", "benchmark"))
    found = decontamination.find_overlap(docs, tests)
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), items, (F.col("n_hit") > 0).alias("contaminated"), "spans")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model align in every document."""
    first = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_alignment.align_documents(spark.read.parquet(f"{root}/documents.parquet"), first, piece_model())
