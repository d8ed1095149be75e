"""Alignment of two tokenizers over a corpus: which tokens of one cover the same text as which of the other.

The first tokenizer is a byte-level BPE file of the ``tokenizers`` library, the second a SentencePiece model.
Both encode a text with a space in front.  Where tokens of both end at the same byte, the text is cut into
groups; tokens whose bytes overlap are linked.  How many documents link a pair of ids tells how well the
pair fits, for example to carry embeddings or scores from one vocabulary over to the other.

Copies of a text are aligned once: texts are shuffled whole and grouped, and a pair counts as many times as
its text has copies.  The results are joined to the documents by a digest of the text.

Defined results: null and empty texts have no tokens, nor do texts that the second tokenizer changes (its
pieces don't join to the same bytes); special tokens' strings inside texts are plain text; texts of any
length are aligned whole; rows that repeat get a result each.  Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from leaklens.session import materialize, work_path

#: How byte-level BPE splits texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of texts aligned together, and the pairs of ids that are broadcast; more are joined by a shuffle.
TOGETHER, BROADCAST_PAIRS = 1 << 20, 1_000_000

_NO_TOKENS = np.empty(0, np.uint32)

#: Measures that are zero for texts without tokens.
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _bytes_of_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_byte_bpe(content: bytes) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer file, without its special tokens."""
    file = json.loads(content)
    vocabulary, special = file["model"]["vocab"], {t["content"] for t in file["added_tokens"]}
    split = file["pre_tokenizer"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in file["model"]["merges"]]
    if file["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or merged != sorted(merged):
        raise ValueError("not a plain byte-level BPE whose ids are in the order of its merges")
    letters = _bytes_of_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class Aligner:
    """Encodes texts with both tokenizers and compares where their tokens end."""

    def __init__(self, first: bytes, second: bytes):
        self.first, self.second = read_byte_bpe(first), sentencepiece.SentencePieceProcessor(model_proto=second)
        self.patient = Tokenizer.from_buffer(first)
        self.patient.encode_special_tokens = True
        n_a, n_b = self.first.n_vocab, self.second.get_piece_size()
        tokens = {self.first.encode_single_token(t): len(t) for t in self.first.token_byte_values()}
        self.sizes_a = np.array([tokens.get(i, 0) for i in range(n_a)])
        pieces = [(self.second.id_to_piece(i), self.second.is_byte(i)) for i in range(n_b)]
        self.pieces = [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]
        self.sizes_b = np.array([len(p) for p in self.pieces])
        # Ids as text: inside and at the end of a group, first those of the first tokenizer.
        self.labels = [f"{i}{mark}" for n, marks in ((n_a, ",|"), (n_b, ",;")) for mark in marks for i in range(n)]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers, none if the second one changes the text."""
        if text:
            spaced, pieces = " " + text, self.second.encode(text)
            if b"".join(map(self.pieces.__getitem__, pieces)) == spaced.encode():
                try:
                    ids = self.first.encode_to_numpy(spaced, disallowed_special=())
                except ValueError:  # a run of spaces or letters too long for tiktoken's pattern; tokenizers is slower
                    ids = np.array(self.patient.encode(spaced, add_special_tokens=False).ids, np.uint32)
                return ids, np.fromiter(pieces, np.uint32, len(pieces))
        return _NO_TOKENS, _NO_TOKENS

    def align(self, texts: list[str | None], digest: bool) -> pa.StructArray:
        """Counts, groups and linked pairs of each text."""
        encoded = [(_NO_TOKENS, _NO_TOKENS), *map(self.encode, texts)]
        (counts_a, a), (counts_b, b) = ((np.array([*map(len, side)][1:], np.int64), np.concatenate(side).astype(np.int64)) for side in zip(*encoded, strict=True))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        ends_in_a, ends_in_b = (np.zeros(ends_a[-1] + 1 if len(a) else 1, bool) for _ in range(2))
        ends_in_a[ends_a], ends_in_b[ends_b] = True, True
        groups, links = np.flatnonzero(ends_in_a & ends_in_b), np.flatnonzero(ends_in_a | ends_in_b)
        last = np.append(0, np.cumsum(counts_a))  # of each text, in tokens
        borders = np.append(0, ends_a)[last]
        # Every overlap of two tokens ends where one of them does.
        link_a, link_b, text = np.searchsorted(ends_a, links), np.searchsorted(ends_b, links), np.searchsorted(borders, links) - 1
        pairs, times = np.unique((text * len(self.sizes_a) + a[link_a]) * len(self.sizes_b) + b[link_b], return_counts=True)
        text_and_a, pair_b = np.divmod(pairs, len(self.sizes_b))
        text, pair_a = np.divmod(text_and_a, len(self.sizes_a))
        return pa.StructArray.from_arrays(
            [
                *map(pa.array, (counts_a, counts_b)),
                *(pa.array(np.diff(np.searchsorted(found, borders, "right"))) for found in (groups, links)),
                pa.array(self.written(a, b, ends_a, ends_b, groups, np.cumsum(counts_a + counts_b), digest), pa.string()),
                pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(v.astype(np.int32)) for v in (pair_a, pair_b, times)], ["a", "b", "times"]),
                ),
            ],
            ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs"],
        )

    def written(self, a, b, ends_a, ends_b, groups, borders, digest: bool) -> list[str]:
        """The groups of each text: ids of the first tokenizer, a bar, those of the second; semicolons between."""
        up_to_a, up_to_b = np.searchsorted(ends_a, groups, "right"), np.searchsorted(ends_b, groups, "right")
        group_a, group_b = np.searchsorted(groups, ends_a), np.searchsorted(groups, ends_b)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, up_to_b)[group_a]] = a + len(self.sizes_a) * (groups[group_a] == ends_a)
        order[np.arange(len(b)) + up_to_a[group_b]] = 2 * len(self.sizes_a) + b + len(self.sizes_b) * (groups[group_b] == ends_b)
        found = []
        for start, end in zip([0, *borders[:-1]], borders, strict=False):
            line = "".join(map(self.labels.__getitem__, order[start:end].tolist()))[:-1]
            found.append(hashlib.sha256(line.encode()).hexdigest() if line and digest else line)
        return found


@lru_cache(maxsize=1)
def _aligner(first: bytes, second: bytes) -> Aligner:
    return Aligner(first, second)


def align(text: Column, first_path: str, second_path: str, digest: bool = False) -> Column:
    """Struct column with the alignment of each text.

    It has ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups`` (such as ``5,7|3;9|1,2``: ids of
    the first tokenizer, a bar, those of the second) and ``pairs`` (linked ids ``a`` and ``b``, and how many
    ``times``).  Groups take several times the room of the text; ``digest`` gives their SHA-256 instead.
    """
    first, second = Path(first_path).read_bytes(), Path(second_path).read_bytes()

    @F.arrow_udf("struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups: string, pairs: array<struct<a: int, b: int, times: int>>>")
    def aligned(texts: pa.Array) -> pa.Array:
        aligner, parts, start = _aligner(first, second), [], 0
        sizes = np.cumsum(np.asarray(pa.compute.fill_null(pa.compute.utf8_length(texts), 0), np.int64))
        while start < len(texts) or not parts:
            end = max(start + 1, int(np.searchsorted(sizes, TOGETHER + (sizes[start - 1] if start else 0), "right")))
            parts.append(aligner.align(texts[start:end].to_pylist(), digest))
            start = end
        return pa.concat_arrays(parts)

    return aligned(text)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link each pair of ids, and whether no other pair of the same ``a`` has more.

    ``aligned`` has one row per distinct text with its ``copies`` and ``pairs``.  The result is as large as the
    part of both vocabularies that is used together.
    """
    counts = aligned.select("copies", F.inline("pairs")).groupBy("a", "b").agg(F.sum("copies").alias("documents"))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def align_documents(docs: DataFrame, first_path: str, second_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of each document align, one row per document.

    Returns the id; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the links whose pair is found in as
    many documents as any other of its ``a``; ``count_sum``, these document counts summed over all links; and
    ``groups_sha256``, the digest of its groups (empty without tokens).
    """
    spark, whole = docs.sparkSession, F.col(f"`{text}`").cast("string")
    key = F.unhex(F.sha2("text", 256)).alias("key")
    path = work_path(spark, "aligned-texts")
    texts = docs.select(whole.alias("text")).where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    found = texts.select(key, "copies", align(F.col("text"), first_path, second_path, digest=True).alias("found"))
    found.select("key", "copies", "found.*").write.parquet(path)
    aligned = spark.read.parquet(path)
    counts = materialize(pair_counts(aligned))
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    fit = (
        aligned.select("key", F.inline("pairs")).join(counts, ["a", "b"]).groupBy("key")
        .agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    )
    # Kept as a table of its own, so that Spark can split the copies of a very common text in the join.
    measured = materialize(aligned.drop("copies", "pairs").join(fit, "key", "left"))
    named = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), whole.alias("text")).select("doc_id", key)
    return named.join(measured, "key", "left").select(
        F.col("doc_id").alias(doc_id), *(F.coalesce(F.col(m), F.lit(0)).alias(m) for m in MEASURES), F.coalesce("groups", F.lit("")).alias("groups_sha256")
    )
