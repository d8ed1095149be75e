"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over the bytes of each text.  The text is cut behind every byte whose hash is the smallest
of ``LONGEST`` bytes in a row, so chunks have different lengths, none above that.  Cuts depend on nearby bytes
alone: a passage is cut in the same places wherever it stands, and an insertion changes only the chunks
around it.  Chunks are compared in runs of at least ``min_words`` words, by digest, so that each run is
credited to one document that holds all of it; runs that overlap and repeat at the same distance add up to
a repeated passage.

Defined results: null and empty texts have no runs; texts of any length are compared whole; a passage that
repeats only within one document, or in rows with one id, is not reported; rows with a null id are
compared but never named as the first; rows equal in id and text are reported once.  Extra columns are
ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaklens.session import materialize

#: Bytes in a row of which at least one ends a chunk.
LONGEST = 72

#: One random 32-bit number for each byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([value])) for value in range(256)], np.uint32)

RUNS = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("word", pa.int32()), ("last", pa.int32()), ("first", pa.bool_()), ("digest", pa.binary())]
)


def cut_points(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of an array of bytes, its own end left out."""
    rolled = GEAR[data]
    for shift in (1, 2, 4, 8):  # doubles the bytes that a hash covers
        rolled[shift:] += rolled[:-shift] << np.uint32(shift)
    # The smallest hash of each stretch, with its place; stretches double, and two of them make up the last one.
    least, covered = rolled.astype(np.uint64) << np.uint64(32) | np.arange(len(data), dtype=np.uint64), 1
    while covered < min(LONGEST, len(data)):
        step = min(covered, min(LONGEST, len(data)) - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    places = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = places[np.flatnonzero(np.diff(places, prepend=-1))] + 1
    return ends[ends < len(data)]


def _runs(texts: pa.Array, size: int) -> pa.Array:
    columns: list[list] = [[], [], [], [], []]
    digests: list[bytes] = []
    sizes = [0]
    for text in texts:
        data = (text.as_py() or "").encode()
        if data:
            values = np.frombuffer(data, np.uint8)
            edges = np.concatenate([[0], cut_points(values), [len(data)]])
            blank = (values == 32) | ((values >= 9) & (values <= 13))
            words = np.append(0, np.cumsum(~blank & np.append(True, blank[:-1])))[edges]
            ends = np.searchsorted(words, words + size)
            starts = np.flatnonzero(ends < len(edges))
            ends = ends[starts]
            own = [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(edges[starts].tolist(), edges[ends].tolist(), strict=True)]
            characters = np.append(0, np.cumsum((values & 0xC0) != 0x80))[edges]
            seen: set[bytes] = set()
            first = [not (d in seen or seen.add(d)) for d in own]
            for column, new in zip(columns, (characters[starts], characters[ends], words[starts], words[ends], first), strict=True):
                column.append(new)
            digests += own
        sizes.append(len(digests))
    flat = [pa.array(np.concatenate(c).astype(f.type.to_pandas_dtype()) if c else [], f.type) for c, f in zip(columns, RUNS, strict=False)]
    rows = pa.StructArray.from_arrays([*flat, pa.array(digests, pa.binary())], [f.name for f in RUNS])
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), rows)


def runs(text: Column, size: int) -> Column:
    """Array of a text's runs of chunks, from each chunk up to the first that completes ``size`` words.

    ``start`` and ``end`` count characters; ``word`` and ``last`` are the words that begin before each; ``first`` tells
    whether it is the first run with its ``digest`` in the text.
    """

    @F.arrow_udf("array<struct<start: int, end: int, word: int, last: int, first: boolean, digest: binary>>")
    def chosen(texts: pa.Array) -> pa.Array:
        return _runs(texts, size)

    return chosen(text)


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 20) -> DataFrame:
    """Passages of each document that an earlier document (by id) holds as well.

    Returns ``doc_id``, ``start`` and ``end`` of the passage in characters, its ``words``, and the place where it
    Returns ``doc_id``, ``start`` and ``end`` of the passage in characters, its ``words``, and the place where it
    first stands: ``first_doc_id`` and ``first_start``.  Only whole chunks count, so up to ``LONGEST`` bytes can be
    missing at either end, and passages with so many bytes more than ``min_words`` words on both sides are
    always found.  A passage that reaches no more than that beyond one of an earlier ``first_doc_id`` is left out.
    """
    whole = F.col(f"`{text}`").cast("string")
    # The text's own key keeps rows apart that share an id or have none.
    cut = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(whole).alias("text_key"), F.inline(runs(whole, min_words)))
    owner = F.when(F.col("first"), F.col("doc_id"))
    # Kept as a table of its own, so that Spark can split the rows of a very common run in the join.
    known = materialize(
        cut.groupBy("digest")
        .agg(F.count_if("first").alias("holders"), F.min(owner).alias("first_doc_id"), F.min_by("start", owner).alias("first_start"))
        .where("holders > 1 and first_doc_id is not null")
        .drop("holders")
    )
    shift = (F.col("start") - F.col("first_start")).alias("shift")
    matched = cut.join(known, "digest").where("not (doc_id <=> first_doc_id)").select("doc_id", "text_key", "first_doc_id", shift, "start", "end", "word", "last")
    passage = ["doc_id", "text_key", "first_doc_id", "shift"]
    in_order = Window.partitionBy(*passage).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = matched.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(False)).cast("int"))
    found = (
        apart.withColumn("part", F.sum("apart").over(in_order))
        .groupBy(*passage, "part")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max("last") - F.min("word")).cast("bigint").alias("words"))
    )
    # Two texts may be cut alike at the end of a passage where the first holder, with other text around, is not.
    beside = Window.partitionBy("doc_id", "text_key").orderBy("start", "end", "first_doc_id")
    covered = F.lit(False)
    for neighbour in (F.lag, F.lead):
        first, start, end = (neighbour(c).over(beside) for c in ("first_doc_id", "start", "end"))
        outside = F.greatest(start - F.col("start"), F.lit(0)) + F.greatest(F.col("end") - end, F.lit(0))
        covered |= F.coalesce((first < F.col("first_doc_id")) & (outside <= LONGEST), F.lit(False))
    return found.withColumn("covered", covered).where("not covered").select(
        "doc_id", "start", "end", "words", "first_doc_id", (F.col("start") - F.col("shift")).alias("first_start")
    )
