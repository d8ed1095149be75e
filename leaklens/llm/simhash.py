"""Near-duplicate documents by SimHash fingerprints, matched by meeting in the middle.

A fingerprint holds, bit by bit, the majority of the hashes of a text's word shingles.  To find all
fingerprints within ``max_bits`` of each other without comparing pairs, each distinct fingerprint emits
every value within half that distance.  Two fingerprints are close enough exactly when they emit a
common value, so a shuffle on the values brings them together.  As a value has few others around it
(65 at two bits), no group grows with the data, however many copies a text has.

Defined results: a null text counts as an empty one; texts without words have fingerprint zero, linked
like any other; rows that repeat an id are one document; rows with a null id are matched but never name
a component.  Extra columns are ignored.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leaklens.llm.components import connected_components
from leaklens.session import materialize

#: Seed of the shingle hash, and shingles hashed at once, which bounds memory for very long texts.
SEED, AT_ONCE = 42, 1 << 16

#: Keys of surplus rows that are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def text_fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text as a signed 64-bit number.

    Words are what white space (ASCII) separates, with A-Z in lower case; a text of fewer words than a
    shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else iter([b" ".join(words)])
    digests = map(partial(xxhash.xxh64_intdigest, seed=SEED), parts)
    ones, total = np.zeros(64, np.int64), 0
    while len(hashes := np.fromiter(islice(digests, AT_ONCE), "<u8")):
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Column of SimHash fingerprints (bigint) of a text column."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(t.as_py(), shingle) for t in texts), pa.int64())

    return fingerprints(text)


def _flips(bits: int) -> Column:
    """Array of all 64-bit masks with at most ``bits`` ones."""
    masks = [sum(1 << i for i in ones) for n in range(bits + 1) for ones in combinations(range(64), n)]
    return F.array(*(F.lit(m - (1 << 64) if m >> 63 else m).cast("bigint") for m in masks))


def close_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links between distinct fingerprints that join all those within ``max_bits`` of each other.

    Around a common value every fingerprint is linked to the smallest one; they are all within
    ``max_bits``, so these links connect the same fingerprints as all the pairs would.
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even: each side covers half of it")
    near = prints.select("fingerprint", F.explode(_flips(max_bits // 2)).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle")
    )
    return (
        near.select("fingerprint", F.min("fingerprint").over(Window.partitionBy("middle")).alias("lowest"))
        .where("fingerprint != lowest")
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("lowest"))) <= max_bits)
        .distinct()
    )


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle: int, max_bits: int, **keep: Column) -> DataFrame:
    """Fingerprint of every row, its ``component_id``, and ``root``, the fingerprint that names its group."""
    prints = materialize(
        docs.select(
            F.col(f"`{doc_id}`").alias("doc_id"), fingerprint(F.col(f"`{text}`").cast("string"), shingle).alias("fingerprint"),
            *(value.alias(name) for name, value in keep.items()),
        )
    )
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_links(firsts, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = firsts.join(roots, "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    merged = linked.join(smallest, "root").select("fingerprint", "root", "component_id")
    # Kept as a table of its own, so that Spark can split the copies of a very common text in the join.
    components = materialize(
        firsts.join(merged, "fingerprint", "left").select(
            "fingerprint", F.coalesce("root", "fingerprint").alias("root"), F.coalesce("component_id", "first_id").alias("component_id")
        )
    )
    return prints.join(components, "fingerprint")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """Fingerprint and component of every document.

    Returns one row per input row: the id, ``fingerprint`` (bigint) and ``component_id``, the smallest id
    that can be reached over links of at most ``max_bits`` differing bits, the document's own included.
    """
    found = _grouped(docs, doc_id, text, shingle, max_bits)
    return found.select(F.col("doc_id").alias(doc_id), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    The smallest id stays, a null one only if its group has no other.  Where rows repeat that id, one of
    them stays, the same on every run.
    """
    # Two hashes tell rows apart; only rows that are equal in every column share both.
    rest = F.to_json(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text)))
    keys = {"id_key": F.xxhash64(F.col(f"`{doc_id}`")), "row_key": F.xxhash64(F.col(f"`{text}`"), rest)}
    found = materialize(_grouped(docs, doc_id, text, shingle, max_bits, **keys))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "id_key")).alias("first")
    # Tables of their own, so that Spark can split large groups and rows that repeat often in the joins.
    firsts = materialize(found.groupBy("root").agg(first))
    stays = (F.col("id_key") == F.col("first.id_key")) & (F.col("row_key") == F.col("first.row_key"))
    rows = found.join(firsts, "root").select(*keys, stays.alias("stays")).groupBy(*keys).agg(F.max("stays").alias("stays"), F.count("*").alias("n"))
    apart = materialize(rows.where("not stays or n > 1").select(*keys, "stays"))
    if apart.count() <= BROADCAST_ROWS:  # texts then stay where they are
        apart = F.broadcast(apart)
    keyed = docs.select(F.struct("*").alias("document"), *(value.alias(name) for name, value in keys.items()))
    single = keyed.join(apart, list(keys), "left_anti").select("document.*")
    repeated = apart.where("stays")
    if repeated.isEmpty():  # the usual case, which needs no second pass over the texts
        return single
    return single.union(keyed.join(repeated, list(keys), "left_semi").dropDuplicates(list(keys)).select("document.*"))
