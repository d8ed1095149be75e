"""Test passages that leaked into training documents, found with an FM-index over each shard of texts.

A passage is ten words of a test item in a row; an item of fewer words is one passage.  Documents are
indexed shard by shard inside their own partition, so no text is shuffled.  The index holds the words in
the order of what follows them (a wavelet tree over the word before each place).  A passage is looked up
backwards, one word at a time, and its places are read from every sixteenth position.  The places of all
passages are merged into the spans of text to remove.

Words that no test item has can't be part of a passage.  In the index they are separators, which also
keeps sorting cheap: no comparison runs past one.

Defined results: words are runs of letters, digits and non-ASCII characters, with A-Z in lower case; a null
or empty text has no words; null item texts are ignored; words of an item without an id are found, but the
item isn't named; equal item ids count once; rows that repeat are searched each.  Extra columns are ignored
by ``find_overlap`` and kept by ``remove_overlap``, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaklens.session import materialize

#: Words of a passage.
PASSAGE = 10
#: Every how many words the index keeps a position.
SAMPLED = 16
#: Bytes of text indexed together (a longer text is indexed alone), and bytes split into words at once.
SHARD_BYTES, AT_ONCE = 8 << 20, 1 << 20
#: Words of test items looked up in one pass over the documents.
BLOCK_WORDS = 1_000_000

#: ASCII characters of words, with A-Z in lower case; all others become spaces.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
_IN_WORD = np.frombuffer(_FOLD, np.uint8) != 32

_SPANS = "array<struct<start: int, end: int>>"


def split_words(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in order, some at a time, so that long texts need little memory."""
    folded, start = (text or "").encode().translate(_FOLD), 0
    while start < len(folded):
        end = folded.find(b" ", start + AT_ONCE)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def word_places(text: str) -> np.ndarray:
    """First character of each word and the one behind it, as two rows."""
    raw = np.frombuffer(text.encode(), np.uint8)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = _IN_WORD[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    characters = np.append(0, np.cumsum(raw & 0xC0 != 0x80))
    return characters[edges].reshape(-1, 2).T


class Passages:
    """Distinct passages of test items as rows of word numbers, behind zeros where they are shorter."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]]):
        self.vocabulary: dict[bytes, int] = {}
        rows: dict[tuple[int, ...], int] = {}
        held = set()
        self.items: list[str] = []
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for part in split_words(text) for w in part]
            for start in range(max(min(len(words), 1), len(words) - PASSAGE + 1)):
                row = rows.setdefault(tuple(words[start : start + PASSAGE]), len(rows))
                if item is not None:
                    held.add((row, len(self.items)))
            self.items.append(item)
        self.sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        self.words = np.array([(0,) * (PASSAGE - len(r)) + r for r in rows], np.int32).reshape(-1, PASSAGE)
        pairs = np.array(sorted(held), np.int64).reshape(-1, 2)
        self.holders, self.first_holder = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1))

    def named(self, rows: np.ndarray) -> set[str]:
        """Ids of the items that hold any of these passages."""
        return {self.items[i] for r in rows for i in self.holders[self.first_holder[r] : self.first_holder[r + 1]]}


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions sorted by the words from there to the next separator (0), equal ones by position.

    The first sort compares as many words as fit a number; each further one doubles that, for those
    positions only that are still tied and have words left.
    """
    size, bits = len(text), int(text.max()).bit_length() + 1
    gaps = np.flatnonzero(text == 0)
    left = np.repeat(gaps, np.diff(gaps, prepend=-1)) - np.arange(size)
    depth, key = 62 // bits, text.astype(np.int64)
    for ahead in range(1, min(depth, size)):
        key <<= bits
        key[: size - ahead] |= np.where(left[: size - ahead] > ahead, text[ahead:], 0)
    order, rank, slots = np.arange(size), np.zeros(size, np.int64), np.arange(size)
    while len(slots):
        moved = np.argsort(key, kind="stable")
        key, order[slots] = key[moved], order[slots][moved]
        new = np.append(True, key[1:] != key[:-1])
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
        tied = ~(new & np.append(new[1:], True))
        slots = slots[tied & (left[order[slots]] >= depth)]
        key = rank[order[slots]] * size + rank[order[slots] + depth]
        depth *= 2
    return order


class FmIndex:
    """FM-index of word numbers in which 0 separates runs; the text starts and ends with 0."""

    def __init__(self, text: np.ndarray, words: int):
        order = suffix_order(text)
        before = text[order - 1]
        kept = (order % SAMPLED == 0) | (before == 0)
        self.positions, self.kept = order[kept], np.append(0, np.cumsum(kept))
        self.starts = np.append(0, np.cumsum(np.bincount(text, minlength=words + 1)))
        self.zeros = []  # of each bit of the words, highest first: how many are 0 up to each place
        for bit in reversed(range(words.bit_length())):
            one = (before >> bit) & 1 == 1
            self.zeros.append(np.append(0, np.cumsum(~one)).astype(np.int32))
            before = np.concatenate([before[~one], before[one]])

    def earlier(self, at: np.ndarray, word: np.ndarray | None = None) -> np.ndarray:
        """Where the suffixes go that start one word earlier: with ``word``, or else with their own word."""
        first, found = np.zeros_like(at), np.zeros_like(at)
        for level, zeros in enumerate(self.zeros):
            if word is None:
                one = zeros[at + 1] == zeros[at]
            else:
                one = (word >> (len(self.zeros) - level - 1)) & 1 == 1
            found = found * 2 + one
            at = np.where(one, zeros[-1] + at - zeros[at], zeros[at])
            first = np.where(one, zeros[-1] + first - zeros[first], zeros[first])
        return self.starts[found] + at - first

    def search(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of the passages: its passage and its position."""
        ranges = np.repeat([[0], [self.starts[-1]]], len(passages), axis=1)
        for word in passages.T[::-1]:
            open_ = np.flatnonzero((word > 0) & (ranges[0] < ranges[1]))
            ranges[:, open_] = self.earlier(ranges[:, open_], np.broadcast_to(word[open_], (2, len(open_))))
        sizes = ranges[1] - ranges[0]
        which = np.repeat(np.arange(len(passages)), sizes)
        at = np.arange(len(which)) + np.repeat(ranges[0] - np.cumsum(sizes) + sizes, sizes)
        steps = np.zeros_like(at)
        while len(open_ := np.flatnonzero(self.kept[at + 1] == self.kept[at])):
            at[open_] = self.earlier(at[open_])
            steps[open_] += 1
        return which, self.positions[self.kept[at]] + steps


def _search_shard(texts: list[str | None], spans: list, named: list, passages: Passages) -> Iterator[tuple]:
    """Words, hit words, merged spans and items of each text, together with those found before."""
    number = passages.vocabulary.get
    numbers = [np.concatenate([[0], *(np.fromiter(map(number, part, repeat(0)), np.int32, len(part)) for part in split_words(t))]) for t in texts]
    borders = np.cumsum([0, *map(len, numbers)])
    words = np.append(np.concatenate(numbers), 0).astype(np.int32)
    # Of several separators in a row, the index needs one.
    places = np.flatnonzero((words > 0) | np.append(True, words[:-1] > 0))
    which = at = np.empty(0, np.int64)
    if len(places) > 1 and len(passages.words):
        text = words[places] if words[places[-1]] == 0 else np.append(words[places], 0)
        which, at = FmIndex(text, len(passages.vocabulary)).search(passages.words)
        at = places[at]
    change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + passages.sizes[which], minlength=len(words) + 1)
    hit = np.cumsum(change) > 0
    by_text = np.argsort(at, kind="stable")
    which, cuts = which[by_text], np.searchsorted(at[by_text], borders)
    for i, text in enumerate(texts):
        own, items = hit[borders[i] + 1 : borders[i + 1]], set(named[i] or ())
        found, merged = np.unique(which[cuts[i] : cuts[i + 1]]), []
        if len(found) or spans[i]:
            starts, ends = word_places(text)
            for span in spans[i] or ():
                own[np.searchsorted(starts, span["start"]) : np.searchsorted(starts, span["end"])] = True
            edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]))).reshape(-1, 2)
            merged = [{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in edges]
            items |= passages.named(found)
        yield len(own), int(own.sum()), merged, sorted(items)


def _search(passages: Passages, text: Column, spans: Column, items: Column) -> Column:
    @F.arrow_udf(f"struct<n_words: bigint, n_hit: bigint, spans: {_SPANS}, items: array<string>>")
    def search(texts: pa.Array, spans: pa.Array, items: pa.Array) -> pa.Array:
        shards = np.cumsum(np.asarray(pa.compute.fill_null(pa.compute.binary_length(texts), 0))) // SHARD_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(texts)]
        rows = [
            row for start, end in zip(cuts, cuts[1:], strict=False) if end > start
            for row in _search_shard(*(c[start:end].to_pylist() for c in (texts, spans, items)), passages)
        ]
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.list_(pa.string())]
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_hit", "spans", "items"])

    return search(text, spans, items)


def _blocks(tests: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[Passages]:
    """The test items in blocks of bounded size, one at a time."""
    block, words = [], 0
    for row in tests.select(F.col(f"`{item_id}`").cast("string"), F.col(f"`{text}`").cast("string")).toLocalIterator():
        block.append(tuple(row))
        words += sum(map(len, split_words(row[1])))
        if words >= block_words:
            yield Passages(block)
            block, words = [], 0
    yield Passages(block)


def _found(docs: DataFrame, tests: DataFrame, text: str, item_id: str, item_text: str, block_words: int) -> DataFrame:
    """Each row as ``document``, its ``text``, and what was ``found`` in it."""
    table = docs.select(
        F.struct("*").alias("document"), F.col(f"`{text}`").cast("string").alias("text"),
        F.lit(None).cast(f"struct<spans: {_SPANS}, items: array<string>>").alias("found"),
    )
    first = True
    for passages in _blocks(tests, item_id, item_text, block_words):
        # A further block starts from a stored table, so that a task holds one block at a time.
        table = (table if first else materialize(table)).withColumn("found", _search(passages, F.col("text"), F.col("found.spans"), F.col("found.items")))
        first = False
    return table


def find_overlap(
    docs: DataFrame, tests: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """What each document shares with the test items, one row per document.

    Returns the id, ``n_words``, ``n_hit`` (words inside a shared passage), ``spans`` (characters from
    ``start`` up to ``end`` that the shared passages cover, merged) and ``items`` (ids of the test items as
    sorted strings).
    """
    found = _found(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")), tests, "text", item_id, item_text, block_words)
    return found.select(F.col("document.doc_id").alias(doc_id), "found.*")


def remove_overlap(
    docs: DataFrame, tests: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", block_words: int = BLOCK_WORDS
) -> DataFrame:
    """All documents with the passages they share with test items cut out of their texts."""
    spans = F.col("found.spans")
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length("text")))
    kept = F.array_join(F.zip_with(starts, ends, lambda start, end: F.substring(F.col("text"), start + 1, end - start)), "")
    found = _found(docs, tests, text, item_id, item_text, block_words)
    whole = F.when(F.size(spans) > 0, kept).otherwise(F.col("text"))
    return found.select(*((whole if c == text else F.col(f"document.`{c}`")).alias(c) for c in docs.columns))
