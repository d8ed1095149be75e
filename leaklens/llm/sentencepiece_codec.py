"""SentencePiece encoding and decoding of text tables with the ``tokenizers`` library.

``read_model`` parses a SentencePiece model file, and ``build_tokenizer`` rebuilds the same
segmentation from it: normaliser, the mark that stands for a space, piece scores (unigram models) or
merges ranked by score (BPE models), and bytes for characters outside the vocabulary.  ``encode`` adds
token ids to a table and ``decode`` turns ids back into text.

Every text is held against the ``sentencepiece`` library itself: the normalised form of the text, and the ids
of each distinct word as it enters the cache (of the whole text where a model's pieces cross words).  Where
they differ the job fails, so a model with an unsupported feature never yields wrong ids.  Each distinct
word is also decoded again, so ``round_trip`` covers all of every text.

Defined results: a null text has null ids, an empty text has no ids, texts of any length are encoded
whole, rows that repeat are encoded each, and every input column stays (a clash with the output's
name is refused).
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE = "▁"

#: Texts encoded together, new words encoded together (their encodings take far more memory than the ids), and
#: distinct words kept with their ids in a worker before it starts afresh.
TOGETHER, NEW_WORDS, CACHED_WORDS = 256, 4096, 200_000

#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


@dataclass
class Model:
    """What encoding needs of a model file."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    single_spaces: bool = True
    mark_spaces: bool = True


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protobuf message; fixed-size values stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7)
        if size is None:
            size = varint()
        yield key >> 3, message[at : at + size]
        at += size


def read_model(content: bytes) -> Model:
    """Parse a SentencePiece model file: pieces (1), trainer settings (2), normaliser settings (3)."""
    model = Model()
    for number, value in _fields(content):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece.get(2, bytes(4)))[0]
            model.pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.kind = trainer.get(3, UNIGRAM)
            model.byte_fallback = bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(_fields(value))
            model.charsmap = rules.get(2, b"")
            model.dummy_prefix = bool(rules.get(3, 1))
            model.single_spaces = bool(rules.get(4, 1))
            model.mark_spaces = bool(rules.get(5, 1))
    return model


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, the best-scored result first."""
    known = {text for text, _, kind in pieces if kind in (NORMAL, USER_DEFINED)}
    ranked = sorted((p for p in pieces if p[2] == NORMAL and len(p[0]) > 1), key=lambda p: -p[1])
    return [
        (text[:cut], text[cut:])
        for text, _, _ in ranked
        for cut in range(1, len(text))
        if text[:cut] in known and text[cut:] in known
    ]


def build_tokenizer(model: Model) -> Tokenizer:
    """The ``tokenizers`` counterpart of a parsed SentencePiece model."""
    if any(kind == USER_DEFINED for _, _, kind in model.pieces):
        raise ValueError("models with user-defined pieces are not supported")
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.kind == UNIGRAM:
        scored = [(text, score) for text, score, _ in model.pieces]
        core = models.Unigram(scored, unk_id=unknown, byte_fallback=model.byte_fallback)
    elif model.kind == BPE:
        core = models.BPE(
            {text: i for i, (text, _, _) in enumerate(model.pieces)},
            _merges(model.pieces),
            unk_token=model.pieces[unknown][0],
            fuse_unk=True,
            byte_fallback=model.byte_fallback,
        )
    else:
        raise ValueError(f"unsupported model type {model.kind}")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.single_spaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(SPACE if model.mark_spaces else " "))
    if model.mark_spaces:
        steps.append(normalizers.Replace(" ", SPACE))
    tokenizer.normalizer = normalizers.Sequence(steps)
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
        + ([decoders.Strip(" ", 1, 0)] if model.dummy_prefix else [])
    )
    return tokenizer


class Codec:
    """Encodes batches of texts, each distinct word once.

    A piece that starts a word never continues into the next one (checked against the vocabulary;
    otherwise a whole text counts as one word), so a text's ids are those of its words in a row.
    """

    def __init__(self, content: bytes):
        model = read_model(content)
        self.tokenizer = build_tokenizer(model)
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=content)
        # Normalised words hold no plain spaces, so many can be encoded as one text that is cut at spaces.
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = pre_tokenizers.Split(" ", "removed") if model.mark_spaces else None
        self.pieces = pa.array([bytes([int(text[3:5], 16)]) if kind == BYTE else text.encode() for text, _, kind in model.pieces], pa.binary())
        crossing = any(SPACE in text.lstrip(SPACE) for text, _, _ in model.pieces)
        # The library puts a mark in front of what it encodes, as each word has one, so words can be compared.
        self.by_word = model.dummy_prefix and model.mark_spaces and not crossing
        self.only_marks = model.dummy_prefix and model.mark_spaces and not model.charsmap and not model.single_spaces
        self.word = re.compile(".+" if crossing else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", re.DOTALL)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.ends = np.zeros(1, np.int64)
        self.same = np.empty(0, bool)

    def normalize(self, text: str) -> str:
        """The text as the model sees it."""
        return f" {text}".replace(" ", SPACE) if self.only_marks else self.tokenizer.normalizer.normalize_str(text)

    def learn(self, words: list[str]) -> None:
        """Encode words not seen before, and decode them again by joining the bytes of their pieces."""
        if self.by_word:
            plain = [w.removeprefix(SPACE).replace(SPACE, " ") for w in words]
            # Nothing is encoded of an empty text, so the mark alone is looked up.
            wanted = self.reference.encode(plain, num_threads=1)
            found = [ids if p else [self.reference.piece_to_id(SPACE)] for p, ids in zip(plain, wanted, strict=True)]
        else:
            found = self.encode_each(words)
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        if self.by_word:
            together, = self.words.encode_batch_fast([" ".join(words)], add_special_tokens=False)
            if not np.array_equal(together.ids, ids):
                self.compare(words, self.encode_each(words), found)
        ends = np.cumsum([0, *map(len, found)])
        back = pc.binary_join(pa.ListArray.from_arrays(ends.astype(np.int32), self.pieces.take(pa.array(ids))), b"")
        same = pc.equal(back, pa.array(words, pa.string()).cast(pa.binary()))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends[1:]])
        self.same = np.concatenate([self.same, same.to_numpy(zero_copy_only=False)])

    def encode_each(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.words.encode_batch_fast(words, add_special_tokens=False)]

    def encode(self, texts: list[str | None]) -> tuple[pa.ListArray, pa.BooleanArray]:
        """Token ids of each text, and whether they decode to the normalised text."""
        if len(self.known) > CACHED_WORDS:
            self.forget()
        clean = [self.normalize(t) if t else "" for t in texts]
        self.compare(texts, clean, [self.reference.normalize(t) if t else "" for t in texts])
        split = [self.word.findall(t) for t in clean]
        per_text = np.fromiter(map(len, split), np.int64, len(split))
        spread = pa.array(chain.from_iterable(split), pa.string()).dictionary_encode()
        distinct = spread.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        for start in range(0, len(new), NEW_WORDS):
            self.learn(new[start : start + NEW_WORDS])
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[spread.indices.to_numpy()]
        sizes = self.ends[at + 1] - self.ends[at]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.ends[at] - total[:-1], sizes)]
        word_ends = np.concatenate([[0], np.cumsum(per_text)])
        wrong = np.concatenate([[0], np.cumsum(~self.same[at])])[word_ends]
        missing = np.array([t is None for t in texts], bool)
        offsets = pa.array(total[word_ends].astype(np.int32), mask=np.append(missing, False))
        return pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.array(np.diff(wrong) == 0, mask=missing)

    def compare(self, texts: list[str | None], own: list, wanted: list) -> None:
        """Fail if the sentencepiece library gives another result for one of the texts."""
        if own != wanted:
            wrong = next(t for t, a, b in zip(texts, own, wanted, strict=True) if a != b)
            raise ValueError(f"the rebuilt tokenizer disagrees with the model on {wrong[:200]!r}")


@lru_cache(maxsize=1)
def _codec(content: bytes) -> Codec:
    return Codec(content)


def _add(table: DataFrame, name: str, value: Column) -> DataFrame:
    if name.lower() in {c.lower() for c in table.columns}:
        raise ValueError(f"the table already has a column {name}; choose another output name")
    return table.withColumn(name, value)


def encode(table: DataFrame, model_path: str, text: str = "text", output: str = "tokens") -> DataFrame:
    """Add a struct column with ``ids`` (token ids of the whole text) and ``round_trip``."""
    content = Path(model_path).read_bytes()

    @F.arrow_udf("struct<ids: array<int>, round_trip: boolean>")
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(content)
        try:
            for column in columns:
                for start in range(0, max(1, len(column)), TOGETHER):
                    texts = column[start : start + TOGETHER].to_pylist()
                    ids, same = codec.encode(texts)
                    if not codec.by_word:
                        codec.compare(texts, ids.to_pylist(), [None if t is None else codec.reference.encode(t) for t in texts])
                    yield pa.StructArray.from_arrays([ids, same], ["ids", "round_trip"])
        finally:
            codec.forget()  # the worker lives on and may run other stages, which need the memory

    return _add(table, output, encoded(F.col(f"`{text}`").cast("string")))


def decode(table: DataFrame, model_path: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """Add the text of a column of token ids; null ids give a null text."""
    content = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        tokenizer, rows = _codec(content).tokenizer, column.to_pylist()
        texts = tokenizer.decode_batch([r or [] for r in rows], skip_special_tokens=False)
        return pa.array([None if r is None else t for r, t in zip(rows, texts, strict=True)], pa.string())

    return _add(table, output, decoded(F.col(f"`{ids}`").cast("array<int>")))
