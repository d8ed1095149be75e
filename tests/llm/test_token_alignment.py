"""Token alignment against a plain version that compares all tokens of a text.  All texts are made up for the tests."""

import hashlib
import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from leaklens.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", "Überraschung: naïve façade!\n\tok  ok ", "<|endoftext|> </s> <0x0A>", "a", " ", "   ", "\n",
    "日本語のテキスト 🙂🙂", "the the the cat", "▁ changed by the second", None, "", "x" * 3000, "word " * 4000, "don't we'll 123456 4,5",
    "a" + " " * 1_200_000 + "b",
]


def spans(tokens):
    found, at = [], 0
    for number, size in tokens:
        found.append((number, at, at + size))
        at += size
    return found


@pytest.fixture(scope="module")
def plain():
    """Tokens with their bytes by the tokenizers library and sentencepiece, and all overlapping ones."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = token_alignment._bytes_of_letters()
    found = []
    for text in TEXTS:
        a = [(i, len(bytes(letters[c] for c in first.id_to_token(i)))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        pieces = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text or "")]
        if not text or b"".join(p for _, p in pieces) != f" {text}".encode():
            found.append(([], [], [], ""))
            continue
        a, b = spans(a), spans([(i, len(p)) for i, p in pieces])
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = ";".join("|".join(",".join(str(i) for i, start, end in side if low <= start and end <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts, strict=False))
        links, at = [], 0
        for i, start, end in a:
            while at < len(b) and b[at][2] <= start:
                at += 1
            links += [(i, j) for j, low, high in b[at : at + end - start + 1] if low < end and start < high]
        found.append((a, b, links, groups))
    return found


def test_many_pairs_are_joined_by_a_shuffle(spark, monkeypatch):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id bigint, text string")
    small = sorted(map(tuple, token_alignment.align_documents(table, *FILES).collect()))
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 0)
    assert sorted(map(tuple, token_alignment.align_documents(table, *FILES).collect())) == small
    assert token_alignment.align_documents(table.limit(0), *FILES).count() == 0
