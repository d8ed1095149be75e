"""Leaked test passages against a plain search.  All texts are made up for the tests."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaklens.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(text, items):
    """Hit words and items of a text, by comparing every place with every passage."""
    words, hit, named = WORD.findall(lower(text)), set(), set()
    for item, said in items:
        own = WORD.findall(lower(said))
        for start in range(max(min(len(own), 1), len(own) - 9)):
            passage = own[start : start + 10]
            for at in range(len(words) - len(passage) + 1):
                if words[at : at + len(passage)] == passage:
                    hit |= set(range(at, at + len(passage)))
                    named |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(named)


@pytest.fixture(scope="module")
def tables():
    rng = np.random.default_rng(5)

    def said(n, words=4):
        return " ".join(rng.choice(["Aa", "b", "é7", "dd", "ee", "xx"][:words], n))

    items = [(i, said(n)) for i, n in enumerate([30, 12, 10, 9, 3, 40, 25, 11])]
    items += [(8, None), (9, ""), (10, "... !"), (None, items[1][1] + " b b"), (2, "aa-b,DD  ee"), (11, items[0][1]), (12, "aa " * 14)]
    docs = [(i, said(int(rng.integers(0, 90)), 6), i) for i in range(60)]
    docs += [(100 + i, f"{said(5, 6)} xx. {said_of} xx {said(4, 6)}", 0) for i, (_, said_of) in enumerate(items) if said_of]
    docs += [(200, None, 0), (201, "", 0), (202, "!?", 0), (203, "Aa, " * 40, 0), (204, items[0][1].upper().replace("É", "é").replace(" ", "\n- "), 0), docs[3], (None, items[2][1], 0)]
    docs.append((205, "yy " * 5000 + items[5][1] + " zz" * 5000, 0))
    return docs, items


@pytest.mark.parametrize("block_words", [1_000_000, 40])
def test_overlap_matches_a_plain_search(spark, tables, block_words):
    docs, items = tables
    table, tests = spark.createDataFrame(docs, "doc_id int, text string, found int"), spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.find_overlap(table, tests, block_words=block_words).collect()
    assert len(found) == len(docs)
    want = sorted((str(i), *plain(text, items)) for i, text, _ in docs)
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in found) == want
    texts = {i: text for i, text, _ in docs}
    for r in found:
        inside = sum(len(WORD.findall(lower(texts[r.doc_id][s.start : s.end]))) for s in r.spans)
        assert inside == r.n_hit


def test_removed_passages_are_gone(spark, tables):
    docs, items = tables
    table, tests = spark.createDataFrame(docs, "doc_id int, text string, found int"), spark.createDataFrame(items[:3], "item_id int, text string")
    cut = decontamination.remove_overlap(table, tests)
    assert cut.columns == table.columns and cut.count() == len(docs)
    before = {str(r.doc_id): (r.n_words, r.n_hit) for r in decontamination.find_overlap(table, tests).collect()}
    after = {str(r.doc_id): r.n_words for r in decontamination.find_overlap(cut, tests).collect()}
    assert after == {i: n - hit for i, (n, hit) in before.items()}
    assert cut.where("doc_id = 200").first().text is None


def test_empty_tables(spark, tables):
    docs, items = tables
    table, tests = spark.createDataFrame(docs, "doc_id int, text string, found int"), spark.createDataFrame(items, "item_id int, text string")
    assert decontamination.find_overlap(table.limit(0), tests).count() == 0
    assert decontamination.find_overlap(table, tests.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_suffixes_are_sorted_up_to_the_next_separator():
    rng = np.random.default_rng(2)
    text = np.concatenate([[0], rng.integers(0, 3, 3000), [0], np.ones(700, int), [0], np.ones(700, int), [0]]).astype(np.int32)

    def upto(i):
        return text[i : i + int(np.argmax(text[i:] == 0))].tolist()

    assert decontamination.suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: (upto(i), i))
