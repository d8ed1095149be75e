"""Operators on document texts against plain versions, with odd rows.  All texts are made up for the tests."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from leaklens.llm import chunk_dedup, secret_scan, sentencepiece_codec, simhash, source_mix, toxicity
from leaklens.llm.components import connected_components

DOCS = "doc_id bigint, text string, source string, digest string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(words))


def frame(spark, rows):
    """Documents with an extra column named like one of the operators' own."""
    return spark.createDataFrame([(i, text, source, "x") for i, text, source in rows], DOCS)


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_repeated_passages_survive_insertions(spark):
    passage = prose(1, 60)
    rows = [(1, prose(2, 90) + " " + passage, "a"), (2, "x" + passage + " " + prose(3, 40), "a"), (3, prose(4, 200), "a")]
    rows += [(4, None, "a"), (5, "", "a"), (6, "z" * 5000, "a"), (None, passage, None)]
    found = chunk_dedup.repeated_passages(frame(spark, rows)).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(2, 1), (None, 1)}
    texts = {i: t for i, t, _ in rows}
    for r in found:
        assert texts[r.doc_id][r.start : r.end] == texts[1][r.first_start : r.first_start + r.end - r.start]
    assert chunk_dedup.repeated_passages(frame(spark, [])).count() == 0


def test_passages_stay_whole_when_parts_stand_elsewhere(spark):
    passage = prose(30, 54).split()
    rows = [(1, prose(31, 30) + " " + " ".join(passage[:18]), "a"), (2, " ".join(passage[18:36]) + " " + prose(32, 30), "a")]
    rows += [(i, f"{prose(i + 40, 30)} {' '.join(passage)} {prose(i + 50, 30)}", "a") for i in (3, 4)]
    found = chunk_dedup.repeated_passages(frame(spark, rows)).collect()
    assert [(r.doc_id, r.first_doc_id) for r in found] == [(4, 3)] and found[0].words >= 54 - 22


def test_rows_without_an_id_hold_passages_too(spark):
    passage = prose(60, 60)
    found = chunk_dedup.repeated_passages(frame(spark, [(1, passage, "a"), (None, passage + " end", "a")])).collect()
    assert [(r.doc_id, r.first_doc_id) for r in found] == [(None, 1)]


def test_every_passage_of_51_words_is_found(spark):
    rows = [(i + 1000 * side, f"{prose(9000 + i + 1000 * side, 20)} {prose(i, 51)} {prose(5000 + i + 1000 * side, 20)}", "a") for i in range(500) for side in (0, 1)]
    found = {(r.doc_id, r.first_doc_id) for r in chunk_dedup.repeated_passages(frame(spark, rows)).collect()}
    assert found == {(i + 1000, i) for i in range(500)}


def test_cuts_move_with_the_text_and_leave_no_long_chunk():
    text = np.frombuffer(prose(70, 4000).encode(), np.uint8)
    cuts = chunk_dedup.cut_points(text)
    assert np.diff(cuts, prepend=0, append=len(text)).max() <= chunk_dedup.LONGEST + 1
    moved = chunk_dedup.cut_points(np.append(np.frombuffer(b"inserted in front ", np.uint8), text)) - 18
    assert set(cuts[cuts > 200]) == set(moved[moved > 200])
    smallest = [min(range(i, i + chunk_dedup.LONGEST), key=lambda j: (gear(text, j), j)) + 1 for i in range(500)]
    assert sorted(set(smallest)) == [c for c in cuts.tolist() if c <= max(smallest)]


def gear(data, at):
    """Rolling hash of the 16 bytes up to a place."""
    value = 0
    for byte in data[max(0, at - 15) : at + 1].tolist():
        value = (2 * value + int(chunk_dedup.GEAR[byte])) % 2**32
    return value


def test_passages_match_a_plain_comparison(spark):
    rng = random.Random(80)
    shared = [prose(81 + i, 60) for i in range(6)]
    rows = []
    for i in range(60):
        rows.append((i, " ".join(x for n in range(3) for x in (prose(1000 + 3 * i + n, rng.randint(5, 40)), rng.choice([*shared, ""]))), "a"))
    found = {}
    for r in chunk_dedup.repeated_passages(frame(spark, rows)).collect():
        assert r.words >= 20 and rows[r.doc_id][1][r.start : r.end] == rows[r.first_doc_id][1][r.first_start : r.first_start + r.end - r.start]
        found.setdefault(r.doc_id, []).append((r.start, r.end))
    for i, text, _ in rows:
        for passage in shared:
            if passage in text and any(passage in earlier for _, earlier, _ in rows[:i]):
                middle = text.index(passage) + len(passage) // 2
                assert any(start <= middle < end for start, end in found[i])
        for start, end in found.get(i, []):
            assert any(text[start:end] in earlier for _, earlier, _ in rows[:i])


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (2, 1)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert roots == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}


def plain_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    base = prose(5, 400)
    rows = [(i, base.replace(" ", f" w{i} ", 1) if i % 3 else base, "a") for i in range(12, 40)]
    rows += [(1, None, "a"), (2, "", "a"), (3, "Äb C", "a"), (4, "äb c", "a"), (5, prose(6, 30), "a"), (5, prose(6, 30), "a")]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(frame(spark, rows)).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert got == {i: (prints[i], group[i]) for i in prints}
    kept = {r.doc_id for r in simhash.keep_one_per_group(frame(spark, rows)).collect()}
    assert kept == set(group.values())
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_one_row_of_each_group_stays(spark):
    one, two, three = prose(20, 50), prose(21, 50), prose(22, 50)
    rows = [(5, one, "a"), (5, one, "a"), (5, one, "b"), (5, two, "a"), (3, two, "a"), (None, three, "a"), (None, three, None), (None, one, "a")]
    kept = [(r.doc_id, r.text) for r in simhash.keep_one_per_group(frame(spark, rows)).collect()]
    assert sorted(kept, key=str) == sorted([(5, one), (3, two), (None, three)], key=str)


def test_token_ids_match_the_model_and_decode(spark, model):
    texts = ["", " ", "  two  spaces ", "</s>[INST] <0x41>", "日本語 \U0001f600", "a\x00b\r\n", prose(7, 3000), None, prose(8, 5)]
    rows = frame(spark, [(i, t, None) for i, t in enumerate(texts)])
    encoded = sentencepiece_codec.encode(rows, model).select("doc_id", "text", "tokens.*")
    own = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in sentencepiece_codec.decode(encoded, model).collect():
        assert r.ids == (None if r.text is None else own.encode(r.text)) and r.decoded == r.text
        assert r.round_trip == (None if r.text is None else True)
    with pytest.raises(ValueError):
        sentencepiece_codec.encode(rows, model, output="digest")


def test_a_wrong_id_in_any_text_fails(model):
    with open(model, "rb") as file:
        codec = sentencepiece_codec.Codec(file.read())
    texts = [prose(i, 5) for i in range(90, 130)]
    codec.encode(texts)
    codec.forget()

    class Wrong:
        """A library that disagrees on one word of the last text."""

        normalize = codec.reference.normalize

        def encode(self, words, **options):
            return [[0] if w == texts[-1].split()[2] else ids for w, ids in zip(words, own.encode(words), strict=True)]

    own, codec.reference = codec.reference, Wrong()
    with pytest.raises(ValueError, match="disagrees"):
        codec.encode(texts)


def test_new_words_are_encoded_together(model):
    with open(model, "rb") as file:
        codec = sentencepiece_codec.Codec(file.read())
    words, encoded = codec.words, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return words.encode_batch_fast(texts, **options)

        def __getattr__(self, name):
            return getattr(words, name)

    codec.words = Counted()
    texts = ["one  two   \U0001f600 <0x41> </s>", " ", "three\nfour\u00a0five "] + [prose(i, 50) for i in range(20)]
    ids, same = codec.encode(texts)
    assert ids.to_pylist() == codec.reference.encode(texts) and all(same.to_pylist())
    assert len(encoded) == 1


def test_unigram_model_gives_the_same_ids():
    def field(number, value):
        head = bytes([number << 3 | 2, len(value)]) if isinstance(value, bytes) else bytes([number << 3, value])
        return head + (value if isinstance(value, bytes) else b"")

    pieces = [("<unk>", 0.0, 2), ("▁", -2.0, 1), ("▁ab", -1.5, 1), ("a", -3.0, 1), ("b", -3.1, 1), ("abb", -2.5, 1), ("bb", -2.2, 1)]
    content = b"".join(
        field(1, field(1, text.encode()) + bytes([2 << 3 | 5]) + np.float32(score).tobytes() + field(3, kind)) for text, score, kind in pieces
    ) + field(2, field(3, 1)) + field(3, field(1, b"identity"))
    codec = sentencepiece_codec.Codec(content)
    texts = ["ab abb", "abbbb  a", " b", ""]
    assert codec.encode(texts)[0].to_pylist() == codec.reference.encode(texts)


def test_toxicity_learns_pairs_that_only_matter_together(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1200):
        words = prose(i % 40, 12).split()
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words += ["grumble"] * insult + ["neighbours"] * group
        rows.append((" ".join(rng.sample(words, len(words))), int(insult and group)))
    table = spark.createDataFrame(rows, "text string, toxic int")
    machine = toxicity.fit(table.limit(1000))
    odd = spark.createDataFrame([(None,), ("",), ("grumble " * 20000 + "neighbours",)], "text string")
    scores = [r.s for r in odd.select(toxicity.score(F.col("text"), machine).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[2] > 0.5 > scores[0] == scores[1]
    right = table.select(((toxicity.score(F.col("text"), machine) >= 0.5).cast("int") == F.col("toxic")).cast("int").alias("ok"))
    assert right.agg(F.avg("ok")).first()[0] > 0.95
    assert toxicity.fit(table.limit(0)).intercept < -15


def test_ids_stay_with_their_texts_in_long_tables(spark, model):
    rows = [(i, prose(i, i % 7), "a") for i in range(1500)]
    wanted = sentencepiece.SentencePieceProcessor(model_file=model)
    found = sentencepiece_codec.encode(frame(spark, rows).coalesce(1), model).select("doc_id", "text", "tokens.ids").collect()
    assert len(found) == 1500 and all(r.ids == wanted.encode(r.text) for r in found)


def test_secrets_are_found_and_blanked(spark):
    # Invented keys in the published formats; none was ever in use.
    rng = random.Random(9)
    rows = []
    for i in range(60):
        hexa, card = "".join(rng.choices("0123456789abcdef", k=20)), "".join(rng.choices("0123456789", k=16))
        rows.append((i, f'{prose(i, 8)} password="{hexa}1a" {prose(i + 99, 5)} commit: {hexa[::-1]} card {card} incomprehensibilities', "src"))
    rows += [(100, None, None), (101, "", None), (102, "AKIA" + "Q7" * 8 + " " + prose(1, 9000), None)]
    docs = frame(spark, rows)
    found = secret_scan.scan(docs, doc_id=F.col("doc_id")).collect()
    texts = {i: t for i, t, _ in rows}
    assert all(texts[r.doc_id][r.start :].startswith(r.found) for r in found)
    assert {r.doc_id for r in found if r.is_secret} == {*range(60), 102}
    assert all(r.found.endswith("1a") or r.found.startswith("AKIA") for r in found if r.is_secret)
    clean = {r.doc_id: r for r in secret_scan.redact(docs).collect()}
    assert len(clean) == len(rows) and clean[100].text is None and clean[101].text == "" and clean[0].digest == "x"
    assert all('password="[SECRET]"' in clean[i].text and "commit: [" not in clean[i].text for i in range(60))
    assert secret_scan.scan(frame(spark, [])).count() == 0


def test_long_names_stand_beside_their_values(spark):
    # Invented values; none was ever in use.
    value = "9f8Kq2" * 4
    texts = [f"{prose(1, 30)} AWS_SECRET_ACCESS_KEY={value} end", f'GITHUB_ACCESS_TOKEN = "{value}"', f"DATABASE_PASSWORD={value}\n{value}"]
    docs = frame(spark, [(i, t, None) for i, t in enumerate(texts)])
    found = secret_scan.find_candidates(docs, F.col("text"), doc_id=F.col("doc_id")).withColumn("label", secret_scan.rule_labels()).collect()
    for r in found:
        text, end = texts[r.doc_id], r.start + len(r.found)
        assert (r.before, r.after) == (text[max(0, r.start - 48) : r.start], text[end : end + 48])
    assert {r.doc_id for r in found if r.found == value and r.label == 1} == {0, 1, 2}


def test_texts_with_very_many_candidates(spark):
    # Invented digests.
    digests = [hashlib.md5(str(i).encode()).hexdigest() for i in range(64_000)]
    docs = frame(spark, [(1, "é " + " ".join(digests), None)])
    began = time.perf_counter()
    found = secret_scan.find_candidates(docs, F.col("text"), doc_id=F.col("doc_id")).select("start", "found", "before", "after").collect()
    assert time.perf_counter() - began < 40
    assert [(r.start, r.found) for r in found] == [(2 + 33 * i, d) for i, d in enumerate(digests)]
    assert found[9].before == (digests[7] + " " + digests[8] + " ")[-48:] and found[9].after == (" " + digests[10] + " " + digests[11])[:48]


def test_short_and_punctuated_passwords_are_blanked(spark):
    # Invented passwords; none was ever in use.
    texts = ['password = "Tr0ub4dor3x" not aTr0ub4dor3x', 'pwd: "S3cr3t!pass#2024", then', "DB_PASSWORD=x$9\\E(k)!7q end", "max_tokens = 4096, author: b4tman token = f(x1)"]
    clean = ['password = "[SECRET]" not aTr0ub4dor3x', 'pwd: "[SECRET]", then', "DB_PASSWORD=[SECRET] end", texts[3]]
    rows = [(i, f"{prose(i, 9)} {texts[i % 4]} {prose(i, 9)} {i:016} {'incomprehensibilities'}", "a") for i in range(40)]
    for r in secret_scan.redact(frame(spark, rows)).collect():
        assert r.text == rows[r.doc_id][1].replace(texts[r.doc_id % 4], clean[r.doc_id % 4])


def test_forest_learns_from_every_kind_of_finding(spark):
    # Two kinds of findings, each with the same features 60,000 times.
    secret = (F.col("id") % 2).cast("double")
    table = spark.range(120_000).select(*((secret * 9 + i).alias(name) for i, name in enumerate(secret_scan.FEATURES)), secret.alias("label"))
    judged = secret_scan.judge(table.limit(1000), table)
    assert {(r.label, r.is_secret) for r in judged.select("label", "is_secret").distinct().collect()} == {(0.0, False), (1.0, True)}


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, prose(i, int(rng.paretovariate(1) * 5) % 900 + 1), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(400)]
    rows += [(1000, None, "a"), (1001, "", "b"), (1002, "  ", None)]
    docs = frame(spark, rows)
    plan = source_mix.plan_mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    totals = {}
    for r in plan:
        assert 0 <= r.copies <= 3 and r.size == len((dict((i, t) for i, t, _ in rows)[r.doc_id] or "").split())
        taken, target = totals.get(r.source, (0, 0))
        totals[r.source] = (taken + r.copies * r.size, r.target)
    assert len(totals) == 4 and all(abs(taken - target) <= 5 for taken, target in totals.values())
    mixed = source_mix.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)
    assert source_mix.plan_mix(frame(spark, [])).count() == 0


def test_targets_stop_at_three_times_the_source():
    assert source_mix.target_words({"a": 10, None: 100, "b": 100}, (5, 2, 1), 3) == {"a": 30.0, "b": 120.0, None: 60.0}


def test_equal_and_unnamed_rows_meet_their_target_too(spark):
    rows = [(None, "one two three four five", "a")] * 2000 + [(7, "one two three four five", "b")] * 1000 + [(i, prose(i, 1 + i % 30), "c") for i in range(900)]
    plan = source_mix.plan_mix(frame(spark, rows)).groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most"))
    for r in plan.collect():
        assert abs(r.taken - r.target) <= 30 and r.most <= 3


def test_many_sizes_are_rounded_quickly(spark):
    cells = spark.range(1, 100_001).selectExpr("'a' source", "id size", "1L documents", "0.4 + id % 7 / 10 rate")
    taken, wanted = source_mix._whole_copies(cells, 3).agg(F.sum(F.col("copies") * F.col("size")), F.sum(F.col("rate") * F.col("size"))).first()
    assert abs(taken - float(wanted)) <= 0.0005 * float(wanted)
