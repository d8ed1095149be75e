"""Conversation repair against a search over all edits.  All turns are made up and damaged on purpose for the tests."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaklens.llm import turn_repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, fault string"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\v\f\r")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Least cost, edits and repaired turns, from every way to edit up to two inserted turns in a row."""
    ways = {"": {(0, "", ())}}
    for (_, role, text), fault in zip(rows, faults(rows), strict=True):
        behind = {}
        for form, found in inserted(ways).items():
            for cost, edits, turns in found:
                options = [(form, 2, "D", ())]
                if fault not in ("blank", "duplicate"):
                    more = 5 * (fault == "truncated")
                    options += [(form + role[:1], more, "K", (f"{role}:{text}",))] if role else []
                    options += [(form + new[0], more + 1, "R", (f"{new}:{text}",)) for new in ("user", "assistant")]
                for longer, price, edit, turn in options:
                    if re.fullmatch("s?(ua)*u?", longer):
                        behind.setdefault(longer, set()).add((cost + price, edits + edit, turns + turn))
        ways = {form: {min(found)} for form, found in behind.items()}
    return min(w for form, found in inserted(ways).items() if re.fullmatch("(s?(ua)+)?", form) for w in found)


def inserted(ways):
    found = {form: set(w) for form, w in ways.items()}
    for _ in range(2):
        for form, some in list(found.items()):
            for new in ("user", "assistant"):
                if re.fullmatch("s?(ua)*u?", form + new[0]):
                    found.setdefault(form + new[0], set()).update((c + 5, e + "I", (*t, f"{new}:")) for c, e, t in some)
    return found


@pytest.fixture(scope="module")
def conversations():
    rng = np.random.default_rng(3)
    said = ["Yes.", "No!", "cut off", " \n", "", "Why? ", "a.\nb"]
    rows = []
    for conv in range(250):
        turn = 0
        for _ in range(int(rng.integers(0, 7))):
            turn += int(rng.choice([0, 1, 1, 1, 3]))
            rows.append((conv, turn if rng.random() > 0.05 else None, str(rng.choice(["user", "assistant", "system", "", " "], p=[0.4, 0.35, 0.1, 0.1, 0.05])), str(rng.choice(said)), "x"))
    rows += [(None, 1, "user", "Hi.", "x"), (None, 2, None, None, "x"), (900, None, "user", "Hi.", "x"), rows[0], rows[0], (901, 1, "user", "long " * 50_000 + ".", "x")]
    return rows


def test_repairs_are_the_cheapest(spark, conversations):
    by_conv = {}
    for conv, turn, role, text, _ in conversations:
        by_conv.setdefault(conv, []).append((turn, role or "", text or ""))
    table = spark.createDataFrame(conversations, SCHEMA)
    found = {r.conv_id: r for r in turn_repair.report(table, spark.createDataFrame([(5000,), (900,), (None,)], "conv_id bigint").union(table.select("conv_id"))).collect()}
    assert set(found) == {*by_conv, 5000}
    for conv, rows in by_conv.items():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        cost, audit, turns = cheapest(rows)
        r, own = found[conv], faults(rows)
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256("\n".join(turns).encode()).hexdigest()), rows
        assert [r.blank, r.duplicate, r.truncated] == [own.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {t for t, _, _ in rows if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    assert (found[5000].cost, found[5000].audit, found[5000].repaired_sha256) == (0, "", hashlib.sha256().hexdigest())


def test_large_conversations_are_repaired_from_scratch_files(monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(n, str(rng.choice(["user", "assistant"])), str(n) + str(rng.choice([".", ""]))) for n in range(40)]
    plain, spilling = turn_repair._Conversation(), turn_repair._Conversation()
    batch = turn_repair.pa.RecordBatch.from_pylist([{"conv_id": 1, "turn": t, "role": r, "text": x, "fault": f} for (t, r, x), f in zip(rows, faults(rows), strict=True)])
    initials, own = [r[0] for _, r, _ in rows], faults(rows)
    plain.read(initials, own)
    plain.hold(batch)
    monkeypatch.setattr(turn_repair, "HELD_TURNS", 7)
    monkeypatch.setattr(turn_repair, "HELD_BYTES", 100)
    for start in range(0, 40, 10):
        spilling.read(initials[start : start + 10], own[start : start + 10])
        spilling.hold(batch.slice(start, 10))
    assert spilling.back is not None and spilling.spilled is not None
    spilled = [row for part in spilling.repaired() for row in part]
    monkeypatch.undo()
    assert spilled == [row for part in plain.repaired() for row in part]
    assert "".join(r[5] for r in spilled) == cheapest(rows)[1]


def test_repaired_turns_alternate_and_empty_tables_stay_empty(spark, conversations):
    table = spark.createDataFrame(conversations, SCHEMA)
    roles = turn_repair.repair(table).where("edit != 'D'").groupBy("conv_id").agg(F.count("*").alias("n"), F.count_if(F.col("new_role") == "user").alias("u"), F.count_if(F.col("new_role") == "assistant").alias("a"))
    assert roles.where("u != a or n - u - a > 1").count() == 0
    assert turn_repair.report(table.limit(0)).count() == 0
