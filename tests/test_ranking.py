"""Positions and order statistics against NumPy, on columns that one value fills."""

import numpy as np
import pytest

from leaklens.functions import ranking


@pytest.fixture(scope="module")
def columns(spark):
    rng = np.random.default_rng(5)
    data = {"mostly_zero": np.where(rng.random(700) < 0.9, 0.0, rng.normal(size=700)), "constant": np.full(3, 2.5),
            "single": np.array([7.0]), "spread": rng.normal(size=501)}
    rows = [(name, float(v)) for name, values in data.items() for v in values]
    rows += [("spread", None), ("spread", float("nan"))]
    return data, spark.createDataFrame(rows, "name string, value double")


def test_quantiles_equal_numpy(columns):
    data, rows = columns
    probs = [0.0, 0.25, 0.5, 0.93, 1.0]
    found = ranking.exact_quantile_row(rows, "value", probs, list("abcde"), "name").collect()
    assert {r.name for r in found} == set(data)
    for r in found:
        assert np.allclose(r[1:], np.quantile(data[r.name], probs))


def test_quantiles_of_nothing_are_one_empty_row(columns):
    assert ranking.exact_quantile_row(columns[1].where("false"), "value", [0.5], ["half"]).collect() == [(None,)]


def test_a_frequent_value_is_sorted_once(spark, monkeypatch):
    placed = []
    monkeypatch.setattr(ranking.session, "materialize", lambda df: placed.append(df.checkpoint()) or placed[-1])
    rows = spark.range(100_000).selectExpr("if(id % 10 > 0, 0, id) value")
    assert ranking.exact_quantile_row(rows, "value", [0.95], ["q"]).first().q == np.quantile(
        [0 if i % 10 else i for i in range(100_000)], 0.95)
    assert placed[0].count() == 10_000


def test_positions_sizes_and_previous_values(spark):
    rows = spark.range(1000).selectExpr("id", "id * 37 % 101 value")
    found = ranking.positions(rows, ["value", "id"], size_name="n", previous_name="before").orderBy("pos").collect()
    want = sorted((i * 37 % 101, i) for i in range(1000))
    assert [(r.value, r.id) for r in found] == want
    assert [r.pos for r in found] == list(range(1, 1001)) and {r.n for r in found} == {1000}
    assert [r.before for r in found] == [None] + [v for v, _ in want[:-1]]
