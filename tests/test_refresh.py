"""A refresh leaves exactly what the source holds for the requested days."""

import dataclasses
import datetime as dt

import pytest

from leaklens.plans import refresh, runlog


@pytest.fixture
def mart(spark, tmp_path):
    """A mart over rows that the test can change, and what it and its log hold."""
    rows = {"2024-01-01": 1, "2024-01-02": 2, "2024-01-03": 3}

    def build(days):
        if "broken" in rows:
            raise ValueError("no source")
        data = [(dt.date.fromisoformat(day), value) for day, value in rows.items()]
        return spark.createDataFrame(data, "partition_date date, value int")

    asset = refresh.Asset("mart", build, str(tmp_path / "mart"))
    log = str(tmp_path / "log")

    def held():
        return {r.partition_date.isoformat(): r.value for r in spark.read.parquet(asset.path).collect()}

    def status():
        return {r.partition_key: r.final_status for r in runlog.latest_status(spark, log).collect()}

    return rows, asset, log, held, status


DAYS = ["2024-01-01", "2024-01-02"]


def test_second_run_changes_nothing(spark, mart):
    _, asset, log, held, _ = mart
    for _ in range(2):
        assert refresh.refresh_partitions(spark, asset, DAYS, log) == {"2024-01-01": 1, "2024-01-02": 1}
        assert held() == {"2024-01-01": 1, "2024-01-02": 2}


def test_day_without_rows_is_emptied(spark, mart):
    rows, asset, log, held, status = mart
    refresh.refresh_partitions(spark, asset, [*DAYS, "2024-01-03"], log)
    del rows["2024-01-02"]
    assert refresh.refresh_partitions(spark, asset, DAYS, log) == {"2024-01-01": 1, "2024-01-02": 0}
    assert held() == {"2024-01-01": 1, "2024-01-03": 3}
    assert status()["2024-01-02"] == "success"


def test_failed_day_keeps_its_rows_and_is_logged(spark, mart):
    rows, asset, log, held, status = mart
    refresh.refresh_partitions(spark, asset, DAYS, log)
    rows["broken"] = 0
    with pytest.raises(ValueError):
        refresh.refresh_partitions(spark, asset, DAYS[:1], log)
    assert held() == {"2024-01-01": 1, "2024-01-02": 2}
    assert status() == {"2024-01-01": "failed", "2024-01-02": "success"}


def test_backfill_computes_the_days_of_a_run_together(spark, mart):
    rows, asset, log, held, status = mart
    asked = []
    counted = dataclasses.replace(asset, build=lambda days: asked.append(list(days)) or asset.build(days))
    refresh.backfill(spark, [counted], [*rows], log, chunk_days=1, max_chunks=2)
    assert asked == [DAYS] and held() == {"2024-01-01": 1, "2024-01-02": 2}
    refresh.backfill(spark, [counted], [*rows], log, chunk_days=1)
    assert asked == [DAYS, ["2024-01-03"]] and held() == rows
    assert set(status().values()) == {"success"}


def test_bad_day_of_a_backfill_fails_alone(spark, mart):
    rows, asset, log, held, status = mart

    def build(days):
        if "2024-01-02" in days:
            raise ValueError("bad day")
        return asset.build(days)

    refresh.backfill(spark, [dataclasses.replace(asset, build=build)], [*rows], log, chunk_days=1)
    assert held() == {"2024-01-01": 1, "2024-01-03": 3}
    assert status() == {"2024-01-01": "success", "2024-01-02": "failed", "2024-01-03": "success"}
    refresh.backfill(spark, [asset], [*rows], log, chunk_days=1)
    assert held() == rows and set(status().values()) == {"success"}
