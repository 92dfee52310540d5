"""Alerts from the streamed log: equal to the batch alerts, whatever the batches and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from localmatch.operators import metrics
from localmatch.sources.tables import Tables
from localmatch.streaming.alerts import AlertStream

START = dt.datetime(2026, 11, 1, 12, tzinfo=dt.timezone.utc)
SCHEMA = "ts timestamp, status string, latency_s double"


def at(minute: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minute)


def made_up_log() -> list[tuple[dt.datetime, str, float]]:
    """An hour of requests with two latency incidents and one of errors, in time order."""
    rows = []
    for second in range(0, 3600, 10):
        minute = second / 60
        slow = 5 <= minute < 8 or 20 <= minute < 35
        failed = 30 <= minute < 45 and second % 40 == 0
        rows.append((at(minute), "error" if failed else "success", 3.0 if slow else 0.01))
    return rows


def add_file(spark, folder, number: int, rows) -> None:
    """One more log file; names follow the order of arrival."""
    staged = folder / f"staged-{number}"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(staged))
    target = folder / "request_log.parquet"
    target.mkdir(exist_ok=True)
    next(staged.glob("*.parquet")).rename(target / f"part-{number:03}.parquet")


def rows_of(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("cuts", [[], [30, 170, 185, 290]])
def test_restarts_in_the_middle_of_a_breach_change_nothing(spark, tmp_path, cuts):
    rows = made_up_log()
    out = str(tmp_path / "out")
    announced = set()
    for number, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)], strict=True)):
        add_file(spark, tmp_path, number, rows[a:b])
        stream = AlertStream(spark, out)  # a new object each time knows only what is stored
        stream.run(str(tmp_path))
        now = rows_of(stream.announced.read())
        assert len(now) == len(set(now)) and announced <= set(now)
        announced = set(now)
    log = spark.createDataFrame(rows, SCHEMA)
    expected = rows_of(metrics.slo_alerts(log))
    assert {r[0] for r in expected} == {"latency", "errors"}
    assert rows_of(stream.alerts()) == expected
    assert announced <= {r[:3] for r in expected}
    assert rows_of(stream.request_rates()) == rows_of(metrics.request_rate(log))


def test_an_alert_is_announced_before_its_end(spark, tmp_path):
    add_file(spark, tmp_path, 0, [r for r in made_up_log() if r[0] < at(41)])
    stream = AlertStream(spark, str(tmp_path / "out"))
    stream.run(str(tmp_path))
    started = [(r.rule, r.breach_start) for r in stream.announced.read().orderBy("fired_at").collect()]
    over = [(r.rule, r.breach_start) for r in stream.ended.read().collect()]
    assert len(started) == 2 and over == started[:1]  # the second breach still runs


def test_late_rows_are_dropped_whatever_the_batches(spark, tmp_path):
    rows = made_up_log()
    late = [(at(15 + i / 10), "error", 9.0) for i in range(50)]  # over ten minutes behind
    kept = [(at(31), "late", 0.01)]
    results = []
    for name, cuts in (("one", []), ("many", [100, 225, 240, 280])):
        mixed = [*rows[:220], *late, *kept, *rows[220:]]
        folder = tmp_path / name
        folder.mkdir()
        for number, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(mixed)], strict=True)):
            add_file(spark, folder, number, mixed[a:b])
        stream = AlertStream(spark, str(folder / "out"))
        stream.run(str(folder))
        results.append((rows_of(stream.alerts()), rows_of(stream.request_rates())))
    log = spark.createDataFrame(rows + kept, SCHEMA)
    assert results[0] == results[1] == (rows_of(metrics.slo_alerts(log)), rows_of(metrics.request_rate(log)))


@pytest.mark.parametrize(("files_per_batch", "last"), [(None, 0), (1, 4)])
def test_small_files_share_a_batch_and_late_rows_stay_out(spark, tmp_path, files_per_batch, last):
    rows = made_up_log()
    late = [(at(15 + i / 10), "error", 9.0) for i in range(50)]
    mixed = [*rows[:220], *late, *rows[220:]]
    for number, (a, b) in enumerate([(0, 100), (100, 225), (225, 240), (240, 280), (280, len(mixed))]):
        add_file(spark, tmp_path, number, mixed[a:b])
    stream = AlertStream(spark, str(tmp_path / "out"))
    stream.run(str(tmp_path), files_per_batch)
    assert stream._progress.last_batch() == last
    assert rows_of(stream.alerts()) == rows_of(metrics.slo_alerts(spark.createDataFrame(rows, SCHEMA)))


def test_stored_log_without_late_rows_gives_the_batch_alerts(spark, sf001, tmp_path):
    log = Tables(spark, sf001).request_log
    stream = AlertStream(spark, str(tmp_path / "out"), delay_minutes=100_000)
    stream.run(sf001)
    assert rows_of(stream.alerts()) == rows_of(metrics.slo_alerts(log)) != []
    assert stream.request_rates().agg(F.sum("requests")).first() == metrics.request_rate(log).agg(F.sum("requests")).first()


def test_no_log_gives_no_alerts(spark, tmp_path):
    stream = AlertStream(spark, str(tmp_path / "out"))
    assert stream.alerts().isEmpty() and stream.request_rates().isEmpty()
