"""Inputs at the limits: deep category chains, huge offsets, folded case, folder tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from localmatch.functions.json import provider_id_fields
from localmatch.operators.loading import recent
from localmatch.operators.ranking import rank_page
from localmatch.streaming.sinks import BatchSink, read_table_stream


def test_look_back_window_ignores_the_session_time_zone(spark):
    times = [dt.datetime(2026, 11, 1), dt.datetime(2026, 11, 1, 0, 0, 1), dt.datetime(2026, 12, 1)]
    df = spark.createDataFrame([(t,) for t in times], "created_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert recent(df, dt.datetime(2026, 12, 1), 30).count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_largest_offset_gives_an_empty_page(spark):
    df = spark.createDataFrame([(1, 5, 2**31 - 1, 20)], "request_id long, provider_id long, offset int, limit int")
    assert rank_page(df, [F.col("provider_id")]).count() == 0


def test_provider_ids_hold_digits_only(spark):
    rows = [('{"provider_id": "123\\n"}',), ('{"provider_id": "123"}',)]
    df = spark.createDataFrame(rows, "metadata string")
    ids = [r[0] for r in df.select(provider_id_fields(F.col("metadata"))[0]).collect()]
    assert ids == [None, 123]


def test_streams_read_single_files_and_folders(spark, sf0001, tmp_path):
    stored = spark.read.parquet(f"{sf0001}/search_requests.parquet")
    stored.repartition(3).write.parquet(str(tmp_path / "tables/search_requests.parquet"))
    for number, folder in enumerate((sf0001, str(tmp_path / "tables"))):
        sink = BatchSink(spark, str(tmp_path / f"out{number}"))
        query = (
            read_table_stream(spark, folder, "search_requests", stored.schema)
            .writeStream.foreachBatch(lambda batch, n, sink=sink: sink.write(batch, n) and None)
            .option("checkpointLocation", str(tmp_path / f"log{number}"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        assert sink.read().count() == stored.count()
