"""Answering search requests as they arrive.

Requests are read as a file stream; each micro-batch is validated, rejected
requests go to their own sink, and valid ones are routed and ranked against
static provider tables. Provider statistics are computed once per run and
stored, so micro-batches only pay for their own requests. Both sinks commit
per batch, so a restart from the checkpoint neither loses nor repeats an
answer.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from localmatch.jobs.model import route_and_rank, standin
from localmatch.operators.interactions import DEFAULT_AS_OF
from localmatch.operators.requests import validate_requests
from localmatch.plans.content import content_providers
from localmatch.sources.schemas import SEARCH_REQUESTS
from localmatch.sources.store import VersionedTable, write_table
from localmatch.sources.tables import Tables
from localmatch.streaming.sinks import BatchSink, read_table_stream

VALIDATED_COLUMNS = ["request_id", "lat", "lng", "category", "radius", "limit", "offset",
                     "user_id", "is_valid", "errors"]


def recommend_stream(spark: SparkSession, tables_dir: str, out_dir: str,
                     as_of: dt.datetime = DEFAULT_AS_OF, enabled: bool = False,
                     files_per_batch: int | None = None) -> tuple[BatchSink, BatchSink]:
    """Run the request stream until drained; returns the (answers, rejected) sinks.

    ``out_dir`` holds the checkpoint, the stored provider side and both
    sinks; running again with the same ``out_dir`` resumes where it stopped.
    """
    t = Tables(spark, tables_dir)
    answers = BatchSink(spark, os.path.join(out_dir, "answers"))
    rejected = BatchSink(spark, os.path.join(out_dir, "rejected"))
    # A version counts once it is complete, so an interrupted first run is repaired.
    sides = VersionedTable(spark, os.path.join(out_dir, "provider_side"))
    if sides.latest() is None:
        version, folder = sides.begin()
        side = content_providers(t.provider_profiles, t.services, t.service_requests)
        write_table(side, os.path.join(folder, "side"))
        sides.publish(version, folder)
    provider_side = sides.read("side").drop("version")
    model = standin(t)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate_requests(batch)
        rejected.write(checked.filter("NOT is_valid").select(*VALIDATED_COLUMNS), batch_id)
        valid = checked.filter("is_valid")
        ranked = route_and_rank(t, valid, model, as_of, enabled, provider_side=provider_side)
        answers.write(ranked, batch_id)

    query = (
        read_table_stream(spark, tables_dir, "search_requests", SEARCH_REQUESTS, files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return answers, rejected
