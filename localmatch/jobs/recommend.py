"""Jobs that rank providers for the stored search requests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from localmatch.operators.requests import valid_requests, validate_requests
from localmatch.plans.content import recommend_content
from localmatch.sources.store import new_run_dir, write_table
from localmatch.sources.tables import Tables


def recommend_content_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank providers for every valid stored request; write pages and rejects.

    Rejected requests are written with their errors beside the ranked pages;
    the written pages are returned.
    """
    t = Tables(spark, tables_dir)
    checked = validate_requests(t.search_requests)
    out = new_run_dir(spark, "recommend_content")
    write_table(
        checked.filter("NOT is_valid").select("request_id", "errors"),
        os.path.join(out, "rejected"),
    )
    pages = recommend_content(valid_requests(t.search_requests), t.provider_profiles, t.services,
                              t.service_requests, t.service_categories)
    return write_table(pages, os.path.join(out, "pages"))
