"""Checking references between stored tables, which nothing enforces."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from localmatch.functions.json import provider_id_fields
from localmatch.operators.interactions import distinct_logs
from localmatch.sources.store import write_table
from localmatch.sources.tables import Tables

# (table, column, table whose id it names)
REFERENCES = (
    ("provider_profiles", "user_id", "users"),
    ("service_requests", "seeker_id", "users"),
    ("activity_logs", "user_id", "users"),
    ("messages", "sender_id", "users"),
    ("services", "provider_id", "provider_profiles"),
    ("service_requests", "provider_id", "provider_profiles"),
    ("employees", "organization_id", "provider_profiles"),
    ("messages", "receiver_id", "provider_profiles"),
    ("activity_logs", "metadata.provider_id", "provider_profiles"),
    ("service_categories", "parent_id", "service_categories"),
    ("services", "category_id", "service_categories"),
    ("service_requests", "service_id", "services"),
)


def _values(t: Tables, table: str, column: str) -> DataFrame:
    """(id, value) of a referring column, one row for each id of the log."""
    if column == "metadata.provider_id":
        # Copies are dropped once the id is read, so that the texts need not be sorted for it.
        provider_id, _ = provider_id_fields(F.col("metadata"))
        return distinct_logs(t.activity_logs.select("id", provider_id.alias("value")))
    rows = t.get(table)
    rows = distinct_logs(rows) if table == "activity_logs" else rows
    return rows.select("id", F.col(column).alias("value"))


def audit_references(t: Tables, quarantine: str) -> DataFrame:
    """Per reference, the values checked and those that name no row of the target.

    Rows with such a value are written to ``quarantine`` (table_name, column_name, id, value). Values
    are counted before they are looked up, so a value behind many rows is looked up once.
    """
    counts, dangling = [], []
    for table, column, target in REFERENCES:
        name = [F.lit(table).alias("table_name"), F.lit(column).alias("column_name")]
        rows = _values(t, table, column).filter("value is not null")
        uses = rows.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        known = t.get(target).select(F.col("id").alias("value"), F.lit(True).alias("known")).distinct()
        uses = uses.join(known, "value", "left")
        missing = F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0))
        counts.append(
            uses.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("checked"), missing.alias("dangling")).select(
                *name, F.lit(target).alias("target_table"), "checked", "dangling"
            )
        )
        lost = rows.join(uses.filter("known is null").select("value"), "value", "left_semi")
        dangling.append(lost.select(*name, "id", "value"))
    write_table(reduce(DataFrame.unionByName, dangling), quarantine)
    return reduce(DataFrame.unionByName, counts)
