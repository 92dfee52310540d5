"""Per-request ranking and paging of scored candidates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Largest literal rank bound for which Spark plans a group-limited window.
GROUP_LIMIT_MAX = 1000


def rank_page(
    scored: DataFrame,
    order: list[Column],
    key: str = "request_id",
    offset: str = "offset",
    limit: str = "limit",
    tiebreak: str = "provider_id",
    salt: int = 8,
    max_bound: int | None = None,
) -> DataFrame:
    """Rank candidates per request and keep ranks ``offset + 1 .. offset + limit``.

    Adds ``rank`` (from 1) and ``total`` (the candidate count before paging).

    When ``max_bound`` (the largest ``offset + limit`` of the requests) is
    known and at most ``GROUP_LIMIT_MAX``, the rank filter is a literal and
    Spark plans a group-limited window: every map task keeps only its best
    ``max_bound`` rows per request before the shuffle, so the candidate
    pairs are never shuffled. The totals come from a partial aggregate.

    A request in a dense city can have a very large candidate list, so the
    ranking runs in two steps instead of sorting each request's list in one
    task: candidates are spread over ``salt`` sub-groups by a hash of the
    tiebreak column, each sub-group keeps only its first ``offset + limit``
    rows, and the survivors (at most ``salt * (offset + limit)`` per
    request) are ranked once more per request. Any row of the global page
    is necessarily within the page bound of its own sub-group, so the result
    is exact. The totals ride along in the first step, so the candidate
    plan is evaluated once.
    """
    bound = F.col(offset).cast("long") + F.col(limit)
    if max_bound is not None and max_bound <= GROUP_LIMIT_MAX:
        w = Window.partitionBy(key).orderBy(*order)
        top = (
            scored.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= F.lit(max(1, max_bound)))
            .filter((F.col("rank") > F.col(offset)) & (F.col("rank") <= bound))
        )
        totals = scored.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("total"))
        return top.join(totals, key)
    sub = F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(salt))
    w1 = Window.partitionBy(key, "_sub").orderBy(*order)
    w1_all = w1.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stage1 = (
        scored.withColumn("_sub", sub)
        .withColumn("_r1", F.row_number().over(w1))
        .withColumn("_n1", F.count(F.lit(1)).over(w1_all))
        .filter(F.col("_r1") <= bound)
    )
    w2 = Window.partitionBy(key).orderBy(*order)
    w2_all = Window.partitionBy(key)
    stage2 = (
        stage1.withColumn("rank", F.row_number().over(w2).cast("int"))
        .withColumn(
            "total",
            F.sum(F.when(F.col("_r1") == 1, F.col("_n1")).otherwise(F.lit(0))).over(w2_all),
        )
        .filter((F.col("rank") > F.col(offset)) & (F.col("rank") <= bound))
    )
    return stage2.drop("_sub", "_r1", "_n1").withColumn("total", F.col("total").cast("bigint"))
