"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from localmatch.sources.store import new_run_dir, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of all nodes in ``links`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest one it knows, then its smaller neighbours. Trees
    flatten to stars in a few rounds, also for long chains. A hub with many
    neighbours is summed up by partial minimums before the shuffle. Every round
    is written to the shared folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    root = new_run_dir(spark, "components")
    edges = write_table(
        links.filter("a != b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(),
        f"{root}/0",
    )
    # A star is stable: the same edges, so the same number and checksum.
    state, turn = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = (
            both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        ).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u")
        small = (
            small.filter("v != low")
            .select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(least.select("u", F.col("low").alias("v")))
            .distinct()
        )
        turn += 1
        edges = write_table(small, f"{root}/{turn}")
        found = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.unionByName(roots)
