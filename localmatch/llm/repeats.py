"""Telling which occurrences of a repeated stretch of text came first.

Two operators remove passages that repeat an earlier document. Both sample
*anchors*: short stretches such that any two equal windows of the searched
length share an equal anchor at the same place. An anchor row stands for all
windows around it and carries two hashes, of the anchor (``core``) and of
everything its windows cover (``surroundings``).

Most anchors are decided at once, without looking at single windows:

- the same surroundings occurred earlier: every window there is a repeat;
- the core occurs in one kind of surroundings only: nothing there repeats
  anything earlier.

Only where equal anchors have different surroundings, at the edges of shared
passages, do windows have to be compared one by one. So thousands of copies
cost one narrow row per anchor, never a pair of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ANCHOR_SCHEMA = "core long, surroundings long, doc long, low int, high int"


def judge_anchors(
    anchors: DataFrame, within_document: bool, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Decide anchors; undecided ones are returned with ``repeat`` null.

    ``low`` and ``high`` are the first and last window start an anchor stands
    for. With ``within_document``, an earlier place of the same document counts
    as earlier too. Returns (doc, low, high, repeat): ``repeat`` true for
    windows that occurred earlier, null where windows must be compared.
    Anchors without an earlier equal are left out. Columns named by ``keep`` are
    returned too.
    """
    # One exchange serves both windows: rows of a core are together, and so
    # are those of a core and its surroundings.
    dealt = anchors.repartition("core")
    same = Window.partitionBy("core", "surroundings").orderBy("doc", "low")
    core = Window.partitionBy("core")
    first_doc = F.first("doc").over(same)
    later = F.row_number().over(same) > 1 if within_document else F.col("doc") > first_doc
    judged = dealt.withColumn("later", later).withColumn(
        "kinds_differ", F.min("surroundings").over(core) != F.max("surroundings").over(core)
    )
    return judged.filter("later or kinds_differ").select(
        "doc", "low", "high", F.when(F.col("later"), True).alias("repeat"), *keep
    )


def later_windows(windows: DataFrame, within_document: bool) -> DataFrame:
    """Of windows (content, doc, start), those whose content occurred earlier.

    Returns (doc, low, high) with ``low = high = start``.
    """
    same = Window.partitionBy("content").orderBy("doc", "start")
    later = (
        F.row_number().over(same) > 1
        if within_document
        else F.col("doc") > F.first("doc").over(same)
    )
    return (
        windows.withColumn("later", later)
        .filter("later")
        .select("doc", F.col("start").alias("low"), F.col("start").alias("high"))
    )


def spans_by_document(spans: DataFrame) -> DataFrame:
    """(doc, spans): the (low, high) rows of a document as one list."""
    return spans.groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
