"""Judging web addresses by path templates learned per host.

Hosts publish most pages under a few path templates, such as ``/en/*``. Their
quality is a property of the template rather than of one page, so a few
labelled pages can judge many. Everything here is DataFrame operations:

1. Each host gets a tree of path segments, grown level by level. Under each branch,
   a segment that few pages have is a variable and becomes a wildcard.
2. Branches that differ in their last fixed segment alone are merged when their
   labelled share of bad pages doesn't differ from their common share by more
   than chance.
3. A template is blocked when its smoothed share of bad pages is high: labels
   of the whole corpus count as a few extra pages, so one label decides nothing.

Explicit rules come first. A rule fits its host and all subdomains if the path
starts with the rule's; of several, the longest wins.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from localmatch.sources.store import new_run_dir, write_table

ALLOW, BLOCK = "allow", "block"
SALTS = 16  # tasks that share the pages of one large host


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_fitting(rules: dict[str, str]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits the columns host and path."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = text.partition("/")
        own = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits = own & F.col("path").startswith(slash + path)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def _join_spread(pages: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Left join with a few rows per host, dealing the pages of a large host to many tasks."""
    salted = pages.withColumn("salt", F.pmod(F.hash("path"), F.lit(SALTS)))
    copies = small.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [*keys, "salt"], "left").drop("salt")


def _walk(segments: Column, branches: Column) -> Column:
    """The branch that segments lead to, with ``*`` for those that aren't in the tree."""
    step = lambda at, s: F.concat(at, F.lit("/"), s)
    known = lambda at, s: F.coalesce(F.array_contains(branches, step(at, s)), F.lit(False))
    return F.aggregate(
        segments, F.lit(""), lambda at, s: step(at, F.when(known(at, s), s).otherwise("*"))
    )


def with_template(urls: DataFrame, min_share: float, min_pages: int, levels: int) -> DataFrame:
    """Add ``template``: the path's branch in the tree of its host.

    A segment becomes a branch if ``min_pages`` pages and ``min_share`` of the
    host's pages have it under the same parent, so a host has at most
    ``levels / min_share`` branches. What lies deeper than ``levels`` is ``**``.
    """
    spark = urls.sparkSession
    pages = urls.withColumn("segments", F.split(F.substr("path", F.lit(2)), "/"))
    totals = pages.groupBy("host").agg(F.count("*").alias("total"))
    tree = totals.select("host", "total", F.array().cast("array<string>").alias("branches"))
    for level in range(levels):
        # Written, so that no level grows the ones before it again.
        tree = write_table(tree, new_run_dir(spark, "path-tree"))
        parent = _walk(F.slice("segments", 1, level), F.col("branches")) if level else F.lit("")
        deep_enough = pages.filter(F.size("segments") > level)
        children = _join_spread(deep_enough, tree, ["host"]).select(
            "host", "total", F.concat(parent, F.lit("/"), F.col("segments")[level]).alias("branch")
        )
        children = children.groupBy("host", "total", "branch").count()
        common = (F.col("count") >= min_pages) & (F.col("count") >= min_share * F.col("total"))
        grown = children.filter(common).groupBy("host").agg(F.collect_list("branch").alias("grown"))
        more = F.concat("branches", F.coalesce("grown", F.array().cast("array<string>")))
        tree = tree.join(grown, "host", "left").select("host", "total", more.alias("branches"))
    tree = write_table(tree, new_run_dir(spark, "path-tree"))
    rest = F.when(F.size("segments") > levels, "/**").otherwise("")
    template = F.concat(_walk(F.slice("segments", 1, levels), F.col("branches")), rest)
    return _join_spread(pages, tree, ["host"]).select(*urls.columns, template.alias("template"))


def judge_templates(
    labelled: DataFrame, smoothing: float, max_bad: float, similar: float
) -> DataFrame:
    """(host, template, bad_share, verdict) of templates with labelled pages.

    ``labelled`` has host, template and bad (0 or 1). Branches within
    ``similar`` standard errors of their siblings' common share are merged.
    """
    counts = labelled.groupBy("host", "template").agg(F.count("bad").alias("n"), F.sum("bad").alias("bad"))
    # "/en/news/*" and "/en/about/*" are siblings under "/en/*/*".
    above = F.regexp_replace("template", r"/[^/]*[^/*][^/]*((?:/\*+)*)$", "/*$1")
    branches = counts.withColumn("above", above)
    common = branches.groupBy("host", "above").agg(
        F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad")
    )
    total = counts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    prior = (total["bad"] or 0) / max(total["n"] or 0, 1)
    share = F.col("all_bad") / F.col("all_n")
    # Half a page keeps the error above zero where all labels agree.
    error = F.sqrt((share * (1 - share) + 0.25 / F.col("all_n")) / F.col("n"))
    merged = F.abs(F.col("bad") / F.col("n") - share) <= similar * error
    n, bad = (F.when(merged, F.col("all_" + c)).otherwise(F.col(c)) for c in ("n", "bad"))
    smoothed = (bad + smoothing * prior) / (n + smoothing)
    return (
        branches.join(common, ["host", "above"])
        .select("host", "template", smoothed.alias("bad_share"))
        .withColumn("verdict", F.when(F.col("bad_share") > max_bad, BLOCK).otherwise(ALLOW))
    )


def judge_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: dict[str, str],
    id_col: str = "page_id",
    url_col: str = "url",
    smoothing: float = 10.0,
    max_bad: float = 0.5,
    similar: float = 2.0,
    min_share: float = 0.02,
    min_pages: int = 5,
    levels: int = 4,
) -> DataFrame:
    """Judge every page: ``id_col``, host, path, rule, verdict, template, bad_share.

    ``labels`` has url and bad (0 or 1; rows with a null are not used). ``rules``
    maps texts such as ``example.org/de/`` to ``allow`` or ``block``. A null
    address, or one without ``://``, has an empty host and path. Where no rule
    fits and the template has no labelled page, the verdict is ``allow``. Every
    input row is returned once, repeated ids and null ids too. An empty table
    gives an empty one. Other columns are not read.
    """
    parse = lambda df, url, *more: df.select(
        *more, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")
    )
    urls = parse(pages, url_col, F.col(id_col).alias("id"), F.lit(None).cast("int").alias("bad"))
    known = parse(labels.dropna(subset=["bad"]), "url", F.lit(None).cast("long").alias("id"), F.col("bad").cast("int").alias("bad"))
    both = urls.withColumn("page", F.lit(True)).unionByName(known.withColumn("page", F.lit(False)))
    named = with_template(both, min_share, min_pages, levels)
    judged = judge_templates(named.filter("not page"), smoothing, max_bad, similar)
    judged = judged.withColumnRenamed("verdict", "learned")
    rule, verdict = _first_fitting(rules)
    return (
        _join_spread(named.filter("page"), judged, ["host", "template"])
        .select(
            F.col("id").alias(id_col),
            "host",
            "path",
            rule.alias("rule"),
            F.coalesce(verdict, "learned", F.lit(ALLOW)).alias("verdict"),
            "template",
            "bad_share",
        )
    )
