"""Allow and block rules for URLs, applied by a sorted sweep over reversed hosts.

A reversed host (``com,example,www,``) turns "this host and all its subdomains" into a key prefix, so
a rule's host covers one interval of the sorted keys, and intervals of different hosts are nested or
apart. The sweep runs over hosts and interval borders in key order and keeps the stack of hosts whose
interval is open. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerobook.llm.common import Workspace


def url_parts(url) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.regexp_replace(F.coalesce(rest, F.lit("")), r"(?s)[?#].*$", "")
    host = F.translate(F.regexp_replace(rest, r"(?s)/.*$", ""), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_replace(rest, "^[^/]*", "")


def reversed_host(host) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(","))


def _borders(rules: DataFrame) -> DataFrame:
    """Interval borders of the rules' hosts: (key, stack), the rules in force from that key on.

    ``,`` sorts below every letter and digit, and ``-`` follows it, so a host's interval ends before
    its key with the last ``,`` replaced by ``-``.
    """
    own = rules.groupBy("host").agg(F.collect_set(F.struct(F.length("rule").alias("size"), "path", "rule", "verdict")).alias("own"))
    parts = F.split("host", r"\.")
    hosts = own.select("host", "own", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))).alias("above"))
    outer = own.select(F.col("host").alias("above"), F.col("own").alias("rules"))
    stacks = hosts.join(outer, "above").groupBy("host").agg(
        F.flatten(F.collect_list("rules")).alias("with_own"),
        F.flatten(F.collect_list(F.when(F.col("above") != F.col("host"), F.col("rules")))).alias("without"))
    key = reversed_host("host")
    both = F.array(F.struct(key.alias("key"), F.lit(1).alias("opens"), F.length(key).alias("depth"), F.col("with_own").alias("stack")),
                   F.struct(F.regexp_replace(key, ",$", "-").alias("key"), F.lit(0).alias("opens"), (-F.length(key)).alias("depth"),
                            F.col("without").alias("stack")))
    return stacks.select(F.explode(both).alias("border")).select("border.*")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Per page: id, host, path, the deciding rule (null if none fits) and the verdict.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains where the URL's
    path starts with its own; the longest wins, then the first in alphabetical order. Hosts are
    reduced to one row each before the sweep, so a host with many pages costs no more than another.
    """
    work = Workspace(pages.sparkSession, "url_rules")
    host, path = url_parts(F.col(url_col))
    pages = pages.select(F.col(id_col).alias("row_id"), host.alias("host"), path.alias("path"))
    rules = rules.select("host", "path", F.concat("host", "path").alias("rule"), "verdict")
    hosts = pages.select("host").distinct().select(
        reversed_host("host").alias("key"), F.lit(2).alias("opens"), F.lit(0).alias("depth"),
        F.lit(None).cast("array<struct<size:int,path:string,rule:string,verdict:string>>").alias("stack"), "host")
    events = hosts.unionByName(_borders(rules).withColumn("host", F.lit(None).cast("string")))
    # Ranges of keys are swept apart. Each range starts with the stack that the earlier ones leave.
    ranged = work.store(events.repartitionByRange("key").withColumn("part", F.spark_partition_id()), "events")
    place = F.struct("key", "opens", "depth")
    left = ranged.groupBy("part").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), place)).alias("leaves"))
    before = left.select("part", F.last("leaves", ignorenulls=True)
                         .over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("found"))
    sweep = Window.partitionBy("part").orderBy("key", "opens", "depth").rowsBetween(Window.unboundedPreceding, 0)
    swept = (ranged.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("host IS NOT NULL")
             .join(before, "part").select("host", F.coalesce("stack", "found").alias("stack")))
    judged = pages.join(work.store(swept, "hosts"), "host", "left")
    # A host may hold a comma itself, so its key can lie in the interval of a host that it isn't part of.
    within = lambda r: F.concat(F.lit("."), "host").endswith(F.concat(F.lit("."), F.left(r["rule"], r["size"] - F.length(r["path"]))))
    fits = F.filter("stack", lambda r: F.col("path").startswith(r["path"]) & within(r))
    best = F.element_at(F.array_sort(F.transform(fits, lambda r: F.struct((-r["size"]).alias("s"), r["rule"].alias("rule"),
                                                                           r["verdict"].alias("verdict")))), 1)
    best = F.when(F.size(fits) > 0, best)
    return (judged.withColumn("best", best)
            .select(F.col("row_id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
