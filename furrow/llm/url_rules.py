"""Allow and block rules for page addresses, found by one sorted sweep over the hosts.

A rule names a host and the beginning of a path. Hosts are written back to front, label by label, so
all subdomains of a host lie between two keys and the intervals of two rules either nest or lie apart.
Hosts and interval ends are sorted by key, and a sweep over them keeps the rules that are open, one
for each number of labels: the stack of nested rules. Every page takes its host's stack and
looks among those few rules for the longest one whose path fits.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.common import saved
from furrow.operators.joins import salted_join

#: What comes after the scheme, cut before the query or fragment.
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = ""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of an address; both empty where it has no ``://``."""
    known = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(known, ADDRESS, 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(known, ADDRESS, 2)


def host_key(host: Column) -> Column:
    """A host's labels back to front, each with a dot after it, so a host's key begins its subdomains' keys."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_ends(rules: DataFrame) -> DataFrame:
    """Both ends of every rule host's interval: ``key``, ``labels`` and the ``rules`` open from there on.

    The slash sorts right after the dot, so it closes the interval after all subdomains.
    """
    rule = F.struct(
        (F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
        "verdict", F.concat("host", "path").alias("rule"), "path",
    )
    hosts = rules.groupBy("host").agg(F.collect_set(rule).alias("rules"))
    key = host_key(F.col("host"))
    closed = F.concat(F.substring(key, F.lit(1), F.length(key) - 1), F.lit("/"))
    end = F.explode(F.array(F.struct(key.alias("key"), F.col("rules")), F.struct(closed.alias("key"), F.filter("rules", lambda _: F.lit(False)).alias("rules"))))
    return hosts.select(F.size(F.split("host", r"\.")).alias("labels"), end.alias("end")).select("end.key", "labels", "end.rules")


def sweep_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` and ``open``, the rules of the host and of all hosts above it, for hosts that have any.

    Keys are sorted in ranges. Each range is swept on its own, and what was open at its end is handed
    on by a second sweep over one row per range. Ends have no host, so they come before a host with the same key.
    """
    ends = saved(rule_ends(rules))
    # A host name has 127 labels at most.
    levels = [row.labels for row in ends.select("labels").distinct().collect()]
    if not levels:
        return hosts.select("host", F.lit(None).cast(ends.schema["rules"].dataType).alias("open")).limit(0)
    rows = hosts.select(host_key(F.col("host")).alias("key"), "host").unionByName(ends, allowMissingColumns=True)
    ranges = saved(rows.repartitionByRange("key").withColumn("range", F.spark_partition_id()))

    def open_at(level: int) -> Column:
        return F.last(F.when(F.col("labels") == level, F.col("rules")), ignorenulls=True)

    inside = Window.partitionBy("range").orderBy("key", "host").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = ranges.groupBy("range").agg(*(F.max_by("rules", F.when(F.col("labels") == n, F.col("key"))).alias(f"_last{n}") for n in levels))
    handed = last.select("range", *(F.last(f"_last{n}", ignorenulls=True).over(before).alias(f"_before{n}") for n in levels))
    swept = ranges.select("range", "host", *(open_at(n).over(inside).alias(f"_open{n}") for n in levels)).where("host IS NOT NULL")
    stack = F.flatten(F.array_compact(F.array(*(F.coalesce(f"_open{n}", f"_before{n}") for n in levels))))
    return swept.join(handed, "range").select("host", stack.alias("open")).where(F.size("open") > 0)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` (in lower case) and ``path``. A rule fits its host and all
    subdomains where the page's path begins with the rule's. Of several, the one with the most
    characters in host and path decides, then the one with the longer host, then the greater
    verdict (``block`` over ``allow``). Without one, ``rule`` is null and the verdict is ``default``; so it is for
    a null address or one without ``://``, which has an empty host and path. Repeated pages give
    repeated rows, and other columns are ignored.

    Only distinct hosts are sorted, and a host that many pages share is joined back in several tasks.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    swept = saved(sweep_hosts(parts.select("host").distinct(), rules))
    fitting = F.filter("open", lambda rule: F.startswith(F.col("path"), rule["path"]))
    judged = salted_join(parts, swept, "host", "page_id").withColumn("_best", F.array_max(fitting))
    return judged.select("page_id", "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
