"""Allow and block rules for URLs, by a sort-merge range join on reversed hosts.

``blog.example.net`` becomes the key ``net.example.blog.``, so a host and all its
subdomains lie in one interval of keys, and the intervals of two rules are apart
or nested.  A sweep over the sorted keys keeps the stack of rules whose interval
is open; every URL takes the stack at its place, and the longest rule whose path
starts the URL's path decides.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from horizonkit.llm.tables import kept

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Sorts after every character of a host.
_END = "\U0010ffff"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    rest = F.substring_index(_after_scheme(url), "/", 1)
    return F.translate(F.substring_index(F.substring_index(rest, "?", 1), "#", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end."""
    rest = F.substring_index(F.substring_index(_after_scheme(url), "?", 1), "#", 1)
    at = F.instr(rest, "/")
    return F.when(at > 0, rest.substr(at, F.length(rest))).otherwise("")


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")


def reversed_host(host: Column) -> Column:
    """Labels from last to first, each closed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _open_rules(rules: DataFrame) -> DataFrame:
    """``key, stack``: where the stack of open rules changes, and the stack from there on.

    The rules are reduced to their distinct hosts and swept in key order.  A
    host's stack is its own rules and those of every host above it, which are
    found by its own leading labels; nothing is compared with all rules.
    """
    rules = rules.where("host is not null and path is not null").select(
        reversed_host(F.translate("host", _UPPER, _LOWER)).alias("key"),
        F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"), F.col("path"), F.concat("host", "path").alias("rule"), F.col("verdict")).alias("of"),
    )
    own = rules.groupBy("key").agg(F.collect_set("of").alias("own"))
    labels = F.split(F.col("key"), r"\.")
    above = own.select("key", F.explode(F.sequence(F.lit(1), F.size(labels) - 1)).alias("n"), labels.alias("labels"))
    above = above.select(F.col("key").alias("under"), F.concat(F.array_join(F.slice("labels", F.lit(1), F.col("n")), "."), F.lit(".")).alias("key"))
    stacks = above.join(own, "key").groupBy("under").agg(F.sort_array(F.flatten(F.collect_list("own")), asc=False).alias("stack"))
    parent = above.join(own.select("key"), "key").where("key <> under").groupBy("under").agg(F.max_by("key", F.length("key")).alias("parent"))
    ends = stacks.join(parent, "under", "left")
    outer = stacks.select(F.col("under").alias("parent"), F.col("stack").alias("outer"))
    ends = ends.join(outer, "parent", "left").select(
        F.concat("under", F.lit(_END)).alias("key"), F.coalesce("outer", F.array().cast(stacks.schema["stack"].dataType)).alias("stack"))
    return stacks.select(F.col("under").alias("key"), "stack").unionByName(ends)


def judged_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages``.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` needs ``host, path,
    verdict``.  A rule fits its host and all subdomains if the URL's path starts
    with the rule's path.  The longest fitting rule (host and path together,
    then the longer host) decides; without one ``rule`` is null and the verdict
    is ``default``.  Null URLs, and those without ``://``, have an empty host
    and path, which no rule fits.  Rules with a null host or path are ignored.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.select("page_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"))
    opened = _open_rules(rules)
    none = F.lit(None)
    events = urls.select(reversed_host(F.col("host")).alias("key"), F.lit(1).alias("is_url"), none.cast(opened.schema["stack"].dataType).alias("stack"), "page_id", "host", "path")
    events = events.unionByName(opened.withColumn("is_url", F.lit(0)), allowMissingColumns=True)
    # ranges of keys; a host that fills several ranges is dealt out by page
    ranged = events.repartitionByRange("key", "is_url", "page_id").withColumn("range", F.spark_partition_id())
    ranged = kept(ranged, "url-ranges")
    sweep = Window.partitionBy("range").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # each range starts with the stack that the last change before it left open
    last = ranged.groupBy("range").agg(F.max_by("stack", F.when(F.col("is_url") == 0, F.col("key"))).alias("left_open"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("range", F.last("left_open", ignorenulls=True).over(before).alias("carried"))
    swept = ranged.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("is_url = 1").join(carried, "range")
    fitting = F.filter(F.coalesce("stack", "carried"), lambda r: F.col("path").startswith(r["path"]))
    best = F.get(fitting, F.lit(0))
    return swept.select("page_id", "host", "path", best["rule"].alias("rule"), F.coalesce(best["verdict"], F.lit(default)).alias("verdict"))
