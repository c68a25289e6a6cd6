"""URL filter: a rule list, and for all other URLs a tree of path templates per host.

The tree is built from the host down, a level at a time, and a node is divided as long as it
holds enough different paths.  Segments that only a small part of a node's URLs share are
variable and become wildcards.  The other branches are compared with each other, and those
alike in what lies below them and in how often they are blocked become one.  A template is
rejected if its smoothed share of blocked URLs is high, where the URLs that rules decide
serve as labels, unless the caller gives other ones.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsift.llm.stored import stored

WILD, DEEPER, END = "*", "**", ""
#: A segment is kept as it is if at least this share of its node's URLs has it, and so many of them.
LEAST_SHARE, LEAST_URLS = 0.05, 5
#: A node is divided if it holds so many different paths.
LEAST_PATHS = 10
#: From this depth on, nodes are divided only where their labels leave the verdict of some URL open.
SHOWN_DEPTH = 8
#: Branches are merged if the shares of what lies below them differ by no more than this in total.
ALIKE = 0.2
#: Weight of the prior, in labelled URLs, and the smoothed blocked share that rejects a template.
PRIOR_URLS, REJECTED = 10.0, 0.8
#: The rows of one node are joined in so many parts, as a host may hold a third of all URLs.
SALTS = 8
COUNTS = ("urls", "paths", "labelled", "blocked")


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` and ``path``; both are empty for a null URL or one without ``://``."""
    url, form = F.coalesce(F.col("url"), F.lit("")), r"^[\s\S]*?://([^/?#]*)([^?#]*)"
    return pages.withColumns({"host": _lower(F.regexp_extract(url, form, 1)), "path": F.regexp_extract(url, form, 2)})


def matching_rule(rules: Mapping[str, str]) -> Column:
    """The longest rule, written as host and path, that fits the columns ``host`` and ``path``.

    Every rule is one condition, so the list should stay below a few hundred.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.col("host").endswith("." + host)
        found = F.when(fits & F.startswith("path", F.lit(slash + path)), F.lit(rule)).otherwise(found)
    return found


def _with_node(paths: DataFrame, nodes: DataFrame, *keys: str) -> DataFrame:
    """Join each path with the row of its node."""
    salted = nodes.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return paths.withColumn("salt", F.pmod(F.hash("route"), F.lit(SALTS))).join(salted, [*keys, "salt"]).drop("salt")


def _alike(a: Column, b: Column) -> Column:
    """Whether two branches are blocked about equally often and have about the same segments below them."""
    rate = lambda x: (x.blocked + 1) / (x.labelled + 2)
    theirs = F.map_from_entries(b.below)
    common = F.aggregate(a.below, F.least(a.rest, b.rest), lambda total, part: total + F.least(
        part.share, F.coalesce(F.try_element_at(theirs, part.next), F.lit(0.0))))
    near = ((a.labelled > 0) == (b.labelled > 0)) & (F.abs(rate(a) - rate(b)) <= ALIKE) & (common >= 1 - ALIKE)
    return (a.segment == b.segment) | (near & (a.segment != END) & (b.segment != END))


def _summed(items: Column | str, field: Callable[[Column], Column]) -> Column:
    return F.aggregate(items, F.lit(0).cast("long"), lambda total, item: total + field(item))


def _branches(paths: DataFrame, depth: int) -> DataFrame:
    """The branches of every node: their segments, their name and their counts; other segments go to ``wild``.

    At most 1 / LEAST_SHARE segments of a node are frequent, so the lists here are short.
    """
    node = ["host", "template"]
    sums = [F.sum(c).alias(c) for c in COUNTS]
    parts = paths.withColumn("next", F.coalesce(F.get("pieces", F.lit(depth + 1)), F.lit(END))).groupBy(
        *node, "segment", "next").agg(*sums, F.first("node").alias("node"))
    children = parts.groupBy(*node, "segment").agg(*sums, F.first("node").alias("node"))
    kept = (F.col("segment") == END) | (F.col("urls") >= F.greatest(F.lit(LEAST_URLS), LEAST_SHARE * F.col("node.urls")))
    # What is frequent below a frequent segment has this share of the node, at least.
    below = parts.where(F.col("urls") >= LEAST_SHARE ** 2 * F.col("node.urls")).select(*node, "segment", "next", F.col("urls").alias("part"))
    below = below.join(children.where(kept), [*node, "segment"]).where(F.col("part") >= LEAST_SHARE * F.col("urls")).groupBy(
        *node, "segment").agg(F.sort_array(F.collect_list(F.struct("next", (F.col("part") / F.col("urls")).alias("share")))).alias("below"))
    found = F.coalesce("below", F.array().cast("array<struct<next:string,share:double>>"))
    rest = 1 - F.aggregate(found, F.lit(0.0), lambda total, part: total + part.share)
    # Largest first; of equally large ones, the first by name.
    sibling = F.struct((-F.col("urls")).alias("order"), "segment", *COUNTS, found.alias("below"), rest.alias("rest"))
    nodes = children.join(below, [*node, "segment"], "left").groupBy(*node).agg(
        F.first("node").alias("node"), F.sort_array(F.collect_list(F.when(kept, sibling))).alias("siblings"))
    nodes = nodes.withColumn("leaders", F.aggregate("siblings", F.slice("siblings", 1, 0), lambda leaders, s: F.when(
        F.exists(leaders, lambda leader: _alike(s, leader)), leaders).otherwise(F.array_append(leaders, s))))
    nodes = nodes.withColumn("joined", F.transform("siblings", lambda s: F.struct(
        s.alias("own"), F.get(F.filter("leaders", lambda leader: _alike(s, leader)), F.lit(0)).segment.alias("to"))))

    def branch(leader: Column) -> Column:
        members = F.transform(F.filter("joined", lambda j: j.to == leader.segment), lambda j: j.own)
        names = F.array_sort(F.transform(members, lambda m: m.segment))
        name = F.when(F.size(names) == 1, names[0]).otherwise(F.concat(F.lit("("), F.array_join(names, "|"), F.lit(")")))
        return F.struct(names.alias("segments"), name.alias("name"), F.struct(*(
            _summed(members, operator.itemgetter(c)).alias(c) for c in COUNTS)).alias("node"))

    nodes = nodes.withColumn("branches", F.transform("leaders", branch))
    others = F.struct(*((F.col("node")[c] - _summed("branches", operator.attrgetter("node." + c))).alias(c) for c in COUNTS))
    return nodes.select(*node, "branches", F.struct(F.array().cast("array<string>").alias("segments"), F.lit(WILD).alias("name"),
                                                   others.alias("node")).alias("wild"))


def _divisible(depth: int) -> Column:
    of, bad = F.col("node.labelled"), F.col("node.blocked")
    undecided = (of > 0) & ((of < F.col("node.urls")) | ((bad > 0) & (bad < of)))
    return (F.col("node.paths") >= LEAST_PATHS) & (F.lit(depth < SHOWN_DEPTH) | undecided)


def path_templates(paths: DataFrame) -> DataFrame:
    """The template of every path, with its node's counts: ``host``, ``route``, ``template``, ``node``.

    ``paths`` has a row for each ``host`` and ``route`` (segments joined by slashes) with the
    numbers of ``urls``, ``labelled`` and ``blocked`` ones.  Each level of the tree takes one
    pass over the paths whose nodes can still be divided.
    """
    hosts = paths.groupBy("host").agg(F.struct(F.sum("urls").alias("urls"), F.count("*").alias("paths"), F.sum("labelled").alias("labelled"),
                                               F.sum("blocked").alias("blocked")).alias("node"))
    pieces = F.filter(F.split("route", "/"), lambda s: s != "")
    level = _with_node(paths, hosts, "host").select("*", F.lit(1).cast("long").alias("paths"), pieces.alias("pieces"), F.lit("").alias("template"))
    level, done, depth = stored(level.withColumn("open", _divisible(0)), "url-paths"), [], 0
    while True:
        more = F.when(F.size("pieces") > depth, F.concat("template", F.lit("/" + DEEPER))).otherwise(F.col("template"))
        done.append(level.where("not open").select("host", "route", F.when(more == "", "/").otherwise(more).alias("template"), "node"))
        level = level.where("open")
        if level.isEmpty():
            return functools.reduce(DataFrame.union, done)
        level = level.withColumn("segment", F.coalesce(F.get("pieces", F.lit(depth)), F.lit(END)))
        chosen = F.coalesce(F.get(F.filter("branches", lambda b: F.array_contains(b.segments, F.col("segment"))), F.lit(0)), "wild")
        level = _with_node(level.drop("node"), _branches(level, depth), "host", "template").withColumn("chosen", chosen)
        ended, depth = F.col("segment") == END, depth + 1
        level = level.select("host", "route", "urls", "paths", "labelled", "blocked", "pieces", "segment", F.col("chosen.node").alias("node"),
                             F.when(ended, F.col("template")).otherwise(F.concat_ws("/", "template", "chosen.name")).alias("template"))
        level = stored(level.withColumn("open", ~ended & _divisible(depth)).drop("segment"), "url-paths")


def judge_urls(pages: DataFrame, rules: Mapping[str, str], labels: DataFrame | None = None) -> DataFrame:
    """Allow or block every URL: by its longest rule, else by its path template.

    ``pages`` has ``page_id`` and ``url``; ``rules`` maps ``host/path`` to ``allow`` or
    ``block``; ``labels`` may name further blocked and allowed pages (``page_id``,
    ``blocked`` boolean; a page listed more than once is blocked if any row says so).  Returns one row per row of ``pages``: ``page_id``, ``host``,
    ``path``, ``rule``, ``verdict``, ``template`` and ``blocked_share``, the template's
    smoothed share.  URLs without a host share the empty host's templates.
    """
    verdict = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    urls = split_url(pages.select("page_id", "url")).withColumn("rule", matching_rule(rules)).withColumn("ruled", verdict)
    if labels is not None:
        urls = urls.join(labels.groupBy("page_id").agg(F.max("blocked").alias("blocked")), "page_id", "left")
    else:
        urls = urls.withColumn("blocked", F.lit(None).cast("boolean"))
    urls = urls.withColumn("blocked", F.coalesce(F.col("ruled") == "block", "blocked"))
    urls = urls.withColumn("route", F.array_join(F.filter(F.split("path", "/"), lambda s: s != ""), "/"))
    paths = stored(urls.groupBy("host", "route").agg(F.count("*").alias("urls"), F.count("blocked").alias("labelled"),
                                                     F.count_if(F.col("blocked")).alias("blocked")), "url-routes")
    prior = paths.agg(F.try_divide(F.sum("blocked"), F.sum("labelled"))).first()[0] or 0.0
    share = (F.col("node.blocked") + PRIOR_URLS * min(prior, 0.5)) / (F.col("node.labelled") + PRIOR_URLS)
    judged = path_templates(paths).select("host", "route", "template", share.alias("blocked_share"))
    return urls.join(judged, ["host", "route"]).select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("blocked_share") >= REJECTED, "block").otherwise("allow")).alias("verdict"),
        "template", "blocked_share")
