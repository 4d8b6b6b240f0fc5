"""Judging web addresses by explicit rules and by what similar addresses got.

Where no rule speaks, the address's template decides. A template is a host
and the parts of a path, with variable parts such as numbers replaced by a
wildcard. Templates form a tree under each host. The addresses that a rule
did judge label its branches. A branch whose share of blocked addresses does
not differ from its parent's by more than chance is merged with it. The other
branches of a parent are merged where their shares are alike, and have their
common share, smoothed towards the parent's. Templates with a high share are
rejected. The tree grows as deep as paths go, but ends where all labels of a
branch agree. Only functions of Spark SQL are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WILD = "*"
SHARE_CELLS = 10  # per radian of asin(sqrt(share)), a scale on which chance weighs alike everywhere


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty without `://`."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null.

    A rule such as ("block", "example.org/es/") fits the host before its
    first slash and all subdomains, if the path starts with the rest.
    `rules` is a short list that becomes part of the query.
    """
    def fits(rule: str) -> Column:
        domain, slash, rest = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)

    cases = [
        F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1]))
    ]
    return F.coalesce(*cases)


def _shape(path: Column) -> Column:
    """The parts of a path, joined by single slashes, with digits replaced by the wildcard."""
    return F.regexp_replace(F.array_join(F.filter(F.split(path, "/"), lambda p: p != ""), "/"), r"[0-9]+", WILD)


def _rate(branches: DataFrame, pull: float, chance: float) -> DataFrame:
    """`branches` with the share of each `template`, and its labels as `blocks` and `marks`.

    Before, `share` is that of the template `above`.
    """
    nodes = branches.groupBy("template", "above", "share").agg(
        F.sum("block").alias("blocks"), F.sum(F.col("block") + F.col("allow")).alias("marks")
    )
    own = F.try_divide("blocks", "marks")
    error = F.sqrt(F.col("share") * (1 - F.col("share")) / F.col("marks"))
    cell = F.when(F.abs(own - F.col("share")) > chance * error, F.floor(F.asin(F.sqrt(own)) * SHARE_CELLS))
    nodes = cut_lineage(nodes.withColumn("cell", cell))
    alike = nodes.where("cell IS NOT NULL").groupBy("above", "cell").agg(
        ((F.sum("blocks") + pull * F.first("share")) / (F.sum("marks") + pull)).alias("common")
    )
    rated = nodes.join(alike, ["above", "cell"], "left").select("template", "blocks", "marks", F.coalesce("common", "share").alias("share"))
    return branches.drop("share").join(rated, "template")


def template_tree(judged: DataFrame, most_distinct: float = 0.5, pull: float = 10.0, chance: float = 2.0) -> DataFrame:
    """(host, shape, template, blocked_share) per address shape.

    `judged` has host, shape and the rule's verdict or null. `template` is the
    last branch of the tree that holds the shape. A part of a path becomes a
    wildcard if it differs in more than `most_distinct` of the addresses below
    its parent. `pull` is how many addresses the parent's share counts for,
    and `chance` how many standard errors a branch must differ by to stand
    alone. Each level takes a few jobs over the branches that are still open.
    """
    labels = [F.count_if(F.col("verdict") == v).alias(v) for v in ("block", "allow")]
    shapes = cut_lineage(judged.groupBy("host", "shape").agg(F.count("*").alias("n"), *labels))
    everywhere = shapes.agg(((F.sum("block") + 1) / (F.sum("block") + F.sum("allow") + 2)).alias("share"))
    branches = shapes.select("*", F.col("host").alias("template"), F.col("host").alias("above"), everywhere.scalar().alias("share"))
    closed, depth = [], 0
    while True:
        rated = cut_lineage(_rate(branches, pull, chance))
        part = F.get(F.split("shape", "/"), F.lit(depth))
        goes_on = F.coalesce((F.col("blocks") > 0) & (F.col("blocks") < F.col("marks")) & (part != ""), F.lit(False))
        closed.append(rated.where(~goes_on).select("host", "shape", "template", F.col("share").alias("blocked_share")))
        rest = rated.where(goes_on).drop("above", "blocks", "marks")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, closed)
        varies = (F.approx_count_distinct(part) > most_distinct * F.sum("n")) & (F.sum("n") > 2)
        below = rest.groupBy("template").agg(varies.alias("varies"))
        branches = rest.join(below, "template").withColumn("above", F.col("template")).withColumn(
            "template", F.concat_ws("/", "template", F.when(F.col("varies"), F.lit(WILD)).otherwise(part))
        ).drop("varies")
        depth += 1


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], most_blocked: float = 0.6) -> DataFrame:
    """(page_id, host, path, rule, template, verdict) for every row of `pages`.

    `verdict` is the rule's, else `block` where the template's share of
    blocked addresses exceeds `most_blocked`, else `allow`. A null url, or
    one without `://`, has an empty host and path and is judged like others.
    Repeated rows each give a row; other columns of `pages` are ignored.
    """
    host, path = host_and_path(F.col("url"))
    read = pages.select("page_id", host.alias("host"), path.alias("path"))
    found = read.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    found = found.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("verdict"),
                         _shape(F.col("path")).alias("shape"))
    # Written, so that a popular shape meets its one row in a join that Spark can split.
    templates = cut_lineage(template_tree(found))
    learned = F.when(F.col("blocked_share") > most_blocked, F.lit("block")).otherwise(F.lit("allow"))
    return found.join(templates, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", "template", F.coalesce("verdict", learned).alias("verdict")
    )
