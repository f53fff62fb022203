"""URL filters: host and path rules, and for all other pages trust and distrust spread over links between hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import sized, written

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""

#: (action, host, path): the host with its subdomains, and how the path begins.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def url_host(url: Column) -> Column:
    """From the first `://` to the next `/`, `?` or `#`, ASCII letters in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _above(host: Column) -> Column:
    """The host and all domains above it: `a.b.c`, `b.c`, `c`."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))


def _host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules that fit each host, longest first."""
    fitting = hosts.select("host", F.explode(_above(F.col("host"))).alias("rule_host")).join(sized(rules), "rule_host")
    rule = F.concat("rule_host", "rule_path")
    entry = F.struct((-F.length(rule)).alias("order"), rule.alias("rule"), F.col("rule_path").alias("path"), "action")
    return fitting.groupBy("host").agg(F.array_sort(F.collect_set(entry)).alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts, each host's weights adding up to 1: `source`, `target`, `weight`.

    A host links to the hosts in its pages' absolute links, once for each page and link. A subdomain
    and the domain right above it link to one another, as they have one owner.
    """
    written_ = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("target"))
    linked = written_.select(F.col("host").alias("source"), F.translate("target", _UPPER, _LOWER).alias("target"))
    above = _above(F.col("host"))
    steps = F.transform(F.sequence(F.lit(1), F.size(above) - 2), lambda n: F.struct(F.get(above, n - 1).alias("source"), F.get(above, n).alias("target")))
    owned = pages.select("host").distinct().where(F.size(above) > 2).select(F.explode(steps).alias("s")).select("s.*").distinct()
    both = owned.union(owned.select("target", "source"))
    counted = linked.union(both).where("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.count("*").alias("n"))
    totals = counted.groupBy("source").agg(F.sum("n").alias("all"))
    return counted.join(totals, "source").select("source", "target", (F.col("n") / F.col("all")).alias("weight"))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, rounds_per_table: int = 4) -> DataFrame:
    """Personalised PageRank of each `kind`: `kind`, `host`, `rank`, from seeds of the same columns.

    `links` has `kind`, `source`, `target` and `weight`. Each round passes `damping` of every rank along
    its links and tops the seeds up with the rest. Ranks are summed per task before they are shuffled.
    Every few rounds are written, so that plans stay short and a lost executor costs little. It ends when
    the ranks have changed since the last table by at most `tolerance` of the seeds' total.
    """
    base = seeds.select("kind", "host", (F.col("rank") * (1 - damping)).alias("rank"))
    total = seeds.agg(F.sum("rank")).first()[0] or 0.0
    ranks, change = seeds, total
    while change > tolerance * total:
        before = ranks.select("kind", "host", (-F.col("rank")).alias("rank"))
        for _ in range(rounds_per_table):
            passed = links.join(ranks.withColumnRenamed("host", "source"), ["kind", "source"])
            passed = passed.select("kind", F.col("target").alias("host"), (F.col("rank") * F.col("weight") * damping).alias("rank"))
            ranks = passed.union(base).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = written(ranks, "host-ranks")
        moved = ranks.union(before).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        change = moved.agg(F.sum(F.abs("rank"))).first()[0] or 0.0
    return ranks


def judge_urls(pages: DataFrame, rules: DataFrame, distrust: float = 0.5, damping: float = 0.85) -> DataFrame:
    """`page_id`, `host`, `path`, `rule`, `verdict` and `host_distrust` of every page.

    `rules` has `action`, `rule_host` and `rule_path`; of those that fit, the longest decides. Pages that
    allow rules fit are seeds of trust, which spreads along links; pages that block rules fit are seeds of
    distrust, which spreads against them, to those who link there. Other pages are blocked if their
    host has more distrust than trust by the share `distrust` of what it would have if all of its pages
    were blocked. A null URL, or one without `://`, has an empty host, which no rule fits and no link
    reaches: it is allowed. Repeated rows are judged like any other; other columns don't matter.
    """
    url = F.col("url")
    pages = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), "html")
    hosts = written(_host_rules(pages.select("host").distinct(), rules), "host-rules")
    first = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    ruled = written(pages.select("page_id", "host", "path").join(sized(hosts), "host", "left").select("page_id", "host", "path", first["rule"].alias("rule"), first["action"].alias("action")), "ruled-pages")

    counts = ruled.where("host <> ''").groupBy("host").agg(F.count("*").alias("pages"), F.count_if(F.col("action") == "allow").alias("trust"), F.count_if(F.col("action") == "block").alias("distrust"))
    counts = written(counts, "host-counts")
    seeds = counts.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "n"))
    seeds = seeds.where("n > 0").select("kind", "host", F.col("n").cast("double").alias("rank"))
    links = host_links(pages)
    incoming = links.groupBy("target").agg(F.sum("weight").alias("all"))
    against = links.join(incoming, "target").select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), (F.col("weight") / F.col("all")).alias("weight"))
    both = written(links.select(F.lit("trust").alias("kind"), "source", "target", "weight").union(against), "host-links")
    ranks = propagate(both, seeds, damping)
    balance = ranks.groupBy("host").agg(F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(-F.col("rank"))).alias("balance"))
    scores = counts.join(balance, "host").select("host", (F.col("balance") / (F.col("pages") * (1 - damping))).alias("host_distrust"))
    judged = ruled.join(sized(scores), "host", "left").withColumn("host_distrust", F.coalesce("host_distrust", F.lit(0.0)))
    own = F.when(F.col("host_distrust") > distrust, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("action", own).alias("verdict"), "host_distrust")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the URL filter allows or blocks each page."""
    rules = spark.createDataFrame(RULES, "action string, rule_host string, rule_path string")
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), rules)
