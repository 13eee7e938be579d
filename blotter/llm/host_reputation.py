"""Host reputation with empirical-Bayes shrinkage, and URL rules that override it.

The share of bad pages of a host is estimated from its labelled pages and, where those are
few, from the registered domain it belongs to; a domain leans on its public suffix, a
suffix on all pages. Each level's prior is a beta distribution around the parent's estimate.
How strongly it pulls is read off the data: the more alike the children of a level are, the
stronger. Built from DataFrame expressions, aggregates and joins only.
"""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.tables import stored

#: (action, host and path prefix). A rule fits its host and all subdomains.
Rule = tuple[str, str]
#: Bounds on the weight, in labelled pages, that a prior can have.
PRIOR_PAGES = (2.0, 200.0)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased;
    empty if the url is null or has no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty as for the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, or null."""
    found = F.lit(None)
    for action, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(action).alias("verdict"))).otherwise(found)
    return found


def public_suffixes() -> list[str]:
    """Rules for the suffixes of several labels under which anyone can register a name:
    ``co.uk``, ``*.ck`` for all names under ``ck``, ``!www.ck`` for an exception to that."""
    lines = Path(__file__).with_name("public_suffixes.txt").read_text(encoding="utf-8").splitlines()
    return [line for line in lines if not line.startswith("//")]


def with_levels(hosts: DataFrame, suffixes: Iterable[str]) -> DataFrame:
    """``hosts`` with ``suffix``, by the longest rule that fits or else the last label, and
    ``domain``, which has one label more."""
    labels = {"": 1}
    for rule in suffixes:
        name = rule.removeprefix("!").removeprefix("*.")
        count = name.count(".") + 1 + rule.startswith("*.") - rule.startswith("!")
        labels[name] = max(count, labels.get(name, 0))
    packed = F.explode(F.split(F.lit(" ".join(f"{name}/{count}" for name, count in labels.items())), " "))
    table = hosts.sparkSession.range(1).select(packed.alias("rule")).select(
        F.substring_index("rule", "/", 1).alias("name"), F.substring_index("rule", "/", -1).cast("int").alias("labels")
    )
    found, lengths = hosts, range(1, max(name.count(".") for name in labels) + 2)
    for n in lengths:
        rules = F.broadcast(table.select(F.col("name").alias(f"_name{n}"), F.col("labels").alias(f"_labels{n}")))
        found = found.join(rules, F.substring_index("host", ".", -n) == F.col(f"_name{n}"), "left")
    found = found.withColumn("_labels", F.coalesce(*(f"_labels{n}" for n in reversed(lengths)), F.lit(1)))
    return found.select(
        *hosts.columns,
        F.expr("substring_index(host, '.', -_labels - 1)").alias("domain"),
        F.expr("substring_index(host, '.', -_labels)").alias("suffix"),
    )


def _prior_pages(counts: DataFrame, parent: str) -> float:
    """How many labelled pages the parent's estimate is worth to its children.

    Method of moments for the beta-binomial: the children's shares scatter by
    ``m (1 - m) / n`` through chance alone; what goes beyond that is true spread."""
    seen = counts.where(F.col("n") > 1).withColumn("m", (F.col(f"{parent}_bad") + 0.5) / (F.col(f"{parent}_n") + 1))
    variance = F.col("m") * (1 - F.col("m"))
    row = seen.agg(
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("m"), 2)).alias("scatter"),
        F.sum(variance).alias("chance"),
        F.sum((F.col("n") - 1) * variance).alias("room"),
    ).first()
    low, high = PRIOR_PAGES
    if not row["room"]:
        return high
    alike = (row["scatter"] - row["chance"]) / row["room"]
    return high if alike <= 0 else min(max(1 / alike - 1, low), high)


def host_estimates(outcomes: DataFrame, suffixes: Iterable[str] | None = None) -> DataFrame:
    """``host, labelled, bad_share, bad_share_low`` for each host in ``outcomes`` (``host,
    bad`` with bad 0 or 1, or null for a page without a label).

    ``bad_share`` is the posterior mean, ``bad_share_low`` lies 1.64 posterior standard
    deviations below it: the share of bad pages that the host very likely exceeds. A host
    without labelled pages has the estimate of its domain, else of its suffix, else of all
    pages; its deviation also counts how far hosts and domains scatter around these.
    ``suffixes`` defaults to ``public_suffixes()``."""
    named_hosts = outcomes.where(F.col("host") != "")
    hosts = named_hosts.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    # Read several times below.
    hosts = stored(with_levels(hosts, public_suffixes() if suffixes is None else suffixes), "hosts")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    everywhere = ((total["bad"] or 0) + 0.5) / ((total["n"] or 0) + 1)

    def named(level: DataFrame, name: str) -> DataFrame:
        return level.withColumnsRenamed({"n": f"{name}_n", "bad": f"{name}_bad"})

    in_all = suffixes.withColumns({"all_n": F.lit(total["n"] or 0), "all_bad": F.lit(total["bad"] or 0)})
    suffix_pages = _prior_pages(in_all, "all")
    domain_pages = _prior_pages(domains.join(named(suffixes, "suffix"), "suffix"), "suffix")
    in_domain = hosts.drop("suffix").join(named(domains, "domain"), "domain")
    host_pages = _prior_pages(in_domain, "domain")

    def share(prefix: str, prior: Column | float, pages: float) -> Column:
        return (F.col(prefix + "bad") + prior * pages) / (F.col(prefix + "n") + pages)

    suffix_share = share("", F.lit(everywhere), suffix_pages).alias("suffix_share")
    suffix_shares = suffixes.select("suffix", F.col("n").alias("suffix_n"), suffix_share)
    shares = in_domain.join(suffix_shares, "suffix").withColumn(
        "domain_share", share("domain_", F.col("suffix_share"), domain_pages)
    )
    mean = share("", F.col("domain_share"), host_pages)
    # Every level that is not known exactly takes its part of mean * (1 - mean); the levels
    # above the lowest one with labels count as known.
    certain = F.lit(((total["n"] or 0) + 1) / ((total["n"] or 0) + 2))
    for name, pages in (("suffix_n", suffix_pages), ("domain_n", domain_pages), ("n", host_pages)):
        weight = F.col(name) + pages
        certain = weight / (weight + 1) * F.when(F.col(name) > 0, 1.0).otherwise(certain)
    spread = F.sqrt(mean * (1 - mean) * (1 - certain))
    return shares.select("host", F.col("n").alias("labelled"), mean.alias("bad_share"), (mean - 1.64 * spread).alias("bad_share_low"))


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: list[Rule], max_bad_share: float = 0.3, suffixes: Iterable[str] | None = None
) -> DataFrame:
    """``page_id, host, path, rule, verdict, labelled, bad_share``: one row per page.

    ``outcomes`` has ``page_id, bad``; ids that repeat count with their worst outcome. The
    longest fitting rule decides. Otherwise a host is blocked once the lower bound of its
    share of bad pages exceeds ``max_bad_share``; without labelled pages of its own, it is
    judged by those of its domain, its suffix or all pages. A page without a host is allowed."""
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    worst = outcomes.groupBy("page_id").agg(F.max("bad").alias("bad"))
    estimates = host_estimates(parts.join(worst, "page_id", "left").select("host", "bad"), suffixes)
    found = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.when(F.col("bad_share_low") > max_bad_share, "block").otherwise("allow")
    return (
        parts.withColumn("found", found)
        .join(estimates, "host", "left")
        .select(
            "page_id", "host", "path", F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", verdict).alias("verdict"), "labelled", "bad_share",
        )
    )
