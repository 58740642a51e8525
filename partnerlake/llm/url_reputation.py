"""Verdicts on page addresses from listed rules and from the reputation of their hosts.

The reputation is estimated from labelled pages. Few hosts have many of them, so the share of
bad pages is shrunk in steps: a suffix towards all pages, a registered domain towards its
suffix, a host towards its domain, each through the beta-binomial posterior of the level
above. A host without labelled pages thus has the share of its domain, or else of the next level
that has some. A host is blocked if even the lower bound of its posterior exceeds the limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerlake.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PRIOR_PAGES = 20     # labelled pages that the level above counts as
MAX_BAD = 0.5        # share of bad pages that a host may have
DEVIATIONS = 1.645   # below the mean, for a one-sided bound of 95 %
#: Suffixes of two labels, such as co.uk, under which anyone may register a domain.
SHARED_SUFFIX = r"(^|\.)(ac|co|com|edu|go|gob|gov|mil|ne|net|nom|or|org|sch)\.[a-z]{2}$"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of an address; both empty for null or without `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(url)), r"^[^?#]*", 0)
    return (F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit("")))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, null if none does.

    A rule is (verdict, host and path prefix). It fits its host and all subdomains, if the
    path begins with the rule's."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        of, _, start = rule.partition("/")
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _suffix(host: Column) -> Column:
    """What a host's registered domain stands under: the last label, or two as in co.uk."""
    return F.when(host.rlike(SHARED_SUFFIX), F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))


def _domain(host: Column) -> Column:
    """The registered domain: the suffix and the label before it."""
    return F.when(host.rlike(SHARED_SUFFIX), F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, bad_share, least_bad_share) from `outcomes(host, bad)`, a boolean for each
    labelled page and null for others. Hosts with null outcomes alone are judged by the levels
    above; without any labelled page bad_share is null. Null hosts are left out."""
    hosts = (outcomes.where("host is not null").groupBy("host")
             .agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad"))
             .withColumns({"domain": _domain(F.col("host")), "suffix": _suffix(F.col("host"))}))

    def totals(level: str, *above: str) -> DataFrame:
        return hosts.groupBy(level, *above).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    def shrink(level: DataFrame, prior: str, to: str) -> DataFrame:
        share = (F.col("bad") + PRIOR_PAGES * F.col(prior)) / (F.col("n") + PRIOR_PAGES)
        return level.withColumn(to, share)

    everything = hosts.agg(F.try_divide(F.sum("bad"), F.sum("n")).alias("all_share"))  # one row
    suffixes = shrink(totals("suffix").crossJoin(F.broadcast(everything)), "all_share", "suffix_share")
    domains = shrink(totals("domain", "suffix").join(suffixes.select("suffix", "suffix_share"), "suffix"),
                     "suffix_share", "domain_share")
    judged = shrink(hosts.join(domains.select("domain", "domain_share"), "domain"),
                    "domain_share", "bad_share")
    share, weight = F.col("bad_share"), F.col("n") + PRIOR_PAGES
    spread = F.sqrt(share * (1 - share) / (weight + 1))  # standard deviation of the beta posterior
    return judged.select("host", "bad_share", F.greatest(F.lit(0.0), share - DEVIATIONS * spread)
                         .alias("least_bad_share"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]],
               url_col: str = "url", max_bad: float = MAX_BAD) -> DataFrame:
    """`pages` with host, path, rule and verdict (`allow` or `block`).

    The longest fitting rule decides; without one the host's reputation does, which every host
    of `pages` has, labelled or not. If no page at all is labelled, such pages are allowed.
    `outcomes` is (url, bad). Columns of `pages` with the names of the added ones are replaced.
    Repeated rows are judged alike."""
    labelled = outcomes.select(split_url(F.col("url"))[0].alias("host"), "bad")
    seen = pages.select(split_url(F.col(url_col))[0].alias("host"), F.lit(None).cast("boolean").alias("bad"))
    blocked = stored(host_reputation(labelled.union(seen)).where(F.col("least_bad_share") > max_bad)
                     .select(F.col("host").alias("__blocked")), "blocked-hosts")
    host, path = split_url(F.col(url_col))
    return (pages.withColumns({"host": host, "path": path})
            .withColumn("__rule", longest_rule(F.col("host"), F.col("path"), rules))
            .join(blocked, F.col("host") == F.col("__blocked"), "left")
            .withColumns({"rule": F.col("__rule.rule"), "verdict": F.coalesce(
                "__rule.verdict", F.when(F.col("__blocked").isNotNull(), "block").otherwise("allow"))})
            .drop("__rule", "__blocked"))
