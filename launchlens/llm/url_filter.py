"""Judge page addresses by written rules and, where none fits, by the standing of their host.

The standing of a host is its share of bad pages among those with a known outcome.
Few pages are known per host, so the share is shrunk: a host starts from what its
registered domain shows, a domain from its suffix, a suffix from all pages.  How
strongly each level holds its members together (the size of the beta prior) is
estimated from the data by moments.  A page is blocked when even the lower bound of
its host's share exceeds the limit.  Where no outcomes are recorded, ``looks_bad`` tells
them from the pages themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.llm.tables import counted, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


#: Suffixes of two labels under which names are registered; others have one label.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.in", "co.nz", "com.cn", "co.za")


#: Words that name gambling, medicine sales, adult content, tracking and spam when they stand alone in an address.
BAD_WORDS = ("ads", "adserver", "adult", "bet", "bets", "betting", "bingo", "casino", "cialis", "escort", "escorts",
             "gambling", "jackpot", "lottery", "malware", "phishing", "pills", "poker", "porn", "roulette", "sex",
             "slots", "spam", "tracker", "viagra", "warez", "xxx")
_MARKUP = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>"


def looks_bad(url: Column, html: Column, words: Sequence[str] = BAD_WORDS) -> Column:
    """Whether one of the words stands in the address, or the page has no text or is half links or more.

    Of a page without html only the address counts; it is null, unknown, if that shows nothing.
    """
    host, path = host_and_path(url)
    named = F.concat(host, F.translate(path, UPPER, LOWER)).rlike(f"(?<![a-z])({'|'.join(words)})(?![a-z])")
    size = lambda part: F.length(F.regexp_replace(F.regexp_replace(part, _MARKUP, ""), r"\s+", ""))
    links = F.array_join(F.regexp_extract_all(html, F.lit(r"(?is)<a\b[^>]*>(.*?)</a\s*>"), F.lit(1)), "")
    return F.when(named, True).otherwise(2 * size(links) >= size(html))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The fitting rule with the longest host and path together, as a struct; null if none fits."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found if rules else F.lit(None).cast("struct<rule:string,verdict:string>")


def _shrunk(groups: DataFrame, prior: Column) -> DataFrame:
    """Add the posterior beta parameters of each group, given the mean that it starts from.

    With correlation r inside groups, the squared surplus of bad pages has the expectation
    n p (1 - p) (1 + (n - 1) r); the prior then counts as 1 / r - 1 pages.
    """
    surplus = F.col("bad") - F.col("known") * prior
    spread = F.col("known") * prior * (1 - prior)
    over, pairs = groups.agg(F.sum(surplus * surplus - spread), F.sum(spread * (F.col("known") - 1))).first()
    r = min(max((over or 0.0) / pairs if pairs else 0.5, 0.01), 0.99)
    weight = 1 / r - 1
    return groups.withColumns({"alpha": F.col("bad") + weight * prior,
                               "beta": F.col("known") - F.col("bad") + weight * (1 - prior)})


def host_reputation(hosts: DataFrame, *, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Beta posterior (``alpha``, ``beta``) of the share of bad pages for each row of host, known, bad."""
    labels = F.split("host", r"\.")
    ending = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    size = F.when(ending(2).isin(*suffixes), 2).otherwise(1)
    hosts = written(hosts.select("host", "known", "bad", F.when(size == 2, ending(2)).otherwise(ending(1))
                                 .alias("suffix"), F.when(size == 2, ending(3)).otherwise(ending(2))
                                 .alias("domain")), "hosts")
    known, bad = hosts.agg(F.sum("known"), F.sum("bad")).first()
    share = F.lit(((bad or 0) + 0.5) / ((known or 0) + 1))
    total = (F.sum("known").alias("known"), F.sum("bad").alias("bad"))
    mean = F.col("alpha") / (F.col("alpha") + F.col("beta"))
    by_suffix = _shrunk(hosts.groupBy("suffix").agg(*total), share).select("suffix", mean.alias("suffix_mean"))
    domains = written(hosts.groupBy("suffix", "domain").agg(*total).join(by_suffix, "suffix"), "domains")
    by_domain = _shrunk(domains, F.col("suffix_mean")).select("domain", mean.alias("domain_mean"))
    hosts = written(hosts.join(by_domain, "domain"), "host-priors")
    return _shrunk(hosts, F.col("domain_mean")).select("host", "known", "bad", "alpha", "beta")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], *, url: str = "url", bad: Column | None = None,
               limit: float = 0.5, deviations: float = 1.0) -> DataFrame:
    """Give every page a verdict, ``allow`` or ``block``.

    ``bad`` is the known outcome of a page as a boolean, null where unknown; without it, the
    pages that a rule decides are the known ones.  Returns one row per page row: ``page`` (a
    struct of its columns), ``host``, ``path``, ``rule`` (null if none fits), ``verdict``,
    ``bad_share`` (posterior mean of its host) and ``bad_share_low`` (that many standard
    deviations below).

    Each of repeated rows gets its verdict and counts as a page of its host; addresses may be of any length.
    Null addresses and those without ``://`` have an empty host, which is judged like any
    other.  With no known outcome at all, pages without a rule are allowed.
    """
    host, path = host_and_path(pages[url])
    rows = pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("page"), host.alias("host"),
                        path.alias("path"), *([bad.alias("bad")] if bad is not None else []))
    rows = rows.withColumn("found", longest_rule(rules, F.col("host"), F.col("path")))
    if bad is None:
        rows = rows.withColumn("bad", F.col("found.verdict") == "block")
    hosts = rows.groupBy("host").agg(F.count("bad").alias("known"), F.count_if("bad").alias("bad"))
    total = F.col("alpha") + F.col("beta")
    share = F.col("alpha") / total
    standing = host_reputation(hosts).select(
        "host", share.alias("bad_share"),
        (share - deviations * F.sqrt(share * (1 - share) / (total + 1))).alias("bad_share_low"))
    rows = rows.join(counted(written(standing, "standing")), "host", "left")
    judged = F.when(F.col("bad_share_low") > limit, "block").otherwise("allow")
    return rows.select("page", "host", "path", F.col("found.rule").alias("rule"),
                       F.coalesce("found.verdict", judged).alias("verdict"), "bad_share", "bad_share_low")
