"""Judge URLs by fixed rules and by the reputation of their host.

A host's share of bad pages is estimated from labelled outcomes and shrunk, by
beta-binomial priors, towards its registered domain, the domain towards its
suffix and the suffix towards all pages.  How strongly each level is shrunk
comes from how much its members differ (empirical Bayes).  A host is blocked
only when even the lower bound of its share is high, so few outcomes never
condemn a host.  A host without outcomes has the reputation of its domain, or
else of its suffix or of all pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEVELS = ("host", "domain", "suffix")
DEVIATIONS = 1.645  # the bound leaves 5 percent of the posterior below it
MAX_BAD = 0.3
# Suffixes of two labels under which anybody can register a name.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "org.au", "co.jp", "co.nz", "co.za", "com.br", "com.mx", "com.cn", "co.in", "co.kr")


class Rule(NamedTuple):
    """Applies to a host and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """From the first :// to the next /, ? or #, with A-Z in lower case; empty without ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _parents(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host, whatever its port; a numeric address is its own domain, without a suffix."""
    host = F.regexp_replace(host, ":[0-9]*$", "")
    numeric = host.rlike(r"^[0-9]+(\.[0-9]+){3}$")
    labels = F.split(host, r"\.")
    last_two = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), F.lit(2)), ".")
    long = last_two.isin(*LONG_SUFFIXES)
    last_three = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 2, F.lit(1)), F.lit(3)), ".")
    domain = F.when(numeric, host).when(long, last_three).otherwise(last_two)
    return domain, F.when(numeric, "").when(long, last_two).otherwise(F.element_at(labels, -1))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, n, bad, share, bound) from rows of (host, bad) with bad 0 or 1.

    ``share`` is the posterior mean of a host's share of bad pages and
    ``bound`` its lower bound.  Rows with a null outcome only name a host; one
    with no other rows is judged by its domain, its suffix and all pages.  Both
    are null when there are no outcomes at all.
    """
    domain, suffix = _parents(F.col("host"))
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n_host"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad_host"))
    hosts = hosts.withColumns({"domain": domain, "suffix": suffix})
    whole = hosts.agg(F.sum("bad_host"), F.sum("n_host")).first()
    mean = (whole[0] or 0) / max(whole[1] or 0, 1)
    strength = {"host": _prior_strength(hosts, "n_host", "bad_host", mean)}
    domains = hosts.groupBy("domain", "suffix").agg(*_evidence("host", "domain", strength["host"]))
    strength["domain"] = _prior_strength(domains, "n_domain", "bad_domain", mean)
    suffixes = domains.groupBy("suffix").agg(*_evidence("domain", "suffix", strength["domain"]))
    strength["suffix"] = _prior_strength(suffixes, "n_suffix", "bad_suffix", mean)

    share = F.lit(float(mean) if whole[1] else None).cast("double")
    variance = F.lit(0.0)
    rows = hosts.join(domains.drop("suffix"), "domain").join(suffixes, "suffix")
    for level in reversed(LEVELS):
        weight, n = strength[level], F.col(f"n_{level}")
        share = (F.col(f"bad_{level}") + weight * share) / (n + weight)
        variance = share * (1 - share) / (n + weight + 1) + (weight / (n + weight)) ** 2 * variance
    rows = rows.select("host", F.col("n_host").alias("n"), F.col("bad_host").alias("bad"), share.alias("share"), variance.alias("variance"))
    return rows.withColumn("bound", F.when(F.col("share").isNotNull(), F.greatest(F.col("share") - DEVIATIONS * F.sqrt("variance"), F.lit(0.0)))).drop("variance")


def _evidence(level: str, parent: str, weight: float) -> tuple[Column, Column]:
    """Outcomes that count for a parent: the more one member has, the less each says about the others."""
    n, bad = F.col(f"n_{level}"), F.col(f"bad_{level}")
    each = (weight + 1) / (n + weight)
    return F.sum(n * each).alias(f"n_{parent}"), F.sum(bad * each).alias(f"bad_{parent}")


def _prior_strength(rows: DataFrame, n: str, bad: str, mean: float) -> float:
    """Outcomes that the prior of a level counts for, by the method of moments."""
    rows, n, share = rows.where(F.col(n) > 0), F.col(n), F.col(bad) / F.col(n)
    got = rows.agg(F.count("*").alias("k"), F.sum(n).alias("n"), F.sum(n * n).alias("nn"), F.sum(n * (share - mean) ** 2).alias("spread")).first()
    if not got.k or got.k < 2 or not 0 < mean < 1:
        return 10.0
    usual = mean * (1 - mean)
    between = (got.spread - (got.k - 1) * usual) / max(got.n - got.nn / got.n, 1e-9)  # variance of true shares
    return float(min(max(usual / between - 1, 1.0), 1000.0)) if between > 0 else 1000.0


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = RULES, max_bad: float = MAX_BAD) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_share) for every page.

    The longest rule that fits decides.  Without one, a page is blocked when
    the lower bound of its host's share of bad pages exceeds ``max_bad``; hosts
    without outcomes are judged by their domain and suffix.  A null URL, or one
    without ://, has an empty host and path.  Repeated rows are judged each by
    itself.
    """
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    fits = F.lit(None).cast("int")
    ordered = sorted(rules, key=lambda r: (len(r.name), len(r.host), r.verdict))
    for i, rule in enumerate(ordered):  # a later, longer rule goes before the earlier ones
        host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        fits = F.when(host & F.col("path").startswith(rule.path), i).otherwise(fits)
    names, verdicts = (F.array(*map(F.lit, x)) for x in ([r.name for r in ordered], [r.verdict for r in ordered]))
    named = rows.select("host", F.lit(None).cast("int").alias("bad"))
    known = host_reputation(outcomes.select("host", "bad").union(named)).select("host", "share", "bound")
    rows = rows.withColumn("fits", fits).join(known, "host", "left")
    return rows.select(
        "page_id",
        "host",
        "path",
        F.get(names, F.col("fits")).alias("rule"),
        F.coalesce(F.get(verdicts, F.col("fits")), F.when(F.col("bound") > max_bad, "block").otherwise("allow")).alias("verdict"),
        F.col("share").alias("bad_share"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all pages; a page's outcome is the quality label of the document that its path names."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    number = F.regexp_extract(url_path(F.col("url")), r"^/[a-z]+/([0-9]{1,18})", 1)
    named = pages.select(url_host(F.col("url")).alias("host"), number.try_cast("long").alias("doc_id"))
    outcomes = named.join(labels, "doc_id").select("host", (1 - F.col("quality")).alias("bad"))
    return judge_urls(pages, outcomes)
