"""URL filters: fixed rules, and a host's reputation where no rule fits.

A host's reputation is the share of bad pages among its labelled ones.  Few labels say
little, so the share is drawn towards that of the registered domain, which is drawn towards
that of the suffix, and that towards the share of all pages.  How strongly is estimated from the data at
each level (beta-binomial priors).  A page is blocked only if the lower bound that the posterior gives for its
host's share is high.  Everything is DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schedkit.session import materialize
from schedkit.sources.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Points on either side of a posterior's peak at which its density is summed.
_POINTS = 400

# Second-level labels under which country domains are registered, as in example.co.uk.
_REGISTRY_LABELS = ["ac", "co", "com", "edu", "gov", "net", "org"]


class Rule(NamedTuple):
    """Allows or blocks a host with all its subdomains, below a path."""
    verdict: str
    host: str
    path: str


SITE_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, ASCII letters in lower
    case; empty for a null url or one without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``, with its first slash."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, null if none does."""
    texts, verdicts = [F.lit(None).cast("string")], [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: len(r.host + r.path), reverse=True):
        fits = (((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path))
        texts.insert(-1, F.when(fits, rule.host + rule.path))
        verdicts.insert(-1, F.when(fits, rule.verdict))
    return F.coalesce(*texts), F.coalesce(*verdicts)


def registered_domain(host: Column) -> Column:
    """The part of a host that is registered as one, without port; an address is its own."""
    name = F.regexp_replace(host, r"^[^@]*@|:[0-9]*$", "")
    labels = F.split(name, r"\.")
    last = F.element_at(labels, -1)
    country = (F.length(last) == 2) & F.get(labels, F.size(labels) - 2).isin(_REGISTRY_LABELS)
    length = F.least(F.when(country, 3).otherwise(2), F.size(labels))
    return (F.when(last.rlike("^[0-9]+$") | name.startswith("["), name)
            .otherwise(F.array_join(F.slice(labels, -length, length), ".")))


def _strength(groups: DataFrame) -> float:
    """How many labels the prior is worth, from how much more the shares of the groups
    (labelled, bad, prior) stray from their priors than chance explains."""
    chance = F.col("prior") * (1 - F.col("prior"))
    strayed = F.col("labelled") * (F.col("bad") / F.col("labelled") - F.col("prior")) ** 2
    excess, most = groups.filter("labelled > 0").agg(
        F.sum(strayed - chance), F.sum(chance * (F.col("labelled") - 1))).first()
    alike = min(max(excess / most, 1e-4), 0.99) if most else 0.5
    return (1 - alike) / alike


def chance_above(share: float, bad: Column, good: Column) -> Column:
    """Probability that a beta distribution with the parameters ``bad`` and ``good`` exceeds ``share``.

    Summed over points that are even in the log-odds, eight standard deviations to either side of the peak: there the
    density is smooth, also where a parameter is far below one.
    """
    peak, width = F.log(bad / good), F.sqrt(1 / bad + 1 / bad ** 2 + 1 / good + 1 / good ** 2)

    def log_density(odds: Column) -> Column:
        rest = F.log1p(F.exp(-F.abs(odds)))
        return -bad * (F.greatest(-odds, F.lit(0.0)) + rest) - good * (F.greatest(odds, F.lit(0.0)) + rest)

    def add(total: Column, step: Column) -> Column:
        odds = peak + width * step * (8 / _POINTS)
        weight = F.exp(log_density(odds) - log_density(peak))
        return F.struct((total["all"] + weight).alias("all"), (total["above"] + F.when(
            odds > math.log(share / (1 - share)), weight).otherwise(0.0)).alias("above"))

    nothing = F.struct(F.lit(0.0).alias("all"), F.lit(0.0).alias("above"))
    return F.aggregate(F.sequence(F.lit(-_POINTS), F.lit(_POINTS)), nothing, add, lambda total: total["above"] / total["all"])


def host_reputation(pages: DataFrame, most_bad: float = 0.5) -> DataFrame:
    """(host, bad_share, chance_bad) for every host of ``pages`` (host, bad).

    ``bad`` is true, false or null for a page without a label; hosts without any get the share
    of their domain, suffix or of all pages.  ``chance_bad`` is how probable it is, by what the labels and
    priors tell, that more than ``most_bad`` of the host's pages are bad.  Without labels all shares are one half.
    """
    counts = [F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")]
    hosts = materialize(
        pages.groupBy("host").agg(F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
        .withColumn("domain", registered_domain(F.col("host")))
        .withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.?", "")), "hosts")
    domains = materialize(hosts.groupBy("domain", "suffix").agg(*counts), "domains")
    suffixes = materialize(domains.groupBy("suffix").agg(*counts), "suffixes")
    labelled, bad = suffixes.agg(F.coalesce(F.sum("labelled"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()

    def shrunk(groups: DataFrame, name: str) -> DataFrame:
        """Groups with the share that their labels and prior give together, and its weight.

        A prior is worth no more than what is known about the larger group it comes from, so a host of
        a suffix without labels stays uncertain, however alike hosts are elsewhere.
        """
        groups = materialize(groups, name)
        strength = F.lit(_strength(groups))
        weight = strength * F.col("known") / (strength + F.col("known"))
        size = F.col("labelled") + weight
        return groups.withColumns({"share": (F.col("bad") + weight * F.col("prior")) / size, "size": size})

    prior = [F.col("share").alias("prior"), F.col("size").alias("known")]
    of_suffix = shrunk(suffixes.withColumns({"prior": F.lit((bad + 1) / (labelled + 2)), "known": F.lit(labelled + 2.0)}),
                       "suffix-priors")
    of_domain = shrunk(domains.join(of_suffix.select("suffix", *prior), "suffix"), "domain-priors")
    of_host = shrunk(hosts.join(of_domain.select("domain", *prior), "domain"), "host-priors")
    share = F.col("share")
    chance = chance_above(most_bad, share * F.col("size"), (1 - share) * F.col("size"))
    return of_host.select("host", share.alias("bad_share"), chance.alias("chance_bad"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], most_bad: float = 0.5, certainty: float = 0.95) -> DataFrame:
    """``pages`` (any columns, one of them ``url``) with host, path, rule and verdict.

    The longest fitting rule decides.  Reputation is learned from the pages that a rule fits: those it blocks are
    bad, those it allows good; other pages say nothing.  Pages that no rule fits are blocked if their host's
    bad share exceeds ``most_bad`` with a probability of at least ``certainty``, else allowed.  A null url or one without ``://`` has an empty host, which
    has a reputation like any other.  Columns with the four names are replaced; repeated rows stay.
    """
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    text, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    split = (pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("page"),
                          url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
             .select("*", text.alias("rule"), verdict.alias("verdict")))
    reputation = materialize(
        host_reputation(split.select("host", (F.col("verdict") == "block").alias("bad")), most_bad), "reputation")
    judged = split.join(reputation.select("host", (F.col("chance_bad") >= certainty).alias("host_is_bad")), "host")
    return judged.select("page.*", "host", "path", "rule", F.coalesce(
        "verdict", F.when(F.col("host_is_bad"), "block").otherwise("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each url of the ``pages`` table is allowed or blocked, and by which rule."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES).drop("url")
