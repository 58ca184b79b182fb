"""Filter page addresses by rules, and by the reputation of their hosts.

The share of bad pages of a host is estimated from labelled pages by empirical
Bayes: each suffix is shrunk towards all pages, each registered domain towards
its suffix, and each host towards its domain, through beta priors whose
strengths are fitted to how much groups of a level differ.  A host without
labelled pages is judged by what its domain, else its suffix, else all pages say
about a new host.  A page without a rule is blocked if even the lower bound of
its host's bad share is over the limit.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.scratch import saved

#: (host and path prefix, verdict)
RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]
LIMIT = 0.5
# Standard deviations between the mean and the bound.
CAUTION = 1.645

# Labels under which the registries of many countries sell names, as in ``co.uk``.
CATEGORIES = ["ac", "co", "com", "edu", "go", "gob", "gov", "mil", "ne", "net", "or", "org"]
_SUFFIX = rf"(?:(?:{'|'.join(CATEGORIES)})\.[a-z]{{2}}|[^.]*)$"

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The host, A-Z lower-cased; '' for null and for addresses without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """The path up to ``?`` or ``#``; '' for null and for addresses without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null without one."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, rest = rule.partition("/")
        here = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        fits = F.when(here, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def _with_parents(hosts: DataFrame) -> DataFrame:
    """Adds the suffix of ``host`` under which names are sold, and the registered domain: the suffix and the label before it."""
    return (hosts.withColumn("domain", F.regexp_extract("host", rf"(?:[^.]+\.)?{_SUFFIX}", 0))
            .withColumn("suffix", F.regexp_extract("host", rf"(?:^|\.)({_SUFFIX})", 1)))


def reputations(outcomes: DataFrame) -> dict[str, DataFrame]:
    """What is known of the bad share of hosts, as beta distributions ``a``, ``b``.

    ``host`` holds the posterior of each labelled host; ``domain``, ``suffix``
    and ``all`` (one row) hold the prior of a further host below them.
    ``outcomes`` has one row per labelled page: ``host`` and ``bad`` (0 or 1).
    """
    counts = saved(_with_parents(outcomes.groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("k"))), "labelled-hosts")
    sums = [F.coalesce(F.sum(c), F.lit(0)) for c in ("k", "n")]
    total = counts.agg((sums[0] + 0.5).alias("a"), (sums[1] - sums[0] + 0.5).alias("b"))
    size = F.col("a") + F.col("b")
    found = {"all": total}
    known = counts.select("suffix").distinct().crossJoin(F.broadcast(total.select((F.col("a") / size).alias("share"))))
    parent = "suffix"
    for name in ("suffix", "domain", "host"):
        groups = counts.groupBy(*dict.fromkeys([name, parent])).agg(F.sum("n").alias("n"), F.sum("k").alias("k")).join(known, parent)
        # Variance between groups beyond that of the draws; a large strength means that groups agree.
        spread = F.sum(F.pow(F.col("k") - F.col("n") * F.col("share"), 2) - F.col("n") * F.col("share") * (1 - F.col("share")))
        draws = F.sum(F.col("n") * (F.col("n") - 1) * F.col("share") * (1 - F.col("share")))
        alike = F.least(F.greatest(spread / F.greatest(draws, F.lit(1e-9)), F.lit(0.001)), F.lit(0.9))
        strength = F.broadcast(groups.agg(F.coalesce(1 / alike - 1, F.lit(1.0)).alias("strength")))
        posterior = saved(groups.crossJoin(strength).select(
            name, (F.col("k") + F.col("strength") * F.col("share")).alias("a"),
            (F.col("n") - F.col("k") + F.col("strength") * (1 - F.col("share"))).alias("b")), f"{name}-records")
        # A new group below an ancestor has the ancestor's mean; its variance is the ancestor's and that between groups.
        less = F.col("strength") / (F.col("strength") + size + 1)
        found = {above: rows.crossJoin(strength).withColumns({"a": F.col("a") * less, "b": F.col("b") * less}).drop("strength")
                 for above, rows in found.items()}
        found[name] = posterior
        known, parent = posterior.select(name, (F.col("a") / size).alias("share")), name
    return found


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    A rule fits its host and all subdomains if the path starts with the rule's;
    the longest wins.  Pages without a rule follow their host's reputation, whose
    lower bound is in ``bad_at_least``; a host without a labelled page has that of
    a new host of its domain, else of its suffix, else of all pages.  ``outcomes`` holds the labelled pages: ``url`` and ``bad`` (0 or 1;
    other rows are ignored).  Null addresses and those without ``://`` have an empty host and
    path and are judged as one host.  Repeated rows come back each.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).withColumn(
        "fits", matching_rule(F.col("host"), F.col("path"), rules))
    outcomes = outcomes.where("bad in (0, 1)").select(host_of(F.col("url")).alias("host"), "bad")
    size = F.col("a") + F.col("b")
    bound = F.col("a") / size - CAUTION * F.sqrt(F.col("a") * F.col("b") / (size * size * (size + 1)))
    bound = F.greatest(bound, F.lit(0.0))
    found = {name: rows.withColumn(f"by_{name}", bound).drop("a", "b") for name, rows in reputations(outcomes).items()}
    known = (_with_parents(parts.select("host").distinct()).join(found["host"], "host", "left").join(found["domain"], "domain", "left")
             .join(found["suffix"], "suffix", "left").crossJoin(F.broadcast(found["all"]))
             .select("host", F.coalesce("by_host", "by_domain", "by_suffix", "by_all").alias("bad_at_least")))
    by_host = F.when(F.col("bad_at_least") > LIMIT, "block").otherwise("allow")
    return parts.join(known, "host", "left").select(
        "page_id", "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", by_host).alias("verdict"), "bad_at_least")
