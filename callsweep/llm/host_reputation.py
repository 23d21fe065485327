"""URL filtering by empirical-Bayes host reputation, in built-in functions only.

The share of bad pages on a host is drawn from a beta distribution around that of its registered
domain, the domain's around its suffix's, and the suffix's around that of the whole crawl. How
tightly each level follows its parent is estimated from the labelled pages by the method of moments.
A host with few labels thus leans on its relatives, and an unseen one inherits from them. A URL is
blocked when even the lower posterior bound of its host's share is too high.

Labels are summed per host before anything is shuffled, so a huge host is one row.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asin,
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sin,
    split,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from callsweep.operators.joins import join_lookup
from callsweep.sinks.workspace import Workspace

# Common public suffixes of more than one label. Pass the Public Suffix List to cover them all.
MULTI_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.uk",
)

# Words that are typical of gambling, pharmacy, adult and link spam.
SPAM_TERMS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_LEVELS = ("site", "domain", "suffix", "crawl")
_STRENGTH_RANGE = (1.0, 1000.0)
_DEFAULT_STRENGTH = 10.0


class UrlRule(NamedTuple):
    """A hand-made verdict for a host and its subdomains, on the paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case.

    It is empty for a null URL and for one without ``://``.
    """
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a null URL or one without ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def contains_any_term(text: Column, terms: Sequence[str] = SPAM_TERMS) -> Column:
    """A weak page label: whether one of the ``terms`` is a word of the text. Null stays null."""
    alternatives = "|".join(rf"\Q{term}\E" for term in terms) or "(?!)"
    return text.rlike(rf"(?i)\b(?:{alternatives})\b")


@dataclass(frozen=True)
class HostReputation:
    """Label ``counts`` and prior ``strengths`` of sites, domains and suffixes, and the totals."""

    counts: Sequence[DataFrame]
    strengths: Sequence[float]
    totals: Mapping[str, float]
    long_suffixes: Sequence[str]

    @classmethod
    def fit(
        cls, outcomes: DataFrame, long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES
    ) -> "HostReputation":
        """Learn from all ``outcomes``: a ``url``, and whether its page was ``bad``.

        A null outcome is no label, and a repeated row counts each time. URLs without a host form
        one site. With no labels at all, every site is judged to be as likely bad as good.
        """
        workspace = Workspace(outcomes.sparkSession, "reputation")
        labelled = outcomes.select(
            url_host(col("url")).alias("host"), col("bad").cast("boolean").cast("int")
        )
        evidence = _with_host_hierarchy(
            labelled.dropna()
            .groupBy("host")
            .agg(F.count("*").alias("pages"), F.sum("bad").alias("bad")),
            long_suffixes,
        )
        counts, strengths = [], []
        sums = [F.sum(name).cast("double").alias(name) for name in ("pages", "bad")]
        for depth, parent in enumerate(_LEVELS[1:]):
            counts.append(workspace.keep(evidence.groupBy(*_LEVELS[depth:]).agg(*sums)))
            strengths.append(_estimate_prior_strength(counts[-1], parent))
            worth = _effective_page_weight(col("pages"), strengths[-1])
            evidence = counts[-1].withColumns(
                {name: col(name) * worth for name in ("pages", "bad")}
            )
        return cls(
            counts,
            strengths,
            evidence.agg(*sums).fillna(0).first().asDict(),
            long_suffixes,
        )

    def posteriors(self, hosts: DataFrame) -> DataFrame:
        """``alpha`` and ``beta`` of the posterior share of bad pages, for each ``host``.

        A parent's evidence is taken without the child's own part, so no label counts twice.
        """
        joined = _with_host_hierarchy(hosts.select("host"), self.long_suffixes)
        for level, counts in zip(_LEVELS, self.counts):
            lookup = counts.select(level, struct("pages", "bad").alias(f"of_{level}"))
            joined = join_lookup(joined, lookup, [level], "left")

        def count(depth: int, name: str) -> Column:
            if depth == len(self.counts):
                return lit(self.totals[name])
            return coalesce(col(f"of_{_LEVELS[depth]}.{name}"), lit(0.0))

        def of_siblings(depth: int, name: str) -> Column:
            worth = _effective_page_weight(
                count(depth - 1, "pages"), self.strengths[depth - 1]
            )
            return greatest(
                count(depth, name) - worth * count(depth - 1, name), lit(0.0)
            )

        # The crawl's own prior is Jeffreys': one page, half bad.
        mean = lit(0.5)
        strengths = [*self.strengths, 1.0]
        for depth in reversed(range(1, len(_LEVELS))):
            bad = strengths[depth] * mean + of_siblings(depth, "bad")
            mean = bad / (strengths[depth] + of_siblings(depth, "pages"))
        alpha = strengths[0] * mean + count(0, "bad")
        beta = strengths[0] + count(0, "pages") - alpha
        return joined.select("host", alpha.alias("alpha"), beta.alias("beta"))

    def judge(
        self,
        pages: DataFrame,
        rules: Sequence[UrlRule] = (),
        *,
        max_bad_share: float = 0.5,
        credibility: float = 0.95,
    ) -> DataFrame:
        """A ``verdict``, allow or block, for each row of ``pages`` (``page_id`` and ``url``).

        The longest of the fitting ``rules`` decides, the first listed among equals, and is named in
        ``rule``. Otherwise a page is blocked if ``bad_share_bound``, which its host's share of bad
        pages exceeds with the given ``credibility``, lies above ``max_bad_share``. ``host``,
        ``path`` and the posterior mean ``bad_share`` come along; other columns are not read.
        """
        url = col("url")
        parsed = pages.select(
            "page_id", url_host(url).alias("host"), url_path(url).alias("path")
        )
        alpha, beta = col("alpha"), col("beta")
        hosts = Workspace(pages.sparkSession, "host-bounds").keep(
            self.posteriors(parsed.select("host").distinct()).select(
                "host",
                (alpha / (alpha + beta)).alias("bad_share"),
                beta_lower_bound(alpha, beta, credibility).alias("bad_share_bound"),
            )
        )
        by_reputation = when(col("bad_share_bound") > max_bad_share, "block").otherwise(
            "allow"
        )
        return (
            join_lookup(parsed, hosts, ["host"])
            .withColumn("fit", _longest_matching_rule(rules))
            .select(
                "page_id",
                "host",
                "path",
                "fit.rule",
                coalesce("fit.verdict", by_reputation).alias("verdict"),
                "bad_share",
                "bad_share_bound",
            )
        )


def beta_lower_bound(alpha: Column, beta: Column, credibility: float) -> Column:
    """The value that a beta variable exceeds with probability ``credibility``.

    The arcsine of its root is nearly normal, with a spread that does not depend on the mean.
    """
    total = alpha + beta
    centre = least(greatest((alpha - 0.25) / (total - 0.5), lit(0.0)), lit(1.0))
    angle = asin(sqrt(centre)) - NormalDist().inv_cdf(credibility) / (2 * sqrt(total))
    return F.pow(sin(greatest(angle, lit(0.0))), 2)


def _with_host_hierarchy(hosts: DataFrame, long_suffixes: Sequence[str]) -> DataFrame:
    """Add the ``site`` (the host without user, port and final dot) and the levels above it."""
    site = col("site")
    known = split(lit(" ".join(long_suffixes)), " ")
    suffix = substring_index(site, ".", -1)
    domain = substring_index(site, ".", -2)
    for labels in sorted({name.count(".") + 1 for name in long_suffixes}):
        ending = substring_index(site, ".", -labels)
        fits = array_contains(known, ending)
        suffix = when(fits, ending).otherwise(suffix)
        domain = when(fits, substring_index(site, ".", -labels - 1)).otherwise(domain)
    is_address = site.rlike(r"^\[|^[0-9.]+\z")
    return hosts.withColumn(
        "site", regexp_replace("host", r"^.*@|\.?(:\d*)?\z", "")
    ).withColumns(
        {
            "domain": when(is_address, site).otherwise(domain),
            "suffix": when(is_address, "").otherwise(suffix),
            "crawl": lit(""),
        }
    )


def _estimate_prior_strength(children: DataFrame, parent: str) -> float:
    """How many pages a parent's share is worth as a prior, from how much its children differ.

    This is the beta-binomial moment estimate: the spread beyond what sampling alone would give.
    """
    pages, bad = col("pages"), col("bad")
    share = F.sum(bad) / F.sum(pages)
    variance = share * (1 - share)
    freedom = F.count("*") - 1
    spread = F.sum(bad * bad / pages) - F.sum(bad) * share
    most_excess = variance * (
        F.sum(pages) - F.sum(pages * pages) / F.sum(pages) - freedom
    )
    excess, most = (
        children.groupBy(parent)
        .agg((spread - variance * freedom).alias("excess"), most_excess.alias("most"))
        .agg(F.sum("excess"), F.sum("most"))
        .first()
    )
    if (most or 0) < 1:
        return _DEFAULT_STRENGTH
    weakest, strongest = _STRENGTH_RANGE
    return min(max(most / excess - 1, weakest), strongest) if excess > 0 else strongest


def _effective_page_weight(pages: Column, strength: float) -> Column:
    """What one page of a child tells about the parent. Pages of one child are correlated, so even
    a huge host counts for no more than ``strength + 1`` independent ones."""
    return (strength + 1) / (strength + pages)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host = concat(lit("."), "host")
    path = col("path")
    fitting = (
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return coalesce(*fitting, lit(None).cast("struct<rule: string, verdict: string>"))
