"""Tests for host reputation and URL rules. All hosts are fictitious."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from callsweep.llm.host_reputation import (
    HostReputation,
    beta_lower_bound,
    contains_any_term,
)
from callsweep.llm.queries import URL_RULES, host_reputation_verdicts
from callsweep.operators.frames import create_local_df
from tests.llm.corpus import (
    assert_native_plan,
    make_documents_df,
    make_df,
    load_fixture_rows,
)
from tests.support import get_fixture_dir, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("only_native_steps")


def fit_reputation(spark, page_counts):
    """Fit a reputation model from a mapping of host to (bad, good) page counts."""
    labeled_urls = [
        (f"http://{host}/", is_bad)
        for host, (bad_count, good_count) in page_counts.items()
        for is_bad in [True] * bad_count + [False] * good_count + [None]
    ]
    return HostReputation.fit(make_df(spark, labeled_urls, "url string, bad boolean"))


def judged(spark, reputation, urls, rules=()):
    verdicts_df = reputation.judge(
        make_df(spark, enumerate(urls), "page_id bigint, url string"), rules
    )
    assert_native_plan(verdicts_df)
    return sorted(verdicts_df.collect())


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.ORG/es/x?q": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#f": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://com/de/\n://b/": ("com", "/de/\n://b/", "com/de/", "block"),
        "http://É.com/DE/": ("É.com", "/DE/", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        f"http://{'a.' * 20_000}com/fr/": (
            f"{'a.' * 20_000}com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        None: ("", "", None, "allow"),
    }
    verdicts = judged(spark, fit_reputation(spark, {}), cases, URL_RULES)
    assert [row[1:5] for row in verdicts] == list(cases.values())
    assert judged(spark, fit_reputation(spark, {}), []) == []


def test_hosts_with_few_pages_shrink_toward_parent_domain(spark, as_if_large):
    page_counts = {f"{n}.farm.co.uk": (19, 1) for n in range(12)}
    page_counts |= {
        f"{n}.shop{shop}.co.uk": (n, 30) for n in range(3) for shop in range(8)
    }
    page_counts |= {"honest.farm.co.uk": (0, 300), "once.shop0.co.uk": (1, 0)}
    expected_by_host = {
        "unseen.farm.co.uk": "block",
        "user@0.FARM.co.uk.:8080": "block",
        "honest.farm.co.uk": "allow",
        "once.shop0.co.uk": "allow",
        "unseen.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    urls = [f"https://{host}/" for host in expected_by_host]
    reputation = fit_reputation(spark, page_counts)
    pages_df = make_df(spark, enumerate(urls), "page_id bigint, url string")
    verdicts_df = reputation.judge(pages_df, credibility=0.8)
    assert [row.verdict for row in sorted(verdicts_df.collect())] == list(
        expected_by_host.values()
    )


def test_fitted_prior_gives_lower_error_than_raw_rates(spark):
    rng = np.random.default_rng(1)
    true_rates = rng.beta(6, 14, size=600)
    bad_counts = rng.binomial(15, true_rates)
    reputation = fit_reputation(
        spark,
        {f"{n}.one.test": (count, 15 - count) for n, count in enumerate(bad_counts)},
    )
    assert reputation.strengths[0] == pytest.approx(20, rel=0.3)
    verdicts = judged(spark, reputation, [f"http://{n}.one.test" for n in range(600)])
    smoothed_rates = np.array([row.bad_share for row in verdicts])
    prior_strength = reputation.strengths[0]
    expected = (bad_counts + prior_strength * bad_counts.mean() / 15) / (
        15 + prior_strength
    )
    assert smoothed_rates == pytest.approx(expected, abs=0.002)
    assert (
        np.square(smoothed_rates - true_rates).mean()
        < 0.6 * np.square(bad_counts / 15 - true_rates).mean()
    )


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [
        (0.1, 5.0),
        (2.0, 2.0),
        (3.0, 20.0),
        (9.0, 1.0),
        (40.0, 30.0),
        (500.0, 2.0),
    ]
    df = create_local_df(spark, shapes, "alpha double, beta double")
    for alpha, beta, bound in df.select(
        "*", beta_lower_bound(df.alpha, df.beta, 0.95)
    ).collect():
        quantile = np.quantile(
            np.random.default_rng(1).beta(alpha, beta, 100_000), 0.05
        )
        assert bound == pytest.approx(quantile, abs=0.02)


def test_terms_match_whole_words_only(spark):
    docs_df = make_documents_df(spark, ["CASINO-win", "alphabets", "", None])
    flags = collect_sorted_rows(
        docs_df.select("doc_id", contains_any_term(col("text")))
    )
    assert [flag for _, flag in flags] == [True, False, False, None]


def test_reputation_blocks_only_spam_hosts_in_fixture_pages(spark):
    rows = host_reputation_verdicts(spark, get_fixture_dir("sf0.1")).collect()
    assert len(rows) == len(load_fixture_rows("sf0.1", "pages"))
    blocked_hosts = {
        row.host for row in rows if row.rule is None and row.verdict == "block"
    }
    assert any("casino" in host for host in blocked_hosts) and all(
        "-" in host for host in blocked_hosts
    )
