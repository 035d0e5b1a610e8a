import random

import numpy as np
import pytest

from barloom.llm import queries, recipe
from barloom.llm.url_filter import filter_urls, compute_host_scores, create_rule_table
from barloom.sources.literals import literal_frame
from tests.builders import sorted_tuples
from tests.llm.corpora import with_colliding_columns


def _pages(spark, pages: list[tuple]):
    rows = [
        {"page_id": page_id, "url": url, "html": html}
        for page_id, (url, html) in enumerate(pages)
    ]
    return literal_frame(spark, "page_id bigint, url string, html string", rows)


def _personalized_page_rank(
    adjacency: np.ndarray, seeds: np.ndarray, damping: float
) -> np.ndarray:
    """Compute personalized PageRank by dense power iteration, redistributing dangling nodes' rank to the seeds."""
    seeds = seeds / seeds.sum()
    out_degrees = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), seeds
    )
    ranks = seeds
    for _ in range(200):
        ranks = (1 - damping) * seeds + damping * ranks @ transition_matrix
    return ranks


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/a?x=/y#z": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/en/b": ("example.com", "/en/b", "example.com/en/", "block"),
        "http://example.com/EN/b": ("example.com", "/EN/b", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "ftp://a.net/es/http://b.com/": (
            "a.net",
            "/es/http://b.com/",
            "net/es/",
            "block",
        ),
        "http://bare.com?next=/": ("bare.com", "", None, "allow"),
        "http://É.org:80#/": ("É.org:80", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_colliding_columns(
        _pages(spark, [(url, None) for url in expected])
    ).selectExpr("*", "1 AS host", "2 AS rule")
    verdicts_df = filter_urls(
        pages_df.union(pages_df), create_rule_table(spark, recipe.URL_RULES * 2)
    )
    actual = sorted_tuples(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    assert (
        actual[::2]
        == actual[1::2]
        == [(page_id, *row) for page_id, row in enumerate(expected.values())]
    )


def test_trust_propagates_forward_and_distrust_backward(spark):
    # These hosts are fictional.
    pages = [
        ("http://spam.test/", '<a href="http://victim.test/">x</a>'),
        ("http://farm.test/", "<A class=x HREF='//SPAM.test/buy'>x</A>" * 3000),
        ("http://feeder.test/", "<a href=https://farm.test>x</a>"),
        (
            "http://good.test/",
            '<a\nhref="http://friend.test/">x</a><a href="http://good.test/">x</a>',
        ),
        ("http://friend.test/", '<a href="/spam.test">x</a>'),
        (
            "http://victim.test/",
            '<img src="http://spam.test/"><a data-href="http://spam.test/">x</a>',
        ),
        *((f"http://bystander{i}.test/", "") for i in range(6)),
    ]
    rules_df = create_rule_table(
        spark,
        [("allow", "good.test/"), ("block", "spam.test/"), ("allow", "spam.test/")],
    )
    verdicts = filter_urls(_pages(spark, pages), rules_df).collect()
    assert {row.host for row in verdicts if row.verdict == "block"} == {
        "spam.test",
        "farm.test",
        "feeder.test",
    }
    assert {row.host for row in verdicts if row.trust > 0} == {
        "good.test",
        "friend.test",
    }


def test_distrust_propagates_along_chain_despite_many_isolated_seeds(spark):
    # These hosts are fictional.
    url_expr = "concat('http://h', id, if(id < 2000, '.spam.test/', '.test/')) AS url"
    html_expr = "CASE id WHEN 9998 THEN '<a href=//h0.spam.test>' WHEN 9999 THEN '<a href=//h9998.test>' END AS html"
    pages_df = spark.range(10_000).selectExpr("id AS page_id", url_expr, html_expr)
    last_page = (
        filter_urls(pages_df, create_rule_table(spark, [("block", "spam.test/")]))
        .filter("page_id = 9999")
        .first()
    )
    assert last_page.verdict == "block"
    assert last_page.distrust == pytest.approx(
        10_000 * 0.85**2 / (2000 + 0.85 + 0.85**2), abs=1e-3
    )


def test_scores_match_dense_personalized_page_rank_with_hub_and_cycles(spark):
    rng = random.Random(0)
    num_hosts = 40
    damping = 0.3
    edges = {tuple(rng.sample(range(30), 2)) for _ in range(50)} | {
        (0, dst) for dst in range(1, 35)
    }
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    trust_seeds, distrust_seeds = (
        np.array([rng.choice([0, 0, 0.5, 1.0]) for _ in range(num_hosts)])
        for _ in range(2)
    )
    links_df = literal_frame(
        spark,
        "host int, target int",
        [{"host": src, "target": dst} for src, dst in edges],
    )
    seeds = [
        {"host": host, "trust": trust_seeds[host], "distrust": distrust_seeds[host]}
        for host in range(num_hosts)
    ]
    scores_df = compute_host_scores(
        links_df,
        literal_frame(spark, "host int, trust double, distrust double", seeds),
        damping,
    )
    _, trust, distrust = (
        np.array(sorted_tuples(scores_df, "host", "trust", "distrust")).T / num_hosts
    )
    assert (
        np.abs(trust - _personalized_page_rank(adjacency, trust_seeds, damping)).sum()
        < 1e-3
    )
    assert (
        np.abs(
            distrust - _personalized_page_rank(adjacency.T, distrust_seeds, damping)
        ).sum()
        < 1e-3
    )


@pytest.mark.parametrize(
    "pages", [[], [("http://a.test/", '<a href="http://b.test/">b</a>')]]
)
def test_allows_all_pages_without_rules(spark, pages):
    assert sorted_tuples(
        filter_urls(_pages(spark, pages), create_rule_table(spark, [])), "verdict"
    ) == [("allow",)] * len(pages)


def test_every_sample_page_gets_a_verdict(spark, market_dir):
    verdicts_df = queries.url_filter(spark, market_dir)
    assert sorted_tuples(verdicts_df, "page_id") == sorted_tuples(
        recipe.read_table(spark, market_dir, "pages"), "page_id"
    )
    assert set(
        sorted_tuples(verdicts_df.filter("rule IS NOT NULL"), "verdict", "rule")
    ) <= set(recipe.URL_RULES)
