"""Tests for URL filtering. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clearway.llm import queries
from clearway.llm.link_graph import extract_host_links, personalised_pagerank
from clearway.llm.url_filter import ALLOW, BLOCK, UrlFilter, UrlRule
from clearway.llm.workspace import Workspace
from tests.llm.support import CONFLICTING_COLUMNS, assert_conflicting_columns_preserved


def pages(spark, rows):
    indexed_rows = [(page_id, *row) for page_id, row in enumerate(rows)]
    return spark.createDataFrame(indexed_rows, "page_id long, url string, html string")


def site(host, *targets):
    return f"https://{host}/", "".join(
        f'<a href="https://{target}/x">.</a>' for target in targets
    )


def test_query_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "ftp://M.Example.org/en/12?x#y": (
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", ALLOW),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "https://example.org?/es/": ("example.org", "", None, ALLOW),
        "http://a.com/de/x://b.org/": ("a.com", "/de/x://b.org/", "com/de/", BLOCK),
        "http://casino-x.com/fr/": ("casino-x.com", "/fr/", "com/fr/", ALLOW),
        "http://casino-x.com/en/": ("casino-x.com", "/en/", None, BLOCK),
        "http://occasinon.net/\n": ("occasinon.net", "/\n", None, ALLOW),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    verdicts_df = queries.url_verdicts(pages(spark, [(url, None) for url in expected]))
    assert [row[1:5] for row in verdicts_df.orderBy("page_id").collect()] == list(
        expected.values()
    )


def test_distrust_propagates_backward_and_trust_forward(spark):
    graph = [
        site("seed.edu", "news.net"),
        site("news.net", "bad.biz"),
        site("farm.net", "bad.biz"),
        site("feeder.net", "farm.net"),
        site("bad.biz", "victim.net"),
        site("victim.net"),
        site("alone.net"),
    ]
    url_filter = UrlFilter(
        [UrlRule(ALLOW, "edu"), UrlRule(BLOCK, "bad.biz")], n_steps=4
    )
    rows = url_filter.judge_pages(pages(spark, graph)).collect()
    blocked_hosts = {row.host for row in rows if row.verdict == BLOCK}
    assert blocked_hosts == {"bad.biz", "farm.net", "feeder.net"}


def test_link_farms_are_blocked_with_same_distrust_regardless_of_size(spark):
    graph = []
    for size in (1, 13, 1000):
        for i in range(size):
            farm = f"farm.{size}.{i}.net"
            graph += [
                site(farm, f"{size}.bad.biz"),
                site(f"feeder.{size}.{i}.net", farm),
            ]
    verdicts_df = UrlFilter([UrlRule(BLOCK, "bad.biz")], n_steps=3).judge_pages(
        pages(spark, graph)
    )
    assert {
        (row.host.split(".")[0], row.verdict, row.distrust)
        for row in verdicts_df.collect()
    } == {
        ("farm", BLOCK, 0.1275),
        ("feeder", BLOCK, 0.108375),
    }


def test_blocks_hosts_linking_to_blocked_hub_but_not_to_trusted_hub(spark):
    spam = [site("hub.net", "bad.biz"), site("feeder.net", "farm0.net")]
    spam += [site(f"farm{i}.net", "hub.net") for i in range(1000)]
    benign = [
        site("hub.edu", "bad.biz"),
        *(site(f"reader{i}.net", "hub.edu") for i in range(1000)),
    ]
    url_filter = UrlFilter(
        [UrlRule(ALLOW, "edu"), UrlRule(BLOCK, "bad.biz")], n_steps=3
    )
    rows = (
        url_filter.judge_pages(pages(spark, spam + benign)).orderBy("page_id").collect()
    )
    assert [row.verdict for row in rows] == [BLOCK] * len(spam) + [ALLOW] * len(benign)


def test_listed_hosts_are_seeds_that_keep_their_verdict(spark):
    entries = [
        ("BAD.biz", BLOCK),
        ("bad.biz", BLOCK),
        ("bad.biz", ALLOW),
        ("watch.net", ALLOW),
    ]
    entries += [
        ("lapsed.edu", BLOCK),
        (None, BLOCK),
        ("", BLOCK),
        ("alone.net", "unsure"),
    ]
    graph = [site(host, "bad.biz") for host in ("farm.net", "watch.net")] + [
        (None, None)
    ]
    graph += map(site, ("bad.biz", "www.bad.biz", "lapsed.edu", "alone.net"))
    verdicts_df = UrlFilter([UrlRule(ALLOW, "edu")], n_steps=2).judge_pages(
        pages(spark, graph),
        spark.createDataFrame(entries, "host string, verdict string"),
    )
    assert {
        row.host: (row.verdict, row.rule, row.distrust) for row in verdicts_df.collect()
    } == {
        "bad.biz": (BLOCK, None, 0.3),
        "farm.net": (BLOCK, None, 0.1275),
        "watch.net": (ALLOW, None, 0.1275),
        "lapsed.edu": (ALLOW, "edu/", 0.15),
        **dict.fromkeys(["www.bad.biz", "alone.net", ""], (ALLOW, None, 0.0)),
    }


def test_pagerank_scores_match_power_iteration(spark):
    rng = random.Random(1)
    edges = {(rng.randrange(25), rng.randrange(30)) for _ in range(80)}
    edges |= {(0, target) for target in range(30)}
    matrix = np.zeros((30, 30))
    matrix[tuple(zip(*edges))] = 1
    matrix /= np.maximum(matrix.sum(axis=1, keepdims=True), 1)
    expected = restart = 0.15 * (np.arange(30) < 2)
    for _ in range(7):
        expected = restart + 0.85 * expected @ matrix
    links_df = spark.createDataFrame(edges, "source int, target int").withColumn(
        "walk", lit(1)
    )
    seeds_df = spark.createDataFrame([(1, 0), (1, 1)], "walk int, host int")
    with Workspace() as workspace:
        scores = (
            personalised_pagerank(links_df, seeds_df, 0.85, 7, workspace)
            .orderBy("host")
            .collect()
        )
    assert [row.score for row in scores] == pytest.approx(expected)


def test_extracts_links_only_from_anchors_to_other_hosts(spark):
    html = (
        "<p>"
        + "text " * 200_000
        + "<a href='/local'><a href=//a.net/self><link href='//css.net'>"
        "<A class=x HREF = 'HTTP://B.net?q'><a href=//c.net><a href=//c.net><a data-href='//d.net'>"
    )
    links_df = extract_host_links(
        pages(spark, [("http://a.net/", html), (None, html), ("http://e.net", None)])
    )
    assert sorted(links_df.collect()) == [("a.net", "b.net"), ("a.net", "c.net")]


def test_handles_duplicate_pages_conflicting_columns_and_empty_input(spark):
    url_filter = UrlFilter(n_steps=1)
    duplicates_df = pages(spark, [site("a.net", "b.net")] * 2)
    extra_columns = {
        name: lit(value)
        for name, value in {**CONFLICTING_COLUMNS, "host": "old"}.items()
    }
    verdicts_df = url_filter.judge_pages(duplicates_df.withColumns(extra_columns))
    assert verdicts_df.select("host", "verdict").collect() == [("a.net", ALLOW)] * 2
    assert_conflicting_columns_preserved(verdicts_df)
    assert url_filter.judge_pages(pages(spark, [])).count() == 0
