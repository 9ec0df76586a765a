"""All hosts and links in these tests are synthetic."""

import random
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hearthbook.llm.queries import URL_RULES, url_verdicts
from hearthbook.llm.url_filter import (
    PropagationConfig,
    build_host_graph,
    compute_host_reputation,
    judge_urls,
)
from hearthbook.toolkit.frames import create_local_df
from tests.support import assert_same_rows, collect_rows, read_table_rows


def pages(spark, rows):
    schema = "page_id bigint, url string, html string, host string, verdict string"
    return create_local_df(spark, [(*row, "clash", "clash") for row in rows], schema)


def rules(spark, rows=URL_RULES):
    return create_local_df(spark, rows, "host string, path string, verdict string")


def make_anchor_tags(*hosts):
    return "".join(f'<a class="x" href="https://{host}/">link</a>' for host in hosts)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?y=/1#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://bare.net?next=http://b.org/fr/", "bare.net", "", None, "allow"),
        ("ftp://É.org/fr/a\nb", "É.org", "/fr/a\nb", "org/fr/", "allow"),
        ("http://tie.test/", "tie.test", "/", "tie.test", "block"),
        ("example.net/de/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    extra_rules = [
        ("TIE.test", None, "allow"),
        ("tie.test", "", "block"),
        (None, "/", "block"),
        ("planet", "/", None),
    ]
    rows = [(page_id, case) for page_id, case in enumerate(cases)] + [
        (0, cases[0]),
        (None, cases[1]),
    ]
    verdicts_df = judge_urls(
        pages(spark, [(page_id, case[0], None) for page_id, case in rows]),
        rules(spark, [*URL_RULES, *extra_rules]),
    )
    assert_same_rows(
        verdicts_df.drop("trust", "distrust"),
        [(page_id, *case[1:]) for page_id, case in rows],
    )


def test_host_graph_deduplicates_links_per_page_and_excludes_self_links(spark):
    html = (
        make_anchor_tags("b.test", "B.test", "a.test")
        + "<A HREF='//c.test'><a href=/here><link href='http://d.test/'>"
    )
    rows = [
        (1, "http://a.test/1", html),
        (2, "http://a.test/2", make_anchor_tags("b.test") + "<a " * 50_000),
        (3, None, html),
    ]
    assert_same_rows(
        build_host_graph(pages(spark, rows)),
        [("a.test", "b.test", 2), ("a.test", "c.test", 1)],
    )


def test_scores_match_closed_form_personalised_pagerank(spark):
    rng, n_hosts, damping = random.Random(1), 12, 0.3
    weights = np.array(
        [
            [rng.choice([0, 0, 0, 1, 4]) * (src != dst) for dst in range(n_hosts)]
            for src in range(n_hosts)
        ]
    )
    weights[5] = 0
    edges = [
        (str(src), str(dst), int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    links_df = create_local_df(
        spark, edges, "source string, target string, weight bigint"
    )
    seeds_df = create_local_df(
        spark, [("0", True), ("1", True), ("2", False)], "host string, trusted boolean"
    )
    actual = np.zeros((n_hosts, 2))
    for host, *scores in collect_rows(
        compute_host_reputation(
            links_df, seeds_df, PropagationConfig(damping, tolerance=1e-5)
        )
    ):
        actual[int(host)] = scores

    def pagerank(matrix, seed_nodes):
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return (1 - damping) * np.linalg.solve(
            np.eye(n_hosts) - damping * transitions.T,
            np.isin(range(n_hosts), seed_nodes),
        )

    assert actual == pytest.approx(
        np.column_stack([pagerank(weights, [0, 1]), pagerank(weights.T, [2])]), abs=1e-5
    )


def test_default_config_matches_closed_form_on_high_fan_out_and_long_cycle(spark):
    fan_hosts = [f"fan{n}.test" for n in range(2_000)]
    ring_hosts = [f"ring{n}.test" for n in range(45)]
    links = {
        "good.org": [*fan_hosts, ring_hosts[20]],
        "hub.test": [],
        "spam.net": [],
        **dict.fromkeys(fan_hosts, ["hub.test"]),
    }
    links |= {
        host: [next_host] for host, next_host in zip(ring_hosts, ring_hosts[1:])
    } | {ring_hosts[-1]: [ring_hosts[0], "spam.net"]}
    host_index = {host: n for n, host in enumerate(links)}
    weights = np.zeros((len(links), len(links)))
    for host, targets in links.items():
        weights[host_index[host], [host_index[target] for target in targets]] = 1

    def solve_pagerank(transitions, seed_host):
        return 0.15 * np.linalg.solve(
            np.eye(len(links)) - 0.85 * transitions,
            np.arange(len(links)) == host_index[seed_host],
        )

    forward, backward = (
        matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        for matrix in (weights, weights.T)
    )
    trust = solve_pagerank(forward.T, "good.org")
    distrust = solve_pagerank(backward.T, "spam.net")
    is_blocked = (np.maximum(distrust, solve_pagerank(forward, "spam.net")) >= 0.01) & (
        distrust > trust
    )
    rows = [
        (host_index[host], f"http://{host}/fr/", make_anchor_tags(*targets))
        for host, targets in links.items()
    ]
    verdicts_df = judge_urls(
        pages(spark, rows),
        rules(spark).withColumns({"domain": lit(0), "ruling": lit(0)}),
    )
    _, verdicts, *scores = zip(
        *sorted(collect_rows(verdicts_df, "page_id", "verdict", "trust", "distrust"))
    )
    assert np.array(scores) == pytest.approx(np.array([trust, distrust]), abs=1e-4)
    assert [
        verdict == "block" for verdict in verdicts
    ] == is_blocked.tolist() and 1 < is_blocked.sum() < len(ring_hosts)


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_exceeds_distrust(spark):
    links = {
        "spam.net/": [],
        "good.org/fr/": ["news.test"],
        "farm.test/": ["spam.net"],
        "feeder.test/": ["farm.test", "victim.test"],
        "news.test/": ["spam.net"],
        "victim.test/": [],
    }
    rows = [
        (page_id, f"http://{url}", make_anchor_tags(*targets))
        for page_id, (url, targets) in enumerate(links.items())
    ]
    verdicts = collect_rows(
        judge_urls(pages(spark, rows), rules(spark)), "host", "verdict"
    )
    assert {host for host, verdict in verdicts if verdict == "block"} == {
        "spam.net",
        "farm.test",
        "feeder.test",
    }


def test_blocks_link_farm_and_feeder_regardless_of_farm_size(spark):
    blocked = {}
    for size in (12, 13, 300, 2_000):
        blocked |= {f"farm{n}.of{size}.test/": [f"spam{size}.net"] for n in range(size)}
        blocked |= {
            f"spam{size}.net/": [],
            f"feeder{size}.test/": [f"farm0.of{size}.test"],
        }
    benign_hosts = [f"site{n}.test" for n in range(50)]
    blocked |= {"lone.net/": [], "sole-backer.test/": ["lone.net", *benign_hosts]}
    allowed = {
        "good.org/fr/": ["news.test"],
        "news.test/": ["spam300.net"],
        "portal.test/": ["spam300.net", *benign_hosts],
    }
    rows = [
        (page_id, f"http://{url}", make_anchor_tags(*targets))
        for page_id, (url, targets) in enumerate((blocked | allowed).items())
    ]
    verdicts = collect_rows(
        judge_urls(pages(spark, rows), rules(spark)), "host", "path", "verdict"
    )
    assert {
        host + path for host, path, verdict in verdicts if verdict == "block"
    } == set(blocked)


def test_rule_matching_agrees_with_python_reference_on_sample_data(spark, sample_dir):
    def build_expected_row(page_id, url):
        _, host, path, *_ = urlsplit(url)
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        return (
            page_id,
            host,
            path,
            max(
                (domain + prefix for domain, prefix, _ in matching_rules),
                key=len,
                default=None,
            ),
        )

    verdicts_df = url_verdicts(spark, sample_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert_same_rows(
        verdicts_df,
        [
            build_expected_row(page_id, url)
            for page_id, url, _ in read_table_rows(sample_dir, "pages")
        ],
    )


def test_handles_empty_tables(spark):
    assert judge_urls(pages(spark, []), rules(spark)).isEmpty()
    assert collect_rows(
        judge_urls(pages(spark, [(1, "http://a.net/", "")]), rules(spark, [])),
        "verdict",
    ) == [("allow",)]
