"""Tests for URL allow/block rules. All URLs are synthetic."""

from __future__ import annotations

import random

from lendscope.llm.queries import URL_RULES
from lendscope.llm.urls import ALLOW, BLOCK, apply_url_rules, create_rules_df
from tests.llm.corpora import documents
from tests.support import collect_by_key


def make_pages(spark, urls, ids=None):
    return documents(spark, urls, ids).selectExpr(
        "doc_id AS page_id", "text AS url", "1 AS host", "2 AS prefix"
    )


def test_url_parsing_and_rule_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/a?x=/#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "http://example.net/es": ("example.net", "/es", None, ALLOW),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, ALLOW),
        "://net/fr/http://b.com/": ("net", "/fr/http://b.com/", "net/fr/", BLOCK),
        "x://\xc9\n.NET/es/\n": ("\xc9\n.net", "/es/\n", "net/es/", BLOCK),
        f"x://{'a.' * 50_000}net{'/es' * 50_000}": (
            "a." * 50_000 + "net",
            "/es" * 50_000,
            "net/es/",
            BLOCK,
        ),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, ALLOW)),
    }
    rows = collect_by_key(
        apply_url_rules(make_pages(spark, [*cases]), create_rules_df(spark, URL_RULES)),
        "url",
    )
    assert {url: tuple(row)[1:5] for url, row in rows.items()} == cases


def test_many_rules_with_colliding_prefixes_and_no_broadcast(spark, large_scale):
    rng = random.Random(0)

    def random_host_and_path():
        return ".".join(
            rng.choices(["a", "b", "ab"], k=rng.randint(1, 4))
        ), "/" + "".join(rng.choices("x/y", k=4))

    rules = [(rng.choice([ALLOW, BLOCK]), *random_host_and_path()) for _ in range(300)]
    rules = [
        (verdict, host, path[: rng.choice([0, 2, 3, 4, 5, 5])])
        for verdict, host, path in rules
        if "." in host
    ]
    url_parts = [random_host_and_path() for _ in range(300)]
    pages_df = make_pages(spark, [f"x://{host}{path}" for host, path in url_parts])
    rows = collect_by_key(
        apply_url_rules(
            pages_df, create_rules_df(spark, rules), default="unlisted", prefix_bytes=1
        ),
        "page_id",
    )
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        assert (rows[page_id].rule, rows[page_id].verdict) == max(
            matching_rules, default=(0, 0, None, "unlisted")
        )[2:]


def test_edge_case_rules_duplicate_pages_and_empty_tables(spark):
    rules_df = create_rules_df(
        spark,
        [(ALLOW, "a", None), (BLOCK, "A", ""), (None, "a", "/x"), (ALLOW, None, "/x")],
    )
    pages_df = make_pages(
        spark, ["x://a/x", "x://a/x", "x://b/x", "x://a"], [1, 1, 1, None]
    )
    assert {
        (row.page_id, row.rule, row.verdict)
        for row in apply_url_rules(pages_df, rules_df).collect()
    } == {
        (1, "a", BLOCK),
        (1, None, ALLOW),
        (None, "a", BLOCK),
    }
    assert [
        row.verdict
        for row in apply_url_rules(pages_df, create_rules_df(spark, [])).collect()
    ] == [ALLOW] * 3
    assert apply_url_rules(make_pages(spark, []), rules_df).collect() == []
