"""Test URL verdicts against a brute-force reference that tries every rule on every URL. All URLs are fictitious."""

import random
import re

import pytest

from tests.llm.corpus import collect_by_id, table, with_conflicting_columns
from wattwake.llm import queries
from wattwake.llm.urls import apply_url_rules, create_rule_table

RULES = "action string, host string, path string"
URLS = "id long, url string"


def reference_rule_match(url: str | None, rules: list[tuple]) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), action, rule_host + rule_path)
        for action, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, action, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, action


@pytest.mark.parametrize("prefix_bytes", [4, 1])
def test_random_rules_match_reference_despite_prefix_collisions(
    either_spark, prefix_bytes
):
    rng = random.Random(20)

    def make_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_labels))
        )

    def make_path(max_parts: int) -> str:
        return "/" + "".join(
            rng.choices(["x/", "y/", "x", "X"], k=rng.randint(0, max_parts))
        )

    rules = [
        (rng.choice(["allow", "block"]), make_host(3), make_path(3)) for _ in range(300)
    ]
    suffixes = rng.choices(["", "?q=/x", "#y"], k=500)
    urls = [
        f"http://{make_host(5).replace('a', rng.choice('aA'))}{make_path(5)}{suffix}"
        for suffix in suffixes
    ]
    urls_df = table(either_spark, list(enumerate(urls)), URLS)
    rows = apply_url_rules(
        urls_df, table(either_spark, rules, RULES), prefix_bytes=prefix_bytes
    ).collect()
    assert len(rows) == len(urls) and all(
        row[2:] == reference_rule_match(row.url, rules) for row in rows
    )


def test_handles_edge_case_urls_and_filter_bypass_attempts(spark):
    long_url = "a." * 100_000 + "example.net/en/" + "x/" * 100_000
    expected = {
        None: (None, "allow"),
        "": (None, "allow"),
        "example.net/de/": (None, "allow"),
        "http://planet/": (None, "allow"),
        "http://a.org/?next=http://b.net/": (None, "allow"),
        "HTTP://WWW.Example.NET/en/a": ("example.net/en/", "allow"),
        "http://example.net/EN/": ("net/", "block"),
        "http://myexample.net/en/": ("net/", "block"),
        "http://a.net": (None, "block"),
        "http://user@a.net.:8080/x": (None, "block"),
        "http://example.com//./de/": (None, "block"),
        f"http://{long_url}": ("example.net/en/", "allow"),
    }
    urls_df = with_conflicting_columns(
        table(spark, [(None, url) for url in expected] * 2, URLS),
        "host",
        "rule",
        "address",
        "digest",
    )
    invalid_rules_df = table(
        spark,
        [
            ("block", None, "/"),
            ("block", "", ""),
            (None, "org", "/"),
            ("log", "org", "/"),
        ],
        RULES,
    )
    rows = apply_url_rules(
        urls_df, create_rule_table(spark, queries.URL_RULES).union(invalid_rules_df)
    ).collect()
    assert (
        len(rows) == 2 * len(expected)
        and {row.url: (row.rule, row.verdict) for row in rows} == expected
    )


def test_handles_empty_tables_and_null_rule_path(spark):
    urls_df = table(spark, [(1, "http://a.org")], URLS)
    assert apply_url_rules(urls_df, table(spark, [], RULES), default="block").first()[
        4:
    ] == (None, "block")
    assert apply_url_rules(
        urls_df, table(spark, [("block", "ORG", None)], RULES)
    ).first()[4:] == ("org", "block")
    assert (
        apply_url_rules(
            urls_df.limit(0), create_rule_table(spark, queries.URL_RULES)
        ).collect()
        == []
    )


def test_corpus_url_verdicts_match_reference(spark, corpus_dir, corpus):
    rows = collect_by_id(queries.url_verdicts(spark, corpus_dir))
    assert all(
        rows[page["page_id"]][1:]
        == reference_rule_match(page["url"], queries.URL_RULES)
        for page in corpus["pages"]
    )
