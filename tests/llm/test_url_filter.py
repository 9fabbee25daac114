"""Tests comparing indexed URL rule matching to brute-force evaluation."""

import random
import re

from listweave.llm.queries import SITE_RULES, url_verdicts
from listweave.llm.url_filter import (
    index_rules,
    apply_url_rules,
    build_pattern_rules,
    build_site_rules,
    build_blocked_host_rules,
)
from tests.llm.helpers import read_sample_rows, table

SITE_DDL = "action string, host string, path string"
PATTERN_DDL = "action string, scope string, pattern string"


def _apply_url_rules(spark, urls, rules_df, *columns):
    result_df = apply_url_rules(
        table(spark, enumerate(urls), "id int, url string"), rules_df
    )
    return [row[1:] for row in sorted(result_df.select("id", *columns).collect())]


def test_example_urls_get_expected_rules_and_verdicts(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.net/x": ("", "", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://A.NET/?x": ("a.net", "/", "net/", "block"),
        "http://É.Example.net/en/1#x": (
            "É.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://planet/a.net/": ("planet", "/a.net/", None, "allow"),
        "http://a.com?u=http://b.net/": ("a.com", "", None, "allow"),
        "x://a\n.example.com/de/\n": (
            "a\n.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "http://big-casino.org/fr/": ("big-casino.org", "/fr/", "org/fr/", "allow"),
        "http://big-casino.org/en/": ("big-casino.org", "/en/", None, "block"),
        "http://roads.org/casino": ("roads.org", "/casino", None, "allow"),
    }
    sites_df = table(
        spark,
        [*SITE_RULES, *SITE_RULES, ("block", None, "/"), (None, "com", "/")],
        SITE_DDL,
    )
    rules_df = build_site_rules(sites_df).union(build_blocked_host_rules(spark))
    actual = _apply_url_rules(
        spark, expected, rules_df, "host", "path", "rule", "verdict"
    )
    assert actual == list(expected.values())


def test_indexed_matching_equals_brute_force(spark):
    rng = random.Random(3)

    def generate_string(extra_chars, min_parts, max_parts):
        return "".join(
            rng.choices(
                ["ad", "x", "1", *extra_chars], k=rng.randint(min_parts, max_parts)
            )
        )

    urls = [generate_string("//..?-X", 1, 10) for _ in range(400)]
    patterns = [
        (rng.choice(["allow", "block"]), "url", generate_string("/.^^*", 4, 7))
        for _ in range(80)
    ]

    def match_brute_force(url):
        wildcards = {"*": ".*", "^": "(?:[^a-z0-9]|^|$)"}
        matching_rules = [
            (len(pattern), action, pattern)
            for action, _, pattern in patterns
            if re.search(
                "".join(wildcards.get(char, re.escape(char)) for char in pattern),
                url.lower(),
            )
        ]
        return max(matching_rules, default=(0, "allow", None))[1:]

    rules_df = build_pattern_rules(table(spark, patterns, PATTERN_DDL))
    actual = _apply_url_rules(
        spark, [f"http://{url}" for url in urls], rules_df, "verdict", "pattern"
    )
    assert actual == list(map(match_brute_force, urls)) and len(set(actual)) > 20


def test_rule_is_indexed_by_rarest_complete_token(spark):
    patterns = [("block", "url", "/common/rare/part*"), ("block", "url", "part")]
    tokens_df = table(spark, [("common",)] * 5 + [("rare",)], "token string")
    index_df = index_rules(
        build_pattern_rules(table(spark, patterns, PATTERN_DDL)), tokens_df
    )
    assert dict(index_df.select("name", "token").collect()) == {
        patterns[0][2]: "rare",
        "part": "",
    }


def test_report_applies_longest_matching_site_rule(spark, sample_tables):
    actual = sorted(url_verdicts(spark, sample_tables).collect())
    for row, page in zip(actual, read_sample_rows(sample_tables, "pages"), strict=True):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (len(domain + path_prefix), domain + path_prefix, action)
            for action, domain, path_prefix in SITE_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        fallback = (0, None, "block" if row.pattern else "allow")
        assert row[1:5] == (host, path, *max(matching_rules, default=fallback)[1:])
