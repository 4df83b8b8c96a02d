"""Tests for indexed URL rule matching against a brute-force reference. All URLs are synthetic."""

import random
import re
from fnmatch import fnmatchcase

import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import PYTHON_OPERATORS, run_named_sql
from tests.support import get_formatted_plan, collect_tuples
from waycairn.llm import queries
from waycairn.llm.url_filter import (
    BLOCKED_HOST_RULES,
    Rule,
    find_candidate_rules,
    classify_urls,
    create_rule_table,
)

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string, priority int"


def brute_force_verdict(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matches = [
        (
            -rule.priority,
            -len(rule.host + rule.path),
            rule.verdict != "block",
            rule.host + rule.path,
            rule.verdict,
        )
        for rule in rules
        if fnmatchcase(f".{host.lower()}", f"*.{rule.host}")
        and fnmatchcase(path, f"{rule.path}*")
    ]
    return min(matches)[3:] if matches else (None, "allow")


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_indexed_lookup_matches_brute_force(tables, max_broadcast_bytes):
    rng = random.Random(0)

    def random_name(parts, separators, max_parts):
        return "".join(
            rng.choice(separators) + rng.choice(parts)
            for _ in range(rng.randint(1, max_parts))
        )

    parts = ["a", "ab", "b", "ba", "c", "abc", "d+", "(e)"]
    urls = [
        f"http://{random_name(parts, '..-', 4)[1:].title()}{random_name(parts, '//_?', 3)}"
        for _ in range(600)
    ]
    rules = [
        Rule(
            rng.choice(["allow", "block"]),
            random_name([*parts, "*", "a*", "*c"], ".", 2)[1:],
            path,
            rng.randint(0, 1),
        )
        for path in [
            "",
            *(random_name([*parts, "*", "", "*b"], "/", 2) for _ in range(150)),
        ]
    ]

    pages_df = tables.of(PAGES_SCHEMA, list(enumerate(urls)))
    classified_df = classify_urls(
        pages_df,
        tables.of(RULES_SCHEMA, rules),
        max_broadcast_bytes=max_broadcast_bytes,
    )

    expected = [
        (page_id, *brute_force_verdict(url, rules)) for page_id, url in enumerate(urls)
    ]
    assert collect_tuples(classified_df, "page_id", "rule", "verdict") == expected
    assert len({rule for _, rule, _ in expected}) > 30


def test_candidate_lookup_returns_only_rule_indexed_by_rare_token(tables):
    urls_df = tables.of(
        "page_id long, host string, path string",
        [(n, f"site{n}.com", "/en/1") for n in range(200)],
    )
    rules_df = tables.of(
        RULES_SCHEMA, [Rule("block", f"site{n}.com", "/en/") for n in range(300)]
    )
    assert collect_tuples(
        find_candidate_rules(urls_df, rules_df), "page_id", "token"
    ) == [(n, f"site{n}") for n in range(200)]


def test_host_and_path_matching_edge_cases(spark, tables):
    cases = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?x=/en/", "example.com", "", None, "allow"),
        (
            "HTTP://M.Example.COM/en/1#x",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://x.net:80/es/", "x.net:80", "/es/", None, "allow"),
        (
            "://É\n.net/fr/http://y.com/",
            "É\n.net",
            "/fr/http://y.com/",
            "net/fr/",
            "block",
        ),
        ("http://x.org/a.net/es/", "x.org", "/a.net/es/", None, "allow"),
        ("http://big-casino.org/", "big-casino.org", "/", "*-casino.*", "block"),
        ("http://roads.org/casino/", "roads.org", "/casino/", None, "allow"),
        (
            "http://net/es/" + "x/" * 50_000,
            "net",
            "/es/" + "x/" * 50_000,
            "net/es/",
            "block",
        ),
    ]
    rows = [(page_id, case[0], "clash") for page_id, case in enumerate(cases)]
    incomplete_rules_df = tables.of(
        RULES_SCHEMA,
        [
            (None, "org", "/", 5),
            ("block", None, "/", 5),
            ("block", "unused", None, None),
        ],
    )
    rules_df = create_rule_table(spark, queries.SITE_RULES + BLOCKED_HOST_RULES).union(
        incomplete_rules_df
    )

    classified_df = classify_urls(
        tables.of(f"{PAGES_SCHEMA}, host string", rows + rows), rules_df
    )

    assert collect_tuples(classified_df.drop("priority")) == [
        (page_id, *case) for page_id, case in enumerate(cases)
    ]
    assert not any(
        name in get_formatted_plan(classified_df)
        for name in (*PYTHON_OPERATORS, "NestedLoop", "Cartesian")
    )


def test_empty_tables(spark, tables):
    assert (
        collect_tuples(
            classify_urls(
                tables.of(PAGES_SCHEMA, []),
                create_rule_table(spark, BLOCKED_HOST_RULES),
            )
        )
        == []
    )
    classified_df = classify_urls(
        tables.of(PAGES_SCHEMA, [(None, "x://y")]),
        create_rule_table(spark, []),
        default="block",
    )
    assert collect_tuples(classified_df, "page_id", "verdict") == [(None, "block")]


def test_query_matches_reference_sql(spark, data_dir):
    classified_df = queries.get_url_verdicts(spark, data_dir)
    site_verdicts_df = classified_df.withColumn(
        "verdict", when(col("rule").isNotNull(), col("verdict"))
    ).drop("pattern")
    assert collect_tuples(site_verdicts_df) == collect_tuples(
        run_named_sql("site_rules", data_dir, "pages")
    )
