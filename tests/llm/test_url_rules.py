"""Sweep-based URL matching selects the same rule as a brute-force search."""

import random
import re
from collections import Counter

import duckdb

from tests.comparing import assert_same_rows, parametrize_folders, rows
from tests.llm.made_up import create_df, with_conflicting_columns
from tripmart.definitions import load_definition
from tripmart.llm.partitioning import KeyRanges
from tripmart.llm.queries import URL_RULES, url_verdicts
from tripmart.llm.url_rules import apply_url_rules, create_rules_df

PAGES_SCHEMA = "page_id long, url string"

# Synthetic URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "HTTP://WWW.Example.ORG/es/x",
    "http://example.org/ES/x",
    "http://notexample.org/es/",
    "http://example.org.evil.net/es/",
    "http://example.org:80/es/",
    "http://example.org./es/",
    "http://.org/",
    "http://É.example.org/en/1é😀",
    "http://a.com?next=http://b.org/es/",
    "http://a.com/de#/de/",
    "http://a.com/de/\nx",
    "http://" + "a." * 5000 + "com/de/" + "x" * 50_000,
]


def brute_force_match_url(url, rules, default):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), action, rule_host + rule_path)
        for action, rule_host, rule_path in rules
        if (not rule_host or f".{host}".endswith(f".{rule_host}"))
        and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def assert_verdicts_match_reference(spark, pages, rules, default="allow", ignored=()):
    actual_df = apply_url_rules(
        with_conflicting_columns(create_df(spark, pages, PAGES_SCHEMA)),
        create_rules_df(spark, [*rules, *ignored]),
        default,
    )
    expected = Counter(
        (*page, "mine", *brute_force_match_url(page[1], rules, default))
        for page in pages
    )
    assert (
        Counter(
            rows(
                actual_df, "page_id", "url", "place", "host", "path", "rule", "verdict"
            )
        )
        == expected
    )


def test_handles_edge_case_urls_and_ignores_invalid_rules(spark):
    pages = [
        *enumerate(EDGE_CASE_URLS),
        *enumerate(EDGE_CASE_URLS[:7]),
        (None, EDGE_CASE_URLS[5]),
        (None, None),
    ]
    invalid_rules = [
        ("block", None, "/"),
        (None, "net", "/"),
        ("maybe", "net", "/"),
        ("block", "com", "/de#"),
    ]
    assert_verdicts_match_reference(spark, pages, URL_RULES, ignored=invalid_rules)


def test_resolves_nested_and_tied_rules_across_key_ranges(spark):
    rng = random.Random(0)

    def generate_host(min_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "a-"], k=rng.randint(min_labels, 4))
        )

    def generate_path():
        return ("/" + "".join(rng.choices("/xé!", k=6)))[: rng.randint(0, 7)]

    rules = [
        (rng.choice(["allow", "block"]), generate_host(0), generate_path())
        for _ in range(600)
    ]
    pages = [
        (
            page_id,
            (
                f"http://{generate_host(1)}{generate_path()}"
                if page_id % 3
                else "http://a.b/x"
            ),
        )
        for page_id in range(3000)
    ]
    assert_verdicts_match_reference(spark, pages, rules)


def test_handles_empty_rules_or_pages(spark):
    assert_verdicts_match_reference(spark, [(1, "http://a.org/")], [], default="block")
    assert_verdicts_match_reference(spark, [], URL_RULES)


def test_key_ranges_are_ordered_and_balanced_for_skewed_keys(spark):
    keys_df = spark.range(20_000).selectExpr("id * id * id AS key")
    range_ids = [
        range_id
        for _, range_id in rows(
            keys_df.withColumn("range", KeyRanges.sampled(keys_df).of(keys_df.key))
        )
    ]
    assert (
        range_ids == sorted(range_ids)
        and max(Counter(range_ids).values()) < len(range_ids) / 10
    )


@parametrize_folders("sf0.01")
def test_url_verdicts_query_matches_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/pages.parquet").create_view("pages")
        assert_same_rows(
            url_verdicts(spark, folder),
            connection.sql(load_definition("url_verdicts")).to_arrow_table(),
        )
