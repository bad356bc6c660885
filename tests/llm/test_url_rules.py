"""Test the URL rule range join against a brute-force reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import to_row_multiset
from varve.llm.url_rules import apply_url_rules

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "host string, path string, verdict string"


def brute_force_rule_match(host: str, path: str, rules: list[tuple]) -> tuple:
    matches = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matches, default=("allow", None))
    return rule, verdict


@pytest.mark.parametrize("ranges", [1, 40])
def test_longest_matching_rule_applies_in_every_range(frame, ranges):
    rng = random.Random(ranges)

    def generate_location() -> tuple[str, str]:
        labels = rng.choices(["a", "ab", "a-b", "é", "😀", ""], k=rng.randint(1, 4))
        path = "/" + "".join(rng.choices("xy/", k=rng.randint(0, 3)))
        return ".".join(labels), rng.choice([path, path, path, ""])

    rules = [(*generate_location(), rng.choice(["allow", "block"])) for _ in range(200)]
    locations = [generate_location() for _ in range(3_000)]
    pages = frame(
        PAGE_SCHEMA,
        *[(n, f"x://{host}{path}?q=/") for n, (host, path) in enumerate(locations)],
    )
    result_df = apply_url_rules(pages, frame(RULE_SCHEMA, *rules), ranges=ranges)
    expected = Counter(
        (*location, *brute_force_rule_match(*location, rules)) for location in locations
    )
    assert to_row_multiset(result_df, "host", "path", "rule", "verdict") == expected


def test_handles_edge_case_urls_and_rules(frame):
    rules = [
        ("ORG", None, "allow"),
        ("a.org", "/X", "block"),
        (None, "/", "x"),
        ("net", "/", None),
    ]
    long_path = "/X" * 500_000
    expected = {
        None: ("", "", None, "block"),
        "a.org/X": ("", "", None, "block"),
        "http://É.A.Org/X#y://z": ("É.a.org", "/X", "a.org/X", "block"),
        "http://aa.org/X": ("aa.org", "/X", "org", "allow"),
        "http://a.org?/X": ("a.org", "", "org", "allow"),
        "http://a.net/": ("a.net", "/", None, "block"),
        f"://a.org{long_path}": ("a.org", long_path, "a.org/X", "block"),
    }
    pages = frame(PAGE_SCHEMA, *[(None, url) for url in expected] * 2)
    pages = pages.selectExpr("*", "'mine' AS key", "'old' AS verdict")
    result_df = apply_url_rules(pages, frame(RULE_SCHEMA, *rules), default="block")
    assert to_row_multiset(result_df) == {
        (None, url, "mine", *values): 2 for url, values in expected.items()
    }
    assert to_row_multiset(apply_url_rules(pages, frame(RULE_SCHEMA)), "verdict") == {
        ("allow",): 14
    }
    assert apply_url_rules(frame(PAGE_SCHEMA), frame(RULE_SCHEMA, *rules)).isEmpty()


def test_skewed_url_is_distributed_across_partitions(spark, frame):
    pages = spark.range(8_000).selectExpr("id", "'http://hot.org/' AS url")
    result_df = apply_url_rules(
        pages, frame(RULE_SCHEMA, ("org", "/", "block")), ranges=8
    )
    partition_sizes = to_row_multiset(
        result_df.filter("verdict = 'block'").select(F.spark_partition_id())
    )
    assert partition_sizes.total() == 8_000 and max(partition_sizes.values()) < 1_500
