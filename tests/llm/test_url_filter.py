"""Tests for URL filtering with custom rules. All hosts are fictitious."""

import random
from collections import Counter

from clickrank.llm.url_filter import classify_urls, create_rules_df
from clickrank.operators.bounded import create_local_df
from tests.llm.made_up import with_conflicting_columns


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        create_local_df(spark, enumerate(urls), "page_id long, url string")
    )


def test_hash_prefix_collisions_do_not_affect_verdicts(spark):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    url_parts = [generate_host_and_path() for _ in range(500)]

    def classify_brute_force(host: str, path: str) -> tuple:
        matching_rules = [
            (len(h + p), len(h), h + p, v)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matching_rules)[2:] if matching_rules else (None, "block")

    pages_df = make_pages_df(
        spark, [f"https://{host}{path}" for host, path in url_parts]
    )
    rules_df = create_local_df(spark, rules, "host string, path string, verdict string")
    actual = sorted(
        classify_urls(pages_df, rules_df, default="block", prefix_bytes=1).collect()
    )
    assert [(row.rule, row.verdict) for row in actual] == [
        classify_brute_force(*parts) for parts in url_parts
    ]
    assert min(Counter(row.rule is None for row in actual).values()) > 20


def test_handles_incomplete_rules(spark):
    rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a.test", "/", None),
        ("B.test", None, "block"),
    ]
    result_df = classify_urls(
        make_pages_df(spark, ["x://a.test/", "x://b.test", None]),
        create_rules_df(spark, rules),
    )
    assert [(row.rule, row.verdict) for row in sorted(result_df.collect())] == [
        (None, "allow"),
        ("b.test", "block"),
        (None, "allow"),
    ]


def test_handles_empty_rules_or_pages(spark):
    assert classify_urls(
        make_pages_df(spark, ["x://a.test/b"]), create_rules_df(spark, [])
    ).collect() == [(0, "x://a.test/b", "a.test", "/b", None, "allow")]
    assert (
        classify_urls(
            make_pages_df(spark, []), create_rules_df(spark, [("test", "/", "block")])
        ).collect()
        == []
    )
