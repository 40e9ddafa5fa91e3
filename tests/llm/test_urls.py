"""Tests for URL filtering against a brute-force reference. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from hiremart.llm import judge_urls, urls
from tests.comparison import assert_rows, explain_plan
from tests.llm.corpora import normalize_case, table, add_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "url string, host int, verdict int"

EDGE_CASE_URLS = [
    *(
        None,
        None,
        "",
        "a/",
        "://",
        "://a",
        "x://A.B?/a",
        "x://b#/a",
        "x://ba/a",
        "x://.a//",
    ),
    *("x://É.a/é", "x://u@a:80/", "x://b/?to=y://a/", "x://a/\nb"),
    "x://" + "a." * 20_000 + "b/" + "a" * 50_000,
]
EDGE_CASE_RULES = [
    *((None, "/", "block"), ("a", "/", None), ("B", None, "allow"), ("", "", "block")),
    *(("a", "/é", "allow"), ("a", "/é", "block"), ("a", "/é", "allow")),
]


def compute_expected_verdict(
    url: str | None, rules: list[tuple], default: str
) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (normalize_case(match[1]), match[2]) if match else ("", "")
    valid_rules = [
        (normalize_case(h), p or "", verdict)
        for h, p, verdict in rules
        if h is not None and verdict
    ]
    matching_rules = [
        (len(h + p), len(h), h + p, verdict)
        for h, p, verdict in valid_rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return url, host, path, *max(matching_rules, default=(0, 0, None, default))[2:]


@pytest.mark.parametrize("options", [{}, {"digest_bits": 3}, {"max_index_bytes": 0}])
def test_verdicts_match_brute_force(spark, monkeypatch, options):
    monkeypatch.setattr(urls, "SHARD_BYTES", 2000)
    rng = random.Random(5)

    def generate_host_and_path(max_depth: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(1, max_depth)))
        return host, "/" + "".join(rng.choices("ab/", k=rng.randint(0, max_depth)))

    rules = [
        (*generate_host_and_path(3), rng.choice(urls.VERDICTS)) for _ in range(60)
    ] + EDGE_CASE_RULES
    page_urls = [
        "https://" + "".join(generate_host_and_path(5)) for _ in range(500)
    ] + EDGE_CASE_URLS
    pages_df = add_conflicting_columns(
        table(spark, [(url, 0, 0) for url in page_urls], PAGES_SCHEMA)
    )
    verdicts_df = judge_urls(
        pages_df, table(spark, rules, RULES_SCHEMA), "block", **options
    )
    assert sorted(verdicts_df.columns) == sorted([*pages_df.columns, "path", "rule"])
    actual_df = verdicts_df.select("url", "host", "path", "rule", "verdict")
    assert_rows(
        actual_df, [compute_expected_verdict(url, rules, "block") for url in page_urls]
    )


def test_avoids_shuffle_and_handles_empty_inputs(spark):
    pages_df = table(spark, [("x://a/", 0, 0)], PAGES_SCHEMA)
    rules_df = table(spark, EDGE_CASE_RULES, RULES_SCHEMA)
    assert "Exchange" not in explain_plan(judge_urls(pages_df, rules_df))
    assert judge_urls(pages_df.limit(0), rules_df).count() == 0
    assert_rows(
        judge_urls(pages_df, rules_df.limit(0)), [("x://a/", "a", "/", None, "allow")]
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(Exception, match="verdict must be"):
        judge_urls(
            table(spark, [], PAGES_SCHEMA),
            table(spark, [("a", "/", "deny")], RULES_SCHEMA),
        )


def test_executors_write_index_without_collecting_it_to_driver(spark, monkeypatch):
    monkeypatch.setattr(urls, "SHARD_BYTES", 2000)
    hosts = [f"host{n}.example" for n in range(200)]
    rules_df = table(spark, [(host, "/", "block") for host in hosts], RULES_SCHEMA)
    pages_df = table(spark, [(f"x://{host}/a", 0, 0) for host in hosts], PAGES_SCHEMA)
    for method_name in ("toLocalIterator", "collect", "toArrow"):

        def collect_if_not_binary(
            df, *args, original_method=getattr(type(rules_df), method_name)
        ):
            assert "binary" not in dict(df.dtypes).values()
            return original_method(df, *args)

        monkeypatch.setattr(type(rules_df), method_name, collect_if_not_binary)
    verdicts_df = judge_urls(pages_df, rules_df).select("host", "verdict")
    assert_rows(verdicts_df, [(host, "block") for host in hosts])
