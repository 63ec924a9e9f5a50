from __future__ import annotations

import random

import pytest

from moundworks.llm import queries, url_filter
from moundworks.llm.definitions import URL_VERDICTS_SQL
from moundworks.llm.url_filter import UrlRules, apply_url_rules
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import get_executed_plan, with_conflicting_columns


def test_trie_lookup_matches_linear_scan():
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, rng.choice(
            ["", "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))]
        )

    verdict_by_rule = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(60)
    }
    rules = UrlRules(
        *(
            [
                "".join(rule)
                for rule in verdict_by_rule
                if verdict_by_rule[rule] == verdict
            ]
            for verdict in ("allow", "block")
        )
    )
    for host, path in (generate_host_and_path() for _ in range(3000)):
        matches = [
            rule
            for rule in verdict_by_rule
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest = max(matches, key=lambda rule: tuple(map(len, rule)), default=None)
        assert rules.longest_match(host, path) == (
            longest and ("".join(longest), verdict_by_rule[longest])
        )


def test_handles_edge_case_urls_duplicate_rows_and_conflicting_columns(spark):
    rules = UrlRules(allow=["org/", "both.net"], block=["Example.org/en/1", "both.net"])
    expected = {
        None: ("", "", None, "block"),
        "": ("", "", None, "block"),
        "example.org/en/1": ("", "", None, "block"),
        "HTTP://WWW.Éxample.ORG/A?x#y": ("www.Éxample.org", "/A", "org/", "allow"),
        "http://m.example.org/en/174#top": (
            "m.example.org",
            "/en/174",
            "Example.org/en/1",
            "block",
        ),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "http://example.org?next=http://a.org/": ("example.org", "", None, "block"),
        "ftp://both.net": ("both.net", "", "both.net", "block"),
        "http://a.org/"
        + "x/" * 100_000: ("a.org", "/" + "x/" * 100_000, "org/", "allow"),
    }
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in expected] * 2, "url string"),
        "host rule match",
    )
    results = apply_url_rules(pages_df, rules, default="block").collect()
    assert len(results) == 2 * len(expected) and {
        row["odd.name"] for row in results
    } == {"mine"}
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == expected
    assert apply_url_rules(pages_df.limit(0), rules).isEmpty()


def test_rejects_rules_too_large_to_broadcast_or_missing_host(monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_TRIE_ENTRIES", 20)
    for blocklist in ([f"host{i}.org/" for i in range(20)], ["/path"]):
        with pytest.raises(ValueError):
            UrlRules(block=blocklist)


def test_query_matches_sql_without_shuffling_or_reading_html(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    plan = get_executed_plan(verdicts_df)
    assert (
        "Exchange" not in plan
        and "html" not in plan
        and plan.count("ArrowEvalPython") == 1
    )
    assert_same_rows(verdicts_df, run_sql(URL_VERDICTS_SQL, data_dir))
