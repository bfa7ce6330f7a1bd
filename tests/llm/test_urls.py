"""URL filtering tests using synthetic URLs and rules."""

import random

import pytest

from tests.compare import assert_rows
from tests.llm.corpus import assert_query_matches_sql, documents, table
from tickloom.llm import urls
from tickloom.llm.queries import URL_RULES

PAGES = "page_id bigint, url string"
RULES = "verdict string, host string, path string"


def test_query_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(spark, sample_dir, "url_verdicts")


def test_urls_are_parsed_and_classified_by_longest_matching_rule(spark):
    cases = [
        (
            1,
            "https://WWW.Example.ORG/es/x?y=/en/#z",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            2,
            "http://example.org/en/10",
            "example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        (3, "http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (4, "http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (
            5,
            "http://example.org?next=http://a.com/de/",
            "example.org",
            "",
            None,
            "allow",
        ),
        (6, "http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            7,
            "x://É.com/de/\n" + "a" * 100_000,
            "É.com",
            "/de/\n" + "a" * 100_000,
            "com/de/",
            "block",
        ),
        (8, "example.com/de/", "", "", None, "allow"),
        (9, None, "", "", None, "allow"),
        (9, "", "", "", None, "allow"),
        (None, "://com/de/", "com", "/de/", "com/de/", "block"),
        (None, "://com/de/", "com", "/de/", "com/de/", "block"),
    ]
    pages = documents(spark, [case[:2] for case in cases], PAGES)
    rules = urls.rule_table(spark, URL_RULES)
    assert_rows(
        urls.classify_urls(pages, rules).drop("url"),
        [(case[0], *case[2:]) for case in cases],
    )
    allowed_df = urls.drop_blocked(pages, rules)
    assert allowed_df.columns == pages.columns
    assert_rows(
        allowed_df.select("page_id", "url"),
        [case[:2] for case in cases if case[-1] == "allow"],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, urls.MAX_BROADCAST_RULE_BYTES])
def test_prefix_collisions_and_ties_match_brute_force_search(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(urls, "MAX_BROADCAST_RULE_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def generate_host_and_path():
        return ".".join(rng.choices("abc", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("xy/", k=rng.randint(0, 4))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(400)
    ]
    url_parts = [
        generate_host_and_path() if page_id % 3 else ("a.b", "/x")
        for page_id in range(600)
    ]

    def reference_verdict(host, path):
        host_rules = (rule for rule in rules if f".{host}".endswith(f".{rule[1]}"))
        matches = [
            (len(h + p), len(h), v, h + p)
            for v, h, p in host_rules
            if path.startswith(p)
        ]
        return max(matches)[:1:-1] if matches else (None, "block")

    pages = table(
        spark,
        PAGES,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(url_parts)
        ],
    )
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", None),
        ("maybe", "a", "/"),
        (None, "b", "/"),
    ]
    classified_df = urls.classify_urls(
        pages,
        table(spark, RULES, rules + invalid_rules),
        default="block",
        prefix_bytes=1,
    )
    assert_rows(
        classified_df.select("page_id", "rule", "verdict"),
        [(n, *reference_verdict(*parts)) for n, parts in enumerate(url_parts)],
    )


def test_empty_tables(spark):
    assert (
        urls.classify_urls(
            table(spark, PAGES, []), urls.rule_table(spark, URL_RULES)
        ).count()
        == 0
    )
    classified_df = urls.classify_urls(
        table(spark, PAGES, [(1, "http://a.com/de/")]), table(spark, RULES, [])
    )
    assert_rows(classified_df.select("rule", "verdict"), [(None, "allow")])
