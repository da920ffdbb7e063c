"""Site rules and the weighted vocabulary. The URLs are made up for the tests."""

import re

import pytest

from hushmark.llm import queries, queries_sql
from hushmark.llm.url_filter import (
    SOFT_TERMS,
    STRICT_TERMS,
    UrlVocabulary,
    classify_urls,
)
from hushmark.operators.frames import create_small_df
from tests.llm.support import (
    assert_matches_sql,
    collect_column_by_id,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_stored_rows

EXPECTED_VERDICT_BY_URL = {
    "https://CASINO.example/": "block",
    "https://a.example/%63asino7": "block",
    "https://poker-bets.example/": "block",
    "https://cheap.example/?q=pills": "block",
    "casino": "block",
    "https://bonus.example/bonus/bonus": "allow",
    "https://sussex.example/specialist/winter": "allow",
    "https://a.example/écasino": "allow",
    "https://a.example/" + "x" * 500_000: "allow",
    "https://a.example/free-software/mac-os-x": "allow",
    "https://a.example/sports/track/team-win": "allow",
    "": "allow",
    None: "allow",
}


def pages(spark, urls):
    return create_small_df(spark, enumerate(urls), "page_id BIGINT, url STRING")


def test_hosts_paths_and_rules_match_sql_and_verdicts_fall_back_to_terms(spark, corpus):
    verdicts_df = queries.url_verdicts(spark, corpus)
    assert_matches_sql(verdicts_df, queries_sql.URL_RULES, corpus)
    urls = {
        row["page_id"]: row["url"] or "" for row in read_stored_rows(corpus, "pages")
    }
    for row in verdicts_df.collect():
        words = set(re.findall(r"[^\W\d_]+", urls[row.page_id].lower()))
        term_verdict = (
            "block"
            if words & set(STRICT_TERMS) or len(words & set(SOFT_TERMS)) > 1
            else "allow"
        )
        assert row.verdict == queries.SITE_RULES.get(row.rule, term_verdict)


def test_hosts_paths_and_rules_match_reference_parser(spark, corpus):
    def parse_and_match_url(url):
        host, path = re.match(
            r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host, rules = host.encode().lower().decode(), (
            rule.split("/", 1) for rule in queries.SITE_RULES
        )
        host_rules = (
            (site, prefix) for site, prefix in rules if f".{host}".endswith(f".{site}")
        )
        matching_rules = (
            f"{site}/{prefix}"
            for site, prefix in host_rules
            if path.startswith(f"/{prefix}")
        )
        return host, path, max(matching_rules, key=len, default=None)

    expected = [
        (row["page_id"], *parse_and_match_url(row["url"]))
        for row in read_stored_rows(corpus, "pages")
    ]
    assert_same_rows(
        queries.url_verdicts(spark, corpus).select("page_id", "host", "path", "rule"),
        expected,
    )


def test_blocks_on_one_strict_or_two_distinct_soft_terms(spark):
    verdicts_df = classify_urls(
        with_conflicting_columns(
            pages(spark, [*EXPECTED_VERDICT_BY_URL, *EXPECTED_VERDICT_BY_URL]),
            "host",
            "verdict",
            "weight",
            "rule",
        )
    )
    assert (
        collect_column_by_id(verdicts_df, "verdict")
        == [*EXPECTED_VERDICT_BY_URL.values()] * 2
    )
    assert collect_column_by_id(verdicts_df, "n_term_hits")[:7] == [1, 1, 2, 2, 1, 3, 0]


def test_longest_matching_rule_overrides_other_rules_and_terms(spark):
    rules = {"org/abc": "block", "ab.org/": "allow", "org/": "block"}
    verdicts_df = classify_urls(
        pages(
            spark, ["http://casino.ab.org/abc", "http://cab.org/abcd", "http://ab.org"]
        ),
        rules,
    )
    assert list(
        zip(
            collect_column_by_id(verdicts_df, "rule"),
            collect_column_by_id(verdicts_df, "verdict"),
        )
    ) == [
        ("ab.org/", "allow"),
        ("org/abc", "block"),
        (None, "allow"),
    ]
    with pytest.raises(ValueError, match="allow"):
        classify_urls(verdicts_df, {"org/": "maybe"})


def test_host_with_millions_of_labels_is_matched_by_suffix(spark):
    urls = [
        f"http://{'a.' * 2_000_000}{suffix}/"
        for suffix in ("b.org", "ab.org", "org.", "net")
    ]
    verdicts_df = classify_urls(
        pages(spark, urls), {"org/": "block", "a.b.org/": "allow"}
    )
    assert collect_column_by_id(verdicts_df, "rule") == ["a.b.org/", "org/", None, None]


def test_supports_custom_vocabulary(spark):
    pages_df = pages(spark, ["a-b", "a-b-c", "casino"])
    assert collect_column_by_id(
        classify_urls(pages_df, None, UrlVocabulary((), ("a", "B", "c"), 3)), "weight"
    ) == [2, 3, 0]
    assert (
        collect_column_by_id(
            classify_urls(pages_df, None, UrlVocabulary((), ())), "verdict"
        )
        == ["allow"] * 3
    )


def test_url_column_can_share_name_with_output_column(spark):
    pages_df = pages(spark, ["http://casino.example/a"]).withColumnRenamed(
        "url", "path"
    )
    (row,) = classify_urls(pages_df, url_col="path").collect()
    assert (row.host, row.path, row.verdict) == ("casino.example", "/a", "block")
