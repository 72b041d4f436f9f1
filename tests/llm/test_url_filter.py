import re
from fnmatch import fnmatchcase
from random import Random

import pytest
from pyspark.errors import PySparkException

from kerfwise.llm import queries, url_filter
from kerfwise.llm.queries_sql import URL_VERDICTS_SQL
from kerfwise.llm.url_filter import drop_blocked, index_rules, classify_urls
from kerfwise.operators.layout import create_local_dataframe
from tests.llm.support import (
    assert_native_plan,
    make_documents_df,
    collect_sorted,
    lower,
    get_physical_plan,
)
from tests.support import assert_same_rows, run_sql

PAGES = "page_id bigint, url string"
RULES = "action string, host string, path string"

# All URLs in this module are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "a.com/en/",
    "://",
    "http://A.COM",
    "x://com?q=/en/",
    "h://a.com#/en/",
    "h://b/?u=h://a.com/en/",
]


def reference_rule_match(
    page_id: int | None, url: str | None, rules: list[tuple]
) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (-len(domain + prefix), action != "block", domain + prefix, action)
        for action, domain, prefix in (
            (action, lower(domain), prefix or "") for action, domain, prefix in rules
        )
        if fnmatchcase(f".{host}", f"*.{domain or '*'}")
        and fnmatchcase(path, f"{prefix}*")
    ]
    return (
        page_id,
        host,
        path,
        *(min(matching_rules)[2:] if matching_rules else (None, "allow")),
    )


@pytest.mark.parametrize(
    "index_bytes", [url_filter.MAX_INDEX_BYTES, 0], ids=["looked up", "joined"]
)
def test_indexed_rule_matching_agrees_with_reference(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(url_filter, "MAX_INDEX_BYTES", index_bytes)
    rng = Random(1)

    def join_random_parts(parts: list[str], separator: str) -> str:
        return separator.join(rng.choices(parts, k=rng.randint(1, 3)))

    host_labels = ["a", "ab", "B", "com", "x-com", "é"]
    path_segments = ["en", "eng", "EN", "a.b", "a+b", "(", "\\E", "x\ny", ""]
    urls = [
        f"https://{join_random_parts(host_labels, '.')}/{join_random_parts(path_segments, '/')}{rng.choice(['', '?en/', '#x'])}"
        for _ in range(600)
    ]
    pages = [
        *enumerate([*urls, *EDGE_CASE_URLS, "http://a.com/en/" + "ab/" * 100_000]),
        (0, urls[0]),
        (None, urls[1]),
    ]
    rules = [
        (
            rng.choice(["allow", "block"]),
            join_random_parts([*host_labels, "*", "a*"], "."),
            "/" + join_random_parts([*path_segments, "*", "*n"], "/"),
        )
        for _ in range(300)
    ]
    rules += [
        ("block", None, "/eng"),
        ("block", "é", None),
        ("allow", "com", "/en"),
        *[("block", "com", "/en")] * 2,
    ]
    expected = [reference_rule_match(*page, rules) for page in pages]
    pages_df = make_documents_df(spark, pages, PAGES)
    rules_df = create_local_dataframe(spark, rules, RULES)
    classified_df = classify_urls(pages_df, rules_df)
    assert_native_plan(classified_df)
    assert (
        collect_sorted(classified_df) == collect_sorted(expected)
        and len({row[3] for row in expected}) > 40
    )
    allowed_df = drop_blocked(pages_df, rules_df)
    assert allowed_df.dtypes == pages_df.dtypes
    assert collect_sorted(allowed_df.select("page_id")) == collect_sorted(
        row[:1] for row in expected if row[4] == "allow"
    )


def test_large_blocklist_does_not_shuffle_pages(spark):
    rules_df = create_local_dataframe(
        spark, [("block", f"site{i}.example", "/") for i in range(0, 40_000, 2)], RULES
    )
    pages_df = spark.range(40_000).selectExpr(
        "id AS page_id", "'https://www.site' || id || '.example/a' AS url"
    )
    allowed_df = drop_blocked(pages_df, rules_df)
    assert not re.search("Exchange|Join|from_json", get_physical_plan(allowed_df))
    assert sorted(row.page_id for row in allowed_df.collect()) == list(
        range(1, 40_000, 2)
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    urls = ["h://www.shop.com/en/1", "h://www.news.com/en/2", "h://www.news.com/de/3"]
    rules = [
        ("block", "www.shop.com", "/en/"),
        ("block", "news.com", "/de"),
        ("allow", "*", "/d*"),
    ]
    index_df = index_rules(
        create_local_dataframe(spark, rules, RULES),
        make_documents_df(spark, enumerate(urls), PAGES),
    )
    token_by_rule = dict(index_df.select("rule", "token").collect())
    assert token_by_rule == {
        "www.shop.com/en/": "shop",
        "news.com/de": "news",
        "*/d*": "",
    }


def test_handles_empty_tables_and_rejects_unknown_actions(spark):
    pages_df = make_documents_df(spark, [(1, "h://a/b")], PAGES)
    assert collect_sorted(
        classify_urls(pages_df, create_local_dataframe(spark, [], RULES), "block")
    ) == [(1, "a", "/b", None, "block")]
    assert classify_urls(
        make_documents_df(spark, [], PAGES),
        create_local_dataframe(spark, [("block", "a", "/")], RULES),
    ).isEmpty()
    with pytest.raises(PySparkException, match="must be allow or block"):
        classify_urls(
            pages_df, create_local_dataframe(spark, [("deny", "a", "/")], RULES)
        )


def test_query_matches_reference_sql(spark, tables):
    assert_same_rows(
        queries.url_verdicts(spark, tables), run_sql(tables, URL_VERDICTS_SQL)
    )
