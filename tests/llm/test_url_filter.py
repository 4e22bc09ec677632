"""Tests for URL filtering. All URLs are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from layerloom.llm import queries
from layerloom.llm.url_filter import filter_urls
from tests.llm.corpora import make_dataframe, preserves_extra_columns, make_random_text

PAGE_SCHEMA = pa.schema({"url": pa.string(), "bad": pa.bool_()})
LONG_PATH = "/deep" * 2000

EXPECTED_BY_URL = {
    "https://WWW.Example.ORG/es/a?x=/en/#y": (
        "www.example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://example.org/EN/17": ("example.org", "/EN/17", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "x://com/de/\nb://c": ("com", "/de/\nb://c", "com/de/", "block"),
    "http://a.com/fr/": ("a.com", "/fr/", "com/fr/", "allow"),
    "http://sitcom/de/": ("sitcom", "/de/", None, "allow"),
    "http://Ä.org:80/": ("Ä.org:80", "/", None, "allow"),
    "http://b.org?next=/es/": ("b.org", "", None, "allow"),
    f"http://c.net{LONG_PATH}": ("c.net", LONG_PATH, None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_applies_longest_matching_rule_and_handles_malformed_urls(spark, natively):
    pages_df = make_dataframe(
        spark, [(url, None) for url in EXPECTED_BY_URL] * 2, PAGE_SCHEMA
    )
    rows = natively(filter_urls(pages_df, queries.URL_RULES))
    assert len(rows) == 2 * len(EXPECTED_BY_URL) and preserves_extra_columns(
        rows, but=["host"]
    )
    assert all(
        (row.host, row.path, row.rule, row.verdict) == EXPECTED_BY_URL[row.url]
        for row in rows
    )


def test_templates_are_generalised_merged_and_classified_by_smoothed_purity(spark):
    names = make_random_text(1, 8).split()
    pages = [(f"shop.net/user/{name}/ads", True) for name in names] + [
        (f"shop.net/user/{n}/cv", False) for n in names
    ]
    pages += [(f"shop.net/news/{i}.html", i == 0) for i in range(20)]
    pages += [
        (f"shop.net/{segment}/{i}", i < 2 or None)
        for segment in ("tag", "topic")
        for i in range(3)
    ]
    pages += [(f"lone.net/tag/{i}", i < 2 or None) for i in range(3)]
    pages += [(f"shop.net/help/{i:08x}", None) for i in range(0xA0, 0xA3)]
    expected = {
        "shop.net/user/newcomer/ads": ("/user/*/ads", 9 / 10, "block"),
        "shop.net/user/another/cv": ("/user/*/cv", 1 / 10, "allow"),
        "shop.net/news/999.html": ("/news/{n}.html", 2 / 22, "allow"),
        "shop.net/topic/77/": ("/{tag|...}/{n}", 5 / 6, "block"),
        "lone.net/tag/77": ("/tag/{n}", 3 / 4, "allow"),
        "shop.net/help/0123abcd": ("/help/{id}", 1 / 2, "allow"),
    }
    pages = [
        (f"http://{url}", is_bad)
        for url, is_bad in [*pages, *dict.fromkeys(expected).items()]
    ]
    rows = {
        row.url: row
        for row in filter_urls(
            make_dataframe(spark, pages, PAGE_SCHEMA), is_bad=col("bad")
        ).collect()
    }
    for url, (template, purity, verdict) in expected.items():
        row = rows[f"http://{url}"]
        assert (row.template, row.purity, row.verdict) == (
            template,
            pytest.approx(purity),
            verdict,
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(make_dataframe(spark, [], PAGE_SCHEMA), queries.URL_RULES).collect()
        == []
    )
