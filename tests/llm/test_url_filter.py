"""Tests for URL filtering with explicit rules and learned path templates, using synthetic URLs."""

import pytest
from pyspark.sql.functions import col

from linkpace.llm.jobs import URL_RULES, url_verdicts
from linkpace.llm.url_filter import (
    Rule,
    TemplateTreeConfig,
    filter_urls,
    is_low_quality,
)
from tests.llm.samples import with_extra_columns
from tests.support import assert_rows, frame, get_physical_plan

PAGE_SCHEMA = "url string, bad boolean"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "https://WWW.Example.com/en/A?x=/1",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/1#top",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com?to=http://net/es/", "example.com", "", None, "allow"),
        ("://É.net/es/\n", "É.net", "/es/\n", "net/es/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("http://a.org" + "/x" * 20_000, "a.org", "/x" * 20_000, None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages_df = with_extra_columns(
        frame(spark, PAGE_SCHEMA, [(row[0], None) for row in expected]),
        "host",
        "rule",
        "shape",
        "pages",
    )
    result_df = filter_urls(
        pages_df, col("bad"), URL_RULES, TemplateTreeConfig(levels=2)
    )
    assert_rows(
        result_df.select("url", "host", "path", "rule", "verdict", "shape"),
        [(*row, "mine") for row in expected],
    )


@pytest.mark.parametrize("large", [False, True])
def test_generalises_merges_and_classifies_templates(spark, request, large):
    if large:
        request.getfixturevalue("nothing_is_small")
    names = [a + b for a in "ghijkl" for b in "mnopq"]
    rows_by_kind = {
        "ads": [(f"x://a.org/ads/{n}", True) for n in range(30)]
        + [("x://a.org/ads/999", None)],
        "promo": [(f"x://a.org/promo/{name}", name != "gm") for name in names],
        "news": [(f"x://a.org/news/{n}.html", n == 0) for n in range(60)],
        "users": [
            (f"x://a.org/{name}/home", n % 3 == 0) for n, name in enumerate(names)
        ],
        "other host": [(f"x://b.org/ads/{n}", False) for n in range(30)],
        "few labels": [("x://c.org/ads/1", True)] * 2,
        "all bad": [(f"x://d.org/{name}", True) for name in names],
        "excused": [("x://d.org/about", True)],
    }
    pages_df = frame(
        spark,
        f"{PAGE_SCHEMA}, kind string",
        [(*row, kind) for kind, rows in rows_by_kind.items() for row in rows],
    )
    result_df = filter_urls(pages_df, col("bad"), [Rule("allow", "d.org", "/about")])
    assert_rows(
        result_df.select("kind", "template", "verdict").distinct(),
        [
            ("ads", "/ads#2/*", "block"),
            ("promo", "/ads#2/*", "block"),
            ("news", "/news/*", "allow"),
            ("users", "/*/*", "allow"),
            ("other host", "/*/*", "allow"),
            ("few labels", "/*/*", "allow"),
            ("all bad", "/*", "block"),
            ("excused", "/*", "allow"),
        ],
    )
    assert result_df.count() == pages_df.count()


def test_distinguishes_low_quality_pages_from_prose(spark):
    prose = "Plain words, and more of them. " * 20
    pages = [
        (f"<script>{'{};' * 500}</script><p>{prose}</p>", False),
        (f"<p>{prose.replace(' ', '&amp;## ')}</p>", True),
        (f"<style>{prose}</style>Not found", True),
        (None, None),
    ]
    result_df = frame(spark, "html string, junk boolean", pages).select(
        "html", is_low_quality(col("html"))
    )
    assert_rows(result_df, pages)


def test_empty_input_returns_empty_result(spark):
    assert filter_urls(frame(spark, PAGE_SCHEMA, []), col("bad")).isEmpty()


def test_job_classifies_every_page_without_python_udfs(spark, small_dir):
    result_df = url_verdicts(spark, small_dir)
    assert result_df.count() == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    assert {row.verdict for row in result_df.collect()} == {"allow", "block"}
    assert "Python" not in get_physical_plan(result_df)
