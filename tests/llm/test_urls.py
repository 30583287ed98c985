import random

import pytest
from pyspark.sql import functions as F

from tellerhouse.crosscheck import build_crosscheck_sql
from tellerhouse.llm import queries
from tellerhouse.llm.bloom import BlockedBloomFilter
from tellerhouse.llm.urls import classify_urls, create_url_rules
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"
BLOCKLIST_SCHEMA = "url string, page_only boolean"


def collect_url_verdicts(spark, urls, rules_df, *columns, **options):
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, enumerate(urls)))
    return dict(
        zip(
            urls,
            (
                row[1:]
                for row in collect_sorted_rows(
                    classify_urls(pages_df, rules_df, **options), "page_id", *columns
                )
            ),
        )
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://WWW.Example.NET/en/1?x=/de/": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://example.com/de/#://org/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "https://\u00c9.internet/": ("\u00c9.internet", "/", None, "allow"),
        "://org/fr/\n"
        + "a" * 100_000: ("org", "/fr/\n" + "a" * 100_000, "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        collect_url_verdicts(
            spark,
            expected,
            create_url_rules(spark, queries.URL_RULES),
            "host",
            "path",
            "rule",
            "verdict",
        )
        == expected
    )


def test_url_normalization_prevents_blocklist_bypass(spark):
    rule_rows = [
        ("spam.example", "block"),
        ("spam.example/", "allow"),
        ("ours.shop.example", "allow"),
        ("example", None),
    ]
    blocklist_rows = [
        ("HTTPS://Shop.example:443//%62ad/", None),
        ("news.example/item?b=2&a=1", True),
        (None, False),
    ]
    expected = {
        "http://user:pw@a.shop.example.:8080/bad/": ("block", "shop.example/bad/"),
        "http://shop.example/good/../%62%61d/./x": ("block", "shop.example/bad/"),
        "http://shop.example/bad%2Fx+%zz%": ("allow", None),
        "http://ours.shop.example/bad/": ("allow", "ours.shop.example/"),
        "http://spam.example": ("block", "spam.example/"),
        "http://news.example/item?a=1&utm_source=feed&b=2#top": (
            "block",
            "news.example/item?a=1&b=2",
        ),
        "http://news.example/item?a=1": ("allow", None),
        "http://m.news.example/item?a=1&b=2": ("allow", None),
    }
    lookup_dfs = make_df(spark, "url string, verdict string", rule_rows), make_df(
        spark, BLOCKLIST_SCHEMA, blocklist_rows
    )
    assert (
        collect_url_verdicts(
            spark,
            expected,
            lookup_dfs[0],
            "verdict",
            "listed_as",
            blocklist=lookup_dfs[1],
        )
        == expected
    )


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_exact_join_removes_bloom_filter_false_positives(
    spark, no_broadcast, max_blocks
):
    blocklist_df = make_df(
        spark, "url string", [(f"site{n}.example/",) for n in range(0, 4000, 2)]
    )
    site_ids = [*range(600), *[8] * 300]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(n or None, f"http://www.site{n}.example/a") for n in site_ids],
    )
    actual = collect_sorted_rows(
        classify_urls(
            pages_df, create_url_rules(spark, {}), blocklist_df, max_blocks=max_blocks
        ),
        "page_id",
        "verdict",
    )
    assert_rows_equal(
        actual, [(n or None, "allow" if n % 2 else "block") for n in site_ids]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).select("id", F.col("id").cast("string").alias("key"))
    candidates_df = BlockedBloomFilter.of(
        keys_df.filter("id < 20000"), "key"
    ).possible_hits(keys_df, "key")
    assert candidates_df.filter("id < 20000").count() == 20_000
    assert candidates_df.filter("id >= 20000").count() < 0.003 * 80_000


def test_empty_tables(spark):
    assert (
        collect_url_verdicts(
            spark, [], create_url_rules(spark, queries.URL_RULES), "verdict"
        )
        == {}
    )
    assert collect_url_verdicts(
        spark, ["http://a/"], create_url_rules(spark, {}), "verdict", default="block"
    ) == {"http://a/": ("block",)}


def test_url_filter_matches_duckdb_without_python_udfs(spark, tmp_path, written_plans):
    rng = random.Random(10)
    fragments = [
        "example",
        ".net",
        "net",
        ".COM",
        ".org",
        "example.net",
        "example.com",
        "/en/",
        "/de/",
        "/fr/",
        *"/.?#:",
    ]
    urls = [
        rng.choice(["http://", "http://", ""]) + "".join(rng.choices(fragments, k=4))
        for _ in range(3000)
    ]
    make_df(spark, PAGES_SCHEMA, enumerate(urls)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    result_df = queries.url_filter(spark, str(tmp_path))
    assert_matches_sql(
        result_df.drop("verdict"),
        build_crosscheck_sql("longest_url_rules"),
        str(tmp_path),
    )
    result_df.write.format("noop").mode("append").save()
    assert not [plan for plan in written_plans if "Python" in plan or "InArrow" in plan]
