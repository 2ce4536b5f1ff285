"""Tests for URL rule matching and the underlying Bloom filter cascade."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from marketloom.definitions import load_sql_definition
from marketloom.llm import queries
from marketloom.llm.bloom_cascade import BloomCascade
from marketloom.llm.url_filter import classify_urls
from tests.comparing import assert_matches_sql, assert_rows_equal, get_final_plan
from tests.llm.corpus import with_conflicting_columns

RULES_SCHEMA = "verdict string, host string, path string"
LONG_HOST = "a." * 100_000 + "net"
VERDICT_CASES = [
    ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    (
        "x://M.WWW.Example.COM/en/?q",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com?next=/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("http://ÉCOLE.net/fr/a\nb#c", "École.net", "/fr/a\nb", "net/fr/", "block"),
    ("a://net/es/b://example.com/", "net", "/es/b://example.com/", "net/es/", "block"),
    (f"http://{LONG_HOST}/es/", LONG_HOST, "/es/", "net/es/", "block"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_bloom_cascade_is_exact_for_all_known_keys(spark):
    all_keys_df = spark.range(60_000).select(F.col("id").cast("string").alias("key"))
    is_member = F.col("key").cast("int") % 7 == 0
    cascade = BloomCascade.build(all_keys_df.where(is_member), all_keys_df, 60_000)
    assert len(cascade.levels) > 2
    assert all_keys_df.where(cascade.contains(F.col("key")) != is_member).isEmpty()


def test_url_verdicts_match_sql_without_udfs_joins_or_shuffles(spark, small_dir):
    verdicts_df = queries.url_verdicts(spark, small_dir)
    assert_matches_sql(verdicts_df, load_sql_definition("url_verdicts"), small_dir)
    assert not re.search(
        "Join|Exchange|Python|Arrow|Pandas", get_final_plan(verdicts_df)
    )


def test_handles_edge_case_urls_and_conflicting_columns(spark):
    rows = [(url, None, 7) for url, *_ in VERDICT_CASES]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "url string, page_id int, Host int")
    )
    verdicts_df = classify_urls(
        pages_df, spark.createDataFrame(list(queries.URL_RULES), RULES_SCHEMA)
    )
    added_columns = ["host", "path", "rule", "verdict"]
    assert (
        verdicts_df.columns
        == [name for name in pages_df.columns if name != "Host"] + added_columns
    )
    assert_rows_equal(
        verdicts_df.where("best = 'extra'").select("url", *added_columns).collect(),
        VERDICT_CASES,
    )


def test_handles_edge_case_rules_and_ties(spark):
    rules = [
        ("allow", "a.org", "/x"),
        ("block", "A.ORG", "/x"),
        ("allow", "b.org", "/"),
        ("block", "org", "/xy"),
        ("allow", "c.org", None),
        ("allow", "d.or", "g/"),
        ("perhaps", "d.org", "/"),
        ("allow", None, "/"),
    ]
    expected = [
        ("http://a.org/xy", "a.org/x", "block"),
        ("http://b.org/xy", "b.org/", "allow"),
        ("http://c.org", "c.org", "allow"),
        ("http://d.org/", None, "block"),
    ]
    pages_df = spark.createDataFrame([row[:1] for row in expected], "url string")
    verdicts_df = classify_urls(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), default="block"
    )
    assert_rows_equal(verdicts_df.select("url", "rule", "verdict").collect(), expected)


def test_multi_pass_classification_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_host_and_path(max_depth: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcde", k=rng.randint(2, max_depth)))
        return host, "/" + "".join(rng.choices("xyz", k=rng.randint(1, max_depth - 1)))

    rules = {
        generate_host_and_path(3): rng.choice(["allow", "block"]) for _ in range(300)
    }
    expected = []
    for host, path in (generate_host_and_path(4) for _ in range(3000)):
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        verdict = rules.get(best_match, "allow")
        expected.append(
            (
                f"http://{host}{path}",
                host,
                path,
                best_match and "".join(best_match),
                verdict,
            )
        )

    pages_df = spark.createDataFrame([row[:1] for row in expected], "url string")
    rules_df = spark.createDataFrame(
        [(verdict, *rule) for rule, verdict in rules.items()], RULES_SCHEMA
    )
    assert_rows_equal(
        classify_urls(pages_df, rules_df, rules_per_cascade=150).collect(), expected
    )


def test_handles_empty_tables(spark):
    pages_df = spark.sql("SELECT 'http://example.com/en/' AS url")
    rules_df = spark.createDataFrame(list(queries.URL_RULES), RULES_SCHEMA)
    assert classify_urls(pages_df.limit(0), rules_df).collect() == []
    assert classify_urls(pages_df, rules_df.limit(0)).first()[-2:] == (None, "allow")
