"""Tests that the Bloom filter cascade is exact and URL verdicts agree with naive matching."""

import pytest
from pyspark.sql.functions import col

from playweave.llm import jobs, jobs_sql
from playweave.llm.bloom_cascade import BloomCascade
from playweave.llm.tables import PAGES
from playweave.llm.urls import filter_urls, create_rules_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    create_corpus_dataset,
    table,
    add_extra_columns,
)
from tests.support import configured, get_physical_plan, collect_tuples

HOSTS = [
    "net",
    "Example.NET",
    "a.example.net",
    "badexample.net",
    "xnet",
    "example.com",
    "É.org",
]
HOSTS += ["", "example.org"]
HOSTS += [
    "a.net:80",
    "u@casino.example.org",
    "casinos.com",
    "a.net.",
    ".net",
    "a." * 5000 + "net",
]
URL_SUFFIXES = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/de/x?y",
    "/fr/#z",
    "?/en/",
    "/fr/://b.net/",
    "/\n",
]


def test_cascade_is_exact_with_high_false_positive_rate_filters(spark):
    universe_df = spark.range(20_000).select(col("id").cast("string").alias("key"))
    listed_df = universe_df.filter("key % 7 = 0")
    cascade = BloomCascade.build(
        listed_df.union(listed_df), universe_df, error_share=0.2
    )
    assert len(cascade.levels) >= 4
    assert sum(level.size for level in cascade.levels) * 64 < 20 * listed_df.count()
    matched_df = cascade.only_listed(universe_df)
    assert sorted(collect_tuples(matched_df)) == sorted(collect_tuples(listed_df))


def test_verdicts_match_sql_without_join_or_shuffle(spark, corpus, tmp_path):
    urls = [None, "", "example.net/en/", "://"] + [
        f"http://{h}{s}" for h in HOSTS for s in URL_SUFFIXES
    ]
    for data in (corpus, create_corpus_dataset(tmp_path, pages=[*enumerate(urls * 2)])):
        verdicts_df = jobs.url_verdicts(spark, data.folder)
        data.assert_matches(verdicts_df, jobs_sql.URL_VERDICTS)
        assert_no_python_udfs(verdicts_df)
        assert "Join" not in get_physical_plan(
            verdicts_df
        ) and "Exchange" not in get_physical_plan(verdicts_df)


@pytest.mark.parametrize("cascade_bytes, cascades", [("9000", 2), ("1000000", 1)])
def test_large_blocklist_matches_set_lookup(spark, tmp_path, cascade_bytes, cascades):
    blocked = {f"h{i}.com" for i in range(0, 60_000, 3)}
    hosts = [f"{'www.' * (i % 2)}h{i}.com" for i in range(24_000)]
    (tmp_path / "hosts.txt").write_text("\n".join(blocked))
    data = create_corpus_dataset(
        tmp_path, pages=[*enumerate(f"http://{host}/" for host in hosts)]
    )
    with configured(spark, {"spark.playweave.corpus.cascadeBytes": cascade_bytes}):
        verdicts_df = jobs.url_verdicts(spark, data.folder, str(tmp_path / "hosts.txt"))
    expected = [(host, host.removeprefix("www.") in blocked) for host in hosts]
    assert sorted(
        collect_tuples(verdicts_df.selectExpr("host", "verdict = 'block'"))
    ) == sorted(expected)
    plan = get_physical_plan(verdicts_df)
    assert (
        "Join" not in plan and " AS bits" not in plan and len(plan) < 20_000 * cascades
    )
    assert plan.count("url:string") == cascades


def test_block_wins_ties_and_rules_override_blocklist(spark):
    rules = [
        ("a.com", "/x", "allow"),
        ("A.com", "/x", "block"),
        ("b.com", "/ok", "allow"),
    ]
    rules += [(None, "/", "block"), ("", "", "block"), ("d.com", None, "block")]
    expected = {
        "http://a.com/xy": ("a.com/x", "block"),
        "http://w.b.com/ok": ("b.com/ok", "allow"),
        "http://me@w.b.com.:8080/no": (None, "block"),
        "http://ab.com/": (None, "allow"),
        "http://d.com": ("d.com", "block"),
        None: (None, "allow"),
    }
    pages_df = table(spark, [(None, url) for url in expected] * 2, PAGES.ddl)
    pages_df = add_extra_columns(pages_df, "host", "verdict", "key", "hits")
    blocklist_df = table(spark, [("b.com",), (None,)], "host string")
    verdicts_df = filter_urls(pages_df, create_rules_df(spark, rules), blocklist_df)
    assert {
        row.url: (row.rule, row.verdict) for row in verdicts_df.collect()
    } == expected
    assert verdicts_df.count() == pages_df.count()
    assert_extra_columns_preserved(verdicts_df, "key", "hits")


def test_rules_with_many_depths_and_lengths_match_naive_prefix_search(spark):
    rules = [
        (
            "a." * depth + "com",
            "/" + "p" * length,
            ("allow", "block")[(depth + length) % 3 > 0],
        )
        for depth in range(30)
        for length in range(1, 800, 2)
    ]
    urls = [
        ("a." * depth + tld, "/" + "p" * length + suffix)
        for depth, length in [(0, 0), (0, 1), (1, 2), (3, 40), (31, 805)]
        for tld in ("com", "xcom")
        for suffix in ("", "q")
    ]

    def match_longest_rule(host: str, path: str) -> tuple:
        matches = [
            (len(domain + prefix), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return host, path, *max(matches, default=(0, "allow", None))[1:]

    pages_df = table(
        spark, [(1, f"http://{host}{path}") for host, path in urls], PAGES.ddl
    )
    rules_df = table(spark, rules, "host string, path string, verdict string")
    verdicts_df = filter_urls(pages_df, rules_df, table(spark, [], "host string"))
    actual = collect_tuples(verdicts_df.select("host", "path", "verdict", "rule"))
    assert len(rules) > 10_000 and sorted(actual) == sorted(
        match_longest_rule(*url) for url in urls
    )


def test_allows_all_urls_when_rules_and_blocklist_are_empty(spark):
    pages_df = table(spark, [(1, "http://a.net/")], PAGES.ddl)
    verdicts_df = filter_urls(
        pages_df, create_rules_df(spark, []), table(spark, [], "host string")
    )
    assert collect_tuples(verdicts_df.select("rule", "verdict")) == [(None, "allow")]
