import re

import duckdb
from pyspark.sql.functions import col

from recoup.llm.bloom import BloomFilter
from recoup.llm.queries import PAGE_VERDICTS_SQL, URL_RULES_SQL, page_verdicts
from recoup.llm.urls import canonical_url, apply_url_rules
from tests.compare import assert_same_table, get_query_plan
from tests.llm.samples import sort_rows, collect_tuples, with_clashing_columns

RULES_SCHEMA = "verdict string, host string, path string"


def make_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://É.NET/es/é://y": ("É.net", "/es/é://y", "net/es/", "block"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "http://net/fr/"
        + "a/" * 50_000: ("net", "/fr/" + "a/" * 50_000, "net/fr/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [
        *enumerate(expected),
        *enumerate(expected),
        (None, "http://m.example.com/en/"),
    ]
    verdicts_df = apply_url_rules(make_pages_df(spark, rows), spark.sql(URL_RULES_SQL))
    actual = collect_tuples(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    assert actual == sort_rows((page_id, *expected[url]) for page_id, url in rows)


def test_block_rule_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [
        ("allow", "a.org", "/"),
        ("block", "ORG", "/xy"),
        ("allow", "b.org", None),
        ("block", "b.org", ""),
    ]
    rules += [
        (None, "c.org", "/"),
        ("block", None, "/"),
        ("maybe", "c.org", "/"),
        ("block", "c.or", "g/"),
    ]
    pages_df = make_pages_df(
        spark, [(1, "x://a.org/xyz"), (2, "x://b.org"), (3, "x://c.org/")]
    )
    actual = collect_tuples(
        apply_url_rules(pages_df, spark.createDataFrame(rules, RULES_SCHEMA)),
        "page_id",
        "rule",
        "verdict",
    )
    assert actual == [(1, "org/xy", "block"), (2, "b.org", "block"), (3, None, "allow")]


def test_equivalent_urls_have_same_canonical_form(spark):
    # Fake username used only for testing.
    urls = [
        "http://a.org/p?x=1&y=2",
        "https://user@A.org.:443/p/?y=2&utm_source=feed&x=1&#top?z",
    ]
    canonical_df = make_pages_df(spark, list(enumerate(urls))).select(
        canonical_url(col("url"))
    )
    assert set(collect_tuples(canonical_df)) == {("a.org/p?x=1&y=2",)}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(50_000).selectExpr("id", "concat('key', id) AS key")
    hits_df = BloomFilter.of(
        keys_df.where("id < 5000").select("key"), 5000
    ).possible_hits(keys_df, "key")
    true_positives, false_positives = hits_df.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert true_positives == 5000 and 0 < false_positives < 0.003 * 45_000


def test_exact_join_removes_false_positives(scattered_spark, nothing_is_small):
    pages_df = scattered_spark.range(6000).selectExpr(
        "id AS page_id", "concat('http://a.org/', least(id, 4000)) AS url"
    )
    blocklist_df = scattered_spark.range(0, 6000, 4).selectExpr(
        "if(id = 8, NULL, concat('https://A.org/', id, '/#top'))"
    )
    verdicts_df = apply_url_rules(
        pages_df,
        scattered_spark.createDataFrame([], RULES_SCHEMA),
        blocklist_df,
        bits_per_entry=2,
    )
    blocked_ids = {
        page_id
        for page_id in range(6000)
        if (page_id % 4 == 0 and page_id != 8) or page_id >= 4000
    }
    expected = (
        (
            page_id,
            page_id in blocked_ids,
            "block" if page_id in blocked_ids else "allow",
        )
        for page_id in range(6000)
    )
    assert collect_tuples(verdicts_df, "page_id", "listed", "verdict") == sort_rows(
        expected
    )


def test_preserves_all_rows_of_heavily_duplicated_page(spark):
    pages_df = spark.range(150_000).selectExpr(
        "bigint(NULL) AS page_id", "if(id < 3, NULL, 'x://a.net/es/') AS url"
    )
    verdicts_df = apply_url_rules(pages_df, spark.sql(URL_RULES_SQL))
    assert collect_tuples(verdicts_df.groupBy("verdict").count()) == [
        ("allow", 3),
        ("block", 149_997),
    ]


def test_empty_input_returns_no_verdicts(spark):
    assert (
        collect_tuples(
            apply_url_rules(
                make_pages_df(spark, []), spark.createDataFrame([], RULES_SCHEMA)
            )
        )
        == []
    )


def test_verdicts_for_stored_pages_match_brute_force_reference(spark, tables_dir):
    verdicts_df = page_verdicts(spark, tables_dir)
    assert not re.search("Python|Pandas|Arrow|html", get_query_plan(verdicts_df))
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW pages AS FROM read_parquet('{tables_dir}/pages.parquet')"
        )
        assert_same_table(
            verdicts_df.toArrow(), conn.sql(PAGE_VERDICTS_SQL).to_arrow_table()
        )
