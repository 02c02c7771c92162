from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from barscope.llm import groups, queries, url_rules
from barscope.llm.queries import URL_RULES
from barscope.llm.url_filter import classify_urls, extract_page_links
from barscope.llm.url_rules import Rule, RuleSet
from tests.llm.corpora import (
    PAGES_SCHEMA,
    create_df,
    read_parquet_rows,
    with_conflicting_columns,
)

LINKS_SCHEMA = "url string, target string"
RULES = "verdict string, host string, path string"

# All URLs and pages in this module are synthetic.
ODD_URLS = [
    None,
    "",
    "example.com/en/",
    "http://EXAMPLE.com/en/a?b=http://x.net/es/#c",
    "https://a.www.example.com/en/",
    "https://awww.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com/en",
    "http://example.com",
    "http://example.com?x/en/",
    "http://example.com:80/en/",
    "://net/es/\nx",
    "http://É.net/fr/" + "long/" * 100_000,
    "http:///en/",
]


def plain_verdict(url: str | None) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = host_and_path.partition("/")[0]
    host, path = host.encode().lower().decode(), host_and_path[len(host) :]
    host_rules = [rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}")]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, rule and rule.host + rule.path, rule.verdict if rule else "allow"


def run_url_filter(spark, urls, links=(), rules=URL_RULES) -> list:
    pages = with_conflicting_columns(
        create_df(spark, enumerate(urls), "page_id long, url string")
    )
    return (
        classify_urls(pages, rules, create_df(spark, links, LINKS_SCHEMA))
        .orderBy("page_id")
        .collect()
    )


def test_corpus_pages_get_verdict_of_longest_matching_rule(spark, medium_tables):
    expected = {
        p["page_id"]: plain_verdict(p["url"])
        for p in read_parquet_rows(medium_tables, "pages")
    }
    rows = queries.url_verdicts(spark, medium_tables).collect()
    assert {row[0]: row[1:5] for row in rows} == expected


@pytest.mark.parametrize("rules_per_list", [1, 64])
def test_classifies_edge_case_and_duplicate_urls(
    spark, monkeypatch, either_join, rules_per_list
):
    monkeypatch.setattr(url_rules, "RULES_PER_LIST", rules_per_list)
    rows = run_url_filter(spark, ODD_URLS * 2)
    expected = list(map(plain_verdict, ODD_URLS * 2))
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == expected
    assert {(row.address, row["odd.name"]) for row in rows} == {("mine", "mine")}


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, either_join):
    links = [
        ("http://a.org/1", "https://hop.org/"),
        ("http://HOP.org", "http://shop.com/x#top"),
        ("http://shop.com/x", "http://bad.net/es/1"),
        ("http://bad.net/es/1", "http://moved.org/?p=1"),
        ("http://b.org/1", "http://b.org/2"),
        (None, "http://bad.net/es/2"),
        ("no url", "http://bad.net/es/3"),
    ]
    expected = {
        "https://a.org/1#part": ("block", "bad.net/es/1"),
        "http://moved.org/?p=1": ("block", "bad.net/es/1"),
        "http://moved.org/?p=2": ("allow", None),
        "http://shop.com/x": ("allow", None),
        "http://bad.net/es/1": ("block", None),
        "http://b.org/1": ("allow", None),
        "no url": ("allow", None),
        None: ("allow", None),
    }
    assert {
        r.url: (r.verdict, r.blocked_alias)
        for r in run_url_filter(spark, expected, links)
    } == expected


def test_hot_urls_span_multiple_partitions_when_rules_and_aliases_are_shuffled(
    spark, monkeypatch
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_GROUPS", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)

    rules = [Rule("block", f"s{n}.org") for n in range(30)]
    links = [(f"http://alias{n}.org/", "http://s1.org/") for n in range(50)]
    host = F.expr("array('s0', 'free', 's' || id % 50, 'alias' || id % 50)[id % 4]")
    pages = session.range(8000, numPartitions=8).select(
        F.format_string("http://%s.org/", host).alias("url")
    )
    verdicts_df = classify_urls(pages, rules, create_df(session, links, LINKS_SCHEMA))
    rows = verdicts_df.select(
        "host", "verdict", F.spark_partition_id().alias("task")
    ).collect()

    assert len(rows) == 8000
    allowed_hosts = {row.host for row in rows if row.verdict == "allow"}
    assert allowed_hosts == {"free.org", *(f"s{n}.org" for n in range(30, 50, 2))}
    for hot_host in ("s0.org", "free.org"):
        assert len({row.task for row in rows if row.host == hot_host}) > 1


def test_handles_rules_table_skewed_to_one_host(spark):
    block_rules = [("block", "Files.org", f"/u/{n}/") for n in range(0, 20_000, 2)]
    allow_rules = [("allow", "files.org", "/u/4/open"), ("allow", "files.org", "/u/6/")]
    allow_rules += [("allow", "org", None), ("allow", "mirror.files.org", "/u/")]
    rules_df = create_df(spark, block_rules + allow_rules * 2, RULES).withColumn(
        "site", F.lit("mine")
    )
    expected = {
        "http://files.org/u/2/a": ("files.org/u/2/", "block"),
        "http://a.files.org/u/19998/": ("files.org/u/19998/", "block"),
        "http://files.org/u/3/a": ("org", "allow"),
        "http://files.org/u/2": ("org", "allow"),
        "http://files.org/u/4/opened": ("files.org/u/4/open", "allow"),
        "http://files.org/u/6/a": ("files.org/u/6/", "allow"),
        "http://mirror.files.org/u/2/": ("mirror.files.org/u/", "allow"),
        "http://files.net/u/2/": (None, "allow"),
        "http://short.net/x": (None, "block"),
    }
    rows = run_url_filter(
        spark, expected, [("http://short.net/x", "http://files.org/u/8/b")], rules_df
    )
    assert {row.url: (row.rule, row.verdict) for row in rows} == expected


@pytest.mark.parametrize("rule", [("deny", "a.org"), (None, "a.org"), ("block", None)])
def test_rejects_invalid_rules(spark, rule):
    with pytest.raises(ValueError, match="a rule needs"):
        RuleSet(spark, [Rule("allow", "org"), Rule(*rule)])


def test_allow_takes_precedence_among_rules_of_equal_length(spark):
    rules = [Rule("block", "A.org", "/"), Rule("allow", "org", "/ab")]
    rows = run_url_filter(spark, ["http://a.org/ab", "http://a.org/a"], rules=rules)
    assert [row.verdict for row in rows] == ["allow", "block"]


def test_extracts_links_from_full_page_as_absolute_urls(spark):
    target_by_html = {
        '<link rel="canonical" href="../c?a=1&amp;b=2">': "http://a.org/c?a=1&b=2",
        "<LINK HREF=//b.org/x REL='alternate Canonical'/>": "http://b.org/x",
        '<base href="http://c.org/d/"><link rel=canonical href=e>': "http://c.org/d/e",
        "<p>" * 500_000
        + """<meta http-equiv="Refresh" content="0; URL='/n'">""": "http://a.org/n",
        '<meta http-equiv="refresh" content="30">': None,
        '<link rel="stylesheet" href="canonical.css">': None,
        '<!-- <link rel="canonical" href="/old"> -->': None,
        "<script>s = '<link rel=canonical href=/js>'</script>": None,
        '<link rel="canonical" href="http://[broken">': None,
        "": None,
        None: None,
    }
    rows = [(n, f"http://a.org/d/{n}", html) for n, html in enumerate(target_by_html)]
    actual = dict(
        extract_page_links(
            create_df(spark, [*rows, (None, None, rows[0][2])], PAGES_SCHEMA)
        ).collect()
    )
    assert actual == {
        url: target_by_html[html] for _, url, html in rows if target_by_html[html]
    }


def test_empty_pages_or_rules(spark):
    assert run_url_filter(spark, []) == []
    assert [
        row.verdict for row in run_url_filter(spark, ["http://x.net/es/"], rules=[])
    ] == ["allow"]
