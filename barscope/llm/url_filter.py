"""Allow or block pages by URL, and propagate blocks to the aliases of blocked URLs.

Redirects and canonical links indicate that two URLs serve the same resource. Aliases are the
connected components of the link graph, so a block propagates transitively in both directions.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barscope.llm.blocks import batches_of, iter_rows
from barscope.llm.components import connected_components
from barscope.llm.groups import Groups, select_referenced_groups
from barscope.llm.url_rules import RuleSet, Rules, split_url

# Comments and scripts are matched only to skip them; the capture group holds the candidate tags.
LINK_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
    r"|(<(?:base\s|(?:link|meta)\s(?=[^<>]*(?:canonical|refresh)))[^<>]*>)"
)
ATTRIBUTE_PATTERN = re.compile(r"""\s([\w-]+)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
REFRESH_TARGET_PATTERN = re.compile(
    r"""(?i)\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)"""
)


def classify_urls(pages: DataFrame, rules: Rules, links: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule``, ``verdict`` and ``blocked_alias``.

    ``rules`` is a list or a DataFrame of any size; see ``RuleSet``. ``links`` holds redirects and
    canonical links as ``url`` and ``target``, from ``extract_page_links``,
    ``warc.extract_crawl_links``, or both. Their endpoints need not appear in ``pages``.

    A page's own rule takes precedence, so an allowed URL stays allowed even if its aliases are
    blocked. A page with no matching rule is allowed unless a rule blocks one of its aliases, in
    which case ``blocked_alias`` is the lexicographically smallest such alias.

    A URL that is null or lacks ``://`` has an empty host and path, no rule and no aliases. Ties
    between rules of equal length resolve to allow. Duplicate rows get the same verdict, and empty
    input returns no rows. Input columns are preserved unless they collide with the five new ones.
    """
    rule_set = RuleSet(pages.sparkSession, rules)
    keyed_pages = pages.select(
        F.struct("*").alias("page"), "url", _normalise_url("url").alias("address")
    )
    blocked_aliases = select_referenced_groups(
        _find_blocked_aliases(links, rule_set), keyed_pages, F.col("address")
    )
    joined = blocked_aliases.attach_to(rule_set.attach_to(keyed_pages), "address")

    blocked_alias = F.when(F.col("rule").isNull(), F.col("group.blocked"))
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("rule.name"),
        "verdict": F.coalesce(
            "rule.verdict", F.when(blocked_alias.isNull(), "allow").otherwise("block")
        ),
        "blocked_alias": blocked_alias,
    }
    input_columns = {
        name: F.col("page")[name]
        for name in pages.columns
        if name.lower() not in new_columns
    }
    return joined.select(
        *(column.alias(name) for name, column in (input_columns | new_columns).items())
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return ``url`` and absolute ``target`` for each canonical link and meta refresh in ``html``.

    Null pages, unparseable targets, and tags inside comments or scripts are skipped.
    """
    tags = F.array_remove(F.regexp_extract_all("html", F.lit(LINK_TAG_PATTERN)), "")

    def resolve_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = (
            (url, target)
            for url, tags in iter_rows(batches)
            for target in _extract_targets(url, tags or ())
        )
        return batches_of(links, pa.schema({"url": pa.string(), "target": pa.string()}))

    page_tags = pages.filter(F.col("url").isNotNull()).select("url", tags.alias("tags"))
    return page_tags.mapInArrow(resolve_links, "url string, target string")


def _extract_targets(base_url: str, tags: Sequence[str]) -> Iterator[str]:
    for tag in tags:
        tag_name = tag[1:5].lower()
        attrs = {
            name.lower(): html.unescape(v.strip("\"'"))
            for name, v in ATTRIBUTE_PATTERN.findall(tag)
        }
        if tag_name == "meta" and attrs.get("http-equiv", "").lower() == "refresh":
            refresh_match = REFRESH_TARGET_PATTERN.match(attrs.get("content", ""))
            raw_target = refresh_match and refresh_match[1]
        elif tag_name == "base" or "canonical" in attrs.get("rel", "").lower().split():
            raw_target = attrs.get("href")
        else:
            continue
        try:
            target = raw_target and urljoin(base_url, raw_target.strip())
        except ValueError:
            continue
        if target and tag_name == "base":
            base_url = target
        elif target:
            yield target


def _normalise_url(url: Column | str) -> Column:
    """Normalise the URL to its host, path and query, or null if it has no host."""
    host, path, query = split_url(url)
    return F.concat(F.nullif(host, F.lit("")), F.regexp_replace(path, "^$", "/"), query)


def _find_blocked_aliases(links: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Map each normalised URL (``key``) to the smallest blocked URL in its component, if any."""
    nodes = connected_components(
        links.select(_normalise_url("url"), _normalise_url("target")).toDF("a", "b")
    )
    nodes_with_rules = rule_set.attach_to(
        nodes.withColumn("url", F.concat(F.lit("://"), "node"))
    )
    min_blocked_url = F.min(
        F.when(F.col("rule.verdict") == "block", F.col("node"))
    ).alias("blocked")
    by_component = nodes_with_rules.groupBy(F.col("component").alias("key"))
    components = Groups(
        by_component.agg(F.count("*").alias("members"), min_blocked_url)
    )
    aliases = components.attach_to(nodes, "component").selectExpr(
        "node AS key", "group.blocked"
    )
    return aliases.filter("blocked IS NOT NULL")
