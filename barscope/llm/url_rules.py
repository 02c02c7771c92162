"""Find the longest matching host and path rule for each URL, for rule sets of any size."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barscope.llm.groups import Groups, select_referenced_groups
from barscope.storage.scratch import materialize, materialize_with_metrics

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Maximum rules per host for a linear scan. Hosts with more are matched by a join on path prefix.
RULES_PER_LIST = 64


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


Rules = DataFrame | Sequence[Rule]


def split_url(url: Column | str) -> tuple[Column, Column, Column]:
    """Split a URL into ASCII-lowercased host, path and query; all are empty without ``://``."""
    parts = (
        F.regexp_extract(url, URL_PARTS_PATTERN, group_index)
        for group_index in (1, 2, 3)
    )
    host, path, query = (F.coalesce(part, F.lit("")) for part in parts)
    return _ascii_lower(host), path, query


class RuleSet:
    """URL rules loaded from a list, or from a DataFrame of ``verdict``, ``host`` and ``path``.

    A null path is treated as empty, and duplicate rules have no effect. A rule without a host, or
    whose verdict is neither allow nor block, raises ``ValueError``.
    """

    def __init__(self, spark: SparkSession, rules: Rules) -> None:
        is_valid = "site != '' AND entry.verdict IN ('allow', 'block')"
        entries, metrics = materialize_with_metrics(
            _entries(spark, rules),
            faulty=F.expr(
                f"min(if({is_valid}, NULL, concat_ws(' ', entry.verdict, entry.name)))"
            ),
            depths=F.collect_set(F.size(F.split("site", r"\."))),
        )
        if metrics["faulty"] is not None:
            raise ValueError(
                f"a rule needs allow or block, and a host: {metrics['faulty']}"
            )
        self._sites = [
            F.substring_index("host", ".", -depth)
            for depth in sorted(metrics["depths"])
        ]

        site_key = F.col("site").alias("key")
        rule_count = F.count("*").alias("members")
        path_lengths = F.collect_set(F.length("entry.path")).alias("lengths")
        site_stats = entries.groupBy(site_key).agg(rule_count, path_lengths)
        self._crowded = Groups(site_stats.filter(F.col("members") > RULES_PER_LIST))
        self._entries = self._crowded.attach_to(entries, "site")
        small_sites = self._entries.filter("group IS NULL").groupBy(site_key)
        self._lists = Groups(
            small_sites.agg(rule_count, F.collect_list("entry").alias("entries"))
        )

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Add the ``host`` and ``path`` of ``url``, and the matching ``rule`` struct or null.

        Rules for hosts with n labels are joined on the last n labels of the URL's host, so the
        join never fans out. Rules too large to broadcast are pruned to the hosts in the input,
        and joined so that a large site's pages stay spread over many tasks, avoiding skew.
        """
        host, path, _ = split_url("url")
        null_rule = F.lit(None).cast(self._entries.schema["entry"].dataType)
        result = df = df.withColumns({"host": host, "path": path, "rule": null_rule})

        def update_best_rule(joined: DataFrame, entry: Column) -> DataFrame:
            return joined.withColumn("rule", F.least("rule", entry)).select(df.columns)

        matching_entries = F.filter(
            "group.entries", lambda entry: F.col("path").startswith(entry["path"])
        )
        for site in self._sites:
            rule_lists = _prune_sites(self._lists, df, site)
            result = update_best_rule(
                rule_lists.attach_to(result, site), F.array_min(matching_entries)
            )
        if self._crowded.totals["groups"]:
            join_key = F.struct("host", "path")
            best_matches = select_referenced_groups(
                self._best_of_crowded(df), df, join_key
            )
            result = update_best_rule(
                best_matches.attach_to(result, join_key), F.col("group.entry")
            )
        return result

    def _best_of_crowded(self, df: DataFrame) -> DataFrame:
        """Find the best rule per host and path for sites with more than ``RULES_PER_LIST`` rules.

        Each path is truncated to each of its site's rule path lengths and joined on that prefix.
        """
        sites = F.explode(F.array_distinct(F.array(*self._sites))).alias("site")
        site_paths = df.select("host", "path", sites)
        site_paths = _prune_sites(self._crowded, site_paths, F.col("site")).attach_to(
            site_paths, "site"
        )
        prefix_lengths = F.filter(
            "group.lengths", lambda length: length <= F.length("path")
        )
        prefix = F.explode(
            F.transform(prefix_lengths, lambda length: F.left("path", length))
        )
        candidates = materialize(
            site_paths.select("host", "path", "site", prefix.alias("start"))
        )

        join_key = F.struct("site", "start")
        large_site_entries = self._entries.filter("group IS NOT NULL").withColumn(
            "start", F.col("entry.path")
        )
        rules = large_site_entries.groupBy(join_key.alias("key")).agg(
            F.min("entry").alias("entry")
        )
        joined = select_referenced_groups(rules, candidates, join_key).attach_to(
            candidates, join_key
        )
        by_host_path = joined.filter("group.entry IS NOT NULL").groupBy(
            F.struct("host", "path").alias("key")
        )
        return by_host_path.agg(F.min("group.entry").alias("entry"))


def _entries(spark: SparkSession, rules: Rules) -> DataFrame:
    """Return each rule's ``site`` and ``entry``. Entries sort by priority: longest, then allow."""
    if not isinstance(rules, DataFrame):
        schema = pa.schema(dict.fromkeys(Rule._fields, pa.string()))
        rule_dicts = [Rule(*rule)._asdict() for rule in rules]
        rules = spark.createDataFrame(pa.Table.from_pylist(rule_dicts, schema))
    site = _ascii_lower(F.coalesce("host", F.lit("")))
    path = F.coalesce("path", F.lit(""))
    name = F.concat(site, path).alias("name")
    entry = F.struct(
        (-F.length(name)).alias("order"), "verdict", name, path.alias("path")
    )
    return rules.select(site.alias("site"), entry.alias("entry"))


def _prune_sites(sites: Groups, df: DataFrame, site: Column) -> Groups:
    return (
        sites
        if sites.fit_broadcast
        else select_referenced_groups(sites.table.drop("members"), df, site)
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
