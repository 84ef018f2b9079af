"""Allow or block pages by URL rules, and propagate blocks to each page's aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.links import (
    normalise_url,
    extract_alias_references,
    extract_host,
    lower_ascii,
    extract_path,
    resolve_url,
)
from scorebook.operators.graph import connected_components
from scorebook.operators.joins import (
    broadcast_if_small,
    lookup,
    materialize_lookup_table,
)
from scorebook.storage import scratch_scope, scratch_table

RULE_SCHEMA = "action string, host string, path string"


def match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` (host plus path) and its ``action`` for each distinct ``url`` that has a match.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path; a null path
    matches any path. The longest rule wins, and ``allow`` wins ties. Raises ``ValueError`` if a rule has
    no host or has an action other than ``allow`` or ``block``.

    Each path is truncated to every prefix length in its host's rules and equi-joined on that prefix, so
    the work per URL is bounded by the URL's length, regardless of how many rules its host has.
    """
    rules = rules.select(
        "action",
        lower_ascii("host").alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    is_valid = F.coalesce(
        F.col("action").isin("allow", "block") & (F.col("domain") != ""), F.lit(False)
    )
    max_labels, invalid_count = rules.agg(
        F.max(F.size(F.split("domain", r"\."))), F.count_if(~is_valid)
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} rules lack a host or have an action other than allow and block"
        )
    host_suffixes = (
        F.substring_index("host", ".", -num_labels)
        for num_labels in range(1, (max_labels or 1) + 1)
    )
    parts = urls.select(
        "url", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    parts = parts.withColumn(
        "domain", F.explode(F.array_distinct(F.array(*host_suffixes)))
    )
    rules = scratch_table(rules.distinct())
    lengths = materialize_lookup_table(
        rules.groupBy("domain").agg(F.collect_set(F.length("prefix")).alias("lengths"))
    )
    exploded = (
        parts.join(lengths, "domain")
        .withColumn("length", F.explode("lengths"))
        .filter("length <= length(path)")
    )
    prefixes = exploded.select(
        "url", "domain", F.left("path", "length").alias("prefix")
    )
    matches = prefixes.join(broadcast_if_small(rules), ["domain", "prefix"])
    rule = F.concat("domain", "prefix")
    best_match = F.max(
        F.struct(
            F.length(rule), F.col("action") == "allow", rule.alias("rule"), "action"
        )
    )
    return (
        matches.groupBy("url")
        .agg(best_match.alias("best"))
        .select("url", "best.rule", "best.action")
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    allow_shields_aliases: bool = False,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    URLs are aliases if they are equal after :func:`~scorebook.llm.links.normalise_url`, or are transitively
    linked in either direction by canonical links and refresh redirects in ``html``, or by the ``url`` and
    ``target`` pairs in ``redirects``. Intermediate URLs do not have to appear in ``pages``.

    A page matched by :func:`match_url_rules` gets that rule's verdict, so an explicit allow overrides an
    inherited block. An unmatched page is blocked if a rule blocks one of its aliases, which is reported in
    ``blocked_alias``. With ``allow_shields_aliases``, a block is inherited only if no rule allows another alias.
    ``alias_group`` is the smallest normalised URL among the aliases. A null or hostless URL has no rule or
    aliases, and is allowed. Duplicate rows are preserved, other columns are ignored, and empty input
    produces an empty result.
    """
    with scratch_scope(pages.sparkSession) as persist_result:
        pages = scratch_table(
            pages.select(
                "page_id", "url", extract_alias_references("html").alias("targets")
            )
        )
        links = pages.select("url", F.explode("targets").alias("target"))
        if redirects is not None:
            links = links.union(redirects.select("url", "target"))
        links = scratch_table(
            links.withColumn("target", resolve_url(F.col("url"), F.col("target")))
        )
        edges = links.select(
            normalise_url("url").alias("source"),
            normalise_url("target").alias("target"),
        )
        groups = broadcast_if_small(
            connected_components(edges.filter("source != target")).toDF(
                "address", "component"
            )
        )

        def add_alias_group(df: DataFrame) -> DataFrame:
            joined = df.withColumn("address", normalise_url("url")).join(
                groups, "address", "left"
            )
            return joined.withColumn("alias_group", F.coalesce("component", "address"))

        all_urls = pages.select("url").union(
            links.select(F.explode(F.array("url", "target")))
        )
        rule_matches = scratch_table(match_url_rules(all_urls, rules))
        min_blocked_url = F.expr(
            "min(url) FILTER (WHERE action = 'block') AS blocked_alias"
        )
        any_allowed = F.expr("any(action = 'allow') AS allowed")
        group_actions = (
            add_alias_group(rule_matches)
            .groupBy("alias_group")
            .agg(min_blocked_url, any_allowed)
        )
        blocked_groups = group_actions.filter(
            F.isnotnull("blocked_alias") & ~(F.col("allowed") & allow_shields_aliases)
        )
        enriched_pages = lookup(
            add_alias_group(pages).join(rule_matches, "url", "left"),
            blocked_groups,
            "alias_group",
        )
        return persist_result(
            enriched_pages.select(
                "page_id",
                extract_host("url").alias("host"),
                extract_path("url").alias("path"),
                "rule",
                F.expr(
                    "coalesce(action, if(blocked_alias IS NULL, 'allow', 'block')) AS verdict"
                ),
                "alias_group",
                F.expr("if(action IS NULL, blocked_alias, NULL) AS blocked_alias"),
            )
        )
