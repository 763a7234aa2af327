"""Apply allow and block rules to URLs, propagating blocks to a page's aliases.

Redirects and canonical links indicate that two URLs serve the same page. Connected components over
those edges group all aliases of a page, including chains and cycles. A URL that matches no rule is
blocked if a rule blocks any of its aliases. An explicit allow takes precedence for the matching URL
but is not propagated, so a blocked site cannot unblock its mirrors by linking to an allowed page.
"""

import re
import string
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcart.functions.markup import attribute_text, raw_attribute, start_tags
from cabcart.llm.components import connected_components
from cabcart.llm.tasks import Columns, map_texts, working_tables
from cabcart.operators.joins import lookup_join
from cabcart.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_URL = r"(?s)\A(.*?)://([^/?#]*)([^?#]*)([^#]*)"
_SCHEME, _HOST, _PATH, _QUERY = range(1, 5)
_REFRESH_TARGET = (
    r"""(?is)\A\s*[0-9.]+\s*[;,\s]\s*(?:url\s*=\s*)?["']?(.*?)["']?\s*\z"""
)
# Maximum number of labels in a domain name, and therefore in a rule's host.
_MAX_LABELS = 127


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify every row of ``pages`` (``page_id``, ``url``, ``html``), including duplicates.

    A rule (``verdict``, ``host``, ``path``) matches URLs on its host or any subdomain by path
    prefix. The longest rule takes precedence, and allow wins ties. Rules with a null field are
    ignored. ``redirects`` (``url``, ``target``) supplies redirects seen by the crawler, in addition
    to the pages' canonical links and meta refresh tags.

    Returns ``page_id``, ``host``, ``path``, the best matching ``rule`` or null, ``verdict``,
    ``url``, and ``blocked_via``, the lexicographically smallest blocked alias if the verdict is
    inherited. A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is
    allowed. Pages are scanned in full regardless of length, other columns are ignored, and empty
    input produces no rows.
    """
    pages = pages.select("page_id", "url", "html")
    links_df = extract_page_redirects(pages)
    if redirects is not None:
        links_df = links_df.union(redirects.select("url", "target"))
    urls_df = pages.select("page_id", "url", _normalize_url("url").alias("address"))

    with working_tables(pages.sparkSession, "url-aliases") as scratch:
        edges_df = scratch.save(_resolved(links_df))
        nodes_df = edges_df.select(F.explode(F.array(*edges_df.columns)))
        matched_df = scratch.save(
            _best_matching_rules(urls_df.select("address").union(nodes_df), rules)
        )
        aliases_df = connected_components(edges_df, scratch)
        verdicts_df = materialize(
            _propagate_blocks(matched_df, aliases_df), "url-verdicts"
        )

    return lookup_join(urls_df, verdicts_df, "address", "left").select(
        "page_id",
        _ascii_lower(_part("url", _HOST)).alias("host"),
        _part("url", _PATH).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
        "url",
        "blocked_via",
    )


def extract_page_redirects(pages: DataFrame) -> DataFrame:
    """Return ``url`` and the unresolved ``target`` of each canonical link and meta refresh tag."""

    def get_attribute(name: str) -> Column:
        return attribute_text(raw_attribute("tag", name))

    is_canonical = raw_attribute("tag", "rel").rlike(
        r"""(?i)(?<![^\s"'])canonical(?![^\s"'])"""
    )
    is_refresh = raw_attribute("tag", "http-equiv").rlike(
        r"""(?i)\A["']?refresh["']?\z"""
    )
    tags_df = (
        pages.filter(F.col("html").rlike("(?i)canonical|refresh"))
        .select("url", F.explode(start_tags("html", "link", "meta")).alias("tag"))
        .filter(is_canonical | is_refresh)
    )
    refresh_target = F.regexp_extract(get_attribute("content"), _REFRESH_TARGET, 1)
    target = F.when(is_canonical, get_attribute("href")).otherwise(refresh_target)
    return tags_df.select("url", target.alias("target"))


def _resolved(links: DataFrame) -> DataFrame:
    """Resolve relative targets, then normalize the source and target URL of each link."""

    def resolve_targets(batch: pa.RecordBatch) -> Columns:
        targets = map(_resolve_url, batch["url"].to_pylist(), batch["text"].to_pylist())
        return {"url": batch["url"], "target": list(targets)}

    resolved_df = map_texts(
        links.dropna().toDF("url", "text"), resolve_targets, "url string, target string"
    )
    return resolved_df.select(
        _normalize_url("url").alias("url"), _normalize_url("target").alias("target")
    )


def _resolve_url(base: str, target: str) -> str | None:
    try:
        return urljoin(base, target.strip())
    except ValueError:
        return None


def _best_matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and ``verdict`` per ``address``, via an equi-join on host suffix."""
    labels = F.col("labels")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(_MAX_LABELS))),
        lambda num_labels: F.array_join(F.slice(labels, -num_labels, num_labels), "."),
    )
    domains_df = (
        addresses.dropna()
        .withColumn("labels", F.split(_part("address", _HOST), re.escape(".")))
        .select("address", F.explode(suffixes).alias("host"))
    )
    rules = rules.select(
        "verdict", _ascii_lower(F.col("host")).alias("host"), "path"
    ).dropna()
    matched_df = lookup_join(domains_df, rules, "host").filter(
        _part("address", _PATH).startswith(F.col("path"))
    )
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_match_df = matched_df.groupBy("address").agg(F.max(precedence).alias("winner"))
    return best_match_df.select("address", "winner.rule", "winner.verdict")


def _propagate_blocks(rule_matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add block verdicts for unmatched addresses with a blocked alias, named in ``blocked_via``."""
    roots_df = aliases.select(F.col("component").alias("node"), "component").distinct()
    members_df = aliases.union(roots_df).toDF("address", "component")
    blocked_df = (
        members_df.join(rule_matches.filter(F.col("verdict") == BLOCK), "address")
        .groupBy("component")
        .agg(F.min("address").alias("blocked_via"))
    )
    unmatched_df = members_df.join(rule_matches, "address", "anti")
    propagated_df = lookup_join(
        unmatched_df, blocked_df, "component", skewed_like=aliases
    ).select("address", F.lit(BLOCK).alias("verdict"), "blocked_via")
    return rule_matches.unionByName(propagated_df, allowMissingColumns=True)


def _normalize_url(url_col: str) -> Column:
    """Strip the fragment and lowercase the scheme and host. Return null if ``://`` is missing."""
    origin = _ascii_lower(
        F.concat_ws("://", _part(url_col, _SCHEME), _part(url_col, _HOST))
    )
    return F.when(
        F.col(url_col).contains("://"),
        F.concat(origin, _part(url_col, _PATH), _part(url_col, _QUERY)),
    )


def _part(url_col: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url_col, _URL, group), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
