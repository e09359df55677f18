"""Apply allow and block rules to URLs and propagate them to URL aliases.

A blocked page is often reachable at other URLs: a mirror declares it as canonical, or a link
shortener redirects to it. Each connected component of these links is treated as one resource.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import make_arrow_udf, sanitize_text
from tillroll.llm.markup import parse_attributes, unescape_html, scan
from tillroll.llm.urls import normalize_url, extract_host, extract_path
from tillroll.operators.dedup import first_per_key
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import lookup
from tillroll.scratch import TemporaryTables, materialize

ALLOW, BLOCK = "allow", "block"

_META_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)
_CHAR_REFERENCE_PATTERN = re.compile(r"&#?\w+;")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    aliases: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. ``aliases`` has two URLs per row, for
    example from ``extract_url_aliases`` or a crawler's redirects; they need not appear in ``pages``.

    A rule that matches the URL directly always takes precedence (see ``match_url_rules``).
    Otherwise the URL inherits the rules of all URLs connected to it by aliases, in either
    direction. An explicit allow then overrides a block, and ``alias_rule`` identifies the rule
    applied. If no rule applies, the URL is allowed.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases. Duplicate rows
    get the same verdict, other columns are ignored, and any of the three inputs may be empty.
    """
    page_urls = pages.select(id_col, url_col).toDF("id", "url")
    with TemporaryTables(pages.sparkSession) as temp_tables:
        edges = temp_tables.keep(aliases.toDF("a", "b"))
        components = connected_components(
            edges.select(normalize_url("a"), normalize_url("b"))
        )
        urls = page_urls.select("url").union(edges.select(F.explode(F.array("a", "b"))))
        rule_matches = materialize(match_url_rules(urls, rules))

    def with_resource(df: DataFrame) -> DataFrame:
        joined = lookup(df.withColumn("node", normalize_url("url")), components, "node")
        return joined.withColumn("resource", F.coalesce("component", "node"))

    inherited_rules = first_per_key(
        with_resource(rule_matches)
        .dropna(subset="resource")
        .select("resource", "rule", "verdict"),
        ["resource"],
        F.col("verdict") != ALLOW,
        "rule",
    ).toDF("resource", "alias_rule", "alias_verdict")
    return lookup(
        with_resource(lookup(page_urls, rule_matches, "url")),
        inherited_rules,
        "resource",
    ).select(
        F.col("id").alias(id_col),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "rule",
        F.coalesce("verdict", "alias_verdict", F.lit(ALLOW)).alias("verdict"),
        F.when(F.isnull("rule"), F.col("alias_rule")).alias("alias_rule"),
    )


def match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` (its host and path) and ``verdict`` for each distinct matched URL.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest rule wins; ties prefer an allow, then the longer host. A null rule path is treated as
    empty, and rules without a host or a recognised verdict are ignored. Rules are joined on domain,
    so the rule table can be arbitrarily large.
    """
    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        extract_host(F.concat(F.lit("://"), "host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max_labels))
    )
    matches = (
        urls.select(
            "url", extract_host("url").alias("host"), extract_path("url").alias("path")
        )
        .withColumn("depth", F.explode(depths))
        .selectExpr("url", "path", "substring_index(host, '.', -depth) AS domain")
        .join(rules, "domain")
        .filter(F.startswith("path", "prefix"))
        .select("url", F.concat("domain", "prefix").alias("rule"), "verdict", "prefix")
    )
    order_by = -F.length("rule"), F.col("verdict") != ALLOW, F.length("prefix")
    return first_per_key(matches, ["url"], *order_by).drop("prefix")


def extract_url_aliases(
    pages: DataFrame, *, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return ``url`` and ``target`` for each canonical link and meta refresh redirect in the pages.

    Relative targets are resolved. Malformed targets and those inside comments or scripts are
    skipped, and a page with no URL or HTML produces no rows.
    """
    targets_udf = make_arrow_udf(
        pages.sparkSession, _extract_alias_targets, "array<string>"
    )
    sanitized_pages = pages.dropna(subset=url_col).select(
        sanitize_text(url_col), sanitize_text(html_col)
    )
    return (
        sanitized_pages.toDF("url", "html")
        .filter(F.col("html").rlike("(?i)canonical|refresh"))
        .select("url", F.explode(targets_udf("url", "html")).alias("target"))
    )


def _extract_alias_targets(urls: pa.Array, sources: pa.Array) -> list[list[str]]:
    pages = zip(urls.to_pylist(), sources.to_pylist())
    return [sorted(set(_iter_page_targets(url, html))) for url, html in pages]


def _iter_page_targets(base_url: str, html: str) -> Iterator[str]:
    for _, tag, source in scan(html):
        if tag not in ("base", "link", "meta"):
            continue
        # Only unescape character references that end in a semicolon, to preserve ?a=1&copy=2.
        attrs = {
            name: _CHAR_REFERENCE_PATTERN.sub(
                lambda match: unescape_html(match[0]), value
            ).strip()
            for name, value in parse_attributes(source).items()
        }
        with suppress(ValueError):
            if tag == "base":
                base_url = urljoin(base_url, attrs.get("href", ""))
            elif tag == "link" and "canonical" in attrs.get("rel", "").lower().split():
                yield urljoin(base_url, attrs.get("href", ""))
            elif tag == "meta" and attrs.get("http-equiv", "").lower() == "refresh":
                if refresh_match := _META_REFRESH_PATTERN.match(
                    attrs.get("content", "")
                ):
                    yield urljoin(base_url, refresh_match[1].strip())
