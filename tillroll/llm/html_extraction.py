"""Main-text extraction using per-host consensus on the content path.

Scoring a page in isolation can pick the wrong container, e.g. when a short article sits next to a
long list of teasers. Because a site's pages share a template, each page instead votes for the
generalised tag-and-class path of its best container. A second pass then extracts every page using
the top-ranked paths for its host.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import make_arrow_udf, sanitize_text, expand_struct
from tillroll.llm.markup import Page
from tillroll.llm.urls import extract_host
from tillroll.operators.joins import lookup
from tillroll.scratch import materialize

# Maximum host paths attached to each page row. Longer lists are joined to the pages' own paths.
_MAX_INLINE_PATHS = 8


def learn_content_paths(
    pages: DataFrame,
    *,
    min_votes: int = 2,
    min_share: float = 0.1,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return the main-content ``paths`` for each ``host``, ranked by votes.

    A path needs at least ``min_votes`` votes and ``min_share`` of the top path's votes. Votes are
    deduplicated by text, so neither duplicate pages nor site-wide boilerplate can dominate a host.
    Pages with no host or no text are ignored. Only paths and one hash per page are shuffled.

    Each page also votes for its literal path, which retains numbers and hashes. The literal path
    ranks higher if most pages voting for the generalised path agree on it, which distinguishes
    ``col-8`` from ``col-4``.
    """
    vote_schema = "literal string, general string, content bigint"
    vote_udf = make_arrow_udf(pages.sparkSession, _compute_path_votes, vote_schema)
    pages_df = pages.select(
        extract_host(url_col).alias("host"), sanitize_text(html_col).alias("html")
    )
    rank_window = Window.partitionBy("host").orderBy(F.desc("weight"), "path")
    return (
        expand_struct(pages_df.filter("host <> ''"), vote_udf("html"))
        .filter(F.isnotnull("content"))
        .withColumn("path", F.explode(F.array_distinct(F.array("literal", "general"))))
        .groupBy("host", "path", F.expr("IF(path = literal, 2, 1) AS factor"))
        .agg(F.count_distinct("content").alias("votes"))
        .filter(F.col("votes") >= min_votes)
        .withColumn("weight", F.col("votes") * F.col("factor"))
        .withColumn("place", F.row_number().over(rank_window))
        .withColumn("share", F.col("votes") / F.first("votes").over(rank_window))
        .filter(F.col("share") >= min_share)
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "path")))["path"].alias(
                "paths"
            )
        )
    )


def extract_main_text(
    pages: DataFrame,
    paths: DataFrame | None = None,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's id, URL, ``text``, ``n_chars``, ``path`` and ``by_consensus``.

    ``text`` has one block per line, with character references decoded and whitespace collapsed.
    It is extracted from the first of the host's ``paths`` present in the page, falling back to the
    path of the page's best container. ``paths`` defaults to ``learn_content_paths`` on ``pages``.

    Null, empty or text-free HTML yields an empty string. A page with no URL is scored in isolation.
    Ties between containers go to the innermost, then the earliest. Duplicate rows are each
    extracted, other columns are ignored, and empty input yields an empty result.
    """
    if paths is None:
        # Materialize so that Spark knows the table size and can decide whether to broadcast it.
        paths = materialize(
            learn_content_paths(pages, url_col=url_col, html_col=html_col)
        )
    extract_udf = make_arrow_udf(
        pages.sparkSession,
        _extract_text_batch,
        "text string, path string, by_consensus boolean",
    )
    pages_df = pages.select(
        id_col, url_col, extract_host(url_col), sanitize_text(html_col)
    )
    pages_df = _join_host_paths(
        pages_df.toDF("id", "url", "host", "html"), paths.select("host", "paths")
    )
    return expand_struct(pages_df, extract_udf("html", "paths")).select(
        F.col("id").alias(id_col),
        F.col("url").alias(url_col),
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "path",
        "by_consensus",
    )


def _join_host_paths(pages: DataFrame, paths: DataFrame) -> DataFrame:
    """Add the host's ``paths`` to each page, or only the first match if the host has many paths."""
    overflow_hosts = paths.filter(F.size("paths") > _MAX_INLINE_PATHS)
    if overflow_hosts.isEmpty():
        return lookup(pages, paths, "host")
    inline_df, overflow_df = (
        lookup(pages, overflow_hosts.select("host"), "host", how)
        for how in ("anti", "semi")
    )
    overflow_df = overflow_df.withColumn("digest", F.sha2("html", 256))
    page_paths_udf = make_arrow_udf(
        pages.sparkSession, _extract_container_paths, "array<string>"
    )
    matched_paths = (
        overflow_df.select(
            "host", "digest", F.explode(page_paths_udf("html")).alias("path")
        )
        .join(
            overflow_hosts.selectExpr("host", "posexplode(paths) AS (place, path)"),
            ["host", "path"],
        )
        .groupBy("host", "digest")
        .agg(F.array(F.min_by("path", "place")).alias("paths"))
    )
    return lookup(
        inline_df, paths.filter(F.size("paths") <= _MAX_INLINE_PATHS), "host"
    ).unionByName(lookup(overflow_df, matched_paths, ["host", "digest"]).drop("digest"))


def _extract_container_paths(sources: pa.Array) -> list[list[str]]:
    return [list(_get_page_paths(page)) for page in map(Page, sources.to_pylist())]


def _get_page_paths(page: Page) -> set[str]:
    return {path for container in page.containers for path in container.paths}


def _compute_path_votes(sources: pa.Array) -> list[tuple]:
    votes = []
    for page in map(Page, sources.to_pylist()):
        literal_path, general_path = page.best_paths()
        text = page.text_at(literal_path).encode()
        votes.append(
            (
                literal_path,
                general_path,
                xxhash.xxh3_64_intdigest(text) >> 1 if text else None,
            )
        )
    return votes


def _extract_text_batch(sources: pa.Array, host_paths: pa.Array) -> list[tuple]:
    extracted = []
    for page, paths in zip(map(Page, sources.to_pylist()), host_paths.to_pylist()):
        page_paths = _get_page_paths(page)
        consensus_path = next(
            (path for path in paths or () if path in page_paths), None
        )
        path = consensus_path or page.best_paths()[0]
        extracted.append((page.text_at(path), path, consensus_path is not None))
    return extracted
