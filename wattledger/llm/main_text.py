"""Main text extraction for web pages, using the most common content paths of each host.

Scoring a single page is unreliable, for example when a short article has long comments. Pages on
one host share a few templates, so each page votes for the path of its highest-scoring container,
and a second pass extracts the text from the top-voted paths for its host.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
)

from wattledger.llm.corpus import bytes_of, read_table, text_or_empty
from wattledger.llm.page_layout import PageLayout
from wattledger.llm.tasks import per_row, with_computed_columns
from wattledger.session import materialize

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main content as a single line of text."""
    extracted = with_main_text(read_table(spark, data_dir, "pages"))
    length = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", length, "content_path")


def with_main_text(
    pages: DataFrame, min_share: float = 0.2, min_votes: int = 2
) -> DataFrame:
    """Add or replace the columns ``text`` and ``content_path`` (where the text was found).

    The text is the article extracted from the full ``html``, excluding menus, headers, footers,
    sidebars, notices, ads, forms, scripts and comments. Character references are decoded, and
    blocks and words are joined by single spaces.

    A page with no text or null ``html`` yields an empty string. A page with no host in its ``url``,
    or matching none of its host's selected paths, falls back to its own highest-scoring container.
    Every row votes and gets a result, including duplicates.
    """
    host_col, paths_col = (f"{name}_{uuid.uuid4().hex}" for name in ("host", "paths"))
    host_paths = materialize(select_content_paths(pages, min_share, min_votes)).toDF(
        host_col, paths_col
    )
    joined = pages.join(host_paths, _extract_host() == col(host_col), "left")
    extract = per_row(lambda html, paths: _parse_layout(html).extract(paths or []))
    schema = "text string, content_path string"
    return with_computed_columns(
        joined, extract, schema, bytes_of("html"), col(paths_col)
    ).drop(host_col, paths_col)


def select_content_paths(
    pages: DataFrame, min_share: float = 0.2, min_votes: int = 2
) -> DataFrame:
    """Return the ``paths`` per ``host`` with at least ``min_votes`` and ``min_share`` of its votes.

    A host therefore has at most ``1 / min_share`` paths, sorted by votes descending, then by name.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must lie above 0, and be at most 1.")
    find_best_path = per_row(lambda html: (_parse_layout(html).best_path(),))
    page_paths = with_computed_columns(
        pages.filter(_extract_host() != ""),
        find_best_path,
        "path string",
        bytes_of("html"),
    )
    votes = page_paths.groupBy(_extract_host().alias("host"), "path").agg(
        count("*").alias("votes")
    )
    votes = materialize(votes).filter(col("path").isNotNull())

    host_totals = votes.groupBy("host").agg(F.sum("votes").alias("turnout"))
    meets_threshold = col("votes") >= greatest(
        lit(min_votes), min_share * col("turnout")
    )
    ranked = sort_array(collect_list(struct(-col("votes"), "path")))
    return (
        votes.join(host_totals, "host")
        .filter(meets_threshold)
        .groupBy("host")
        .agg(ranked["path"].alias("paths"))
    )


def _extract_host() -> Column:
    return regexp_extract(lower(text_or_empty("url")), _HOST_PATTERN, 1)


def _parse_layout(html: bytes) -> PageLayout:
    return PageLayout(html.decode(errors="replace"))
