"""Main text extraction from web pages, using per-host voting on container paths.

Scoring a page in isolation is unreliable, since its comments may be longer than its article. Pages on the
same host share templates, so each page votes for the tag-and-class path of its highest-scoring container.
Votes are aggregated by host, and a second pass extracts each page's text from the top-ranked path it contains.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    lower,
    nullif,
    posexplode_outer,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from orderlake.llm.page_outline import Outline
from orderlake.llm.tables import store, sanitize_text
from orderlake.operators.joins import lookup_join
from orderlake.workspace import release

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
)
_MAX_CANDIDATE_PATHS = 16
_CANDIDATE_PATHS_TYPE = pa.list_(
    pa.struct({"path": pa.string(), "own": pa.int64(), "best": pa.int64()})
)
# Identical text on fewer pages than this may be a duplicated article rather than boilerplate.
_MIN_REPEATS = 5


def host_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.02
) -> DataFrame:
    """Return the content `paths` of each `host`, best first, and its boilerplate paths in `fixed`.

    Paths are ranked by win rate on the pages where they are candidates, so a host can have several templates.
    A boilerplate path, such as a notice, has identical text across different articles. Both kinds require
    `min_votes` pages and `min_share` of the host's pages, which bounds the number of paths per host.
    """

    @arrow_udf("array<struct<path: string, own: long, best: long>>")
    def rank_paths(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_rank_candidate_paths(Outline(html.as_py())) for html in pages],
            _CANDIDATE_PATHS_TYPE,
        )

    with_host = pages.select(
        _extract_host().alias("host"), sanitize_text("html").alias("html")
    ).filter(isnotnull("host"))
    candidates = with_host.select(
        "host", posexplode_outer(rank_paths("html")).alias("place", "entry")
    )
    path_stats = candidates.groupBy("host", "entry.path").agg(
        count_if(col("place") == 0).alias("votes"),
        count("*").alias("listed"),
        (
            (F.min("entry.own") == F.max("entry.own"))
            & (F.min("entry.best") < F.max("entry.best"))
        ).alias("is_fixed"),
    )
    votes, page_count, is_boilerplate = map(col, ("votes", "listed", "is_fixed"))
    path_stats = store(path_stats.filter((votes > 0) | is_boilerplate), "path_votes")

    host_totals = path_stats.groupBy("host").agg(F.sum(votes).alias("turnout"))
    threshold = greatest(lit(min_votes), min_share * col("turnout"))
    content = when(
        ~is_boilerplate & (votes >= threshold),
        struct(-votes / (page_count + 1), "path"),
    )
    boilerplate = when(
        is_boilerplate & (page_count >= greatest(threshold, lit(_MIN_REPEATS))),
        col("path"),
    )
    paths = lookup_join(path_stats, host_totals, "host").groupBy("host")
    paths = paths.agg(
        sort_array(collect_list(content))["path"].alias("paths"),
        collect_list(boilerplate).alias("fixed"),
    )
    paths = store(paths, "host_paths")
    release(path_stats)
    return paths


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url` and main `text` for every (`page_id`, `url`, `html`) row, including duplicates.

    The text consists of the article's blocks, with whitespace collapsed, joined by blank lines. It is empty
    for null pages and pages with no article. A page with no host, or with none of its host's `paths`, falls
    back to its own best container. `paths` defaults to `host_paths(pages)`.
    """

    @arrow_udf("string")
    def extract_text(
        pages: pa.Array, paths: pa.Array, boilerplate: pa.Array
    ) -> pa.Array:
        return pa.array(
            [
                _extract_page_text(*(cell.as_py() for cell in row))
                for row in zip(pages, paths, boilerplate)
            ],
            pa.string(),
        )

    with_host = pages.select("page_id", "url", "html", _extract_host().alias("host"))
    with_paths = lookup_join(
        with_host, host_paths(pages) if paths is None else paths, "host", "left"
    )
    return with_paths.select(
        "page_id",
        "url",
        extract_text(sanitize_text("html"), "paths", "fixed").alias("text"),
    )


def _extract_host() -> Column:
    return nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))


def _rank_candidate_paths(outline: Outline) -> list[tuple[str, int, int]]:
    """Return (path, text checksum, best path's checksum) tuples, best first. Empty if the page has no prose."""
    if not outline.containers[0].score:
        return []
    checksums = {}
    for container in outline.containers:
        if container.path not in checksums and len(checksums) < _MAX_CANDIDATE_PATHS:
            checksums[container.path] = outline.checksum(container)
    return [
        (path, checksum, checksums[outline.containers[0].path])
        for path, checksum in checksums.items()
    ]


def _extract_page_text(
    html: str, paths: list[str] | None, boilerplate: list[str] | None
) -> str:
    outline, ranks, boilerplate = (
        Outline(html),
        {path: rank for rank, path in enumerate(paths or [])},
        set(boilerplate or []),
    )
    best = min(
        outline.containers,
        key=lambda container: ranks.get(
            container.path, len(ranks) + (container.path in boilerplate)
        ),
    )
    return outline.text(best, boilerplate)
