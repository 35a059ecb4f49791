"""Extract the main text of web pages, choosing the content container by majority vote within each host.

Scoring a page in isolation is unreliable: a long blurb can outscore a short article next to it. Since pages on a site
share templates, each page scores its containers and votes for the tag-and-class path of the best one. Spark aggregates
the votes per host, and each page is then extracted at a path that wins on a majority of the host's pages containing it.
This scales to any number of templates per host: identical ballots (a vote plus the page's paths) are aggregated, and
each ballot is joined only to the paths it lists.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgauge.llm.batches import make_text_udf
from millgauge.llm.frames import column, text_or_empty
from millgauge.llm.html_page import Page, extract_page_text
from millgauge.operators.groups import join_lookup, measured
from millgauge.session import stored

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
_PAGE_KEY = ["host", "html_hash"]
_VOTE_KEY = ["host", "ballot_hash"]


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Extract the main text of each page.

    Returns one row per row of ``pages``: ``page_id``, ``url``, the main ``text`` and its container's ``path``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    Character references are decoded, and whitespace and block boundaries are collapsed to single spaces.

    Pages are never truncated. Null, empty and boilerplate-only pages yield an empty string. A page with no host, or
    with none of its host's winning paths, falls back to its own best container. If a page has several winning paths,
    the one with the most votes is used, with ties broken by name. Every row votes and is extracted, including rows
    with null or duplicate ids. Other columns are ignored, and empty input produces empty output.
    """
    url = column(pages, url_column)
    rows = pages.select(
        column(pages, id_column).alias("page_id"),
        url.alias("url"),
        F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit("")).alias(
            "host"
        ),
        text_or_empty(pages, html_column).cast("binary").alias("html"),
    ).withColumn("html_hash", F.xxhash64("html"))

    @F.arrow_udf("text string, path string")
    def extract(htmls: pa.Array, winning_paths: pa.Array) -> pa.Array:
        results = [
            extract_page_text(_decode_html(html), path.as_py())
            for html, path in zip(htmls, winning_paths)
        ]
        return pa.array(results, pa.struct({"text": pa.string(), "path": pa.string()}))

    votes = _compute_page_votes(rows.filter("host IS NOT NULL"))
    overrides = join_lookup(
        votes, _find_overridden_votes(votes), _VOTE_KEY, "inner"
    ).select(*_PAGE_KEY, "winner")
    joined = join_lookup(rows, measured(overrides.distinct()), _PAGE_KEY)
    return joined.select(
        "page_id", "url", extract("html", "winner").alias("main")
    ).select("page_id", "url", "main.*")


def _compute_page_votes(rows: DataFrame) -> DataFrame:
    """Return each page's best path (``vote``) and the hashed paths of all its containers (``path_ids``)."""
    vote_udf = make_text_udf(
        lambda htmls: list(zip(*map(_vote_for_path, htmls))),
        "vote string, paths array<string>",
    )
    ballots = rows.select(*_PAGE_KEY, vote_udf("html").alias("ballot"))
    path_ids = F.sort_array(
        F.transform("ballot.paths", lambda path: F.xxhash64(path))
    ).alias("path_ids")
    hashed = ballots.select(*_PAGE_KEY, "ballot.vote", path_ids)
    return stored(hashed.withColumn("ballot_hash", F.xxhash64("vote", "path_ids")))


def _vote_for_path(html: pa.BinaryScalar) -> tuple[str | None, list[str]]:
    """Return the page's best path and all its container paths, or ``(None, [])`` if it has no text."""
    page = Page(_decode_html(html))
    vote = page.best_path()
    return vote, list(page.containers) if vote else []


def _find_overridden_votes(votes: DataFrame) -> DataFrame:
    """Return the distinct ballots whose vote is overridden by the host majority, with the path to use as ``winner``."""
    ballot_counts = votes.groupBy(*_VOTE_KEY, "vote", "path_ids").count()
    ballot_paths = ballot_counts.select(
        *_VOTE_KEY, "vote", "count", F.explode("path_ids").alias("path_id")
    )
    is_voted_path = F.xxhash64("vote") == F.col("path_id")
    path_stats = ballot_paths.groupBy("host", "path_id").agg(
        F.sum("count").alias("pages"),
        F.sum(F.when(is_voted_path, F.col("count"))).alias("votes"),
        F.max(F.when(is_voted_path, F.col("vote"))).alias("path"),
    )
    majority_paths = join_lookup(
        ballot_paths,
        path_stats.filter("2 * votes > pages"),
        ["host", "path_id"],
        "inner",
    )
    winner = F.min(F.struct(-F.col("votes"), "path"))["path"].alias("winner")
    return (
        majority_paths.groupBy(*_VOTE_KEY, "vote")
        .agg(winner)
        .filter("winner != vote")
        .drop("vote")
    )


def _decode_html(html: pa.BinaryScalar) -> str:
    return html.as_py().decode(errors="replace")
