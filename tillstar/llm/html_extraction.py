"""Extract the main content of web pages using per-host template voting.

Scoring a page in isolation can select a long notice over a short article. Sites use only a few templates, so each
page scores its containers and votes for the generalised tag-class path of the best one. Spark aggregates the votes
per host, and each page is then extracted again using the winning path.

Votes and winning paths are stored as rows keyed by host and path, and each page is joined only to its own winning
path. There is therefore no limit on pages or templates per host, or on containers per page.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    lower,
    regexp_extract,
    struct,
    xxhash64,
)

from tillstar.llm.documents import unique_column_name, sanitize_utf8, text_or_empty
from tillstar.llm.page_outline import Outline
from tillstar.operators.joins import skew_join
from tillstar.scratch import ScratchSpace

HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# A page's vote: its top-ranked path, the ids of all its paths (best first) and the number that contain text.
VOTE_TYPE = pa.struct(
    {"choice": pa.string(), "path_ids": pa.list_(pa.int64()), "running": pa.int32()}
)


def select_template_paths(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Return one row per `host` template, with its winning `path` and the counts `votes` and `ran`.

    `ran` counts the pages where the path contains text. To win, a path needs votes from a majority of those pages
    and at least `min_votes` in total. Every input row with a host takes part in the vote.
    """
    return _aggregate_votes(_compute_page_votes(pages), min_votes).drop("path_id")


def extract_main_text(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Add `text` to pages with `url` and `html`: the article's blocks, decoded and joined by single spaces.

    Boilerplate is removed: menus, page headers and footers, sidebars, notices, ads, forms, scripts, hidden elements
    and reader comments. A page with no host, or with none of its host's winning paths, falls back to its own
    top-scoring container, with ties going to the first. Null, empty or boilerplate-only HTML yields an empty string.
    Each input row produces one output row regardless of HTML size. An existing `text` column is overwritten.
    """

    @arrow_udf("string")
    def extract_text_udf(pages_html: pa.Array, path_ids: pa.Array) -> pa.Array:
        texts = (
            _main_text(Outline(html.as_py()), path_id.as_py())
            for html, path_id in zip(pages_html, path_ids)
        )
        return pa.array(texts, pa.string())

    join_key = unique_column_name(pages, "_page")
    winner_col = unique_column_name(pages, "_winner")
    with ScratchSpace(pages.sparkSession) as scratch:
        votes = scratch.table(_compute_page_votes(pages))
        overrides = scratch.result(
            _find_path_overrides(
                votes, scratch.table(_aggregate_votes(votes, min_votes))
            )
        )
    joined = skew_join(
        pages.withColumn(join_key, _page_key()),
        overrides.toDF(join_key, winner_col),
        [join_key],
        "left",
    )
    return joined.withColumn(
        "text", extract_text_udf(sanitize_utf8("html"), winner_col)
    ).drop(join_key, winner_col)


def _compute_page_votes(pages: DataFrame) -> DataFrame:
    @arrow_udf("struct<choice: string, path_ids: array<bigint>, running: int>")
    def vote_udf(pages_html: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_vote(Outline(html.as_py())) for html in pages_html), VOTE_TYPE
        )

    with_host = pages.filter(_host() != "")
    votes = with_host.select(
        _page_key().alias("page"),
        _host().alias("host"),
        vote_udf(sanitize_utf8("html")).alias("ballot"),
    )
    return votes.select("page", "host", "ballot.*")


def _aggregate_votes(votes: DataFrame, min_votes: int) -> DataFrame:
    """Return each host's winning paths. Partial aggregation before the shuffle avoids skew from large hosts."""
    paths = votes.selectExpr(
        "host", "choice", "posexplode(slice(path_ids, 1, running)) AS (place, path_id)"
    )
    aggs = (
        "any_value(choice) FILTER (WHERE place = 0) AS path",
        "count_if(place = 0) AS votes",
        "count(*) AS ran",
    )
    return (
        paths.groupBy("host", "path_id")
        .agg(*map(expr, aggs))
        .filter(f"votes >= {min_votes} AND 2 * votes > ran")
    )


def _find_path_overrides(votes: DataFrame, winning_paths: DataFrame) -> DataFrame:
    """Return each `page` whose own vote differs from `winner`, the best-supported winning path it contains."""
    paths = votes.selectExpr(
        "page",
        "host",
        "if(running > 0, path_ids[0], NULL) AS own",
        "explode(path_ids) path_id",
    )
    candidates = skew_join(paths, winning_paths.drop("path"), ["host", "path_id"])
    winner = expr("max(struct(votes / (ran + 1), votes, path_id)).path_id AS winner")
    return (
        candidates.groupBy("page", "own")
        .agg(winner)
        .filter("NOT own <=> winner")
        .select("page", "winner")
    )


def _host() -> Column:
    return lower(regexp_extract(sanitize_utf8("url"), HOST, 1))


def _page_key() -> Column:
    return struct(
        *(xxhash64(text_or_empty(column)).alias(column) for column in ("url", "html"))
    )


def _compute_vote(outline: Outline) -> tuple[str | None, list[int], int]:
    candidates = outline.candidates()
    candidate_path_ids = dict.fromkeys(candidate.path_id for candidate in candidates)
    all_path_ids = candidate_path_ids | dict.fromkeys(outline.path_ids())
    return (
        candidates[0].path if candidates else None,
        list(all_path_ids),
        len(candidate_path_ids),
    )


def _main_text(outline: Outline, path_id: int | None) -> str:
    container = (
        next(iter(outline.candidates()), None)
        if path_id is None
        else outline.find(path_id)
    )
    return outline.text(container) if container else ""
