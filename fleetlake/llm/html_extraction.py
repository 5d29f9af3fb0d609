"""Main text extraction from web pages, using per-host consensus on the content's DOM path.

Scoring a page in isolation is unreliable: an unmarked sidebar can be longer than a short article. However, a host
renders its pages from a few templates. Each page therefore votes for the path of tags and classes to its best
container, Spark counts the votes per host, and every page is parsed again using its host's winning paths.

Only votes are shuffled, and they are pre-aggregated, so skewed hosts are not a problem.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import fill_null
from fleetlake.llm import ragged
from fleetlake.llm.corpus import deduplicate_by_id
from fleetlake.llm.html_tree import Page, extract_text
from fleetlake.llm.quality_rules import extract_host
from fleetlake.operators.joins import join_lookup
from fleetlake.sources.workspace import materialize

# Minimum vote count and share of the host's votes for a winning path. The share limits each host to ten such paths.
MIN_VOTES = 2
MIN_SHARE = 0.1

_EXTRACTION_SCHEMA = pa.schema(
    {"text": pa.string(), "path": pa.string(), "by_consensus": pa.bool_()}
)


def _with_hosts(pages: DataFrame) -> DataFrame:
    selected = pages.select(
        F.col("page_id").cast("bigint"), fill_null("html", "").alias("html"), "url"
    )
    return deduplicate_by_id(selected, "page_id").withColumn(
        "host", extract_host("url")
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    raw_pages = ragged.as_objects(batch["html"].cast(pa.large_binary()))
    return (Page(markup.decode(errors="replace")) for markup in raw_pages)


def _emit_path_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ragged.split_batches(batches, "html"):
        paths = pa.array(
            (page.best_container().path for page in _parse_pages(batch)), pa.string()
        )
        yield pa.record_batch({"host": batch["host"], "path": paths})


def _find_consensus_paths(pages: DataFrame) -> DataFrame:
    """Return the winning `paths` for each `host`, sorted by descending vote count and then alphabetically."""
    votes = (
        pages.filter("host IS NOT NULL")
        .select("host", "html")
        .mapInArrow(_emit_path_votes, "host string, path string")
    )
    # The empty path is the document root. Every page has it, so it does not identify a template.
    vote_counts = materialize(
        votes.filter("path != ''")
        .groupBy("host", "path")
        .agg(F.count("*").alias("votes"))
    )
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    candidates = join_lookup(
        vote_counts.filter(F.col("votes") >= MIN_VOTES),
        host_totals,
        ["host"],
        salt_by="path",
    )
    ranked = F.sort_array(F.collect_list(F.struct(-F.col("votes"), "path")))["path"]
    return (
        candidates.filter(F.col("votes") / F.col("turnout") >= MIN_SHARE)
        .groupBy("host")
        .agg(ranked.alias("paths"))
    )


def _extract_article(page: Page, winning_paths: list[str] | None) -> dict:
    for path in winning_paths or ():
        if containers := page.containers_at(path):
            return {
                "text": extract_text(containers),
                "path": path,
                "by_consensus": True,
            }
    path = page.best_container().path
    return {
        "text": extract_text(page.containers_at(path)),
        "path": path,
        "by_consensus": False,
    }


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ragged.split_batches(batches, "html"):
        articles = pa.RecordBatch.from_pylist(
            list(
                map(_extract_article, _parse_pages(batch), batch["paths"].to_pylist())
            ),
            _EXTRACTION_SCHEMA,
        )
        yield pa.record_batch(
            [batch["page_id"], batch["url"], *articles.columns],
            ["page_id", "url", *_EXTRACTION_SCHEMA.names],
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each page's `html`, returning its `text` and `n_chars` with the `page_id` and `url`.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, markup and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document order
    with blank lines. Text is not filtered by length or deduplicated, and the headline is kept.

    `path` is the DOM path of the extracted text. It is the host's first winning path present in the page, in which case
    `by_consensus` is true. A page with no matching path, or no host, falls back to its own best container. Null or
    empty HTML and pages containing only boilerplate produce empty text.
    """
    pages = _with_hosts(pages)
    with_paths = join_lookup(
        pages, _find_consensus_paths(pages), ["host"], "left", salt_by="page_id"
    ).drop("host")
    schema = (
        "page_id bigint, url string, text string, path string, by_consensus boolean"
    )
    extracted = with_paths.mapInArrow(_extract_batches, schema)
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "path",
        "by_consensus",
    )
