"""Extract the main text of web pages by wrapper induction, shuffling the pages only once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breedlens.functions.numbers import ceil_div
from breedlens.llm.batches import map_records, iter_records
from breedlens.llm.columns import null_to_empty
from breedlens.llm.html_tree import parse
from breedlens.llm.wrappers import (
    EVERY_PAGE,
    MIN_PAGES,
    MIN_SHARE,
    Wrapper,
    collect_template_evidence,
)

COHORT_PAGES = 32

_COHORT_CHARS = 8 * 2**20
# Maximum number of hosts split across tasks. Any other host has under a millionth of all pages.
_MAX_SPLIT_HOSTS = 1_000_000
_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"


def extract_host(url: Column) -> Column:
    """Return the lower-cased host of a URL, or an empty string if it has none."""
    return F.lower(F.regexp_extract(null_to_empty(url), _HOST_PATTERN, 1))


def _iter_cohorts(pages: Iterable[dict], cohort_pages: int) -> Iterator[list[dict]]:
    """Yield consecutive pages in groups of bounded size, avoiding a small final group."""
    buffer, n_chars = [], 0
    for page in pages:
        buffer.append(page)
        n_chars += len(page["html"])
        if len(buffer) > 2 * cohort_pages or n_chars > 2 * _COHORT_CHARS:
            midpoint = (len(buffer) + 1) // 2
            yield buffer[:midpoint]
            buffer = buffer[midpoint:]
            n_chars = sum(len(page["html"]) for page in buffer)
    yield buffer


def _evidence(batches) -> Iterator[dict]:
    for page in iter_records(batches):
        article, fingerprints = collect_template_evidence(parse(page["html"]))
        yield {"host": page["host"], "article": article, "marks": fingerprints}


def _count_host_fingerprints(pages_with_host: DataFrame) -> DataFrame:
    """Return per-host ``totals`` for the fingerprints frequent enough to be template text."""
    pages = pages_with_host.filter(F.col("host") != "").select("host", "html")
    counts = (
        map_records(
            pages, _evidence, "host string, article binary, marks array<binary>"
        )
        .groupBy("host", "article")
        .agg(F.min("marks").alias("marks"))
        .select("host", F.explode("marks").alias("mark"))
        .groupBy("host", "mark")
        .count()
        .filter(F.col("count") >= MIN_PAGES)
    )
    host_sizes = counts.filter(F.col("mark") == EVERY_PAGE).select(
        "host", F.col("count").alias("size")
    )
    return (
        counts.join(host_sizes, "host")
        .filter(F.col("count") >= MIN_SHARE * F.col("size"))
        .groupBy(F.xxhash64("host").alias("site"), "host")
        .agg(F.collect_list(F.struct("mark", "count")).alias("totals"))
    )


def _extract_partition(cohort_pages: int, batches) -> Iterator[dict]:
    for (host, _), rows in groupby(iter_records(batches), itemgetter("host", "share")):
        # If the host has totals, they arrive in a separate row at the start of each bucket.
        first_row = next(rows)
        totals = {total["mark"]: total["count"] for total in first_row["totals"] or ()}
        pages = rows if totals else chain([first_row], rows)
        for cohort in (
            _iter_cohorts(pages, cohort_pages) if host else ([page] for page in pages)
        ):
            trees = [parse(page["html"]) for page in cohort]
            wrapper = Wrapper(trees, totals)
            for page, tree in zip(cohort, trees):
                text = wrapper.main_text(tree)
                yield {"id": page["id"], "url": page["url"], "text": text.encode()}


def extract_main_text(
    pages: DataFrame,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    cohort_pages: int = COHORT_PAGES,
) -> DataFrame:
    """Return ``key``, ``url``, the main ``text`` (one block per line) and ``n_chars`` per page.

    Text that recurs under the same label path is treated as template, based on counts over all
    pages of the host. The pages are then hash-partitioned into cohorts of about ``cohort_pages``,
    so a huge site is spread over the cluster. The trees of a cohort are aligned, and slots that
    vary are treated as content unless they contain mostly links or the markup identifies them as
    boilerplate (menus, adverts, comments, etc.). A single page relies on these heuristics alone.

    A null or empty page yields empty text, and long pages are parsed in full. A page without a host
    is processed on its own. Keys are passed through, so they may be null or duplicated; duplicate
    articles count once in the induction. Other columns are ignored; empty input returns no rows.
    """
    pages_with_host = pages.select(
        F.col(key).alias("id"),
        F.col(url).cast("binary").alias("url"),
        F.make_valid_utf8(null_to_empty(html)).alias("html"),
        extract_host(F.col(url)).alias("host"),
        F.xxhash64(extract_host(F.col(url))).alias("site"),
        F.xxhash64(key, url, html).alias("draw"),
    )
    large_sites = (
        pages_with_host.groupBy("site")
        .agg(ceil_div(F.count("*"), cohort_pages).alias("n_shares"))
        .filter(F.col("n_shares") > 1)
        .orderBy(F.desc("n_shares"), "site")
        .limit(_MAX_SPLIT_HOSTS)
    )
    bucket_counts = F.broadcast(large_sites)
    n_buckets = F.coalesce("n_shares", F.lit(1))
    totals = (
        _count_host_fingerprints(pages_with_host)
        .join(bucket_counts, "site", "left")
        .withColumn("share", F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    )
    partitioned = (
        pages_with_host.join(bucket_counts, "site", "left")
        .withColumn("share", F.pmod("draw", n_buckets))
        .unionByName(totals, allowMissingColumns=True)
        .repartition("site", "share")
        .sortWithinPartitions("site", "host", "share", F.asc_nulls_first("draw"))
        .select("id", "url", "html", "host", "share", "totals")
    )
    schema = f"id {pages_with_host.schema['id'].dataType.simpleString()}, url binary, text binary"
    text = F.col("text").cast("string")
    return map_records(
        partitioned, partial(_extract_partition, cohort_pages), schema
    ).select(
        F.col("id").alias(key),
        F.col("url").cast("string").alias(url),
        text.alias("text"),
        F.length(text).cast("bigint").alias("n_chars"),
    )
