"""Removing boilerplate: lines that stand on a large share of one site's pages.

Frequency is relative to the site, so a menu that fills a small site goes while a saying that a few
pages of a huge site quote stays. Everything here is a built-in expression. Lines travel as hashes,
are counted before the shuffle, and the largest sites and commonest lines are joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from demandlake.llm.support.expressions import bind
from demandlake.llm.support.joins import enrich_documents, join_lookup, row_key
from demandlake.llm.support.words import WHITESPACE
from demandlake.sources.scratch import materialize, releases_working_tables


def url_host(url: Column | str) -> Column:
    """A URL's host in lower case and without ``www.``; null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def drop_boilerplate_lines(
    docs: DataFrame,
    site: Column | str = "source",
    *,
    max_ratio: float = 0.02,
    min_pages: int = 5,
) -> DataFrame:
    """Remove from ``text`` the lines found on more than ``max_ratio`` of their site's pages.

    A line must also be on ``min_pages`` pages, or every line of a tiny site would go. Lines end at
    ``\\n``, are compared without surrounding white space and count once per page. Blank lines stay.

    Every row comes back, with ``n_lines_dropped`` added (replacing a column of that name) and its
    other columns unchanged. A text may end up empty, and a null text stays null. Every row counts
    as a page, whatever its id and text; rows without a site form one site together.
    """
    if not 0 <= max_ratio <= 1 or min_pages < 1:
        raise ValueError("max_ratio must lie in [0, 1] and min_pages be at least 1")
    key = row_key(site, "text")
    pages = docs.select(key.alias("key"), xxhash64(site).alias("site"), "text")
    positions = _boilerplate_positions(pages, max_ratio, min_pages).hint("shuffle_hash")
    marked = enrich_documents(
        docs, key, positions.withColumnRenamed("line_nos", "n_lines_dropped")
    )
    dropped = col("n_lines_dropped")

    def remaining(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), dropped)
        return concat_ws("\n", transform(kept, lambda at: get(lines, at)))

    cleaned = when(dropped.isNotNull(), bind(split("text", "\n"), remaining))
    return marked.withColumns(
        {
            "text": cleaned.otherwise(col("text")),
            "n_lines_dropped": coalesce(array_size(dropped), lit(0)).cast("long"),
        }
    )


@releases_working_tables
def _boilerplate_positions(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """For each page with boilerplate, its ``key`` and the ``line_nos`` to drop."""
    sites = materialize(
        pages.groupBy("site").agg(count("*").alias("site_pages")), "sites"
    )
    repeated = materialize(
        pages.select("site", explode(array_distinct(_line_hashes())).alias("line"))
        .where(col("line").isNotNull())
        .groupBy("site", "line")
        .agg(count("*").alias("line_pages"))
        .where(col("line_pages") >= min_pages),
        "repeated-lines",
    )
    boilerplate = materialize(
        join_lookup(repeated, sites, ["site"], "site_pages").where(
            col("line_pages") / col("site_pages") > max_ratio
        ),
        "boilerplate",
    )
    lines = pages.select(
        "key", "site", posexplode(_line_hashes()).alias("line_no", "line")
    )
    hits = join_lookup(lines, boilerplate, ["site", "line"], "line_pages")
    return hits.groupBy("key").agg(collect_set("line_no").alias("line_nos"))


def _line_hashes() -> Column:
    """A hash for each line of the text; null for blank lines."""
    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE)))
    return transform(trimmed, lambda line: when(line != "", xxhash64(line)))
