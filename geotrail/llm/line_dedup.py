"""Per-site line deduplication: a line that appears on a large fraction of a host's pages is treated as boilerplate.

A global count would miss the footer of a small site and remove a popular quotation. Only hashes are shuffled, and
they are pre-aggregated in each task, so large hosts, common lines and heavily duplicated pages do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.llm.corpus import nest_input_columns, text_or_empty, unnest_input_columns
from geotrail.llm.expressions import WORD, count_below, let
from geotrail.llm.staging import join_lookup_table, stage_to_storage

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
# Block boundaries fall before the opening tag and after the closing tag of an HTML block element.
_BLOCK_ELEMENTS = "article|aside|body|br|div|footer|h[1-6]|head|header|li|nav|p|script|section|style|title|tr|ul"
_BLOCK_BOUNDARY_PATTERN = (
    rf"(?i)(</(?:{_BLOCK_ELEMENTS})>)|(<(?:{_BLOCK_ELEMENTS})[\s/>])"
)


def extract_host(url: Column) -> Column:
    """Extract the lowercase hostname from a URL, excluding user info and port. Return null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def insert_block_newlines(html: Column) -> Column:
    """Put each HTML block element on its own line, since pages are often served as a single line."""
    return F.regexp_replace(
        F.regexp_replace(html, _BLOCK_BOUNDARY_PATTERN, "$1\n$2"), r"\n\n+", "\n"
    )


def drop_site_boilerplate(
    pages_df: DataFrame, host: Column, max_ratio: float = 0.1, min_pages: int = 5
) -> DataFrame:
    """Remove from ``text`` every line that appears on more than ``max_ratio`` of its host's pages.

    Adds ``n_lines`` and ``n_dropped``. Lines are split on ``\\n`` and compared exactly. A line must also appear on
    at least ``min_pages`` pages, so that tiny sites do not lose all their content. Blank lines are always kept.

    All rows are kept, even if no text remains; a null text becomes empty and has no lines. Duplicate texts within
    a host count as one page, since otherwise all their lines would be flagged as boilerplate. A line counts once
    per page. Pages with a null host are grouped as one site.
    """
    nested_df = nest_input_columns(
        pages_df, F.xxhash64(host).alias("site"), text_or_empty().alias("text")
    )
    joined_df = join_lookup_table(
        nested_df,
        _find_boilerplate_hashes(
            nested_df.select("site", "text"), max_ratio, min_pages
        ),
        ["site"],
    )
    boilerplate = F.col("boilerplate")

    def is_content(line: Column) -> Column:
        return let(
            F.xxhash64(line),
            lambda line_hash: ~F.get(
                boilerplate, count_below(boilerplate, line_hash)
            ).eqNullSafe(line_hash),
        )

    lines_df = joined_df.withColumn("lines", _lines(F.col("text")))
    filtered_df = lines_df.withColumn("content", F.filter("lines", is_content))
    results = {
        "text": F.array_join("content", "\n"),
        "n_lines": F.size("lines").cast("bigint"),
        "n_dropped": (F.size("lines") - F.size("content")).cast("bigint"),
    }
    return unnest_input_columns(filtered_df, results)


def _lines(text: Column) -> Column:
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(text, "\n")
    )


def _find_boilerplate_hashes(
    pages_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return ``site, boilerplate``: the sorted hashes of the lines to drop for each site.

    Regardless of site size, the array length is at most ``1 / max_ratio`` times the site's average lines per page.
    """
    non_blank_lines = F.filter(_lines(F.col("text")), lambda line: line.rlike(WORD))
    hashes = F.array_distinct(
        F.transform(non_blank_lines, lambda line: F.xxhash64(line))
    )
    unique_pages_df = pages_df.select(
        "site", F.xxhash64("text").alias("digest"), hashes.alias("hashes")
    ).distinct()
    # Append a null sentinel line to every page; its count is the site's total page count.
    lines_df = unique_pages_df.select(
        "site",
        F.explode(F.array_append("hashes", F.lit(None).cast("bigint"))).alias("line"),
    )
    counts_df = stage_to_storage(
        lines_df.groupBy("site", "line").count().where(F.col("count") >= min_pages)
    )
    totals_df = counts_df.where(F.col("line").isNull()).select(
        "site", F.col("count").alias("pages")
    )
    line_stats_df = join_lookup_table(
        counts_df.where(F.col("line").isNotNull()), totals_df, ["site"], "inner"
    )
    frequent_df = line_stats_df.where(F.col("count") / F.col("pages") > max_ratio)
    return stage_to_storage(
        frequent_df.groupBy("site").agg(
            F.sort_array(F.collect_list("line")).alias("boilerplate")
        )
    )
