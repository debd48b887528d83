"""Remove boilerplate lines that a site repeats across many pages, such as menus, notices and licences.

Line frequencies are computed per host, so a line that is common on one site is kept on the others. Only built-in
Spark SQL functions are used. Lines are shuffled as hashes and counts are pre-aggregated before the shuffle, so
neither a host with a third of all pages nor a line that appears on every page causes task skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.columns import row_key, unnest_columns, nest_columns
from starmill.operators.joins import broadcast_if_small, join_skewed_lookup
from starmill.sources.scratch import checkpoint_to_parquet

MAX_PAGE_FRACTION = 0.01
MIN_PAGES = 3


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading `www.`, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def drop_boilerplate_lines(
    pages_df: DataFrame,
    host: Column | str,
    *,
    max_page_share: float = MAX_PAGE_FRACTION,
    min_pages: int = MIN_PAGES,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove boilerplate lines from each page and add `n_lines` (the original count) and `n_lines_dropped`.

    A line is dropped from all of a host's pages if it appears on strictly more than `max_page_share` of them and on
    at least `min_pages`, which protects small hosts. Text is split on line feeds, and lines are compared after
    trimming spaces, tabs and carriage returns. Blank lines and line order are preserved.

    Every row counts as a page, including duplicates and rows with a null id. Pages with a null host are grouped as
    one host. Null text stays null and has zero lines; text that is entirely boilerplate becomes empty. Runtime is
    linear in text length. The two added columns replace any with the same names, and other columns are unchanged.
    Empty input produces empty output.
    """
    host = (F.col(host) if isinstance(host, str) else host).cast("string")
    lines = F.split(F.col(text).cast("string"), "\n")
    page_key = row_key(id_column, F.xxhash64(host), text)
    page_lines_df = pages_df.select(
        page_key.alias("page"), host.alias("host"), lines.alias("lines")
    )

    boilerplate_df = broadcast_if_small(
        checkpoint_to_parquet(
            _find_frequent_lines(page_lines_df, max_page_share, min_pages)
        )
    )
    exploded_df = page_lines_df.select(
        "page", F.posexplode(_line_hashes()).alias("position", "line")
    )
    matched_df = exploded_df.join(boilerplate_df, "line", "left_semi")
    drop_positions_df = checkpoint_to_parquet(
        matched_df.groupBy("page").agg(F.collect_set("position").alias("dropped"))
    )

    joined_df = nest_columns(pages_df, page=page_key).join(
        broadcast_if_small(drop_positions_df), "page", "left"
    )
    return _remove_flagged_lines(joined_df, text)


def _line_hashes() -> Column:
    """Hash each trimmed line of a page together with its host. Blank lines map to null."""
    trimmed = F.transform("lines", lambda line: F.btrim(line, F.lit(" \t\r")))
    return F.transform(
        trimmed, lambda line: F.when(line != "", F.xxhash64(F.xxhash64("host"), line))
    )


def _find_frequent_lines(
    page_lines_df: DataFrame, max_page_share: float, min_pages: int
) -> DataFrame:
    distinct_lines_df = page_lines_df.select(
        "host", F.explode(F.array_distinct(_line_hashes())).alias("line")
    )
    line_counts_df = (
        distinct_lines_df.filter("line IS NOT NULL")
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
    )
    host_counts_df = page_lines_df.groupBy("host").agg(F.count("*").alias("host_pages"))
    candidates_df = line_counts_df.filter(F.col("pages") >= min_pages)
    joined_df = join_skewed_lookup(
        candidates_df,
        host_counts_df,
        ["host"],
        weight=F.col("host_pages"),
        spread_by=["line"],
    )
    return joined_df.filter(
        F.col("pages") / F.col("host_pages") > max_page_share
    ).select("line")


def _remove_flagged_lines(nested_df: DataFrame, text: str) -> DataFrame:
    original_text = F.col("own")[text].cast("string")
    page_lines_df = nested_df.withColumns(
        {
            "lines": F.split(original_text, "\n"),
            "dropped": F.coalesce("dropped", F.array()),
        }
    )
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(keep_positions, lambda position: F.get("lines", position)), "\n"
    )
    return unnest_columns(
        page_lines_df,
        **{
            text: F.when(F.array_size("dropped") > 0, cleaned_text).otherwise(
                original_text
            )
        },
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)).cast("long"),
        n_lines_dropped=F.array_size("dropped").cast("long"),
    )
