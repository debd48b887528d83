"""Tests for boilerplate removal based on the fraction of a host's pages that contain each line."""

import random
from collections import Counter

from starmill.llm.boilerplate import drop_boilerplate_lines, extract_host
from tests.comparison import get_physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted,
    with_conflicting_columns,
)

PAGE_SCHEMA = "doc_id long, host string, text string"


def brute_force(pages: list[tuple], max_share: float, min_pages: int) -> Counter:
    def normalize_line(line: str) -> str:
        return line.strip(" \t\r")

    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for _, host, text in pages
        for line in {*map(normalize_line, (text or "").split("\n"))} - {""}
    )
    boilerplate = {
        pair
        for pair, count in pages_per_line.items()
        if count >= min_pages and count / pages_per_host[pair[0]] > max_share
    }
    result = Counter()
    for doc_id, host, text in pages:
        lines = [] if text is None else text.split("\n")
        content_lines = [
            line for line in lines if (host, normalize_line(line)) not in boilerplate
        ]
        result[
            doc_id,
            host,
            text and "\n".join(content_lines),
            len(lines),
            len(lines) - len(content_lines),
        ] += 1
    return result


def test_matches_brute_force_with_nulls_and_duplicates(spark, large_tables):
    rng = random.Random(1)
    lines = ["", " ", "menu", "menu ", "\tmenu\r", "Menu", *map(str, range(25))]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randrange(1, 9))) for _ in range(150)),
    ]
    pages = [
        (rng.choice([None, 7, index]), rng.choice(["a", "b", "", None]), t)
        for index, t in enumerate(texts)
    ]
    pages += pages[:20]
    cleaned_df = drop_boilerplate_lines(
        spark.createDataFrame(pages, PAGE_SCHEMA), "host", max_page_share=0.15
    )
    assert rows(cleaned_df) == brute_force(pages, 0.15, 3)


def test_applies_threshold_per_host_and_keeps_lines_at_threshold(spark):
    pages = [(n, "shop", f"own {n}" + "\nBuy now" * (n < 3)) for n in range(5)]
    pages += [
        (10 + n, "blog", f"own {n}" + "\nBuy now\nBuy now" * (n < 3)) for n in range(6)
    ]
    pages += [(20, "tiny", "Buy now"), (21, "tiny", "Buy now")]
    cleaned_rows = collect_sorted(
        drop_boilerplate_lines(
            spark.createDataFrame(pages, PAGE_SCHEMA), "host", max_page_share=0.5
        )
    )
    assert [(row.doc_id, row.text) for row in cleaned_rows if row.n_lines_dropped] == [
        (n, f"own {n}") for n in range(3)
    ]


def test_drops_only_shared_lines_from_very_long_pages(spark):
    shared_text = "\n".join(map(str, range(100_000)))
    pages = [
        (0, "a", shared_text),
        (1, "a", f"first\n{shared_text}"),
        (2, "a", f"{shared_text}\nlast"),
    ]
    cleaned_rows = collect_sorted(
        drop_boilerplate_lines(spark.createDataFrame(pages, PAGE_SCHEMA), "host")
    )
    assert [(row.text, row.n_lines_dropped) for row in cleaned_rows] == [
        (text, 100_000) for text in ("", "first", "last")
    ]


def test_extracts_host_from_url(spark):
    urls = [
        "https://WWW.Example.org/a?b",
        "http://example.org:80/",
        "https://m.example.org",
        "not a url",
        None,
    ]
    hosts_df = spark.createDataFrame([(url,) for url in urls], "url string").select(
        extract_host("url")
    )
    assert [host for (host,) in hosts_df.collect()] == [
        "example.org",
        "example.org",
        "m.example.org",
        None,
        None,
    ]


def test_preserves_extra_columns_avoids_python_udfs_and_handles_empty_input(spark):
    pages_df = with_conflicting_columns(
        spark.sql("SELECT id AS doc_id, 'a' AS host, 'menu' AS text FROM range(3)")
    )
    cleaned_df = drop_boilerplate_lines(pages_df, "host")
    assert_conflicting_columns_preserved(cleaned_df)
    assert not any(
        keyword in get_physical_plan(cleaned_df)
        for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
    assert (
        drop_boilerplate_lines(spark.createDataFrame([], PAGE_SCHEMA), "host").collect()
        == []
    )
