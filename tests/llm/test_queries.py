"""Tests for corpus queries on the provided tables against reference SQL, brute force or held-out labels."""

import html
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmill.llm import queries
from tests.comparison import assert_matches_sql, fetch_duckdb_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def given(data_dirs) -> str:
    return data_dirs["given"]


@pytest.fixture(scope="module")
def with_odd_rows(spark, given, tmp_path_factory) -> str:
    """Return a data directory containing the provided documents plus three copies of each edge-case text."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    edge_case_records = [
        (-1 - i, text, None, None, None) for i, text in enumerate(3 * EDGE_CASE_TEXTS)
    ]
    combined_df = queries.read_table(spark, given, "documents").union(
        spark.createDataFrame(edge_case_records, queries.TABLES["documents"])
    )
    combined_df.coalesce(2).write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


def test_boilerplate_removal_matches_reference_sql(spark, with_odd_rows):
    result_df = queries.documents_without_boilerplate(spark, with_odd_rows)
    assert_matches_sql(
        result_df, queries.DOCUMENTS_WITHOUT_BOILERPLATE_SQL, with_odd_rows
    )


def test_near_duplicate_groups_match_reference_sql(spark, with_odd_rows):
    result_df = queries.near_duplicate_groups(spark, with_odd_rows)
    assert_matches_sql(result_df, queries.NEAR_DUPLICATE_GROUPS_SQL, with_odd_rows)


def test_base_repetition_metrics_match_reference_sql(spark, with_odd_rows):
    result_df = queries.repetition_verdicts(spark, with_odd_rows).drop(
        "kept", "repeat_fraction", "longest_repeat"
    )
    assert_matches_sql(result_df, queries.BASE_REPETITION_MEASURES_SQL, with_odd_rows)


def test_toxicity_f1_exceeds_threshold_on_held_out_labels(spark, data_dirs):
    labels = dict(
        fetch_duckdb_rows("SELECT doc_id, toxic FROM labels", data_dirs["large"])
    )
    scored_rows = queries.toxicity_scores(spark, data_dirs["large"]).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        > 0.9
    )


def test_language_detection_is_accurate_on_held_out_documents(spark, given):
    languages = dict(fetch_duckdb_rows("SELECT doc_id, lang FROM documents", given))
    predictions = queries.document_languages(spark, given).collect()
    assert len(predictions) == len(languages)
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_contamination_flags_match_benchmark_substring_search(spark, given):
    contamination_sql = "SELECT doc_id, bool_or(contains(lower(d.text), lower(b.text))) FROM documents d, benchmark b GROUP BY 1"
    assert rows(
        queries.benchmark_leaks(spark, given), "doc_id", "contaminated"
    ) == Counter(fetch_duckdb_rows(contamination_sql, given))


def test_page_texts_match_article_content(spark, given):
    expected = {}
    for page_id, page_html in fetch_duckdb_rows(
        "SELECT page_id, html FROM pages", given
    ):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        expected[page_id] = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
    assert {
        row.page_id: row.text for row in queries.page_texts(spark, given).collect()
    } == expected


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)
def test_packed_piece_checksums_match_reference_tokenizer(spark, with_odd_rows):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PACKING_VOCABULARY)
    )
    texts = fetch_duckdb_rows(
        "SELECT doc_id, coalesce(text, '') FROM documents", with_odd_rows
    )
    ids_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in texts
    }
    doc_offsets = Counter()
    sequence_offsets = Counter()
    for piece in (
        queries.packed_pieces(spark, with_odd_rows)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_offsets[piece.sequence_id],
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        doc_offsets[piece.doc_id] += piece.length
        sequence_offsets[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert {
        sequence_offsets[sequence_id]
        for sequence_id in range(len(sequence_offsets) - 1)
    } == {2048}


def test_shards_are_balanced_and_contiguously_numbered(spark, with_odd_rows):
    texts = dict(
        fetch_duckdb_rows(
            "SELECT doc_id, encode(coalesce(text, '')) FROM documents", with_odd_rows
        )
    )
    shard_sizes, row_counts = Counter(), Counter()
    for row in queries.document_shards(spark, with_odd_rows).orderBy("slot").collect():
        text = texts.pop(row.doc_id)
        assert (row.size, row.text_crc32, row.slot) == (
            len(text) + 1,
            zlib.crc32(text),
            row_counts[row.shard],
        )
        shard_sizes[row.shard] += row.size
        row_counts[row.shard] += 1
    assert (
        not texts
        and sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())
    )
