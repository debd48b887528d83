"""Tests for the corpus pipeline with injected bad records and edge-case inputs."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from starmill.llm.queries import TABLES
from starmill.sources import files
from starmill.sources.scratch import checkpoint_to_parquet
from tests.comparison import rows
from tests.faults import simulate_executor_loss, losing_executor_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

TEXT_GENERATOR = TextGenerator(7)
BENCHMARK_ITEM = TEXT_GENERATOR.text(30)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    spark.createDataFrame([(0, BENCHMARK_ITEM)], TABLES["benchmark"]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def table(spark, texts: list[str | None]):
    records = [
        (doc_id, text, "en", "site", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(records, TABLES["documents"]).coalesce(2)


def test_each_stage_removes_only_its_injected_records(spark, data_dir):
    clean_texts = [TEXT_GENERATOR.text(120) for _ in range(10)]
    boilerplate = TEXT_GENERATOR.text(60)
    injected_by_stage = {
        "quality_rules": ["too short", "spam " * 80, None],
        "line_dedup": [boilerplate],
        # The second text becomes a duplicate only after its boilerplate is removed.
        "jaccard_join": [
            clean_texts[0],
            f"{boilerplate}\n{clean_texts[1]}",
            TEXT_GENERATOR.edited(clean_texts[2], 1),
        ],
        "decontamination": [
            f"{TEXT_GENERATOR.text(70)} {BENCHMARK_ITEM} {TEXT_GENERATOR.text(9)}"
        ],
    }
    texts = [
        *clean_texts[:9],
        f"{clean_texts[9]}\n{boilerplate}",
        *(text for stage_texts in injected_by_stage.values() for text in stage_texts),
    ]
    documents_df = table(spark, texts)
    documents_df.write.parquet(f"{data_dir}/documents.parquet")

    expected_ids = set(range(len(texts)))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = checkpoint_to_parquet(stage(spark, documents_df, data_dir))
        expected_ids -= {texts.index(text, 10) for text in injected_by_stage[name]}
        assert rows(documents_df, "doc_id") == Counter(zip(expected_ids)), name
    assert (documents_df.dtypes, rows(documents_df)) == (
        table(spark, []).dtypes,
        rows(table(spark, clean_texts)),
    )
    assert rows(corpus_pipeline.run(spark, data_dir)) == rows(
        corpus_pipeline.pack(spark, documents_df, data_dir)
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", 3),
        ("line_dedup", 13),
        ("jaccard_join", 12),
        ("decontamination", 13),
    ],
)
def test_stage_handles_nulls_duplicates_long_texts_extra_columns_and_empty_input(
    spark, data_dir, name, kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    generator = TextGenerator()
    null_id_df = spark.createDataFrame(
        2 * [(None,) * 5, (None, generator.text(60), None, None, None)],
        TABLES["documents"],
    )
    documents_df = with_conflicting_columns(
        table(spark, [*EDGE_CASE_TEXTS, " ".join(map(str, range(100_000)))]).union(
            null_id_df
        )
    )
    result_df = checkpoint_to_parquet(stage(spark, documents_df, data_dir))
    assert (
        result_df.dtypes == documents_df.dtypes
        and result_df.count() == kept
        and rows(result_df) <= rows(documents_df)
    )
    assert_conflicting_columns_preserved(result_df)
    assert stage(spark, table(spark, []), data_dir).collect() == []


def test_run_deletes_each_checkpoint_after_writing_the_next(
    spark, data_dir, monkeypatch
):
    table(spark, ["one"]).write.parquet(f"{data_dir}/documents.parquet")
    input_paths, exists_by_stage = [], []

    def record_input_files(spark, documents_df, sf_dir):
        input_paths.append(documents_df.inputFiles()[0])
        exists_by_stage.append([files.exists(spark, path) for path in input_paths])
        return documents_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", 4 * [("note", record_input_files)])
    assert (
        record_input_files(
            spark, corpus_pipeline.run(spark, data_dir), data_dir
        ).count()
        == 1
    )
    assert exists_by_stage[2:] == [
        [True, *[False] * deleted_count, True] for deleted_count in (1, 2, 3)
    ]


def test_interrupted_build_resumes_from_failed_stage(spark, data_dir, monkeypatch):
    table(spark, ["one two", "three", None]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    calls = []
    directories = [data_dir, f"{data_dir}/built"]

    def drop_null_text(spark, documents_df, sf_dir):
        calls.append(documents_df)
        return documents_df.filter("text IS NOT NULL")

    def inject_failure(spark, documents_df, sf_dir):
        return documents_df.filter("assert_true(doc_id < 0, 'planted crash') IS NULL")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("with_text", drop_null_text), ("packing", inject_failure)],
    )
    with pytest.raises(Exception, match="planted crash"):
        corpus_pipeline.main(directories)
    corpus_pipeline.STAGES[1] = ("packing", corpus_pipeline.pack)
    retention_rows = corpus_pipeline.retention(
        corpus_pipeline.build(spark, *directories)
    ).collect()
    assert retention_rows == [
        (0, "input", 3, 12, None),
        (1, "with_text", 2, 12, None),
        (2, "packing", 2, None, 5),
    ]
    assert len(calls) == 1


def test_shuffle_stages_are_deterministic_under_executor_data_loss(
    spark, data_dir, large_tables
):
    generator = TextGenerator(11)
    texts = [generator.text(200) for _ in range(30)]
    with losing_executor_data(spark, every_seconds=3):
        documents_df = table(
            spark, texts + [generator.edited(text, 1) for text in texts]
        )
        deduplicated_df = checkpoint_to_parquet(
            corpus_pipeline.remove_near_duplicates(spark, documents_df, data_dir)
        )
        pieces_df = corpus_pipeline.pack(spark, deduplicated_df, data_dir)
    initial_rows = rows(pieces_df)
    simulate_executor_loss(spark)
    assert (
        initial_rows
        == rows(pieces_df)
        == rows(corpus_pipeline.pack(spark, table(spark, texts), data_dir))
    )
