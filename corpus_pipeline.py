"""Pipeline of five sequential stages that turns raw documents into packed training windows.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input tables. All but the last
preserve their input columns. See the operators' docstrings for how nulls, ties and duplicate rows are handled.
"""

import uuid
from argparse import ArgumentParser
from collections.abc import Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.measures import total
from starmill.llm.boilerplate import drop_boilerplate_lines
from starmill.llm.columns import unnest_columns, nest_columns
from starmill.llm.decontamination import drop_contaminated
from starmill.llm.jaccard import SimilarityConfig, drop_near_duplicates
from starmill.llm.packing import pack_mixture
from starmill.llm.queries import END_OF_DOCUMENT_ID, PACKING_VOCABULARY, read_table
from starmill.llm.repetition import drop_repetitive
from starmill.llm.tokens import Vocabulary
from starmill.operators.frames import union_all
from starmill.session import build_session
from starmill.sources import files
from starmill.sources.scratch import checkpoint_to_parquet, workspace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too repetitive or too short, including those with null or empty text."""
    return drop_repetitive(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are repeated within a source, and recompute `n_chars` for the modified documents.

    A document is dropped only if removing lines leaves nothing but whitespace. Already empty documents are kept.
    """
    nested_df = nest_columns(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), text=F.col("text")
    )
    is_modified = F.col("n_lines_dropped") > 0
    cleaned_df = drop_boilerplate_lines(nested_df, "source").filter(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("own.n_chars"))
    return unnest_columns(cleaned_df, text=F.col("text"), n_chars=n_chars)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of five-word shingles, and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or paraphrased."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into mixed-source windows, and return the chunks with their token ids and a checksum."""
    chunks_df = pack_mixture(
        docs, Vocabulary(PACKING_VOCABULARY), end_id=END_OF_DOCUMENT_ID
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result to Parquet on shared storage.

    A stage's input is released once its output is written, so at most two copies of the corpus are stored at a time.
    """
    docs, (*filter_stages, (_, final_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with ExitStack() as previous_stack:
        for _, stage in filter_stages:
            with ExitStack() as current_stack:
                docs = current_stack.enter_context(workspace(spark))(
                    stage(spark, docs, sf_dir)
                )
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
        return checkpoint_to_parquet(final_stage(spark, docs, sf_dir))


def build(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Like `run`, but write every stage's result under `output_dir`, and return the input and all results by name.

    Completed stages are read back instead of rerun, so an interrupted job resumes at its unfinished stage. Each
    attempt writes to its own directory. Use a different `output_dir` for different input.
    """
    docs = read_table(spark, data_dir, "documents")
    results = {"input": docs}
    for name, stage in STAGES:
        marker_glob = f"{output_dir}/{name}/*/_complete"
        if not files.glob(spark, marker_glob):
            attempt_dir = f"{output_dir}/{name}/attempt-{uuid.uuid4().hex[:8]}"
            stage(spark, docs, data_dir).write.parquet(attempt_dir)
            files.make_folder(spark, f"{attempt_dir}/_complete")
        docs = results[name] = spark.read.parquet(
            files.glob(spark, marker_glob)[0].removesuffix("/_complete")
        )
    return results


def retention(results: Mapping[str, DataFrame]) -> DataFrame:
    """Count the remaining `documents` and their `characters` or packed `tokens` for each `build` result, in order."""

    def compute_stage_metrics(step: int, name: str, df: DataFrame) -> DataFrame:
        if "text" in df.columns:
            metrics = F.count("*").alias("documents"), total(F.length("text")).alias(
                "characters"
            )
        else:
            metrics = F.count_if(F.col("start") == 0).alias("documents"), total(
                "length"
            ).alias("tokens")
        return df.agg(F.lit(step).alias("step"), F.lit(name).alias("stage"), *metrics)

    return union_all(
        compute_stage_metrics(step, *result)
        for step, result in enumerate(results.items())
    ).orderBy("step")


def main(argv: Sequence[str] | None = None) -> None:
    """Build or resume a corpus, and show what each stage left."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets a folder for each stage")
    args = parser.parse_args(argv)
    retention(build(build_session(), args.data_dir, args.output_dir)).show()


if __name__ == "__main__":
    main()
