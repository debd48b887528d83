"""Queries that run each operator with its production settings on a full table in a data directory.

The directory contains `<name>.parquet` for each of the `TABLES`. The `_SQL` constants are DuckDB reference queries.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.boilerplate import drop_boilerplate_lines
from starmill.llm.decontamination import find_leaks
from starmill.llm.jaccard import SimilarityConfig, jaccard_groups
from starmill.llm.language import fit_language_model
from starmill.llm.main_text import fit_block_classifier
from starmill.llm.packing import pack_mixture
from starmill.llm.repetition import measure_repetition
from starmill.llm.sharding import SlotMapStore, assign_shards, line_size_bytes
from starmill.llm.tokens import Vocabulary
from starmill.llm.toxicity import fit_toxicity_model
from starmill.sources.scratch import checkpoint_to_parquet, new_scratch_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 16

_WORD_SQL = r"'[^\x20\x09-\x0D]+'"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table using its schema from `TABLES`."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training split."""
    documents_df = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        documents_df, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return model.score(documents_df).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the metrics of the best match."""
    leaks_df = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    best_match = (
        F.get("leaks", 0)[name].alias(name)
        for name in ("item_id", "lcs_ratio", "cosine", "answer_found")
    )
    return leaks_df.select(
        "doc_id", "contaminated", F.array_size("leaks").alias("n_items"), *best_match
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 1% of the documents from the same source."""
    cleaned_df = drop_boilerplate_lines(
        read_table(spark, data_dir, "documents"), "source"
    )
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_lines_dropped")


DOCUMENTS_WITHOUT_BOILERPLATE_SQL = """
    WITH lines AS (
        SELECT doc_id, source, pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS place,
               trim(line, ' ' || chr(9) || chr(13)) AS bare
        FROM (SELECT *, count(*) OVER (PARTITION BY source) AS pages, split(text, chr(10)) AS parts FROM documents)
    ), judged AS (
        SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS holders,
               bare <> '' AND holders >= 3 AND 100 * holders > pages AS dropped
        FROM lines
    )
    SELECT doc_id, documents.source,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT dropped), any_value(text)[:0]) AS text,
           count(line) AS n_lines, count(line) FILTER (WHERE dropped) AS n_lines_dropped
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id, documents.source
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language span count with a model fitted on the training split."""
    documents_df = read_table(spark, data_dir, "documents")
    predictions_df = fit_language_model(documents_df.filter(~held_out())).identify(
        documents_df
    )
    n_spans = F.array_size("lang_spans").alias("n_spans")
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", n_spans
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token windows matching the corpus source mixture and return each piece's position."""
    documents_df = read_table(spark, data_dir, "documents")
    pieces_df = pack_mixture(
        documents_df, Vocabulary(PACKING_VOCABULARY), end_id=END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and markup."""
    pages_df = read_table(spark, data_dir, "pages")
    return fit_block_classifier(pages_df).extract(pages_df).drop("html")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and match count, at 90% Jaccard similarity on three-word shingles."""
    return jaccard_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(words=3, percent=90)
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), {_WORD_SQL}) AS w
        FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, unnest([array_to_string(w[i : i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))])
            AS shingle
        FROM worded WHERE len(w) > 0
    ), sized AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
    ), links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized AS a JOIN sized AS b USING (shingle) WHERE a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
    ), reached AS (
        FROM links UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
    )
    SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = d.doc_id) AS n_shingles,
           least(doc_id, (SELECT min(other) FROM reached WHERE doc_id = d.doc_id)) AS component_id,
           (SELECT count(*) FROM links WHERE doc_id = d.doc_id) AS n_links
    FROM documents AS d
"""


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's length and repetition metrics and check them against the quality rules."""
    documents_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return measure_repetition(documents_df).drop("text", "repeat_spans")


BASE_REPETITION_MEASURES_SQL = f"""
    WITH worded AS (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD_SQL}) AS w,
               [line FOR line IN split(whole, chr(10)) IF regexp_matches(line, {_WORD_SQL})] AS lines
        FROM documents
    ), repeated AS (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS word
        FROM (SELECT doc_id, unnest(range(1, len(w) - 1)) AS place,
                     unnest([w[i : i + 2] FOR i IN range(1, len(w) - 1)]) AS three FROM worded)
        QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
    )
    SELECT doc_id, len(w) AS n_words, coalesce(list_sum([length(word) FOR word IN w]), 0)::BIGINT AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM worded LEFT JOIN (SELECT doc_id, count(DISTINCT word) AS covered FROM repeated GROUP BY ALL) USING (doc_id)
"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position (`slot`) in one of 16 shards balanced by byte size."""
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        line_size_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    checkpointed_df = checkpoint_to_parquet(metadata_df)
    slot_map = SlotMapStore(spark, new_scratch_path(spark, "slot-maps")).rebalance(
        checkpointed_df, NUM_SHARDS, size=F.col("size")
    )
    return assign_shards(checkpointed_df, slot_map).select(
        *checkpointed_df.columns,
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )
