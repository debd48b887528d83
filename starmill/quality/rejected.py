"""Bronze rows rejected during cleaning, with all columns retained for inspection and replay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.dedupe import deduplicate_by_key
from starmill.operators.joins import join_skewed_lookup, bloom_filter_by_keys
from starmill.plans.silver import (
    CLEAN_DEDUP_ORDER,
    INVALID_REASON_SQL,
    REVIEW_KEY,
    get_valid_reviews,
)
from starmill.sources.scratch import checkpoint_to_parquet


def get_rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return Bronze rows excluded from the clean table, with `reason` set to the failed rule or "duplicate".

    Scans `bronze` three times and assigns row IDs in read order, so pass a materialized table.
    """
    validated = bronze.withColumn("reason", F.expr(INVALID_REASON_SQL))
    duplicates = _find_duplicates(validated.filter("reason IS NULL")).withColumn(
        "reason", F.lit("duplicate")
    )
    return validated.filter("reason IS NOT NULL").unionByName(duplicates)


def _find_duplicates(valid: DataFrame) -> DataFrame:
    # Duplicate keys are rare, and finding them by hash shuffles eight bytes per row instead of the review text. A hash
    # collision only adds a candidate, because the final deduplication uses the actual key.
    hashed = valid.withColumn("_key_hash", F.xxhash64(*REVIEW_KEY))
    duplicate_hashes = checkpoint_to_parquet(
        hashed.groupBy("_key_hash")
        .agg(F.count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    # Identical rows need an ID to salt the join and to distinguish them. Checkpoint so both later uses see the same IDs.
    prefiltered = bloom_filter_by_keys(
        hashed, duplicate_hashes, ["_key_hash"]
    ).withColumn("_row", F.monotonically_increasing_id())
    with_counts = join_skewed_lookup(
        prefiltered,
        duplicate_hashes,
        ["_key_hash"],
        weight=F.col("_copies"),
        spread_by=["_row"],
    )
    candidates = checkpoint_to_parquet(with_counts.filter("_copies > 1"))
    deduplicated = deduplicate_by_key(
        get_valid_reviews(candidates), REVIEW_KEY, [*CLEAN_DEDUP_ORDER, "_row"]
    )
    return candidates.join(deduplicated.select("_row"), "_row", "left_anti").select(
        *valid.columns
    )
