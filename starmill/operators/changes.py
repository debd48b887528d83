"""Change detection between two versions of a table. All comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.dedupe import deduplicate_by_key
from starmill.operators.joins import join_null_safe, bloom_filter_by_keys


def diff_by_key(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return new and changed rows of `after` and deleted keys, with `change` set to inserted, updated or deleted."""
    values = [column for column in after.columns if column not in keys]
    old, new = F.col("_old"), F.col("_new")
    joined = join_null_safe(
        _pack_values(after, keys, values, "_new"),
        _pack_values(before, keys, values, "_old"),
        keys,
        "full",
    )
    change = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        *keys, "_new.*", change.alias("change")
    )


def get_rows_to_upsert(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest incoming row per key by `order_by`, if the key is new or the row outranks the stored one.

    `change` is inserted or updated, and `displaced` holds the `order_by` columns of the replaced row. A single shuffle
    deduplicates the incoming rows and compares them with the stored rows, most of which a Bloom filter prunes first.
    """
    existing = bloom_filter_by_keys(stored, incoming, keys).select(
        *keys, *order_by, F.lit(True).alias("_stored")
    )
    candidates = incoming.select(
        *keys, *order_by, F.lit(False).alias("_stored")
    ).unionByName(existing)
    change = F.when(F.max("_stored"), "updated").otherwise("inserted").alias("change")
    displaced = F.max(F.when(F.col("_stored"), F.struct(*order_by))).alias("displaced")
    # Prefer the stored row on ties to keep the upsert idempotent.
    deduplicated = deduplicate_by_key(
        candidates, keys, [*order_by, "_stored"], change, displaced
    )
    return deduplicated.filter("NOT _stored").drop("_stored")


def diff_as_multisets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs, with `surplus`: its count in `after` minus its count in `before`."""
    signed = after.withColumn("surplus", F.lit(1)).unionByName(
        before.withColumn("surplus", F.lit(-1))
    )
    return (
        signed.groupBy(*after.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
    )


def _pack_values(
    df: DataFrame, keys: Sequence[str], values: Sequence[str], struct_name: str
) -> DataFrame:
    return df.select(*keys, F.struct(*values).alias(struct_name))
