"""Skew-resistant joins that broadcast only data known to be small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.measures import total

HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Maximum Bloom filter size in 64-bit words. Gives a 3% false positive rate at 30 million keys.
FILTER_WORDS = 1 << 22


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Scan `rows` to estimate its size and add a broadcast hint if it fits. Pass a materialized DataFrame.

    Inputs larger than `max_bytes` are left to a shuffle join, whose skewed partitions Spark can split.
    """
    size_bytes = rows.agg(total(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(rows) if size_bytes <= max_bytes else rows


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but treat null keys as equal. Supports inner, left and full joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def join_skewed_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    weight: Column,
    spread_by: Sequence[str],
    hot_from: float = HOT_KEY_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """Join skewed `rows` to a lookup table of any size, which must have one row for each join key in `rows`.

    `weight` is evaluated on the lookup and gives each key's row count in `rows`. The top `MAX_HOT_KEYS` keys with a
    weight of at least `hot_from` use a broadcast join, and their rows are salted by `spread_by`. The remaining keys
    use a regular join; each has at most `hot_from` rows or 1 / `MAX_HOT_KEYS` of the total. Spark's adaptive skew
    join optimization is no substitute, as it skips joins whose other side is an aggregation.

    Pass `tasks` if the result is far larger than `rows`. It sets the join's partition count and prevents coalescing.
    """
    values = [column for column in lookup.columns if column not in keys]
    hot = lookup.filter(weight >= hot_from).orderBy(weight.desc()).limit(MAX_HOT_KEYS)
    hot = F.broadcast(hot.select(*keys, F.struct(*values).alias("_hot")))
    cold = lookup.select(
        *keys, F.lit(0).alias("_salt"), F.struct(*values).alias("_cold")
    )

    salt = F.when(F.col("_hot").isNull(), 0).otherwise(F.hash(*spread_by))
    salted = join_null_safe(rows, hot, keys, "left").withColumn("_salt", salt)
    if tasks is None:
        joined = join_null_safe(salted, cold, [*keys, "_salt"], "left")
    else:
        # A null-safe join would reshuffle both sides. A struct key also matches nulls and preserves the partitioning.
        join_key = F.struct(*keys, "_salt")
        salted, cold = (
            df.withColumn("_key", join_key).repartition(tasks, "_key")
            for df in (salted, cold)
        )
        joined = salted.join(cold.select("_key", "_cold"), "_key", "left")
    return joined.withColumn("_found", F.coalesce("_hot", "_cold")).select(
        *rows.columns, "_found.*"
    )


def bloom_filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], words: int = FILTER_WORDS
) -> DataFrame:
    """Filter `rows` to the keys in `keys_df`, plus some false positive keys, without shuffling `rows`.

    The keys are broadcast as a blocked Bloom filter (Putze, Sanders and Singler, 2007): each sets four bits in one
    of `words` 64-bit words. The filter size is bounded, so more keys only increase the false positive rate.
    """
    # Align the key types, since equal values of different types hash differently.
    keys_df = keys_df.select(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    hashed_rows, hashed_keys = (
        df.withColumn("_hash", F.xxhash64(*keys)) for df in (rows, keys_df)
    )
    word_index = F.expr(f"pmod(shiftright(_hash, 24), {words})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
            for offset in range(0, 24, 6)
        )
    )
    bloom_filter = hashed_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_set")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_set")) == 0
    )
    return hashed_rows.join(F.broadcast(bloom_filter), might_contain, "left_semi").drop(
        "_hash"
    )


def find_orphans(
    child: DataFrame, key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose non-null foreign key is not in `parent`. If `child` is skewed, aggregate it by key first."""
    parent_keys = parent.select(F.col(parent_key).alias(key)).distinct()
    return child.filter(F.col(key).isNotNull()).join(parent_keys, key, "left_anti")
