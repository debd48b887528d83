"""Gap detection in sequences of 64-bit integers, without sorting an entire sequence in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.operators.frames import union_all

_WORD_SHIFT = 6
# Each level sorts within blocks of 2**shift values and passes one row per block to the next level. This limits
# window partitions to about two million rows, however dense or sparse the values are.
_BLOCK_SHIFTS = (22, 43, None)


def find_gaps(df: DataFrame, keys: Sequence[str], sequence_col: str) -> DataFrame:
    """Return `first_missing` and `last_missing` for each gap in a group's sequence. Duplicates are ignored."""
    spans = _find_consecutive_runs(
        df.filter(F.col(sequence_col).isNotNull()), keys, sequence_col
    )
    gaps = []
    for shift in _BLOCK_SHIFTS:
        block_keys = [*keys, "block"]
        blocks = spans.withColumn(
            "block", F.shiftright("low", shift) if shift else F.lit(0)
        ).repartition(*block_keys)
        prev_high = F.lag("high").over(Window.partitionBy(*block_keys).orderBy("low"))
        # `low - 1` is only evaluated when a smaller value precedes it, so it cannot overflow.
        gap_rows = blocks.withColumn("first_missing", prev_high + 1).filter(
            "first_missing < low"
        )
        gaps.append(
            gap_rows.select(
                *keys, "first_missing", (F.col("low") - 1).alias("last_missing")
            )
        )
        spans = (
            blocks.groupBy(*block_keys)
            .agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .drop("block")
        )
    return union_all(gaps)


def _find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return runs of consecutive values as (`low`, `high`). Values are shuffled as bitmaps, 64 per row."""
    word_base = F.shiftleft(F.shiftright(sequence_col, _WORD_SHIFT), _WORD_SHIFT).alias(
        "base"
    )
    bitmaps = df.groupBy(*keys, word_base).agg(
        F.expr(f"bit_or(shiftleft(1L, int(`{sequence_col}` & 63))) AS bits")
    )

    def find_boundaries(neighbour_bits: Column) -> Column:
        """Return the bit positions that are set in `bits` but not in `neighbour_bits`."""
        mask = F.col("bits").bitwiseAND(F.bitwise_not(neighbour_bits))
        return F.filter(
            F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit(mask, bit) == 1
        )

    run_starts = find_boundaries(F.shiftleft("bits", 1))
    run_ends = find_boundaries(F.shiftrightunsigned("bits", 1))
    runs = F.arrays_zip(run_starts.alias("low"), run_ends.alias("high"))
    return bitmaps.select(*keys, "base", F.inline(runs)).selectExpr(
        *keys, "base + low AS low", "base + high AS high"
    )
