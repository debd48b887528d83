"""Split records into shards of roughly equal byte size, using a fixed number of virtual slots.

A record's key always hashes to the same virtual slot. Only the small slot-to-shard map changes, so adding a shard or
rebalancing moves a few whole slots and leaves all other records in place. Records are processed with built-in Spark
SQL functions only; the map is computed from the total size of each slot.
"""

import heapq
import json
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.llm.columns import unnest_columns, nest_columns
from starmill.sources import files

NUM_VIRTUAL_SLOTS = 4096
BALANCE_TOLERANCE = 0.01

_COMPLETION_MARKER = "/_complete"


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map. `shard_of[slot]` is a shard ID in `range(shards)`."""

    version: int
    shards: int
    shard_of: tuple[int, ...]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one (`virtual_slot`, `shard`) row per slot."""
        entries = F.posexplode(_array_literal(self.shard_of)).alias(
            "virtual_slot", "shard"
        )
        return spark.range(1, numPartitions=1).select(entries)

    def moved_since(self, previous: "SlotMap") -> list[int]:
        """Return the slots assigned to a different shard than in `previous`."""
        return [
            slot
            for slot, shard in enumerate(self.shard_of)
            if shard != previous.shard_of[slot]
        ]


class SlotMapStore:
    """Versioned slot map storage under one folder. Versions are immutable; concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, version: int | None = None) -> SlotMap | None:
        """Read the given version, defaulting to the latest complete one. Return None if there is none yet."""
        version = version or max(self._versions(_COMPLETION_MARKER), default=None)
        if version is None:
            return None
        rows = sorted(
            self.spark.read.parquet(f"{self.folder}/version={version}").collect()
        )
        return SlotMap(version, rows[0].shards, tuple(row.shard for row in rows))

    def rebalance(
        self,
        records: DataFrame,
        num_shards: int,
        *,
        size: Column,
        key: str = "doc_id",
        slots: int = NUM_VIRTUAL_SLOTS,
        tolerance: float = BALANCE_TOLERANCE,
    ) -> SlotMap:
        """Rebalance the latest map by record `size` across `num_shards` shards and save it as a new version.

        Slots move from the largest shard to the smallest until they differ by at most `tolerance` times the mean, or
        no slot is small enough to help. If nothing moves, the latest version is returned unchanged. `slots` applies
        only to the first version. A null size counts as 0, ties go to the lower ID, and with empty input the slots
        are distributed evenly.
        """
        current = self.read()
        slots = len(current.shard_of) if current else slots
        if not 0 < num_shards <= slots:
            raise ValueError(
                f"The number of shards must be from 1 to {slots}, not {num_shards}."
            )
        sizes = dict(
            records.groupBy(virtual_slot(key, slots)).agg(F.sum(size)).collect()
        )
        previous = current.shard_of if current else [num_shards] * slots
        assignments = _balance_shards(
            {slot: sizes[slot] for slot in range(slots) if sizes.get(slot)},
            previous,
            num_shards,
            tolerance,
        )
        # Balance empty slots by count so that future records are spread evenly.
        assignments |= _balance_shards(
            {slot: 1 for slot in range(slots) if not sizes.get(slot)},
            previous,
            num_shards,
            tolerance,
        )
        shard_of = tuple(assignments[slot] for slot in range(slots))
        if current and (current.shards, current.shard_of) == (num_shards, shard_of):
            return current
        new_map = SlotMap(max(self._versions(), default=0) + 1, num_shards, shard_of)
        map_df = new_map.to_frame(self.spark).withColumn("shards", F.lit(num_shards))
        map_df.write.parquet(f"{self.folder}/version={new_map.version}")
        files.make_folder(
            self.spark, f"{self.folder}/version={new_map.version}{_COMPLETION_MARKER}"
        )
        return new_map

    def _versions(self, marker: str = "") -> list[int]:
        paths = files.glob(self.spark, f"{self.folder}/version=*{marker}")
        return [int(path.removesuffix(marker).rpartition("=")[2]) for path in paths]


def line_size_bytes(text: Column | str) -> Column:
    """Return the UTF-8 byte length of a text plus its newline. A null text counts as an empty line."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def virtual_slot(key: str, slots: int) -> Column:
    """Hash a record's key to a virtual slot. Equal keys map to the same slot, as do all null keys."""
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots)).cast("int")


def assign_shards(
    records: DataFrame, slot_map: SlotMap, *, key: str = "doc_id"
) -> DataFrame:
    """Add each record's `virtual_slot`, `shard` and `position`, a contiguous zero-based index within the shard.

    Each shard is ordered by slot and then by a hash of the whole record, regardless of input partitioning. Row numbers
    are computed over thousands of stripes rather than a few shards, which spreads out even a hot key with a third of
    all rows. Every row gets a unique position, including duplicates and rows with null keys. Texts pass through even
    if null or very long. The added columns overwrite any with the same names, and empty input stays empty.
    """
    striped_df = _assign_stripes(records, slot_map, key)
    stripe_cols = ["virtual_slot", "stripe"]
    running_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy(*stripe_cols)
    )
    counts_df = striped_df.groupBy("shard", *stripe_cols).count()
    offsets_df = counts_df.select(
        *stripe_cols, (running_count - F.col("count")).alias("start")
    )

    row_number = F.row_number().over(
        Window.partitionBy(*stripe_cols).orderBy("draw", "key")
    )
    numbered_df = striped_df.withColumn("number", row_number).join(
        F.broadcast(offsets_df), stripe_cols
    )
    position = F.col("start") + F.col("number") - 1
    return unnest_columns(
        numbered_df,
        virtual_slot=F.col("virtual_slot"),
        shard=F.col("shard"),
        position=position,
    )


def write_shards(
    records: DataFrame, slot_map: SlotMap, folder: str, *, key: str = "doc_id"
) -> None:
    """Write the records as Parquet to `folder/shard=N`, with their `virtual_slot`. The folder must not exist yet.

    Records are range-partitioned by stripe so that many tasks can write one shard. Reading a shard's files in
    filename order yields its records in position order.
    """
    striped_df = _assign_stripes(records, slot_map, key)
    stripe_cols = ["shard", "virtual_slot", "stripe"]
    sorted_df = striped_df.repartitionByRange(*stripe_cols).sortWithinPartitions(
        *stripe_cols, "draw", "key"
    )
    output_df = unnest_columns(
        sorted_df, virtual_slot=F.col("virtual_slot"), shard=F.col("shard")
    )
    output_df.write.partitionBy("shard").parquet(folder)


def _assign_stripes(records: DataFrame, slot_map: SlotMap, key: str) -> DataFrame:
    """Nest each record and add its slot, shard, hash (`draw`) and `stripe`, a hash range within the slot.

    A slot has one stripe unless its row count is a multiple of the mean or more, so there are at most twice as many
    stripes as slots. Stripes only split up the work and do not affect the order.
    """
    num_slots = len(slot_map.shard_of)
    nested_df = nest_columns(
        records, virtual_slot=virtual_slot(key, num_slots), key=F.col(key)
    )
    counts = dict(nested_df.groupBy("virtual_slot").count().collect())
    mean_count = sum(counts.values()) // num_slots + 1
    stripe_counts = [
        max(counts.get(slot, 0) // mean_count, 1) for slot in range(num_slots)
    ]

    hashed_df = nested_df.withColumn("draw", F.xxhash64(F.to_json("own")))
    stripe = F.floor(
        F.shiftrightunsigned("draw", 24)
        / 2.0**40
        * F.get(_array_literal(stripe_counts), "virtual_slot")
    )
    return hashed_df.withColumns(
        {
            "shard": F.get(_array_literal(slot_map.shard_of), "virtual_slot"),
            "stripe": stripe,
        }
    )


def _array_literal(values: Sequence[int]) -> Column:
    """Build a constant array column, sent to Spark as one literal instead of thousands."""
    return F.from_json(F.lit(json.dumps(values)), "array<int>")


def _balance_shards(
    weights: Mapping[int, int],
    previous: Sequence[int],
    num_shards: int,
    tolerance: float,
) -> dict[int, int]:
    """Map slots to shards: place unassigned slots on the least loaded shard, heaviest first, then rebalance."""
    shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(num_shards)]
    unassigned = []
    for slot, weight in weights.items():
        (
            shard_slots[previous[slot]] if previous[slot] < num_shards else unassigned
        ).append((weight, slot))

    load_heap = sorted(
        (sum(weight for weight, _ in slots), shard)
        for shard, slots in enumerate(shard_slots)
    )
    for weight, slot in sorted(unassigned, key=lambda entry: -entry[0]):
        load, shard = load_heap[0]
        shard_slots[shard].append((weight, slot))
        heapq.heapreplace(load_heap, (load + weight, shard))

    shard_slots = [sorted(slots) for slots in shard_slots]
    loads = [sum(weight for weight, _ in slots) for slots in shard_slots]
    mean = sum(loads) / num_shards
    while (imbalance := max(loads) - min(loads)) > tolerance * mean:
        source = loads.index(max(loads))
        target = loads.index(min(loads))
        # Pick the heaviest slot that pushes neither shard past the mean, falling back to the lightest.
        index = max(
            bisect_left(
                shard_slots[source], (min(max(loads) - mean, mean - min(loads)), 0)
            )
            - 1,
            0,
        )
        if shard_slots[source][index][0] >= imbalance:
            break
        insort(shard_slots[target], moved := shard_slots[source].pop(index))
        loads[source] -= moved[0]
        loads[target] += moved[0]
    return {slot: shard for shard, slots in enumerate(shard_slots) for _, slot in slots}
