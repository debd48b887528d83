"""Sequence packing: fill each training window with a mixture of sources in their target proportions.

Each source has a queue of documents in seeded random order. Deficit round-robin (Shreedhar and Varghese, 1995) visits
the queues in turn. Each visit adds the queue's quantum to its deficit counter, dequeues as many whole packets of tokens
as the deficit allows, and carries the remainder forward. A visit that crosses a window boundary continues in the next
window, so only the last window can be partial. Empty queues are skipped, which redistributes their share among the
others.

Documents can be split at any token, so the number of tokens served from a queue after any round has a closed form. Each
task can therefore compute the exact deficits that a sequential pass would have at its documents, making the result
independent of partitioning.

The closed form requires every queue size in every task, but there may be millions of sources. Small sources are
therefore interleaved by a second-level deficit round-robin, whose totals stay in a DataFrame and whose output forms one
top-level queue. Each source has its own quantum and deficit at one of the two levels.
"""

import functools
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmill.llm import arrays
from starmill.llm.batches import (
    ColumnData,
    add_text_columns,
    chunk_slices,
    map_batches,
    rebatch_by_group,
)
from starmill.llm.tokens import Vocabulary
from starmill.sources.scratch import checkpoint_to_parquet

WINDOW_TOKENS = 2048
MAX_QUEUES = 64

_RANGES_PER_PARTITION = 16
_SPLIT_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class RoundRobinSchedule:
    """Deficit round-robin schedule over queues of `sizes` tokens, each with a per-round token quantum."""

    sizes: np.ndarray
    quanta: np.ndarray
    window: int
    packet: int = 1

    def served(self, rounds: np.ndarray) -> np.ndarray:
        """Count the tokens served per queue after `rounds` full rounds. The remainder after flooring is the deficit."""
        allowance = (
            np.floor(rounds[:, None] * (self.quanta / self.packet)) * self.packet
        )
        return np.minimum(allowance, self.sizes).astype(np.int64)

    def consumed(self, n_tokens: np.ndarray) -> np.ndarray:
        """Count how many of the first `n_tokens` output tokens come from each queue."""
        # Ignoring deficits, the output grows linearly between the rounds in which queues are exhausted.
        rounds = np.append(0, np.sort(self.sizes / self.quanta))
        ideal_totals = np.minimum(rounds[:, None] * self.quanta, self.sizes).sum(axis=1)
        last_round = ((self.sizes + self.packet) / self.quanta).max()
        low = np.maximum(np.floor(np.interp(n_tokens, ideal_totals, rounds)) - 1, 0)
        high = (
            np.ceil(
                np.interp(
                    n_tokens + self.packet * len(self.sizes),
                    ideal_totals,
                    rounds,
                    right=last_round,
                )
            )
            + 1
        )
        while (high - low > 1).any():
            mid = (low + high) // 2
            is_complete = self.served(mid).sum(axis=1) <= n_tokens
            low = np.where(is_complete, mid, low)
            high = np.where(is_complete, high, mid)
        served_before = self.served(low)
        visit_sizes = self.served(low + 1) - served_before
        remaining = (n_tokens - served_before.sum(axis=1))[:, None] - (
            visit_sizes.cumsum(axis=1) - visit_sizes
        )
        return served_before + np.clip(remaining, 0, visit_sizes)

    def runs(
        self, queue: int, positions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the windows covering these ranges of a queue, with each run's queue position and window offset."""
        step = max(int(self.quanta[queue]), 1)
        probe_counts = lengths // step + 2
        probes = np.repeat(positions, probe_counts) + step * arrays.concat_ranges(
            0, probe_counts
        )
        rounds = np.unique(
            np.ceil((probes // self.packet + 1) * self.packet / self.quanta[queue])
        )
        first_windows = (
            self.served(np.maximum(rounds - 2, 0)).sum(axis=1) // self.window
        )
        last_windows = self.served(rounds + 1).sum(axis=1) // self.window
        window_ids = np.sort(
            arrays.concat_ranges(first_windows, last_windows - first_windows + 2)
        )
        window_ids = window_ids[arrays.change_mask(window_ids)]
        consumed = self.consumed(window_ids * self.window)
        run_lengths = np.diff(consumed, axis=0)
        run_indices = np.flatnonzero(
            (np.diff(window_ids) == 1) & (run_lengths[:, queue] > 0)
        )
        return (
            window_ids[run_indices],
            consumed[run_indices, queue],
            run_lengths[run_indices, :queue].sum(axis=1),
        )


def pack_mixture(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    window: int = WINDOW_TOKENS,
    proportions: Mapping[str | None, float] | None = None,
    packet: int = 1,
    seed: int = 0,
    max_queues: int = MAX_QUEUES,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Pack documents into windows, returning one row per document piece. Each token is in exactly one piece.

    Each document is tokenized and terminated with `end_id`. `proportions` sets each source's share of a window.
    Unlisted sources split the remainder by size, so by default all queues are exhausted together. Every source's share
    is enforced: by the top-level round-robin for listed sources and the `max_queues` largest others, and by the second
    level, which also shuffles their pieces, for the rest. A larger `packet` splits documents less often, but the
    proportions then hold only across several windows. The same applies to shares of less than one token.

    Each piece has its document's `doc_id`, `source` and `doc_tokens`; its `start` and `length` in the document; its
    `sequence_id` and `offset` in that window; and its token `ids` as little-endian uint32 values.

    Null or empty text yields only `end_id`, and long text spans multiple windows. Null is treated as its own source.
    Duplicate rows and rows with null or duplicate ids are all packed. Other columns are ignored, and empty input gives
    empty output.
    """
    stored_type = np.dtype(
        "<u2" if max(vocabulary.size - 1, end_id) < 1 << 16 else "<u4"
    )
    input_df = documents.select(
        F.col(id_column).alias("doc_id"),
        F.col(source).cast("string").alias("source"),
        F.col(text).alias("text"),
        F.xxhash64(id_column, text, F.lit(seed)).alias("draw"),
    )
    encode = functools.partial(_tokenize, vocabulary, end_id, stored_type)
    tokenized_df = checkpoint_to_parquet(
        add_text_columns(
            input_df, F.col("text"), encode, "doc_tokens long, ids binary"
        ).drop("text")
    )

    queue, shared_queue, sizes, shares = _assign_queues(
        tokenized_df, proportions or {}, max_queues
    )
    schedule = RoundRobinSchedule(sizes, shares * window, window, packet)
    unsplit_columns = {
        "start": F.lit(0),
        "length": F.col("doc_tokens"),
        "turn": F.col("draw"),
        "position": F.lit(0),
    }
    parts_df = tokenized_df.withColumns(
        {**unsplit_columns, "queue": queue, "progress": _hash_to_unit_interval("draw")}
    ).drop("draw")
    if shared_queue < len(sizes):
        rounds = float(sizes[shared_queue] / schedule.quanta[shared_queue])
        interleaved_df = _interleave_documents(
            tokenized_df.filter(queue == shared_queue),
            rounds,
            packet,
            seed,
            stored_type,
        )
        parts_df = parts_df.filter(queue != shared_queue).unionByName(
            interleaved_df.withColumn("queue", F.lit(shared_queue))
        )
    queued_df, stretch_starts = _assign_ranges(parts_df, sizes)
    split_batches = functools.partial(
        _split_into_pieces, schedule, stretch_starts, stored_type
    )
    piece_schema = "source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"
    return map_batches(
        queued_df, split_batches, f"doc_id {input_df.dtypes[0][1]}, {piece_schema}"
    )


def assemble_windows(
    pieces: DataFrame, *, pad_id: int, window: int = WINDOW_TOKENS
) -> DataFrame:
    """Build one training row per window with `sequence_id`, padded `input_ids` and `piece_lengths` for attention."""

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnData]:
        for batch in rebatch_by_group(batches, ["sequence_id"]):
            sequence_ids, (ids, offsets) = batch[
                "sequence_id"
            ].to_numpy(), arrays.from_binary(batch["ids"], "<u4")
            group_offsets = np.append(
                np.flatnonzero(arrays.change_mask(sequence_ids)), len(batch)
            )
            window_offsets = np.arange(len(group_offsets)) * window
            padded_ids = np.full(window_offsets[-1], pad_id, np.int32)
            padded_ids[
                arrays.concat_ranges(
                    window_offsets[:-1], np.diff(offsets[group_offsets])
                )
            ] = ids
            yield {
                "sequence_id": sequence_ids[group_offsets[:-1]],
                "input_ids": arrays.to_lists(padded_ids, window_offsets),
                "piece_lengths": arrays.to_lists(np.diff(offsets), group_offsets),
            }

    partitioned_df = pieces.select("sequence_id", "offset", "ids").repartition(
        "sequence_id"
    )
    schema = "sequence_id long, input_ids array<int>, piece_lengths array<int>"
    return map_batches(
        partitioned_df.sortWithinPartitions("sequence_id", "offset"), assemble, schema
    )


def _tokenize(
    vocabulary: Vocabulary, end_id: int, stored_type: np.dtype, texts: pa.Array
) -> ColumnData:
    ids, offsets = vocabulary.encode(texts)
    ids = np.insert(ids.astype(stored_type), offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    return {"doc_tokens": np.diff(offsets), "ids": arrays.to_binary(ids, offsets)}


def _assign_queues(
    tokenized_df: DataFrame, proportions: Mapping[str | None, float], max_queues: int
) -> tuple[Column, int, np.ndarray, np.ndarray]:
    """Return the queue index column, the small sources' shared queue index, and each queue's token count and share."""

    def get_source_index(names: list[str | None]) -> Column:
        matches = (
            F.when(F.col("source").eqNullSafe(name), index)
            for index, name in enumerate(names)
        )
        return F.coalesce(*matches, F.lit(len(names)))

    totals_df = tokenized_df.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    ranked_df = totals_df.orderBy(
        get_source_index(list(proportions)), F.desc("tokens"), "source"
    )
    sizes = dict(ranked_df.limit(len(proportions) + max_queues).collect())
    shared_tokens = (tokenized_df.agg(F.sum("doc_tokens")).first()[0] or 0) - sum(
        sizes.values()
    )

    unlisted_tokens = shared_tokens + sum(
        size for name, size in sizes.items() if name not in proportions
    )
    share_per_token = round(1 - sum(proportions.values()), 9) / max(unlisted_tokens, 1)
    queues = [
        (size, proportions.get(name, size * share_per_token))
        for name, size in sizes.items()
    ]
    queues += (
        [(shared_tokens, shared_tokens * share_per_token)] if shared_tokens else []
    )
    if share_per_token < 0 or any(share <= 0 for _, share in queues):
        raise ValueError(
            "Proportions must be positive, sum to at most 1, and leave room for any source not named."
        )
    token_counts = np.array([size for size, _ in queues], np.int64)
    shares = np.array([share for _, share in queues])
    return (
        get_source_index(list(sizes)),
        len(sizes),
        token_counts,
        shares / shares.sum(),
    )


def _hash_to_unit_interval(hash_column: Column | str) -> Column:
    return F.shiftrightunsigned(hash_column, 24) / 2.0**40


def _exclusive_cumsum(column: str, window_spec: WindowSpec) -> Column:
    return F.sum(column).over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(column)


def _interleave_documents(
    tokenized_df: DataFrame,
    rounds: float,
    packet: int,
    seed: int,
    stored_type: np.dtype,
) -> DataFrame:
    """Split documents into one part per deficit round-robin visit, exhausting all sources in `rounds` rounds.

    `turn` is the part's round and `position` is its document's token offset within the source. Deficits start at a
    random fraction of a packet; otherwise equal-sized sources with a quantum below one packet would all be served in
    the same round.
    """
    n_buckets = int(tokenized_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Use a struct as the join key so that null sources also match.
    bucketed_df = tokenized_df.withColumn(
        "stripe",
        F.struct(
            "source",
            F.floor(_hash_to_unit_interval("draw") * n_buckets).alias("number"),
        ),
    )
    bucket_totals_df = bucketed_df.groupBy("stripe").agg(
        F.sum("doc_tokens").alias("sum")
    )
    source_window = Window.partitionBy("stripe.source")
    bucket_offsets_df = bucket_totals_df.select(
        "stripe",
        _exclusive_cumsum("sum", source_window.orderBy("stripe.number")).alias(
            "stripe_start"
        ),
        F.sum("sum").over(source_window).alias("source_tokens"),
    )
    bucket_window = Window.partitionBy("stripe").orderBy(
        _hash_to_unit_interval("draw"), "draw", "doc_id"
    )
    position = (
        F.col("stripe_start") + _exclusive_cumsum("doc_tokens", bucket_window)
    ).alias("position")
    phase = _hash_to_unit_interval(F.xxhash64("source", F.lit(seed))).alias("phase")
    positioned_df = bucketed_df.join(bucket_offsets_df, "stripe").select(
        "doc_id", "source", "source_tokens", position, phase, "ids"
    )

    split_batches = functools.partial(_split_by_round, rounds, packet, stored_type)
    part_schema = "source string, doc_tokens long, start long, length long, turn long, position long, ids binary"
    parts_df = checkpoint_to_parquet(
        map_batches(
            positioned_df,
            split_batches,
            f"doc_id {positioned_df.dtypes[0][1]}, {part_schema}",
        )
    )
    return parts_df.withColumn("progress", F.col("turn") / (rounds + 1))


def _split_by_round(
    rounds: float, packet: int, stored_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnData]:
    for documents in (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["ids"])
    ):
        ids, offsets = arrays.from_binary(documents["ids"], stored_type)
        lengths = np.diff(offsets)
        doc_indices, token_positions = arrays.owners(lengths), arrays.concat_ranges(
            0, lengths
        )
        position, size, phase = (
            documents[name].to_numpy()[doc_indices]
            for name in ("position", "source_tokens", "phase")
        )
        packet_starts = (position + token_positions) // packet * packet
        round_indices = (
            (packet_starts + phase * np.minimum(packet, size - packet_starts))
            / size
            * rounds
        ).astype(np.int64)
        part_starts = np.flatnonzero(arrays.change_mask(doc_indices, round_indices))
        part_offsets = np.append(part_starts, len(ids))
        yield {
            **{
                name: documents[name].take(doc_indices[part_starts])
                for name in ("doc_id", "source", "position")
            },
            "doc_tokens": lengths[doc_indices[part_starts]],
            "start": token_positions[part_starts],
            "length": np.diff(part_offsets),
            "turn": round_indices[part_starts],
            "ids": arrays.to_binary(ids, part_offsets),
        }


def _assign_ranges(
    parts_df: DataFrame, sizes: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Return the parts with their range id (`stretch`) and offset in it (`before`), plus each range's queue offset.

    A part is a whole document or the slice served in one visit. Queues are range-partitioned by `progress`, with a few
    ranges per shuffle partition in total, so larger queues get more ranges.
    """
    target_ranges = _RANGES_PER_PARTITION * int(
        parts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    range_counts = np.ceil(target_ranges * (sizes / sizes.sum())).astype(np.int64)
    first_range, n_ranges = (
        F.get(F.lit([*values.tolist(), 0]), "queue")
        for values in (arrays.lengths_to_offsets(range_counts), range_counts)
    )
    bucketed_df = parts_df.withColumn(
        "stretch", first_range + F.floor(F.col("progress") * n_ranges)
    )

    totals = bucketed_df.groupBy("stretch").sum("length").toArrow()
    range_sizes = np.zeros(range_counts.sum(), np.int64)
    range_sizes[totals[0].to_numpy()] = totals[1].to_numpy()
    range_starts = (
        np.cumsum(range_sizes)
        - range_sizes
        - np.repeat(np.cumsum(sizes) - sizes, range_counts)
    )
    range_window = Window.partitionBy("stretch").orderBy(
        "turn", "source", "position", "doc_id"
    )
    offset = _exclusive_cumsum("length", range_window).alias("before")
    return (
        bucketed_df.select(
            "doc_id", "source", "doc_tokens", "start", "queue", "stretch", offset, "ids"
        ),
        range_starts,
    )


def _split_into_pieces(
    schedule: RoundRobinSchedule,
    stretch_starts: np.ndarray,
    stored_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnData]:
    for batch in batches:
        for chunk in chunk_slices(batch["ids"], _SPLIT_CHUNK_BYTES):
            queues = batch["queue"][chunk].to_numpy()
            for queue in np.unique(queues):
                documents = batch[chunk].filter(queues == queue)
                positions = (
                    stretch_starts[documents["stretch"].to_numpy()]
                    + documents["before"].to_numpy()
                )
                yield _pieces(schedule, queue, documents, positions, stored_type)


def _pieces(
    schedule: RoundRobinSchedule,
    queue: int,
    documents: pa.RecordBatch,
    positions: np.ndarray,
    stored_type: np.dtype,
) -> ColumnData:
    ids, offsets = arrays.from_binary(documents["ids"], stored_type)
    lengths = np.diff(offsets)
    window_ids, run_positions, run_offsets = schedule.runs(queue, positions, lengths)

    first_runs = np.searchsorted(run_positions, positions, "right") - 1
    piece_counts = np.searchsorted(run_positions, positions + lengths) - first_runs
    run_indices = arrays.concat_ranges(first_runs, piece_counts)
    doc_indices = arrays.owners(piece_counts)
    relative_starts = run_positions[run_indices] - positions[doc_indices]
    piece_offsets = np.append(
        offsets[doc_indices] + np.maximum(relative_starts, 0), offsets[-1]
    )
    return {
        "doc_id": documents["doc_id"].take(doc_indices),
        "source": documents["source"].take(doc_indices),
        "doc_tokens": documents["doc_tokens"].take(doc_indices),
        "start": documents["start"].to_numpy()[doc_indices]
        + np.maximum(relative_starts, 0),
        "length": np.diff(piece_offsets),
        "sequence_id": window_ids[run_indices],
        "offset": run_offsets[run_indices] + np.maximum(-relative_starts, 0),
        "ids": arrays.to_binary(ids.astype("<u4"), piece_offsets),
    }
