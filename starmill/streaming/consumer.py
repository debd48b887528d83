"""Consume the topic into JSON Lines files. Messages that are not JSON objects are consumed but not written."""

import uuid
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.frames import union_all
from starmill.sources import files
from starmill.sources.landing import EVENTS_PER_FILE, write_landing
from starmill.sources.scratch import checkpoint_to_parquet
from starmill.sources.topic import (
    LANDING_GROUP,
    PARTITION_KEY,
    OFFSET_KEY,
    filter_unconsumed_messages,
    with_committed_offset,
    with_landing_line,
)
from starmill.streaming.runner import TRIGGER_INTERVAL, run_stream
from starmill.tables import CONSUMER_OFFSETS
from starmill.warehouse import Warehouse


def land_topic(
    warehouse: Warehouse,
    messages: DataFrame,
    until: Event | None = None,
    every: str = TRIGGER_INTERVAL,
    events_per_file: int = EVENTS_PER_FILE,
    group: str = LANDING_GROUP,
) -> None:
    """Write a message stream to the warehouse's `topic_landing`, with exactly-once semantics across restarts.

    Each micro-batch is written to a sibling staging directory and published only when all its files are complete, so
    output from failed tasks is never visible and a retry publishes only the remaining files. The group's offsets are
    then committed to `consumer_offsets`. See `run_stream` for `until` and `every`.
    """
    spark = warehouse.spark
    landing_dir = warehouse.topic_landing

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_dir = f"{landing_dir}_staging/{batch_id}"
        if not files.glob(spark, f"{staging_dir}/*/complete"):
            attempt_dir = f"{staging_dir}/{uuid.uuid4().hex[:8]}"
            write_landing(
                with_landing_line(batch_df).filter("line IS NOT NULL"),
                attempt_dir,
                events_per_file,
            )
            files.make_folder(spark, f"{attempt_dir}/complete")
        (marker_path,) = files.glob(spark, f"{staging_dir}/*/complete")
        for part_file in files.glob(
            spark, f"{marker_path.removesuffix('/complete')}/part-*"
        ):
            files.hand_over(spark, part_file, landing_dir)
        commit_offsets(warehouse, batch_df, group)

    files.make_folder(spark, landing_dir)
    run_stream(
        spark,
        messages.writeStream.foreachBatch(write_batch),
        f"{landing_dir}_progress",
        until,
        every,
    )


def commit_offsets(
    warehouse: Warehouse, consumed_df: DataFrame, group: str = LANDING_GROUP
) -> None:
    """Advance a group's offsets past the consumed messages. Offsets never decrease; other groups are unaffected."""
    offsets_table = warehouse.table(CONSUMER_OFFSETS)
    new_offsets_df = consumed_df.selectExpr(
        *PARTITION_KEY, "msg_offset + 1 AS next_offset"
    ).withColumn("group_id", F.lit(group))
    grouped_offsets = union_all([new_offsets_df, offsets_table.read()]).groupBy(
        "group_id", *PARTITION_KEY
    )
    offsets_table.replace(
        grouped_offsets.agg(F.max("next_offset").alias("next_offset"))
    )


def land_from_committed_offsets(
    warehouse: Warehouse, messages: DataFrame, group: str = LANDING_GROUP
) -> DataFrame:
    """Write messages to `file_landing` starting at a consumer group's committed offsets, then commit the new offsets.

    Use this to resume from a consumer that tracked its progress as offsets. Delivery is at-least-once: files are
    written first, so a failure between the two steps causes duplicates, which Silver removes, but no data loss.
    Returns the first unconsumed offset, the consumed and landed counts, and the new offset for each topic partition.
    """
    offsets_table = warehouse.table(CONSUMER_OFFSETS)
    # Materialize the backlog once, so the offsets cannot skip a message that arrived after the files were written.
    consumed_df = checkpoint_to_parquet(
        with_landing_line(
            filter_unconsumed_messages(messages, offsets_table.read(), group)
        ).select(*OFFSET_KEY, "line")
    )
    write_landing(consumed_df.filter("line IS NOT NULL"), warehouse.file_landing)
    commit_offsets(warehouse, consumed_df, group)

    all_partitions_df = union_all([consumed_df, messages.select(*PARTITION_KEY)])
    progress_df = all_partitions_df.groupBy(*PARTITION_KEY).agg(
        F.min("msg_offset").alias("first_offset"),
        F.count("msg_offset").alias("consumed"),
        F.count("line").alias("landed"),
    )
    return with_committed_offset(progress_df, offsets_table.read(), group)
