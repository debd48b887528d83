"""Recovery of messages that are missing from Bronze but still within the topic's retention period."""

from pyspark.sql import DataFrame

from starmill.quality.delivery import find_lost_messages
from starmill.sources.landing import write_landing
from starmill.sources.scratch import checkpoint_to_parquet
from starmill.sources.topic import LANDING_GROUP, with_landing_line
from starmill.streaming.loader import load_bronze
from starmill.tables import CONSUMER_OFFSETS, REVIEWS_RAW
from starmill.warehouse import Warehouse


def replay_lost_messages(
    warehouse: Warehouse, messages_df: DataFrame, consumer_group: str = LANDING_GROUP
) -> DataFrame:
    """Land and load messages committed by the consumer group but missing from Bronze, and return the appended rows.

    Messages that are not JSON objects are not recovered. Existing rows and committed offsets are left unchanged.
    """
    # Load pending landing files first, including any from an interrupted replay, so their messages do not land twice.
    load_bronze(warehouse)
    bronze_table = warehouse.table(REVIEWS_RAW)
    start_version = bronze_table.version()
    lost_df = find_lost_messages(
        messages_df,
        bronze_table.read(),
        warehouse.table(CONSUMER_OFFSETS).read(),
        consumer_group,
    )
    lines_df = checkpoint_to_parquet(
        with_landing_line(lost_df).select("line").filter("line IS NOT NULL")
    )
    if lines_df.isEmpty():
        return bronze_table.empty()
    write_landing(lines_df, warehouse.file_landing)
    load_bronze(warehouse)
    return bronze_table.appended_since(start_version)
