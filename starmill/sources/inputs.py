"""Readers for the raw inputs, each stored as a `<name>.parquet` file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession

from starmill.schemas import (
    COMMIT_SCHEMA,
    MESSAGE_SCHEMA,
    REVIEW_SCHEMA,
    TITLE_SCHEMA,
    to_ddl,
)

INPUT_SCHEMAS = {
    "landed_reviews": {
        **REVIEW_SCHEMA,
        "file_name": "string",
        "landed_at": "timestamp",
    },
    "landing_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
        "landed_at": "timestamp",
    },
    "topic_messages": MESSAGE_SCHEMA,
    "consumer_offsets": COMMIT_SCHEMA,
    "product_titles": TITLE_SCHEMA,
}

FILES_PER_BATCH = 10_000


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input with its schema from `INPUT_SCHEMAS`, avoiding a schema inference scan."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input listed in `INPUT_SCHEMAS` as a stream, starting from the beginning."""
    reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[name])).options(
        **get_file_stream_options(files_per_batch)
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches only that file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def get_file_stream_options(files_per_batch: int) -> dict[str, str]:
    """Return file stream options that process a backlog in bounded micro-batches without skipping files."""
    # By default Spark silently ignores files modified more than a week before the newest one.
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}
