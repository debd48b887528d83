"""Read and write landing directories of JSON Lines files.

A landed file is either a single file or, when written by a distributed job, a `file_name=<name>` directory of part
files. Both are identified by their original file name, which is the only place bulk exports record their category.

Spark treats a file as an incomplete upload and skips it if its name starts with `_` or `.`, or ends in `._COPYING_`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.measures import total
from starmill.operators.cleaning import parse_objects
from starmill.operators.frames import union_all
from starmill.schemas import Schema
from starmill.sources import files
from starmill.sources.inputs import FILES_PER_BATCH, get_file_stream_options
from starmill.sources.scratch import checkpoint_to_parquet

EVENTS_PER_FILE = 10_000
_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces and tabs."""
    return F.ltrim(line, F.lit(" \t")) == ""


def read_landing(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read each non-blank line as the `schema` fields plus `file_name`. Malformed lines yield all-null fields."""
    return _parse_records(spark.read.options(**_READ_OPTIONS).text(folder), schema)


def stream_landing(
    spark: SparkSession,
    folder: str,
    schema: Schema,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the same rows as `read_landing`, processing each file once."""
    reader = spark.readStream.options(
        **_READ_OPTIONS, **get_file_stream_options(files_per_batch)
    )
    return _parse_records(reader.text(folder), schema)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all raw lines for auditing, as `file_name`, `line_no` (1-based), `line` and `landed_at`."""
    raw_df = spark.read.options(**_READ_OPTIONS).text(folder)
    split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split")
    landed_at = F.col("_metadata.file_modification_time").alias("landed_at")
    # IDs are consecutive within an input split, so only each file's splits need to be sorted.
    line_id = F.monotonically_increasing_id().alias("id")
    lines_df = checkpoint_to_parquet(
        raw_df.select(
            _extract_file_name().alias("file_name"), split, line_id, "value", landed_at
        )
    )
    splits_df = lines_df.groupBy("file_name", "split").agg(
        F.count("*").alias("size"), F.max("id").alias("last_id")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("split"))
    offsets_df = splits_df.select(
        "split", (last_line_no - F.col("last_id")).alias("shift")
    )
    return lines_df.join(offsets_df, "split").selectExpr(
        "file_name", "id + shift AS line_no", "value AS line", "landed_at"
    )


def write_landing(
    lines_df: DataFrame, folder: str, events_per_file: int = EVENTS_PER_FILE
) -> None:
    """Append the `line` column to a landing directory, with at most `events_per_file` lines per file."""
    lines_df.select("line").write.mode("append").option(
        "maxRecordsPerFile", events_per_file
    ).text(folder)


def restore_files(lines_df: DataFrame, folder: str) -> None:
    """Restore archived or quarantined lines (`file_name`, `line_no`, `line`), preserving file names and line order.

    Large files are written by multiple tasks as consecutive part files.
    """
    # File names cannot contain a slash, so appending one safely keeps them from being empty or looking like
    # incomplete uploads.
    suffixed_df = lines_df.select(
        F.concat("file_name", F.lit("/")).alias("file_name"), "line_no", "line"
    )
    sorted_df = suffixed_df.repartitionByRange(
        "file_name", "line_no"
    ).sortWithinPartitions("file_name", "line_no")
    sorted_df.drop("line_no").write.mode("append").partitionBy("file_name").text(folder)


def list_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return `file_name` and `size_bytes` for each landed file without reading its contents."""
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    # The scan skips empty files, so add them from the input file list.
    parts_df = union_all(
        [
            listing_df.selectExpr("_metadata.file_path AS path", "length"),
            files.list_input_files(listing_df),
        ]
    )
    return parts_df.groupBy(_extract_file_name("path").alias("file_name")).agg(
        total("length").alias("size_bytes")
    )


def _parse_records(lines_df: DataFrame, schema: Schema) -> DataFrame:
    # Lines are read as text because Spark's JSON source would expand a top-level array into zero or more rows.
    non_blank_df = lines_df.select(
        "value", _extract_file_name().alias("file_name")
    ).filter(~is_blank(F.col("value")))
    parsed_df = parse_objects(non_blank_df, F.col("value"), schema)
    return parsed_df.selectExpr(*(f"record.`{field}`" for field in schema), "file_name")


def _extract_file_name(path_col: str = "_metadata.file_path") -> Column:
    parent_dir = F.substring_index(F.substring_index(path_col, "/", -2), "/", 1)
    # Partition values are decoded twice: they are escaped in the directory name, and the path is then URL-encoded.
    partition_value = _percent_decode(F.substring_index(parent_dir, "=", -1))
    name = F.when(parent_dir.startswith("file_name="), partition_value).otherwise(
        F.substring_index(path_col, "/", -1)
    )
    return F.rtrim(_percent_decode(name), F.lit("/"))


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
