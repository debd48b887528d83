"""Pre-load audits of landed JSON lines: invalid records, and schema drift that would lose data on load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions import json_text
from starmill.schemas import REVIEW_SCHEMA, Schema
from starmill.sources.landing import is_blank

LINE_CLASSES = ("blank", "malformed", "mistyped", "sound")
INVALID_LINE_CLASSES = ("malformed", "mistyped")


def classify_lines(lines: DataFrame, schema: Schema = REVIEW_SCHEMA) -> DataFrame:
    """Add a `class` column with the first match in `LINE_CLASSES`. Missing, null and unknown fields are allowed."""
    # String fields accept any value, so only non-string fields need a type check.
    line = F.col("line")
    non_string_fields = {
        name: sql_type for name, sql_type in schema.items() if sql_type != "string"
    }
    line_class = (
        F.when(is_blank(line), "blank")
        .when(~json_text.is_object(line), "malformed")
        .when(json_text.has_type_mismatch(line, non_string_fields), "mistyped")
        .otherwise("sound")
    )
    return lines.withColumn("class", line_class)


def count_lines_by_class(classified: DataFrame) -> DataFrame:
    """Count the lines in each file, in total and per class."""
    class_counts = (
        F.count_if(F.col("class") == name).alias(name) for name in LINE_CLASSES
    )
    return classified.groupBy("file_name").agg(
        F.count("*").alias("lines"), *class_counts
    )


def detect_schema_drift(lines: DataFrame, schema: Schema = REVIEW_SCHEMA) -> DataFrame:
    """Return line and file counts, first landing time and an `in_schema` flag per top-level field and JSON type."""
    line = F.col("line")
    first_landed = F.min("landed_at").alias("landed_at")
    # There are few distinct record shapes, so aggregating by shape first leaves few rows to explode into fields.
    shape_counts = (
        lines.filter(json_text.is_object(line))
        .groupBy("file_name", json_text.member_types(line).alias("shape"))
        .agg(F.count("*").alias("lines"), first_landed)
    )
    return (
        shape_counts.select(
            "*", F.inline(F.array_distinct("shape")).alias("field", "json_type")
        )
        .groupBy("field", "json_type")
        .agg(
            F.sum("lines").alias("lines"),
            F.count_distinct("file_name").alias("files"),
            first_landed,
        )
        .withColumnRenamed("landed_at", "first_landed_at")
        .withColumn("in_schema", F.col("field").isin(*schema))
    )
