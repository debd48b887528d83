"""Catalog registration for warehouse tables and report views, so SQL clients and dashboards can query them."""

import zlib
from collections.abc import Mapping

from pyspark.sql import SparkSession

from starmill.schemas import Schema, to_ddl
from starmill.sources import partitions
from starmill.sources.table import Table, Write

LAYERS = ("bronze", "silver", "gold")


class Catalog:
    """Manages one namespace per layer in the session catalog. A `prefix` lets multiple warehouses share the catalog."""

    def __init__(self, spark: SparkSession, prefix: str = ""):
        self.spark = spark
        self.prefix = prefix
        self._last_registered: dict[str, int] = {}

    def create_namespaces(self, root: str) -> None:
        """Create any missing namespaces, each located in its layer's directory under `root`."""
        for layer in LAYERS:
            location = _to_sql_literal(f"{root}/{layer}")
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.prefix}{layer} LOCATION {location}"
            )

    def name(self, layer: str, name: str) -> str:
        """Return the qualified name of a table or view in a layer."""
        return f"{self.prefix}{layer}.{name}"

    def publish_view(self, layer: str, name: str, query: str) -> None:
        """Create or replace a view. It is not materialized, so it reflects changes to its source tables."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, name)} AS {query}")

    def publish_table(self, table: Table) -> None:
        """Publish the table's current snapshot under its catalog name.

        The snapshot is a view over the live writes in an external table, so readers switch over atomically and
        nothing is ever dropped.
        """
        spec = table.spec
        schema = table.file_columns()
        writes = table.live_writes()
        if not writes:
            return
        rows_sql = self._external(table, "rows", schema, writes)
        keys_sql = ""
        if upserts := [write for write in writes if write.kind == "upsert"]:
            keys_sql = self._external(
                table, "keys", {key: schema[key] for key in spec.key}, upserts
            )
        select_list = ", ".join(f"`{name}`" for name in table.columns())
        self.publish_view(
            spec.layer,
            spec.name,
            f"SELECT {select_list} FROM {table.current_rows_sql(writes, rows_sql, keys_sql)}",
        )

    def _external(
        self, table: Table, subdir: str, schema: Schema, writes: list[Write]
    ) -> str:
        """Register new writes as partitions of an external table, and return a subquery over all of `writes`."""
        partition_by = (
            "_write",
            *(table.spec.partition_by if subdir == "rows" else ()),
        )
        definition = (
            f"({to_ddl(schema)}, _write string) USING parquet "
            f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION {_to_sql_literal(f'{table.folder}/{subdir}')}"
        )
        # Hash the definition into the name so a location or schema change never reuses a stale catalog entry.
        name = self.name(
            table.spec.layer,
            f"{table.spec.name}_files_{zlib.crc32(definition.encode()):08x}",
        )
        if name not in self._last_registered:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")
        new_writes = (
            write
            for write in writes
            if write.number > self._last_registered.get(name, 0)
        )
        partition_clauses = [
            _build_partition_clause(
                partitions.parse_partition_values(folder, len(partition_by))
            )
            for write in new_writes
            for folder in (
                table.partition_folders(write)
                if subdir == "rows"
                else [table.folder_of(subdir, write)]
            )
        ]
        if partition_clauses:
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )
        self._last_registered[name] = writes[-1].number
        return f"(SELECT * FROM {name} WHERE _write >= '{writes[0].name}' AND _write <= '{writes[-1].name}')"


def _build_partition_clause(values: Mapping[str, str | None]) -> str:
    return f"PARTITION ({', '.join(f'{name} = {_to_sql_literal(value)}' for name, value in values.items())})"


def _to_sql_literal(text: str | None) -> str:
    # Use an octal escape for the dollar sign to prevent Spark SQL variable substitution.
    escapes = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\044"})
    return "NULL" if text is None else f"'{text.translate(escapes)}'"
