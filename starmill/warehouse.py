"""A warehouse that stores the tables of all layers under one root folder, with optional catalog registration."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmill import tables
from starmill.sources import files
from starmill.sources.catalog import Catalog
from starmill.sources.scratch import new_scratch_path
from starmill.sources.table import Table, TableSpec, ViewSpec


class Warehouse:
    """Manages the tables under `root`. If `catalog` is given, every write also updates the table's catalog entry.

    All state is persisted in files, so a new session can resume by opening the same root.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: Catalog | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.catalog = catalog
        self._tables: dict[str, Table] = {}
        if catalog:
            catalog.create_namespaces(self.root)

    @classmethod
    def scratch(cls, spark: SparkSession, *, with_catalog: bool = False) -> "Warehouse":
        """Create an empty warehouse for a single run. A unique namespace prefix avoids shadowing real tables."""
        catalog = (
            Catalog(spark, f"scratch_{uuid.uuid4().hex[:8]}_") if with_catalog else None
        )
        return cls(spark, new_scratch_path(spark, "warehouse"), catalog)

    @property
    def file_landing(self) -> str:
        """The landing folder for bulk exports and other delivered files."""
        return f"{self.root}/landing/files"

    @property
    def topic_landing(self) -> str:
        """The landing folder managed by the topic consumer."""
        return f"{self.root}/landing/topic"

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to the table, which may not exist yet."""
        folder = f"{self.root}/{spec.layer}/{spec.name}"
        return self._tables.setdefault(
            folder,
            Table(self.spark, folder, spec, self.publish if self.catalog else None),
        )

    def read(self, spec: TableSpec | ViewSpec) -> DataFrame:
        """Read a table or view. Raise `LookupError` for a missing table so it is not mistaken for an empty one."""
        if isinstance(spec, ViewSpec):
            return self.spark.sql(
                spec.query, **{source.name: self.read(source) for source in spec.parts}
            )
        table = self.table(spec)
        if not table.exists():
            raise LookupError(
                f"Table {spec.layer}.{spec.name} has not been built under {self.root}."
            )
        return table.read()

    def stored_tables(self) -> list[Table]:
        """Return the tables that exist in storage."""
        return [
            table for table in map(self.table, tables.STORED.values()) if table.exists()
        ]

    def publish(self, table: Table) -> None:
        """Publish a table to the catalog, along with any dependent views whose source tables are all registered."""
        self.catalog.publish_table(table)
        for view in (view for view in tables.VIEWS if table.spec in view.parts):
            qualified_names = {
                source.name: self.catalog.name(source.layer, source.name)
                for source in view.parts
            }
            if all(map(self.spark.catalog.tableExists, qualified_names.values())):
                self.catalog.publish_view(
                    view.layer, view.name, view.query.format(**qualified_names)
                )
