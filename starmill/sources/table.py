"""Versioned tables stored as append-only directories of plain Parquet.

Each write goes to a new directory and becomes visible once its commit marker exists. Failed writes are therefore never
read, and readers keep a consistent snapshot while the table changes. The write types are::

    full, rewrite   full snapshot of new or rewritten rows; supersedes all earlier writes
    append          additional rows
    slices          partition overwrite; supersedes earlier data in those partitions
    upsert          changed rows, plus the keys of the earlier rows that they replace

Markers are looked up by version or by name, so write cost does not grow with the table's history. A table supports
only one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.joins import join_null_safe
from starmill.schemas import Schema, to_ddl
from starmill.sources import files, partitions

# Reads anti-join on the keys of replaced rows. The keys are broadcast up to this on-disk size and shuffled above it.
MAX_BROADCAST_KEY_BYTES = 8 * 1024 * 1024

# Change type stored with each upserted row: "inserted", "deleted", or any other value for an update.
CHANGE_COLUMN = {"change": "string"}

# A full write that commits atomically with writes to other tables.
_MULTI_TABLE_COMMIT = "joint"
_FULL_TABLE_COMMIT_TYPES = ("full", "rewrite", _MULTI_TABLE_COMMIT)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning. `key` is the merge key for upserts."""

    layer: str
    name: str
    columns: Schema
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()


@dataclass(frozen=True)
class ViewSpec:
    """A view evaluated at read time. `query` has a placeholder for each underlying table in `parts`."""

    layer: str
    name: str
    columns: Schema
    query: str
    parts: tuple[TableSpec, ...]
    key: tuple[str, ...] = ()


class Write(NamedTuple):
    """A table write. Committed writes are numbered consecutively; `attempt` distinguishes them from failed ones."""

    number: int
    kind: str
    attempt: str

    @classmethod
    def from_path(cls, path: str) -> "Write":
        number, kind, attempt = (
            path.rpartition("/_write=")[2].partition("/")[0].split("-")
        )
        return cls(int(number), kind, attempt)

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{self.kind}-{self.attempt}"


class Table:
    """A versioned Parquet table. `on_change` is called after every write, for example to update a catalog.

    `append` and `upsert` accept a streaming `batch` name and skip the write if that batch is already committed, so
    replaying a micro-batch after a failure is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        on_change: Callable[["Table"], None] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self._on_change = on_change or (lambda table: None)
        # Writes are immutable, so their metadata is safe to cache.
        self._complete_writes: dict[int, Write] = {}
        self._listing = cache(lambda pattern: files.glob(spark, pattern))
        self._summary = cache(lambda path: files.summary(spark, path))

    def version(self) -> int:
        """Find the latest committed version by exponential search. Return 0 if there is none."""
        latest = max(self._complete_writes, default=0)
        step = 1
        while self._write_numbered(latest + step):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            latest += step if self._write_numbered(latest + step) else 0
        return latest

    def exists(self) -> bool:
        """Return whether the table has any committed write, even an empty one."""
        return self._write_numbered(1) is not None

    def has_batch(self, batch: str) -> bool:
        """Return whether the named micro-batch has been committed."""
        return self._write_of(batch) is not None

    def added_columns(self) -> Schema:
        """Return the columns added by `add_columns` in this or an earlier session."""
        folder = f"{self.folder}/added_columns"
        if not files.exists(self.spark, folder):
            return {}
        return dict(
            sorted(self.spark.read.option("mergeSchema", "true").parquet(folder).dtypes)
        )

    def columns(self) -> Schema:
        """Return the declared columns followed by the added columns."""
        return {**self.spec.columns, **self.added_columns()}

    def file_columns(self) -> Schema:
        """Return the physical schema, including partition, change and overflow columns."""
        return {
            **self.columns(),
            **CHANGE_COLUMN,
            **partitions.get_overflow_columns(self.spec),
        }

    def live_writes(self) -> list[Write]:
        """Return the writes in the current snapshot: the latest full write and all later ones."""
        writes = []
        for version in range(self.version(), 0, -1):
            writes.append(self._write_numbered(version))
            if writes[-1].kind in _FULL_TABLE_COMMIT_TYPES:
                break
        return writes[::-1]

    def partition_folders(self, write: Write) -> list[str]:
        """List the directories containing a write's data files."""
        return self._listing(
            self.folder_of("rows", write)
            + "".join(f"/{name}=*" for name in self.spec.partition_by)
        )

    def folder_of(self, subdir: str, write: Write) -> str:
        """Return a write's directory under `subdir`, such as `rows` or `keys`."""
        return f"{self.folder}/{subdir}/_write={write.name}"

    def read(self, *, with_change: bool = False) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        `with_change` adds `change`: the row's change type in the latest upsert or partition overwrite, or "unchanged".
        """
        writes = self.live_writes()
        latest_write = max(
            (write.name for write in writes if write.kind in ("upsert", "slices")),
            default="",
        )
        change_type = F.when(
            F.col("_write") == latest_write, F.col("change")
        ).otherwise("unchanged")
        df = self._current_rows(writes)
        return (
            df.withColumn("change", change_type).drop("_write")
            if with_change
            else df.drop("change", "_write")
        )

    def appended_since(self, version: int) -> DataFrame | None:
        """Return a superset of the rows appended after `version`, or None if there are none.

        If any of them have since been compacted with earlier rows, the whole table is returned.
        """
        later_writes = (
            self._write_numbered(number)
            for number in range(version + 1, self.version() + 1)
        )
        first_new_write = next(
            (write for write in later_writes if write.kind != "rewrite"), None
        )
        writes = first_new_write and [
            write for write in self.live_writes() if write >= first_new_write
        ]
        return writes and self._current_rows(writes).drop("change", "_write")

    def current_rows_sql(self, writes: Sequence[Write], rows: str, keys: str) -> str:
        """Build a SQL relation of the `rows` not superseded by a later partition overwrite or by upserted `keys`."""
        latest_overwrites = {
            name: write.name
            for write in writes
            if write.kind == "slices"
            for name in self._slices_of(write)
        }
        if latest_overwrites:
            # Filter on partition columns only, so superseded files are pruned from the scan.
            map_entries = ", ".join(
                f"'{name}', '{write_name}'"
                for name, write_name in latest_overwrites.items()
            )
            min_write_expr = f"try_element_at(map({map_entries}), {partitions.build_partition_name_sql(self.spec)})"
            rows = (
                f"(SELECT * FROM {rows} WHERE _write >= coalesce({min_write_expr}, ''))"
            )
        rows = self._whole_values_sql(writes, rows)
        if not (upserts := [write for write in writes if write.kind == "upsert"]):
            return rows
        join_condition = " AND ".join(
            f"r.`{column}` <=> k.`{column}`" for column in self.spec.key
        )
        key_bytes = sum(
            self._summary(self.folder_of("keys", write)).size_bytes for write in upserts
        )
        hint = "/*+ BROADCAST(k) */" if key_bytes <= MAX_BROADCAST_KEY_BYTES else ""
        return (
            f"(SELECT {hint} r.* FROM {rows} AS r LEFT ANTI JOIN {keys} AS k ON {join_condition} AND r._write < k._write "
            "WHERE NOT r.change <=> 'deleted')"
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return the written rows."""
        return self._store(rows, self._next_write("full"))

    def rewrite(
        self, rows: DataFrame, validate: Callable[[DataFrame], None]
    ) -> DataFrame:
        """Rewrite the table's rows to new files and return them. If `validate` raises, the table is unchanged."""
        return self._store(
            rows, self._next_write("rewrite"), before_completing=validate
        )

    def append(
        self, rows: DataFrame, batch: str = "", **writer_options: object
    ) -> DataFrame:
        """Append to the table and return the written rows."""
        return self._store(rows, self._next_write("append"), batch, **writer_options)

    def upsert(self, rows: DataFrame, batch: str = "") -> DataFrame:
        """Upsert `rows` by key and return the written rows.

        Only these rows and their keys are written, so the cost is independent of table size. `rows` may include a
        `change` column. A "deleted" row is a tombstone for its key. An "inserted" row must have a new key, because it
        is omitted from the replaced keys that every read checks until the table is compacted.
        """
        if not self.spec.key:
            raise ValueError(f"Table {self.spec.name} has no key to upsert by.")
        if "change" not in rows.columns:
            rows = rows.withColumn("change", F.lit("updated"))
        if not self.exists():
            return self._store(
                rows.filter("change != 'deleted'"),
                self._next_write("full"),
                batch,
                with_change=True,
            )
        write = self._next_write("upsert")

        def write_replaced_keys(written_df: DataFrame) -> None:
            replaced_keys_df = (
                written_df.filter("change != 'inserted'")
                .select(*self.spec.key)
                .distinct()
            )
            replaced_keys_df.write.parquet(self.folder_of("keys", write))

        return self._store(
            rows, write, batch, with_change=True, before_completing=write_replaced_keys
        )

    def replace_slices(self, rows: DataFrame, partitions_df: DataFrame) -> None:
        """Overwrite the partitions in `partitions_df` with the matching `rows`, emptying any that have no match."""
        partition_values_df = partitions_df.selectExpr(
            *partitions.build_partition_values_sql(self.spec)
        ).distinct()
        # Safe to collect: the result is bounded by the table's partition count.
        partition_names = [
            name
            for (name,) in partition_values_df.selectExpr(
                partitions.build_partition_name_sql(self.spec)
            ).collect()
        ]
        if not partition_names and self.exists():
            return
        write = self._next_write("slices")
        aliases = [f"_folder_{name}" for name in self.spec.partition_by]
        for name in partition_names:
            files.make_folder(self.spark, f"{self.folder_of('slices', write)}/{name}")
        keyed_df = rows.selectExpr(
            "*",
            *partitions.build_partition_values_sql(self.spec, "_folder_"),
            "'updated' AS change",
        )
        matched_df = join_null_safe(
            keyed_df,
            F.broadcast(partition_values_df.toDF(*aliases)),
            aliases,
            "left_semi",
        )
        self._store(matched_df, write, with_change=True)

    def add_columns(self, columns: Schema) -> None:
        """Add columns without rewriting data files. The new columns are null for existing rows."""
        if reserved := columns.keys() & {
            "_write",
            *CHANGE_COLUMN,
            *partitions.get_overflow_columns(self.spec),
        }:
            raise ValueError(f"The column names {sorted(reserved)} are reserved.")
        current_schema = self.columns()
        new_columns_df = self.empty(columns)
        for name, sql_type in new_columns_df.dtypes:
            if current_schema.get(name, sql_type) != sql_type:
                raise ValueError(
                    f"Column {name} of {self.spec.name} is {current_schema[name]}, not {sql_type}."
                )
        if columns.keys() - current_schema.keys():
            new_columns_df.drop(*current_schema).write.mode("append").parquet(
                f"{self.folder}/added_columns"
            )
        self._on_change(self)

    def summary(self) -> files.FolderSummary:
        """Return the total size and count of the live writes' data files."""
        summaries = [
            self._summary(folder)
            for write in self.live_writes()
            for folder in self.partition_folders(write)
        ]
        # In unpartitioned tables, Spark writes a _SUCCESS marker alongside the data files.
        marker_count = 0 if self.spec.partition_by else len(summaries)
        return files.FolderSummary(
            sum(size for size, _ in summaries),
            sum(count for _, count in summaries) - marker_count,
        )

    def superseded_folders(self) -> list[str]:
        """List the directories of writes older than the live ones. They can be deleted once no reader uses them."""
        min_live_version = min(
            (write.number for write in self.live_writes()), default=0
        )
        folders = files.glob(self.spark, f"{self.folder}/{{rows,keys,slices}}/_write=*")
        return [
            folder
            for folder in folders
            if Write.from_path(folder).number < min_live_version
        ]

    def empty(self, columns: Schema | None = None) -> DataFrame:
        """Return an empty DataFrame with the given columns, defaulting to the table's schema."""
        null_exprs = (
            f"CAST(NULL AS {sql_type}) AS `{name}`"
            for name, sql_type in (columns or self.columns()).items()
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def _store(
        self,
        rows: DataFrame,
        write: Write,
        batch: str = "",
        *,
        with_change: bool = False,
        before_completing: Callable[[DataFrame], None] = lambda written_df: None,
        **writer_options: object,
    ) -> DataFrame:
        columns = {**self.columns(), **(CHANGE_COLUMN if with_change else {})}
        existing_write = self._write_of(batch)
        if not existing_write:
            typed_df = rows.selectExpr(
                *(f"CAST(`{name}` AS {sql_type})" for name, sql_type in columns.items())
            )
            writer = partitions.encode_partition_columns(
                typed_df, self.spec
            ).write.options(**writer_options)
            writer.partitionBy(*self.spec.partition_by).parquet(
                self.folder_of("rows", write)
            )
        writes = [existing_write or write]
        scan_df = self._scan("rows", writes, self.file_columns())
        written_df = self._select(
            columns, self._whole_values_sql(writes, "{rows}"), rows=scan_df
        )
        if not existing_write:
            before_completing(written_df)
            if batch:
                files.make_folder(self.spark, self.folder_of(f"batches/{batch}", write))
            files.make_folder(
                self.spark, self.folder_of(f"complete/{write.number}", write)
            )
        if write.kind != _MULTI_TABLE_COMMIT:
            self._on_change(self)
        return written_df

    def _current_rows(self, writes: Sequence[Write]) -> DataFrame:
        columns = self.file_columns()
        upserts = [write for write in writes if write.kind == "upsert"]
        sources = {"rows": self._scan("rows", writes, columns)}
        if upserts:
            sources["keys"] = self._scan(
                "keys", upserts, {column: columns[column] for column in self.spec.key}
            )
        column_names = [*self.columns(), *CHANGE_COLUMN, "_write"]
        return self._select(
            column_names, self.current_rows_sql(writes, "{rows}", "{keys}"), **sources
        )

    def _select(
        self, column_names: Iterable[str], relation: str, **sources: DataFrame
    ) -> DataFrame:
        df = (
            sources["rows"]
            if relation == "{rows}"
            else self.spark.sql(relation, **sources)
        )
        return df.selectExpr(*(f"`{name}`" for name in column_names))

    def _whole_values_sql(self, writes: Sequence[Write], rows: str) -> str:
        folders = (
            folder for write in writes for folder in self.partition_folders(write)
        )
        return partitions.build_decoded_rows_sql(
            self.spec, rows, [*self.columns(), *CHANGE_COLUMN, "_write"], folders
        )

    def _scan(self, subdir: str, writes: Sequence[Write], columns: Schema) -> DataFrame:
        columns = {**columns, "_write": "string"}
        if not writes:
            return self.empty(columns)
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "basePath", f"{self.folder}/{subdir}"
        )
        return reader.parquet(*(self.folder_of(subdir, write) for write in writes))

    def _slices_of(self, write: Write) -> list[str]:
        return [
            path.rpartition("/")[2]
            for path in self._listing(f"{self.folder_of('slices', write)}/*")
        ]

    def _next_write(self, kind: str, attempt_id: str = "") -> Write:
        return Write(self.version() + 1, kind, attempt_id or uuid.uuid4().hex[:8])

    def _write_numbered(self, version: int) -> Write | None:
        if version not in self._complete_writes:
            for write in self._marked(f"complete/{version}"):
                if write.kind != _MULTI_TABLE_COMMIT or files.exists(
                    self.spark, _get_commit_marker_path(self, write.attempt)
                ):
                    self._complete_writes[version] = write
        return self._complete_writes.get(version)

    def _write_of(self, batch: str) -> Write | None:
        attempts = self._marked(f"batches/{batch}") if batch else []
        return next(
            (
                write
                for write in attempts
                if write == self._write_numbered(write.number)
            ),
            None,
        )

    def _marked(self, subdir: str) -> list[Write]:
        return [
            Write.from_path(path)
            for path in files.glob(self.spark, f"{self.folder}/{subdir}/_write=*")
        ]


class MultiTableTransaction:
    """An atomic overwrite of multiple tables in the same layer."""

    def __init__(self):
        self._attempt = uuid.uuid4().hex
        self._tables: list[Table] = []

    def stage(self, table: Table, rows: DataFrame) -> DataFrame:
        """Stage a table overwrite and return the written rows. The table is unchanged until `publish` is called."""
        self._tables.append(table)
        return table._store(rows, table._next_write(_MULTI_TABLE_COMMIT, self._attempt))

    def publish(self) -> None:
        """Commit all staged tables atomically with a single commit marker."""
        (marker_path,) = {
            _get_commit_marker_path(table, self._attempt) for table in self._tables
        }
        files.make_folder(self._tables[0].spark, marker_path)
        for table in self._tables:
            table._on_change(table)


def _get_commit_marker_path(table: Table, attempt_id: str) -> str:
    return f"{table.folder.rpartition('/')[0]}/releases/{attempt_id}"
