"""Comparing DataFrames with each other, with plain Python and with DuckDB's answer to a query."""

import io
import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def fetch_duckdb_table(query: str, data_dir: str) -> pa.Table:
    """Run SQL over the tables of a data folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return pa.table(connection.sql(query))


def fetch_duckdb_rows(query: str, data_dir: str) -> list[tuple]:
    """The rows of `duckdb_table`."""
    return list(
        zip(
            *(
                column.to_pylist()
                for column in fetch_duckdb_table(query, data_dir).columns
            ),
            strict=True
        )
    )


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """The same columns, types and rows, in any order. Doubles may differ by the order of summation."""
    actual = _normalize_schema(result.toArrow())
    expected = _normalize_schema(fetch_duckdb_table(query, data_dir))
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    order = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    for found, wanted in zip(
        actual.sort_by(order).to_pylist(),
        expected.sort_by(order).to_pylist(),
        strict=True,
    ):
        assert found == wanted or all(
            _is_close(found[name], wanted[name]) for name in found
        ), (found, wanted)


def rows(frame: DataFrame, *columns: str) -> Counter:
    """The rows, or some of their columns, as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (frame.select(*columns) if columns else frame).collect()
    )


def get_physical_plan(frame: DataFrame) -> str:
    """The physical plan as text."""
    with redirect_stdout(io.StringIO()) as text:
        frame.explain("formatted")
    return text.getvalue()


def count_scanned_rows(frame: DataFrame) -> int:
    """Run a plan without shuffles, and return how many rows its scans read."""
    frame.collect()
    scans = frame._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """The connected components of a small graph, by merging sets."""
    found: set[frozenset] = set()
    for edge in edges:
        touched = {component for component in found if not component.isdisjoint(edge)}
        found = found - touched | {frozenset(edge).union(*touched)}
    return found


def _normalize_schema(table: pa.Table) -> pa.Table:
    """Without time zones and null constraints, on which the two engines differ."""
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    )
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
