"""Helpers for running queries and comparing rows."""

import math
import tempfile
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from kithstar import schemas

computed = pytest.mark.computed.with_args


@dataclass(frozen=True)
class Workbench:
    """Run Spark and DuckDB queries on named datasets. The edge-case dataset ("odd") uses a session with low limits."""

    spark: SparkSession
    tight: SparkSession
    folders: dict[str, Path]
    scratch: Path

    def run(self, query, dataset: str) -> pa.Table:
        session = self.tight if dataset == "odd" else self.spark
        return query(session, str(self.folders[dataset])).toArrow()

    def sql(self, statement: str, dataset: str) -> pa.Table:
        with duckdb.connect() as connection:
            connection.sql("SET TimeZone = 'UTC'")
            for table in schemas.TABLES:
                connection.sql(
                    f"CREATE VIEW {table} AS FROM '{self.folders[dataset]}/{table}.parquet'"
                )
            return connection.sql(statement).to_arrow_table()

    def rows(self, statement: str, dataset: str) -> list[tuple]:
        return rows(self.sql(statement, dataset))

    def new_folder(self) -> Path:
        return Path(tempfile.mkdtemp(dir=self.scratch))


def parametrize_datasets(query, *datasets: str):
    """Parametrize a test by ``dataset``, providing the query result through the ``outcome`` fixture."""
    cases = [
        pytest.param(dataset, marks=computed(Workbench.run, query, dataset))
        for dataset in datasets
    ]
    return pytest.mark.parametrize("dataset", cases)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def collect_by_key(result: DataFrame | pa.Table, num_key_columns: int = 1) -> dict:
    """Collect rows into a dict mapping the leading key columns to the remaining columns. Keys must be unique."""
    result_rows = rows(result)
    rows_by_key = {
        _unwrap(row[:num_key_columns]): _unwrap(row[num_key_columns:])
        for row in result_rows
    }
    assert len(rows_by_key) == len(result_rows), "keys repeat"
    return rows_by_key


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def write_text(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(folder: Path | str) -> list[str]:
    """Read the lines of all part files in an output folder, in filename order."""
    return [
        line
        for part_file in sorted(Path(folder).glob("part-*"))
        for line in part_file.read_text("utf-8").splitlines()
    ]


def _unwrap(values: tuple):
    return values[0] if len(values) == 1 else values


def _sort_key(row: tuple) -> list[str]:
    return [
        (
            f"{value:.7g}"
            if isinstance(value, float)
            else "\0" if value is None else str(value)
        )
        for value in row
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
