"""Test helpers for building input tables from Python rows and comparing results."""

import math
import re
from contextlib import ExitStack, contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.classic.dataframe import DataFrame

from hearthbook import definitions
from hearthbook.sources.tables import SCHEMAS
from hearthbook.sources.versions import Table

_TYPES = {
    "bigint": (pa.int64(), int),
    "double": (pa.float64(), float),
    "string": (pa.string(), str),
    "array<string>": (pa.list_(pa.string()), list),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
    "decimal(18,2)": (pa.decimal128(18, 2), lambda value: Decimal(str(value))),
    "decimal(18,6)": (pa.decimal128(18, 6), lambda value: Decimal(str(value))),
}


def make_arrow_table(table_name, rows):
    """Build an input table in Arrow format from tuples. Dates, timestamps and decimals may be given as strings."""
    rows = list(rows)
    columns = {}
    for index, field in enumerate(SCHEMAS[table_name].split(", ")):
        column, type_name = field.split()
        arrow_type, convert = _TYPES[type_name]
        columns[column] = pa.array(
            [None if row[index] is None else convert(row[index]) for row in rows],
            arrow_type,
        )
    return pa.table(columns)


def append_parquet_file(data_dir, table_name, rows):
    """Append a Parquet file to an input table."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
    )


def write_tables(data_dir, **tables):
    """Write the given tables to a data directory and return its path. All other input tables are written empty."""
    assert set(tables) <= set(SCHEMAS)
    for table_name in SCHEMAS:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    """Read an input table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from tuples using the schema of an input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def run_sql_definition(data_dir, name, **table_overrides):
    """Run a named SQL definition over a data directory, optionally overriding tables with the given rows."""
    return run_sql_statement(
        data_dir, definitions.build_statement(name), **table_overrides
    )


def run_sql_statement(data_dir, statement, **table_overrides):
    """Run any SQL statement in DuckDB and return its rows. Tables are resolved as in `run_sql_definition`."""
    tables = {
        *table_overrides,
        *(path.stem for path in Path(data_dir).glob("*.parquet")),
    }
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in tables & set(re.findall(r"\w+", statement)):
            if table in table_overrides:
                connection.register(
                    table, make_arrow_table(table, table_overrides[table])
                )
            else:
                connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return connection.sql(statement).fetchall()


def collect_rows(df, *columns):
    """Collect the given columns of a DataFrame as tuples, or all columns if none are given."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _row_sort_key(row):
    non_float_keys = [
        (value is None, 0 if value is None else value)
        for value in row
        if not isinstance(value, float)
    ]
    return (
        [value is None for value in row],
        non_float_keys,
        [value for value in row if isinstance(value, float)],
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(df, expected):
    """Assert that the DataFrame has exactly the expected rows, in any order. Doubles are compared with a tolerance."""
    double_flags = [dtype == "double" for _, dtype in df.dtypes]
    expected_rows = [
        tuple(
            float(value) if is_double and value is not None else value
            for value, is_double in zip(row, double_flags, strict=True)
        )
        for row in expected
    ]
    actual_rows = sorted(collect_rows(df), key=_row_sort_key)
    for actual_row, expected_row in zip(
        actual_rows, sorted(expected_rows, key=_row_sort_key)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


@contextmanager
def watching_actions(watch):
    """Call `watch` on every DataFrame that is about to be written or collected within the context."""

    def wrap_action(action):
        def wrapper(df, *args, **kwargs):
            watch(df)
            return action(df, *args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        patches.enter_context(
            patch.object(
                DataFrame, "write", property(wrap_action(DataFrame.write.fget))
            )
        )
        for name in ("collect", "count", "isEmpty", "toArrow"):
            patches.enter_context(
                patch.object(DataFrame, name, wrap_action(getattr(DataFrame, name)))
            )
        yield


class Stopped(Exception):
    """Raised to simulate a killed job."""


def _patch_merge_to_fail(table, n_merges, stop_at_once):
    original_merge, completed_merges = Table.merge, []

    def merge_or_fail(self, *args, **kwargs):
        if self == table and len(completed_merges) == n_merges:
            raise Stopped
        original_merge(self, *args, **kwargs)
        if self == table:
            completed_merges.append(self)
            if stop_at_once and len(completed_merges) == n_merges:
                raise Stopped

    return patch.object(Table, "merge", merge_or_fail)


def fail_before_merge(table, after_writes=0):
    """Return a patch that allows `after_writes` merges into the table and raises `Stopped` before the next one."""
    return _patch_merge_to_fail(table, after_writes, stop_at_once=False)


def fail_after_merge(table, writes=1):
    """Return a patch that raises `Stopped` as soon as `writes` merges into the table have completed."""
    return _patch_merge_to_fail(table, writes, stop_at_once=True)
