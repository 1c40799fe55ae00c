"""Helpers for building small test tables and converting results to comparable rows."""

import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fxledger.schemas import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(19,4)": pa.decimal128(19, 4),
    "DECIMAL(29,4)": pa.decimal128(29, 4),
}


def resolve_schema(name_or_schema):
    return SCHEMAS.get(name_or_schema, name_or_schema)


def build_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Missing values become null; dates and decimals may be strings."""
    fields = dict(field.split(" ") for field in resolve_schema(schema).split(", "))
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]

    def build_column(name):
        values = [record.get(name) for record in records]
        if fields[name] == "BINARY":
            return pa.array(values, pa.binary())
        strings = [None if value is None else str(value) for value in values]
        return pa.array(strings, pa.string()).cast(_ARROW_TYPES[fields[name]])

    return pa.table({name: build_column(name) for name in fields})


def write_table(folder, name, rows, schema=None):
    pq.write_table(
        build_arrow_table(schema or name, rows), Path(folder) / f"{name}.parquet"
    )


def read_rows(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def to_sorted_tuples(result, *columns):
    """Return the rows of a DataFrame or Arrow table as tuples, sorted with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(
        *[table.column(name).to_pylist() for name in columns or table.column_names]
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_multiset(rows):
    """Count rows for order-insensitive comparison, rounding floats to 10 significant digits."""
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def create_duckdb_database(folder):
    """Load the folder's bookkeeping and sales tables into an in-memory DuckDB database."""
    connection = duckdb.connect()
    for name in [
        *SCHEMAS,
        "region",
        "nation",
        "customer",
        "supplier",
        "orders",
        "lineitem",
        "events",
    ]:
        connection.from_arrow(pq.read_table(Path(folder) / f"{name}.parquet")).create(
            name
        )
    return connection


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.split(r"\n\+- == Initial Plan ==", plan)[0]
