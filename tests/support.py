"""Helpers for building test tables and comparing results. All test data is synthetic."""

import json
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.plans.catalog import load_expected_sql
from tallyhouse.schema import COUNT_COLUMNS, FIELDS
from tallyhouse.sources.datasets import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
CLEAN_COUNTS = (1000, 480, 700, 350, 300, 380, 10, 8, 2)


def make_return(counts=CLEAN_COUNTS, **overrides):
    """Build the raw fields of a valid election return, with optional overrides."""
    fields = {
        "source_file": "a.csv",
        "region": "NORD",
        "province": "ALTA",
        "town": "BORGO",
    }
    fields |= dict(zip(COUNT_COLUMNS, counts)) | overrides
    return {
        k: v if v is None or k == "return_id" else str(v) for k, v in fields.items()
    }


def assign_return_ids(returns, first=1):
    return [
        {"return_id": return_id, **row} for return_id, row in enumerate(returns, first)
    ]


def as_line(row, separator=";", missing=""):
    return separator.join(
        missing if row[field] is None else row[field] for field in FIELDS
    )


def make_payload(counts=CLEAN_COUNTS, **overrides):
    return (as_line(make_return(counts, **overrides), ",", "nan") + "\n").encode()


def make_message(offset, payload, topic="NORD", partition_no=0, sent_at=None):
    return {
        "topic": topic,
        "partition_no": partition_no,
        "msg_offset": offset,
        "sent_at": sent_at and datetime.fromisoformat(f"2024-10-13T{sent_at}+00:00"),
        "payload": payload,
    }


def make_registry_page(*records):
    """Build a registry JSON response from (id, town, province, region) records."""
    keys = ("_id", "Comune", "Provincia", "Regione")
    result = {"records": [dict(zip(keys, record)) for record in records]}
    return json.dumps({"success": True, "result": result})


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples, given a Spark DDL string or dataset table name."""
    columns = [
        column.split() for column in TABLE_SCHEMAS.get(schema, schema).split(",")
    ]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_returns_df(spark, returns, first=1):
    return make_df(spark, "town_returns", assign_return_ids(returns, first))


def append_file(data_dir, table, rows):
    """Add a Parquet file to a table atomically so a running stream never reads a partial file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(table_dir.iterdir())):04}.parquet"
    pq.write_table(make_arrow_table(table, rows), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)


def write_dataset(data_dir, **tables):
    """Write a dataset and return its path. Unspecified tables are written empty."""
    for table in TABLE_SCHEMAS:
        append_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def read_table_rows(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def expected_rows(query_name, data_dir, *extra_sql_dirs):
    """Run the query's reference SQL on a dataset in DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(load_expected_sql(query_name, *extra_sql_dirs))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows and columns match, ignoring row order and comparing floats approximately."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), (actual_row, expected_row)


def _row_sort_key(row):
    return [
        () if isinstance(value, float | None) else (value,) for value in row.values()
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    return actual == expected
