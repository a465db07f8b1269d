"""Helpers for building test data and comparing results."""

import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cupel import schema
from cupel.session import create_small_df

EPOCH = datetime.fromtimestamp(0, UTC)
START = datetime(2024, 2, 1, tzinfo=UTC)

HEADER = "timestamp,sending_address,receiving_address,amount,transaction_type,location_region,risk_score"

_TEXT, _LONG = pa.string(), pa.int64()
_TABLES = {
    "raw_transactions": to_arrow_schema(schema.RAW_SCHEMA),
    "bronze_transactions": to_arrow_schema(schema.TRANSACTIONS_SCHEMA),
    "silver_transactions": to_arrow_schema(schema.TRANSACTIONS_SCHEMA),
    "quality_history": to_arrow_schema(schema.QUALITY_REPORT_SCHEMA),
    "landing_files": pa.schema(
        dict(
            file_id=_LONG,
            path=_TEXT,
            updated_at=pa.timestamp("us", "UTC"),
            header=_TEXT,
        )
    ),
    "landing_lines": pa.schema(dict(line_id=_LONG, file_id=_LONG, line_text=_TEXT)),
    "quality_rules": pa.schema(
        dict(
            rule_id=_LONG,
            tabela=_TEXT,
            coluna=_TEXT,
            regra=_TEXT,
            error_when=_TEXT,
            descricao_erro=_TEXT,
        )
    ).append(pa.field("critical", pa.bool_())),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def day(day_offset: float) -> datetime:
    return START + timedelta(days=day_offset)


def micros(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def batch(day_offset: float) -> int:
    """Return the ID of the batch uploaded on `day(day_offset)`."""
    return micros(day(day_offset))


def transaction(
    time=0,
    sender="s",
    receiver="r",
    amount=1,
    *,
    kind="sale",
    region="asia",
    score=10.0,
    category="low_risk",
    upload=1,
) -> tuple:
    """Build a bronze or silver row. `time` (seconds) and `upload` (days) are offsets from `START`."""
    event_time = None if time is None else at(time)
    decimal_amount = None if amount is None else Decimal(amount)
    details = (
        kind,
        region,
        "10.0",
        Decimal(3),
        Decimal(40),
        "focused",
        "new",
        score,
        category,
    )
    return (event_time, sender, receiver, decimal_amount, *details, day(upload))


def transactions(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, schema.TRANSACTIONS_SCHEMA)


def upload(
    landing_dir: Path, name: str, upload_day: float, *lines: str, header: str = HEADER
) -> None:
    """Write a CSV file to a landing folder and set its modification time to `day(upload_day)`."""
    file = landing_dir / name
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes("".join(f"{line}\n" for line in (header, *lines)).encode())
    os.utime(file, ns=(batch(upload_day) * 1000,) * 2)


def write_rows(
    file: Path, rows: Iterable[tuple], table: str = "silver_transactions"
) -> None:
    columns = _TABLES[table]
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns.names, row, strict=True)) for row in rows], columns
        ),
        file,
    )


def write_snapshot(folder: Path, **tables: list[tuple]) -> str:
    """Write a snapshot of the given rows, splitting each table into two files so that multiple tasks read it."""
    for name in _TABLES:
        for part in range(2):
            write_rows(
                folder / f"{name}.parquet/part-{part}.parquet",
                tables.get(name, [])[part::2],
                name,
            )
    return str(folder)


def run_sql(snapshot: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against a snapshot's tables and return the result."""
    with duckdb.connect() as connection:
        for name in _TABLES:
            path = Path(snapshot, f"{name}.parquet")
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def to_python_values(column: pa.ChunkedArray) -> list:
        if not pa.types.is_timestamp(column.type):
            return column.to_pylist()
        return [
            None if n is None else EPOCH + timedelta(microseconds=n)
            for n in column.cast(_LONG).to_pylist()
        ]

    return list(
        zip(
            *(to_python_values(table[name]) for name in columns or table.column_names),
            strict=True,
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding."""

    def sort_rows(data) -> list[tuple]:
        def sort_key(row: tuple) -> tuple:
            exact_values = [
                f"{v:.9f}" if isinstance(v, Decimal | int) else repr(v)
                for v in row
                if not isinstance(v, float)
            ]
            return exact_values, [
                f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
            ]

        return sorted(data if isinstance(data, list) else rows_of(data), key=sort_key)

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, abs_tol=1e-12) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
