"""SparkSession setup and utilities."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MICROSECOND_TIMESTAMPS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Pipeline runs and iterative jobs reuse more compiled stages than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_THREADS = 16

# (session ID, config key) -> values from active `settings` blocks, newest first, followed by the original value.
_overrides: dict[tuple[int, str], list[str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    app_name: str = "cupel", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. The master, memory and partition counts come from spark-submit or `options`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULTS, **(options or {})})
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Override Spark SQL settings inside a `with` block and restore them on exit.

    Blocks on different threads may overlap in any order: the original value is restored when the last one exits.
    """
    with _overrides_lock:
        for key, value in config.items():
            _overrides.setdefault((id(spark), key), [spark.conf.get(key, None)]).insert(
                0, value
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for key, value in config.items():
                value_stack = _overrides[id(spark), key]
                value_stack.remove(value)
                if value_stack[0] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value_stack[0])
                if len(value_stack) == 1:
                    del _overrides[id(spark), key]


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to independent items concurrently. Spark jobs inherit the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of metadata such as file listings or rule results; timestamps may be epoch microseconds.

    Using Arrow gives the optimiser the DataFrame's exact size and avoids starting a Python worker.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)
