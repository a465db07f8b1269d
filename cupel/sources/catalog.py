"""Register warehouse tables in the Spark catalog for SQL access."""

from cupel.sources.tables import BatchTable, OverwriteTable
from cupel.sources.warehouse import Warehouse


def register(warehouse: Warehouse, database: str) -> list[str]:
    """Create `database` and its external tables if missing, and point them at the latest committed data.

    Returns the qualified table names. Run after each load; partially written batches are never exposed.
    """
    spark = warehouse.spark
    tables: dict[str, BatchTable | OverwriteTable] = {
        **warehouse.layers,
        "region_risk_average": warehouse.region_risk,
        "top_receiving_addresses_sales": warehouse.top_sales,
    }
    namespace = "`" + database.replace("`", "``") + "`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    for name, table in tables.items():
        qualified_name, columns_ddl = f"{namespace}.{name}", table.schema.toDDL()
        create_sql = (
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({columns_ddl}) USING parquet"
        )
        table.create()
        data_dirs = {
            partition_id: table.location / data_dir
            for partition_id, data_dir in table.current().items()
        }
        if isinstance(table, BatchTable):
            spark.sql(
                f"{create_sql} PARTITIONED BY (batch_id BIGINT) LOCATION {_sql_literal(table.location.path)}"
            )
            registered_ids = {
                int(spec.partition("=")[2])
                for (spec,) in spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()
            }
            for batch_id in registered_ids.difference(data_dirs):
                # The table is external, so dropping a partition removes its metadata but not its files.
                spark.sql(
                    f"ALTER TABLE {qualified_name} DROP PARTITION (batch_id = {batch_id})"
                )
            for batch_id, data_dir in data_dirs.items():
                clause = (
                    "PARTITION (batch_id = {}) SET"
                    if batch_id in registered_ids
                    else "ADD PARTITION (batch_id = {})"
                )
                spark.sql(
                    f"ALTER TABLE {qualified_name} {clause.format(batch_id)} LOCATION {_sql_literal(data_dir.path)}"
                )
        else:
            data_dir = data_dirs.get(0, table.location / "unpublished")
            data_dir.make_folder()
            spark.sql(f"{create_sql} LOCATION {_sql_literal(data_dir.pattern)}")
            spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {_sql_literal(data_dir.pattern)}"
            )
        spark.catalog.refreshTable(qualified_name)
    return [f"{database}.{name}" for name in tables]


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
