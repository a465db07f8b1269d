"""Publish the two gold reports. Stored tables do not preserve row order, so sorting is applied on read."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, lit

from cupel.reports.regions import region_risk
from cupel.reports.sales import sales_sort_order, top_sales
from cupel.session import run_concurrently
from cupel.sources.warehouse import Warehouse


def publish_region_risk(silver: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the regional risk report and return it sorted by average risk score, descending."""
    warehouse.region_risk.replace(region_risk(silver).drop("row_count"))
    return warehouse.region_risk.read().orderBy(desc_nulls_last("average_risk_score"))


def publish_top_sales(silver: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the top sales report and return it sorted by amount, descending."""
    warehouse.top_sales.replace(top_sales(silver))
    return warehouse.top_sales.read().orderBy(*sales_sort_order())


def refresh_gold(silver: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite both reports concurrently and return the published rows."""
    run_concurrently(
        warehouse.spark,
        lambda publish: publish(silver, warehouse),
        [publish_region_risk, publish_top_sales],
    )
    return read_published_reports(warehouse)


def read_published_reports(warehouse: Warehouse) -> DataFrame:
    """Return the union of both published reports, with the region or receiver as `subject`."""
    regions_df = warehouse.region_risk.read().withColumnRenamed("region", "subject")
    sales_df = warehouse.top_sales.read().withColumnRenamed(
        "address_receiver", "subject"
    )
    return regions_df.select(
        lit("region_risk_average").alias("report"), "*"
    ).unionByName(
        sales_df.select(lit("top_receiving_addresses_sales").alias("report"), "*"),
        allowMissingColumns=True,
    )
