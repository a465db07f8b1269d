"""Independent DuckDB SQL reference implementations of the report queries, run against a snapshot's tables."""

from cupel.functions.sql import utc_date
from cupel.layers.sql import (
    LATEST_RECORDS,
    select_after_watermark,
    bronze_to_silver,
    raw_to_bronze,
)
from cupel.schema import (
    AGE_BAND,
    AMOUNT,
    CATEGORY,
    RECEIVER,
    REGION,
    SCORE,
    BATCH_TIMESTAMP,
    TIME,
    TYPE,
)

RISK_AND_VOLUME = f"""
    count(*) AS row_count, count(*) FILTER ({CATEGORY} = 'high_risk') AS high_risk_rows,
    sum({AMOUNT}) AS total_amount, avg({SCORE}) AS average_risk_score"""

_STORED_AND_NEW_ROWS = f"""(
    SELECT *, false AS is_new FROM silver_transactions
    UNION ALL SELECT *, true FROM {bronze_to_silver(select_after_watermark("bronze_transactions", BATCH_TIMESTAMP, "silver_transactions"))})"""

_CUMULATIVE_ROWS = f"""
    (FROM (SELECT DISTINCT {BATCH_TIMESTAMP} AS as_of FROM silver_transactions) JOIN silver_transactions ON {BATCH_TIMESTAMP} <= as_of)"""


def region_figures(silver: str) -> str:
    return f"""
        SELECT {REGION} AS region, count(*) AS row_count, avg({SCORE}) AS average_risk_score
        FROM {silver} GROUP BY ALL"""


def _latest_sales_sql(silver: str, group_prefix: str = "") -> str:
    return f"""
        SELECT {group_prefix} {RECEIVER} AS address_receiver, {AMOUNT} AS value, {TIME} AS date_hour_transaction
        FROM {silver} WHERE {TYPE} = 'sale'
        QUALIFY row_number() OVER (PARTITION BY {group_prefix} {RECEIVER} ORDER BY {TIME} DESC, {AMOUNT} DESC) = 1"""


def _top_sales_sql(silver: str) -> str:
    return f"{_latest_sales_sql(silver)} ORDER BY value DESC, address_receiver LIMIT 3"


def _top_sales_per_group_sql(silver: str, group_column: str, alias: str) -> str:
    return f"""
        SELECT {group_column} AS {alias}, (row_number() OVER (PARTITION BY {group_column}
            ORDER BY value DESC, address_receiver))::INT AS place,
            address_receiver, value, date_hour_transaction
        FROM ({_latest_sales_sql(silver, f"{group_column},")}) QUALIFY place <= 3"""


def gold_reports_sql(silver: str) -> str:
    return f"""
        SELECT 'region_risk_average' AS report, region AS subject, average_risk_score FROM ({region_figures(silver)})
        UNION ALL BY NAME
        SELECT 'top_receiving_addresses_sales' AS report, * RENAME (address_receiver AS subject)
        FROM ({_top_sales_sql(silver)})"""


REGION_RISK = f"""
    SELECT region, average_risk_score FROM ({region_figures("silver_transactions")})
    ORDER BY average_risk_score DESC NULLS LAST"""

REGION_RISK_FROM_RAW = region_figures(
    bronze_to_silver(raw_to_bronze("raw_transactions"))
)

DUPLICATE_BIAS = f"""
    SELECT stored.*, once.row_count AS transactions, once.average_risk_score AS deduplicated_risk_score,
        stored.average_risk_score - once.average_risk_score AS bias
    FROM ({region_figures("silver_transactions")}) stored
    LEFT JOIN ({region_figures(f"({LATEST_RECORDS})")}) once ON once.region IS NOT DISTINCT FROM stored.region"""

LATEST_SALES = _latest_sales_sql("silver_transactions")

TOP_SALES = _top_sales_sql("silver_transactions")

TOP_SALES_BY_REGION = _top_sales_per_group_sql("silver_transactions", REGION, "region")

TOP_SALES_BY_BATCH = _top_sales_per_group_sql(_CUMULATIVE_ROWS, "as_of", "as_of")

GOLD_REPORTS = gold_reports_sql("silver_transactions")

UPDATED_REGION_RISK = f"""
    SELECT {REGION} AS region, count(*) AS row_count, count(*) FILTER (is_new) AS new_rows,
        count({SCORE}) AS scored_rows,
        avg({SCORE}) AS average_risk_score
    FROM {_STORED_AND_NEW_ROWS} GROUP BY ALL"""

UPDATED_LATEST_SALES = f"""
    SELECT {RECEIVER} AS address_receiver, {AMOUNT} AS value, {TIME} AS date_hour_transaction, CASE
        WHEN NOT is_new THEN 'kept' WHEN bool_and(is_new) OVER (PARTITION BY {RECEIVER}) THEN 'inserted'
        ELSE 'updated' END AS outcome
    FROM {_STORED_AND_NEW_ROWS} WHERE {TYPE} = 'sale'
    QUALIFY row_number() OVER (PARTITION BY {RECEIVER} ORDER BY {TIME} DESC, {AMOUNT} DESC, is_new) = 1"""

REGION_RISK_BY_BATCH = f"""
    SELECT as_of, {REGION} AS region, count(*) AS row_count, avg({SCORE}) AS average_risk_score
    FROM {_CUMULATIVE_ROWS} GROUP BY ALL"""

DAILY_REGION_RISK = f"""
    WITH dated AS (
        SELECT {REGION} AS region, {utc_date(TIME)} AS transaction_date, {AMOUNT}, {SCORE},
            avg({SCORE}) OVER (PARTITION BY region ORDER BY transaction_date RANGE INTERVAL 6 DAYS PRECEDING) AS weekly
        FROM silver_transactions
    )
    SELECT region, transaction_date, count(*) AS row_count, sum({AMOUNT}) AS total_amount,
        avg({SCORE}) AS average_risk_score, max(weekly) AS average_risk_7d
    FROM dated GROUP BY ALL"""

SEGMENT_TOTALS = f"""
    SELECT grouping({REGION}) = 0 AS by_region, grouping({TYPE}) = 0 AS by_type, grouping({AGE_BAND}) = 0 AS by_age,
        {REGION}, {TYPE}, {AGE_BAND}, {RISK_AND_VOLUME}
    FROM silver_transactions GROUP BY CUBE ({REGION}, {TYPE}, {AGE_BAND}) HAVING count(*) > 0"""

HEAVY_HITTER_RECEIVERS = f"""
    SELECT {RECEIVER} AS address_receiver, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM silver_transactions GROUP BY {RECEIVER} QUALIFY 200 * estimated_rows >= total_rows"""
