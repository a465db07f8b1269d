"""DuckDB reference queries that independently compute the expected pipeline results from a snapshot's tables."""

from cupel.functions.sql import normalize_text
from cupel.intake.sql import LANDING_ROWS, NEXT_UPLOAD
from cupel.layers.sql import (
    select_after_watermark,
    bronze_to_silver,
    select_latest_batch,
    raw_to_bronze,
    select_missing_from_silver,
)
from cupel.plans.queries import ERASED_ADDRESSES
from cupel.quality.sql import RULES_BY_BATCH, audit_sql
from cupel.reports.sql import gold_reports_sql
from cupel.schema import RAW_BATCH_TIMESTAMP, RECEIVER, SENDER, BATCH_TIMESTAMP

RAW_AFTER_LOAD = f"(FROM raw_transactions UNION ALL FROM ({NEXT_UPLOAD}))"

AUDIT_METRICS_AFTER_DAILY_RUN = f"""
    WITH promoted AS (FROM {raw_to_bronze(select_after_watermark(select_latest_batch(RAW_AFTER_LOAD, RAW_BATCH_TIMESTAMP), RAW_BATCH_TIMESTAMP, "bronze_transactions"))}),
    all_bronze AS (FROM bronze_transactions UNION ALL FROM promoted),
    all_silver AS (FROM silver_transactions UNION ALL FROM {bronze_to_silver(select_missing_from_silver("promoted"))})
    SELECT * FROM ({audit_sql("all_bronze", "all_silver")}) WHERE EXISTS (FROM promoted)"""

SILVER_AFTER_UNGATED_RUN = f"""
    SELECT * FROM {bronze_to_silver(raw_to_bronze(select_latest_batch(RAW_AFTER_LOAD, RAW_BATCH_TIMESTAMP), lenient=True), lenient=True)}"""

SILVER_FROM_LANDING = (
    f"SELECT * FROM {bronze_to_silver(raw_to_bronze(f'({LANDING_ROWS})'))}"
)

GOLD_FROM_LANDING = (
    f"WITH rebuilt AS ({SILVER_FROM_LANDING}) {gold_reports_sql('rebuilt')}"
)

WITHDRAWN_BATCHES = f"""
    WITH judged AS (
        SELECT {BATCH_TIMESTAMP}, count(*) FILTER (critical AND status = 'FAIL') AS failed_rules, failed_rules > 0 AS withdrawn,
            max(if(tabela = 'bronze', qtd_registros, 0)) AS bronze,
            max(if(tabela = 'silver', qtd_registros, 0)) AS silver
        FROM ({RULES_BY_BATCH}) GROUP BY {BATCH_TIMESTAMP})
    SELECT {BATCH_TIMESTAMP}, failed_rules, withdrawn,
        if(withdrawn, 0, bronze) AS bronze_rows, if(withdrawn, 0, silver) AS silver_rows,
        bronze - bronze_rows AS quarantined_bronze_rows, silver - silver_rows AS quarantined_silver_rows
    FROM judged"""


def _erasure_counts_sql(layer: str, batch_col: str, *address_cols: str) -> str:
    predicate = " OR ".join(
        f"{normalize_text(address_col)} IN {ERASED_ADDRESSES}"
        for address_col in address_cols
    )
    return f"""
        SELECT '{layer}' AS layer, {batch_col} AS batch_stamp, count(*) AS rows_before,
            count(*) FILTER ({predicate}) AS rows_erased, rows_before - rows_erased AS rows_after
        FROM {layer}_transactions GROUP BY {batch_col}"""


ERASED_ROW_COUNTS = f"""
    {_erasure_counts_sql("raw", RAW_BATCH_TIMESTAMP, "sending_address", "receiving_address")}
    UNION ALL {_erasure_counts_sql("bronze", BATCH_TIMESTAMP, SENDER, RECEIVER)} UNION ALL {_erasure_counts_sql("silver", BATCH_TIMESTAMP, SENDER, RECEIVER)}"""
