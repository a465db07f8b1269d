"""Independent DuckDB SQL reference implementations of the layer queries, run against a snapshot's tables."""

from cupel.functions.sql import (
    parse_datetime_micros,
    parse_epoch_number,
    floor_divide,
    instant,
    parse_integer,
    normalize_text,
    number,
    strip,
)
from cupel.schema import (
    AGE_BAND,
    AMOUNT,
    CATEGORY,
    DURATION,
    LOGINS,
    PATTERN,
    PREFIX,
    RAW_BATCH_TIMESTAMP,
    RECEIVER,
    REGION,
    SCORE,
    SENDER,
    BATCH_TIMESTAMP,
    TIME,
    TYPE,
)

KEY_COLUMNS = f"{TIME}, {SENDER}, {RECEIVER}"
TEXT_COLUMNS = (SENDER, RECEIVER, TYPE, REGION, PREFIX, PATTERN, AGE_BAND, CATEGORY)
DETAIL_COLUMNS = (
    TYPE,
    REGION,
    PREFIX,
    LOGINS,
    DURATION,
    PATTERN,
    AGE_BAND,
    SCORE,
    CATEGORY,
)
IS_VALID = f"{TIME} IS NOT NULL AND {SENDER} IS NOT NULL AND {RECEIVER} IS NOT NULL AND {AMOUNT} >= 0"

_DEDUP_ORDER = ", ".join(
    [f"{AMOUNT} DESC NULLS LAST", *(f"{name} NULLS LAST" for name in DETAIL_COLUMNS)]
)
_BATCH_ROW_NUMBER = f"row_number() OVER (PARTITION BY {BATCH_TIMESTAMP}, {KEY_COLUMNS} ORDER BY {_DEDUP_ORDER})"
_GLOBAL_ROW_NUMBER = f"row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY {BATCH_TIMESTAMP} DESC, {_DEDUP_ORDER})"


def raw_to_bronze(raw: str, *, lenient: bool = False) -> str:
    """Build a subquery that converts the relation `raw` to bronze rows."""
    if lenient:
        measure_type = "DOUBLE"
        region_expr = "location_region"
        micros_expr = f"floor({number('timestamp', 'DECIMAL(28,12)')} * 1000000)"
    else:
        measure_type = "DECIMAL(38,9)"
        region_expr = f"CASE WHEN {strip('location_region')} NOT IN ('0', '') THEN location_region END"
        micros_expr = f"{parse_integer('timestamp')}::HUGEINT * 1000000"
    return f"""(
        SELECT {instant(micros_expr)} AS {TIME}, sending_address AS {SENDER}, receiving_address AS {RECEIVER},
            {number("amount", measure_type)} AS {AMOUNT}, transaction_type AS {TYPE}, {region_expr} AS {REGION},
            ip_prefix AS {PREFIX}, {number("login_frequency", measure_type)} AS {LOGINS},
            {number("session_duration", measure_type)} AS {DURATION}, purchase_pattern AS {PATTERN}, age_group AS {AGE_BAND},
            {number("risk_score", "DOUBLE")} AS {SCORE}, anomaly AS {CATEGORY}, {RAW_BATCH_TIMESTAMP} AS {BATCH_TIMESTAMP}
        FROM {raw})"""


def filter_and_normalize(bronze: str, *, lenient: bool = False) -> str:
    """Build a subquery that selects the valid rows of the relation `bronze` and normalizes their text as in silver."""
    text_exprs = {name: normalize_text(name) for name in TEXT_COLUMNS}
    text_exprs[REGION] = (
        normalize_text(f"nullif({REGION}, '0')")
        if lenient
        else f"nullif(nullif({text_exprs[REGION]}, '0'), '')"
    )
    replacements = ", ".join(f"{expr} AS {name}" for name, expr in text_exprs.items())
    return f"(SELECT * REPLACE ({replacements}) FROM {bronze} WHERE {IS_VALID})"


def bronze_to_silver(bronze: str, *, lenient: bool = False) -> str:
    """Build a subquery that converts the relation `bronze` to silver rows."""
    return filter_and_normalize(
        f"(SELECT * FROM {bronze} QUALIFY {_BATCH_ROW_NUMBER} = 1)", lenient=lenient
    )


def select_latest_batch(relation: str, batch_col: str) -> str:
    return f"(SELECT * FROM {relation} QUALIFY {batch_col} = max({batch_col}) OVER ())"


def select_after_watermark(relation: str, batch_col: str, target_table: str) -> str:
    return f"(SELECT * FROM {relation} WHERE coalesce({batch_col} > (SELECT max({BATCH_TIMESTAMP}) FROM {target_table}), true))"


def select_missing_from_silver(relation: str) -> str:
    return f"(SELECT * FROM {relation} WHERE {BATCH_TIMESTAMP} NOT IN (SELECT {BATCH_TIMESTAMP} FROM silver_transactions))"


def _build_backlog_query(layer: str, upstream_table: str, batch_col: str) -> str:
    return f"""
        SELECT '{layer}' AS layer, (SELECT max({batch_col}) FROM {upstream_table}) AS upstream_mark,
            (SELECT max({BATCH_TIMESTAMP}) FROM {layer}_transactions) AS layer_mark,
            count(*) > 0 AS has_new_batch, count(DISTINCT {batch_col}) AS waiting_batches, count(*) AS waiting_rows
        FROM {select_after_watermark(upstream_table, batch_col, f"{layer}_transactions")}"""


LATEST_BATCH_TYPED = f"SELECT * FROM {raw_to_bronze(select_latest_batch('raw_transactions', RAW_BATCH_TIMESTAMP))}"

LATEST_BATCH_TYPED_AS_FLOATS = f"SELECT * FROM {raw_to_bronze(select_latest_batch('raw_transactions', RAW_BATCH_TIMESTAMP), lenient=True)}"

PENDING_BATCHES_TYPED = f"SELECT * FROM {raw_to_bronze(select_after_watermark('raw_transactions', RAW_BATCH_TIMESTAMP, 'bronze_transactions'))}"

LATEST_BATCH_CLEANED = f"SELECT * FROM {bronze_to_silver(select_latest_batch('bronze_transactions', BATCH_TIMESTAMP))}"

LATEST_BATCH_CLEANED_LENIENTLY = f"SELECT * FROM {bronze_to_silver(select_latest_batch('bronze_transactions', BATCH_TIMESTAMP), lenient=True)}"

MISSING_BATCHES_CLEANED = f"SELECT * FROM {bronze_to_silver(select_missing_from_silver('bronze_transactions'))}"

BACKLOG = f"""
    {_build_backlog_query('bronze', 'raw_transactions', RAW_BATCH_TIMESTAMP)} UNION ALL {_build_backlog_query('silver', 'bronze_transactions', BATCH_TIMESTAMP)}"""

REPLACED_BATCHES = f"""
    WITH afterwards AS (
        FROM {bronze_to_silver("bronze_transactions")}
        UNION ALL FROM silver_transactions ANTI JOIN bronze_transactions USING ({BATCH_TIMESTAMP})
    )
    SELECT {BATCH_TIMESTAMP},
        CASE WHEN {BATCH_TIMESTAMP} NOT IN (SELECT {BATCH_TIMESTAMP} FROM bronze_transactions) THEN 'kept'
            WHEN {BATCH_TIMESTAMP} IN (SELECT {BATCH_TIMESTAMP} FROM silver_transactions) THEN 'replaced' ELSE 'added' END AS action,
        (SELECT count(*) FROM silver_transactions s WHERE s.{BATCH_TIMESTAMP} = b.{BATCH_TIMESTAMP}) AS rows_before,
        (SELECT count(*) FROM afterwards a WHERE a.{BATCH_TIMESTAMP} = b.{BATCH_TIMESTAMP}) AS rows_after,
        (SELECT coalesce(sum({AMOUNT}), 0) FROM afterwards a WHERE a.{BATCH_TIMESTAMP} = b.{BATCH_TIMESTAMP}) AS amount_after
    FROM (SELECT {BATCH_TIMESTAMP} FROM bronze_transactions UNION SELECT {BATCH_TIMESTAMP} FROM silver_transactions) b"""

REJECTED_ROWS = f"""
    SELECT *, CASE
        WHEN {_BATCH_ROW_NUMBER} > 1 THEN 'duplicate' WHEN {TIME} IS NULL THEN 'null_time'
        WHEN {SENDER} IS NULL THEN 'null_sender' WHEN {RECEIVER} IS NULL THEN 'null_receiver'
        WHEN {AMOUNT} IS NULL THEN 'null_amount' WHEN {AMOUNT} < 0 THEN 'negative_amount' END AS reason
    FROM bronze_transactions QUALIFY reason IS NOT NULL"""

LATEST_RECORDS = f"""
    SELECT *, count(*) OVER (PARTITION BY {KEY_COLUMNS}) AS copies FROM silver_transactions
    QUALIFY {_GLOBAL_ROW_NUMBER} = 1"""

CURRENT_TRANSACTIONS = f"""
    WITH candidates AS (
        SELECT *, false AS is_new FROM silver_transactions QUALIFY {_GLOBAL_ROW_NUMBER} = 1
        UNION ALL
        SELECT *, true FROM {bronze_to_silver("bronze_transactions")} QUALIFY {_GLOBAL_ROW_NUMBER} = 1
    )
    SELECT * EXCLUDE (is_new), CASE
        WHEN NOT is_new THEN 'kept' WHEN count(*) OVER (PARTITION BY {KEY_COLUMNS}) = 1 THEN 'inserted'
        ELSE 'updated' END AS outcome
    FROM candidates QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY {BATCH_TIMESTAMP} DESC, is_new) = 1"""

_WHOLE_EPOCH = f"floor({parse_epoch_number('bare')})::HUGEINT"
_EPOCH_CANDIDATES = [
    floor_divide(parse_datetime_micros("bare"), 10**6),
    *(floor_divide(_WHOLE_EPOCH, 1000**n) for n in range(4)),
]

RECOVERED_TRANSACTIONS = f"""
    WITH unreadable AS (
        SELECT *, row_number() OVER () AS line, {strip("timestamp")} AS bare FROM raw_transactions
        WHERE {instant(f"{parse_integer('timestamp')}::HUGEINT * 1000000")} IS NULL
    ), readings AS (
        SELECT *, unnest([{", ".join(_EPOCH_CANDIDATES)}]) AS seconds FROM unreadable
    ), repaired AS (
        SELECT * REPLACE (seconds::TEXT AS timestamp) FROM readings WHERE {instant("seconds * 1000000")} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY line ORDER BY abs(epoch({RAW_BATCH_TIMESTAMP}) - seconds), seconds) = 1
    )
    SELECT * FROM {bronze_to_silver(raw_to_bronze("repaired"))} ANTI JOIN {bronze_to_silver(raw_to_bronze("raw_transactions"))} USING ({KEY_COLUMNS})"""
