"""Independent DuckDB SQL reference implementations of the fraud review queries, run against a snapshot's tables."""

from cupel.layers.sql import KEY_COLUMNS
from cupel.schema import AMOUNT, RECEIVER, SCORE, SENDER, TIME, TYPE

_TRANSACTIONS = f"(SELECT {KEY_COLUMNS}, max({AMOUNT}) AS {AMOUNT} FROM silver_transactions GROUP BY ALL)"

ADDRESS_PROFILES = f"""
    WITH sides AS (
        SELECT {SENDER} AS address, {RECEIVER} AS partner, true AS sends, * FROM silver_transactions
        UNION ALL SELECT {RECEIVER}, {SENDER}, false, * FROM silver_transactions
    )
    SELECT address, count(*) FILTER (sends) AS sent_rows, coalesce(sum({AMOUNT}) FILTER (sends), 0) AS sent_amount,
        count(*) FILTER (NOT sends) AS received_rows, coalesce(sum({AMOUNT}) FILTER (NOT sends), 0) AS received_amount,
        count(DISTINCT partner) FILTER (partner <> address) AS partners, min({TIME}) AS first_seen,
            max({TIME}) AS last_seen,
        avg({SCORE}) FILTER (sends) AS average_sent_risk
    FROM sides GROUP BY address"""

BURSTS = f"""
    SELECT DISTINCT {SENDER}, {TIME}, count(*) OVER recent AS recent_transactions,
        sum({AMOUNT}) OVER recent AS recent_amount
    FROM {_TRANSACTIONS}
    WINDOW recent AS (PARTITION BY {SENDER} ORDER BY epoch_us({TIME}) RANGE 600000000 PRECEDING)
    QUALIFY recent_transactions >= 5"""

AMOUNT_OUTLIERS = f"""
    WITH senders AS (
        SELECT {SENDER}, list({AMOUNT} ORDER BY {AMOUNT})[(count(*) + 1) // 2] AS sender_median,
            count(*) AS sender_transactions
        FROM {_TRANSACTIONS} GROUP BY {SENDER}
    )
    SELECT * FROM {_TRANSACTIONS} JOIN senders USING ({SENDER})
    WHERE sender_transactions >= 10 AND sender_median > 0 AND {AMOUNT} > 10 * sender_median"""

PASS_THROUGHS = f"""
    WITH transfers AS (
        SELECT DISTINCT {KEY_COLUMNS}, {AMOUNT} FROM silver_transactions
        WHERE {TYPE} = 'transfer' AND {SENDER} <> {RECEIVER}
    ), matched AS (
        SELECT o.{SENDER} AS address, i.{SENDER} AS source_address, i.{TIME} AS in_time, i.{AMOUNT} AS in_amount,
            o.{RECEIVER} AS target_address, o.{TIME} AS out_time, o.{AMOUNT} AS out_amount
        FROM transfers o JOIN transfers i
            ON i.{RECEIVER} = o.{SENDER} AND epoch_us(o.{TIME}) - epoch_us(i.{TIME}) BETWEEN 1 AND 3600000000
        QUALIFY row_number() OVER (
            PARTITION BY address, target_address, out_time, out_amount
            ORDER BY in_time DESC, in_amount DESC, source_address
        ) = 1
    )
    SELECT * FROM matched WHERE in_amount > 0 AND 5 * out_amount BETWEEN 4 * in_amount AND 5 * in_amount"""
