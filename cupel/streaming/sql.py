"""Independent DuckDB reference queries for the streaming jobs' expected output once all rows have arrived."""

from cupel.functions.sql import floor_divide
from cupel.quality.sql import AUDIT_METRICS
from cupel.reports.sql import RISK_AND_VOLUME, region_figures
from cupel.schema import AMOUNT, REGION, SENDER, TIME

REGION_METRICS = region_figures("silver_transactions")

SILVER_RULE_COUNTS = f"""
    SELECT coluna, regra, qtd_registros, qtd_erros, status FROM ({AUDIT_METRICS}) WHERE tabela = 'silver'"""

HOURLY_RISK = f"""
    SELECT make_timestamptz({floor_divide(f"epoch_us({TIME})", 3_600_000_000)} * 3600000000) AS hour_start,
        {REGION} AS region, {RISK_AND_VOLUME}
    FROM silver_transactions GROUP BY ALL"""

SENDER_SESSIONS = f"""
    WITH gaps AS (
        SELECT *, epoch_us({TIME}) - lag(epoch_us({TIME})) OVER (PARTITION BY {SENDER} ORDER BY {TIME}) AS gap
        FROM silver_transactions
    ), numbered AS (
        SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY {SENDER} ORDER BY {TIME}) AS number FROM gaps
    )
    SELECT {SENDER}, min({TIME}) AS session_start, max({TIME}) AS session_end, count(*) AS row_count,
        sum({AMOUNT}) AS total_amount
    FROM numbered GROUP BY {SENDER}, number"""

REGION_SWITCHES = f"""
    WITH sightings AS (SELECT DISTINCT {SENDER}, {TIME}, {REGION} FROM silver_transactions
        WHERE {REGION} NOT IN ('0', '', 'nan'))
    SELECT * FROM sightings later WHERE EXISTS (
        FROM sightings earlier
        WHERE earlier.{SENDER} = later.{SENDER} AND earlier.{REGION} <> later.{REGION}
            AND epoch_us(later.{TIME}) - epoch_us(earlier.{TIME}) BETWEEN 0 AND 600000000
    )"""
