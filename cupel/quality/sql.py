"""Independent DuckDB SQL reference implementations of the quality queries over a snapshot's tables."""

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
from cupel.layers.sql import (
    DETAIL_COLUMNS,
    IS_VALID,
    KEY_COLUMNS,
    TEXT_COLUMNS,
    bronze_to_silver,
    raw_to_bronze,
)
from cupel.schema import (
    AMOUNT,
    KEY,
    RAW_BATCH_TIMESTAMP,
    RECEIVER,
    REGION,
    SCORE,
    SENDER,
    BATCH_TIMESTAMP,
    TIME,
)

_RULES = (
    ("bronze", TIME, "not_null", True, f"{TIME} IS NULL"),
    ("bronze", AMOUNT, "not_null", True, f"{AMOUNT} IS NULL"),
    ("bronze", RECEIVER, "not_null", False, f"{RECEIVER} IS NULL"),
    *(("silver", name, "not_null", True, f"{name} IS NULL") for name in (*KEY, SCORE)),
    (
        "silver",
        AMOUNT,
        "non_negative_and_not_null",
        True,
        f"coalesce({AMOUNT}, -1) < 0",
    ),
    (
        "silver",
        REGION,
        "valid_region",
        False,
        f"coalesce({REGION}, '') IN ('0', '', 'nan')",
    ),
)

_METRICS = """
    count(*) AS qtd_registros, count(*) FILTER (broken) AS qtd_erros, 100 * qtd_erros / qtd_registros AS error_percent,
    CASE WHEN 100 * qtd_erros <= if(critical, 1, 5) * qtd_registros THEN 'PASS' ELSE 'FAIL' END AS status"""


def _checks_sql(
    bronze: str = "bronze_transactions", silver: str = "silver_transactions"
) -> str:
    tables = {"bronze": bronze, "silver": silver}
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS tabela, '{column}' AS coluna, '{name}' AS regra, {critical} AS critical, *,
            {error_when} AS broken
        FROM {tables[table]}"""
        for table, column, name, critical, error_when in _RULES
    )


def audit_sql(bronze: str, silver: str) -> str:
    """Build the built-in rules' report query for two relations, omitting the run timestamp and error messages."""
    return f"""
        SELECT tabela, coluna, regra, qtd_registros, qtd_erros, round_even(error_percent, 2) AS percentual_erro,
            round_even(100 - error_percent, 2) AS percentual_conformidade, status
        FROM (SELECT tabela, coluna, regra, {_METRICS} FROM ({_checks_sql(bronze, silver)})
            GROUP BY tabela, coluna, regra, critical)"""


def _batch_status_sql(upstream_col: str, expected_col: str, layer: str) -> str:
    return f"""CASE
        WHEN {upstream_col} = 0 THEN 'no_source' WHEN {layer}_rows = {expected_col} THEN 'complete'
        WHEN {layer}_rows > 0 THEN 'mismatch'
        WHEN batch_stamp <= (SELECT max({BATCH_TIMESTAMP}) FROM {layer}_transactions) THEN 'skipped' ELSE 'waiting' END"""


AUDIT_METRICS = audit_sql("bronze_transactions", "silver_transactions")

RULES_BY_BATCH = f"""
    SELECT {BATCH_TIMESTAMP}, tabela, coluna, regra, critical, {_METRICS}
    FROM ({_checks_sql()}) GROUP BY {BATCH_TIMESTAMP}, tabela, coluna, regra, critical"""

VIOLATING_ROWS = f"SELECT * EXCLUDE (broken) FROM ({_checks_sql()}) WHERE broken"

CHANGE_SINCE_LAST_AUDIT = f"""
    WITH fresh AS (SELECT tabela, coluna, regra, {_METRICS} FROM ({_checks_sql()})
        GROUP BY tabela, coluna, regra, critical),
    runs AS (
        SELECT *,
            bool_and(status = 'FAIL') OVER (PARTITION BY tabela, coluna, regra ORDER BY data_execucao DESC) AS unbroken
        FROM (SELECT DISTINCT * FROM quality_history)
    )
    SELECT tabela, coluna, regra, fresh.status, error_percent, max(data_execucao) AS previous_run,
        arg_max(runs.status, data_execucao) AS previous_status,
        arg_max(percentual_erro, data_execucao) AS previous_error_percent,
        if(fresh.status = 'PASS', 0, 1 + count(*) FILTER (unbroken)) AS failing_runs
    FROM fresh LEFT JOIN runs USING (tabela, coluna, regra)
    GROUP BY tabela, coluna, regra, fresh.status, error_percent"""

BATCH_VERDICTS = f"""
    WITH clean AS (FROM {bronze_to_silver("bronze_transactions")}), counts AS (
        SELECT {BATCH_TIMESTAMP}, count(*) AS bronze_rows,
            (SELECT count(*) FROM clean WHERE clean.{BATCH_TIMESTAMP} = b.{BATCH_TIMESTAMP}) AS clean_rows,
            count(*) - count({TIME}) AS null_times, count(*) - count({AMOUNT}) AS null_amounts,
            (SELECT count(*) FROM clean WHERE clean.{BATCH_TIMESTAMP} = b.{BATCH_TIMESTAMP} AND clean.{SCORE} IS NULL) AS null_scores
        FROM bronze_transactions b GROUP BY {BATCH_TIMESTAMP}
    )
    SELECT *, 100 * greatest(null_times, null_amounts) <= bronze_rows AND 100 * null_scores <= clean_rows AS published
    FROM counts"""

CLEANING_COUNTS = f"""
    WITH keyed AS (
        SELECT {BATCH_TIMESTAMP}, {KEY_COLUMNS}, max({AMOUNT}) AS {AMOUNT}, count(*) AS copies FROM bronze_transactions
        GROUP BY ALL
    ), judged AS (
        SELECT *, {TIME} IS NULL OR {SENDER} IS NULL OR {RECEIVER} IS NULL OR {AMOUNT} IS NULL AS has_null FROM keyed
    )
    SELECT {BATCH_TIMESTAMP}, sum(copies)::BIGINT AS bronze_rows, bronze_rows - count(*) AS duplicates_removed,
        count(*) FILTER (has_null) AS null_rejects, count(*) FILTER (NOT has_null AND {AMOUNT} < 0) AS negative_rejects,
        count(*) FILTER ({IS_VALID}) AS silver_rows,
        silver_rows - count(DISTINCT ({TIME}, {normalize_text(SENDER)}, {normalize_text(RECEIVER)})) FILTER ({IS_VALID})
            AS repeats_after_cleaning
    FROM judged GROUP BY {BATCH_TIMESTAMP}"""

BATCH_RECONCILIATION = f"""
    WITH stamps AS (
        SELECT {RAW_BATCH_TIMESTAMP} AS batch_stamp, 'raw' AS place FROM raw_transactions
        UNION ALL SELECT {BATCH_TIMESTAMP}, 'bronze' FROM bronze_transactions
        UNION ALL SELECT {BATCH_TIMESTAMP}, 'expected' FROM {bronze_to_silver("bronze_transactions")}
        UNION ALL SELECT {BATCH_TIMESTAMP}, 'silver' FROM silver_transactions
    ), counts AS (
        SELECT batch_stamp, count(*) FILTER (place = 'raw') AS raw_rows,
            count(*) FILTER (place = 'bronze') AS bronze_rows,
            count(*) FILTER (place = 'expected') AS expected_silver_rows,
                count(*) FILTER (place = 'silver') AS silver_rows
        FROM stamps GROUP BY ALL
    )
    SELECT *, {_batch_status_sql("raw_rows", "raw_rows", "bronze")} AS bronze_state,
        {_batch_status_sql("bronze_rows", "expected_silver_rows", "silver")} AS silver_state
    FROM counts"""

LOADER_DIFFERENCES = f"""
    SELECT {BATCH_TIMESTAMP}, {KEY_COLUMNS}, {REGION}, count(*) FILTER (way = 1) AS first_rows,
        count(*) FILTER (way = 2) AS second_rows
    FROM (
        SELECT *, 1 AS way FROM {bronze_to_silver(raw_to_bronze("raw_transactions"))}
        UNION ALL SELECT *, 2 FROM {bronze_to_silver(raw_to_bronze("raw_transactions", lenient=True), lenient=True)}
    )
    GROUP BY ALL HAVING first_rows <> second_rows"""

DUPLICATE_TRANSACTIONS = f"""
    SELECT {KEY_COLUMNS}, count(*) AS copies, count(DISTINCT {BATCH_TIMESTAMP}) AS batches, min({BATCH_TIMESTAMP}) AS first_stamp,
        max({BATCH_TIMESTAMP}) AS last_stamp, min({AMOUNT}) AS min_amount, max({AMOUNT}) AS max_amount,
        count(DISTINCT ({AMOUNT}, {", ".join(DETAIL_COLUMNS)})) > 1 AS conflicting
    FROM silver_transactions GROUP BY ALL HAVING copies > 1"""

_CAST_EXPRESSIONS = {
    "timestamp": instant(f"{parse_integer('timestamp')}::HUGEINT * 1000000"),
    **{
        name: number(name, "DECIMAL(38,9)")
        for name in ("amount", "login_frequency", "session_duration")
    },
    "risk_score": number("risk_score", "DOUBLE"),
}

_TYPED_VALUES = " UNION ALL ".join(
    f"""SELECT {RAW_BATCH_TIMESTAMP}, '{name}' AS column_name, {name} AS sent, {name} IS NOT NULL AND {cast_expr} IS NULL AS failed
    FROM raw_transactions"""
    for name, cast_expr in _CAST_EXPRESSIONS.items()
)

CAST_FAILURES = f"""
    SELECT {RAW_BATCH_TIMESTAMP}, column_name, count(*) AS row_count, count(*) - count(sent) AS null_count,
        count(*) FILTER (failed) AS failed_count,
            first(sent ORDER BY uses DESC, sent) FILTER (failed) AS commonest_failure
    FROM (SELECT *, count(*) OVER (PARTITION BY {RAW_BATCH_TIMESTAMP}, column_name, sent) AS uses FROM ({_TYPED_VALUES}))
    GROUP BY ALL"""

TIMESTAMP_FORMATS = f"""
    WITH texts AS (
        SELECT timestamp AS time_text, {strip("timestamp")} AS bare, count(*) AS row_count
        FROM raw_transactions GROUP BY ALL
    ), counted AS (
        SELECT *, {parse_epoch_number("bare")} AS ticks,
            CASE WHEN ticks IS NULL THEN 'text' WHEN ticks > 100000000000 THEN 'nanoseconds' ELSE 'seconds' END AS kind,
            CASE kind
                WHEN 'seconds' THEN floor(try_cast(ticks AS DECIMAL(24,9)) * 1000000)::HUGEINT
                WHEN 'nanoseconds' THEN floor(ticks)::HUGEINT // 1000
                ELSE {parse_datetime_micros("bare")} END AS micros
        FROM texts
    )
    SELECT time_text, CASE WHEN bare IS NULL THEN 'missing' WHEN instant IS NULL THEN 'invalid' ELSE kind END AS form,
        instant, row_count
    FROM (SELECT *, {instant("micros")} AS instant FROM counted)"""

COLUMN_STATISTICS = " UNION ALL ".join(
    f"""SELECT {BATCH_TIMESTAMP}, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count,
            max({f"length({name})" if name in TEXT_COLUMNS else "NULL"})::INT AS max_length
    FROM bronze_transactions GROUP BY {BATCH_TIMESTAMP}"""
    for name in (*KEY, AMOUNT, *DETAIL_COLUMNS)
)

SPELLING_VARIANTS = f"""
    WITH spelled AS (
        SELECT column_name, spelling, count(*) AS uses
        FROM (UNPIVOT bronze_transactions ON {", ".join(TEXT_COLUMNS)} INTO NAME column_name VALUE spelling)
        GROUP BY ALL
    )
    SELECT column_name, {normalize_text("spelling")} AS clean_value, count(*) AS spellings, sum(uses)::BIGINT AS row_count,
        first(spelling ORDER BY uses DESC, spelling) AS commonest_spelling
    FROM spelled GROUP BY ALL HAVING spellings > 1"""

UPLOAD_DELAYS = f"""
    SELECT {BATCH_TIMESTAMP}, count(*) AS row_count, count(*) FILTER (delay < 0) AS future_rows,
        count(*) FILTER (delay > 172800) AS late_rows, list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
        list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay, max(delay) AS max_delay
    FROM (SELECT {BATCH_TIMESTAMP}, {floor_divide(f"epoch_us({BATCH_TIMESTAMP}) - epoch_us({TIME})", 1_000_000)} AS delay
        FROM silver_transactions)
    GROUP BY {BATCH_TIMESTAMP}"""

SCORE_DRIFT = f"""
    WITH scores AS (
        SELECT {BATCH_TIMESTAMP}, floor(least(greatest({SCORE}, 0), 90))::BIGINT // 10 AS bin, {SCORE}
        FROM silver_transactions WHERE isfinite({SCORE})
    ), bins AS (
        SELECT {BATCH_TIMESTAMP}, bin, count({SCORE}) AS here,
            sum(here) OVER (PARTITION BY bin ORDER BY {BATCH_TIMESTAMP}) - here AS earlier
        FROM (SELECT {BATCH_TIMESTAMP}, unnest(range(10)) AS bin FROM (SELECT DISTINCT {BATCH_TIMESTAMP} FROM silver_transactions))
        LEFT JOIN scores USING ({BATCH_TIMESTAMP}, bin) GROUP BY {BATCH_TIMESTAMP}, bin
    ), shares AS (
        SELECT {BATCH_TIMESTAMP}, (sum(here) OVER batch)::BIGINT AS scored_rows,
            (sum(earlier) OVER batch)::BIGINT AS baseline_rows,
            (here + 1) / (scored_rows + 10) AS p, (earlier + 1) / (baseline_rows + 10) AS q
        FROM bins WINDOW batch AS (PARTITION BY {BATCH_TIMESTAMP})
    )
    SELECT {BATCH_TIMESTAMP}, scored_rows, baseline_rows,
        sum((p - q) * ln(p / q)) FILTER (scored_rows > 0 AND baseline_rows > 0) AS drift
    FROM shares GROUP BY ALL"""
