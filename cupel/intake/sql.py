"""Independent DuckDB reference SQL for the intake queries, run against a snapshot's tables."""

from cupel.functions.sql import parse_integer, normalize_text
from cupel.functions.text import NULL_TOKENS
from cupel.intake.queries import WATCHED_FILES
from cupel.schema import LANDING_COLUMNS


def _split_csv_fields(line: str) -> str:
    split = f"""regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1)"""
    return f"""[CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END FOR field IN {split}]"""


_FILES = f"(SELECT *, {_split_csv_fields('header')} AS names FROM landing_files WHERE lower(path) LIKE '%.csv')"

_LINES = f"""(
    SELECT path, updated_at, names, line_text, {_split_csv_fields("line_text")} AS fields
    FROM {_FILES} JOIN landing_lines USING (file_id)
    WHERE header IS NOT NULL AND trim(line_text, ' ' || chr(9)) <> '')"""

_CLEAN_NAMES = rf"[regexp_replace(replace({normalize_text('name')}, ' ', '_'), '[^\pL\pN_\s\pZ]', '', 'g') FOR name IN names]"


def _select_by_header(header_sql: str) -> str:
    fields = {
        column: f"fields[list_position(bound_names, '{column}')]"
        for column in LANDING_COLUMNS
    }
    columns = (
        f'CASE WHEN {field} NOT IN {NULL_TOKENS} THEN {field} END AS "{column}"'
        for column, field in fields.items()
    )
    return f"""
        SELECT path, {", ".join(columns)}, updated_at AS date_upload_file_bucket
        FROM (SELECT *, {header_sql} AS bound_names FROM {_LINES})"""


LANDING_ROWS = _select_by_header("names")

LANDING_ROWS_BY_CLEAN_HEADERS = _select_by_header(_CLEAN_NAMES)

PENDING_UPLOADS = f"""
    SELECT * EXCLUDE (path) FROM ({LANDING_ROWS})
    WHERE coalesce(date_upload_file_bucket > (SELECT max(date_upload_file_bucket) FROM raw_transactions), true)"""

NEXT_UPLOAD = f"""
    SELECT * FROM ({PENDING_UPLOADS}) QUALIFY date_upload_file_bucket = min(date_upload_file_bucket) OVER ()"""

LOAD_QUEUE = f"""
    WITH counted AS (
        SELECT path, updated_at, (SELECT count(*) FROM {_LINES} l WHERE l.path = f.path) AS data_lines FROM {_FILES} f
    ), judged AS (
        SELECT *, CASE
            WHEN data_lines = 0 THEN 'empty'
            WHEN coalesce(updated_at > (SELECT max(date_upload_file_bucket) FROM raw_transactions), true) THEN 'pending'
            WHEN updated_at IN (SELECT date_upload_file_bucket FROM raw_transactions) THEN 'loaded'
            ELSE 'missed' END AS state
        FROM counted
    )
    SELECT *,
        CASE WHEN state = 'pending' THEN dense_rank() OVER (PARTITION BY state ORDER BY updated_at) END AS run_number
    FROM judged"""

FILE_UPLOAD_TIMES = f"""
    SELECT path, updated_at IS NOT NULL AS found, updated_at
    FROM (SELECT unnest({list(WATCHED_FILES)}) AS path) LEFT JOIN landing_files USING (path)"""

STRICT_CHECK = f"""
    SELECT f.path, count(fields) AS data_lines,
        count(*) FILTER (len(fields) < len(f.names)) AS short_lines,
        count(*) FILTER (len(fields) > len(f.names)) AS long_lines,
        count(fields) - count({parse_integer("fields[list_position(f.names, 'timestamp')]")}) AS bad_timestamps,
        13 - coalesce(len(list_intersect(f.names, {list(LANDING_COLUMNS)})), 0) AS missing_columns,
        coalesce(list_contains(f.names, 'timestamp'), false) AND long_lines = 0 AND bad_timestamps = 0 AS accepted
    FROM {_FILES} f LEFT JOIN {_LINES} l ON l.path = f.path
    GROUP BY f.path, f.names"""

QUOTE_CHECK = f"""
    SELECT f.path, count(line_text) AS data_lines, count(*) FILTER (contains(line_text, '"')) AS quoted_lines,
        count(*) FILTER (len(string_split(line_text, '"')) % 2 = 0) AS unbalanced_lines,
        unbalanced_lines = 0 AND coalesce(len(string_split(f.header, '"')) % 2 = 1, true) AS balanced
    FROM {_FILES} f LEFT JOIN {_LINES} l ON l.path = f.path
    GROUP BY f.path, f.header"""

NULL_TOKEN_USAGE = f"""
    SELECT column_name, fields[list_position(names, column_name)] AS token,
        count(*) AS field_count, count(DISTINCT path) AS file_count
    FROM (SELECT *, unnest({list(LANDING_COLUMNS)}) AS column_name FROM {_LINES})
    WHERE token IN {NULL_TOKENS}
    GROUP BY ALL"""

HEADER_DRIFT = f"""
    WITH files AS (SELECT path, names, count(*) AS data_lines FROM {_LINES} GROUP BY ALL),
    declared AS (SELECT *, unnest({list(LANDING_COLUMNS)}) AS column_name FROM files),
    sent AS (SELECT *, unnest(names) AS column_name, unnest({_CLEAN_NAMES}) AS clean FROM files)
    SELECT path, column_name, CASE
        WHEN list_contains(names, column_name) THEN 'repeated'
        WHEN list_contains({_CLEAN_NAMES}, column_name) THEN 'misspelled' ELSE 'missing' END AS finding, data_lines
    FROM declared WHERE len([name FOR name IN names IF name = column_name]) <> 1
    UNION
    SELECT path, column_name, 'undeclared', data_lines FROM sent
    WHERE names <> [''] AND column_name NOT IN {LANDING_COLUMNS}
        AND (clean NOT IN {LANDING_COLUMNS} OR list_contains(names, clean))"""
