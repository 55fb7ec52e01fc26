"""DuckDB reference queries for the CSV ingestion jobs."""

from clickrank.plans.shared_sql import FEATURES
from clickrank.settings import CATEGORICAL_COLUMNS

_FIELD = '"(?:[^"]|"")*"|[^",]*'
_DECIMAL = r"NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_EVENT_NAMES = ["user_id", "action", "secs_elapsed"]
_USER_NAMES = [
    "id",
    "date_account_created",
    "timestamp_first_active",
    "age",
    "signup_flow",
    *CATEGORICAL_COLUMNS,
]


def _parse_fields_sql(table: str, required: list[str], optional: list[str]) -> str:
    """Build a subquery that parses data lines into string fields; ``fits`` flags lines that match their header."""
    names = required + optional
    fields = ", ".join(
        f"nullif(l.fields[list_position(h.fields, '{name}')], '') AS {name}"
        for name in names
    )
    return f"""(
    WITH split AS (
        SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
               CASE WHEN regexp_full_match(line || ',', '(({_FIELD}),)*')
                    THEN [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                          FOR f IN regexp_extract_all(line || ',', '({_FIELD}),', 1)] END AS fields
        FROM {table})
    SELECT l.file_name, l.line_no, len(l.fields) = len(h.fields) AND list_has_all(h.fields, {required}) AS fits,
           {fields}
    FROM split l JOIN split h ON h.file_name = l.file_name AND h.is_header
    WHERE NOT l.is_header AND l.line <> '')"""


def _is_decimal(name: str) -> str:
    return f"({name} IS NULL OR regexp_full_match({name}, '{_DECIMAL}'))"


def _is_integer(name: str) -> str:
    return f"({name} IS NULL OR regexp_full_match({name}, '[+-]?[0-9]+') AND try_cast({name} AS BIGINT) IS NOT NULL)"


INGEST_SESSION_FILES = f"""
SELECT file_name, line_no, coalesce(fits AND {_is_decimal("secs_elapsed")}, false) AS ok,
       CASE WHEN ok THEN user_id END AS user_id, CASE WHEN ok THEN action END AS action,
       CASE WHEN ok THEN try_cast(nullif(secs_elapsed, 'NaN') AS DOUBLE) END AS secs_elapsed
FROM {_parse_fields_sql("session_files", _EVENT_NAMES, [])}"""

INGEST_USER_FILES = f"""
SELECT file_name, line_no,
       coalesce(fits AND id IS NOT NULL AND {_is_decimal("age")} AND {_is_integer("signup_flow")}
                AND {_is_integer("timestamp_first_active")}, false) AS ok,
       CASE WHEN ok THEN id END AS id,
       CASE WHEN ok THEN date_account_created END AS date_account_created,
       CASE WHEN ok THEN try_cast(timestamp_first_active AS BIGINT) END AS timestamp_first_active,
       CASE WHEN ok THEN try_cast(nullif(age, 'NaN') AS DOUBLE) END AS age,
       CASE WHEN ok THEN try_cast(signup_flow AS BIGINT) END AS signup_flow,
       {", ".join(f"CASE WHEN ok THEN {name} END AS {name}" for name in CATEGORICAL_COLUMNS)},
       CASE WHEN ok THEN country_destination END AS country_destination
FROM {_parse_fields_sql("user_files", _USER_NAMES, ["country_destination"])}"""

FEATURES_FROM_FILES = f"""
WITH session_log AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS seq, user_id, action, secs_elapsed, 1 AS batch_no
    FROM ({INGEST_SESSION_FILES}) WHERE ok),
first_lines AS (
    SELECT * FROM ({INGEST_USER_FILES}) WHERE ok
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, line_no) = 1),
train_users AS (SELECT * FROM first_lines WHERE country_destination IS NOT NULL),
test_users AS (SELECT * FROM first_lines WHERE country_destination IS NULL),
{FEATURES}
SELECT id, side, label, feature, value FROM cells WHERE value <> 0 OR feature = 'sessions'"""
