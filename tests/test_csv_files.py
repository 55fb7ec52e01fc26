"""Tests for raw CSV parsing and ingestion. The malformed lines are synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickrank.operators.bounded import create_local_df
from clickrank.plans.clickstream import clean_events
from clickrank.plans.ingest import import_csv_files
from clickrank.sources.csv_files import (
    EVENT_CSV,
    EVENTS,
    LABELLED,
    UNLABELLED,
    ingest_events,
    ingest_users,
    parse_lines,
    read_lines,
)
from clickrank.sources.stored import StoredTable
from tests.made_up import USER_HEADER, numbered_lines

HEADER = "user_id,action,secs_elapsed"
EMPTY_PROFILE_FIELDS = "," * 13


def make_lines_df(spark, files: dict[str, list[str]]):
    return create_local_df(
        spark, numbered_lines(files), "file_name string, line_no bigint, line string"
    )


def parse_events(spark, *lines: str) -> list[tuple | None]:
    parsed = sorted(
        parse_lines(make_lines_df(spark, {"f": lines}), EVENT_CSV).collect()
    )
    return [
        (row.user_id, row.action, row.secs_elapsed) if row.ok else None
        for row in parsed
    ]


def test_parses_valid_lines(spark):
    cases = {
        "u,010,1.2e3": ("u", "010", 1200.0),
        ' u ,"a,""b""",-.5': (" u ", 'a,"b"', -0.5),
        'u,"back\\","7."': ("u", "back\\", 7.0),
        '"",,NaN': (None, None, None),
        'u,"""",': ("u", '"', None),
    }
    assert parse_events(spark, HEADER, *cases) == list(cases.values())


def test_rejects_malformed_lines(spark):
    lines = [
        "u,a",
        "u,a,1,",
        'u,a"b,1',
        'u,"a"b,1',
        'u,"a,1',
        "u,a,12s",
        "u,a,5d",
        "u,a, 5",
        "u,a,Infinity",
        HEADER,
    ]
    assert parse_events(spark, HEADER, "", *lines) == [None] * len(lines)


def test_columns_resolve_to_first_exact_header_match(spark):
    assert parse_events(
        spark, 'secs_elapsed,Action,action,"user_id",action', "1,x,a,u,y"
    ) == [("u", "a", 1.0)]
    assert parse_events(spark, "user_id,Action,secs_elapsed", "u,a,1") == [None]


def test_long_quoted_field_is_not_truncated(spark):
    action = 'a,"' * 100_000
    assert parse_events(spark, HEADER, 'u,"' + action.replace('"', '""') + '",1') == [
        ("u", action, 1.0)
    ]


_TEXTS = st.text('a ,"\\é\U0001f9ed', min_size=1, max_size=6)


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(_TEXTS, _TEXTS, st.floats(allow_nan=False, allow_infinity=False)),
        min_size=20,
        max_size=60,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_writer_output_round_trips(spark, events, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(events)
    assert parse_events(spark, HEADER, *buffer.getvalue().splitlines()) == events


def test_rerun_overwrites_events_and_quarantine(spark, tmp_path):
    lines_df = make_lines_df(spark, {"f": [HEADER, "u,a,1", "broken"]})
    for _ in range(2):
        stored = ingest_events(lines_df, StoredTable(spark, str(tmp_path)))
    assert stored.table(EVENTS).collect() == [("f", 2, "u", "a", 1.0)]
    assert stored.quarantine().collect() == [("f", 3, "broken")]


def test_splits_users_into_labelled_and_unlabelled(spark, tmp_path):
    files = {
        "a": [
            f"{USER_HEADER},country_destination",
            f"u1{EMPTY_PROFILE_FIELDS},US",
            f"u2{EMPTY_PROFILE_FIELDS},",
            f"{EMPTY_PROFILE_FIELDS},US",
        ],
        "b": [USER_HEADER, f"u3{EMPTY_PROFILE_FIELDS}"],
    }
    stored = ingest_users(
        make_lines_df(spark, files), StoredTable(spark, str(tmp_path))
    )
    assert [row.id for row in stored.table(LABELLED).collect()] == ["u1"]
    assert sorted(row.id for row in stored.table(UNLABELLED).collect()) == ["u2", "u3"]
    assert stored.quarantine().collect() == [("a", 4, f"{EMPTY_PROFILE_FIELDS},US")]


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_bytes(
            "".join(f"{name}{line_no}\r\n" for line_no in range(1, 3001)).encode()
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        lines = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 6000
    assert all(row.line == f"{row.file_name[-1]}{row.line_no}" for row in lines)


def test_imported_tables_are_readable_by_downstream_jobs(spark, tmp_path):
    files = {
        "events_1.csv": [HEADER, "u1,search_results,60", "oops", "u1,,120"],
        "events_2.csv": ["action,user_id,secs_elapsed", "view,u2,"],
        "users_train.csv": [
            f"{USER_HEADER},country_destination",
            f"u1{EMPTY_PROFILE_FIELDS},US",
        ],
        "users_test.csv": [USER_HEADER, f"u2{EMPTY_PROFILE_FIELDS}"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    arguments = (
        str(tmp_path / "data"),
        f"{tmp_path}/events_*.csv",
        f"{tmp_path}/users_*.csv",
    )
    row_counts = dict(import_csv_files(spark, *arguments).collect())
    assert row_counts == {
        "session_log": 3,
        "train_users": 1,
        "test_users": 1,
        "action_aliases": 27,
        "quarantine": 1,
    }
    cleaned = [row[1:] for row in sorted(clean_events(spark, arguments[0]).collect())]
    assert cleaned == [
        ("u1", "search", 1.0),
        ("u1", "message_post", 2.0),
        ("u2", "views", None),
    ]
    with pytest.raises(Exception, match="already exists"):
        import_csv_files(spark, *arguments)
