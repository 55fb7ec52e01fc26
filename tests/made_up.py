"""Input tables for tests. All users, events and malformed lines are synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickrank.settings import CATEGORICAL_COLUMNS

_USER_FIELDS = [
    ("id", "string"),
    ("date_account_created", "string"),
    ("timestamp_first_active", "int64"),
    ("age", "double"),
    ("signup_flow", "int64"),
    *((name, "string") for name in CATEGORICAL_COLUMNS),
]
_EVENT_FIELDS = [
    ("user_id", "string"),
    ("action", "string"),
    ("secs_elapsed", "double"),
]
_LINE_FIELDS = [("file_name", "string"), ("line_no", "int64"), ("line", "string")]
TABLE_SCHEMAS = {
    "session_log": [("seq", "int64"), *_EVENT_FIELDS, ("batch_no", "int32")],
    "train_users": [*_USER_FIELDS, ("country_destination", "string"), ("seq", "int64")],
    "test_users": _USER_FIELDS,
    "action_aliases": [("action", "string"), ("canonical", "string")],
    "session_files": _LINE_FIELDS,
    "user_files": _LINE_FIELDS,
    "outside_scores": [
        ("id", "string"),
        ("model", "string"),
        ("country", "string"),
        ("prob", "double"),
    ],
    "submitted_guesses": [
        ("id", "string"),
        ("submission", "string"),
        ("rank", "int32"),
        ("country", "string"),
    ],
}
USER_HEADER = ",".join(name for name, _ in _USER_FIELDS)

# Strings that break naive handling of column names, SQL literals, file names or UTF-16 ordering.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "a.b",
    "a_b",
    "a b",
    "`",
    "it's",
    '"',
    "x,y",
    "\\",
    "${spark.app.name}",
    "{}",
    "../up",
    "café",
    "café",
    "ｍ",
    "\U0001f9ed",
    "id",
    "user_id",
    "age",
    "sessions",
    "null",
    "long" * 600,
]
GAPS = [
    0.0,
    5.0,
    5.0,
    60.0,
    60.0,
    700.0,
    -3.0,
    1199.999,
    1200.0,
    1200.001,
    9e9,
    math.inf,
    math.nan,
    None,
]
DATES = [
    "2020-02-29",
    "2021-12-31",
    "2019-01-05",
    "2021-02-29",
    "2021-1-05",
    " 2021-01-05",
    "2021-01-05\n",
    None,
]
TIMES = [
    20200229235959,
    20190101000000,
    20210229120000,
    20210101240000,
    20210101120060,
    20210101,
    -1,
    None,
]
COUNTRIES = ["NDF", "NDF", "NDF", "US", "US", "other", "FR", "IT", "ES", "us"]


def write_rows(path: Path, table_name: str, rows: list) -> None:
    """Write tuple or dict rows to Parquet using the table's schema. Omitted columns are null."""
    schema = pa.schema(TABLE_SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, skip: str | None = None, **rows_by_table: list) -> str:
    """Write all input tables except ``skip`` and return the directory path. Tables not provided are written empty."""
    for table_name in TABLE_SCHEMAS.keys() - {skip}:
        write_rows(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)


def numbered_lines(
    files: dict[str, list[str]], first: int = 1, step: int = 1
) -> list[tuple]:
    return [
        (name, first + step * i, line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list]:
    """Generate small, randomly ordered tables of edge-case values, with a third of the log skewed to one bot user."""
    rng = random.Random(seed)
    train_ids = ["robot", "both", "", " u1", "U1", *(f"u{i}" for i in range(70))]
    test_ids = ["both", 'quo"te,d ', *(f"t{i}" for i in range(25))]
    event_user_ids = [None, "stranger", *train_ids[:60], *test_ids[:20]]
    actions = [
        None,
        "10",
        "010",
        "view",
        "View",
        "views",
        "first",
        "second",
        *EDGE_CASE_STRINGS,
    ]
    actions += [f"page{i}" for i in range(120)]

    def make_profile(user_id: str, levels: list[str]) -> dict:
        return {
            "id": user_id,
            "date_account_created": rng.choice(DATES),
            "timestamp_first_active": rng.choice(TIMES),
            "age": rng.choice([18.0, 33.5, 1985.0, 0.0, -1.0, math.nan, None]),
            "signup_flow": rng.choice([0, 0, 3, 25, -2, None]),
            **{
                name: rng.choice([None, *levels[i : i + 5]])
                for i, name in enumerate(CATEGORICAL_COLUMNS)
            },
        }

    def make_event(seq: int) -> tuple:
        user_id = "robot" if rng.random() < 1 / 3 else rng.choice(event_user_ids)
        return (
            seq,
            user_id,
            rng.choice(actions),
            rng.choice(GAPS),
            rng.choice([1, 2, 5, 9]),
        )

    def sample_user_id() -> str:
        return (
            train_ids[1] if rng.random() < 1 / 3 else rng.choice(train_ids + test_ids)
        )

    test_users = [
        make_profile(user_id, EDGE_CASE_STRINGS[1::2] + EDGE_CASE_STRINGS[:1])
        for user_id in test_ids[:8]
    ]
    test_users += [
        make_profile(user_id, EDGE_CASE_STRINGS[::2]) for user_id in test_ids[8:]
    ]
    tables = {
        "session_log": [
            *(
                make_event(seq)
                for seq in {-(2**62), 2**62, *rng.sample(range(-(10**9), 10**9), 1500)}
            ),
            (2**62 + 1, "newcomer", "only in the last batch", 1.0, 9),
            (2**62 + 2, None, "only without a user", 1.0, 1),
        ],
        "train_users": [
            make_profile(user_id, EDGE_CASE_STRINGS[::2])
            | {"country_destination": rng.choice(COUNTRIES), "seq": rng.randrange(20)}
            for user_id in train_ids
        ],
        "test_users": test_users + test_users[:1] * 15,
        "action_aliases": [
            ("10", "message_post"),
            ("view", "views"),
            ("first", "second"),
            ("second", "third"),
        ],
        "session_files": numbered_lines(_generate_event_files(rng), first=-4, step=3),
        "user_files": numbered_lines(_generate_user_files(rng), first=10),
        "outside_scores": [
            (
                sample_user_id(),
                rng.choice(["m", "M", "../m", ""]),
                rng.choice([None, "FR ", *COUNTRIES]),
                prob,
            )
            for prob in rng.choices(
                [0.0, 0.1, 0.1, 0.5, 2.0, -1.0, math.nan, None], k=2500
            )
        ],
        "submitted_guesses": [
            *(
                (
                    sample_user_id(),
                    rng.choice("sS"),
                    rng.randint(-1, 7),
                    rng.choice([None, *COUNTRIES]),
                )
                for _ in range(1500)
            ),
            ("nobody", "only strangers", 1, "US"),
            ("u1", "only bad ranks", 2**31 - 1, "US"),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_edge_case_tables(data_dir: Path) -> str:
    return write_tables(data_dir, **generate_edge_case_rows())


def _quote_csv_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def _generate_event_files(rng: random.Random) -> dict[str, list[str]]:
    gaps = ["1", "30.", ".5", "+7", "-2e1", "1.2e3", "1201", "NaN", "", '""', '"5"']
    gaps += ["12s", "5d", " 5", "nan", "Infinity"]

    def make_fields() -> tuple[str, str, str]:
        user_id = rng.choice(["f1", "f1", "f2", "f3", "f4", '"f5"', ""])
        return (
            user_id,
            _quote_csv_field(rng.choice(EDGE_CASE_STRINGS)),
            rng.choice(gaps),
        )

    header = "user_id,action,secs_elapsed"
    reordered_lines = [",{2},{1},{0},later".format(*make_fields()) for _ in range(100)]
    malformed_lines = [
        "",
        " ",
        "f1,view",
        "f1,view,1,",
        'f1,vi"ew,1',
        'f1,"view"x,1',
        '"f1,view,1',
        header,
    ]
    return {
        "a.csv": [
            header,
            *(",".join(make_fields()) for _ in range(150)),
            *malformed_lines,
            "f1,10,1",
        ],
        "b.csv": ['x,"secs_elapsed",action,user_id,action', *reordered_lines],
        "c.csv": ["user_id,Action,secs_elapsed", "f1,view,1"],
        "d.csv": ["", header, "f1,view,1"],
        "e.csv": ['user_id,action,"secs_elapsed', "f1,view,1"],
        "f.csv": [header],
    }


def _generate_user_files(rng: random.Random) -> dict[str, list[str]]:
    def make_line(user_ids: list[str]) -> str:
        int_values = [
            "3",
            "3",
            "+4",
            "-0",
            "",
            "",
            "20200229101010",
            "9223372036854775807",
            "9223372036854775808",
            "1.0",
        ]
        id_and_dates = [
            rng.choice(user_ids),
            rng.choice(["2020-02-29", "soon", ""]),
            rng.choice(int_values),
        ]
        numeric_fields = [
            rng.choice(["30", "3e1", "", "NaN", "old"]),
            rng.choice(int_values),
        ]
        return ",".join(
            id_and_dates
            + numeric_fields
            + [
                _quote_csv_field(rng.choice(EDGE_CASE_STRINGS[:12]))
                for _ in CATEGORICAL_COLUMNS
            ]
        )

    labelled_lines = [
        f"{make_line(['f1', 'f2', 'f3', 'g1', 'g2', ''])},{rng.choice(['US', 'NDF', 'FR', ''])}"
        for _ in range(40)
    ]
    return {
        "a.csv": [f"{USER_HEADER},country_destination", *labelled_lines],
        "b.csv": [
            USER_HEADER,
            *(make_line(["f1", "f4", "f5", "g3", "g4"]) for _ in range(40)),
            "",
            USER_HEADER,
        ],
        "c.csv": [USER_HEADER.replace("gender", "sex"), make_line(["g9"])],
    }
