"""Builders for small test tables. All names and data quality issues are synthetic."""

import datetime
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from callsheet.rules import PERSON_COLUMNS
from callsheet.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

NAMES = [
    *(
        "Ann Lee",
        "ann lee",
        "Ann  Lee",
        "Ann\N{NO-BREAK SPACE}Lee",
        "Ánn Lee",
        "Ann Le",
        "Anne Lee",
    ),
    *("A\N{COMBINING ACUTE ACCENT}nn Lee", "Bo", "Bø", "B", "oB"),
    *("Bo😀", "Bo😁", "Bo\N{HALFWIDTH WHITE CIRCLE}"),
    *(
        "Cy, Jr.",
        'Cy "C" Dee',
        "Cy\nDee",
        "Cy\n\nDee\n",
        "Cy\\",
        "%s",
        "Әли",
        "ӘЛИ",
        "",
        " ",
        "-",
        None,
    ),
    *("x" * 127, "x" * 128, "x" * 129, "x" * 64 + "y" + "x" * 63),
]
DEPARTMENTS = [
    *["Acting"] * 12,
    *(
        "Sound",
        "Sound",
        "acting",
        "Acting ",
        "set  design",
        "007",
        "a/b=c: 50%25",
        "Дыбыс",
        "NULL",
    ),
    *(
        "__HIVE_DEFAULT_PARTITION__",
        "x._COPYING_",
        "long/" * 80,
        "[x]*{y}",
        " ",
        "",
        None,
    ),
]
GENDERS = [0, 1, 1, 2, 2, 3, 9, -1, None]
SCORES = [
    0.6,
    0.6,
    0.0,
    -0.0,
    -2.5,
    0.0005,
    9.9999,
    10.0,
    19.9999,
    20.0,
    40.0,
    12345678.5,
    None,
]

# The dates span a year boundary and a daylight saving time transition, and include gaps.
DAYS = [
    datetime.date(2023, 12, 31),
    *(datetime.date(2024, 3, day) for day in (3, 4, 9, 10, 11)),
]


def day(day_of_month: int) -> datetime.date:
    """Return a date in March 2024."""
    return datetime.date(2024, 3, day_of_month)


def moment(day_of_month: int, hour: int = 0, second: int = 0) -> datetime.datetime:
    """Return a timestamp in March 2024."""
    return datetime.datetime(2024, 3, day_of_month, hour, 0, second)


def person(
    name="Ann", department="Acting", score=1.0, gender=1, original=None
) -> tuple:
    """Build a tuple of values for the five person columns."""
    return name, gender, department, original, score


def upsert(
    update_id, person_id, changed_at, received_at=None, **person_fields
) -> tuple:
    """Build an upsert message with a person's new state."""
    return (
        update_id,
        person_id,
        "upsert",
        changed_at,
        received_at or changed_at,
        *person(**person_fields),
    )


def delete(update_id, person_id, changed_at, received_at=None) -> tuple:
    """Build a delete message for a person."""
    return (
        update_id,
        person_id,
        "delete",
        changed_at,
        received_at or changed_at,
        *[None] * 5,
    )


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a Parquet file using the named input table's schema."""
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(tables_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all input tables to ``tables_dir``; omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            tables_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(tables_dir)


def get_file_mtimes(root: Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of every file under ``root``."""
    return {path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()}


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all tables with many nulls, ties, duplicates, unusual strings and late messages."""
    rng = random.Random(seed)
    people = [_make_edge_case_person(rng) for _ in range(400)]
    people += [
        *people[:30],
        *[person("Dominant", score=0.6)] * 200,
        person(None, "Nameless"),
    ]
    people += [person("Unscored", "Unrated", None), *[person("Equal", "Flat", 0.1)] * 3]

    daily_rows = [
        (snapshot_date, rng.randrange(-3, 40), *_make_edge_case_person(rng))
        for snapshot_date in DAYS
        for _ in range(rng.choice([8, 60, 90]))
    ]
    daily_rows += [
        (snapshot_date, 99, *person("Steady", score=50.0)) for snapshot_date in DAYS
    ]
    daily_rows.append((day(6), 1, *person(None, score=None)))
    rng.shuffle(daily_rows)

    return {
        "people": people,
        "people_daily": [(index - 5, *row) for index, row in enumerate(daily_rows)],
        "person_updates": _make_edge_case_feed(rng),
        "export_lines": _make_edge_case_exports(rng),
        "export_schedule": [(day(day_of_month),) for day_of_month in range(1, 9)],
        "departments": [
            ("Acting",),
            ("ACTING",),
            ("Sound",),
            ("Set Design",),
            ("Unused",),
        ],
        "tier_bounds": [
            *[
                ("standard", "A-list", 40.0),
                ("standard", "B-list", 20.0),
                ("high", "Top", 1e12),
            ],
            *[("odd", "Ends", -1.0), ("odd", "Unknown", 0.0), ("odd", "Ends", 20.0)],
        ],
    }


def make_edge_case_csv(
    rng: random.Random, header: Sequence[str], num_records: int
) -> str:
    """Generate well-formed CSV text with short, long, blank and multi-line records."""
    values_by_column = {
        "gender": [
            "1",
            "2",
            "03",
            "-0",
            "+1",
            " 1",
            "1.0",
            "n/a",
            "2147483648",
            "1\n",
            "١",
            None,
        ],
        "popularity": [
            "40",
            "9.9999",
            "-2.5",
            "3,75",
            "1e3",
            ".5",
            "5.",
            "NaN",
            "9" * 30,
            None,
        ],
        "known_for_department": DEPARTMENTS,
        "source_id": ["7", "9" * 30, None],
        "ratio": ["7", "0.5", None],
    }

    def format_record(values: Iterable[str | None]) -> str:
        def format_field(text: str) -> str:
            needs_quotes = rng.random() < 0.2 or any(char in text for char in ',"\n')
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        return ",".join(format_field(value or "") for value in values)

    lines = [rng.choice(["", "\N{BYTE ORDER MARK}"]) + format_record(header)]
    for _ in range(num_records):
        values = [rng.choice(values_by_column.get(name, NAMES)) for name in header]
        variants = [
            values[:-1],
            values[:1],
            [*values, "surplus"],
            [*values, None],
            [],
            ["  "],
            header,
        ]
        lines.append(
            format_record(rng.choice(variants) if rng.random() < 0.3 else values)
        )
    return "\n".join(lines)


def _make_edge_case_person(rng: random.Random) -> tuple:
    score = (
        rng.choice(SCORES)
        if rng.random() < 0.5
        else round(rng.lognormvariate(1, 1.5), 4)
    )
    return (
        *(rng.choice(values) for values in (NAMES, GENDERS, DEPARTMENTS, NAMES)),
        score,
    )


def _make_edge_case_feed(rng: random.Random) -> list[tuple]:
    states = [_make_edge_case_person(rng) for _ in range(12)] + [(None,) * 5]
    delays = [-60, 0, 3599, 3600, 3600.000001, 86400, 4 * 86400]
    updates = [upsert(1000, 99, moment(3), name="Steady", score=50.0)]
    for update_id in range(-10, 500):
        person_id = 1 if rng.random() < 0.35 else rng.randrange(5, 60)
        changed_at = moment(
            rng.randrange(2, 13), rng.choice([0, 0, 2, 23]), rng.randrange(2)
        )
        received_at = changed_at + datetime.timedelta(seconds=rng.choice(delays))
        change_type = rng.choice([*["upsert"] * 6, "DELETE", "delete"])
        *state, _ = states[(person_id + rng.randrange(2)) % len(states)]
        updates.append(
            (
                update_id,
                person_id,
                change_type,
                changed_at,
                received_at,
                *state,
                rng.choice(SCORES),
            )
        )
    updates += rng.choices(updates, k=60)
    rng.shuffle(updates)
    return updates


def _make_edge_case_exports(rng: random.Random) -> list[tuple]:
    columns = list(PERSON_COLUMNS)
    valid_csv = ",".join(columns) + "\nAnn,1,Acting,Ann,12.5" * 4500
    duplicate_csv = make_edge_case_csv(rng, columns, 12)
    files_by_day = {
        1: [
            make_edge_case_csv(
                rng, ["name ", "gender", "Popularity", 'a,"b"', "ratio"], 25
            ),
            make_edge_case_csv(rng, [" "], 5),
            *(
                "",
                "\n1,2\n\n3",
                duplicate_csv,
                "a\nb\nc",
                "a\nc\nb",
                "a\nb\nb\nc\nb",
                "a\nb\nc\nb\nb",
            ),
        ],
        2: [valid_csv, valid_csv],
        3: [
            valid_csv,
            valid_csv,
            "popularity,gender,name,known_for_department,Original_name\n1,2,Bo,Sound,B",
        ],
        4: [
            *(valid_csv, valid_csv, duplicate_csv, ",".join(columns)),
            make_edge_case_csv(rng, [*reversed(columns), "note", "source_id"], 60),
            make_edge_case_csv(
                rng, ["Note", "a.b`c", *columns, "gender_label", "export_date"], 60
            ),
            make_edge_case_csv(
                rng, [*columns, "row_number", "fields", "path", "_metadata", "line"], 30
            ),
        ],
        5: [valid_csv, valid_csv, "name,gender\nBo,2"],
        6: [",".join(columns) + "\nAnn,1,,Ann,12.5" * 9001],
        7: [",".join([*columns, "unfilled"]), ""],
        9: [duplicate_csv],
    }
    lines = []
    for day_of_month, files in files_by_day.items():
        for file_id, text in enumerate(files, start=-1):
            line_no = rng.randrange(-50, 50)
            is_long = text.count("\n") > 1000
            for line_text in text.split("\n"):
                line_no += 1 if is_long else rng.choice([*[1] * 8, 7, 10**12])
                lines.append((file_id, day(day_of_month), line_no, line_text))
    rng.shuffle(lines)
    return lines
