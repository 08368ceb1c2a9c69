"""Test CSV parsing against Python's csv reader, using synthetic malformed files."""

import csv
import gzip
import io
import random

import pytest

from callsheet.plans.exports import sql
from callsheet.plans.exports.ingest import count_archived_exports
from callsheet.plans.exports.inspection import find_malformed_records
from callsheet.sources.tables import read_table
from tests.building import make_edge_case_csv, day, write_tables
from tests.comparing import assert_matches_sql

COLUMNS = {name: name for name in ("name", "gender", "note")}


def parse_with_python_csv(text):
    records = csv.DictReader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    )
    return [tuple(record.get(name) or None for name in COLUMNS) for record in records]


@pytest.fixture
def texts():
    rng = random.Random(3)
    headers = (
        ["name", "gender"],
        ["note", "gender", "other", "name"],
        ["Name"],
        ["gender"],
    )
    multiline_csv = 'name,note\nAnn,"' + "a line,\n" * 400 + '"\nBo,short'
    single_line_records = '"Cy ""C"", Jr.",\\\n\n,\n""\n# \nname,note\n a , b ,c\n'
    single_line_csv = "\N{BYTE ORDER MARK}name,note\n" + single_line_records * 60
    texts = [make_edge_case_csv(rng, header, 80) for header in headers]
    return [
        *texts,
        multiline_csv,
        single_line_csv,
        "name",
        "\nname\nAnn",
        "name\n\t\nAnn",
        'name\n"A\0nn"',
    ]


def make_malformed_csv(rng, length):
    """Generate CSV text with random quotes, commas and line endings, closing any open quote at the end."""
    tokens = rng.choices(['"', '""', ",", "\n", "\r", "\r\n", "a", "b c"], k=length)
    return "name,gender,note\n" + "".join(tokens) + 'end"\n'


@pytest.fixture
def archived(tmp_path):
    rng = random.Random(5)
    multi_block_csv = 'name,gender\n"' + "long\n" * 20 + '",1\n"a\nb","c\nd"'
    texts = [
        make_edge_case_csv(rng, ["popularity", "name", "gender"], 40),
        multi_block_csv,
    ]
    lines = [
        (export_id, day(1), line_no, line)
        for export_id, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"), start=-4)
    ]
    return write_tables(tmp_path / "tables", export_lines=lines)


@pytest.mark.parametrize("block_lines", [1, 3])
def test_malformed_records_are_found_across_blocks(spark, archived, block_lines):
    malformed_df = find_malformed_records(
        read_table(spark, archived, "export_lines"), block_lines
    )
    assert_matches_sql(malformed_df, sql.MALFORMED_RECORD_QUARANTINE, archived)


def test_archived_records_are_counted_across_blocks(spark, archived):
    counts_df = count_archived_exports(
        read_table(spark, archived, "export_lines"), block_lines=3
    )
    assert_matches_sql(
        counts_df, f"SELECT * EXCLUDE passed FROM ({sql.LOAD_COUNT_CHECK})", archived
    )
