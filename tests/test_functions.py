"""Test column expressions against plain Python. The malformed inputs are synthetic."""

import csv
import decimal
import io
import random

from pyspark.sql import functions as F
from callsheet.functions.labels import decode, assign_tier
from callsheet.functions.numbers import (
    format_decimal,
    parse_integer,
    parse_number,
    plain_decimal,
)
from callsheet.functions.text import fold_label, fold_name
from callsheet.rules import GENDER_LABELS, TIER_BOUNDS, UNKNOWN
from callsheet.sources.tables import inline_table


def assert_maps(spark, column_fn, input_type, expected):
    """Assert that ``column_fn`` maps each key of ``expected`` to its value."""
    input_df = inline_table(
        spark, [(value,) for value in expected], f"given {input_type}"
    )
    assert (
        dict(input_df.select("given", column_fn(F.col("given"))).collect()) == expected
    )


def test_unmapped_and_null_gender_codes_are_unknown(spark):
    labels = {
        0: UNKNOWN,
        1: "Female",
        2: "Male",
        3: "Other",
        4: UNKNOWN,
        -1: UNKNOWN,
        None: UNKNOWN,
    }
    assert_maps(spark, lambda code: decode(code, GENDER_LABELS, UNKNOWN), "int", labels)


def test_tier_bounds_are_inclusive(spark):
    tiers = {
        40.0: "A-list",
        39.9999: "B-list",
        20.0: "B-list",
        19.9999: "C-list",
        10.0: "C-list",
    }
    tiers |= {9.9999: UNKNOWN, -1.0: UNKNOWN, None: UNKNOWN}
    assert_maps(
        spark, lambda score: assign_tier(score, TIER_BOUNDS, UNKNOWN), "double", tiers
    )


def test_parse_integer_accepts_only_ascii_integers(spark):
    invalid_inputs = [
        "2147483648",
        "+1",
        " 1",
        "1 ",
        "1\n",
        "1.0",
        "١",
        "n/a",
        "-",
        "",
        None,
    ]
    integers = {"03": 3, "-0": 0, "-2147483648": -(2**31), "0" * 40 + "7": 7}
    assert_maps(
        spark, parse_integer, "string", integers | dict.fromkeys(invalid_inputs)
    )


def test_parse_number_accepts_only_plain_decimal_notation(spark):
    invalid_inputs = [
        "3,75",
        "1e3",
        ".5",
        "5.",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        " 1",
        "",
        None,
    ]
    numbers = {"40": 40.0, "-2.50": -2.5, "9" * 30: 1e30}
    assert_maps(spark, parse_number, "string", numbers | dict.fromkeys(invalid_inputs))


def test_format_decimal_omits_thousands_separators(spark):
    expected = {0.0: "0.0000", 2.124172: "2.1242", -1234567.5: "-1234567.5000"}
    assert_maps(spark, lambda value: format_decimal(value, 4), "double", expected)


def test_plain_decimal_returns_shortest_round_trip_string(spark):
    def format_shortest(value):
        text = format(decimal.Decimal(repr(value)), "f")
        return text if "." in text else f"{text}.0"

    rng = random.Random(0)
    values = [0.0, 40.0, 0.0005, 1e7, 2e23, -2.5, 0.1 + 0.2]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(-8, 18) for _ in range(200)]
    assert_maps(
        spark,
        plain_decimal,
        "double",
        {value: format_shortest(value) for value in values} | {None: None},
    )


def test_fold_label_normalizes_only_ascii_spaces_and_letters(spark):
    expected = {"  Set   DESIGN ": "set design", "É\t": "É\t", " ": ""}
    assert_maps(spark, fold_label, "string", expected)


def test_fold_name_normalizes_accents_case_and_all_whitespace(spark):
    expected = {
        " ÁNN\N{NO-BREAK SPACE}\t Lee\n": "ann lee",
        "BØ": "bø",
        "ΟΔΌΣ Σ": "οδος σ",
        "İ": "i",
    }
    assert_maps(
        spark,
        fold_name,
        "string",
        expected | {"\N{COMBINING ACUTE ACCENT}": "", None: None},
    )
    assert_maps(spark, fold_name, "string", {"A\u1ac1nn\u0898": "ann"})
