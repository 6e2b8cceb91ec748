"""Tests for cleaning, type casting and date parsing against hand-computed values. Invalid cells are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import collect_sorted_rows, table
from tillstar.functions.dates import parsed_date
from tillstar.functions.text import WHITE_SPACE, cleaned
from tillstar.model import EVENT_FIELDS, RAW_SCHEMA
from tillstar.operators.cells import conform_to_raw_schema, cast_fields
from tillstar.plans.staging import split_staged_rows


def apply(spark, column_fn, cases: dict) -> dict:
    input_df = table(spark, "text string", [(text,) for text in cases])
    return dict(input_df.select("text", column_fn("text")).collect())


def test_cleaning_trims_all_whitespace_and_preserves_other_characters(spark):
    cases = {
        f"{WHITE_SPACE}a b{WHITE_SPACE}": "a b",
        WHITE_SPACE: None,
        "": None,
        None: None,
    }
    cases |= {
        text: text for text in ["\u200ba\u200b", "00123", "NULL", "N/A", "Å", "à", "…"]
    }
    assert len(WHITE_SPACE) == 29
    assert apply(spark, cleaned, cases) == cases


def test_date_parsing_requires_full_match_and_valid_date(spark):
    cases = {
        "1/2/2021": date(2021, 1, 2),
        "01/02/2021": date(2021, 1, 2),
        "2/29/2020": date(2020, 2, 29),
    }
    cases |= {"1/1/0001": date(1, 1, 1), "10/10/1582": date(1582, 10, 10)}
    cases |= dict.fromkeys(
        [
            "2/30/2021",
            "2/29/1900",
            "13/1/2021",
            "1/2/21",
            "2021-01-02",
            "1/1/0000",
            "001/2/2021",
        ]
    )
    cases |= dict.fromkeys(
        ["", " 1/2/2021", "1/2/2021\n", "1/2/2021 10:15", "1/2/20210", "١/2/2021", None]
    )
    assert apply(spark, parsed_date, cases) == cases


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "int",
            {
                "3.9": 3,
                "-3.9": -3,
                "1e3": 1000,
                " 007\t": 7,
                ".5": 0,
                "5.": 5,
                " ": None,
            },
        ),
        ("int", {"2147483647.9": 2**31 - 1, "-2147483648.9": -(2**31)}),
        (
            "int",
            dict.fromkeys(
                [
                    "abc",
                    "nan",
                    "inf",
                    "1d",
                    "0x1p3",
                    "1_000",
                    ".",
                    "1e",
                    "+",
                    "\x001",
                    "٣",
                ],
                "syntax",
            ),
        ),
        (
            "int",
            dict.fromkeys(
                ["2147483648", "-2147483649", "1e30", "1e999999999999"], "range"
            ),
        ),
        (
            "bigint",
            {
                str(2**63 - 1): 2**63 - 1,
                str(2**53 + 1): 2**53 + 1,
                str(2**63): "range",
                "1e-999999999": 0,
            },
        ),
        (
            "decimal(10,2)",
            {
                "2.675": Decimal("2.68"),
                "-1.005": Decimal("-1.01"),
                "1005e-3": Decimal("1.01"),
            },
        ),
        (
            "decimal(10,2)",
            {
                "99999999.995": "range",
                "1e999": "range",
                "12,50": "syntax",
                "0e50": 0,
                "1e-999999999": 0,
            },
        ),
        ("decimal(3,1)", {"99.94": Decimal("99.9"), "99.95": "range"}),
    ],
)
def test_numeric_cast_returns_value_or_error_reason(spark, kind, cases):
    input_df = table(
        spark, "text string, cell string", [(text, text) for text in cases]
    )
    typed_rows = cast_fields(input_df, {"cell": kind}).collect()
    assert {
        row.text: row.bad_cells[0].reason if row.bad_cells else row.cell
        for row in typed_rows
    } == cases


def test_conform_to_raw_schema_matches_column_names_exactly(spark):
    conformed_df = conform_to_raw_schema(
        table(
            spark,
            "store_name string, Store_City string, id int, note string",
            [("a", "b", 3, "d")],
        )
    )
    assert conformed_df.columns == list(EVENT_FIELDS)
    assert {
        name: value for name, value in conformed_df.first().asDict().items() if value
    } == {"id": "3", "store_name": "a"}


def test_staged_rows_are_either_typed_or_quarantined(spark, work):
    staged_rows = [
        {"seq": 1, "id": " 1.5", "store_name": " a "},
        {"seq": 2, "id": " x ", "store_name": " b "},
        {"seq": 3},
    ]
    typed_df, quarantined_df = split_staged_rows(
        table(spark, RAW_SCHEMA, staged_rows), work.path("typed"), work.path("bad")
    )
    assert collect_sorted_rows(typed_df, "seq", "id", "store_name") == [
        (1, 1, "a"),
        (3, None, None),
    ]
    assert collect_sorted_rows(quarantined_df, "seq", "id", "store_name") == [
        (2, " x ", " b ")
    ]
