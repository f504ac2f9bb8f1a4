"""Test parsing IDs, prices and dates from strings. The malformed values are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from tallylake.functions import cells
from tallylake.operators.frames import create_local_df
from tallylake.session import settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def read(spark, request):
    def parse_values(values, parse_expr):
        df = create_local_df(spark, [(text,) for text in values], "text string")
        return dict(df.select("text", parse_expr).collect())

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield parse_values


def test_only_exact_missing_markers_become_null(read):
    non_markers = [" NA", "na", "none", " ", "0"]
    expected = dict.fromkeys([*cells.MISSING_MARKERS, None]) | {
        text: text for text in non_markers
    }
    assert read(expected, cells.null_if_missing("text")) == expected


def test_ids_must_be_64_bit_decimal_integers(read):
    invalid = ["1.0", "1e3", "C-1", "1 2", "\t1", "1\n", "+", "١", str(2**63), None]
    expected = {" +007 ": 7, "-3": -3, str(-(2**63)): -(2**63)} | dict.fromkeys(invalid)
    assert read(expected, cells.parse_id("text")) == expected


def test_prices_are_rounded_half_away_from_zero(read):
    valid = {
        " 2.5 ": "2.5",
        "1.23455": "1.2346",
        "-1.23455": "-1.2346",
        "0.00005": "0.0001",
        "0.000049": "0",
        "5.": "5",
        "+.5E1": "5",
        "0e99": "0",
        "1e-999999999": "0",
        "0" * 50 + "1." + "3" * 50: "1.3333",
        "99999999999999.9999": "99999999999999.9999",
    }
    invalid = [
        "99999999999999.99995",
        "1e14",
        "1e999999999",
        "12,50",
        "1.5d",
        "inf",
        ".",
        None,
    ]
    expected = {text: Decimal(valid[text]) for text in valid} | dict.fromkeys(invalid)
    assert read(expected, cells.parse_price("text")) == expected


def test_order_dates_preserve_wall_clock_time(read):
    valid = {
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-12-31T23:59:59-05:00": datetime(2024, 12, 31, 23, 59, 59),
        "2024-12-31T23:59:59.9999999Z": datetime(2024, 12, 31, 23, 59, 59, 999_999),
        "1582-10-10T00:00:00.5+23:00": datetime(1582, 10, 10, 0, 0, 0, 500_000),
    }
    out_of_range = ["2023-02-29", "2024-13-01", "0000-01-01"]
    out_of_range += ["2024-01-01 24:00:00", "2024-01-01 10:00:60"]
    wrong_format = [
        "2024",
        "2024-1-5",
        "2024-01-05 10:00",
        "2024-01-05Z",
        "2024-01-05\n",
        "",
    ]
    expected = valid | dict.fromkeys([*out_of_range, *wrong_format, None])
    assert read(expected, cells.parse_order_date("text")) == expected


def test_parses_order_dates_with_custom_format(read):
    expected = {
        "03/10/2024 02:30": datetime(2024, 3, 10, 2, 30),
        " 02/29/2024 ": datetime(2024, 2, 29),
        "02/30/2024": None,
        "2024-01-05": None,
        None: None,
    }
    assert (
        read(expected, cells.parse_order_date("text", "MM/dd/yyyy[ HH:mm]")) == expected
    )
