"""Tests for column expressions on synthetic values, many of them deliberately malformed."""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, transform
from pyspark.sql.types import DataType

from tests.awkward_tables import SINGLE_LINE_TEXTS
from tests.samples import make_df
from tillhouse.functions import dates, ids, numbers, text, times
from tillhouse.periods import DateRange


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = make_df(spark, enumerate(values), f"place int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("place", column_fn(col("value"))).collect())
    ]


def assert_maps(spark, column_fn, expected: dict, data_type="string") -> None:
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def test_coerce_date_ignores_padding_and_time_and_returns_null_for_invalid_dates(spark):
    valid = ["2024-02-29", " 2024-02-29 ", "2024-02-29T23:59", "2024-02-29 whatever"]
    malformed = ["2024-2-29", "2024-02-29x", "2024-02-29\n", "2024/02/29", "2024", ""]
    invalid = ["2025-02-29", "0000-01-01", *malformed, None]
    assert_maps(
        spark,
        dates.coerce_date,
        dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(invalid),
    )


def test_coerce_date_uses_first_matching_format(spark):
    expected = {
        "01/02/2025": date(2025, 1, 2),
        "13/02/2025": date(2025, 2, 13),
        "1.2.2025": date(2025, 2, 1),
    }
    assert_maps(
        spark,
        lambda value: dates.coerce_date(
            value, ["MM/dd/yyyy", "dd/MM/yyyy", "d.M.yyyy"]
        ),
        expected,
    )


def test_coerce_date_parses_case_insensitive_month_names_and_two_digit_years(spark):
    valid = ["03-FEB-25", "2/3/25 00:00", "3 feb 2025", " February 3, 2025T09:00"]
    invalid = [
        "30 Feb 2025",
        "3 February 2025",
        "Feb 3, 2025",
        "3  Feb 2025",
        "3 Feb 0000",
        "3-Feb-255",
    ]
    expected = (
        dict.fromkeys(valid, date(2025, 2, 3))
        | dict.fromkeys(invalid)
        | {"1/1/99": date(2099, 1, 1)}
    )
    assert_maps(
        spark,
        lambda value: dates.coerce_date(value, dates.EXPORT_DATE_FORMATS),
        expected,
    )


def test_fractional_quantity_is_truncated_towards_zero(spark):
    def cast_quantity(value):
        return numbers.cast_measures(value.cast("decimal(9,2)"), lit(0))[
            "transaction_qty"
        ]

    assert_maps(spark, cast_quantity, {"2.9": 2, "-2.9": -2, "0.5": 0})


@pytest.mark.parametrize("date_format", ["yyy-MM-dd", "yyyy-MM", "EEE dd MMM yyyy"])
def test_unsupported_date_format_raises(spark, date_format):
    with pytest.raises(ValueError, match="must have"):
        dates.coerce_date(col("value"), [date_format])


@pytest.mark.parametrize(
    ("read", "good", "bad"),
    [
        (dates.strict_date, "2025-01-31", "2025-02-31"),
        (times.strict_time, "07:00:00", "7:00:00"),
    ],
)
def test_strict_parsers_raise_on_malformed_values_but_allow_null(
    spark, read, good, bad
):
    assert [value and str(value) for value in evaluate(spark, read, [good, None])] == [
        good,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match=bad):
        evaluate(spark, read, [good, bad])


def test_normalize_time_zero_pads_valid_times(spark):
    invalid = dict.fromkeys(
        ["24:00:00", "7:06", "07:06:05.5", "7:06:05 AM", "07:06:05\n", None]
    )
    assert_maps(
        spark,
        times.normalize_time,
        {"7:6:5": "07:06:05", " 23:59:59 ": "23:59:59"} | invalid,
    )


def test_coerce_time_parses_multiple_formats(spark):
    expected = {
        "7:06": "07:06:00",
        "07:06:05.999": "07:06:05",
        "12:05 am": "00:05:00",
        "12:05:01 PM": "12:05:01",
        "1:5 pM": "13:05:00",
    }
    assert_maps(
        spark,
        times.coerce_time,
        expected | dict.fromkeys(["0:30 am", "13:00 pm", "1:05pm", "7:06.5", "7"]),
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("int", [25571, 90001, -1]),
        (
            "interval day to second",
            [
                timedelta(seconds=25571),
                timedelta(hours=25, seconds=1),
                timedelta(seconds=-1),
            ],
        ),
        (
            "timestamp_ntz",
            [
                datetime(1970, 1, 1, *hms)
                for hms in ((7, 6, 11), (1, 0, 1), (23, 59, 59))
            ],
        ),
        ("string", ["7:06:11", "1:00:01 am", "23:59:59"]),
    ],
)
def test_time_of_day_supports_all_source_types(spark, kind, values):
    actual = evaluate(
        spark,
        lambda value: times.time_of_day(value, DataType.fromDDL(kind)),
        [*values, None],
        kind,
    )
    assert actual == ["07:06:11", "01:00:01", "23:59:59", None]


def test_timestamp_ntz_ignores_session_time_zone_dst_gap(spark, setting):
    setting("spark.sql.session.timeZone", "America/New_York")
    expected = {date(2025, 3, 9): datetime(2025, 3, 9, 2, 30)}
    assert_maps(
        spark, lambda day: times.to_timestamp_ntz(day, lit(9000)), expected, "date"
    )


def test_normalize_id_strips_padding_and_fractional_part(spark):
    expected = {"008.7": "8", " 8 ": "8", "-0.5": "0", "-3": "-3", "9" * 18: "9" * 18}
    assert_maps(
        spark,
        ids.normalize_id,
        expected | dict.fromkeys(["9" * 19, "+8", "8.", "1e3", "٨", "", None]),
    )


def test_composite_id_requires_both_parts_and_can_be_parsed(spark):
    day = lit("2025-01-02").cast("date")
    assert_maps(
        spark,
        lambda number: ids.composite_id(number, day),
        {"7": "7_20250102", None: None},
    )
    assert_maps(
        spark,
        ids.id_day,
        {"7_20250102": date(2025, 1, 2), "7_20250230": None, "20250102": None},
    )
    assert_maps(
        spark, ids.id_line_number, {"007_20250102": 7, "-7_20250102": None, "7": None}
    )


def test_currency_conversion_rounds_half_to_even(spark):
    expected = {
        "3.1": "46.50",
        "0.001": "0.02",
        "0.003": "0.04",
        "-0.003": "-0.04",
        "2.335": "35.02",
    }
    prices = {raw: Decimal(price) for raw, price in expected.items()} | dict.fromkeys(
        ["3,5", "$3", "NaN"]
    )
    assert_maps(
        spark,
        lambda value: numbers.convert_currency(numbers.parse_price(value)),
        prices,
    )


def test_size_tier_matches_substrings_in_priority_order(spark):
    assert_maps(
        spark,
        numbers.size_tier,
        {"Smoky Lg": "Sm", "Lg or Rg": "Rg", "tea lg": "other", None: "other"},
    )


@pytest.mark.parametrize("delimiter", [";", ","])
def test_split_fields_round_trips_csv_writer_output(spark, delimiter):
    records = [
        [first, "", second]
        for first in SINGLE_LINE_TEXTS
        for second in [*SINGLE_LINE_TEXTS, '";,' * 5000]
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, lineterminator="\n").writerows(records)
    parsed_records = evaluate(
        spark,
        lambda line: transform(text.split_fields(line, delimiter), text.unquote),
        buffer.getvalue().splitlines(),
    )
    assert parsed_records == records


@pytest.mark.parametrize(
    "day",
    ["2025-1-01", "20250101", "2025-W01-1", "2025-02-30", " 2025-01-01", datetime.min],
)
def test_date_range_requires_valid_yyyy_mm_dd_dates(day):
    with pytest.raises(ValueError):
        DateRange.parse(day, "2025-12-31")


def test_halves_cover_date_range_and_reversed_range_is_empty():
    period = DateRange.parse("2025-01-30", "2025-02-03")
    assert list(map(str, period.halves())) == [
        "2025-01-30_2025-01-31",
        "2025-02-01_2025-02-03",
    ]
    assert (period.day_count, DateRange(period.end, period.start).day_count) == (5, 0)
