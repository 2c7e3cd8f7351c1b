"""Tests for timestamp and numeric column expressions, using hand-computed expected values."""

import math
import random
import struct
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spokeflow.functions import numbers, times
from spokeflow.sources.tables import create_local_df
from tests.awkward import REQUEST_TEXTS
from tests.support import utc

NEW_YORK = "America/New_York"


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(function, data_type: str, values) -> list:
        df = create_local_df(spark, ([value] for value in values), f"value {data_type}")
        return df.select(function(F.col("value"))).toArrow()[0].to_pylist()

    return evaluate_expression


def test_local_timestamp_to_instant_handles_dst_transitions(evaluate):
    expected = {
        "2023-03-12 01:59:59.999999": "2023-03-12 06:59:59.999999",
        "2023-03-12 02:30": "2023-03-12 07:30",
        "2023-11-05 01:30": "2023-11-05 05:30",
        "2023-11-05 02:00": "2023-11-05 07:00",
        "2023-10-01 02:15": "2023-10-01 06:15",
        "1969-12-31 18:59:59.5": "1969-12-31 23:59:59.5",
    }
    local_times = map(datetime.fromisoformat, expected)
    result = evaluate(
        lambda c: times.local_timestamp_to_instant(c, NEW_YORK),
        "timestamp_ntz",
        local_times,
    )
    assert result == [utc(text) for text in expected.values()]


def test_parse_iso_handles_format_variants(evaluate):
    result = evaluate(times.parse_iso, "string", REQUEST_TEXTS)
    assert result[:7] == [utc("2023-09-29 12:00")] * 6 + [
        utc("2023-09-29 12:00:00.123456")
    ]
    assert set(result[7:]) == {None}


def test_iso_text_disambiguates_repeated_dst_hour(evaluate):
    instants = [utc("2023-11-05 05:00:07.0459"), utc("2023-11-05 06:00"), None]
    assert evaluate(lambda c: times.iso_text(c, NEW_YORK), "timestamp", instants) == [
        "2023-11-05T01:00:07.045-04:00",
        "2023-11-05T01:00:00.000-05:00",
        None,
    ]
    assert evaluate(
        lambda c: times.iso_text(c, "Asia/Kathmandu"), "timestamp", instants[1:2]
    ) == ["2023-11-05T11:45:00.000+05:45"]


def test_month_bounds_handles_year_rollover():
    december = times.month_bounds(2023, 12, NEW_YORK)
    assert december == (utc("2023-12-01 05:00"), utc("2024-01-01 05:00"))


def test_parse_decimal_accepts_only_decimal_numbers(evaluate):
    texts = [
        " -4.07e1 ",
        ".5",
        "3.",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "40,7",
        "",
        None,
    ]
    assert (
        evaluate(numbers.parse_decimal, "string", texts)
        == [-40.7, 0.5, 3.0] + [None] * 7
    )


def test_format_double_uses_shortest_round_trip_representation(evaluate):
    def format_doubles(values) -> list[str]:
        return evaluate(lambda _: numbers.format_double("value"), "double", values)

    def count_digits(text: str) -> int:
        return len(Decimal(text).normalize().as_tuple().digits)

    expected = {
        40.0: "40.0",
        1e7: "1.0E7",
        2e23: "2.0E23",
        -1.05e-10: "-1.05E-10",
        0.001: "0.001",
    }
    assert format_doubles(expected) == list(expected.values())

    values = list(
        filter(math.isfinite, struct.unpack("500d", random.Random(1).randbytes(4_000)))
    )
    for value, text in zip(values, format_doubles(values)):
        assert float(text) == value and count_digits(text) == count_digits(repr(value))
