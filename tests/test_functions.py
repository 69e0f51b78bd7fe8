"""Tests that compare column expressions against exact arithmetic and Python's standard library parsers."""

import csv
import io
import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.odd_tables import EDGE_CASE_STRINGS, BAD_DATES, BAD_TIMES
from tests.support import create_df, tuples
from tillbook import schemas
from tillbook.functions import csv_text, dates, money


def round_half_up(value: Fraction, places: int) -> Decimal:
    unscaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-places)


@pytest.mark.parametrize("places", [1, 2])
def test_percent_rounds_half_away_from_zero(spark, places):
    randint = random.Random(1).randint
    pairs = [
        (Decimal(randint(-9999, 9999)) / 100, Decimal(randint(1, 400) * (-1) ** n))
        for n in range(2000)
    ]
    df = create_df(spark, "part decimal(38,2), whole decimal(38,2)", pairs)
    for part, whole, actual in tuples(
        df.select("*", money.percent("part", "whole", places))
    ):
        assert actual == round_half_up(100 * Fraction(part) / Fraction(whole), places)


def test_ratio_of_large_totals_avoids_double_rounding(spark):
    just_under_half = (Decimal("4999999999999999.99"), Decimal(10**18))
    df = create_df(spark, "a decimal(38,2), b decimal(38,2)", [just_under_half])
    assert tuples(df.select(money.ratio("a", "b"), money.round_to_cents("a / b"))) == [
        (Decimal("0.00"), Decimal("0.01"))
    ]


def test_ratio_returns_null_for_zero_divisor_or_null_operand(spark):
    df = create_df(spark, "a int, b int", [(1, 0), (1, None), (None, 1)])
    assert tuples(df.select(money.ratio("a", "b"))) == [(None,)] * 3


def test_parse_date_strict_accepts_only_valid_iso_dates(spark):
    texts = [
        "2024-02-29",
        "0001-01-01",
        "9999-12-31",
        None,
        "٢٠٢٤-01-01",
        "+024-01-01",
        *BAD_DATES,
    ]
    df = create_df(spark, "text string", [(text,) for text in texts])
    actual = tuples(
        df.select(dates.parse_date_strict("text"), dates.is_malformed_date("text"))
    )
    assert actual[:4] == [
        (date(2024, 2, 29), False),
        (date.min, False),
        (date.max, False),
        (None, False),
    ]
    assert set(actual[4:]) == {(None, True)}


def test_combine_date_time_preserves_time_in_dst_gap(spark):
    df = create_df(
        spark,
        "day date, time string",
        [(date(2024, 3, 10), time) for time in ["02:30:07", None, *BAD_TIMES]],
    )
    timestamps_df = df.withColumn("at", dates.combine_date_time("day", "time"))
    actual = tuples(timestamps_df.select("at", dates.truncate_to_hour("at")))
    assert actual[0] == (datetime(2024, 3, 10, 2, 30, 7), datetime(2024, 3, 10, 2))
    assert set(actual[1:]) == {(None, None)}


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_record_round_trips_python_csv_output(spark, quoting):
    fields = [*EDGE_CASE_STRINGS, '"' * 100_000, ""]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    record_df = create_df(
        spark, "text string", [(buffer.getvalue().removesuffix("\r\n"),)]
    )
    fields_df = record_df.select(
        csv_text.split_record("text").alias("fields")
    ).selectExpr("explode(fields) as field")
    assert tuples(fields_df.select(csv_text.strict_cast("field", schemas.TEXT))) == [
        (field or None,) for field in fields
    ]


def test_split_record_returns_null_for_malformed_quoting(spark):
    # Synthetic records, deliberately malformed.
    malformed = ['a,"b', 'a"b', '"a"b', ' "a"', "a\nb", '"a"\n']
    df = create_df(spark, "text string", [(text,) for text in malformed])
    assert tuples(df.select(csv_text.split_record("text"))) == [(None,)] * len(
        malformed
    )


def test_strict_cast_rejects_malformed_or_unrepresentable_numbers(spark):
    texts = [
        "-007",
        "1.5",
        "2147483648",
        "1.005",
        "1e3",
        "+1",
        " 1",
        "1.",
        "٣",
        "1\n",
        "9" * 17,
    ]
    df = create_df(spark, "text string", [(text,) for text in texts])
    actual = tuples(
        df.select(
            csv_text.strict_cast("text", schemas.INT),
            csv_text.strict_cast("text", schemas.MONEY),
        )
    )
    assert actual[:3] == [(-7, -7), (None, Decimal("1.5")), (None, 2147483648)]
    assert set(actual[3:]) == {(None, None)}
