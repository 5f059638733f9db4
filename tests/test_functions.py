"""Tests for column expressions, using Python's exact arithmetic as the reference."""

import math
import re
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cineledger.functions.instants import timestamp_literal, utc_date
from cineledger.functions.parsing import parse_date, parse_double, parse_long
from cineledger.functions.rounding import mean_half_even, mean_half_up, round_binary
from cineledger.session import create_report_df
from tests import support

NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
NUMBER_TEXTS = st.from_regex(
    r" ?[+-]?[0-9]{0,21}(\.[0-9]{0,2}0{0,40}[01]?)?([eE][+-]?[0-9]{1,2})? ?",
    fullmatch=True,
)
FEW_EXAMPLES = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def evaluate(spark, schema, input_rows, *columns):
    return [
        tuple(row)
        for row in create_report_df(spark, input_rows, schema)
        .select(*columns)
        .collect()
    ]


def read_number(text):
    if text is None or not NUMBER_PATTERN.fullmatch(text):
        return None, None
    exact_value = Fraction(Decimal(text))
    float_value = float(text)
    is_int64 = exact_value.denominator == 1 and -(2**63) <= exact_value < 2**63
    return int(exact_value) if is_int64 else None, (
        float_value if math.isfinite(float_value) else None
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@FEW_EXAMPLES
@given(
    st.lists(
        NUMBER_TEXTS | st.text("019.e+- ,\n", max_size=5), min_size=40, max_size=60
    )
)
@example(
    [
        "1e6",
        "12.0",
        ".5",
        "+7",
        " 8 ",
        "12.5",
        "1,200",
        "",
        None,
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "7\n",
        "٣",
    ]
)
@example(
    [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "9007199254740993.0",
        "1e400",
        "1e-400",
        "0.99999999999999999999",
    ]
)
def test_numbers_are_parsed_exactly(spark, ansi, texts):
    with support.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate(
            spark,
            {"t": "string"},
            zip(texts),
            parse_long(F.col("t")),
            parse_double(F.col("t")),
        )
    assert actual == list(map(read_number, texts))


def test_extreme_exponents_are_not_expanded(spark):
    texts = ["1e-999999999", "1e999999999", "0e99999999999"]
    assert evaluate(spark, {"t": "string"}, zip(texts), parse_long(F.col("t"))) == [
        (None,),
        (None,),
        (0,),
    ]


def test_parses_only_valid_full_iso_dates(spark):
    valid_cases = {"2012-02-29": date(2012, 2, 29), "0001-01-01": date(1, 1, 1)}
    invalid_cases = dict.fromkeys(
        [
            "2010",
            "2010-1-1",
            "2011-02-29",
            "0000-01-01",
            " 2010-01-01",
            "2010-01-01\n",
            "2010-01-01T00",
            "",
        ]
    )
    actual = evaluate(
        spark,
        {"t": "string"},
        zip(valid_cases | invalid_cases),
        "t",
        parse_date(F.col("t")),
    )
    assert dict(actual) == valid_cases | invalid_cases


def test_binary_rounding_matches_numpy(spark):
    actual = (
        spark.range(20_000)
        .select(round_binary(F.col("id") / 2000, 3))
        .toArrow()[0]
        .to_numpy()
    )
    assert np.array_equal(actual, (np.arange(20_000) / 2000).round(3))


@pytest.mark.parametrize("places", [0, 2, 3])
def test_means_round_half_to_even_only_on_exact_ties(spark, places):
    half_unit = Decimal(5).scaleb(-places - 1)
    epsilon = Decimal("1e-20")
    cases = [
        (half_unit * k * n + delta, n)
        for k in range(1, 9)
        for n in (1, 3, 70_001)
        for delta in (-epsilon, 0, epsilon)
    ]
    actual = evaluate(
        spark,
        {"total": "decimal(38,20)", "n": "bigint"},
        cases,
        mean_half_even(F.col("total"), F.col("n"), places),
    )
    assert actual == [
        (float(round(Fraction(total) / n, places)),) for total, n in cases
    ]


def test_integer_means_round_half_away_from_zero(spark):
    cases = [
        (Decimal(5), 2),
        (Decimal(-5), 2),
        (Decimal(7), 3),
        (Decimal(-8), 3),
        (None, 0),
    ]
    actual = evaluate(
        spark,
        {"total": "decimal(32,0)", "n": "bigint"},
        cases,
        mean_half_up(F.col("total"), F.col("n")),
    )
    assert actual == [(3,), (-3,), (2,), (-3,), (None,)]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2026, 3, 1, 0, 0, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    with support.settings(spark, {"spark.sql.session.timeZone": "Pacific/Honolulu"}):
        actual = (
            spark.range(1)
            .select(*(utc_date(timestamp_literal(ts)) for ts in timestamps))
            .first()
        )
    assert list(actual) == [ts.date() for ts in timestamps]
