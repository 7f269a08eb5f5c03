from datetime import datetime, timezone
from decimal import Decimal
from fractions import Fraction
from math import floor
from random import Random

import pyarrow as pa
import pytest

from tallyport.functions import numbers, periods, text
from tallyport.functions.expressions import literal


def evaluate_expression(spark, expression: str, inputs: list) -> list:
    """Evaluate ``expression`` on a string column ``x`` and return one result per input."""
    df = spark.createDataFrame(pa.table({"x": pa.array(inputs, pa.string())}))
    return df.selectExpr(expression).toArrow().column(0).to_pylist()


def assert_evaluates_to(spark, expression: str, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, list(expected))))
        == expected
    )


def test_number_parses_decimal_and_scientific_notation(spark):
    expected = {
        " 1.0005 ": "1.001",
        "-1.0005": "-1.001",
        "2.9869079442E7": "29869079.442",
        ".5": "0.5",
    }
    assert_evaluates_to(
        spark, numbers.number("x"), {x: Decimal(value) for x, value in expected.items()}
    )


@pytest.mark.parametrize("reader", [numbers.number, numbers.finite_double])
def test_invalid_numbers_parse_as_null(spark, reader):
    invalid = [
        None,
        "",
        "nan",
        "Infinity",
        "1,250.5",
        "1e999",
        "1d",
        "0x10",
        "\t5",
        "1e-999999999",
    ]
    assert_evaluates_to(spark, reader("x"), dict.fromkeys(invalid))


@pytest.mark.parametrize("places", [0, 2, 4])
def test_rounded_ratio_matches_exact_half_up_rounding(spark, places):
    rng = Random(places)
    # The second ratio is just below a tie, so double rounding would incorrectly round it up.
    pairs = [(5, 10 ** (places + 1)), (5 * 10**18 - 1, 10 ** (places + 19))]
    for _ in range(300):
        magnitude = 10 ** rng.randrange(1, 20)
        pairs.append(
            (
                rng.randrange(-magnitude, magnitude),
                rng.choice([-8, 3, 2000, magnitude + 1]),
            )
        )

    def divide_half_up(dividend: int, divisor: int) -> Decimal:
        exact = Fraction(dividend, divisor) * 10**places
        units = floor(abs(exact) + Fraction(1, 2))
        return Decimal(-units if exact < 0 else units).scaleb(-places)

    dividend, divisor = (f"CAST(split(x, '/')[{n}] AS DECIMAL(28,3))" for n in (0, 1))
    expected = {f"{a}/{b}": divide_half_up(a, b) for a, b in pairs} | {"1/0": None}
    assert_evaluates_to(
        spark, numbers.rounded_ratio(dividend, divisor, places), expected
    )


def test_is_valid_period_requires_strict_yyyymm_format(spark):
    invalid = ["202300", "202313", "202301\n", " 202301", "2023-1", "２０２３01", None]
    assert_evaluates_to(
        spark,
        periods.is_valid_period("x"),
        {"202312": True} | dict.fromkeys(invalid, False),
    )


def test_timestamps_use_utc_regardless_of_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    dst_gap_timestamp = "2025-03-09T02:30:00+07:00"
    expected = {
        dst_gap_timestamp: datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc),
        "2025-02-30T00:00:00": None,
        "2025-03-09": None,
    }
    assert_evaluates_to(session, periods.parse_utc_timestamp("x"), expected)
    round_trip_expr = periods.format_utc_timestamp(periods.parse_utc_timestamp("x"))
    assert_evaluates_to(
        session, round_trip_expr, {dst_gap_timestamp: "2025-03-09T02:30:00+00:00"}
    )


def test_clean_label_normalizes_whitespace_before_truncating(spark):
    expected = {" a\xa0\n\tb\N{EM SPACE}cde": "a b c", None: "", "🚢" * 9: "🚢" * 5}
    assert_evaluates_to(spark, text.clean_label("x", 5), expected)


def test_slugify(spark):
    assert_evaluates_to(
        spark,
        text.slugify("x"),
        {"  MFN rate | São 2016!": "mfn_rate_s_o_2016", "***": ""},
    )


def test_literal_escapes_quotes_and_backslashes(spark):
    raw_text = "it's \\ {a} \\'"
    assert evaluate_expression(spark, literal(raw_text), [""]) == [raw_text]
