import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tallyworks.functions import amounts, parsing, periods
from tests.support import make_df, rows, settings_of

# Input strings and expected values for each parser. The malformed inputs are synthetic.
PARSING_CASES = {
    parsing.parse_integer: {
        " +007 ": 7,
        "-2147483648": -(2**31),
        "0" * 50 + "1": 1,
        **dict.fromkeys(
            ["", " ", "7.0", "2147483648", "1_0", "٣", "5\n", "\t5", "- 1", None]
        ),
    },
    parsing.parse_year: {
        " +02019": 2019,
        "1": 1,
        "9999": 9999,
        **dict.fromkeys(["0", "-2019", "10000", "2019.0", "FY2019", ""]),
    },
    parsing.parse_amount: {
        "200.005": Decimal("200.01"),
        "-200.005": Decimal("-200.01"),
        "0.00" + "4" + "9" * 60: Decimal(0),
        " .5": Decimal("0.50"),
        "+7.": Decimal(7),
        "-1.5E-1": Decimal("-0.15"),
        "0e999999999999": Decimal(0),
        "1e-999999999": Decimal(0),
        "9999999999999.994": Decimal("9999999999999.99"),
        **dict.fromkeys(
            ["9999999999999.995", "1e13", "1e999999999", "NaN", "1,5", ".", "1d", ""]
        ),
    },
    parsing.parse_date: {
        "2022-1-5": date(2022, 1, 5),
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        **dict.fromkeys(
            ["2023-02-29", "0000-01-01", "2022", "2022-01-05 00:00", " 2022-01-05"]
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", PARSING_CASES)
def test_parses_valid_input_and_returns_null_for_malformed_input(spark, parse, ansi):
    input_df = make_df(
        spark, "text string", [(text,) for text in PARSING_CASES[parse]]
    ).repartition(2)
    with settings_of(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(input_df.select("text", parse("text")).collect())
            == PARSING_CASES[parse]
        )


def test_period_key_clamps_month_and_propagates_null(spark):
    months_df = make_df(spark, "month int", [(None,), (-1,), (0,), (7,), (13,)])
    actual_df = months_df.withColumn(
        "period", periods.period_key(lit(2022), col("month"))
    )
    assert rows(actual_df) == [
        (None, None),
        (-1, 202201),
        (0, 202201),
        (7, 202207),
        (13, 202212),
    ]


def test_period_quarters_differ_from_calendar_quarters(spark):
    periods_df = make_df(
        spark, "period_id int", [(202200 + month,) for month in range(1, 14)]
    )
    actual = rows(
        periods_df.withColumns(periods.period_parts()), "period_month", "period_quarter"
    )
    assert [quarter - 20220 for _, quarter in actual] == [
        1,
        1,
        1,
        2,
        2,
        2,
        2,
        3,
        3,
        3,
        3,
        4,
        4,
    ]


def test_period_end_is_null_for_invalid_periods(spark):
    expected = {
        202402: date(2024, 2, 29),
        **dict.fromkeys([None, 202413, 202400, 5, -202401, 1000001]),
    }
    periods_df = make_df(spark, "period_id int", [(period,) for period in expected])
    assert (
        dict(periods_df.withColumn("end", periods.period_end()).collect()) == expected
    )


def test_prior_year_value_uses_same_month_not_previous_row(spark):
    series = [(None, 9), (-(2**31), 8), (202001, 1), (202002, None)]
    series += [(202101, 3), (202102, 4), (202301, 5)]
    actual_df = make_df(spark, "period_id int, value int", series).select(
        "period_id", periods.prior_year_value("value")
    )
    assert [prior_value for _, prior_value in rows(actual_df)] == [0, 0, 0, 0, 1, 0, 0]


def make_fractions_df(spark, pairs):
    return make_df(spark, "top decimal(26,2), bottom decimal(26,2)", pairs).repartition(
        2
    )


def test_ratio_rounds_once_half_away_from_zero(spark):
    rng = random.Random(1)
    cents = [
        (rng.randint(-(10**12), 10**12), rng.randint(100, 10**9)) for _ in range(300)
    ]
    cents += [
        (12345, 100000),
        (-12345, 100000),
        (12345 * 10**15 - 1, 10**20),
        (1, -20000),
        (0, 5),
    ]
    pairs = [
        (Decimal(numerator).scaleb(-2), Decimal(denominator).scaleb(-2))
        for numerator, denominator in cents
    ]
    input_df = make_fractions_df(spark, pairs)
    for numerator, denominator, actual in input_df.select(
        "*", amounts.ratio(input_df.top, input_df.bottom)
    ).collect():
        exact_ratio = Context(prec=60).divide(numerator, denominator)
        assert actual == exact_ratio.quantize(Decimal("0.0001"), ROUND_HALF_UP)


def test_ratio_is_null_for_zero_denominator_or_null_operand(spark):
    pairs = [(Decimal(1), Decimal(0)), (Decimal(1), None), (None, Decimal(1))]
    input_df = make_fractions_df(spark, pairs)
    assert (
        rows(input_df.select(amounts.ratio(input_df.top, input_df.bottom)))
        == [(None,)] * 3
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("top", ["1000000000.00", "123456789012345678901234.56"])
def test_ratio_raises_on_kpi_overflow(spark, top, ansi):
    input_df = make_fractions_df(spark, [(Decimal(top), Decimal("0.01"))])
    with settings_of(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="too large for a KPI"):
            input_df.select(amounts.ratio(input_df.top, input_df.bottom)).collect()
