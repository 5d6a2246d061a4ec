"""Tests for column expressions against manually verified values. All input text is synthetic."""

import datetime as dt
import math

import pytest
from pyspark.sql.functions import array, array_max, col, expr, lit, timestamp_seconds

from tests.support import make_df
from tickertone.functions import dates, numbers, text, tone


def assert_expression_results(spark, dtype, cases, expression):
    """Assert that ``expression`` maps each key of ``cases`` to its value."""
    df = make_df(spark, f"place int, value {dtype}", enumerate(cases))
    results = df.select("place", expression(col("value"))).orderBy("place").collect()
    assert dict(zip(cases, (row[1] for row in results))) == cases


def test_clean_text(spark):
    cases = {
        None: "",
        "Steel is NOT going up!!! https://x.example/a": "steel going",
        "Q3 profit +12.5% ||| don't sell": "q3 profit 12 5 sell",
        "awww! café": "caf",
        "Gonna buy, cannot wait; wannabe 1gotta lemme_go": "gon na buy wait wannabe 1gotta lem go",
        "http://a.example\u00a0gain www.b\u200bloss": "gain",
        "http www wwwhttp": "http www",
        "buy buy the dip": "buy buy dip",
        "it is what it is": "",
        "\u212aelvin": "kelvin",
    }
    assert_expression_results(spark, "string", cases, text.clean_text)


def test_clean_text_handles_empty_and_special_character_stop_words(spark):
    assert_expression_results(
        spark,
        "string",
        {"the dip": "the dip"},
        lambda value: text.clean_text(value, []),
    )
    stop_words = ["it's", "\\", "", "dip"]
    assert_expression_results(
        spark,
        "string",
        {"the dip it's": "the it s"},
        lambda value: text.clean_text(value, stop_words),
    )


def test_is_blank(spark):
    assert_expression_results(
        spark,
        "string",
        {None: True, "": True, " \u00a0\n": True, " a ": False},
        text.is_blank,
    )


def test_cleaned_text_splits_into_tokens(spark):
    assert_expression_results(
        spark, "string", {"": [], "buy buy": ["buy", "buy"]}, text.split_cleaned
    )


def test_parse_decimal(spark):
    valid = {
        "1.5": 1.5,
        " -2 ": -2.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1.25E2": 125.0,
        "1e-999": 0.0,
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            ".",
            "-",
            "abc",
            "NaN",
            "inf",
            "1d",
            "2f",
            "0x1F",
            "1e",
            "1e999",
            "1\n",
            "１",
        ]
    )
    assert_expression_results(
        spark, "string", {**valid, **invalid}, numbers.parse_decimal
    )


def test_integer_parsing_is_exact(spark):
    valid = {
        "310": 310,
        "+310.0": 310,
        "3.1e2": 310,
        "3100e-1": 310,
        "0.031e4": 310,
        "-0.0": 0,
        "0e99999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.000": -(2**63),
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            "1.5",
            "31e-1",
            "1d",
            "9223372036854775808",
            "1e19",
            "1e-40",
            f"1.{'0' * 40}1",
        ]
    )
    edge_cases = dict.fromkeys(["1e99999999999", "1e-99999999", "0x0p0", "1\n"])
    assert_expression_results(
        spark, "string", {**valid, **invalid, **edge_cases}, numbers.parse_whole
    )


def test_non_finite_values_and_lossy_casts_become_null(spark):
    non_finite = {math.nan: None, math.inf: None, -math.inf: None, None: None}
    assert_expression_results(
        spark, "double", {1.5: 1.5, **non_finite}, numbers.finite_or_null
    )
    bigint_cases = {2.0: 2, 1.5: None, 1e30: None, **non_finite}
    assert_expression_results(
        spark,
        "double",
        bigint_cases,
        lambda value: numbers.try_cast_number(value, "double", "bigint"),
    )


def test_safe_ratio_and_huber_loss(spark):
    assert_expression_results(
        spark,
        "bigint",
        {0: 3.0, 4: 0.75},
        lambda total: numbers.safe_ratio(lit(3), total),
    )
    assert_expression_results(
        spark, "double", {0.5: 0.125, 1.0: 0.5, -3.0: 2.5}, numbers.huber_loss
    )


def test_timestamp_strings_convert_to_utc_dates(spark):
    cases = {
        "2024-01-08": dt.date(2024, 1, 8),
        "2024-01-08 23:59:59.5": dt.date(2024, 1, 8),
        "2024-01-08 00:00:00+05:30": dt.date(2024, 1, 7),
        "2024-01-08 20:30:00-03:30": dt.date(2024, 1, 9),
        "2024-01-08 23:50:00-00:15": dt.date(2024, 1, 9),
        "2024-01-08 00:00:00+25:00": dt.date(2024, 1, 6),
        "2024-01-08 00:00:00+05:60": None,
        "2023-02-29": None,
        "Date": None,
    }
    assert_expression_results(
        spark, "string", cases, lambda value: dates.utc_day(value, "string")
    )


def test_time_conversions_ignore_session_time_zone(spark):
    # 00:30 on this date falls in a DST gap in the session time zone.
    dst_gap_time = dt.datetime(2017, 10, 15, 0, 30)
    epoch_seconds = dates.day_to_epoch(dst_gap_time.date()) + 1800
    assert_expression_results(
        spark,
        "bigint",
        {epoch_seconds: dst_gap_time, 2**32: dt.datetime(2106, 2, 7, 6, 28, 16)},
        dates.epoch_to_timestamp,
    )
    date_cases = {epoch_seconds: dst_gap_time.date(), -1: dt.date(1969, 12, 31)}
    assert_expression_results(spark, "bigint", date_cases, dates.epoch_to_day)
    assert_expression_results(
        spark,
        "bigint",
        date_cases,
        lambda value: dates.utc_day(timestamp_seconds(value), "timestamp"),
    )
    offset_cases = {
        0: "2017-10-15 00:30:00+00:00",
        -15: "2017-10-15 00:15:00-00:15",
        330: "2017-10-15 06:00:00+05:30",
    }
    assert_expression_results(
        spark,
        "int",
        offset_cases,
        lambda offset: dates.format_exchange_timestamp(
            expr(f"TIMESTAMP_NTZ '{dst_gap_time}.9'"), offset
        ),
    )


def test_last_day_before_session_is_a_completed_utc_day(spark):
    cases = {
        330: dt.date(2024, 1, 6),
        1: dt.date(2024, 1, 6),
        0: dt.date(2024, 1, 7),
        -300: dt.date(2024, 1, 7),
    }
    assert_expression_results(
        spark,
        "int",
        cases,
        lambda offset: dates.last_day_before_session(lit(dt.date(2024, 1, 8)), offset),
    )


def test_lookback_start():
    assert dates.lookback_start(dt.date(2026, 1, 1)) == dt.date(2010, 1, 5)


def test_labels_from_probabilities(spark):
    cases = {
        (0.10, 0.80, 0.10): ["Positive", "Positive"],
        (0.10, 0.20, 0.70): ["Negative", "Negative"],
        (0.65, 0.05, 0.30): ["Neutral", "Positive"],
        (0.64, 0.35, 0.01): ["Neutral", "Negative"],
        (0.40, 0.40, 0.20): ["Neutral", "Negative"],
        (0.20, 0.40, 0.40): ["Positive", "Positive"],
        None: [None, "Negative"],
    }

    def classify(probs):
        return array(
            tone.top_label(probs),
            tone.binary_sentiment(tone.top_label(probs), array_max(probs)),
        )

    assert_expression_results(spark, "array<double>", cases, classify)


def test_softmax_is_stable_for_large_logits(spark):
    (probs,) = (
        spark.range(1).select(tone.softmax(lit([1e6, 1e6 - math.log(3), -1e6]))).first()
    )
    assert probs == pytest.approx([0.75, 0.25, 0])
