"""Tests for SQL expression builders, using Python arithmetic and datetimes as the reference."""

from datetime import datetime
from fractions import Fraction
from statistics import stdev

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import ArrayType

from skytally.functions import clock, exact
from skytally.functions.strict_json import decode_json
from skytally.schemas import DOUBLE, LONG, TEXT, TIME, make_schema
from skytally.session import create_local_df
from tests.support.builders import reading, make_readings_df
from tests.support.compare import values

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def round_half_away_from_zero(number: Fraction) -> int:
    return int(number + Fraction(1, 2) * (1 if number > 0 else -1))


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    pairs = [
        (total, count)
        for total in range(-12, 13)
        for count in (-4, -3, -2, 1, 2, 3, 4, 8)
    ]
    pairs += [(10_000, 20_001), (10**15 + 1, 2 * 10**15), (10**15 - 1, 2 * 10**15)]
    df = create_local_df(spark, pairs, make_schema(total=LONG, n=LONG))
    actual = values(df.selectExpr(f"{exact.rounded_ratio('total', 'n')} AS r"), "r")
    assert actual == [
        round_half_away_from_zero(Fraction(*pair)) / 100 for pair in pairs
    ]
    assert "-0.0" not in map(str, actual)


def test_ratios_with_zero_denominator_are_null(spark):
    row = (
        spark.range(1)
        .selectExpr(exact.rounded_ratio("5", "id"), exact.ratio("5", "id"))
        .first()
    )
    assert tuple(row) == (None, None)


def test_statistics_stay_accurate_for_trillions_of_rows(spark):
    count = 4 * 10**12
    total = count * 100_001
    sum_of_squares = count // 2 * (100_000**2 + 100_002**2)
    stats_df = spark.range(1).selectExpr(
        exact.rounded_ratio(f"{total}L", f"{count}L"),
        exact.stddev_from_sums(
            f"{count}L", f"{total}L", exact.to_wide_decimal(str(sum_of_squares))
        ),
        exact.percentage(f"{count // 8}L", f"{count}L"),
    )
    assert tuple(stats_df.first()) == (1000.01, pytest.approx(0.01), 12.5)


@few_examples
@given(st.lists(st.integers(-99_999, 99_999), min_size=2, max_size=40))
def test_sample_stddev_matches_python_stdev(spark, hundredths):
    readings_df = make_readings_df(
        spark, *(reading(temp=value / 100) for value in hundredths)
    )
    actual = readings_df.selectExpr(exact.sample_stddev("temperature_f")).first()[0]
    assert actual == pytest.approx(stdev(hundredths) / 100, rel=1e-12, abs=0)


def test_sample_stddev_rounds_half_up(spark):
    readings_df = make_readings_df(
        spark, *(reading(temp=temp) for temp in (70, 70, 70, 70.01))
    )
    assert (
        readings_df.selectExpr(
            exact.sample_stddev("temperature_f", rounded=True)
        ).first()[0]
        == 0.01
    )


@few_examples
@given(st.lists(st.datetimes(), min_size=20, max_size=40))
def test_timestamp_functions_match_naive_datetimes(spark, timestamps):
    timestamps = [
        *timestamps,
        datetime(2024, 3, 10, 2, 30, 0, 120_000),
        datetime.min,
        datetime.max,
    ]
    result_df = create_local_df(
        spark, [(ts,) for ts in timestamps], make_schema(t=TIME)
    ).selectExpr(
        clock.hour_start("t"),
        clock.month_start("t"),
        clock.format_timestamp("t"),
        clock.parse_rfc3339(clock.format_rfc3339("t")),
        clock.micros_between(clock.time_literal(datetime.min), "t"),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (
            ts.replace(minute=0, second=0, microsecond=0),
            datetime(ts.year, ts.month, 1),
            ts.isoformat(" ", "seconds"),
            ts,
            (ts - datetime.min) // datetime.resolution,
        )
        for ts in timestamps
    ]


def test_json_is_decoded_without_coercion(spark):
    schema = make_schema(
        name=TEXT, size=LONG, parts=ArrayType(make_schema(weight=DOUBLE, tag=TEXT))
    )
    parse_error = "not a complete JSON object"
    # These documents are synthetic, and most are intentionally invalid.
    expected_errors = {
        "{}": None,
        '{"name": null, "parts": [null, {"weight": 1}], "other": [{"name": 5}]}': None,
        '{"name": "12", "parts": [{"tag": "true"}, {"tag": "[x"}], "unparsed": "x"}': None,
        '{"name": 12}': "$.name is not a string",
        '{"name": 1e400}': "$.name is not a string",
        '{"name": {"a": 1}}': "$.name is not a string",
        '{"size": 1.0}': "$.size is not a 64-bit integer",
        '{"size": "1"}': "$.size is not a 64-bit integer",
        '{"size": 9223372036854775808}': "$.size is not a 64-bit integer",
        '{"parts": {}}': "$.parts is not a list",
        '{"parts": [7]}': "$.parts[] is not an object",
        '{"parts": [{"weight": "NaN"}]}': "$.parts[].weight is not a number",
        '{"parts": [{}, {"tag": false}]}': "$.parts[].tag is not a string",
        "[{}]": "$ is not an object",
        '{"other": NaN}': parse_error,
        '{"size": 1,}': parse_error,
        '{"size": 01}': parse_error,
        "{'size': 1}": parse_error,
        '{"size": 1': parse_error,
        '{"other": [1, }': parse_error,
        "": parse_error,
        None: parse_error,
    }
    df = create_local_df(
        spark, [(text,) for text in expected_errors], make_schema(text=TEXT)
    )
    assert (
        dict(values(df.select("text", decode_json("text", schema)), "text", "flaw"))
        == expected_errors
    )
