"""Test column functions against Python's arithmetic, string handling and JSON parser."""

import random
import sys
from datetime import UTC, date, datetime

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import collect_dict, collect_tuples
from waycairn.functions import arrays, geo, numbers, payloads, text, times


def apply_column_function(tables, data_type, values, function, *args):
    results = collect_dict(
        tables.of(f"n int, value {data_type}", enumerate(values)),
        "n",
        function(col("value"), *args),
    )
    return [results[n] for n in range(len(values))]


@pytest.mark.parametrize("decimals", [0, 1, 2, 4])
def test_rounding_and_formatting_use_the_exact_binary_value(tables, decimals):
    rng = random.Random(decimals)
    values = [n / 10 ** (decimals + 1) for n in range(-3005, 3005)] + [
        rng.uniform(-200, 200) for _ in range(2000)
    ]
    assert apply_column_function(
        tables, "double", values, numbers.round_exact, decimals
    ) == [round(v, decimals) for v in values]
    assert apply_column_function(
        tables, "double", values, numbers.format_fixed_decimals, decimals
    ) == [f"{v:.{decimals}f}" for v in values]


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.decimals(-180, 180, places=9).map(float), min_size=50, max_size=200))
def test_plain_decimal_uses_shortest_representation_without_exponent(
    tables, generated_values
):
    values = [
        *generated_values,
        0.0,
        -0.0,
        5e-4,
        -1.25e-7,
        40.0,
        0.1 + 0.2,
        12345678.5,
        2e10,
    ]
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert (
        apply_column_function(tables, "double", values, numbers.format_plain_decimal)
        == expected
    )


def test_haversine_matches_known_distance_and_is_clamped_and_null_safe(tables):
    pairs = [
        (0, 40.78, -3.96, 40.74, -4.05),
        (1, 8.0, 1.0, -8.0, -179.0),
        (2, None, 0.0, 0.0, 0.0),
    ]
    df = tables.of("n int, a double, b double, c double, d double", pairs)
    assert collect_dict(df, "n", geo.haversine_km(*map(col, "abcd"))) == {
        0: pytest.approx(8.788782),
        1: pytest.approx(20015.087),
        2: None,
    }


def test_strip_removes_all_unicode_whitespace_and_nothing_else(tables):
    whitespace = "".join(
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and not "\x1c" <= c <= "\x1f"
    )
    zero_width_prefixed = "\N{ZERO WIDTH SPACE}a"
    assert apply_column_function(
        tables,
        "string",
        [f"{whitespace}a b{whitespace}", whitespace, zero_width_prefixed],
        text.strip,
    ) == [
        "a b",
        "",
        zero_width_prefixed,
    ]


def test_content_uuid_depends_on_field_boundaries(tables):
    df = tables.of(
        "a string, b string",
        [("ab", "c"), ("a", "bc"), ("abc", None), (None, "abc"), ("ab", "c")],
    )
    ids = collect_tuples(df, text.content_uuid(col("a"), col("b")))
    assert len(set(ids)) == 4
    assert {len(value) for (value,) in ids} == {36}


def test_is_json_object_accepts_only_a_single_valid_object(tables):
    # All of these invalid payloads are synthetic.
    invalid = [
        '{"a": 1} thanks',
        "{'a': 1}",
        '{"a": 1',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    invalid += [
        '{"a": {"b": tru}}',
        '[{"a": 1}]',
        "[]",
        "null",
        '"text"',
        "7",
        "",
        None,
        "<html>",
    ]
    invalid += [
        '{"a":1}],"envelope_closed":true} junk',
        '{"a":1}],"more":[{"b":2}',
        '{"a":1},0] junk',
    ]
    valid = ["{}", ' \n{"a": [1, {"b": null}]}\t', '{"any_member": {"x": 1}}']
    assert (
        apply_column_function(
            tables, "string", invalid + valid, payloads.is_json_object
        )
        == [False] * 19 + [True] * 3
    )


def test_json_type_mismatch_does_not_affect_other_fields(tables):
    mistyped = '{"n": [1], "a": "x", "A": "y"}'
    parsed = apply_column_function(
        tables, "string", [mistyped], payloads.read_json, "struct<n: double, a: string>"
    )
    assert parsed == [{"n": None, "a": "x"}]


def test_dates_and_clock_times_are_parsed_strictly(tables):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-1",
        "2024-02-01\n",
        " 2024-02-01",
        "0000-01-01",
        "01/02/2024",
    ]
    assert (
        apply_column_function(tables, "string", date_strings, times.parse_date)
        == [date(2024, 2, 29)] + [None] * 6
    )
    time_strings = [
        "09:30",
        "23:59:59",
        "24:00",
        "9:30",
        "09:60",
        "09:30:60",
        "09:30\n",
        "noon",
    ]
    assert (
        apply_column_function(tables, "string", time_strings, times.parse_clock_time)
        == [34200, 86399] + [None] * 6
    )
    assert apply_column_function(
        tables, "int", [0, 86399], times.format_clock_time
    ) == ["00:00:00", "23:59:59"]


def test_timestamps_are_interpreted_in_utc(tables):
    timestamps = [
        datetime(2024, 1, 31, 23, 59, 59, 500, UTC),
        datetime(1969, 12, 31, 0, 30, tzinfo=UTC),
    ]
    assert apply_column_function(tables, "timestamp", timestamps, times.utc_date) == [
        ts.date() for ts in timestamps
    ]
    assert apply_column_function(
        tables, "timestamp", timestamps, times.format_iso_timestamp
    ) == [ts.isoformat() for ts in timestamps]
    assert apply_column_function(
        tables, "timestamp", timestamps, times.utc_hour_start
    ) == [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]


def test_distinct_non_empty_preserves_first_seen_order(tables):
    names = [["b", "", "a", None, "b", "c"]]
    assert apply_column_function(
        tables, "array<string>", names, arrays.distinct_non_empty, 2
    ) == [["b", "a"]]
