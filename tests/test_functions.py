"""Tests for column expressions, focusing on edge cases where Spark built-ins behave differently."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from linemill.functions import formats, hashing, numbers, text, times
from tests.support import make_df, collect_tuples


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        df = make_df(spark, [(value,) for value in cases], f"x {data_type}")
        assert dict(collect_tuples(df.select("x", column_fn(F.col("x"))))) == cases

    return assert_cases


def test_split_drops_only_trailing_empty_fields(check):
    cases = {
        "a#b##": ["a", "b"],
        "a##b": ["a", "", "b"],
        "#a": ["", "a"],
        "##": [],
        "": [""],
    }
    check(
        lambda line: text.split_fields(line, "#"),
        {**cases, None: None, " # ": [" ", " "]},
    )


@pytest.mark.parametrize(
    "separator", [".", "|", "\\", "d", "\x01", "，", "::", "\U0001f600"]
)
def test_separator_is_literal(check, separator):
    line = separator.join(["a", "", "b", "", ""])
    check(lambda value: text.split_fields(value, separator), {line: ["a", "", "b"]})


def test_multichar_separator_matches_left_to_right(check):
    check(
        lambda line: text.split_fields(line, "::"), {"a:::": ["a", ":"], "a::::": ["a"]}
    )


def test_decode_utf8_replaces_each_invalid_sequence(check):
    rng = random.Random(1)
    edge_case_bytes = b"A\x80\x90\xa0\xbf\xc0\xc2\xe0\xe4\xed\xf0\xf4\xff"
    values = [
        bytes(rng.choices(edge_case_bytes, k=rng.randrange(6))) for _ in range(500)
    ]
    check(
        text.decode_utf8,
        {value: value.decode(errors="replace") for value in values},
        "binary",
    )


def test_url_host(check):
    cases = {
        "HTTPS://Shop.Example:443/a?b#c": "shop.example",
        "shop.example/a": "shop.example",
        "a/b?to=http://c.example": "c.example",
        "http://ÉX": "Éx",
        "http:///path": "",
    }
    check(text.url_host, cases)


def test_to_int_parses_strictly(check):
    valid = {"7": 7, "+7": 7, "-007": -7, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    invalid = ["", " 7", "7 ", "7\n", "7.0", "1e3", "+", "７", "2147483648", None]
    check(numbers.to_int, {**valid, **dict.fromkeys(invalid)})


def test_to_double_parses_strictly(check):
    invalid = ["1.", ".5", "1e2", "NaN", "Infinity", "1,5", "1.5d", " 1"]
    check(
        numbers.to_double,
        {"19.80": 19.8, "+2": 2.0, "-0.5": -0.5, **dict.fromkeys(invalid)},
    )


def test_fixed_point_rounds_decimal_strings_half_up(check):
    cases = {"1.005": "1.01", "-2.675": "-2.68", "+007": "7.00", "0.004": "0.00"}
    large_cases = {"1234.5": "1234.50", "1" + "0" * 40: "1" + "0" * 40 + ".00"}
    check(numbers.fixed_point, cases | large_cases)


def test_fixed_point_supports_arbitrary_precision(check):
    digits = "1234567890" * 4
    carry_cases = {
        f"-{'9' * 400}.995": f"-1{'0' * 400}.00",
        "0.995": "1.00",
        "19.0949": "19.09",
    }
    cases = {f"{digits}.005": f"{digits}.01", "-0.004": "0.00", "1e2": None}
    check(numbers.fixed_point, cases | carry_cases)


def test_to_millisecond_time_parses_strictly(check):
    invalid = [
        "2014-12-01 02:20:42.76",
        "2014-12-01 02:20:42",
        "2014-12-01T02:20:42.760",
        "2014-02-30 00:00:00.000",
        "2014-12-31 24:00:00.000",
        "0000-01-01 00:00:00.000",
    ]
    in_dst_gap = {"2023-03-12 02:30:00.250": datetime(2023, 3, 12, 2, 30, 0, 250_000)}
    check(times.to_millisecond_time, {**in_dst_gap, **dict.fromkeys(invalid)})


def test_to_compact_time_parses_strictly(check):
    invalid = [
        "202403011416",
        "202403011416000",
        "20240230000000",
        "20240301240000",
        "20240301000060",
    ]
    valid = {"20240310023000": datetime(2024, 3, 10, 2, 30)}
    check(times.to_compact_time, {**valid, **dict.fromkeys(invalid)})


def test_epoch_units_and_range(check):
    in_millis = {
        978300760: datetime(1970, 1, 12, 7, 45, 0, 760_000),
        253402300800000: None,
    }
    in_seconds = {
        978300760: datetime(2000, 12, 31, 22, 12, 40),
        -62135596800: datetime(1, 1, 1),
    }
    check(times.epoch_to_timestamp, in_millis, "bigint")
    check(
        lambda x: times.epoch_to_timestamp(x, "s"),
        {**in_seconds, 2**63 - 1: None},
        "bigint",
    )


def test_time_arithmetic_ignores_session_timezone(check):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 5)
    check(times.hour_start, {dst_gap_time: datetime(2024, 3, 10, 2)}, "timestamp_ntz")
    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59, 999_000)
    check(
        times.epoch_millis,
        {dst_gap_time: 1710037805000, pre_epoch_time: -1},
        "timestamp_ntz",
    )


def test_month_keys(check):
    february = datetime(2014, 2, 1)
    december = datetime(2014, 12, 31)
    check(times.year_month, {february: "20142", december: "201412"}, "timestamp_ntz")
    check(
        lambda x: times.year_month(x, padded=True),
        {february: "201402"},
        "timestamp_ntz",
    )
    labels = {february: "2014-02", december: "2014-12", None: None}
    check(lambda x: times.month_label(times.month_number(x)), labels, "timestamp_ntz")


def test_key_hash_matches_known_values(check):
    keys = ["Dear", "Bear", "River", "Car", "美瞳\U0001f600", "", None]
    utf8_hashes = [3049491, 2989909, 107602571, 97299, 1741784573, 1, None]
    utf16_hashes = [2125970, 2066388, 78973420, 67508, 1004016136, 0, None]
    check(hashing.key_hash, dict(zip(keys, utf8_hashes)))
    check(lambda key: hashing.key_hash(key, "utf16"), dict(zip(keys, utf16_hashes)))


def test_key_hash_matches_jvm_hash_code(spark, check):
    rng = random.Random(2)
    alphabet = "az 09\t\x00\x7f\x80\xffࠀ￿\U00010000\U0010ffff"
    keys = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(40)]
    hadoop_text = spark._jvm.org.apache.hadoop.io.Text
    objects = spark._jvm.java.util.Objects
    check(hashing.key_hash, {key: hadoop_text(key).hashCode() % 2**31 for key in keys})
    check(
        lambda x: hashing.key_hash(x, "utf16"),
        {k: objects.hashCode(k) % 2**31 for k in keys},
    )


def test_format_record_preserves_nulls_spaces_and_empty_fields(spark):
    df = make_df(spark, [(None, " x ", "")], "a int, b string, c string")
    assert collect_tuples(df.select(formats.format_record(df.columns, ","))) == [
        ("\\N, x ,",)
    ]


def test_escape_field_round_trips_and_preserves_plain_text(check):
    values = ["a,b", 'q"', "x\r\ny", "\\N", "\\054", "\\134054", "\\", ""]
    check(
        lambda x: formats.escape_field(x, ","), {"plain é": "plain é", "a,b": "a\\054b"}
    )
    round_trip_cases = dict(zip(values, values))
    check(
        lambda x: formats.unescape_field(formats.escape_field(x, ","), ","),
        round_trip_cases,
    )
