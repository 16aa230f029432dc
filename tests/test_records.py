"""Cleansing and parsing. The damaged lines are made up for the tests."""

import json
from datetime import datetime

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from linemill.functions.numbers import to_int
from linemill.operators import records
from linemill.operators.json_records import json_extract
from linemill.plans.orders.records import get_rejected_orders, parse_order_lines
from linemill.plans.ratings.records import (
    EXPECTED_KEYS,
    JsonField,
    parse_rating_lines,
    get_valid_ratings,
)
from linemill.plans.searches.records import parse_search_lines
from linemill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_line_table,
    get_executed_plan,
    collect_tuples,
)


def order(
    time="2014-12-01 02:20:42.000", price="19.8", quantity="2", product="p"
) -> str:
    return "\t".join(["u", time, "title", price, quantity, product])


def test_cleansing_preserves_valid_lines_and_counts_malformed_lines(spark):
    valid = ["a\tb\tc\td\te\tf", "a\tb\tc\td\te\tf\t\t", "\t\t\t\t\tf"]
    malformed = ["a\tb\tc\td\te\t", "a\tb\tc\td\te\tf\tg", "", None]
    lines = make_line_table(spark, valid + malformed)
    counters = Observation()
    assert [
        row.line for row in records.clean_records(lines, counters=counters).collect()
    ] == valid
    assert counters.get == {"total": 7, "kept": 3, "malformed": 4}
    assert collect_tuples(records.malformed_count(lines)) == [(7, 3, 4)]


def test_parsing_supports_custom_layout_and_delimiter(spark):
    fields = {"name": records.as_text, "size": to_int}
    lines = make_line_table(spark, ["a||1", "b||2||extra", "c", "d||big", None])
    errors_df = records.validate_lines(
        lines, records.RecordLayout(fields, "||")
    ).select("problem")
    assert collect_tuples(errors_df) == [
        (None,),
        ("long_line",),
        ("short_line",),
        ("size",),
        ("null_line",),
    ]
    lenient_df = records.parse_delimited(
        lines, records.RecordLayout(fields, "||", allow_extra_fields=True)
    )
    assert collect_tuples(lenient_df.select("name", "size")) == [("a", 1), ("b", 2)]


def test_order_lines_are_parsed_or_rejected_with_first_error(spark):
    invalid_lines = [
        order(product=""),
        order("soon", "free"),
        order(price="x", quantity="y"),
    ]
    lines = make_line_table(
        spark, [order(), None, *invalid_lines, order(quantity="3000000000")]
    )
    assert collect_tuples(
        parse_order_lines(lines).select("line_id", "year_month", "total_price")
    ) == [(1, "201412", 39.6)]
    reasons = dict(
        collect_tuples(get_rejected_orders(lines).select("line_id", "reason"))
    )
    assert reasons == {
        2: "null_line",
        3: "field_count",
        4: "time",
        5: "price",
        6: "quantity",
    }


@pytest.mark.parametrize("line", [order(price="abc"), order(quantity=" 2")])
def test_strict_order_parsing_fails_on_invalid_number_despite_downstream_filter(
    spark, line
):
    orders = parse_order_lines(make_line_table(spark, [order(), line]), strict=True)
    with pytest.raises(Exception, match="malformed record"):
        orders.filter(F.col("total_price") > 0).select("user_id").collect()


def test_strict_order_parsing_skips_invalid_number_in_line_with_earlier_error(spark):
    lines = make_line_table(
        spark, [order(), order("never", "abc"), "short\tline", None]
    )
    assert parse_order_lines(lines, strict=True).count() == 1


@pytest.mark.parametrize(
    "line", ["20240301000000\tu\tq", "20240301000000\tu\tq\t1\t?\turl"]
)
def test_strict_search_parsing_fails_on_short_line_or_invalid_number(spark, line):
    assert parse_search_lines(make_line_table(spark, [line])).isEmpty()
    with pytest.raises(Exception, match="malformed record"):
        parse_search_lines(make_line_table(spark, [line]), strict=True).collect()


def test_rating_timestamps_are_parsed_as_epoch_milliseconds(spark):
    lines = [
        '{"movie":"1193","rate":"5","timeStamp":"978300760","uid":"1"} ',
        '{"movie":"661","rate":"3","timeStamp":"978302109","uid":"1"}',
    ]
    ratings = parse_rating_lines(make_line_table(spark, lines)).select(
        "movie", "rate", "rated_at", "uid"
    )
    assert collect_tuples(ratings) == [
        (1193, 5, datetime(1970, 1, 12, 7, 45, 0, 760_000), "1"),
        (661, 3, datetime(1970, 1, 12, 7, 45, 2, 109_000), "1"),
    ]


def test_uid_accepts_only_strings_and_numbers(spark):
    uids = {
        '"true"': "true",
        '"[x"': "[x",
        "12": "12",
        "true": None,
        "[1]": None,
        '{"a":1}': None,
    }
    lines = make_line_table(spark, [f'{{"uid":{value}}}' for value in uids])
    assert [row.uid for row in parse_rating_lines(lines).collect()] == list(
        uids.values()
    )


def test_duplicate_json_key_returns_one_of_its_values(spark):
    lines = make_line_table(
        spark, ['{"uid":"a","uid":"b","client":{"os":"c","os":"d"}}']
    )
    row = json_extract(lines, {"uid": "$.uid", "os": "$.client.os"}).first()
    assert row.uid in ("a", "b") and row.os in ("c", "d")


def test_expected_keys_do_not_change_extracted_values(spark, odd_dir):
    lines = read_table(spark, str(odd_dir), "rating_json")
    paths = {
        "uid": "$.uid",
        "stamp": "$.timeStamp",
        "other": "$.timestamp",
        "tag": "$.tags[0]",
    }
    assert_same_rows(
        json_extract(lines, paths, EXPECTED_KEYS),
        collect_tuples(json_extract(lines, paths)),
    )


@pytest.mark.parametrize(
    ("line", "value"),
    [
        ('{"k":" a\\u00e9 "}', " aé "),
        ('{"k":-12}', "-12"),
        ('{"k":' + "9" * 5000 + "}", "9" * 5000),
        ('{"k":"\\ud83d"}', "?"),
        ('{"k":true}', None),
        ('{"k":1.0}', None),
        ('{"K":1}', None),
        ('{"k":1,"other":NaN}', None),
        ('{"k":1} x', None),
        ("[" * 100_000, None),
        (None, None),
    ],
    ids=range(11),
)
def test_json_field_handles_edge_cases_without_raising(line, value):
    assert JsonField()(line, "k") == value


def test_json_field_decodes_each_line_once_for_all_keys(monkeypatch):
    calls, decode = [], json.JSONDecoder.decode
    monkeypatch.setattr(JsonField, "_recent", {})
    monkeypatch.setattr(
        json.JSONDecoder, "decode", lambda *args: calls.append(1) or decode(*args)
    )
    lines = [f'{{"a": {n}, "b": "{-n}"}}' for n in range(100)]
    for key, sign in (("a", 1), ("b", -1)):
        assert [JsonField()(line, key) for line in lines] == [
            str(sign * n) for n in range(100)
        ]
    assert len(calls) == len(lines)


def test_lines_are_parsed_once_in_the_jvm_without_a_shuffle(spark, odd_dir):
    orders_plan = get_executed_plan(
        parse_order_lines(read_table(spark, str(odd_dir), "order_log"))
    )
    ratings_plan = get_executed_plan(
        get_valid_ratings(read_table(spark, str(odd_dir), "rating_json"))
    )
    assert (
        orders_plan.count("EndsWith(line") == 1
        and ratings_plan.count("json_tuple(") == 1
    )
    for plan in (orders_plan, ratings_plan):
        assert "Exchange" not in plan and "Python" not in plan
        assert all("*(" in node for node in plan.splitlines() if "Generate" in node)


def test_uid_is_top_level_string_or_verbatim_number(spark):
    cases = {
        '{"uid":1.50}': "1.50",
        '{"uid" : 1e3 }': "1e3",
        '{"uid":-0}': "-0",
        '{"uid":"true","client":{"uid":true}}': "true",
        '{"client":{"uid":"inner"},"uid":true}': None,
        r'{"note":"\"uid\":1 \\","\u0075id":"=a:\"1\" $1"}': '=a:"1" $1',
        '{"uid":[1]}': None,
        '{"uid":007}': None,
    }
    parsed_df = parse_rating_lines(make_line_table(spark, cases))
    assert [row.uid for row in parsed_df.orderBy("line_id").collect()] == list(
        cases.values()
    )
