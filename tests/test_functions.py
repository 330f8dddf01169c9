"""Test scalar parsing and formatting functions. The malformed inputs are synthetic."""

import json
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fillbook.functions.entries import entry_price, side_label, state_key
from fillbook.functions.json_text import (
    is_json_object,
    parse_json_array,
    quote_json_numbers,
)
from fillbook.functions.properties import (
    encode_property,
    plain_value,
    property_type,
    typed_values,
)
from fillbook.functions.times import utc_date, utc_text, utc_time_of_day
from fillbook.functions.values import amount, epoch_time, iso_time, total_times_price
from fillbook.runtime import session_settings
from tests.support.compare import collect_sorted_rows
from tests.support.tables import frame, make_journal_property


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def assert_parses(spark, parse_fn, expected):
    input_df = frame(spark, "text string", [(text,) for text in expected])
    assert (
        dict(collect_sorted_rows(input_df.select("text", parse_fn("text")))) == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_amounts(spark, ansi):
    valid = {
        "12": "12",
        " -0.5 ": "-0.5",
        "+6.1e-05": "0.000061",
        "1E+3": "1000",
        "0.000000005": "0.00000001",
        "-0.000000005": "-0.00000001",
        "0.0000000049999999999": "0",
        "9999999999.99999999": "9999999999.99999999",
        "123456789012e-5": "1234567.89012",
        "0" * 50 + "1": "1",
        "1e-400": "0",
        "1e-999999999": "0",
        "0e999999999": "0",
    }
    malformed = [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "1,250.5",
        ".5",
        "5.",
        "1e",
        "0x10",
        "1d",
        "١",
        "1\n",
        "\t1",
        "1 2",
    ]
    out_of_range = ["1e10", "-10000000000", "1672567200000", "1e999999999"]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        malformed + out_of_range
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_parses(spark, amount, expected)


def test_parses_epoch_timestamps(spark):
    expected = {
        "1672567200": utc(2023, 1, 1, 10),
        "1672567200.9999999": utc(2023, 1, 1, 10, 0, 0, 999999),
        "1.6725672e9": utc(2023, 1, 1, 10),
        "0": utc(1970, 1, 1),
    }
    assert_parses(
        spark,
        epoch_time,
        expected | dict.fromkeys(["-1", "-0.0000001", "1672567200000", "", None]),
    )


def test_parses_iso_timestamps(spark):
    expected = {
        "2023-01-01T10:00:00Z": utc(2023, 1, 1, 10),
        "2023-01-01T10:00:00.5Z": utc(2023, 1, 1, 10, 0, 0, 500000),
        "2024-02-29T23:59:59.999999999Z": utc(2024, 2, 29, 23, 59, 59, 999999),
    }
    invalid_dates = [
        "2023-02-30T00:00:00Z",
        "2023-13-01T00:00:00Z",
        "2023-1-01T00:00:00Z",
        "2023-01-01",
    ]
    invalid_times = [
        "24:00:00Z",
        "10:00:60Z",
        "10:00:00",
        "10:00:00.Z",
        "10:00:00+00:00",
        "10:00:00.1234567890Z",
        "10:00:00Z ",
    ]
    assert_parses(
        spark,
        iso_time,
        expected
        | dict.fromkeys(
            invalid_dates + [f"2023-01-01T{time}" for time in invalid_times]
        ),
    )


def test_datetime_functions_use_utc(spark):
    timestamps_df = frame(
        spark,
        "t timestamp",
        [
            (utc(1969, 12, 31, 23, 59, 59, 500000),),
            (utc(2023, 3, 31, 23, 30, 5, 999999),),
        ],
    )
    assert collect_sorted_rows(
        timestamps_df.select(utc_date("t"), utc_text("t"), utc_time_of_day("t"))
    ) == [
        (date(1969, 12, 31), "1969-12-31T23:59:59", "23:59:59"),
        (date(2023, 3, 31), "2023-03-31T23:30:05", "23:30:05"),
    ]


def test_entry_price_rounds_half_to_even(spark):
    expected = {
        "0.015625": 0.01562,
        "100.123455": 100.12346,
        "1.000005": 1.0,
        "1.000005004": 1.0,
        "1.000005005": 1.00001,
    }
    assert_parses(
        spark,
        lambda column: entry_price(F.col(column).cast("decimal(20,10)")),
        expected | {None: None},
    )


def test_side_label_is_long_only_for_the_venue_specific_buy_value(spark):
    sides = [
        ("inverse", "Buy"),
        ("inverse", "BUY"),
        ("inverse", None),
        ("spot", "BUY"),
        ("spot", "Buy"),
    ]
    long_df = frame(spark, "type string, side string", sides).filter(
        side_label("type", "side") == "Long"
    )
    assert collect_sorted_rows(long_df) == [("inverse", "Buy"), ("spot", "BUY")]


def test_state_key_has_venue_prefix(spark):
    expected = {"inverse": "BYBIT_X", "usdt_perp": "BYBIT_X", "spot": "CB_X"}
    assert_parses(
        spark, lambda contract_type: state_key(contract_type, F.lit("X")), expected
    )


def test_total_times_price_is_exact_for_large_totals(spark):
    total = Decimal("-123456789012.12345678")
    price = Decimal("0.87654321")
    product_df = frame(
        spark, "total decimal(28,8), price decimal(18,8)", [(total, price)]
    ).select(total_times_price("total", "price"))
    assert collect_sorted_rows(product_df) == [(total * price,)]


def test_is_json_object_accepts_only_a_single_complete_object(spark):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}], "c": "\\u00e9"}\n',
        '{"a": 1, "a": 2}',
        '{"_end": true}',
    ]
    invalid = [
        None,
        "",
        "null",
        "5",
        "[]",
        "[{}]",
        "{} {}",
        "{},{}",
        "{}]",
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    corrupt = ['{"a": [1', '{"a": "x', '{"a": "\t"}', "<html>", '{},{"_end":true}]']
    assert_parses(
        spark,
        is_json_object,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid + corrupt, False),
    )


def test_unquoted_json_numbers_keep_full_precision(spark):
    def parse_first_value(column):
        return parse_json_array(quote_json_numbers(column), ["r"], "struct<v:string>")[
            0
        ]["v"]

    values = [
        "1680300423.708102999",
        "9999999999.99999999",
        "9007199254740993",
        "123456789012345678901234567890",
    ]
    number_in_string = json.dumps({"r": [{"v": 'a":1680300423.708102999,'}]})
    expected = {f'{{"r": [{{"v": {value}}}]}}': value for value in values} | {
        number_in_string: 'a":1680300423.708102999,'
    }
    assert_parses(spark, parse_first_value, expected)


def test_invalid_array_element_does_not_affect_other_elements(spark):
    expected = {
        '{"r": [5, {"v": 1}, null, [], {"v": "2"}]}': [None, "1", None, None, "2"],
        '{"r": {"v": 1}}': None,
        "{}": None,
    }
    assert_parses(
        spark,
        lambda column: parse_json_array(column, ["r"], "struct<v:string>")["v"],
        expected,
    )


def test_properties_decode_by_type(spark):
    cases = [
        (make_journal_property("date", {"start": "2023-01-01"}), "2023-01-01"),
        (make_journal_property("date", None), None),
        (make_journal_property("number", 1.5), 1.5),
        (make_journal_property("number", "1.5"), None),
        (
            make_journal_property(
                "multi_select", [{"name": "b"}, {"name": "a"}, {"name": "b"}]
            ),
            ["b", "a", "b"],
        ),
        (make_journal_property("multi_select", []), []),
        (make_journal_property("select", {"name": "Long"}), "Long"),
        (make_journal_property("select", None), None),
        (make_journal_property("string", " x "), " x "),
        (make_journal_property("formula", make_journal_property("number", 2.5)), 2.5),
        (
            make_journal_property("formula", make_journal_property("boolean", False)),
            False,
        ),
        (
            make_journal_property(
                "formula", make_journal_property("date", {"start": "2023", "end": None})
            ),
            '{"start":"2023","end":null}',
        ),
        (
            make_journal_property(
                "title", [{"text": {"content": "a"}}, {"text": {"content": "b"}}]
            ),
            "a",
        ),
        (make_journal_property("title", []), "error"),
        (make_journal_property("checkbox", True), True),
        (make_journal_property("url", "x"), "unsupported"),
        ({"select": {"name": "untagged"}}, "untagged"),
    ]

    def decode_property(column):
        document = F.try_parse_json(column)
        return F.struct(*typed_values(F.col(column), document, property_type(document)))

    input_df = frame(
        spark,
        "case int, text string",
        [(index, json.dumps(payload)) for index, (payload, _) in enumerate(cases)],
    )
    decoded = [
        [v for v in values.values() if v is not None]
        for _, values in collect_sorted_rows(
            input_df.select("case", decode_property("text"))
        )
    ]
    assert decoded == [[] if value is None else [value] for _, value in cases]


@pytest.mark.parametrize(
    ("kind", "value"),
    [("title", 'a "b" é'), ("select", "\\ 😀"), ("number", 1e-05), ("date", "2023")],
)
def test_property_encoding_round_trips(spark, kind, value):
    decoded = plain_value(
        F.parse_json(F.to_json(encode_property(F.lit(value), kind))), kind
    )
    assert collect_sorted_rows(spark.range(1).select(decoded)) == [(value,)]
