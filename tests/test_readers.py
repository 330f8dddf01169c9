"""Test the JSON, amount and timestamp parsers against Python's standard library. Malformed input is synthetic."""

import json
import random
import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from fillbook.feeds.records import FEED_RECORD_PATHS, record_list
from fillbook.feeds.responses import validate_responses
from fillbook.functions.json_text import is_json_object
from fillbook.functions.values import amount, iso_time
from fillbook.journal.pages import current_pages, explode_decoded_properties
from fillbook.journal.structure import infer_journal_schemas
from tests.support.compare import collect_sorted_rows
from tests.support.tables import frame, make_journal_response


def generate_mutations(seeds, alphabet, count):
    """Return the seeds and variants with up to three character insertions, replacements, deletions or truncations."""
    rng, texts = random.Random(0), set(seeds)
    while len(texts) < count:
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.choice((0, 0, 1, 1, 1, 99)) :]
            )
        texts.add(text)
    return sorted(texts)


def find_parser_mismatches(spark, texts, parse_expr, reference_parser):
    parsed_rows = collect_sorted_rows(
        frame(spark, "body string", [(text,) for text in texts]).select(
            "body", parse_expr
        )
    )
    return [
        (text, value) for text, value in parsed_rows if value != reference_parser(text)
    ]


def test_json_validation_matches_python_json(spark):
    def is_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    seeds = [
        '{"a":[1,-2.5e3,{"b":null}],"c":"x\\n\\u00e9"}',
        ' {"r": {"d": [true, false]}} ',
        '{"n":NaN}',
        "{}",
    ]
    texts = generate_mutations(seeds, "{}[]\",:\\ \t\n/*'#+-.0e\0\f\xa0﻿é", 20_000)
    assert not find_parser_mismatches(spark, texts, is_json_object("body"), is_object)


def test_amount_parsing_matches_python_decimal(spark):
    def parse_decimal(text):
        if (
            not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *", text)
            or abs(float(text)) > 1e11
        ):
            return None
        value = Decimal(text if float(text) else 0).quantize(
            Decimal("1e-8"), ROUND_HALF_UP
        )
        return value if abs(value) < 10**10 else None

    seeds = [
        "12",
        "-0.5",
        "6.1e-05",
        " 9999999999.999999995 ",
        "0.000000005",
        "1E+9",
        "0.00001e14",
        "1." + "3" * 45,
    ]
    texts = generate_mutations(seeds, "0011599+-.eE ,\tdf", 20_000)
    assert not find_parser_mismatches(spark, texts, amount("body"), parse_decimal)


def test_iso_timestamp_parsing_matches_python_datetime(spark):
    def parse_timestamp(text):
        match = re.fullmatch(
            r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)(?:\.(\d{1,9}))?Z", text
        )
        try:
            *datetime_parts, fraction = match.groups("0")
            return datetime(
                *map(int, datetime_parts), int(fraction.ljust(6, "0")[:6]), timezone.utc
            )
        except (AttributeError, ValueError):
            return None

    seeds = [
        "2023-02-28T23:59:59Z",
        "2024-02-29T00:00:00.5Z",
        "1582-10-10T12:30:45.123456789Z",
    ]
    texts = generate_mutations(seeds, "0123456789012369 :-Z", 20_000)
    assert not find_parser_mismatches(spark, texts, iso_time("body"), parse_timestamp)


@pytest.mark.parametrize("feed", ["positions", "linear_fills", "spot_fills"])
def test_record_extraction_handles_arbitrary_json_structure(spark, feed):
    rng = random.Random(1)

    def maybe_corrupt(valid_value):
        replacements = [
            None,
            5,
            "",
            "x",
            True,
            [],
            [valid_value],
            {},
            {"x": valid_value},
            json.dumps(valid_value),
        ]
        return rng.choice(replacements) if rng.random() < 0.2 else valid_value

    def generate_body():
        records = [
            maybe_corrupt(
                {"other": maybe_corrupt(1), "side": rng.choice(["Buy", 7, None])}
            )
            for _ in range(rng.randrange(4))
        ]
        value = (
            [maybe_corrupt({"data": record, "is_valid": True}) for record in records]
            if feed == "positions"
            else records
        )
        for name in reversed(FEED_RECORD_PATHS[feed]):
            value = {
                "before": maybe_corrupt(0),
                name: maybe_corrupt(value),
                "after": maybe_corrupt(0),
            }
        return json.dumps(value)

    def get_nested(value, *path):
        for name in path:
            value = value.get(name) if isinstance(value, dict) else None
        return value

    def extract_sides(text):
        elements = get_nested(json.loads(text), *FEED_RECORD_PATHS[feed])
        if not isinstance(elements, list):
            return None
        sides = [
            get_nested(element, *["data"] * (feed == "positions"), "side")
            for element in elements
        ]
        return [None if side is None else str(side) for side in sides]

    texts = {generate_body() for _ in range(5000)}
    for fields in (None, ("side",)):
        sides_expr = F.transform(
            record_list(feed, fields), lambda record: record["side"]
        )
        assert not find_parser_mismatches(spark, texts, sides_expr, extract_sides)


def test_json_encoded_string_is_not_parsed_as_record(spark):
    body = json.dumps({"fills": [json.dumps({"side": "BUY"}), "{}", {"side": "SELL"}]})
    records_df = frame(spark, "body string", [(body,)]).select(
        record_list("spot_fills")
    )
    assert collect_sorted_rows(records_df) == [([None, None, [("side", "SELL")]],)]


def test_unquoted_numbers_are_preserved_verbatim_for_any_key(spark):
    numbers = [
        "1.50",
        "0.00000010",
        "1e5",
        "-6.10E-05",
        "-0",
        "-0.0",
        "7",
        '"1.50"',
        '": 1.50"',
        r'"\":1.50\\"',
    ]
    names = ["order_id", "", "fee, %", "ends:", r"quote\"", r"slash\\"]
    texts = [
        f'{{"fills":[{{"{name}" : {number}, "last":2.0}}]}}'
        for name in names
        for number in numbers
    ]

    def parse_verbatim(text):
        return [
            list(record.items())
            for record in json.loads(text, parse_float=str, parse_int=str)["fills"]
        ]

    assert not find_parser_mismatches(
        spark, texts, record_list("spot_fills"), parse_verbatim
    )


def test_duplicate_page_property_is_counted_once(spark):
    body = '{"results": [{"id": "p", "properties": {"A": {"number": 1}, "B": {"number": 2}, "A": {"number": 3}}}]}'
    pages_df = current_pages(
        validate_responses(
            frame(spark, "journal_responses", [make_journal_response({}, body=body)])
        )
    )
    assert collect_sorted_rows(
        explode_decoded_properties(pages_df), "name", "number_value"
    ) == [("A", 1), ("B", 2)]
    assert collect_sorted_rows(
        infer_journal_schemas(pages_df), "name", "pages", "missing_pages"
    ) == [("A", 1, 0), ("B", 1, 0)]
