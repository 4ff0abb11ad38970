"""Tests for strict parsing of numbers, timestamps, CSV and JSON. All malformed input is synthetic."""

import csv
import json
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dewline.functions import text
from dewline.operators.decode import (
    TEXT_COLUMNS,
    decode_lines,
    decode_messages,
    decode_polls,
    with_line_texts,
)
from dewline.schemas import HUMIDITY, TIME
from tests.building import at, evaluate, make_df, collect_tuples

MEASUREMENT_JSON_FIELDS = '"Temperature_Celsius": 1, "Relative_Humidity": 2'


def decode_values(spark, values, *columns):
    return collect_tuples(
        decode_messages(
            make_df(spark, [(value,) for value in values], "message_value string")
        ),
        *columns,
    )


def test_parse_number(spark):
    valid = {
        "21.5": 21.5,
        " \t-3\r\n": -3,
        "+.5": 0.5,
        "7.": 7,
        "1E-2": 0.01,
        "-INF": -math.inf,
        "1e999": math.inf,
    }
    invalid = [
        None,
        "",
        ".",
        "21,5",
        "21.5C",
        "1_0",
        "1d",
        "1f",
        "0x10",
        "true",
        "1e",
        "--1",
        "١٢",
        " 21",
        "1 2",
    ]
    results = evaluate(
        spark, "string", [*valid, *invalid, "-nan"], text.parse_number(F.col("x"))
    )
    assert results[:-1] == [*valid.values(), *[None] * len(invalid)]
    assert math.isnan(results[-1])


def test_parse_iso_timestamp(spark):
    valid = {
        "2024-02-29": "2024-02-29T00:00",
        "2024-09-10 19:20": "2024-09-10T19:20",
        "2024-09-10T19:20Z": "2024-09-10T19:20",
        "2024-09-10T19:20-05:30": "2024-09-11T00:50",
        "2024-09-10T19:20:30+0200": "2024-09-10T17:20:30",
        "2024-09-10T19:20:30.9999999Z": "2024-09-10T19:20:30.999999",
        "1969-12-31T23:59:59.5": "1969-12-31T23:59:59.5",
    }
    invalid = [
        None,
        "2024",
        "2024-9-1",
        "2023-02-29",
        "2024-09-10T19",
        "2024-09-10T24:00",
        "2024-09-10Z",
        "now",
    ]
    invalid += [
        "2024-09-10 19:20 Europe/Rome",
        "2024-09-10\n",
        " 2024-09-10",
        "1725988800",
    ]
    results = evaluate(
        spark, "string", [*valid, *invalid], text.parse_iso_timestamp(F.col("x"))
    )
    assert results == [*map(at, valid.values()), *[None] * len(invalid)]


def test_csv_fields_round_trip(spark, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices('a1 ,"é', k=rng.randrange(4))) for _ in range(500)]
    rows = [rng.choices(texts, k=rng.randint(2, 5)) for _ in range(500)]
    with open(tmp_path / "lines.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    lines = [
        (line,)
        for line in (tmp_path / "lines.csv").read_text(encoding="utf-8").splitlines()
    ]
    fields = collect_tuples(
        with_line_texts(make_df(spark, lines, "line_text string")), *TEXT_COLUMNS
    )
    assert fields == [tuple(field or None for field in [*row, ""][:3]) for row in rows]


def test_malformed_csv_quoting_nulls_all_fields(spark):
    lines = [('a,"b,c',), ('a,b"x,c',), ('"a"x,b,c',), ('a,b,c,"d',), ('a, "b",c',)]
    assert set(
        collect_tuples(
            with_line_texts(make_df(spark, lines, "line_text string")), *TEXT_COLUMNS
        )
    ) == {(None,) * 3}


def test_parses_long_lines_and_messages_without_truncation(spark):
    line = '2024-01-10 19:20,1,2,"' + 'x""' * 200_000 + '"' + ",more" * 100_000
    lines = make_df(spark, [(line,), (line + '"',)], "line_text string")
    assert collect_tuples(decode_lines(lines), HUMIDITY) == [(2,), (None,)]
    assert decode_values(
        spark,
        [f'{{"padding": "{"x" * 1_000_000}", {MEASUREMENT_JSON_FIELDS}}}'],
        HUMIDITY,
    ) == [(2,)]


@pytest.mark.parametrize(
    ("zone", "cases"),
    [
        (
            "Europe/Rome",
            {
                "2024-01-10 19:20": ("2024-01-10T18:20", "local"),
                "2024-03-31 02:30": ("2024-03-31T01:30", "skipped_hour"),
                "2024-03-31 03:00": ("2024-03-31T01:00", "local"),
                "2024-10-27 01:59": ("2024-10-26T23:59", "local"),
                "2024-10-27 02:00": ("2024-10-27T00:00", "repeated_hour"),
                "2024-10-27 03:00": ("2024-10-27T02:00", "local"),
                "2024-09-10 19:20:30": ("2024-09-10T19:20:30", "iso"),
                "2024-13-01 10:00": (None, "unreadable"),
            },
        ),
        (
            "Australia/Lord_Howe",
            {
                "2024-04-07 01:29": ("2024-04-06T14:29", "local"),
                "2024-04-07 01:30": ("2024-04-06T14:30", "repeated_hour"),
                "2024-10-06 02:15": ("2024-10-05T15:45", "skipped_hour"),
            },
        ),
    ],
)
def test_history_timestamps_across_dst_transitions(spark, zone, cases):
    lines = make_df(spark, [(f"{time},1,2",) for time in cases], "line_text string")
    expected = [(time and at(time), rule) for time, rule in cases.values()]
    assert collect_tuples(decode_lines(lines, zone), TIME, "time_rule") == expected


def test_rejects_invalid_time_zone(spark):
    with pytest.raises(ValueError, match="IANA"):
        decode_lines(make_df(spark, [], "line_text string"), "Europe/Roma")


def test_message_rejection_reasons(spark):
    cases = {
        None: "empty",
        " \n": "empty",
        f"{{{MEASUREMENT_JSON_FIELDS}}}": None,
        f"[{{{MEASUREMENT_JSON_FIELDS}}}]": "not_json_object",
        f"{{{MEASUREMENT_JSON_FIELDS}}} more": "not_json_object",
        f"{{{MEASUREMENT_JSON_FIELDS}}},{{{MEASUREMENT_JSON_FIELDS}}}": "not_json_object",
        f"{{{MEASUREMENT_JSON_FIELDS}}}]}}": "not_json_object",
        f"{{{MEASUREMENT_JSON_FIELDS},}}": "not_json_object",
        f'{{{MEASUREMENT_JSON_FIELDS}, "raw": "tab\there"}}': "not_json_object",
        '{"Temperature_Celsius": NaN, "Relative_Humidity": 2}': "not_json_object",
        '{"Temperature_Celsius": 01, "Relative_Humidity": 2}': "not_json_object",
        f"{{{MEASUREMENT_JSON_FIELDS.lower()}}}": "missing_value",
        f'{{{MEASUREMENT_JSON_FIELDS}, "Relative_Humidity": null}}': "missing_value",
        '{"Temperature_Celsius": "warm"}': "missing_value",
        f'{{{MEASUREMENT_JSON_FIELDS}, "Relative_Humidity": true}}': "bad_number",
        f'{{"Relative_Humidity": true, {MEASUREMENT_JSON_FIELDS}}}': None,
    }
    assert dict(decode_values(spark, cases, "message_value", "reason")) == cases


def test_json_object_validation_matches_stdlib_on_fuzzed_messages(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_json_object(message):
        try:
            return isinstance(json.loads(message, parse_constant=reject_constant), dict)
        except ValueError:
            return False

    def mutate(message):
        pos = rng.randrange(len(message) + 1)
        return (
            message[:pos]
            + rng.choice(["", *"{}[]\",:\\'0-.e \t"])
            + message[pos + rng.randrange(2) :]
        )

    rng = random.Random(2)
    valid_message = '{"Timestamp": "2024-01-10", "Temperature_Celsius": -1.5, "x": [{"y": null}, 10], "Relative_Humidity": "2"}'
    messages = [mutate(valid_message) for _ in range(1_500)] + [
        mutate(mutate(valid_message)) for _ in range(1_500)
    ]
    actual = [
        reason != "not_json_object"
        for (reason,) in decode_values(spark, messages, "reason")
    ]
    assert [
        message
        for message, is_object in zip(messages, actual)
        if is_object != is_json_object(message)
    ] == []
    assert min(Counter(actual).values()) > 500


def test_poll_outcomes(spark):
    cases = {
        None: "no_reply",
        "<html>busy</html>": "unreadable",
        '{"statusCode": 190, "body": {"temperature": "1", "humidity": 0}}': "succeeded",
        '{"statusCode": 190}': "refused",
        '{"body": "busy", "statusCode": 1.9e2}': "refused",
        '{"statusCode": "190"}': "no_values",
        '{"statusCode": 100, "body": {"temperature": "unavailable", "humidity": 1}}': "no_values",
        '{"statusCode": {"code": 190}, "body": {"temperature": 1, "humidity": 2}}': "succeeded",
    }
    polls = make_df(
        spark, [(1, 1, at("2024-01-01"), response) for response in cases], "api_polls"
    )
    assert (
        dict(collect_tuples(decode_polls(polls), "response_text", "outcome")) == cases
    )


def test_rejects_injected_sentinel_and_number_with_embedded_quotes(spark):
    injected = f'{{{MEASUREMENT_JSON_FIELDS}}},{{"__end_of_text__":""}}]}} junk'
    quoted, overflowing = (
        f'{{{MEASUREMENT_JSON_FIELDS}, "Relative_Humidity": {value}}}'
        for value in (r'"\"Infinity\""', "-1e999")
    )
    expected = [(None, "not_json_object"), (None, "bad_number"), (-math.inf, None)]
    assert (
        decode_values(spark, [injected, quoted, overflowing], HUMIDITY, "reason")
        == expected
    )
