"""Parse raw messages, history lines and poll responses into typed columns.

All transformations preserve the input rows and columns, operate row by row and support streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions import text, zones
from dewline.operators.columns import with_computed_once
from dewline.schemas import (
    HUMIDITY,
    HUMIDITY_FIELD,
    MESSAGE_FIELDS,
    TEMPERATURE,
    TEMPERATURE_FIELD,
    TIME,
)

TEXT_COLUMNS = ("timestamp_text", "temperature_text", "humidity_text")
SKIP_REASONS = ("empty", "not_json_object", "missing_value", "bad_number")
POLL_OUTCOMES = ("no_reply", "unreadable", "succeeded", "refused", "no_values")

# The sensor cloud API's status code for a successful request.
STATUS_SUCCESS = 100


def has_both_values() -> Column:
    """Return whether temperature and humidity both parsed. Such a row is a reading even without a valid timestamp."""
    return F.col(TEMPERATURE).isNotNull() & F.col(HUMIDITY).isNotNull()


def with_json_object(
    df: DataFrame, name: str, source_column: str, schema: str
) -> DataFrame:
    """Parse ``source_column`` with ``schema`` into struct ``name``; null unless it is a single valid JSON object."""
    parsed = with_computed_once(
        df, "_candidates", text.parse_json_candidates(F.col(source_column), schema)
    )
    return with_computed_once(
        parsed,
        name,
        text.extract_json_object(F.col(source_column), F.col("_candidates")),
    ).drop("_candidates")


def _with_fields(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    fields_struct = F.struct(*[value.alias(name) for name, value in fields.items()])
    return with_computed_once(df, "_fields", fields_struct).select(
        *df.columns, "_fields.*"
    )


def with_message_texts(messages: DataFrame) -> DataFrame:
    """Extract the three JSON fields of ``message_value`` as strings and add an ``is_object`` flag."""
    schema = ", ".join(f"{field} string" for field in MESSAGE_FIELDS)
    parsed = with_json_object(messages, "_message", "message_value", schema)
    text_fields = {
        name: F.col("_message")[field]
        for name, field in zip(TEXT_COLUMNS, MESSAGE_FIELDS)
    }
    return parsed.withColumns(
        {**text_fields, "is_object": F.col("_message").isNotNull()}
    ).drop("_message")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each message's timestamp and values (null on parse failure) and add a skip ``reason``.

    The reason is null when both values parse; an invalid timestamp never causes a skip.
    """
    timestamp, temperature, humidity = map(F.col, TEXT_COLUMNS)
    variants = {
        name: F.from_json("message_value", f"{name} variant")[name]
        for name in MESSAGE_FIELDS
    }
    typed_fields = {
        TIME: text.parse_iso_timestamp(timestamp),
        TEMPERATURE: text.parse_json_number(temperature, variants[TEMPERATURE_FIELD]),
        HUMIDITY: text.parse_json_number(humidity, variants[HUMIDITY_FIELD]),
    }
    empty, not_json_object, missing_value, bad_number = SKIP_REASONS
    reason = (
        F.when(has_both_values(), None)
        .when(text.is_blank(F.col("message_value")), empty)
        .when(~F.col("is_object"), not_json_object)
        .when(temperature.isNull() | humidity.isNull(), missing_value)
        .otherwise(bad_number)
    )
    decoded = _with_fields(with_message_texts(messages), typed_fields)
    return decoded.withColumn("reason", reason).drop(*TEXT_COLUMNS, "is_object")


def with_line_texts(lines: DataFrame) -> DataFrame:
    """Extract the three CSV fields of ``line_text`` as strings. Empty and missing fields are null."""
    parsed = with_computed_once(
        lines, "_split", text.parse_csv_fields(F.col("line_text"), len(TEXT_COLUMNS))
    )
    fields = {
        name: F.nullif(F.get("_split", position), F.lit(""))
        for position, name in enumerate(TEXT_COLUMNS)
    }
    return parsed.withColumns(fields).drop("_split")


def decode_lines(lines: DataFrame, time_zone: str = zones.DEFAULT_ZONE) -> DataFrame:
    """Parse each history line's UTC timestamp and values, recording how the timestamp was parsed in ``time_rule``.

    The rule is ``local`` for the devices' wall-clock format, ``skipped_hour`` or ``repeated_hour``
    for local times in a DST gap or overlap, and otherwise ``iso`` or ``unreadable``.
    """
    zone = zones.checked_zone(lines.sparkSession, time_zone)
    timestamp, temperature, humidity = map(F.col, TEXT_COLUMNS)
    typed_fields = {
        "_local": zones.wall_time_to_instant(timestamp, zone),
        TEMPERATURE: text.parse_number(temperature),
        HUMIDITY: text.parse_number(humidity),
    }
    parsed_local = F.col("_local")
    time_rule = (
        F.when(F.col(TIME).isNull(), "unreadable")
        .when(parsed_local.isNull(), "iso")
        .when(zones.is_skipped_wall_time(timestamp, parsed_local, zone), "skipped_hour")
        .when(zones.is_repeated_wall_time(parsed_local, zone), "repeated_hour")
        .otherwise("local")
    )
    decoded = _with_fields(with_line_texts(lines), typed_fields).withColumn(
        TIME, F.coalesce(parsed_local, text.parse_iso_timestamp(timestamp))
    )
    return decoded.withColumn("time_rule", time_rule).drop(*TEXT_COLUMNS, "_local")


def with_envelope(
    polls: DataFrame, value_type: str = "string", source_column: str = "response_text"
) -> DataFrame:
    """Parse the response into an ``envelope`` struct, with body values typed as ``string`` or ``variant``."""
    schema = f"statusCode double, body struct<temperature {value_type}, humidity {value_type}>"
    return with_json_object(polls, "envelope", source_column, schema)


def extract_body_field(name: str, value_type: str) -> Column:
    """Re-parse one field of the response body. Intended for rare cases in responses known to be valid."""
    return F.from_json("response_text", f"body struct<{name} {value_type}>")["body"][
        name
    ]


def decode_polls(polls: DataFrame) -> DataFrame:
    """Parse each response's values, use its arrival time as the timestamp, and add the poll ``outcome``."""
    envelope = F.col("envelope")
    typed_fields = {
        TEMPERATURE: text.parse_json_number(
            envelope["body"]["temperature"],
            extract_body_field("temperature", "variant"),
        ),
        HUMIDITY: text.parse_json_number(
            envelope["body"]["humidity"], extract_body_field("humidity", "variant")
        ),
    }
    no_reply, unreadable, succeeded, refused, no_values = POLL_OUTCOMES
    outcome = (
        F.when(has_both_values(), succeeded)
        .when(text.is_blank(F.col("response_text")), no_reply)
        .when(envelope.isNull(), unreadable)
        .when(envelope["statusCode"] != STATUS_SUCCESS, refused)
        .otherwise(no_values)
    )
    decoded = _with_fields(with_envelope(polls), typed_fields)
    return decoded.withColumns({TIME: F.col("polled_at"), "outcome": outcome}).drop(
        "envelope"
    )
