"""Strict parsers for sensor payloads. Malformed input returns null and never raises an error.

Spark's casts and JSON parser are lenient: they accept ``1d`` as a number, ``2024`` as a timestamp
and ``{} junk`` as an object. Each parser therefore validates the format before Spark converts it.
Patterns use possessive quantifiers to run in linear time and avoid stack overflows on long input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*+\z"
)
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NAN_PATTERN = r"(?i)\A\s*+[+-]?nan\s*+\z"

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"[T ]\d\d:\d\d"
_SECOND_PATTERN = r":\d\d(?:\.\d++)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_END_SENTINEL = "__end_of_text__"


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only ASCII whitespace."""
    return text.isNull() | text.rlike(r"\A\s*+\z")


def parse_number(text: Column) -> Column:
    """Parse a decimal number, ``NaN``, ``Inf`` or ``Infinity``, with optional sign and surrounding whitespace."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")).when(
        text.rlike(_NAN_PATTERN), float("nan")
    )


def parse_json_number(field_text: Column, field_variant: Column) -> Column:
    """Parse a JSON number or numeric string that ``extract_json_object`` returned as text.

    Spark renders a JSON number that overflows a double as ``"Infinity"``, including the quotes. Only
    then is ``field_variant`` evaluated, to distinguish an overflow from a string containing those quotes.
    """
    is_number = F.schema_of_variant(field_variant) != "STRING"
    overflow = F.when(
        field_text.isin('"Infinity"', '"-Infinity"') & is_number,
        F.btrim(field_text, F.lit('"')).cast("double"),
    )
    return F.coalesce(parse_number(field_text), overflow)


def quote_json_numbers(text: Column, *field_names: str) -> Column:
    """Quote the numeric values of the given JSON fields so that parsers preserve their original formatting."""
    key_pattern = rf'((?<!\\)"(?:{"|".join(field_names)})"\s*+:\s*+)'
    return F.regexp_replace(
        text, rf"{key_pattern}({_JSON_NUMBER_PATTERN})(?=\s*+[,}}])", '$1"$2"'
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time of at least minute precision. The time zone defaults to UTC."""
    normalised = (
        F.when(
            text.rlike(
                rf"\A{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}{_ZONE_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_ZONE_PATTERN}\z"),
            F.regexp_replace(text, rf"{_ZONE_PATTERN}\z", ":00$0"),
        )
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}\z"),
            F.concat(text, F.lit(":00Z")),
        )
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return normalised.try_cast("timestamp")


def parse_csv_fields(line: Column, num_fields: int) -> Column:
    """Parse a CSV line into an array that starts with its first ``num_fields`` fields, unquoted and untrimmed.

    Missing fields are omitted or returned as empty strings. Returns null if the line contains
    an unclosed or misplaced quote.
    """
    unquoted_fields = [
        F.replace(
            F.regexp_extract(
                line,
                rf'\A(?:{_CSV_FIELD_PATTERN},){{{position}}}"?+((?<=")(?:[^"]++|"")*+|[^,]*+)',
                1,
            ),
            F.lit('""'),
            F.lit('"'),
        )
        for position in range(num_fields)
    ]
    fast_path = F.when(~line.contains('"'), F.split(line, ",", num_fields + 1))
    return fast_path.when(line.rlike(_CSV_LINE_PATTERN), F.array(*unquoted_fields))


def parse_json_candidates(text: Column, schema: str) -> Column:
    """Parse text expected to be a single JSON object. Pass the result to ``extract_json_object``.

    The text is parsed as the first element of an array that ends with a sentinel. Trailing content
    then invalidates the array or shifts the sentinel instead of being ignored. The sentinel contains
    a hash of the text, so the input cannot forge it.
    """
    item_schema = ", ".join(filter(None, [schema, f"{_END_SENTINEL} string"]))
    wrapped_json = F.concat(
        F.lit('{"items":['),
        text,
        F.lit(f',{{"{_END_SENTINEL}":"'),
        F.md5(text),
        F.lit('"}]}'),
    )
    parsed = F.from_json(
        wrapped_json,
        f"items array<struct<{item_schema}>>, damage string",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(text.rlike(r"\A\s*+\{"), parsed)


def extract_json_object(text: Column, candidates: Column) -> Column:
    """Return the parsed struct if ``text`` is exactly one valid JSON object, otherwise null.

    Fields with an unexpected type are null. Spark flags both type mismatches and syntax errors as
    corrupt records, so flagged text is reparsed with all fields skipped to check only the syntax.
    """
    items = candidates["items"]
    has_valid_sentinel = (F.size(items) == 2) & (
        F.get(items, 1)[_END_SENTINEL] == F.md5(text)
    )
    has_valid_syntax = F.when(candidates["damage"].isNull(), True).otherwise(
        parse_json_candidates(text, "")["damage"].isNull()
    )
    return F.when(has_valid_sentinel & has_valid_syntax, F.get(items, 0))
