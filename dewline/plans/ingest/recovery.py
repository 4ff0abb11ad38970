"""Recover quarantined messages that were rejected only because they use another device's format."""

import logging
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions import text
from dewline.operators.columns import with_computed_once
from dewline.operators.decode import has_both_values, with_message_texts
from dewline.operators.enrich import enrich
from dewline.operators.joins import null_safe_join
from dewline.operators.solar import DEFAULT_LOCATION, Location
from dewline.schemas import (
    HUMIDITY,
    HUMIDITY_FIELD,
    READING_COLUMNS,
    SENSOR,
    TEMPERATURE,
    TEMPERATURE_FIELD,
    TIME,
    TIME_FIELD,
)
from dewline.session import materialise
from dewline.storage.enriched import RECORD_ID, EnrichedTable
from dewline.storage.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairOptions:
    """Lenient parsing options for messages that are valid JSON objects.

    Attributes:
        any_case: if a field is missing, use the last field whose name matches ignoring ASCII case.
        temperature_unit, humidity_unit: unit suffix to strip from a value; empty to disable.
        decimal_comma: treat commas in a value as decimal points.
    """

    any_case: bool = True
    temperature_unit: str = "°C"
    humidity_unit: str = "%"
    decimal_comma: bool = True


def repair_messages(
    messages: DataFrame, options: RepairOptions = RepairOptions()
) -> DataFrame:
    """Repair and decode messages, keeping those where both measurements parse. Missing values are never imputed."""

    def parse_entries(value_type: str) -> Column:
        return F.map_entries(F.from_json("message_value", f"map<string, {value_type}>"))

    def get_field(entries: Column, name: str) -> Column:
        exact = F.filter(entries, lambda entry: entry["key"] == name)
        case_insensitive = F.filter(
            entries, lambda entry: entry["key"].rlike(rf"(?i)\A{name}\z")
        )
        return F.try_element_at(
            F.concat(case_insensitive, exact) if options.any_case else exact, F.lit(-1)
        )["value"]

    def parse_number(name: str, unit: str) -> Column:
        value = get_field(F.col("_members"), name)
        value = (
            F.regexp_replace(value, rf"{re.escape(unit)}\s*+\z", "") if unit else value
        )
        value = F.translate(value, ",", ".") if options.decimal_comma else value
        return text.parse_json_number(value, get_field(parse_entries("variant"), name))

    objects = with_computed_once(
        with_message_texts(messages).filter("is_object"),
        "_members",
        parse_entries("string"),
    )
    values = F.struct(
        text.parse_iso_timestamp(get_field(F.col("_members"), TIME_FIELD)).alias(TIME),
        parse_number(TEMPERATURE_FIELD, options.temperature_unit).alias(TEMPERATURE),
        parse_number(HUMIDITY_FIELD, options.humidity_unit).alias(HUMIDITY),
    )
    decoded = with_computed_once(objects, "_values", values).select(
        "message_id", SENSOR, "_values.*"
    )
    return decoded.filter(has_both_values())


def recover(
    quarantine: Table,
    table: EnrichedTable,
    options: RepairOptions = RepairOptions(),
    location: Location = DEFAULT_LOCATION,
) -> int:
    """Move repairable messages from the quarantine to the enriched table and return their count.

    Readings are appended before their messages are deleted from the quarantine. An interrupted run is
    safe to retry, because readings already stored under the same message ID are skipped.
    """
    readings = repair_messages(quarantine.read(), options).withColumnRenamed(
        "message_id", RECORD_ID
    )
    recovered = materialise(
        enrich(readings, table.bin_size(), location, keep=[RECORD_ID]), "recovered"
    )
    if count := recovered.count():
        load_id = f"recovery_{uuid.uuid4().hex[:12]}"
        join_keys = [RECORD_ID, *READING_COLUMNS]
        stored = table.read(table.partitions_of(recovered)).select(*join_keys)
        already_stored = null_safe_join(
            stored, recovered.select(*join_keys), join_keys, "left_semi"
        )
        table.append(
            null_safe_join(recovered, already_stored, join_keys, "left_anti"), load_id
        )

        to_delete = quarantine.read().join(
            recovered, F.col("message_id") == F.col(RECORD_ID), "left_semi"
        )
        quarantine.merge(
            to_delete,
            load_id,
            lambda existing, deletes: existing.join(deletes, "message_id", "left_anti"),
        )
    log.info("recovered %d messages from %s", count, quarantine.path)
    return count
