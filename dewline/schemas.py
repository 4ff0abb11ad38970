"""Column names, labels and table schemas shared by all jobs."""

SENSOR = "sensor_id"
SITE = "site_id"
TIME = "measured_at"
TEMPERATURE = "temperature_celsius"
HUMIDITY = "relative_humidity"
INGESTED = "ingested_at"

READING_COLUMNS = (SENSOR, TIME, TEMPERATURE, HUMIDITY)

# Message format: the record key and the fields of the JSON payload.
MESSAGE_KEY = "Sensor"
TIME_FIELD = "Timestamp"
TEMPERATURE_FIELD = "Temperature_Celsius"
HUMIDITY_FIELD = "Relative_Humidity"
MESSAGE_FIELDS = (TIME_FIELD, TEMPERATURE_FIELD, HUMIDITY_FIELD)

# Labels are stored in Italian, and dashboards filter on these exact values.
SPRING, SUMMER, AUTUMN, WINTER = SEASONS = ("Primavera", "Estate", "Autunno", "Inverno")
DAY, NIGHT, UNKNOWN = DAY_NIGHT_LABELS = ("giorno", "notte", "unknown")

OUTDOOR = "outdoor"

# Column types of an enriched reading, as stored and indexed.
ENRICHED_TYPES = {
    SENSOR: "bigint",
    TIME: "timestamp",
    TEMPERATURE: "float",
    HUMIDITY: "float",
    "temp_bin": "int",
    "year": "int",
    "month": "int",
    "day": "int",
    "season": "string",
    "day_night": "string",
}

_POLL_SCHEMA = (
    "poll_id bigint, sensor_id bigint, polled_at timestamp, response_text string"
)

ARCHIVE_SCHEMAS = {
    "readings": (
        "sensor_id bigint, measured_at timestamp, temperature_celsius double, "
        "relative_humidity double, ingested_at timestamp"
    ),
    "topic_messages": (
        "message_id bigint, topic_partition int, sensor_id bigint, sent_at timestamp, "
        "message_key string, message_value string"
    ),
    "history_lines": (
        "line_id bigint, sensor_id bigint, file_path string, read_at timestamp, "
        "line_no int, line_text string"
    ),
    "api_polls": _POLL_SCHEMA,
    "hub_polls": _POLL_SCHEMA,
    "sensors": "sensor_id bigint, site_id bigint, room_kind string, remarks string",
    "sites": "site_id bigint, site_name string, latitude double, longitude double, time_zone string",
    "room_limits": (
        "room_kind string, min_temperature double, max_temperature double, "
        "min_humidity double, max_humidity double"
    ),
    "rain_notes": "note_id bigint, site_id bigint, noted_on date, rained boolean",
}
