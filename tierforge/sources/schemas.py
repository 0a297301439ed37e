"""Explicit schemas for streams and typed tables, which must not rely on schema inference."""

# The column that orders the versions of a row in every raw table.
VERSION_COLUMN = "date_inserted"

TRANSACTIONS_SCHEMA = """
    transaction_id bigint, product_id string, customer_id string, customer_name string, phone_number string,
    state string, product_name string, product_description string, transaction_date date, quantity bigint,
    amount decimal(18,2), date_inserted timestamp_ntz"""

TRANSACTION_LINES_SCHEMA = f"line_id bigint, {TRANSACTIONS_SCHEMA}"

STAGED_TRANSACTIONS_SCHEMA = """
    line_id bigint, file_name string, transaction_id string, product_id string, customer_id string,
    customer_name string, phone_number string, state string, product_name string, product_description string,
    transaction_date string, quantity string, amount string, date_inserted string"""

WEATHER_SCHEMA = """
    weather_id bigint, transaction_date date, state string, temperature decimal(5,2), humidity decimal(5,2),
    weather_condition string, wind_speed decimal(5,2), precipitation decimal(5,2), weather_severity string,
    region string, date_inserted timestamp_ntz"""

READINGS = """
    machine_id bigint, ts timestamp_ntz, machine_type string, temperature double, vibration double,
    power_usage double, pressure double, humidity double, product_id string, product_type string,
    units_produced bigint, defects_detected bigint, status string, downtime_minutes double,
    date_inserted timestamp_ntz"""

READING_KEY = ["machine_id", "ts"]
SENSOR_COLUMNS = ["temperature", "vibration", "power_usage", "pressure", "humidity"]

# Status values reported by machines.
OPERATIONAL = "Operational"
MAINTENANCE = "Maintenance"
OFFLINE = "Offline"
DOWN_STATUSES = [MAINTENANCE, OFFLINE]

CONTENT_ITEM_TYPE = (
    "struct<type: string, text: string, suggestions: array<string>, statement: string>"
)
CONTENT_TYPE = f"array<{CONTENT_ITEM_TYPE}>"

MESSAGES_SCHEMA = f"""
    conv_id bigint, turn bigint, role string, content {CONTENT_TYPE}, request_id string, semantic_model string,
    sent_at timestamp_ntz, intent_label string"""

RESPONSES_SCHEMA = "response_id bigint, conv_id bigint, turn bigint, status int, content string, received_at timestamp_ntz"
