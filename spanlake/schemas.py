"""Schemas for span events and the Silver and Gold tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema of nullable fields from `base_schemas`, extended or overridden by `fields`."""
    field_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# The event model shared with the clients: allowed values, required fields and defaults.
SPAN_KINDS = ("llm_call", "tool_call", "conversation", "agent_run")
SPAN_STATUSES = ("ok", "error", "timeout")
REQUIRED_AT_INGEST = ("trace_id", "span_id", "agent_name", "span_kind", "start_time")
REQUIRED_FOR_SILVER = (
    "event_id",
    "trace_id",
    "span_id",
    "agent_name",
    "span_kind",
    "start_time",
)
SPAN_DEFAULTS = {
    "agent_version": "1.0.0",
    "status": "ok",
    "customer_id": "demo-customer-001",
    "sdk_version": "0.1.0",
}
USAGE_DEFAULTS = {
    "input_tokens": 0,
    "output_tokens": 0,
    "total_tokens": 0,
    "cost_usd": 0.0,
}
PAYLOAD_LIMIT = 500

# Request retention period, which bounds how late a span or its duplicate is expected to arrive.
REPLAY_WINDOW_HOURS = 24

LLM_USAGE = struct_schema(
    input_tokens=INT, output_tokens=INT, total_tokens=INT, cost_usd=DOUBLE, model=STRING
)

SPAN = struct_schema(
    event_id=STRING,
    trace_id=STRING,
    span_id=STRING,
    parent_span_id=STRING,
    agent_name=STRING,
    agent_version=STRING,
    span_kind=STRING,
    span_name=STRING,
    start_time=STRING,
    end_time=STRING,
    duration_ms=INT,
    status=STRING,
    error_message=STRING,
    llm_usage=LLM_USAGE,
    input_payload=struct_schema(system=STRING, user_message=STRING),
    output_payload=struct_schema(response_preview=STRING),
    user_id_hashed=STRING,
    customer_id=STRING,
    sdk_version=STRING,
    ingested_at=STRING,
)

# Bronze is partitioned by arrival hour.
ARRIVAL = struct_schema(year=INT, month=INT, day=INT, hour=INT)
ARRIVAL_COLUMNS = tuple(ARRIVAL.names)

BRONZE = struct_schema(SPAN, ARRIVAL)

# Lineage columns for a Bronze row: its source request, or its line in a client's file.
REQUEST_ORIGIN = struct_schema(
    request_id=STRING, received_at=TIMESTAMP, schema_version=INT, redriven=BOOLEAN
)
LINE_ORIGIN = struct_schema(file_path=STRING, position=LONG, load_no=INT)

REQUEST = struct_schema(
    request_id=STRING, received_at=TIMESTAMP, body=STRING, is_base64_encoded=BOOLEAN
)
LANDING_LINE = struct_schema(file_path=STRING, line_no=INT, line_text=STRING)
SPAN_REVIEW = struct_schema(
    review_id=LONG, event_id=STRING, reviewed_at=TIMESTAMP, hallucinated=BOOLEAN
)
ERASURE_REQUEST = struct_schema(erasure_id=LONG, user_id=STRING, requested_at=TIMESTAMP)
MODEL_PRICE = struct_schema(
    model=STRING, input_usd_per_m=DOUBLE, output_usd_per_m=DOUBLE
)

CONVERSATION = struct_schema(
    trace_id=STRING,
    agent_name=STRING,
    agent_version=STRING,
    user_id_hashed=STRING,
    customer_id=STRING,
    conversation_start=STRING,
    conversation_end=STRING,
    conversation_duration_ms=INT,
    conversation_status=STRING,
    conversation_error=STRING,
    llm_call_count=LONG,
    total_tokens=LONG,
    input_tokens=LONG,
    output_tokens=LONG,
    total_cost_usd=DOUBLE,
    model=STRING,
    llm_error_count=LONG,
    llm_steps=ArrayType(STRING),
)

HOURLY_METRICS = struct_schema(
    agent_name=STRING,
    customer_id=STRING,
    hour_bucket=TIMESTAMP,
    conversations=LONG,
    error_count=LONG,
    error_rate_pct=DOUBLE,
    total_tokens=LONG,
    input_tokens=LONG,
    output_tokens=LONG,
    total_cost_usd=DOUBLE,
    unique_users=LONG,
    latency_p50_ms=LONG,
    latency_p95_ms=LONG,
    latency_p99_ms=LONG,
    avg_llm_calls_per_conversation=DOUBLE,
)

DAILY_METRICS = struct_schema(
    agent_name=STRING,
    customer_id=STRING,
    day_bucket=DATE,
    conversations=LONG,
    error_count=LONG,
    error_rate_pct=DOUBLE,
    total_tokens=LONG,
    total_cost_usd=DOUBLE,
    unique_users_sum_of_hourly=LONG,
    latency_p95_ms_day=LONG,
)
