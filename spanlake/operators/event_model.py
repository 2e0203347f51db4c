"""Validation rules, defaults and size limits of the full event model that clients should follow."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake import schemas
from spanlake.functions.identity import deterministic_uuid
from spanlake.functions.text import count_excess_chars
from spanlake.functions.times import parse_timestamp
from spanlake.operators.spans import latest_spans_by_payload

_REQUIRED_FIELDS = ("trace_id", "agent_name", "span_kind", "span_name", "start_time")
TIME_FIELDS = ("start_time", "end_time", "ingested_at")


def validation_rules() -> dict[str, Column]:
    """Map each rule code to a condition that is true when a Bronze row violates the rule."""
    return {
        **{f"missing_{name}": F.col(name).isNull() for name in _REQUIRED_FIELDS},
        "missing_model": F.col("llm_usage").isNotNull()
        & F.col("llm_usage.model").isNull(),
        "bad_span_kind": ~F.col("span_kind").isin(*schemas.SPAN_KINDS),
        "bad_status": ~F.col("status").isin(*schemas.SPAN_STATUSES),
        **{
            f"bad_{name}": F.col(name).isNotNull() & parse_timestamp(name).isNull()
            for name in TIME_FIELDS
        },
    }


def violation_codes() -> Column:
    """Return the comma-separated codes of all rules a row violates, or an empty string if it is valid."""
    return F.concat_ws(
        ",",
        *(
            F.when(is_violated, code)
            for code, is_violated in validation_rules().items()
        ),
    )


def with_defaults(bronze: DataFrame) -> DataFrame:
    """Fill nulls in Bronze rows with the event model's defaults.

    Missing ids are derived deterministically from the row's content, so reruns and redelivered
    events get the same id and can still be deduplicated.
    """
    row_json = F.to_json(F.struct(*schemas.SPAN.names), {"ignoreNullFields": "false"})
    usage = F.col("llm_usage")
    for name, value in schemas.USAGE_DEFAULTS.items():
        usage = usage.withField(name, F.coalesce(f"llm_usage.{name}", F.lit(value)))
    defaults = {
        **{name: F.lit(value) for name, value in schemas.SPAN_DEFAULTS.items()},
        **{
            name: deterministic_uuid(F.concat(F.lit(name), row_json))
            for name in ("event_id", "span_id")
        },
        "ingested_at": F.format_string(
            "%04d-%02d-%02dT%02d:00:00Z", *schemas.ARRIVAL_COLUMNS
        ),
    }
    filled_cols = {
        name: F.coalesce(name, default) for name, default in defaults.items()
    }
    return bronze.withColumns(filled_cols | {"llm_usage": usage})


def truncated_payloads(
    bronze: DataFrame, limit: int = schemas.PAYLOAD_LIMIT
) -> DataFrame:
    """Truncate each span's prompt and response to `limit` code points and count the characters removed."""
    prompt = F.col("input_payload.user_message")
    response = F.col("output_payload.response_preview")
    return latest_spans_by_payload(
        bronze,
        "input_payload.system",
        F.substring(prompt, 1, limit).alias("user_message"),
        F.substring(response, 1, limit).alias("response_preview"),
        (count_excess_chars(prompt, limit) + count_excess_chars(response, limit)).alias(
            "chars_removed"
        ),
        where=prompt.isNotNull() | response.isNotNull(),
    ).drop("ingested_ts", "arrival")
