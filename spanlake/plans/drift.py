"""Detecting schema drift between client requests and the Bronze schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanlake.functions.json_text import outline
from spanlake.operators.evaluation import with_column_once
from spanlake.operators.requests import validate_requests
from spanlake.schemas import SPAN
from spanlake.session import settings
from spanlake.sources.scratch import materialize

_JSON_TYPES = {
    "string": "string",
    "integer": "integer",
    "long": "integer",
    "double": "number",
    "boolean": "boolean",
    "array": "array",
    "struct": "object",
}

# Standard JSON allows duplicate keys. As in conversion, the last value is used.
_ALLOW_DUPLICATE_KEYS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def expected_types(schema: StructType) -> dict[str, str]:
    """Map each field path in `schema` to its JSON type."""
    types = {}
    for field in schema:
        types[field.name] = _JSON_TYPES[field.dataType.typeName()]
        if isinstance(field.dataType, StructType):
            nested_types = expected_types(field.dataType)
            types |= {
                f"{field.name}.{path}": json_type
                for path, json_type in nested_types.items()
            }
    return types


def _json_entries(value: Column | str, parent: str | None = None) -> Column:
    """Return the entries of a JSON object, or of its nested `parent` object, keyed by field path."""
    members = F.try_variant_get(
        value, f"$.{parent}" if parent else "$", "map<string,variant>"
    )
    if parent:
        members = F.transform_keys(
            members, lambda key, _: F.concat(F.lit(f"{parent}."), key)
        )
    return F.coalesce(F.map_entries(members), F.array())


def _json_type(variant_type: Column) -> Column:
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type == "BIGINT", "integer")
        .otherwise("number")
    )


def _observed_fields(requests: DataFrame, parents: list[str]) -> DataFrame:
    """Return the request count and the first and last seen times for each field path and JSON type.

    Requests are pre-aggregated by JSON structure (`outline`), so only distinct outlines are exploded into fields.
    """
    time_bounds = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    outlines = (
        validate_requests(requests)
        .filter(F.col("outcome") == "accepted")
        .withColumns(
            {"first_seen": F.col("received_at"), "last_seen": F.col("received_at")}
        )
        .groupBy(outline("text").alias("outline"))
        .agg(F.count("*").alias("requests"), *time_bounds)
    )
    entries = F.concat(
        _json_entries("document"),
        *(_json_entries("document", parent) for parent in parents),
    )
    return (
        with_column_once(outlines, "document", F.try_parse_json("outline"))
        .select("requests", "first_seen", "last_seen", F.inline(entries))
        .filter(~F.is_variant_null("value"))
        .groupBy(
            F.col("key").alias("field_path"),
            _json_type(F.schema_of_variant("value")).alias("observed_type"),
        )
        .agg(F.sum("requests").alias("requests"), *time_bounds)
    )


def find_drift(requests: DataFrame, schema: StructType = SPAN) -> DataFrame:
    """Return one row per field path and JSON type in accepted requests, plus one per schema field never observed.

    `drift` is `ok`, `added`, `retyped` or `missing`. All requests are scanned rather than sampled, so
    a new field is detected on its first occurrence.
    """
    spark = requests.sparkSession
    parents = [field.name for field in schema if isinstance(field.dataType, StructType)]
    type_map = F.create_map(
        *(F.lit(part) for pair in expected_types(schema).items() for part in pair)
    )
    expected_fields = spark.range(0, 1, 1, 1).select(
        F.explode(type_map).alias("field_path", "expected_type")
    )
    observed_type = F.col("observed_type")
    expected_type = F.col("expected_type")
    drift = (
        F.when(observed_type.isNull(), "missing")
        .when(expected_type.isNull(), "added")
        .when(
            (observed_type == expected_type)
            | ((observed_type == "integer") & (expected_type == "number")),
            "ok",
        )
        .otherwise("retyped")
    )
    columns = [
        observed_type,
        expected_type,
        drift.alias("drift"),
        F.zeroifnull("requests").alias("requests"),
    ]
    with settings(spark, _ALLOW_DUPLICATE_KEYS):
        comparison = _observed_fields(requests, parents).join(
            expected_fields, "field_path", "full"
        )
        return materialize(
            comparison.select("field_path", *columns, "first_seen", "last_seen")
        )


def log_drift(
    requests: DataFrame, log_path: str, schema: StructType = SPAN
) -> DataFrame:
    """Append the findings to the drift log and return them. The schema itself is never changed."""
    findings = find_drift(requests, schema)
    findings.withColumn("checked_at", F.current_timestamp()).write.mode(
        "append"
    ).parquet(log_path)
    return findings
