"""Span schema evolution. Schema versions are stored with the Bronze table."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from spanlake.schemas import DOUBLE, INT, LONG, SPAN, struct_schema
from spanlake.sources import files

# Type changes that keep existing Parquet files readable.
_TYPE_WIDENINGS = ((INT, LONG), (INT, DOUBLE))


@dataclass(frozen=True)
class SchemaVersion:
    """The span schema for requests received from `since` onward, or for all pending requests if `since` is None."""

    number: int = 1
    span: StructType = SPAN
    since: datetime | None = None

    def changing(
        self, fields: Mapping[str, DataType], since: datetime | None = None
    ) -> "SchemaVersion":
        """The next version, with fields such as `region` or `llm_usage.cached_tokens` added or widened."""
        span_schema = self.span
        for field_path, data_type in fields.items():
            span_schema = _with_field(span_schema, field_path.split("."), data_type)
        return SchemaVersion(self.number + 1, span_schema, since)


INITIAL_VERSION = SchemaVersion()


def _with_field(
    struct: StructType, field_path: list[str], data_type: DataType
) -> StructType:
    name, *nested_path = field_path
    if nested_path:
        return struct_schema(
            struct, **{name: _with_field(struct[name].dataType, nested_path, data_type)}
        )
    if name in struct.names and struct[name].dataType != data_type:
        if (struct[name].dataType, data_type) not in _TYPE_WIDENINGS:
            raise ValueError(
                f"the field {name} exists already, and only an int can become a bigint or a double"
            )
    return struct_schema(struct, **{name: data_type})


def load_schema_versions(spark: SparkSession, bronze: str) -> list[SchemaVersion]:
    """Load all schema versions of a Bronze table, oldest first."""
    versions = [INITIAL_VERSION]
    while text := files.read_text(spark, _location(bronze, len(versions) + 1)):
        metadata = json.loads(text)
        since = metadata["since"] and datetime.fromisoformat(metadata["since"])
        versions.append(
            SchemaVersion(
                len(versions) + 1, StructType.fromJson(metadata["span"]), since
            )
        )
    return versions


def evolve_schema(
    spark: SparkSession,
    bronze: str,
    fields: Mapping[str, DataType],
    since: datetime | None = None,
) -> SchemaVersion:
    """Save a new version if `fields` changes the schema, and return the latest version."""
    current_version = load_schema_versions(spark, bronze)[-1]
    new_version = current_version.changing(fields, since)
    if new_version.span == current_version.span:
        return current_version
    metadata = {
        "span": new_version.span.jsonValue(),
        "since": since and since.isoformat(),
    }
    files.write_text(spark, _location(bronze, new_version.number), json.dumps(metadata))
    return new_version


def _location(bronze: str, version_number: int) -> str:
    return f"{bronze}/_schema/{version_number}.json"


def widened(target_type: DataType, stored_type: DataType) -> DataType:
    """Return `target_type`, widened where needed to read files written with `stored_type`."""
    if isinstance(target_type, StructType) and isinstance(stored_type, StructType):
        common_fields = (
            field for field in target_type if field.name in stored_type.names
        )
        return struct_schema(
            target_type,
            **{
                field.name: widened(field.dataType, stored_type[field.name].dataType)
                for field in common_fields
            },
        )
    return stored_type if (target_type, stored_type) in _TYPE_WIDENINGS else target_type


def downcast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns read with `widened` types back to `schema`. Values are rounded, and become null on overflow."""
    source_types = {
        field.name: field.dataType
        for field in df.schema
        if field.dataType != schema[field.name].dataType
    }
    casts = {
        name: _downcast_column(F.col(name), source_types[name], schema[name].dataType)
        for name in source_types
    }
    return df.withColumns(casts) if casts else df


def _downcast_column(
    column: Column, source_type: DataType, target_type: DataType
) -> Column:
    if source_type == target_type:
        return column
    if not isinstance(target_type, StructType):
        return F.round(column).try_cast(target_type)
    fields = (
        _downcast_column(
            column[name], source_type[name].dataType, target_type[name].dataType
        ).alias(name)
        for name in target_type.names
    )
    return F.when(column.isNotNull(), F.struct(*fields))
