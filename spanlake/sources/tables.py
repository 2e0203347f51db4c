"""Silver and Gold table definitions and the lake layout: a directory with one `<name>.parquet` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spanlake import schemas
from spanlake.functions.times import parse_timestamp
from spanlake.schemas import struct_schema
from spanlake.sources import files
from spanlake.sources.bronze import read_bronze, tier_locations
from spanlake.sources.keyed import KeyedTable, TableLayout
from spanlake.sources.versions import load_schema_versions

HOURLY_KEY = ("agent_name", "customer_id", "hour_bucket")
DAILY_KEY = ("agent_name", "customer_id", "day_bucket")

# Silver is partitioned by conversation start date so the Gold jobs can prune partitions.
# `source_partition` is the Bronze partition that the conversation's root span came from.
SILVER = TableLayout(
    struct_schema(schemas.CONVERSATION, source_partition=schemas.ARRIVAL),
    key=("trace_id",),
    by_agent=True,
    by_time=lambda: parse_timestamp("conversation_start"),
    rows_can_move=True,
)
GOLD_HOURLY = TableLayout(
    schemas.HOURLY_METRICS, HOURLY_KEY, by_agent=True, by_time="hour_bucket"
)
GOLD_DAILY = TableLayout(
    schemas.DAILY_METRICS, DAILY_KEY, by_agent=True, by_month="day_bucket"
)

INPUT_SCHEMAS = {
    "bronze_events": schemas.BRONZE,
    "silver_conversations": struct_schema(
        schemas.CONVERSATION, processed_at=schemas.TIMESTAMP
    ),
    "ingest_requests": schemas.REQUEST,
    "landing_lines": schemas.LANDING_LINE,
    "span_reviews": schemas.SPAN_REVIEW,
    "erasure_requests": schemas.ERASURE_REQUEST,
    "model_prices": schemas.MODEL_PRICE,
    "audit_silver": struct_schema(schemas.CONVERSATION, processed_at=schemas.TIMESTAMP),
    "audit_gold_hourly": struct_schema(
        schemas.HOURLY_METRICS, processed_at=schemas.TIMESTAMP
    ),
    "audit_gold_daily": struct_schema(
        schemas.DAILY_METRICS, processed_at=schemas.TIMESTAMP
    ),
}


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from `data_dir` with its fixed schema. Bronze includes its cold tier."""
    if table_name == "bronze_events" and files.has_partitions(
        spark, get_input_path(data_dir, table_name)
    ):
        return read_bronze(spark, get_input_path(data_dir, table_name))
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )


@dataclass(frozen=True)
class Lake:
    """The locations of all tables from Bronze to Gold."""

    spark: SparkSession
    root: str
    bronze: str
    errors: str
    silver: KeyedTable
    hourly: KeyedTable
    daily: KeyedTable

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        bronze: str | None = None,
        silver: str | None = None,
        search_days: int | None = None,
    ) -> "Lake":
        """Create a `Lake` with the default table paths under `root`, optionally overriding Bronze and Silver.

        `search_days` limits how much of Silver an upsert scans; see `KeyedTable`.
        """
        return cls(
            spark,
            root,
            bronze=bronze or get_input_path(root, "bronze_events"),
            errors=get_input_path(root, "ingest_errors"),
            silver=KeyedTable(
                spark,
                silver or get_input_path(root, "silver_conversations"),
                SILVER,
                search_days,
            ),
            hourly=KeyedTable(
                spark, get_input_path(root, "gold_agent_hourly"), GOLD_HOURLY
            ),
            daily=KeyedTable(
                spark, get_input_path(root, "gold_daily_summary"), GOLD_DAILY
            ),
        )

    @property
    def cold(self) -> str:
        """The path of the Bronze cold tier, or its default path if nothing has been archived yet."""
        return tier_locations(self.spark, self.bronze).get("cold") or self.path(
            "bronze_events_cold"
        )

    def path(self, table_name: str) -> str:
        """Return the path of an additional table under the lake root."""
        return get_input_path(self.root, table_name)

    def table(self, table_name: str, layout: TableLayout) -> KeyedTable:
        """Return an additional keyed table under the lake root."""
        return KeyedTable(self.spark, self.path(table_name), layout)

    def register_views(self) -> None:
        """Register the tables as temp views. The Bronze view covers both tiers and uses the latest schema."""
        latest_schema = struct_schema(
            load_schema_versions(self.spark, self.bronze)[-1].span, schemas.ARRIVAL
        )
        read_bronze(
            self.spark, self.bronze, schema=latest_schema
        ).createOrReplaceTempView("bronze_events")
        self.silver.read().createOrReplaceTempView("silver_conversations")
        self.hourly.read().createOrReplaceTempView("gold_agent_hourly")
        self.daily.read().createOrReplaceTempView("gold_daily_summary")
