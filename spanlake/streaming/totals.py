"""Running totals over the span stream: tenant spend, and hourly metrics for reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanlake.functions.measures import is_error, is_kind, is_llm_call_with_usage, total
from spanlake.functions.times import to_utc_date, truncate_to_hour
from spanlake.operators.joins import null_safe_join, upsert_rows
from spanlake.operators.pricing import with_list_cost
from spanlake.operators.spans import latest_spans, start_ts
from spanlake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct_schema
from spanlake.sources.keyed import KeyedTable, TableLayout, build_pruning_filters
from spanlake.sources.scratch import Scratch
from spanlake.sources.tables import HOURLY_KEY
from spanlake.streaming.runtime import MicroBatch, Run
from spanlake.streaming.spans import start_span_change_stream

LEDGER = TableLayout(
    struct_schema(
        customer_id=STRING,
        arrival_hour=TIMESTAMP,
        calls=LONG,
        unpriced_calls=LONG,
        cost_usd=DOUBLE,
        month_to_date_usd=DOUBLE,
        last_batch=STRING,
    ),
    key=("customer_id", "arrival_hour"),
    by_time="arrival_hour",
)
LIVE_METRICS = TableLayout(
    struct_schema(
        agent_name=STRING,
        customer_id=STRING,
        hour_bucket=TIMESTAMP,
        roots=LONG,
        errors=LONG,
        tokens=LONG,
        spans=LONG,
        last_batch=STRING,
    ),
    HOURLY_KEY,
    by_time="hour_bucket",
)

_METRICS = ("roots", "errors", "tokens")
_METRIC_INPUT_FIELDS = [
    "agent_name",
    "customer_id",
    "span_kind",
    "status",
    "llm_usage.total_tokens",
]


def weighted_sum(amount: Column) -> Column:
    """Sum an integer or boolean column multiplied by `weight`, so that retractions are subtracted."""
    return total(F.col("weight") * amount.cast("long"))


def upsert_totals(
    table: KeyedTable, totals: DataFrame, count: str, within: Column
) -> int:
    """Upsert running totals and delete those whose spans have all been retracted.

    A replayed batch retracts from an already deleted row, so a negative `count` is treated as zero.
    """
    with Scratch(table.spark) as scratch:
        is_fully_retracted = F.col(count) <= 0
        totals, stats = scratch.keep_measured(
            totals, void=F.count_if(is_fully_retracted)
        )
        if not stats["void"]:
            return table.upsert(totals).rows
        return table.replace(
            totals.filter(is_fully_retracted).select(*table.layout.key),
            totals.filter(~is_fully_retracted),
            within,
        ).rows


def add_to_stored_totals(
    deltas: DataFrame, table: KeyedTable, within: Column, batch: MicroBatch
) -> DataFrame:
    """Return updated totals for the keys in `deltas`, adding its non-key columns to the stored values.

    Each row records the `last_batch` applied to it, which makes replaying a batch idempotent.
    """
    key_columns = table.layout.key
    value_columns = [name for name in deltas.columns if name not in key_columns]
    stored = (
        table.recover()
        .read(within)
        .select(*key_columns, F.struct(*value_columns, "last_batch").alias("stored"))
    )
    is_replay = F.col("stored.last_batch") == batch.name
    totals = [
        (
            F.zeroifnull(f"stored.{name}") + F.when(is_replay, 0).otherwise(F.col(name))
        ).alias(name)
        for name in value_columns
    ]
    return null_safe_join(deltas, stored, key_columns, "left").select(
        *key_columns, *totals, F.lit(batch.name).alias("last_batch")
    )


def _aggregate_hourly_charges(spans: DataFrame, prices: DataFrame) -> DataFrame:
    calls = spans.filter(F.col("usage").isNotNull()).select(
        *LEDGER.key, "weight", "usage.*"
    )
    return (
        with_list_cost(calls, prices)
        .groupBy(*LEDGER.key)
        .agg(
            F.sum("weight").alias("calls"),
            weighted_sum(~F.col("priced")).alias("unpriced_calls"),
            F.sum(F.col("weight") * F.col("list_cost_usd")).alias("cost_usd"),
        )
    )


def charge(batch: MicroBatch, prices: DataFrame, ledger: KeyedTable) -> int:
    """Add a batch of spans, with their `customer_id` and metered `usage`, to the ledger.

    Earlier hours of the month are aggregated into one opening balance per tenant for the running sum.
    """
    first_hour = F.timestamp_seconds(
        F.lit(batch.rows.agg(F.min(F.unix_seconds("arrival_hour"))).first()[0])
    )
    is_before_batch = F.col("arrival_hour") < first_hour
    deltas = _aggregate_hourly_charges(batch.rows, prices)
    updated_totals = add_to_stored_totals(
        deltas, ledger, F.col("utc_day") >= to_utc_date(first_hour), batch
    )
    stored = ledger.read(
        F.col("utc_day") >= F.trunc(to_utc_date(first_hour), "month")
    ).select(*updated_totals.columns)
    opening_balances = (
        stored.filter(is_before_batch)
        .groupBy("customer_id")
        .agg(
            F.max("arrival_hour").alias("arrival_hour"),
            F.sum("cost_usd").alias("cost_usd"),
        )
    )
    month_to_date = Window.partitionBy(
        "customer_id", F.trunc(to_utc_date("arrival_hour"), "month")
    ).orderBy("arrival_hour")
    balances = (
        upsert_rows(stored.filter(~is_before_batch), updated_totals, LEDGER.key)
        .unionByName(opening_balances, allowMissingColumns=True)
        .withColumn(
            "cost_usd", F.when(F.col("calls") <= 0, 0.0).otherwise(F.col("cost_usd"))
        )
        .withColumn("month_to_date_usd", F.sum("cost_usd").over(month_to_date))
        .withColumn(
            "has_changed", F.max(F.col("last_batch") == batch.name).over(month_to_date)
        )
    )
    return upsert_totals(
        ledger,
        balances.filter(F.col("has_changed")),
        "calls",
        F.col("utc_day") >= to_utc_date(first_hour),
    )


def start_tenant_spend(
    bronze: DataFrame, prices: DataFrame, ledger: KeyedTable, run: Run
) -> StreamingQuery:
    """Charge each LLM call once at list price, and maintain each tenant's hourly and month-to-date spend."""
    columns = [
        "customer_id",
        F.when(is_llm_call_with_usage(), F.col("llm_usage")).alias("usage"),
    ]
    return start_span_change_stream(
        bronze, columns, run, lambda batch: charge(batch, prices, ledger)
    )


def _aggregate_hourly_metrics(spans: DataFrame) -> DataFrame:
    is_root = is_kind("conversation")
    return spans.groupBy(
        "agent_name", "customer_id", truncate_to_hour("start_ts").alias("hour_bucket")
    ).agg(
        weighted_sum(is_root).alias("roots"),
        weighted_sum(is_root & is_error("status")).alias("errors"),
        weighted_sum(F.when(is_kind("llm_call"), F.col("total_tokens"))).alias(
            "tokens"
        ),
        F.sum("weight").alias("spans"),
    )


def start_live_figures(
    bronze: DataFrame, figures: KeyedTable, run: Run
) -> StreamingQuery:
    """Maintain streaming counts of conversations, errors and tokens per agent, tenant and hour."""

    def upsert_batch(batch: MicroBatch) -> int:
        pruning_filter = build_pruning_filters(batch.rows, "start_ts").hours
        totals = add_to_stored_totals(
            _aggregate_hourly_metrics(batch.rows), figures, pruning_filter, batch
        )
        return upsert_totals(figures, totals, "spans", pruning_filter)

    return start_span_change_stream(bronze, _METRIC_INPUT_FIELDS, run, upsert_batch)


def reconcile(live_metrics: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compare streaming metrics with batch metrics, which also include late spans and corrections."""
    spans = latest_spans(bronze, *_METRIC_INPUT_FIELDS, start_ts()).filter(
        F.col("start_ts").isNotNull()
    )
    stream_metrics = live_metrics.select(
        *HOURLY_KEY, F.struct(*_METRICS).alias("stream")
    )
    recomputed = _aggregate_hourly_metrics(spans.withColumn("weight", F.lit(1)))
    batch_metrics = recomputed.select(*HOURLY_KEY, F.struct(*_METRICS).alias("batch"))
    match_status = (
        F.when(F.col("stream").isNull(), "batch_only")
        .when(F.col("batch").isNull(), "stream_only")
        .when(F.col("stream") == F.col("batch"), "equal")
        .otherwise("differs")
    )
    return null_safe_join(stream_metrics, batch_metrics, HOURLY_KEY, "full").select(
        *HOURLY_KEY,
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in _METRICS
            for side in ("stream", "batch")
        ),
        match_status.alias("verdict"),
    )
