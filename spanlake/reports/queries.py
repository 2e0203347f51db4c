"""Report entry points. Each one runs on the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.reports import (
    adhoc,
    alerts,
    costs,
    dashboards,
    delivery,
    quality,
    reliability,
    trees,
    usage,
)
from spanlake.sources.keyed import KeyedTable
from spanlake.sources.scratch import materialize
from spanlake.sources.tables import read_input


def _read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bronze_events")


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "silver_conversations")


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "model_prices")


def silver_agent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize conversations, tokens, mean duration and LLM errors per agent.

    Used as the dashboard overview, sorted with the busiest agent first.
    """
    _read_silver(spark, data_dir).createOrReplaceTempView("silver_conversations")
    return adhoc.agent_summary(spark)


def bronze_events_by_agent(
    spark: SparkSession, data_dir: str, year: int = 2026
) -> DataFrame:
    """Count raw Bronze events per agent for one year.

    Rows are counted as delivered, so this verifies ingestion before any cleaning has run.
    """
    _read_bronze(spark, data_dir).createOrReplaceTempView("bronze_events")
    return adhoc.events_by_agent(spark, year)


def ingest_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingest requests per hour by outcome.

    Clients are notified of rejections but not of conversion failures, so those are only visible here.
    """
    return delivery.request_outcomes(read_input(spark, data_dir, "ingest_requests"))


def partition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous ranges of hourly Bronze partitions with and without data.

    A gap means either no traffic or an outage. Use the ranges to plan backfills.
    """
    return delivery.coverage_ranges(_read_bronze(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that were delivered more than once.

    Multiple versions indicate a correction. Duplicates further apart than the replay window fall outside
    the streaming jobs' deduplication state.
    """
    return delivery.redeliveries(_read_bronze(spark, data_dir))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of lag, in hours, between span start and arrival in Bronze.

    The cumulative share shows how many hours of lookback or allowed lateness are needed to capture a given
    fraction of spans.
    """
    return delivery.arrival_lags(_read_bronze(spark, data_dir))


def split_trace_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conversations with LLM calls in a different hourly partition than their root span.

    Silver would miss these calls' tokens and cost if each hour were processed in isolation.
    """
    return delivery.cross_partition_traces(_read_bronze(spark, data_dir))


def span_duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate reported span durations against their start and end times.

    Latency metrics rely on client-reported values, so this identifies clients with incorrect clocks or
    duration calculations.
    """
    return quality.duration_audit(_read_bronze(spark, data_dir))


def unhashed_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the agents and client versions that leak unhashed user IDs.

    Silver masks these IDs, but they remain in Bronze, so the clients that leak them must be fixed.
    """
    return quality.leaked_ids(_read_bronze(spark, data_dir))


def trace_root_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traces with no root span or with multiple root spans.

    Without a root, a trace and its spend never reach Silver. With multiple roots, only one is kept.
    """
    return quality.root_problems(_read_bronze(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze row counts across the stages of the hourly Silver job.

    The counts sum to the number of rows loaded, so a missing row can be traced to a stage.
    """
    return quality.row_counts_by_stage(_read_bronze(spark, data_dir))


def daily_rollup_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily table's user counts and p95 latency with the exact values.

    Distinct counts and percentiles are non-additive, and this shows the error that rolling them up
    introduces for each day.
    """
    return quality.rollup_bias(_read_silver(spark, data_dir))


def price_llm_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice each LLM call from the price list, alongside its reported cost.

    Clients price their own calls from a list that may be out of date.
    """
    return costs.reprice_calls(
        _read_bronze(spark, data_dir), _read_prices(spark, data_dir)
    )


def model_cost_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tokens and spend per day and model.

    Used to reconcile model provider invoices, so it includes calls from traces with no root span.
    """
    return costs.daily_model_costs(
        _read_bronze(spark, data_dir), _read_prices(spark, data_dir)
    )


def token_estimate_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported prompt tokens per agent with an estimate based on word count.

    Calls that reported usage provide a tokens-per-word ratio for those that did not.
    """
    return costs.prompt_size_estimates(_read_bronze(spark, data_dir))


def tenant_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each tenant's LLM spend per month and agent.

    Used for chargeback. A trace in both Bronze and Silver is counted once, using its newer values.
    """
    return costs.monthly_statements(
        _read_bronze(spark, data_dir), _read_silver(spark, data_dir)
    )


def top_cost_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive conversations per tenant.

    Gives early warning of an agent stuck in a loop.
    """
    return costs.costliest_conversations(_read_silver(spark, data_dir))


def tenant_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tenant's peak concurrent LLM calls and peak tokens per minute.

    Providers limit both concurrency and tokens per minute, so these peaks are the quotas that each
    tenant needs.
    """
    return costs.peak_load(_read_bronze(spark, data_dir))


def agent_hourly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics per agent across all tenants.

    Distinct users and percentiles cannot be rolled up from the per-tenant Gold rows, so they are computed
    from Silver.
    """
    return dashboards.agent_hourly_metrics(_read_silver(spark, data_dir))


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of totals over agent, tenant and day.

    A dashboard can then serve any combination of its three filters from a single row.
    """
    return dashboards.cube_totals(_read_silver(spark, data_dir))


def daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trends per agent and tenant.

    All comparisons use calendar days, so a day without traffic counts as 0 rather than being skipped.
    """
    return dashboards.daily_trends(_read_silver(spark, data_dir))


def conversation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down conversation outcomes per agent and day.

    The error rate excludes timeouts and conversations that recovered from a failed call.
    """
    return dashboards.outcomes(_read_silver(spark, data_dir))


def hallucination_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hallucination rate per agent, model and day from human reviews.

    Only reviewed responses are included. Each is counted once, using its latest verdict.
    """
    return dashboards.hallucination_rates(
        _read_bronze(spark, data_dir), read_input(spark, data_dir, "span_reviews")
    )


def hourly_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly anomaly scores per agent, using the preceding day as the baseline.

    Agents differ too much for a single fixed threshold. Hours flagged as anomalies are also upserted into
    an alerts table.
    """
    scores = materialize(alerts.anomaly_scores(_read_silver(spark, data_dir)))
    KeyedTable.temporary(spark, alerts.ANOMALY_ALERTS).upsert(
        scores.filter(F.col("is_anomaly"))
    )
    return scores


def latency_slo_breaches(
    spark: SparkSession, data_dir: str, objective_ms: int = 10_000
) -> DataFrame:
    """Find runs of consecutive hours in which an agent's p95 latency breached its SLO.

    Returns one row per incident rather than per hour, with its duration and worst hour.
    """
    return alerts.objective_breaches(_read_silver(spark, data_dir), objective_ms)


def cost_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each tenant's daily cost spikes into an alerts table and return its rows.

    The baseline is a median, so one spike does not mask the next. Each alert identifies the most expensive
    conversation.
    """
    table = KeyedTable.temporary(spark, alerts.COST_ALERTS)
    table.upsert(alerts.cost_spikes(_read_silver(spark, data_dir)))
    return table.rows()


def error_class_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed spans by agent, span kind and error class.

    The trace and tenant counts distinguish a widespread failure from one repeating in a loop.
    """
    return reliability.error_classes(_read_bronze(spark, data_dir))


def step_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure counts and exact latency percentiles per step.

    Use this to find the bottleneck step in a slow agent.
    """
    return reliability.step_latencies(_read_bronze(spark, data_dir))


def agent_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agent version with the previous version.

    An `error_z` above about 3 indicates a statistically significant increase in the error rate.
    """
    return reliability.version_changes(_read_silver(spark, data_dir))


def call_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often failed calls are retried and how often the retries succeed.

    Retries that rarely succeed only add cost and latency.
    """
    return reliability.retries(_read_bronze(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's conversations into sessions.

    A gap of over 30 minutes ends a session. A session that ends in a failure suggests the user gave up.
    """
    return usage.sessionize(_read_silver(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tenant's active users over rolling 1-, 7- and 28-day windows.

    Daily HyperLogLog sketches are merged for the longer windows, so each day is read only once.
    """
    return usage.active_users(_read_silver(spark, data_dir))


def heavy_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who account for at least 1% of an agent's conversations.

    These are mostly scripts and service accounts, which skew per-user metrics.
    """
    return usage.heavy_users(_read_silver(spark, data_dir))


def conversation_tool_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tool calls and delegated agent runs per conversation.

    Complements Silver, which only covers LLM calls.
    """
    return usage.tool_usage(_read_bronze(spark, data_dir))


def step_sequence_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each agent follows each sequence of LLM steps.

    Shows an agent's actual execution paths, and which of them fail most often or cost the most.
    """
    return usage.step_sequences(_read_silver(spark, data_dir))


def span_parent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each span's parent link and count its children.

    An orphan means that the parent span was lost or has not arrived yet.
    """
    return trees.parent_links(_read_bronze(spark, data_dir))


def span_self_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each span's duration into child time and self time.

    Overlapping child intervals are counted once, so self time is never negative.
    """
    return trees.self_times(_read_bronze(spark, data_dir))


def span_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each span's topmost ancestor, depth and path.

    Depth is unbounded. Broken links and cycles are reported rather than traversed indefinitely.
    """
    return trees.ancestry(_read_bronze(spark, data_dir))


def subtree_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up tokens and cost for each conversation and agent run, including all descendants.

    Shows the cost of delegating work to another agent.
    """
    return trees.subtree_costs(_read_bronze(spark, data_dir))


def trace_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans on each conversation's critical path.

    Speeding up any other span would not have reduced the conversation's latency.
    """
    return trees.critical_paths(_read_bronze(spark, data_dir))


def error_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root-cause span of each failed conversation.

    A failure propagates to every ancestor span, so the root span alone rarely identifies the cause.
    """
    return trees.failure_root_causes(_read_bronze(spark, data_dir))


def agent_dependency_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each agent's direct and transitive dependencies per tenant.

    Shows which agents are affected when another goes down.
    """
    return trees.agent_dependencies(_read_bronze(spark, data_dir))
