"""The Silver to Gold jobs: the hourly table for dashboards and the daily table for trends."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.functions.times import to_utc_date
from spanlake.operators.evaluation import counting
from spanlake.operators.joins import filter_matching_rows
from spanlake.operators.rollups import with_hour_bucket, daily_metrics, hourly_metrics
from spanlake.sources.bronze import Hours
from spanlake.sources.keyed import KeyedTable, WriteResult, build_pruning_filters
from spanlake.sources.pending import JournalEntry, recover_journal_entries
from spanlake.sources.scratch import Scratch
from spanlake.sources.tables import HOURLY_KEY, Lake


def _day_range_filter(hours: Hours | None) -> Column | None:
    return (
        F.col("utc_day").between(hours.first.date(), hours.last.date())
        if hours
        else None
    )


def read_conversations(silver: KeyedTable, hours: Hours | None = None) -> DataFrame:
    """Read the conversations that started in `hours`, adding `start_ts` and `hour_bucket`."""
    if not hours:
        return with_hour_bucket(silver.read())
    df = silver.read(
        _day_range_filter(hours) & F.col("utc_hour").between(hours.first, hours.last)
    )
    return with_hour_bucket(df).filter(
        F.col("hour_bucket").between(hours.first, hours.last)
    )


def _counts(written: WriteResult) -> dict[str, int]:
    return {"built": written.rows, "stored": written.count_stored()}


def upsert_hourly(
    silver: KeyedTable, hourly: KeyedTable, hours: Hours | None = None
) -> dict[str, int]:
    """Aggregate the conversations that started in `hours` and upsert the hourly rows."""
    with counting(silver.spark) as counter:
        written = hourly.upsert(
            counter(
                "loaded",
                hourly_metrics(read_conversations(silver, hours)),
                "conversations",
            )
        )
    return {"loaded": counter["loaded"], **_counts(written)}


def upsert_daily(
    hourly: KeyedTable, daily: KeyedTable, hours: Hours | None = None
) -> dict[str, int]:
    """Roll up all stored hourly rows for the days that overlap `hours` and upsert the daily rows."""
    return _counts(
        daily.upsert(daily_metrics(hourly.recover().read(_day_range_filter(hours))))
    )


def upsert_gold(lake: Lake, hours: Hours | None = None) -> dict[str, dict[str, int]]:
    """Run `upsert_hourly`, then `upsert_daily`. Neither table changes if `hours` has no conversations."""
    counts = {"hourly": upsert_hourly(lake.silver, lake.hourly, hours)}
    if counts["hourly"]["built"]:
        counts["daily"] = upsert_daily(lake.hourly, lake.daily, hours)
    return counts


def upsert_late(
    late_conversations: DataFrame, silver: KeyedTable, hourly: KeyedTable
) -> WriteResult:
    """Recompute only the hourly groups affected by `late_conversations`.

    Distinct user counts and percentiles are not additive, so each group is rebuilt from Silver, which
    must already contain the late conversations. Other rows keep their `processed_at`.
    """
    with Scratch(silver.spark) as scratch:
        affected_keys = scratch.keep(
            with_hour_bucket(late_conversations).select(*HOURLY_KEY).distinct()
        )
        conversations = filter_matching_rows(
            with_hour_bucket(
                silver.read(build_pruning_filters(affected_keys, "hour_bucket").hours)
            ),
            affected_keys,
        )
        return hourly.upsert(hourly_metrics(conversations))


def replace_hours(lake: Lake, hours: DataFrame) -> dict[str, dict[str, int]]:
    """Rebuild the Gold rows for the given `hour_bucket` values and the days that contain them.

    Unlike an upsert, this also deletes groups that no longer have conversations.
    """
    pruning_filters = build_pruning_filters(hours, "hour_bucket")
    conversations = filter_matching_rows(
        with_hour_bucket(lake.silver.recover().read(pruning_filters.hours)), hours
    )
    hourly_counts = _counts(
        lake.hourly.replace(hours, hourly_metrics(conversations), pruning_filters.hours)
    )
    dates = hours.select(to_utc_date("hour_bucket").alias("day_bucket"))
    daily_counts = _counts(
        lake.daily.replace(
            dates,
            daily_metrics(lake.hourly.read(pruning_filters.days)),
            pruning_filters.months,
        )
    )
    return {"hourly": hourly_counts, "daily": daily_counts}


@contextmanager
def following_silver(lake: Lake, changing: DataFrame) -> Iterator[dict]:
    """Propagate Silver changes made inside the `with` block to Gold.

    `changing` holds the old and new `hour_bucket` of the affected conversations. These are journaled
    before Silver changes, because a row's old bucket cannot be recovered afterwards. An interrupted
    run leaves its journal entry behind, and the next run refreshes those hours first. Yields a
    dictionary that is populated with the Gold row counts on exit.
    """
    journal_dir = f"{lake.hourly.path}/_stale_hours"
    for entry_path in recover_journal_entries(lake.spark, journal_dir):
        replace_hours(lake, lake.spark.read.parquet(f"{entry_path}/hours"))
    counts = {}
    with JournalEntry(lake.spark, journal_dir) as entry:
        stale_hours = entry.keep(changing.select("hour_bucket").distinct(), "hours")
        entry.commit()
        yield counts
        counts |= replace_hours(lake, stale_hours)
