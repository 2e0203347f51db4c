"""Keyed Parquet tables that support create-if-missing, upsert, delete and replace.

Each change reads and rewrites only the affected partitions, using Spark's dynamic partition overwrite.
The overwrite is not atomic, so new data is staged first and an interrupted write is recovered by
the next run. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanlake.functions.times import to_utc_date, truncate_to_hour, hours, start_of_day
from spanlake.operators.joins import filter_matching_rows
from spanlake.schemas import DATE, STRING, TIMESTAMP, struct_schema
from spanlake.sources import files, writers
from spanlake.sources.key_index import KeyIndex
from spanlake.sources.pending import (
    JournalEntry,
    erase_from_stale_staging,
    list_journal_entries,
    require_no_pending_entries,
    recover_journal_entries,
)
from spanlake.sources.scratch import Scratch

_DUPLICATE_KEY_MESSAGE = "the source of an upsert repeats a key"

# Each change logs row counts for the partitions it wrote; every Nth logs a snapshot of all partitions.
_CHANGES_PER_FULL_COUNT = 32


class DuplicateKeyError(ValueError):
    """Raised when an upsert source contains duplicate keys, which would make the result ambiguous."""


@dataclass(frozen=True)
class TableLayout:
    """The columns, key and partitioning of a keyed table.

    Every table also stores `processed_at`, the time at which a row was last written.

    by_agent: partition by `agent`, a path-safe form of `agent_name`. The original name is kept in the
        data files, since directory names have a length limit and cannot distinguish empty from null.
    by_time: partition by the day of this timestamp, `utc_day`, and sort the files by its hour,
        `utc_hour`, so that reading one hour skips the Parquet pages of the others.
    by_month: partition by the month of this date, `utc_month`.
    rows_can_move: whether an update can move a row to a different partition.
    """

    columns: StructType
    key: tuple[str, ...]
    by_agent: bool = False
    by_time: Callable[[], Column] | str | None = None
    by_month: str | None = None
    rows_can_move: bool = False

    def __post_init__(self):
        if not self.partition_types:
            raise ValueError(
                "a keyed table is partitioned by agent, by time or by both"
            )

    @property
    def partition_types(self) -> dict:
        levels = (
            ("agent", STRING, self.by_agent),
            ("utc_month", DATE, self.by_month),
            ("utc_day", DATE, self.by_time),
        )
        return {name: data_type for name, data_type, is_used in levels if is_used}

    @property
    def sort_types(self) -> dict:
        return {"utc_hour": TIMESTAMP} if self.by_time else {}

    @property
    def schema(self) -> StructType:
        return struct_schema(
            self.columns,
            processed_at=TIMESTAMP,
            **self.sort_types,
            **self.partition_types,
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Conform `rows` to the storage schema, setting `processed_at` to the current time if the column is missing."""
        derived_columns = (
            {}
            if "processed_at" in rows.columns
            else {"processed_at": F.current_timestamp()}
        )
        if self.by_agent:
            safe_name = F.regexp_replace(
                F.substring("agent_name", 1, 64), r"[^A-Za-z0-9-]", "_"
            )
            lowercase_name = F.translate(safe_name, ascii_uppercase, ascii_lowercase)
            derived_columns["agent"] = F.when(F.col("agent_name") != "", lowercase_name)
        if self.by_month:
            derived_columns["utc_month"] = F.trunc(self.by_month, "month")
        if self.by_time:
            time = self.by_time() if callable(self.by_time) else self.by_time
            rows = rows.withColumn("utc_hour", truncate_to_hour(time))
            derived_columns["utc_day"] = to_utc_date("utc_hour")
        return rows.withColumns(derived_columns).to(self.schema)


@dataclass(frozen=True)
class PruningFilters:
    """Predicates that prune a table at month, day or hour granularity."""

    months: Column
    days: Column
    hours: Column


def build_pruning_filters(rows: DataFrame, time: Column | str) -> PruningFilters:
    """Build pruning filters that cover every `time` in `rows`, including null. Collects one row per day."""
    hour_seconds = F.unix_seconds(truncate_to_hour(time))
    day_ranges = (
        rows.groupBy(F.unix_date(to_utc_date(time)))
        .agg(F.min(hour_seconds), F.max(hour_seconds))
        .collect()
    )
    non_null_ranges = [row for row in day_ranges if row[0] is not None]
    null_filter = (
        F.col("utc_day").isNull()
        if len(non_null_ranges) < len(day_ranges)
        else F.lit(False)
    )
    if not non_null_ranges:
        return PruningFilters(F.lit(False), null_filter, null_filter)
    epoch_days, min_hours, max_hours = zip(*non_null_ranges)
    days = F.unix_date("utc_day").isin(*epoch_days)
    start, end = (
        F.timestamp_seconds(F.lit(bound)) for bound in (min(min_hours), max(max_hours))
    )
    months = F.col("utc_month").isin(
        [F.trunc(F.date_from_unix_date(F.lit(day)), "month") for day in epoch_days]
    )
    return PruningFilters(
        months,
        null_filter | days,
        null_filter | (days & F.col("utc_hour").between(start, end)),
    )


@dataclass(frozen=True)
class WriteResult:
    """The number of rows written, and a callable that returns the table's total row count after the write."""

    rows: int
    count_stored: Callable[[], int]


class KeyedTable:
    """A keyed table at `path`, created on first write.

    If rows can move between partitions, upserts locate existing versions with a `KeyIndex` stored in the table.
    `search_days` limits the lookup to entries within that many days of the incoming rows, plus undated entries.
    Set it only if a row's timestamp never becomes null or shifts by more than that, or the row will be duplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        search_days: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.search_days = search_days
        self._partition_columns = list(layout.partition_types)
        self._folder = writers.partition_path(self._partition_columns)
        self._staging = f"{path}/_staging"
        self._counts = f"{path}/_row_counts"
        self._index = KeyIndex(
            spark,
            f"{path}/_index/keys",
            layout.key,
            struct_schema(**layout.partition_types),
        )

    @classmethod
    def temporary(cls, spark: SparkSession, layout: TableLayout) -> "KeyedTable":
        """Return a new table in scratch space that is deleted when the application exits."""
        return cls(spark, Scratch(spark).path("table"), layout)

    def read(self, within: Column | None = None) -> DataFrame:
        """Read all stored columns, filtered by the time predicate `within`. Files of pruned days are not listed.

        An unpartitioned copy of the table can also be read, in which case `within` is ignored.
        """
        require_no_pending_entries(self.spark, self._staging)
        if within is None or not self._has_partitions():
            return self._read_folders(None)
        return self._read_folders(self._folders_within(within)).filter(within)

    def rows(self) -> DataFrame:
        """Return all rows, with only the columns in `layout.columns`."""
        return self.read().select(*self.layout.columns.names)

    def recover(self) -> "KeyedTable":
        """Replay any change left by an interrupted run. Writers call this before reading."""
        for entry_path in recover_journal_entries(self.spark, self._staging):
            self._publish(entry_path)
        return self

    def create(self, rows: DataFrame) -> "KeyedTable":
        """Create the table from `rows`. The caller must ensure that the keys are unique."""
        self._write(self.layout.conform(rows), "errorifexists")
        self._row_counts()
        return self

    def upsert(self, rows: DataFrame) -> WriteResult:
        """Replace rows with matching keys and insert the rest. Key comparison is null-safe."""
        return self._change(rows, [], None)

    def delete(self, match_df: DataFrame, within: Column | None = None) -> WriteResult:
        """Delete the rows that match a row of `match_df` on all of its columns.

        `within` is a predicate on `utc_day` and `utc_hour` that every row to delete must satisfy.
        It avoids a full table scan.
        """
        return self._change(
            files.empty_dataframe(self.spark, self.layout.schema), [match_df], within
        )

    def delete_from_leftovers(self, match_df: DataFrame) -> None:
        """Delete the rows matching `match_df` from staging data that interrupted runs left in the table."""
        stale_entries = list_journal_entries(self.spark, self.recover()._staging)
        erase_from_stale_staging(
            self.spark,
            stale_entries,
            lambda rows: filter_matching_rows(rows, match_df, negate=True),
        )

    def replace(
        self, match_df: DataFrame, rows: DataFrame, within: Column | None = None
    ) -> WriteResult:
        """Delete by `match_df` and upsert `rows` in one change. `within` must also cover old versions of `rows`."""
        return self._change(rows, [match_df], within)

    def old_versions(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows that an upsert of `rows` would replace."""
        source_df = self.layout.conform(rows)
        keys = source_df.select(*self.layout.key)
        candidates = (
            self._folders_with(keys, None, source_df)
            if self.recover()._row_counts()
            else ()
        )
        return filter_matching_rows(
            self._read_folders(files.existing_paths(self.spark, self.path, candidates)),
            keys,
        )

    def _change(
        self, rows: DataFrame, delete_dfs: list[DataFrame], within: Column | None
    ) -> WriteResult:
        self._check_location()
        if not self.recover()._has_partitions():
            return self._fill(rows)

        counts = self._row_counts()
        with JournalEntry(self.spark, self._staging) as entry:
            with self._unique(rows) as validated_df:
                metric_exprs = {
                    "rows": F.count("*"),
                    "folders": F.collect_set(self._folder),
                }
                source_df, metrics = entry.keep_measured(
                    validated_df, "incoming", **metric_exprs
                )
            keys = source_df.select(*self.layout.key)
            lookup_dfs = (
                [*delete_dfs, keys]
                if self.layout.rows_can_move and metrics["rows"]
                else delete_dfs
            )
            if (
                within is not None
                and len(lookup_dfs) > 1
                and all(df.columns == keys.columns for df in lookup_dfs)
            ):
                # Look up the delete keys and the upsert keys in a single scan of the selected days.
                lookup_dfs = [reduce(DataFrame.union, lookup_dfs)]
            candidates = (
                folder
                for df in lookup_dfs
                for folder in self._folders_with(df, within, source_df)
            )
            existing_partitions = files.existing_paths(
                self.spark, self.path, {*metrics["folders"], *candidates}
            )

            if affected_partitions := {*metrics["folders"], *existing_partitions}:
                retained_df = self._read_folders(existing_partitions)
                for df in (*delete_dfs, keys):
                    retained_df = filter_matching_rows(retained_df, df, negate=True)
                staged_df = source_df.union(entry.keep(retained_df, "kept"))
                updated_counts = dict.fromkeys(
                    affected_partitions, 0
                ) | self._count_folders(staged_df)
                files.write_text(
                    self.spark, entry.path("counts.json"), json.dumps(updated_counts)
                )
                entry.commit()
                self._publish(entry.root)
                counts |= updated_counts
        return WriteResult(metrics["rows"], lambda: sum(counts.values()))

    def _fill(self, rows: DataFrame) -> WriteResult:
        """Run the initial load, which skips staging because there is no existing data to protect."""
        with self._unique(rows) as validated_df:
            self._write(validated_df, "append")
        row_count = sum(self._row_counts().values())
        return WriteResult(row_count, lambda: row_count)

    @contextmanager
    def _unique(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Yield `rows` conformed to the storage schema. Writing them inside the block fails on duplicate keys.

        The check needs no extra shuffle if the rows were just aggregated by their key.
        """
        row_number = F.row_number().over(
            Window.partitionBy(*self.layout.key).orderBy(*self.layout.key)
        )
        validated_df = rows.withColumn("_copy", row_number).filter(
            F.assert_true(F.col("_copy") == 1, _DUPLICATE_KEY_MESSAGE).isNull()
        )
        try:
            yield self.layout.conform(validated_df)
        except (PySparkException, Py4JJavaError) as error:
            if _DUPLICATE_KEY_MESSAGE in str(error) and "USER_RAISED_EXCEPTION" in str(
                error
            ):
                raise DuplicateKeyError(
                    f"the rows for {self.path} repeat a key {self.layout.key}"
                ) from error
            raise

    def _has_partitions(self) -> bool:
        return files.has_partitions(self.spark, self.path)

    def _check_location(self) -> None:
        """Raise if the target directory contains anything that does not belong to this table."""
        allowed_prefixes = (f"{self._partition_columns[0]}=", "_", ".")
        if not all(
            name.startswith(allowed_prefixes)
            for name in files.list_names(self.spark, self.path)
        ):
            raise ValueError(
                f"{self.path} is no table partitioned by {self._partition_columns}"
            )

    def _read_folders(self, folders: list[str] | None) -> DataFrame:
        return files.read_parquet(self.spark, self.path, self.layout.schema, folders)

    def _count_folders(self, rows: DataFrame) -> dict[str, int]:
        """Count rows per partition. The collected result is bounded by agents times days, regardless of volume."""
        return dict(
            rows.groupBy(*self._partition_columns)
            .count()
            .select(self._folder, "count")
            .collect()
        )

    def _folders_within(self, within: Column) -> list[str] | None:
        """Return partitions whose path covers an hour matching `within`, or None if none exist at full depth."""
        if not (
            folders := files.partition_folders(
                self.spark, self.path, len(self._partition_columns)
            )
        ):
            return None
        period = F.substring_index("folder", "=", -1).try_cast("date")
        hour = F.explode_outer(
            F.sequence(start_of_day(period), start_of_day(period) + hours(23), hours(1))
        )
        partitions_df = self.spark.createDataFrame(
            pa.table({"folder": folders})
        ).coalesce(1)
        hourly_df = partitions_df.withColumns(
            {"utc_month": period, "utc_day": period, "utc_hour": hour}
        )
        return [
            folder
            for (folder,) in hourly_df.filter(within)
            .select("folder")
            .distinct()
            .collect()
        ]

    def _logged_counts(self) -> dict[str, int]:
        counts = {}
        for version in range(
            files.last_sequence_number(self.spark, self._counts), 0, -1
        ):
            entry = json.loads(files.read_text(self.spark, f"{self._counts}/{version}"))
            counts = entry["counts"] | counts
            if entry["is_complete"]:
                break
        return counts

    def _row_counts(self) -> dict[str, int]:
        """Return the logged row count of each partition, counting and indexing the table if no log exists yet."""
        if (counts := self._logged_counts()) or not self._has_partitions():
            return counts
        table_df = self._read_folders(None)
        counts = self._count_folders(table_df)
        if counts and not files.exists(self.spark, f"{self.path}/{min(counts)}"):
            raise ValueError(
                f"{self.path} is no table partitioned by {self._partition_columns}"
            )
        if self.layout.rows_can_move:
            self._index.add(table_df)
        self._log_counts(counts, is_complete=True)
        return counts

    def _log_counts(self, counts: dict[str, int], is_complete: bool = False) -> None:
        version = files.last_sequence_number(self.spark, self._counts) + 1
        if not is_complete and version % _CHANGES_PER_FULL_COUNT == 0:
            counts = self._row_counts() | counts
            is_complete = True
        entry = json.dumps({"is_complete": is_complete, "counts": counts})
        files.write_text(self.spark, f"{self._counts}/{version}", entry)

    def _folders_with(
        self, match_df: DataFrame, within: Column | None, source_df: DataFrame
    ) -> Iterable[str]:
        """Return candidate partitions for `match_df`, using the index for keys that could be in any partition."""
        if (
            within is not None
            or not self.layout.rows_can_move
            or tuple(match_df.columns) != self.layout.key
        ):
            return self._count_folders(
                filter_matching_rows(self.read(within), match_df)
            )
        entries = self._index.partitions_of(match_df)
        if self.search_days is not None:
            days = (
                source_df.select(F.unix_date("utc_day")).dropna().distinct().collect()
            )
            nearby_days = {
                day + offset
                for (day,) in days
                for offset in range(-self.search_days, self.search_days + 1)
            }
            dates = [F.date_from_unix_date(F.lit(day)) for day in sorted(nearby_days)]
            entries = (
                entries.filter(F.col("utc_day").isNull() | F.col("utc_day").isin(dates))
                if dates
                else entries
            )
        return self._count_folders(entries)

    def _publish(self, entry_path: str) -> None:
        """Overwrite the affected partitions with their staged data. Safe to retry."""
        reader = self.spark.read.schema(self.layout.schema)
        counts = json.loads(files.read_text(self.spark, f"{entry_path}/counts.json"))
        if self.layout.rows_can_move:
            self._index.add(reader.parquet(f"{entry_path}/incoming"))
        staged_df = reader.parquet(f"{entry_path}/incoming", f"{entry_path}/kept")
        self._write(staged_df, "overwrite")
        empty_partitions = (
            folder for folder, row_count in counts.items() if not row_count
        )
        writers.write_empty_partitions(
            staged_df.drop(*self._partition_columns), self.path, empty_partitions
        )
        self._log_counts(counts)

    def _write(self, rows: DataFrame, mode: str) -> None:
        writers.write_partitions(
            rows, self.path, self._partition_columns, mode, list(self.layout.sort_types)
        )
