"""A write-ahead journal that lets the next run complete the work of an interrupted run."""

import logging
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from spanlake.sources import files
from spanlake.sources.scratch import Scratch

log = logging.getLogger(__name__)

# Prefixes of the directories Spark uses for uncommitted output.
_UNFINISHED_WRITE_MARKERS = ("_temporary", ".spark-staging")


class UnfinishedChangeError(RuntimeError):
    """Raised when a table overwrite is in progress or was interrupted, so rows may be missing."""


class JournalEntry(Scratch):
    """A new directory under `parent` that holds everything needed to apply or replay an operation.

    Inside the `with` block, stage the data, `commit`, then apply the operation. If the block fails after
    the commit, the entry is retained for `recover_journal_entries`.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, survives_exit=True)
        self._committed = False

    def commit(self) -> None:
        """Write the commit marker, after which the operation will be applied by this run or the next."""
        files.touch(self.spark, self.path("committed"))
        self._committed = True

    def __exit__(self, exc_type, *exc_details) -> None:
        if exc_type is None or not self._committed:
            # Delete the commit marker first so that a partially deleted entry is never replayed.
            self.remove(self.path("committed"))
            self.close()


def list_journal_entries(spark: SparkSession, parent: str) -> list[str]:
    """Return the paths of all journal entries under `parent`, finished or not."""
    return [f"{parent}/{name}" for name in files.list_names(spark, parent)]


def _pending_journal_entries(spark: SparkSession, parent: str) -> list[str]:
    listings = {
        entry_path: files.list_names(spark, entry_path)
        for entry_path in list_journal_entries(spark, parent)
    }
    return [
        entry_path
        for entry_path, names in listings.items()
        if "committed" in names and "finished" not in names
    ]


def require_no_pending_entries(spark: SparkSession, parent: str) -> None:
    """Raise if `parent` has a pending journal entry. Used by readers, since only the writer may replay entries."""
    if pending_entries := _pending_journal_entries(spark, parent):
        raise UnfinishedChangeError(
            f"the job that staged {pending_entries[0]} is still running or has to be run again"
        )


def recover_journal_entries(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield the path of each pending journal entry for the writer to replay, then mark it finished.

    These directories were created by another run, so cleanup is left to the table's owner.
    """
    for entry_path in _pending_journal_entries(spark, parent):
        yield entry_path
        files.touch(spark, f"{entry_path}/finished")
        log.warning(
            "finished the work of a stopped run; %s is no longer needed", entry_path
        )


def erase_from_stale_staging(
    spark: SparkSession,
    folders: Iterable[str],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply an erasure to the stale staging tables that interrupted runs left in `folders`.

    Like a partition, a table containing rows to erase is overwritten with the rows that `filter_fn` retains.
    A partially written table cannot be read, so the erasure fails until that table is removed.
    """
    for table_path in (
        f"{folder}/{name}"
        for folder in folders
        for name in files.list_names(spark, folder)
    ):
        names = files.list_names(spark, table_path)
        if any(name.startswith(_UNFINISHED_WRITE_MARKERS) for name in names):
            raise UnfinishedChangeError(
                f"{table_path} is half written and may hold rows to erase; remove it first"
            )
        if any(name.startswith("part-") or "=" in name for name in names):
            staged_df = spark.read.parquet(table_path)
            with Scratch(spark) as scratch:
                if (
                    retained_df := scratch.keep(filter_fn(staged_df))
                ).count() < staged_df.count():
                    retained_df.write.parquet(table_path, mode="overwrite")
