"""Partition rewrites for tables that are otherwise append-only: Bronze and the error table.

Partition values are read as strings, so rows are written back to their original directory whether it
is named `month=5` or `month=05`.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanlake.schemas import STRING, struct_schema
from spanlake.sources import files, writers
from spanlake.sources.pending import JournalEntry, recover_journal_entries

# Subdirectory of the table where rewritten data is staged.
REWRITE_JOURNAL_DIR = "_rewrites"


@dataclass(frozen=True)
class Folders:
    """A partitioned table at `path`. Its schema is `columns` if given, otherwise merged from the files read."""

    spark: SparkSession
    path: str
    partition_columns: Sequence[str]
    columns: StructType | None = None

    @property
    def folder(self) -> Column:
        """A column expression for each row's partition path."""
        return writers.partition_path(self.partition_columns).alias("folder")

    def read(
        self, folders: list[str] | None = None, columns: StructType | None = None
    ) -> DataFrame:
        """Read the given partition directories (all by default) without listing any others."""
        columns = self.columns if columns is None else columns
        if columns is None:
            with files.fast_listing_settings(self.spark, self.path):
                paths = [f"{self.path}/{folder}" for folder in folders]
                columns = self.spark.read.parquet(*paths, mergeSchema=True).schema
        schema = struct_schema(columns, **dict.fromkeys(self.partition_columns, STRING))
        return files.read_parquet(self.spark, self.path, schema, folders)

    def recover(self) -> "Folders":
        """Replay any rewrite left by an interrupted run."""
        for entry_path in recover_journal_entries(
            self.spark, f"{self.path}/{REWRITE_JOURNAL_DIR}"
        ):
            self._take_over(entry_path)
        return self

    def note(self) -> JournalEntry:
        """Create a journal entry in which to stage the `rows` table before calling `commit`."""
        return JournalEntry(self.spark, f"{self.path}/{REWRITE_JOURNAL_DIR}")

    def commit(self, entry: JournalEntry, empty_partitions: Iterable[str] = ()) -> None:
        """Commit `entry` and overwrite partitions with its `rows`. An optional `_task` column groups rows by file."""
        for folder in empty_partitions:
            files.touch(self.spark, entry.path(f"emptied/{quote(folder, safe='')}"))
        entry.commit()
        self._take_over(entry.root)

    def replace(self, folders: Sequence[str], rows: DataFrame) -> None:
        """Overwrite the given partitions with `rows`. If interrupted, `recover` completes the rewrite."""
        with self.note() as entry:
            _, metrics = entry.keep_measured(
                rows, "rows", folders=F.collect_set(self.folder)
            )
            self.commit(entry, set(folders).difference(metrics["folders"]))

    def _take_over(self, entry_path: str) -> None:
        rows = self.spark.read.parquet(f"{entry_path}/rows")
        if "_task" in rows.columns:
            repartitioned_df = rows.repartitionById(
                rows.agg(F.max("_task")).first()[0] + 1, "_task"
            ).drop("_task")
            writers.write_as_distributed(
                repartitioned_df, self.path, self.partition_columns, "overwrite"
            )
        else:
            writers.write_partitions(
                rows, self.path, self.partition_columns, "overwrite"
            )
        empty_partitions = map(
            unquote, files.list_names(self.spark, f"{entry_path}/emptied")
        )
        writers.write_empty_partitions(
            rows.drop("_task", *self.partition_columns), self.path, empty_partitions
        )
