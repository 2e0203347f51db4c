"""Bronze storage: raw spans in GZIP Parquet, partitioned by `year=/month=/day=/hour=`.

A table is identified by its hot tier path, which also stores its schema versions and a pointer to its cold tier.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanlake.schemas import (
    ARRIVAL_COLUMNS,
    BRONZE,
    LINE_ORIGIN,
    REQUEST_ORIGIN,
    SPAN,
    struct_schema,
)
from spanlake.sources import files, writers
from spanlake.sources.pending import require_no_pending_entries
from spanlake.sources.rewrites import REWRITE_JOURNAL_DIR, Folders
from spanlake.sources.versions import downcast_to_schema, load_schema_versions, widened

Partition = tuple[int, int, int, int]

_COLD_LOCATION = "_cold_location"
_FOLDER_DIGITS = {"year": 4, "month": 2, "day": 2, "hour": 2}


@dataclass(frozen=True)
class Hours:
    """An inclusive range of UTC hours from `first` to `last`. Naive datetimes are treated as UTC."""

    first: datetime
    last: datetime

    def __post_init__(self):
        for name in ("first", "last"):
            timestamp = getattr(self, name)
            timestamp = (
                timestamp.astimezone(UTC)
                if timestamp.tzinfo
                else timestamp.replace(tzinfo=UTC)
            )
            object.__setattr__(
                self, name, timestamp.replace(minute=0, second=0, microsecond=0)
            )
        if self.last < self.first:
            raise ValueError(
                f"the last hour {self.last} is before the first, {self.first}"
            )

    def widened(self, hours_before: int, hours_after: int) -> "Hours":
        """Return a copy of this range extended by the given number of hours at each end."""
        return Hours(
            self.first - timedelta(hours=hours_before),
            self.last + timedelta(hours=hours_after),
        )

    @property
    def partitions(self) -> tuple[Partition, Partition]:
        """The first and last Bronze partitions in the range."""
        return self.first.timetuple()[:4], self.last.timetuple()[:4]


def between_partitions(first: Partition, last: Partition) -> Column:
    """Build a predicate for partitions `first` to `last`, inclusive, that supports partition pruning."""

    def to_struct_literal(partition: Partition) -> Column:
        return F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in zip(ARRIVAL_COLUMNS, partition)
            )
        )

    return F.struct(*ARRIVAL_COLUMNS).between(
        to_struct_literal(first), to_struct_literal(last)
    )


def day_folders(spark: SparkSession, path: str) -> dict[tuple[int, ...], str]:
    """Return a table's `year=/month=/day=` partition folders, keyed by (year, month, day)."""
    folders = {(): ""}
    for prefix in ("year=", "month=", "day="):
        folders = {
            (
                *partition_values,
                int(name.removeprefix(prefix)),
            ): f"{folder}/{name}".lstrip("/")
            for partition_values, folder in folders.items()
            for name in files.list_names(spark, f"{path}/{folder}")
            if name.startswith(prefix)
        }
    return folders


def hour_folders(
    spark: SparkSession, path: str, hours: Hours | None
) -> list[str] | None:
    """List the partition folders covering `hours`, or return None to read the whole table.

    Returns hour folders for the first and last days, and day folders for the days in between.
    """
    days = day_folders(spark, path) if hours else {}
    if not days:
        return None
    first, last = hours.partitions
    folders = [folder for day, folder in days.items() if first[:3] < day < last[:3]]
    for day in days.keys() & {first[:3], last[:3]}:
        names = (
            name
            for name in files.list_names(spark, f"{path}/{days[day]}")
            if name.startswith("hour=")
        )
        folders += [
            f"{days[day]}/{name}"
            for name in names
            if first <= (*day, int(name.removeprefix("hour="))) <= last
        ]
    return folders


def tier_locations(spark: SparkSession, bronze: str) -> dict[str, str]:
    """Return the path of the table's `hot` tier and, if one is attached, its `cold` tier."""
    cold_path = files.read_text(spark, f"{bronze}/{_COLD_LOCATION}")
    return {"hot": bronze} | ({"cold": cold_path} if cold_path else {})


def attach_cold_tier(spark: SparkSession, bronze: str, cold_path: str) -> None:
    """Register `cold_path` as the table's cold tier for all readers. It cannot be changed once set."""
    cold_path = files.qualify_path(spark, cold_path)
    attached_path = tier_locations(spark, bronze).get("cold")
    if files.is_inside(spark, cold_path, bronze) or attached_path not in (
        None,
        cold_path,
    ):
        raise ValueError(
            f"the cold tier of {bronze} must be {attached_path or 'outside it'}"
        )
    if not attached_path:
        files.write_text(spark, f"{bronze}/{_COLD_LOCATION}", cold_path)


def tier_folders(spark: SparkSession, bronze: str, tier: str = "hot") -> Folders:
    """Return one tier's partition folders for rewriting.

    Uses an explicit schema once a field's type has been widened, as the files' schemas can no longer be merged.
    """
    versions = load_schema_versions(spark, bronze)
    latest_schema = versions[-1].span
    is_widened = any(
        widened(version.span, latest_schema) != version.span for version in versions
    )
    read_schema = (
        struct_schema(REQUEST_ORIGIN, LINE_ORIGIN, latest_schema)
        if is_widened
        else None
    )
    return Folders(
        spark, tier_locations(spark, bronze)[tier], ARRIVAL_COLUMNS, read_schema
    )


def read_tiers(
    spark: SparkSession,
    bronze: str,
    hours: Hours | None = None,
    schema: StructType = BRONZE,
) -> dict[str, DataFrame]:
    """Read each storage tier into a DataFrame, keyed by tier name. See `read_bronze`."""
    read_schema = widened(schema, load_schema_versions(spark, bronze)[-1].span)

    def read_tier(path: str) -> DataFrame:
        require_no_pending_entries(spark, f"{path}/{REWRITE_JOURNAL_DIR}")
        df = downcast_to_schema(
            files.read_parquet(
                spark, path, read_schema, hour_folders(spark, path, hours)
            ),
            schema,
        )
        return df.filter(between_partitions(*hours.partitions)) if hours else df

    return {
        tier: read_tier(path) for tier, path in tier_locations(spark, bronze).items()
    }


def read_bronze(
    spark: SparkSession,
    path: str,
    hours: Hours | None = None,
    schema: StructType = BRONZE,
) -> DataFrame:
    """Read and union the hot and cold tiers using `schema`. With `hours`, only matching folders are listed."""
    return reduce(DataFrame.union, read_tiers(spark, path, hours, schema).values())


def zero_pad_partitions(df: DataFrame) -> DataFrame:
    """Zero-pad the arrival partition columns to match folder names, such as `05` for May."""

    def zero_pad(name: str, digits: int) -> Column:
        text = F.col(name).cast("string")
        return F.when(
            F.col(name).between(0, 10**digits - 1), F.lpad(text, digits, "0")
        ).otherwise(text)

    columns = df.columns
    return df.withColumns(
        {
            name: zero_pad(name, digits)
            for name, digits in _FOLDER_DIGITS.items()
            if name in columns
        }
    )


def append_bronze(df: DataFrame, path: str, delivery_id: str | None = None) -> None:
    """Append spans to their hourly partitions. The write is idempotent when `delivery_id` is given."""
    if delivery_id:
        writers.append_once(zero_pad_partitions(df), path, delivery_id, ARRIVAL_COLUMNS)
    else:
        writers.write_partitions(
            zero_pad_partitions(df), path, ARRIVAL_COLUMNS, "append"
        )


def flat_span_columns() -> list[str]:
    """Return the span columns in schema order, with each struct flattened as `name.*`."""
    return [
        f"{field.name}.*" if isinstance(field.dataType, StructType) else field.name
        for field in SPAN
    ]
