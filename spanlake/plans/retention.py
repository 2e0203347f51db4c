"""Bronze retention: daily partitions move from the hot tier to the cold tier and then expire."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.functions.times import arrival_hour, to_utc_date
from spanlake.sources import files
from spanlake.sources.bronze import attach_cold_tier, day_folders, read_bronze
from spanlake.sources.scratch import materialize

# Tier transition thresholds, in days since arrival.
COLD_AFTER_DAYS = 30
EXPIRES_AFTER_DAYS = 365

_DATE_COLUMNS = ["year", "month", "day"]


def retention_tiers(bronze: DataFrame, as_of: date) -> DataFrame:
    """Return the `age_days`, `tier` and size of each arrival date. Invalid dates stay in the hot tier."""
    age = F.datediff(F.lit(as_of), to_utc_date(arrival_hour()))
    tier = (
        F.when(age >= EXPIRES_AFTER_DAYS, "expired")
        .when(age >= COLD_AFTER_DAYS, "cold")
        .otherwise("hot")
    )
    return (
        bronze.groupBy(*_DATE_COLUMNS)
        .agg(F.count_distinct("hour").alias("partitions"), F.count("*").alias("events"))
        .withColumn("hour", F.lit(0))
        .select(
            *_DATE_COLUMNS,
            age.alias("age_days"),
            tier.alias("tier"),
            "partitions",
            "events",
        )
    )


def apply_retention(
    spark: SparkSession, bronze: str, cold_path: str, expired_path: str, as_of: date
) -> DataFrame:
    """Move cold daily partitions to `cold_path`, and expired ones from both tiers to `expired_path`.

    Cold partitions remain visible to all Bronze readers. Expired partitions do not; deleting them is left to
    the owner of that location. Directories are moved without rewriting data, so all three paths must be on the
    same file system. Returns `retention_tiers` plus `events_kept`, the number of events still readable afterwards.
    """
    if files.is_inside(spark, expired_path, bronze) or files.is_inside(
        spark, expired_path, cold_path
    ):
        raise ValueError(f"{expired_path} must lie outside both tiers")
    attach_cold_tier(spark, bronze, cold_path)
    daily_tiers = materialize(retention_tiers(read_bronze(spark, bronze), as_of))
    tier_paths = {"cold": cold_path, "expired": expired_path}
    target_paths = {
        tuple(day): tier_paths[tier]
        for *day, tier in daily_tiers.filter("tier != 'hot'")
        .select(*_DATE_COLUMNS, "tier")
        .collect()
    }
    for source_path in (cold_path, bronze):
        for day, folder in day_folders(spark, source_path).items():
            if target_paths.get(day, source_path) != source_path:
                files.move_folder(
                    spark, f"{source_path}/{folder}", f"{target_paths[day]}/{folder}"
                )
    retained_counts = read_bronze(spark, bronze).groupBy(*_DATE_COLUMNS).count()
    return daily_tiers.join(retained_counts, _DATE_COLUMNS, "left").select(
        *daily_tiers.columns, F.zeroifnull("count").alias("events_kept")
    )
