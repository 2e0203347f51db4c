"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with fewer rows than this setting is never worth splitting.
HOT_KEY_ROWS = "spark.spanlake.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = "10000"

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_ROWS_PER_KEY = 200


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the row count up to which a key is never split across tasks."""
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS, _DEFAULT_HOT_KEY_ROWS))


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def detect_hot_keys(
    df: DataFrame, *keys: str, count: int | None = None
) -> Column | None:
    """Return a predicate for key values that would fill over half a shuffle partition, or None if there are none.

    Detection uses a sample, which affects only how work is distributed, never the results. The number of
    hot keys is bounded by twice the number of shuffle partitions. Pass the row `count` if it is
    already known.
    """
    max_hot_keys = 2 * _shuffle_partitions(df)
    total_rows = df.count() if count is None else count
    threshold = max(total_rows / max_hot_keys, get_hot_key_threshold(df))
    if total_rows <= threshold:
        return None
    fraction = min(_SAMPLED_ROWS_PER_KEY / threshold, 1.0)
    key_counts = (
        df.select(*keys).sample(fraction, seed=0).groupBy(F.xxhash64(*keys)).count()
    )
    hot_keys = (
        key_counts.filter(F.col("count") > threshold * fraction)
        .orderBy(F.desc("count"))
        .take(max_hot_keys)
    )
    return (
        F.xxhash64(*keys).isin([key_hash for key_hash, _ in hot_keys])
        if hot_keys
        else None
    )


def look_up(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    is_hot: Column | None,
    how: str = "left",
) -> DataFrame:
    """Join `df` to a `lookup` table that is unique on `join_keys`, salting any hot keys.

    Rows matching `is_hot` are salted across all shuffle partitions, and their lookup row is replicated
    for each salt. Salts are derived from row content, so they are deterministic across task retries.
    """
    if is_hot is None:
        return df.join(lookup, list(join_keys), how)
    num_salts = _shuffle_partitions(df)
    row_salt = F.when(is_hot, F.pmod(F.hash(*df.columns), F.lit(num_salts))).otherwise(
        0
    )
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted = df.withColumn("_salt", row_salt).join(
        lookup.withColumn("_salt", all_salts), [*join_keys, "_salt"], how
    )
    return salted.drop("_salt")
