"""Null-safe joins, required for nullable join keys such as tenant, model and step name.

Spark broadcasts a side only when its measured size is below `spark.sql.autoBroadcastJoinThreshold`,
and otherwise shuffles both.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping one copy of each key column."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def filter_matching_rows(
    df: DataFrame, keys_df: DataFrame, negate: bool = False
) -> DataFrame:
    """Filter `df` with a null-safe semi join on all columns of `keys_df`, or an anti join if `negate`."""
    return null_safe_join(
        df, keys_df, keys_df.columns, "left_anti" if negate else "left_semi"
    )


def upsert_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `target` with `source` upserted on `keys`, keeping unmatched target rows."""
    return filter_matching_rows(target, source.select(*keys), negate=True).unionByName(
        source
    )
