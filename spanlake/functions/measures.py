"""Shared predicates and arithmetic that keep metrics consistent across tables and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance for cost comparisons, since floating-point sums depend on summation order.
COST_TOLERANCE_USD = 1e-9


def is_kind(*kinds: str) -> Column:
    """Check whether a span's kind exactly matches one of `kinds`."""
    return F.col("span_kind").isin(*kinds)


def is_answer() -> Column:
    """Check whether a Bronze row is an LLM call with a response."""
    return is_kind("llm_call") & F.col("output_payload.response_preview").isNotNull()


def is_llm_call_with_usage() -> Column:
    """Check whether a Bronze row is an LLM call with usage data."""
    return is_kind("llm_call") & F.col("llm_usage").isNotNull()


def is_error(status_col: str) -> Column:
    """Check whether a status is exactly `error` (null-safe). Error rates exclude timeouts."""
    return F.col(status_col).eqNullSafe("error")


def has_failed(status_col: str) -> Column:
    """Check whether a status is exactly `error` or `timeout` (null-safe)."""
    return is_error(status_col) | F.col(status_col).eqNullSafe("timeout")


def total(values: Column | str) -> Column:
    """Sum `values`, returning 0 instead of null for empty or all-null input."""
    return F.zeroifnull(F.sum(values))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def percent(numerator: str, denominator: str) -> Column:
    """Return `numerator` as a percentage of `denominator`, rounded half up to two decimals.

    Rounding uses integer arithmetic because in floating point 23/160 is slightly below 14.375 percent.
    """
    return (
        integer_divide(
            F.col(numerator) * 20_000 + F.col(denominator), F.col(denominator) * 2
        )
        / 100
    )


def nearest_rank(percentile: Column | int, count: Column) -> Column:
    """Return the 1-based ascending rank of an integer percentile among `count` values."""
    return integer_divide(count * percentile + 99, 100)


def small_group_percentile(value_col: str, percentile: int) -> Column:
    """Compute an exact nearest-rank percentile. Use only for small groups, such as the hours of a day."""
    index = nearest_rank(percentile, F.count(value_col)) - 1
    return F.get(F.sort_array(F.collect_list(value_col)), index.cast("int"))


def user_sketch() -> Column:
    """Build a HyperLogLog sketch of distinct users (at most 16 KB, 0.8% standard error).

    Ids are hashed first because the sketch would ignore empty strings.
    """
    user_id = F.col("user_id_hashed")
    return F.hll_sketch_agg(F.when(user_id.isNotNull(), F.xxhash64(user_id)), 14)
