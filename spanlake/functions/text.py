"""Column expressions for prompts, error messages and step lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_count(text: Column | str) -> Column:
    """Count words delimited by Unicode whitespace. Null input yields 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\P{IsWhite_Space}+")), F.lit(0))


def count_excess_chars(text: Column | str, limit: int) -> Column:
    """Count the code points in `text` beyond `limit`. Null input yields 0."""
    return F.greatest(F.char_length(text) - limit, F.lit(0)).cast("long")


def extract_error_class(message: Column | str) -> Column:
    """Extract `Class` from a `Class: text` error message, or return null if the format does not match."""
    return F.when(F.contains(message, F.lit(": ")), F.substring_index(message, ": ", 1))


def drop_consecutive_duplicates(items: Column | str) -> Column:
    """Remove consecutive duplicates from an array that contains no nulls."""
    return F.filter(
        items, lambda item, index: ~item.eqNullSafe(F.get(items, index - 1))
    )
