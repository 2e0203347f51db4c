"""Column expressions shared by the text operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def text_hash(text: Column | str = "text") -> Column:
    """Hash the text to distinguish rows with a duplicate or null `doc_id`."""
    return F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash")


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id` as a long, the full sanitized `text`, and any `extra_cols`."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def extract_matches(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of `pattern` in order; by default, words delimited by ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def ngram_arrays(words: Column | str, size: int) -> list[Column]:
    """Return all n-grams of `size` words as parallel arrays `word0`, `word1`, ... Shorter input yields one partial n-gram."""
    num_ngrams = F.greatest(F.size(words) - size + 1, F.lit(1))
    return [F.slice(words, i + 1, num_ngrams).alias(f"word{i}") for i in range(size)]


def collection_literal(values: list | dict, data_type: str) -> Column:
    """Build a single literal from a large list or dict, avoiding the per-element expressions that `lit` creates."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `value`, evaluating it only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
