"""Small test corpora. All texts, credentials and toxic terms are synthetic."""

import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

_SYLLABLES = "ka lo mi ne ru ta vé so pi du ße ga".split()
_VOCABULARY = [
    a + b + c for a in ["", *_SYLLABLES] for b in ["", *_SYLLABLES] for c in _SYLLABLES
]
_WEIGHTS = [1 / rank for rank in range(5, len(_VOCABULARY) + 5)]

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "text_hash words word word0 hash count score kept row key rank first fingerprint component_id bucket token stem "
    "stems toxic term terms pos col spans redacted repeat length offset piece ids payload shard sha1 original"
).split()


def generate_text(seed: int, word_count: int = 120) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    words = random.Random(seed).choices(_VOCABULARY, _WEIGHTS, k=word_count)
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, word_count, 9)
    )
    return "".join(
        sentence + " \n"[index % 3 == 2] for index, sentence in enumerate(sentences)
    )


LONG_TEXT = generate_text(999, 120_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "Two WORDS",
    "ÄÖ İstanbul ΟΔΟΣ K no break é \x00 \x1c\x85  😀😀 中文字 it's  12345\r\n\r\n  x ",
    "a a a a a a a",
    "x" * 30_000,
    LONG_TEXT,
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=-3),
    (2**63 - 1, generate_text(1)),
    (-(2**63), generate_text(1)),
    (None, generate_text(2)),
]
# An exact duplicate row, plus a non-null ID and the null ID each reused with a different text.
DUPLICATE_ID_ROWS = [
    (50, generate_text(3)),
    (50, generate_text(3)),
    (50, generate_text(4)),
    (None, generate_text(5)),
]


def make_documents(
    spark: SparkSession, rows: list[tuple], add_colliding_columns: bool = True
) -> DataFrame:
    """Build a documents DataFrame from (ID, text) pairs, adding all `COLLIDING_COLUMN_NAMES` by default."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return _with_colliding_columns(
        spark.createDataFrame(table).repartition(2), add_colliding_columns
    )


def make_pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a pages DataFrame from (ID, URL, HTML) tuples, adding all `COLLIDING_COLUMN_NAMES`."""
    return _with_colliding_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
            2
        ),
        True,
    )


def _with_colliding_columns(df: DataFrame, enabled: bool) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(COLLIDING_COLUMN_NAMES * enabled, F.lit("clash"))
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace. `lower` lowercases only A to Z."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
