"""Quality filtering with two heuristic rules and a hashed n-gram likelihood ratio (based on Xie et al., 2023).

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is estimated from trusted
texts and another from the full raw corpus. A document's score is the mean log-likelihood ratio of its n-grams:
near or above 0 for text resembling the trusted set, and well below 0 for text found only in the raw corpus.
Everything runs as Spark SQL expressions. Only the counts are shuffled; each row is scored independently.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.llm.columns import (
    WORD_PATTERN,
    collection_literal,
    select_id_and_text,
    extract_matches,
    evaluate_once,
    sanitize_text,
    ngram_arrays,
)
from spanlake.llm.tables import broadcast_if_small
from spanlake.operators.evaluation import with_column_once
from spanlake.sources.scratch import Scratch

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_REPEAT_NGRAM_SIZE = 3
_SYMBOL_PATTERN = "[#*$%&|<>]+"
# Preserve case and punctuation, since both help distinguish prose from low-quality text.
_TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"
_MAX_BUCKETS = 1 << 18


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratios (integers scaled by 1e6, so sums are exact) and the minimum passing score."""

    log_ratios: list[int]
    threshold: float

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the following quality metrics for each row. Words are split on ASCII whitespace.

        - `n_words` and `word_chars`: the number of words and their total length in code points;
        - `n_symbols`: the number of `#*$%&|<>` characters;
        - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
        - `n_repeat_words`: the number of words covered by repeated trigrams;
        - `base_failed`: whether the text has fewer than 50 words, or more than half of them are repeated;
        - `kept`: whether the text passes the base rules and its `score` meets the threshold.
        """
        nonblank_lines = F.filter(
            F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        counts = {
            "n_words": F.size("words"),
            "word_chars": F.length(F.concat_ws("", "words")),
            "n_symbols": F.octet_length("text")
            - F.octet_length(F.regexp_replace("text", _SYMBOL_PATTERN, "")),
            "n_dup_lines": evaluate_once(
                nonblank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(F.col("words")),
        }
        metrics = *(
            n.cast("long").alias(name) for name, n in counts.items()
        ), self.score("text").alias("score")
        words_df = select_id_and_text(docs).withColumn("words", extract_matches("text"))
        metrics_df = with_column_once(words_df, "measures", F.struct(*metrics)).select(
            "doc_id", "measures.*"
        )
        failed = _fails_base_rules(F.col("n_words"), F.col("n_repeat_words"))
        is_kept = ~failed & (F.col("score") >= self.threshold)
        return metrics_df.select(
            "doc_id",
            *counts,
            failed.alias("base_failed"),
            is_kept.alias("kept"),
            "score",
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that `judge` marks as `kept`, preserving all input columns."""
        failed = evaluate_once(
            extract_matches(sanitize_text()),
            lambda words: _fails_base_rules(
                F.size(words), _count_repeated_words(words)
            ),
        )
        return docs.filter(~failed & (self.score(sanitize_text()) >= self.threshold))

    def score(self, text: Column | str) -> Column:
        """Return the mean log-likelihood ratio of a text's n-grams in nats, or 0 if it has no tokens."""
        lookup = collection_literal(self.log_ratios, "array<int>")

        def mean_log_ratio(buckets: Column) -> Column:
            total = F.aggregate(
                buckets,
                F.lit(0).cast("long"),
                lambda acc, bucket: acc + F.get(lookup, bucket),
            )
            return F.zeroifnull(F.try_divide(total, F.size(buckets))) / 1e6

        return evaluate_once(_ngram_buckets(text, len(self.log_ratios)), mean_log_ratio)


def fit_quality(
    raw: DataFrame,
    trusted: DataFrame,
    threshold: float = -0.25,
    buckets: int = 1 << 16,
    smoothing: float = 5.0,
) -> QualityModel:
    """Fit a model from n-gram counts over the `text` of `raw` and `trusted`. Rows are not deduplicated.

    Raw counts are scaled to the trusted total before `smoothing` is added to both, so ratios shrink toward 1
    when there is little trusted data. If `trusted` is empty, every score is 0.
    """
    if not 0 < buckets <= _MAX_BUCKETS:
        raise ValueError(
            f"buckets must be from 1 to {_MAX_BUCKETS}, because every task is sent their ratios"
        )

    def count_ngrams(docs: DataFrame, count_col: str) -> DataFrame:
        tokens = docs.select(
            extract_matches(sanitize_text(), _TOKEN_PATTERN).alias("token")
        )
        bigrams = tokens.select(
            F.inline_outer(
                F.arrays_zip("token", _next_tokens("token").alias("successor"))
            )
        )
        bucket_ids = F.array(
            _hash_bucket(buckets, "token"),
            _hash_bucket(buckets, "token", F.lit(0), "successor"),
        )
        ngrams = bigrams.filter(F.isnotnull("token")).select(
            F.explode(bucket_ids).alias("bucket")
        )
        return ngrams.groupBy("bucket").agg(F.count("*").alias(count_col))

    joined_df = (
        count_ngrams(raw, "raw")
        .join(count_ngrams(trusted, "trusted"), "bucket", "full")
        .fillna(0)
    )
    with Scratch(raw.sparkSession) as scratch:
        counts, totals = scratch.keep_measured(
            joined_df, raw=F.sum("raw"), trusted=F.sum("trusted")
        )
        expected = F.col("raw") * (
            totals["trusted"] / totals["raw"] if totals["raw"] else 0.0
        )
        ratio = (F.col("trusted") + smoothing) / (expected + smoothing)
        log_ratios = dict(
            counts.select("bucket", F.round(F.log(ratio) * 1e6).cast("int")).collect()
        )
    return QualityModel(
        [log_ratios.get(bucket, 0) for bucket in range(buckets)], threshold
    )


def filter_trusted_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents with a `quality` label of 1, for use as the trusted set."""
    trusted_ids = broadcast_if_small(
        labels.filter(F.col("quality") == 1).select("doc_id")
    )
    return docs.select("doc_id", "text").join(trusted_ids, "doc_id", "left_semi")


def _fails_base_rules(n_words: Column, n_repeated: Column) -> Column:
    return (n_words < MIN_WORDS) | (
        n_repeated.cast("long") * 100 > n_words.cast("long") * MAX_REPEATED_PERCENT
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent, keeping long texts near linear time."""
    ngrams = F.arrays_zip(*ngram_arrays(words, _REPEAT_NGRAM_SIZE))
    hashed = F.transform(
        ngrams,
        lambda ngram, start: F.struct(
            F.xxhash64(ngram).alias("hash"), start.alias("start")
        ),
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.hash == F.get(sorted_ngrams, i - 1).hash) | (
                ngram.hash == F.get(sorted_ngrams, i + 1).hash
            )

        starts = F.filter(sorted_ngrams, is_duplicate).start
        positions = F.transform(
            starts, lambda start: F.sequence(start, start + _REPEAT_NGRAM_SIZE - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return evaluate_once(F.sort_array(hashed), count_covered_words)


def _hash_bucket(buckets: int, *cols: Column | str) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def _next_tokens(tokens: Column | str) -> Column:
    return F.slice(tokens, 2, F.size(tokens))


def _ngram_buckets(text: Column | str, buckets: int) -> Column:
    """Return the hash bucket of each unigram and bigram. The last token is paired with the end of the text."""

    def hash_ngrams(tokens: Column) -> Column:
        bigrams = F.zip_with(
            tokens,
            _next_tokens(tokens),
            lambda left, right: _hash_bucket(buckets, left, F.lit(0), right),
        )
        return F.concat(
            F.transform(tokens, lambda token: _hash_bucket(buckets, token)), bigrams
        )

    return evaluate_once(extract_matches(text, _TOKEN_PATTERN), hash_ngrams)
