"""I-Match document fingerprints with randomised lexicons (Chowdhury et al., 2002; Kolcz et al., 2004).

The lexicon contains the terms whose inverse document frequency (IDF) is within a range: common terms are
uninformative, and very rare ones are typos and ids. A signature is the hash of a document's sorted distinct terms
within the lexicon, or within a random subset of it. An edit only affects the subsets containing the edited terms.

Subsets are organised in levels and halve in size at each level. For any document length, some subsets contain
only a few of its terms, so their signatures are robust to heavy edits. Everything runs in Spark SQL.

A heavily duplicated document pushes its own terms out of the IDF range. Documents with low lexicon coverage
therefore also get secondary signatures, over random subsets of all their terms regardless of frequency.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.llm.columns import extract_matches, sanitize_text
from spanlake.llm.tables import broadcast_if_small
from spanlake.operators.evaluation import with_column_once

_LEVELS = 12
_SUBSETS_PER_LEVEL = 8
# A long stores a hash in this many low bits and the subset id in the high bits. Subset 0 is the whole lexicon.
_HASH_BITS = 56
# Secondary subset ids start from this offset, which makes their signatures negative.
_SECONDARY_SUBSET_OFFSET = 128
# Documents with less than this fraction of their terms in the lexicon get secondary signatures. It exceeds 1/3
# so that a document with no lexicon terms still gets them after a third of its text is replaced.
_MIN_LEXICON_COVERAGE = 0.4


def build_idf_lexicon(
    docs: DataFrame,
    min_idf: float = 1.0,
    max_idf: float = 4.0,
    stop_words: bool = False,
) -> DataFrame:
    """Return the hashed lowercase words (`term`) whose IDF, log10(documents / document frequency), is in range.

    Both bounds are inclusive, and every row counts as a document. The lexicon is counted, and marked
    for broadcast only if it is small.

    With `stop_words`, terms below `min_idf` are included and flagged `is_stop_word`. Fingerprints are unchanged, but
    tasks buffer fewer rows. The stop word count is at most 10^`min_idf` times the average terms per document.
    """
    terms = docs.select(F.explode(_distinct_terms()).alias("term"))
    doc_frequencies = terms.groupBy(F.xxhash64("term").alias("term")).count()
    idf = F.log10(F.lit(docs.count()) / F.col("count"))
    if stop_words:
        return broadcast_if_small(
            doc_frequencies.filter(idf <= max_idf).select(
                "term", (idf < min_idf).alias("is_stop_word")
            )
        )
    return broadcast_if_small(
        doc_frequencies.filter(idf.between(min_idf, max_idf)).select("term")
    )


def compute_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    carried: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Return `keys`, the `carried` columns and a `fingerprint`: one signature per matched subset, ordered by subset id.

    The first signature is the classic one over the whole lexicon; it falls back to all terms for a document with no
    lexicon terms. Secondary signatures come last. Rows are deduplicated on keys and text. Input that is already
    partitioned by a subset of the keys is not shuffled again.
    """
    key_cols = [F.col(name).alias(f"key{i}") for i, name in enumerate(keys)]
    group_cols = [*(f"key{i}" for i in range(len(keys))), "text_hash"]
    doc_terms = docs.select(
        *key_cols,
        F.xxhash64(sanitize_text()).alias("text_hash"),
        F.struct(*carried).alias("carried"),
        _distinct_terms().alias("terms"),
    )
    hashed_terms = doc_terms.withColumn(
        "all_terms", F.transform("terms", lambda term: F.xxhash64(term))
    )
    is_first_row = F.zeroifnull("pos") == 0
    first_row_cols = [
        F.when(is_first_row, F.col(name)).alias(name)
        for name in ("carried", "all_terms")
    ]
    is_unmatched = F.isnull("term")
    # Spark sorts every row a task aggregates, so collect only the few terms that are missing from the lexicon.
    # Subtracting those and the stop words from a document's terms leaves the ones in the IDF range.
    aggregated = (
        hashed_terms.select(
            *group_cols, "carried", "all_terms", F.posexplode_outer("all_terms")
        )
        .select(*group_cols, *first_row_cols, "pos", "col")
        .join(lexicon, F.col("col") == F.col("term"), "left")
        .filter(is_first_row | is_unmatched)
        .select(
            *group_cols,
            "carried",
            "all_terms",
            F.when(is_unmatched, F.col("col")).alias("unlisted"),
        )
        .groupBy(*group_cols)
        .agg(
            F.first("carried", ignorenulls=True).alias("carried"),
            F.collect_set("all_terms")[0].alias("all_terms"),
            F.collect_set("unlisted").alias("unlisted"),
        )
        .withColumn(
            "terms",
            F.array_except("all_terms", F.concat("unlisted", _stop_words(lexicon))),
        )
    )
    return _with_signatures(aggregated, seed).select(
        *(F.col(f"key{i}").alias(name) for i, name in enumerate(keys)),
        "carried.*",
        "fingerprint",
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of the subsets in either fingerprint whose signatures match.

    Secondary subsets count only if both fingerprints have secondary signatures.
    """
    combined = F.concat(left, right)
    both_have_secondary = (F.array_min(left) < 0) & (F.array_min(right) < 0)
    signatures = F.when(both_have_secondary, combined).otherwise(
        F.filter(combined, lambda signature: signature >= 0)
    )
    subset_ids = F.transform(
        signatures, lambda signature: F.shiftright(signature, _HASH_BITS)
    )
    return F.size(F.array_intersect(left, right)) / F.size(F.array_distinct(subset_ids))


def format_fingerprint(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hex digits per signature, joined by hyphens."""
    return F.lower(
        F.array_join(
            F.transform(
                fingerprint, lambda signature: F.lpad(F.hex(signature), 16, "0")
            ),
            "-",
        )
    )


def _distinct_terms() -> Column:
    return F.array_distinct(extract_matches(F.lower(sanitize_text())))


def _stop_words(lexicon: DataFrame) -> Column:
    if "is_stop_word" not in lexicon.columns:
        return F.array().cast("array<long>")
    return lexicon.filter("is_stop_word").agg(F.collect_list("term")).scalar()


def _prefix_with_subset_id(subset_id: Column, hash_value: Column) -> Column:
    return F.shiftleft(subset_id.cast("long"), _HASH_BITS) + F.shiftrightunsigned(
        hash_value, 64 - _HASH_BITS
    )


def _assign_subset(term: Column, seeded_hash: Column, subset_offset: int) -> Column:
    """Prefix `term` with its subset id. The number of trailing zeros in `seeded_hash` determines the level."""
    level = F.least(
        F.bit_count(
            F.bitwise_not(seeded_hash).bitwiseAND(
                F.pmod(seeded_hash, F.lit(1 << 32)) - 1
            )
        ),
        F.lit(_LEVELS - 1),
    )
    subset_id = (
        subset_offset
        + 1
        + level * _SUBSETS_PER_LEVEL
        + F.shiftrightunsigned(seeded_hash, 32) % _SUBSETS_PER_LEVEL
    )
    return _prefix_with_subset_id(subset_id, term)


def _sort_terms_by_subset(terms_col: str, seed: int, subset_offset: int = 0) -> Column:
    """Prefix each term in `terms_col` with its subset id and sort the result."""
    seeded_hashes = F.transform(terms_col, lambda term: F.xxhash64(term, F.lit(seed)))
    return F.sort_array(
        F.zip_with(
            terms_col,
            seeded_hashes,
            lambda term, seeded_hash: _assign_subset(term, seeded_hash, subset_offset),
        )
    )


def _with_signatures(doc_terms: DataFrame, seed: int) -> DataFrame:
    """Add `fingerprint`: hash the sorted `terms` overall and per subset, and `all_terms` per subset if coverage is low."""
    secondary_terms = _sort_terms_by_subset("all_terms", seed, _SECONDARY_SUBSET_OFFSET)
    has_low_coverage = F.size("primary") < _MIN_LEXICON_COVERAGE * F.size("all_terms")
    df = with_column_once(doc_terms, "primary", _sort_terms_by_subset("terms", seed))
    df = with_column_once(
        df,
        "sorted",
        F.when(has_low_coverage, F.concat("primary", secondary_terms)).otherwise(
            F.col("primary")
        ),
    )
    is_boundary = (
        f"NOT get(sorted, i - 1) >> {_HASH_BITS} <=> get(sorted, i) >> {_HASH_BITS}"
    )
    df = with_column_once(
        df, "cuts", F.expr(f"filter(sequence(0, size(sorted)), i -> {is_boundary})")
    )

    def hash_subset(start: Column, index: Column) -> Column:
        subset_terms = F.slice("sorted", start + 1, F.get("cuts", index + 1) - start)
        return _prefix_with_subset_id(
            F.shiftright(F.get("sorted", start), _HASH_BITS), F.xxhash64(subset_terms)
        )

    overall_hash = F.xxhash64(
        F.when(F.size("primary") > 0, F.col("primary")).otherwise(
            F.sort_array("all_terms")
        )
    )
    subset_signatures = F.array_compact(F.transform("cuts", hash_subset))
    return df.withColumn(
        "fingerprint",
        F.array_prepend(
            subset_signatures, _prefix_with_subset_id(F.lit(0), overall_hash)
        ),
    )
