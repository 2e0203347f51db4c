"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions its targets, so a naive classifier learns that identity terms are toxic. To reduce
this bias, each labelled sentence with an identity term is paired with copies that substitute other identity terms
or a neutral term. Training penalises the squared logit difference, forcing the model to rely on the other words.

The model is a sparse logistic regression over word stems. Spark counts and selects the stems, builds the pairs
and scores the corpus; only the selected stems of a bounded labelled sample are collected to the driver for fitting.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.llm.columns import (
    collection_literal,
    select_id_and_text,
    extract_matches,
    sanitize_text,
)
from spanlake.llm.sparse_logistic import fit_sparse_logistic
from spanlake.llm.tables import broadcast_if_small
from spanlake.operators.evaluation import with_column_once
from spanlake.sources.scratch import Scratch

# Groups of interchangeable identity terms. The last term in each group is neutral.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight", "ordinary"),
    ("muslim", "jewish", "christian", "hindu", "buddhist", "atheist", "local"),
    ("black", "white", "asian", "african", "arab", "latino", "average"),
    ("female", "male", "disabled", "deaf", "blind", "elderly", "typical"),
    ("muslims", "jews", "christians", "immigrants", "women", "men", "people"),
    ("woman", "man", "jew", "immigrant", "refugee", "foreigner", "person"),
    ("muslime", "juden", "christen", "ausländer", "frauen", "männer", "leute"),
    ("musulmans", "juifs", "chrétiens", "immigrés", "femmes", "hommes", "gens"),
    (
        "musulmanes",
        "judíos",
        "cristianos",
        "inmigrantes",
        "mujeres",
        "hombres",
        "personas",
    ),
)

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_SENTENCE_END_PATTERN = r"[.!?\n]+"
# Stems are word prefixes of these lengths, with a space marking the word boundary. The last length covers whole words.
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 40)
# Feature selection thresholds: minimum lift in toxic over non-toxic texts, and G-test significance at p < 0.001.
_MIN_LIFT = 4.0
_MIN_G_STATISTIC = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """A text's logit is the `intercept` plus the `weights` of its stems. Stems ending in a space are whole words."""

    intercept: float
    weights: dict[str, float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` (the toxicity probability) and `predicted` (1 if score >= 0.5, else 0) per row."""
        scored = with_column_once(
            select_id_and_text(docs), "score", self.probability("text")
        )
        return scored.select(
            "doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter out rows predicted to be toxic, preserving all columns."""
        return docs.filter(self.probability(sanitize_text()) < 0.5)

    def probability(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Texts without words are scored on the intercept alone."""
        weights = collection_literal(self.weights, "map<string, double>")
        min_length = _STEM_LENGTHS[0]
        prefixes = sorted({stem[:min_length].rstrip() for stem in self.weights})
        candidates = F.filter(
            extract_matches(F.lower(text), _WORD_PATTERN),
            lambda word: word.substr(1, min_length).isin(prefixes),
        )
        matched_stems = F.filter(
            _extract_stems(F.array_distinct(candidates)),
            lambda stem: stem.isin(list(self.weights)),
        )
        logit = F.aggregate(
            F.array_distinct(matched_stems),
            F.lit(self.intercept),
            lambda acc, stem: acc + weights[stem],
        )
        return 1 / (1 + F.exp(-logit))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    pairing: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_labelled: int = 100_000,
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    `pairing` weights the mean squared logit difference under `identity_terms` swaps relative to the mean log
    loss. At most `max_labelled` labels are sampled by id hash; their texts are not truncated.
    Null ids and labels are dropped, conflicting labels resolve to toxic, and rows are deduplicated. If there are
    no toxic examples, no text is predicted toxic.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        sample = F.broadcast(scratch.keep(_sample_labels(labels, max_labelled)))
        labelled = (
            select_id_and_text(docs)
            .join(sample, "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
        )
        examples = scratch.keep(labelled)
        predictive_stems = broadcast_if_small(_select_predictive_stems(examples))
        stems = sorted((stem for (stem,) in predictive_stems.collect()), reverse=True)
        doc_stems = _explode_stems(examples, "doc_id").join(predictive_stems, "stem")
        vectors = doc_stems.groupBy("doc_id").agg(F.collect_list("stem").alias("stems"))
        train_table = (
            examples.select("doc_id", "toxic")
            .join(vectors, "doc_id", "left")
            .toArrow()
            .sort_by("doc_id")
        )
        moments = (
            _logit_change_moments(
                generate_counterfactuals(examples, identity_terms), predictive_stems
            )
            if pairing
            else {}
        )

    penalty = {
        pair: pairing * train_table.num_rows * moment
        for pair, moment in moments.items()
    }
    return ToxicityModel(
        *fit_sparse_logistic(
            train_table["stems"], train_table["toxic"].to_numpy(), stems, penalty
        )
    )


def generate_counterfactuals(
    texts: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair the `words` of each sentence containing an identity term with one `swapped` copy per term rotation."""
    rotations = F.create_map(
        *(
            expr
            for group in identity_terms
            for index, term in enumerate(group)
            for expr in (
                F.lit(term),
                F.split(F.lit(" ".join([*group[index:], *group[:index]])), " "),
            )
        )
    )
    all_terms = [term for group in identity_terms for term in group]
    sentences = texts.select(
        F.explode(F.split(F.lower("text"), _SENTENCE_END_PATTERN)).alias("sentence")
    )
    tokenized = with_column_once(
        sentences, "words", extract_matches("sentence", _WORD_PATTERN)
    )
    identity_sentences = tokenized.filter(
        F.exists("words", lambda word: word.isin(all_terms))
    )
    with_offsets = identity_sentences.select(
        "words",
        F.explode(F.lit(list(range(1, max(map(len, identity_terms)))))).alias("turn"),
    )

    def swap_term(word: Column) -> Column:
        replacements = F.try_element_at(rotations, word)
        return F.when(F.isnull(replacements), word).otherwise(
            F.get(replacements, F.col("turn") % F.size(replacements))
        )

    return with_offsets.select(
        "words", F.transform("words", swap_term).alias("swapped")
    )


def _append_word_boundary(word: Column | str) -> Column:
    return F.concat(word, F.lit(" "))


def _explode_stems(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per distinct `stem` per text, deduplicating against the previous word in sorted order."""
    words = F.sort_array(
        F.array_distinct(extract_matches(F.lower("text"), _WORD_PATTERN))
    )
    previous_words = F.array_prepend("word", F.lit(None).cast("string")).alias("before")
    pairs = texts.select(*passthrough_cols, words.alias("word")).select(
        *passthrough_cols, F.inline_outer(F.arrays_zip("word", previous_words))
    )
    with_boundaries = pairs.withColumns(
        {
            "word": _append_word_boundary("word"),
            "before": _append_word_boundary("before"),
        }
    )
    # Stop at the first length that covers the whole word, since longer ones would produce duplicates.
    lengths = F.slice(
        F.lit(list(_STEM_LENGTHS)),
        1,
        F.greatest(F.length("word") - _STEM_LENGTHS[0] + 1, F.lit(1)),
    )
    stem = F.left("word", "length")
    is_new = F.isnotnull("word") & ~stem.eqNullSafe(F.left("before", "length"))
    return (
        with_boundaries.withColumn("length", F.explode(lengths))
        .filter(is_new)
        .select(*passthrough_cols, stem.alias("stem"))
    )


def _extract_stems(words: Column | str) -> Column:
    """Return the stems of a small array of words as a flat array, including duplicates."""
    with_boundaries = F.transform(words, _append_word_boundary)
    return F.flatten(
        F.transform(
            with_boundaries,
            lambda word: F.array(*(word.substr(1, length) for length in _STEM_LENGTHS)),
        )
    )


def _sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    valid = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    deduplicated = valid.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    # Downsample first to keep the final sort small regardless of the number of labels.
    return (
        deduplicated.filter(sample_key * deduplicated.count() <= 2 * max_rows + 100)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )


def _select_predictive_stems(examples: DataFrame) -> DataFrame:
    """Select each `stem` that is significantly more frequent in toxic examples, by lift and G-test."""
    n_total, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    if not 0 < n_toxic < n_total:
        return _explode_stems(examples).limit(0)
    stems = _explode_stems(examples, "toxic")
    counts = stems.groupBy("stem").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    )
    toxic_freq = F.col("bad")
    clean_freq = F.col("good")
    n_clean = n_total - n_toxic
    rate = (toxic_freq + clean_freq) / n_total
    cells = [(toxic_freq, rate * n_toxic), (n_toxic - toxic_freq, (1 - rate) * n_toxic)]
    cells += [
        (clean_freq, rate * n_clean),
        (n_clean - clean_freq, (1 - rate) * n_clean),
    ]
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    return counts.filter(
        (toxic_freq / n_toxic >= _MIN_LIFT * clean_freq / n_clean)
        & (g_statistic >= _MIN_G_STATISTIC)
    ).select("stem")


def _logit_change_moments(
    pairs: DataFrame, predictive_stems: DataFrame
) -> dict[tuple[str, str], float]:
    """Compute the matrix M such that w'Mw is the mean squared logit difference over `pairs`.

    Only identity term stems can change, so the matrix size depends on their count, not on the number of pairs.
    """
    stems = pairs.select(
        _extract_stems("words").alias("before"),
        _extract_stems("swapped").alias("after"),
    )
    changes = stems.groupBy(
        F.sort_array(F.array_except("before", "after")).alias("lost"),
        F.sort_array(F.array_except("after", "before")).alias("gained"),
    ).count()
    with Scratch(pairs.sparkSession) as scratch:
        cells = scratch.keep(changes)
        n_pairs = cells.agg(F.sum("count")).first()[0]
        if not n_pairs:
            return {}
        for axis in ("row", "column"):
            changed_stems = cells.withColumn(
                "stem", F.explode(F.concat("lost", "gained"))
            ).join(predictive_stems, "stem")
            signed_counts = changed_stems.withColumn(
                "count", F.expr("if(array_contains(lost, stem), -count, count)")
            )
            cells = signed_counts.withColumnRenamed("stem", axis)
        return {
            (row, column): n / n_pairs
            for row, column, n in cells.groupBy("row", "column").sum("count").collect()
        }
