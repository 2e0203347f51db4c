"""Named corpus queries. Each applies one operator to the full `documents` or `pages` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.llm import byte_bpe, quality, secret_scan, simhash, warc
from spanlake.llm.columns import in_fold
from spanlake.llm.context_mixing import fit_context_mixing
from spanlake.llm.main_text import extract_main_text
from spanlake.llm.packing import pack_pieces
from spanlake.llm.pieces import tokenize_and_split
from spanlake.llm.tables import read_table, repartition_if_small
from spanlake.llm.toxicity import fit_toxicity
from spanlake.llm.vocabularies import read_ranks, resolve_tokenizer_path
from spanlake.llm.word_counts import compute_unigram_scores
from spanlake.operators.joins import null_safe_join
from spanlake.sources.scratch import Scratch

SEQUENCE_TOKENS = 2048


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under context mixing and the unigram baseline to detect unnatural text.

    One seventh of the documents is held out from both models for a fair comparison.
    """
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    train_docs = docs.filter(~held_out)
    mixing_scores = (
        fit_context_mixing(train_docs)
        .score(docs)
        .dropDuplicates(["doc_id", "text_hash"])
    )
    joined_df = null_safe_join(
        compute_unigram_scores(docs, train_docs),
        mixing_scores,
        ["doc_id", "text_hash"],
        "inner",
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    return joined_df.select("doc_id", held_out.alias("held_out"), *metric_cols)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a 2,048-token training sequence."""
    return pack_documents(_read_documents(spark, data_dir), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute `packed_pieces` for `docs`, using the word-level vocabulary and id 0 as the end-of-document token."""
    path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return pack_pieces(
        tokenize_and_split(
            docs, path, SEQUENCE_TOKENS, end_id=0, by_word=True, with_ids=False
        ),
        SEQUENCE_TOKENS,
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each text's token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks = read_ranks(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return byte_bpe.encode(
        _read_documents(spark, data_dir), ranks, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text for toxicity. Labels for one fifth of the documents are held out for evaluation."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's SimHash (3-word shingles) and near-duplicate group, linking at Hamming distance <= 2."""
    groups = simhash.find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's quality metrics and filter decision, using positively labelled documents as the trusted set."""
    docs = _read_documents(spark, data_dir)
    trusted = quality.filter_trusted_docs(docs, read_table(spark, data_dir, "labels"))
    return quality.fit_quality(docs, trusted).judge(docs)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page, removing boilerplate."""
    return extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages"), "page_id")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's match count per base rule, a digest of those matches, and all spans as `kind:start:end`.

    Base rule spans cover the full match, so an assignment span starts at the credential name.
    """
    docs = _read_documents(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return secret_scan.find_secrets(
        docs, secret_scan.find_common_words(docs), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.BASE_RULES
        ),
        F.sha2(format_spans(filter_spans(*secret_scan.BASE_RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in scratch storage and read back each page's record."""
    archive_dir = Scratch(spark).path("archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archive(spark, archive_dir, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))
