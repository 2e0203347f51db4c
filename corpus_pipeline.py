"""Pipeline that filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory, which contains the
`labels` table. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from spanlake.llm import quality, secret_scan, simhash
from spanlake.llm.queries import pack_documents
from spanlake.llm.tables import read_table, repartition_if_small
from spanlake.llm.toxicity import fit_toxicity
from spanlake.sources.scratch import Scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, empty, short, repetitive or junk text. Duplicate rows are kept or dropped together."""
    partitioned_docs = repartition_if_small(docs)
    trusted_docs = quality.filter_trusted_docs(
        partitioned_docs, read_table(spark, sf_dir, "labels")
    )
    return quality.fit_quality(partitioned_docs, trusted_docs).keep(partitioned_docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled subset of `docs` and drop the documents it flags as toxic.

    Nothing is dropped if there are no toxic training examples. Duplicate rows are kept or dropped together.
    """
    partitioned_docs = repartition_if_small(docs)
    return fit_toxicity(partitioned_docs, read_table(spark, sf_dir, "labels")).keep(
        partitioned_docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id (nulls last) in each group."""
    return simhash.drop_near_duplicates(
        repartition_if_small(docs), shingle_words=3, max_distance=2
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute `n_chars`. All rows are kept and other text is unchanged."""
    partitioned_docs = repartition_if_small(docs)
    return secret_scan.redact_secrets(
        partitioned_docs, secret_scan.find_common_words(partitioned_docs)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences. Null or empty text yields only an end-of-text token."""
    return pack_documents(repartition_if_small(docs))


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    Each stage's output is materialized as Parquet in shared scratch storage and read back by the next stage.
    """
    scratch = Scratch(spark)
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, sf_dir), f"stage-{stage_index}")
        if stage_index:
            scratch.remove(scratch.path(f"stage-{stage_index - 1}"))
    return docs
