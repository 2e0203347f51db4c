"""Tests for the corpus pipeline stages, using synthetic documents with injected defects."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import LONG_TEXT, make_documents, needs_tokenizers, generate_text

pytestmark = needs_tokenizers

CLEAN = [
    *((doc_id, generate_text(doc_id)) for doc_id in range(100)),
    (100, LONG_TEXT[:40_000]),
    (None, generate_text(101)),
]
LOW_QUALITY = list(
    enumerate(
        [
            None,
            "",
            "too short",
            "again and " * 60,
            generate_text(204).replace(" ", "### "),
        ],
        start=200,
    )
)
TOXIC = [(300 + n, f"{generate_text(300 + n)} grubnik{'sx'[n % 2]}") for n in range(20)]
DUPLICATES = [
    (400, generate_text(5)),
    (401, generate_text(6).replace(" ", "  ")),
    CLEAN[7],
    CLEAN[-1],
]
SECRET = (500, f"{generate_text(500)} pwd=k#7Vq!x2Rz")


def write_corpus(spark, data_dir, rows, labels):
    docs = make_documents(spark, rows).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text")}
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_missing_table_raises_path_not_found(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        corpus_pipeline.run(spark, str(tmp_path))
