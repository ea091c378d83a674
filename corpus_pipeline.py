"""Corpus pipeline that turns raw documents into training sequences: filter, deduplicate, redact PII and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Each result is
checkpointed to shared storage, so losing an executor recomputes at most part of one stage.

Every stage processes untruncated text, treats null text as empty, preserves nulls in other columns, drops columns
outside the ``documents`` schema, and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import exact_dedup, line_rules, packing, personal_data, simhash
from millrace.llm.documents import DOCUMENTS, filter_kept_documents
from millrace.session import new_checkpoint_dir
from millrace.sources.storage import write_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that fail the quality rules, including null and empty ones.

    Rows are evaluated independently, so duplicate rows are either all kept or all dropped.
    """
    valid_docs = line_rules.clean_documents(_select_document_columns(docs)).where(
        "kept"
    )
    return _select_document_columns(valid_docs.withColumn("text", F.col("clean_text")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Duplicate rows collapse to one.
    """
    return _select_document_columns(
        filter_kept_documents(docs, exact_dedup.find_exact_duplicates(docs))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate group. Duplicate rows collapse to one."""
    return _select_document_columns(
        filter_kept_documents(
            docs, simhash.find_near_duplicates(docs, shingle_words=3, radius=3)
        )
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No rows are dropped, and null text stays null."""
    return _select_document_columns(
        personal_data.redact_documents(docs, personal_data.train_span_classifier(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning each chunk's token ids and position.

    Null text becomes a single EOS token. Duplicate rows are each packed, and equal-length chunks are placed in read
    order.
    """
    return packing.pack_documents(docs, packing.load_word_encoder(), with_ids=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii_redaction", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each to ``<target_dir>/<stage>.parquet``, and return the final output."""
    docs = DOCUMENTS.read(spark, sf_dir)
    target_dir = target_dir or new_checkpoint_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), target_dir, name)
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    """Select only the ``documents`` columns, recomputing ``n_chars`` from the current text."""
    return docs.select(
        "doc_id",
        "text",
        "lang",
        "source",
        F.length("text").cast("bigint").alias("n_chars"),
    )
