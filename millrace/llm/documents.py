"""Corpus table definitions and helpers for applying per-document keep/drop decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.expressions import coalesce_to_empty
from millrace.operators.joins import sparse_join
from millrace.sources.storage import checkpoint_rows
from millrace.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int")
PAGES = Table("pages", "page_id bigint, url string, html string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

MAX_BROADCAST_KEYS = 500_000


def document_key() -> Column:
    """Build ``doc_key``, which distinguishes documents even with null or duplicate ids. It sorts by id, nulls last."""
    fields = (
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(coalesce_to_empty("text")).alias("text_hash"),
    )
    return F.struct(*fields).alias("doc_key")


def join_on_doc_key(docs: DataFrame, stored: DataFrame, how: str) -> DataFrame:
    """Join wide ``docs`` to a narrow materialised table on ``doc_key``, shuffling as few texts as its size allows."""
    return sparse_join(docs, stored, ["doc_key"], how, MAX_BROADCAST_KEYS)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as kept in ``decisions`` (``doc_key``, ``kept``), with all their columns.

    Kept rows are deduplicated by id and text. Only dropped or duplicate keys are joined to the texts.
    """
    key_counts = decisions.groupBy("doc_key", "kept").count()
    dropped_or_duplicate = checkpoint_rows(
        key_counts.where("NOT kept OR count > 1"), "exceptions"
    )
    keyed = docs.select(document_key(), F.struct("*").alias("row"))
    result = join_on_doc_key(keyed, dropped_or_duplicate.select("doc_key"), "left_anti")
    duplicates = dropped_or_duplicate.where("kept").select("doc_key")
    if not duplicates.isEmpty():
        first_row = F.min_by("row", F.to_json("row")).alias("row")
        result = result.unionByName(
            join_on_doc_key(keyed, duplicates, "left_semi")
            .groupBy("doc_key")
            .agg(first_row)
        )
    return result.select("row.*")
