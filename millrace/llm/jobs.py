"""Jobs that run each corpus operator on a directory of ``documents``, ``labels``, ``pages`` and ``conversations``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (
    byte_bpe,
    exact_dedup,
    line_quality,
    line_rules,
    lm_scoring,
    packing,
    page_diff,
    simhash,
)
from millrace.llm.conversation_trie import ConversationTrie, number_turns, prefix_report
from millrace.llm.documents import CONVERSATIONS, DOCUMENTS, LABELS, PAGES
from millrace.llm.language_id import identify_languages, train_language_filters
from millrace.llm.periodic_runs import MIN_LENGTH, MIN_REPEATS, collapse_runs
from millrace.llm.personal_data import find_personal_data, train_span_classifier
from millrace.llm.personal_data_kinds import BASE_KINDS
from millrace.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from millrace.llm.vocabulary import resolve_vocabulary_file


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    return simhash.find_near_duplicates(
        DOCUMENTS.read(spark, data_dir), shingle_words, radius
    ).drop("doc_key")


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each document line by line, and report its counts and whether enough text remains to keep it."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    return line_rules.clean_documents(docs).drop("text", "clean_text")


def exact_duplicate_groups(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring white space."""
    return exact_dedup.find_exact_duplicates(
        DOCUMENTS.read(spark, data_dir), batches
    ).drop("doc_key")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text by diffing it against the nearest page from the same site."""
    return page_diff.extract_main_text(PAGES.read(spark, data_dir))


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score document quality with a line-level model trained on the labels; a quarter of the ids is held out."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _assign_fold(4) == 2
    labels = (
        LABELS.read(spark, data_dir)
        .where(~held_out)
        .withColumnRenamed("quality", "label")
    )
    scored = line_quality.score_quality(
        docs, line_quality.train_quality_model(docs, labels)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = packing.SEQUENCE_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenise all documents and pack the resulting chunks into training sequences."""
    return packing.pack_documents(
        DOCUMENTS.read(spark, data_dir),
        packing.load_word_encoder(tokenizer_dir),
        capacity,
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    allow: Sequence[str] = ("com/", "www.example.com/en/"),
    block: Sequence[str] = ("example.com/en/", "net/es/", "net/fr/"),
) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to similarity to rule-matched URLs."""
    rules = [Rule.parse(ALLOW, text) for text in allow] + [
        Rule.parse(BLOCK, text) for text in block
    ]
    return filter_urls(PAGES.read(spark, data_dir), rules)


def language_model_scores(
    spark: SparkSession, data_dir: str, depth: int = lm_scoring.CONTEXT_BYTES
) -> DataFrame:
    """Score each document by word frequencies and by context-tree weighting; a fifth of the ids is held out."""
    return lm_scoring.score_documents(
        DOCUMENTS.read(spark, data_dir), _assign_fold(5) != 1, depth
    )


def token_round_trips(
    spark: SparkSession,
    data_dir: str,
    ranks: str = "byte_bpe_multi_50k.tiktoken",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again; report its token count and both digests."""
    codec = byte_bpe.ByteBpe.from_rank_file(
        resolve_vocabulary_file(ranks, tokenizer_dir)
    )
    return byte_bpe.round_trip_digests(DOCUMENTS.read(spark, data_dir), codec)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's personal data (PII) spans, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    docs = DOCUMENTS.read(spark, data_dir)
    base_kinds = [kind.name for kind in BASE_KINDS]
    return find_personal_data(docs, train_span_classifier(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def collapsed_texts(
    spark: SparkSession,
    data_dir: str,
    min_length: int = MIN_LENGTH,
    min_repeats: int = MIN_REPEATS,
) -> DataFrame:
    """List each document's periodic runs, and return its text with each run collapsed to one period."""
    return collapse_runs(DOCUMENTS.read(spark, data_dir), min_length, min_repeats)


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct conversation prefix, with its conversation count and the words saved by sharing it."""
    return prefix_report(
        ConversationTrie.empty(spark).insert(
            number_turns(CONVERSATIONS.read(spark, data_dir))
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with filters trained on ``lang``; a third of the ids is held out."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _assign_fold(3) == 1
    predictions = identify_languages(
        docs, train_language_filters(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def _assign_fold(folds: int) -> Column:
    """Assign each document to a fold by hashing its id, so the split is deterministic across runs."""
    return F.crc32(F.col("doc_id").cast("string")) % folds
