"""Predefined corpus queries. Each takes a session and a folder of ``<table>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import near_duplicates, packing, urls
from tillhouse.llm.decontamination import (
    ITEMS_AND_EXCERPTS,
    flag_contaminated,
    find_leaks,
)
from tillhouse.llm.language import fit_language_model, identify_languages
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.quotations import conversations, link_replies
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.shingles import Similarity
from tillhouse.llm.surrogates import replace_personal_data, get_session_secret
from tillhouse.llm.tables import read_table
from tillhouse.llm.token_totals import TokenTotals, count_tokens, inserted
from tillhouse.llm.tokens import vocabulary_path
from tillhouse.llm.words import normalise_whitespace
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import create_scratch_folder

# URL allow/block rules for the crawl, as (verdict, host, path).
SITE_POLICY = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language and language mix, holding out 20% from model training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, folder, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select("doc_id", "held_out", "language.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its failed quality rules."""
    evaluated = evaluate_quality(read_table(spark, folder, "documents")).select(
        "doc_id", "quality.*"
    )
    n_words = F.col("n_words")
    base_failed = (n_words < 20) | (100 * F.col("n_repeat_words") > 30 * n_words)
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        "failed_rules",
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether the site policy allows or blocks each page, and the matching rule."""
    pages = read_table(spark, folder, "pages")
    return urls.apply_url_rules(
        pages, create_literal_df(spark, SITE_POLICY, urls.RULES_SCHEMA)
    ).drop("url")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.split_into_pieces(docs, vocabulary_path()).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packing.pack_pieces(pieces.drop("ids"), packing.compute_shard_count(docs))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents with benchmark items or excerpts, even lightly edited, and list the items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, find_leaks(docs, benchmark, ITEMS_AND_EXCERPTS))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by word bigrams and flag the one to keep in each group."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates.near_duplicate_groups(docs, Similarity(shingle_words=2))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed as repeats of earlier documents, and hash each remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    digest = F.sha2(normalise_whitespace(F.coalesce("text", F.lit(""))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace personal data in each text with surrogate values and report what was replaced."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    replaced = replace_personal_data(docs, get_session_secret(spark))
    return replaced.select(
        "doc_id", "text", F.size("replaced").alias("n_replaced"), "replaced"
    )


def conversation_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Return conversations as ChatML threads in reply order, with quoted text removed."""
    return conversations(link_replies(read_table(spark, folder, "conversations")))


def corpus_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents, tokens and bytes by source, language and tokenizer as an initial commit."""
    totals = TokenTotals(spark, create_scratch_folder(spark).path)
    counts = count_tokens(read_table(spark, folder, "documents"), vocabulary_path())
    totals.commit("documents", inserted(counts))
    return totals.read()
