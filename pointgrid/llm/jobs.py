"""Runnable text jobs over a folder of source tables (documents, labels, benchmark, pages, embeddings).

Every job takes a Spark session and the folder and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointgrid.llm import (
    contamination,
    filter_audit,
    fingerprints,
    mixing,
    near_copies,
    quality,
    rules,
    sharding,
    tokens,
    toxicity,
    urls,
    vector_codes,
)


def _read(spark: SparkSession, src_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{src_dir.rstrip('/')}/{name}.parquet")


def toxicity_severity(spark: SparkSession, src_dir: str) -> DataFrame:
    """Expected severity of every document and whether it is toxic, by a model fitted on the labelled ones."""
    documents = _read(spark, src_dir, "documents")
    model = toxicity.fit_toxicity(documents, _read(spark, src_dir, "labels"))
    return toxicity.score_toxicity(documents.select("doc_id", "text"), model).drop("text")


def near_copy_groups(spark: SparkSession, src_dir: str) -> DataFrame:
    """The group of near-copies that every document belongs to, and which document of each group is kept."""
    return near_copies.near_copy_groups(_read(spark, src_dir, "documents"))


def quality_grades(spark: SparkSession, src_dir: str) -> DataFrame:
    """Expected quality grade of every document and the chance that it is usable."""
    documents = _read(spark, src_dir, "documents")
    model = quality.fit_quality(documents, _read(spark, src_dir, "labels"))
    return quality.score_quality(documents.select("doc_id", "text"), model).drop("text")


def shard_assignment(spark: SparkSession, src_dir: str) -> DataFrame:
    """Shard and slot of every document after a global shuffle into 16 shards of equal row counts."""
    sharded = sharding.shuffle_into_shards(_read(spark, src_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, src_dir: str) -> DataFrame:
    """The documents repeated by their sources' target rates, in random order."""
    return mixing.mix_sources(_read(spark, src_dir, "documents"))


def benchmark_contamination(spark: SparkSession, src_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark texts, and of which ones."""
    found = contamination.find_contamination(_read(spark, src_dir, "documents").select("doc_id", "text"), _read(spark, src_dir, "benchmark"))
    items = F.col("matched_items")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items).cast("binary"), 256).alias("items_sha256"), "contaminated", "matches",
    )


def quality_rules(spark: SparkSession, src_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of a decision list learned from the labelled ones."""
    documents = _read(spark, src_dir, "documents").select("doc_id", "text")
    learned = rules.fit_rules(documents, _read(spark, src_dir, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rules.apply_rules(documents, learned).select("doc_id", *counts, "base_failed", "kept", "rejected_by")


def token_counts(spark: SparkSession, src_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Number of tokens of every document; the folder of tokenizer files defaults to TOKENIZER_DIR."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokens.count_tokens(_read(spark, src_dir, "documents").select("doc_id", "text"), model).drop("text")


def url_verdicts(spark: SparkSession, src_dir: str) -> DataFrame:
    """Whether every page's address is allowed or blocked, and by which rule."""
    judged = urls.judge_urls(_read(spark, src_dir, "pages").select("page_id", "url"), urls.fit_urls())
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_probability")


def filter_interactions(spark: SparkSession, src_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order in which they can be applied."""
    return filter_audit.audit_filters(_read(spark, src_dir, "documents"), _read(spark, src_dir, "labels"))


def embedding_codes(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every embedding as 16 codebook entries, with its error and that of its label."""
    vectors = vector_codes.usable_vectors(_read(spark, src_dir, "embeddings").select("vec_id", "embedding", "label"))
    books = vector_codes.fit_codebooks(vectors)
    coded = vector_codes.encode_vectors(vectors, books).drop("embedding").checkpoint()
    digest = hashlib.sha256(vector_codes.entry_list(books).encode()).hexdigest()
    return vector_codes.with_label_errors(coded).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_fingerprints(spark: SparkSession, src_dir: str) -> DataFrame:
    """The fingerprint of every document, and how far an edit of half its text or another document is from it."""
    return fingerprints.edit_response(_read(spark, src_dir, "documents"))
