"""Corpus jobs over a data folder: functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import (
    chats,
    exact_copies,
    language,
    line_rules,
    line_runs,
    mixing,
    near_copies,
    packing,
    passages,
    quality,
    toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """True for the quarter of documents, by a checksum of their id, kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.where(~held_out()), language.default_pieces())
    found = language.score_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document that stays of all those with the same text."""
    found = exact_copies.exact_copies(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when the sources are mixed to their weights."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into pieces of training sequences."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), packing.default_tokenizer())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose wording is nearly the same."""
    found = near_copies.near_copies(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "group_id", "group_size", "kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, _table(spark, data_dir, "labels").where(~held_out()))
    return quality.score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether it survives line-by-line cleaning."""
    return line_rules.clean_lines(_table(spark, data_dir, "documents"), with_text=False)


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest log of every conversation, rendered as training text."""
    return chats.maximal_conversations(_table(spark, data_dir, "conversations"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that nearly repeat a passage of another document."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that occurred earlier in the corpus."""
    return line_runs.drop_repeated_lines(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    docs = _table(spark, data_dir, "documents")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit_toxicity_model(docs, _table(spark, data_dir, "labels").where(~held))
    return toxicity.score_toxicity(docs, model).select("doc_id", held.alias("held_out"), "score", "predicted", "clauses")
