"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  Between stages the documents are
written as Parquet below the checkpoint folder, so a lost executor costs at
most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import exact_copies, language, mixing, near_copies, packing
from shelfwatch.llm.storage import stored


def _with_keys(docs: DataFrame) -> DataFrame:
    """Each row as ``doc`` with a ``key`` of its own: its id, or a row number if ids repeat or are missing."""
    doubtful = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if doubtful.isEmpty():
        return docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("key"))
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("key"))
    return stored(numbered, "numbered-documents")


def _keyed_texts(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("key").alias("doc_id"), "doc.text", "doc.source")


def _kept(keyed: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents that ``decisions`` marks as ``kept``."""
    kept = decisions.where("kept").select(F.col("doc_id").alias("key"))
    return keyed.join(kept, "key", "left_semi").select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a clear language.

    A null or empty text has no letters.  Repeated rows share their fate, and an
    empty table stays empty.  Without any known ``lang`` no language is clear.
    """
    return language.with_known_language(docs, language.fit_language_model(docs, language.default_pieces()))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with the same text.

    The longest stays, then the one with the smallest id.  Null and blank texts
    are equal.  Of repeated rows one stays, and an empty table stays empty.
    """
    keyed = _with_keys(docs)
    return _kept(keyed, stored(exact_copies.exact_copies(_keyed_texts(keyed)), "exact-copies"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with nearly the same wording, the one with the smallest id.

    Texts without words, null ones too, are copies of each other.  Of repeated
    rows one stays, and an empty table stays empty.
    """
    keyed = _with_keys(docs)
    return _kept(keyed, stored(near_copies.near_copies(_keyed_texts(keyed)), "near-copies"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the weights of their sources, some more than once.

    Documents stay whole: the one that a source's budget cuts through is taken
    if at least half of it lies within the budget.  A missing source counts as
    one of its own, texts without words are left out, repeated rows are weighed
    one by one, and an empty table stays empty.
    """
    keyed = _with_keys(docs)
    mixed = mixing.mix_sources(_keyed_texts(keyed))
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    taken = mixed.select(F.col("doc_id").alias("key"), times.alias("times")).where("times > 0")
    copies = keyed.join(taken, "key").select("doc", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return copies.select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into pieces of training sequences.

    A null text is empty.  Repeated rows are packed one by one, and an empty
    table gives no pieces.
    """
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
