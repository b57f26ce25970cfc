"""From raw documents to packed training sequences.

Every stage takes (spark, docs, tables_dir) and returns the documents that it keeps, with
their columns; the last one returns the pieces of packed sequences. ``run`` stores each
stage's result in the shared folder, so a lost executor never sets back more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.llm import exact_dedup, minhash_dedup, packing, substring_dedup, toxicity
from courier.llm.queries import WORD_VOCABULARY, table, toxicity_model
from courier.llm.tokens import tokenizer_path
from courier.session import fresh_dir
from courier.sources.store import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity grammar scores under 0.5."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, tables_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: 80 % of five-word shingles in common."""
    return minhash_dedup.drop_near_duplicates(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that another one keeps."""
    cut = substring_dedup.cut_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of at most 4096 tokens, one row per piece with its ids."""
    return packing.pack_documents(docs, tokenizer_path(WORD_VOCABULARY))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("passage_dedup", cut_shared_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = table(spark, tables_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), f"{folder}/{name}")
    return docs
