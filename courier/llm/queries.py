"""Runnable jobs over the corpus tables, one function per job taking (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.llm import (
    bpe,
    chat_perspectives,
    collocations,
    embedding_dedup,
    exact_dedup,
    language_id,
    minhash_dedup,
    packing,
    substring_dedup,
    token_files,
    toxicity,
    url_filter,
)
from courier.llm.tokens import tokenizer_path
from courier.session import fresh_dir
from courier.sources.store import write_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
# Parts in which the drawn training texts are stored; their number is bounded too.
TRAINING_PARTS = 32

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Businesses that a host name gives away; addresses on such hosts are the labelled ones to block.
UNWANTED_HOSTS = "casino|bets|pills|adult|ads-|spam"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def encoded_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded: doc_id, n_tokens and digests of the ids and of the decoded text."""
    path = tokenizer_path(WORD_VOCABULARY)
    return bpe.token_digests(bpe.encode_and_decode(table(spark, tables_dir, "documents"), path))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 4096 tokens, one row per piece."""
    pieces = packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_path(WORD_VOCABULARY))
    return packing.piece_digests(pieces)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the document with the same text that stays, and how many share the text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return exact_dedup.exact_groups(docs).drop("text")


def token_file_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document written to token files and read back: its place, length and checksum."""
    folder = fresh_dir(spark, "token-files")
    token_files.write_token_files(table(spark, tables_dir, "documents"), tokenizer_path(BYTE_VOCABULARY), folder)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in five, by the checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0, F.lit(False))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.Model:
    """The toxicity grammar, learned from labelled documents that are not held out.

    The drawn texts are stored, as training reads them several times.
    """
    labels = toxicity.draw_labels(table(spark, tables_dir, "labels").where(~held_out()))
    texts = table(spark, tables_dir, "documents").select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    return toxicity.train(write_table(texts.repartition(TRAINING_PARTS), fresh_dir(spark, "toxicity-texts")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score from 0 to 1 for every document."""
    score = toxicity.toxicity_score(toxicity_model(spark, tables_dir))
    scored = table(spark, tables_dir, "documents").select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for the address of every page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    unwanted = url_filter.host_of(F.col("url")).rlike(UNWANTED_HOSTS)
    return url_filter.judge_urls(pages, pages.select("url", unwanted.cast("int").alias("label")), URL_RULES)


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return embedding_dedup.near_vectors(table(spark, tables_dir, "embeddings"))


def chat_renderings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered once for each participant."""
    return chat_perspectives.rotate_perspectives(table(spark, tables_dir, "conversations"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, at 85 % common three-word shingles."""
    return minhash_dedup.near_duplicates(table(spark, tables_dir, "documents"), percent=85, size=3)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that a document shares with one of a smaller id."""
    return substring_dedup.repeated_passages(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents but for one in four, which are held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    found = language_id.identify_languages(docs, language_id.learn_languages(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "spans")


def collocations_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language whose words stand together far more often than by chance."""
    return collocations.mine_phrases(table(spark, tables_dir, "documents"))
