"""The training-data operations applied to whole tables.

Each job takes (spark, data_dir), reads its table in full and returns one row
per document, vector or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import bpe, embedding_dedup, exact_dedup, line_dedup, minhash, mixing, quality, secret_scan, token_store, warc
from .frames import read_rows


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every text's ids and of the text decoded from them."""
    return bpe.encoding_digests(read_rows(spark, data_dir, "documents"), bpe.tokenizer_path("byte_bpe_50k.json"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality.score_quality(read_rows(spark, data_dir, "documents"), read_rows(spark, data_dir, "labels"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_dedup.find_copies(read_rows(spark, data_dir, "documents"))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats."""
    docs = read_rows(spark, data_dir, "documents")
    return line_dedup.drop_boilerplate(docs).select("doc_id", "source", "text", "lines_dropped")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of all sources takes."""
    taken = mixing.words_taken(mixing.mix_sources(read_rows(spark, data_dir, "documents")))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by format rule and by the character model."""
    return secret_scan.secret_report(read_rows(spark, data_dir, "documents"))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's archive record, written, indexed, looked up and read back."""
    return warc.archive_pages(read_rows(spark, data_dir, "pages")).drop("url")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return minhash.near_duplicates(read_rows(spark, data_dir, "documents"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of every embedding among those with its label."""
    return embedding_dedup.link_embeddings(read_rows(spark, data_dir, "embeddings"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the token-id files."""
    path = bpe.tokenizer_path("word_bpe_49k.json")
    return token_store.store_texts(read_rows(spark, data_dir, "documents"), path, end_id=2)
