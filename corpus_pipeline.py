"""From raw documents to token ids: the stages of the training-corpus pipeline.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next stage reads it, so a lost executor costs at
most one stage's work.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import bpe, line_dedup, minhash, mixing, quality
from shelfwise.llm.frames import read_rows
from shelfwise.session import fresh_path


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_rows(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines; ``n_chars`` follows the new text."""
    cleaned = line_dedup.drop_boilerplate(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        length = F.when(F.col("lines_dropped") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length)
    return cleaned.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return minhash.keep_one_per_class(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that every source has its share of the words."""
    return mixing.apply_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids; ``lossless`` says that they decode to the same text."""
    path = bpe.tokenizer_path("byte_bpe_50k.json")
    others = [c for c in docs.columns if c not in ("text", "ids", "decoded")]
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return bpe.encode_and_decode(docs, path).select(*others, "ids", F.size("ids").alias("n_tokens"), same.alias("lossless"))


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix_to_weights),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder and return the encoded corpus."""
    docs = read_rows(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
