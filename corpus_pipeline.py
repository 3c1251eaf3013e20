"""From raw documents to packed training sequences, in five stages.

Each stage takes the rows that the one before kept, and its result is written as
Parquet before the next one starts. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import packing, perplexity, secrets, similarity_join, toxicity
from martkit.llm.jobs import SEQUENCE_TOKENS, tokenizer_file
from martkit.session import new_work_dir


def _stored(df: DataFrame, name: str) -> DataFrame:
    df.write.parquet(path := f"{new_work_dir(df.sparkSession, name)}/rows")
    return df.sparkSession.read.parquet(path)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the base rules or lie outside their language's perplexity band."""
    measured = perplexity.with_statistics(docs, perplexity.fit(docs), "__quality").withColumn(
        "__failed", perplexity.base_failed("__quality"))
    table = _stored(measured.select("lang", "__quality.log_perplexity", F.col("__failed").alias("base_failed")), "bands")
    measured = measured.withColumns({"__log_p": F.col("__quality.log_perplexity"), "__words": F.col("__quality.n_words")})
    fair = perplexity.in_band(perplexity.language_bands(table), "lang", "__log_p", "__words")
    return measured.where(~F.col("__failed") & fair).select(*docs.columns)


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that a model trained on the labelled ones finds more likely toxic than not."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.with_toxicity(docs, model, "__toxicity").where("__toxicity < 0.5").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies, whether or not its rows have ids."""
    return similarity_join.keep_one_of_similar(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret in the texts by its kind in angle brackets; ``n_chars`` follows the new text."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left and place it in as few sequences of 2048 tokens as possible."""
    pieces = packing.pieces(docs, tokenizer_file("byte_bpe_50k.json"), 0, SEQUENCE_TOKENS)
    return packing.pack(_stored(pieces, "pieces"), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result but the last is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = _stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
