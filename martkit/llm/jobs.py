"""Ready-made jobs over the standard tables, each a function of ``(spark, tables_dir)``.

Tokenizer files are found in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import (byte_pairs, hard_negatives, licenses, near_duplicates, neighbours, packing, perplexity, resampling, secrets,
                         similarity_join, token_records, toxicity)
from martkit.session import new_work_dir

SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _stored(df: DataFrame, name: str) -> DataFrame:
    df.write.parquet(path := f"{new_work_dir(df.sparkSession, name)}/rows")
    return df.sparkSession.read.parquet(path)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document, and whether the base rules and its language's perplexity band keep it."""
    docs = _table(spark, tables_dir, "documents")
    measured = perplexity.with_statistics(docs, perplexity.fit(docs))
    measured = _stored(measured.withColumn("base_failed", perplexity.base_failed())
                       .select("doc_id", "lang", "quality.*", "base_failed"), "document_quality")
    fair = perplexity.in_band(perplexity.language_bands(measured), "lang", "log_perplexity", "n_words")
    return measured.withColumn("kept", ~F.col("base_failed") & fair).drop("lang")


def token_record_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records with an index, read them back, and list where each sequence starts."""
    folder = new_work_dir(spark, "token_records")
    token_records.write_token_records(_table(spark, tables_dir, "documents"), f"{folder}/records",
                                      tokenizer_file("byte_bpe_50k.json"), end_id=2)
    token_records.write_index(spark, f"{folder}/records", f"{folder}/index")
    return token_records.sequence_starts(spark.read.parquet(f"{folder}/index")).select(
        "doc_id", "start", "n_tokens", "ids_crc32", "file", "offset")


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents by prefixes, decode the ids, and give digests of both."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        pairs, encoder = byte_pairs.rank_file(path)
        rows = []
        for data in encoder.encode(texts.to_pylist()):
            ids = np.frombuffer(data, byte_pairs.ID).tolist()
            rows.append((len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256(pairs.decode(ids)).hexdigest()))
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], pa.string() if k else pa.int64()) for k in range(3)],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    return _table(spark, tables_dir, "documents").select("doc_id", digests("text").alias("x")).select("doc_id", "x.*")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into sequences of 2048 tokens."""
    pieces = packing.pieces(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 0,
                            SEQUENCE_TOKENS, keep_ids=False)
    return packing.pack(_stored(pieces.drop("ids"), "packed_sequences"), SEQUENCE_TOKENS)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that has not seen a fifth of the labels."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.with_toxicity(docs, model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = neighbours.usable(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return neighbours.nearest(vectors.where("id % 50 = 0"), vectors, 5)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts of the base kinds, a digest of their places, and all places."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return secrets.find_secrets(docs).select("doc_id", "secrets").select(
        "doc_id", *map(count, secrets.BASE_KINDS), F.sha2(secrets.listed(base), 256).alias("base_sha256"),
        secrets.listed(F.col("secrets")).alias("spans"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in each document, as SPDX identifiers joined by commas."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents")).select(
        "doc_id", F.array_join("licenses.found", ",").alias("licenses"), F.col("licenses.sentences").alias("n_sentences"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near copies, and how many documents it is linked to."""
    return similarity_join.join_similar(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's component of near duplicates, and whether it is the one of them to keep."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def embedding_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth of ``vectors`` (``vec_id``, ``embedding``, ``label``)."""
    rows = hard_negatives.usable(vectors, "vec_id", "embedding", "label")
    return hard_negatives.mine(rows.where("id % 50 = 0"), rows)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of each document by its likeness to the benchmark texts, and the tenth drawn by it."""
    return resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
