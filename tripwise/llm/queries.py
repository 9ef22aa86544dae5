"""The document operators with production settings, as functions of ``(spark, tables_dir)``.

``tables_dir`` holds the Parquet tables ``documents``, ``labels`` and ``pages``. Every
function reads its whole table and returns one row per document or page.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import personal_data as pii
from tripwise.llm import (
    html_text,
    minmax_dedup,
    perplexity,
    piece_encoding,
    quality_rules,
    simhash,
    source_mixing,
    token_files,
    vector_codes,
)
from tripwise.session import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_judgements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts, likelihood-ratio score and verdict of every document."""
    docs = _table(spark, tables_dir, "documents")
    trusted = _table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0")
    return quality_rules.judge_quality(docs, quality_rules.fit_ratio_model(docs, trusted))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix with weighted sources."""
    return source_mixing.mix_sources(_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind and the places of all finds."""
    return pii.summarise(pii.find_personal_data(_table(spark, tables_dir, "documents")))


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, with a digest of the text that they decode to."""
    model = _tokenizer_file("piece_bpe_32k.model")
    encoded = piece_encoding.encode_texts(_table(spark, tables_dir, "documents"), model)
    return piece_encoding.decode_texts(encoded, model).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2("text", 256).alias("decoded_sha256"))


def perplexity_judgements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text in its language."""
    trusted = _table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0")
    return perplexity.judge_perplexity(_table(spark, tables_dir, "documents"), trusted)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(_table(spark, tables_dir, "pages"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token files of all documents and list what they hold."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path,
                                  _tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def alike_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the shingle set and group of alike documents; the first of each group is kept."""
    groups = minmax_dedup.near_duplicates(_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code of every embedding, its squared error, that of its label, and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(_table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    rows = coded.select("vec_id", "label", F.array_join(F.transform(
        "codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        F.aggregate("distances", F.lit(0).cast("long"), lambda a, d: a + d).alias("error"))
    path = new_work_dir(spark, "label-errors")
    rows.groupBy("label").agg(F.sum("error").alias("label_error")).write.parquet(path)
    labels = spark.read.parquet(path).withColumnRenamed("label", "same_label")
    return rows.join(labels, rows["label"].eqNullSafe(labels["same_label"]), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
