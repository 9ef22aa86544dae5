"""Turn a crawl of documents into encoded training data, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. It is written as
Parquet and read again as the next stage's ``docs``, so a failure costs one stage at most.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm import personal_data, piece_encoding, quality_rules, simhash, source_mixing
from tripwise.session import new_work_dir


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    trusted = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1 AND toxic = 0")
    return quality_rules.keep_good_documents(docs, quality_rules.fit_ratio_model(docs, trusted))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return simhash.keep_one_of_each_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Personal data gives way to the name of its kind."""
    redacted = personal_data.redact_documents(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents are repeated or left out until each source has its share of words."""
    return source_mixing.take_mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts become piece ids."""
    return piece_encoding.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, work = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
