"""Turns raw documents into token ids for training, stage by stage.

Each stage works on all documents that the one before kept, and is written as
Parquet before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.config import run_path
from sparkmine.llm import bpe, decontamination, quality, sanitising, simhash
from sparkmine.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled ones scores as good."""
    model = quality.train_quality(docs, read_table(spark, sf_dir, "labels", spread=False))
    scored = quality.score_texts(docs, model, "_quality")
    return scored.where(F.col("_quality.score") >= quality.GOOD).drop("_quality")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark", spread=False)
    found = decontamination.find_benchmark_text(docs, benchmark, "_found")
    return found.where(F.col("_found.n_hit") == 0).drop("_found")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return sanitising.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its token ids and the text that these decode to."""
    encoded = bpe.encode_texts(docs, "_tokens")
    rest = [c for c in docs.columns if c not in ("text", "ids", "n_tokens")]
    return encoded.select(*rest, F.size("_tokens.ids").alias("n_tokens"), "_tokens.ids",
                          F.col("_tokens.decoded").alias("text"))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_texts),
    ("personal data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir`` and return what the last one wrote."""
    folder = run_path(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
