"""Prepare a text corpus for training: filter, clean, de-duplicate, decontaminate and pack.

Each stage takes (spark, docs, sf_dir), where docs has the columns of the documents table, and
returns the documents that stay, with the same columns. The last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import contamination, lines, near_duplicates, packing, quality
from furrow.llm.common import read_table, saved
from furrow.llm.queries import END_ID, GOOD_QUALITY
from furrow.llm.tokens import tokenizer_source


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, trained on the labelled ones, rejects."""
    labels = saved(quality.training_labels(read_table(spark, sf_dir, "labels")))
    # The labels chosen for training are bounded in number.
    labelled = docs.join(F.broadcast(labels.select("doc_id")), "doc_id", "left_semi")
    return quality.keep_good(docs, quality.train_quality(quality.text_measures(labelled), labels), GOOD_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave lines that ten or more documents share only in the first of them.

    Documents that consist of such lines alone, such as further copies of a document, go.
    """
    left = lines.drop_common_lines(docs, least=10, keep_one=True).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"(?U)\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    further = near_duplicates.near_duplicates(docs, words=5, percent=80).where("doc_id <> component_id")
    return docs.join(further.select("doc_id").hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a run of ten words of a benchmark item."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of at most 1024.

    Workers still hold what the earlier stages needed, so they remember fewer words.
    """
    return packing.pack_documents(docs, tokenizer_source("byte_bpe_50k.json"), END_ID, 1024, cached_words=100_000)


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one returns."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
