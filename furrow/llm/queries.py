"""Corpus jobs over a folder of tables, each as a function of (spark, folder)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import alignment, contamination, embeddings, html_text, licenses, lines, lm_scoring, near_duplicates, packing, quality, token_files, url_rules
from furrow.llm.common import read_table, saved
from furrow.llm.tokens import piece_model, tokenizer_source
from furrow.session import checkpoint_root

GOOD_QUALITY = 0.3
END_ID = 2
#: Pages to leave out of a crawl, and parts of them to keep.
CRAWL_RULES = (
    url_rules.Rule("block", "net", "/"),
    url_rules.Rule("allow", "example.net", "/en/"),
    url_rules.Rule("block", "example.com", "/de/"),
    url_rules.Rule("allow", "org", "/fr/"),
)


def _labels(found: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda match: match["label"]))), ",")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices per document, with where the short phrases stand."""
    found = licenses.scan_licenses(read_table(spark, folder, "documents"))
    starts = F.transform("phrases", lambda match: match["start"])
    both = F.concat("phrases", "notices")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _labels(F.col("phrases")).alias("base_labels"),
        _labels(both).alias("labels"),
        F.coalesce(F.array_max(F.transform(both, lambda match: match["coverage"])), F.lit(0.0)).alias("score"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces placed in sequences of at most 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_source("byte_bpe_50k.json"), END_ID, 1024)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.9 or more; the smallest id of a component is kept."""
    linked = embeddings.near_vectors(read_table(spark, folder, "embeddings"), 0.9)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score per document, learned from the labels of four in five ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    measures = saved(quality.text_measures(read_table(spark, folder, "documents")))
    model = quality.train_quality(measures, quality.training_labels(read_table(spark, folder, "labels").where(~held_out)))
    scored = quality.score_quality(measures, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in runs of ten words taken from benchmark items."""
    found = contamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    # Starts and ends alternate, so taking what came before off each one adds up the lengths.
    hit = F.aggregate("spans", F.lit(0), lambda total, end: end - total)
    items = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        hit.cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def common_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, as digests of what is left."""
    left = lines.drop_common_lines(read_table(spark, folder, "documents").select("doc_id", "text"), least=10)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    texts = html_text.extract_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files of packed blocks and read them back."""
    path = f"{checkpoint_root(spark)}/furrow-tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_source("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, path)


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by an overlap of 85 percent of their three-word shingles."""
    grouped = near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document by runs of up to three tokens, and its perplexity."""
    scored = lm_scoring.score_documents(read_table(spark, folder, "documents"), tokenizer_source("byte_bpe_50k.json"), END_ID, order=3)
    return scored.withColumn("perplexity", F.exp(-F.col("score")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl rules allow each web page, and by which rule."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(CRAWL_RULES))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary cover each document, as counts and a digest."""
    aligned = alignment.align_documents(
        read_table(spark, folder, "documents"), tokenizer_source("byte_bpe_50k.json"), piece_model("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
