"""Queries that apply each operator to a full table in a corpus directory.

A corpus directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages``,
``embeddings`` and ``conversations``. Each query reads only the tables it needs.
"""

from __future__ import annotations

import os
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtally.llm.chat import rotate_perspectives
from threadtally.llm.decontamination import contamination_report
from threadtally.llm.documents import sample_labelled_texts, read_table
from threadtally.llm.impact_search import quantise, top_k_inner_products
from threadtally.llm.line_dedup import dedup_lines
from threadtally.llm.minhash.duplicates import cluster_near_duplicates
from threadtally.llm.minhash.signatures import MinHash
from threadtally.llm.pieces.tokenize import encode, load_model
from threadtally.llm.quality import importance_resample
from threadtally.llm.toxicity.scoring import fit_toxicity_model, score_toxicity
from threadtally.llm.urls.filtering import (
    ALLOW,
    BLOCK,
    BLOCKED_WORDS,
    Rule,
    filter_urls,
)
from threadtally.llm.urls.segmentation import count_unigrams
from threadtally.llm.warc.reader import read_warc
from threadtally.llm.warc.writer import write_warc
from threadtally.sources.scratch import scratch_path

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
TOXICITY_THRESHOLD = 0.3
# Maximum number of high-quality documents used to fit the target model.
MAX_TARGET_DOCUMENTS = 100_000
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked, using a vocabulary built from the page text."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(F.regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    return filter_urls(pages, count_unigrams(texts, BLOCKED_WORDS), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, holding out 25% of labels for testing."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, find the top 10 other embeddings by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", scale=1024).alias("vector")
    )
    return top_k_inner_products(
        vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and selection flag, targeting high-quality text."""
    docs = read_table(spark, data_dir, "documents")
    return importance_resample(docs, sample_high_quality_texts(spark, data_dir))


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document and report whether its ids round-trip to the original text."""
    model = load_model(spark, model_path or default_model_path())
    return encode(read_table(spark, data_dir, "documents"), model, verify=True)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one masked training sample per conversation and participant."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line spans across all documents, keeping the first occurrence."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and matching benchmark items."""
    report = contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back each page's record metadata."""
    warc_dir = scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and a 0.8 similarity threshold."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, MinHash(shingle_words=2))


def sample_high_quality_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bounded sample of the documents with quality label 1."""
    high_quality_labels = read_table(spark, data_dir, "labels").where(
        F.col("quality") == 1
    )
    docs = read_table(spark, data_dir, "documents")
    return sample_labelled_texts(
        docs, high_quality_labels, "quality", MAX_TARGET_DOCUMENTS
    )


def default_model_path() -> str:
    """Return the URI of the SentencePiece model in the local ``TOKENIZER_DIR`` directory."""
    return f"file:{Path(os.environ['TOKENIZER_DIR'], PIECE_MODEL_FILE).absolute()}"


def sql_text(name: str) -> str:
    """Load a query's equivalent DuckDB statement, which runs on views of the corpus tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
