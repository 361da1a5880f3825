"""Corpus pipeline: quality-filter, deduplicate, decontaminate and tokenize raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns, regardless of their names, and all stages accept empty tables.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from threadtally.llm.decontamination import drop_contaminated
from threadtally.llm.documents import read_table
from threadtally.llm.line_dedup import remove_repeated_lines
from threadtally.llm.minhash.duplicates import drop_near_duplicates
from threadtally.llm.pieces.tokenize import encode, load_model
from threadtally.llm.quality import filter_resampled
from threadtally.llm.queries import default_model_path, sample_high_quality_texts
from threadtally.session import build_session
from threadtally.sources.scratch import ScratchSpace, job_space


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents similar to those labelled high quality, dropping null and blank texts."""
    return filter_resampled(docs, sample_high_quality_texts(spark, sf_dir))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of three-line passages and drop documents left empty as a result."""
    return remove_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per cluster (word 5-gram similarity >= 0.8) and all empty texts."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, token_ids, n_tokens, round_trip)`` per row. Null text yields null ids."""
    return encode(docs, load_model(spark, default_model_path()), verify=True)


STAGES = [
    ("quality", select_by_quality),
    ("line_dedup", remove_repeated_passages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to shared storage and read back, so losing an executor
    never recomputes an earlier stage. Each output is deleted as soon as the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as cleanup_stack:
        for _, stage in STAGES:
            scratch = ScratchSpace(spark)
            with job_space():
                docs = scratch.keep(stage(spark, docs, sf_dir))
            cleanup_stack.close()
            cleanup_stack.push(scratch)
        cleanup_stack.pop_all()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn a corpus folder into token ids.")
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the Parquet table of token ids")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
