"""Helpers for joining operator results back to their source documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtally.operators.frames import select_with_barrier


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory, e.g. ``documents`` from ``documents.parquet``."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def document_key() -> Column:
    """Build ``doc``, a compact join key that also works for null or duplicate document ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to a results table with at most one row per ``doc``.

    The document columns are packed into the ``row`` struct to avoid column name collisions.
    """
    return docs.select(F.struct("*").alias("row"), document_key()).join(
        results, "doc", how
    )


def without(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``doc`` key is not in ``excluded_keys``."""
    return join_document_results(docs, excluded_keys, "left_anti").select("row.*")


def unpack_with_text(packed: DataFrame, text: Column) -> DataFrame:
    """Unpack the output of ``join_document_results`` and replace its ``text`` column.

    ``n_chars``, if present, is recomputed for rows whose text changed.
    """
    row = F.col("row").withField("text", text)
    if length_type := dict(packed.select("row.*").dtypes).get("n_chars"):
        length_if_unchanged = F.when(
            text.eqNullSafe(F.col("row.text")), F.col("row.n_chars")
        )
        row = row.withField(
            "n_chars", length_if_unchanged.otherwise(F.length(text).cast(length_type))
        )
    return select_with_barrier(packed, row.alias("row")).select("row.*")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for a deterministic sample of up to ``limit`` labelled ids.

    Null labels are ignored. If an id has several labels, the maximum is used. The limit also
    bounds the size of the broadcast used to fetch the texts without shuffling the corpus.
    """
    sample = (
        labels.where(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
