"""Encode and decode text DataFrames within each partition, without a shuffle.

Edge cases: nulls propagate, and an empty text encodes to an empty array. Every input row produces
one output row, even if its id is null or duplicated. Control piece strings in the input are encoded
as plain text. When decoding, control ids are skipped, null or unknown ids become "⁇", and invalid
UTF-8 becomes the replacement character.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtally.llm.arrays import RaggedArray, split_batch, iter_text_chunks
from threadtally.llm.pieces.unigram import UnigramModel, read_pieces
from threadtally.sources.locations import Location

_ID_BATCH_SIZE = 2**19


def load_model(spark: SparkSession, path: str) -> UnigramModel:
    """Load a SentencePiece model from any file system. Only the driver needs access to the file."""
    return UnigramModel(read_pieces(Location(spark, path).read_bytes()))


def encode(docs: DataFrame, model: UnigramModel, verify: bool = False) -> DataFrame:
    """Tokenize each document and return ``(doc_id, token_ids, n_tokens)``.

    With ``verify``, the ids are also decoded in the same task, and an extra ``round_trip`` column
    indicates whether the result matches the input byte for byte.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            texts = RaggedArray.of_texts(chunk["text"])
            ids = model.encode(texts)
            token_ids = ids.to_lists(nulls=chunk["text"].is_null())
            columns = {"token_ids": token_ids, "n_tokens": token_ids.value_lengths()}
            if verify:
                columns["round_trip"] = pc.equal(
                    model.decode(ids).to_binary(), texts.to_binary()
                )
            yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    schema = f"{_id_field(docs)}, token_ids array<int>, n_tokens int"
    return docs.select("doc_id", "text").mapInArrow(
        encode_batches, f"{schema}, round_trip boolean" if verify else schema
    )


def decode(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode ``(doc_id, token_ids)`` rows into ``(doc_id, text)``."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(
                batch, RaggedArray.of_lists(batch["ids"]).sizes, _ID_BATCH_SIZE
            ):
                texts = (
                    model.decode(RaggedArray.of_lists(chunk["ids"]))
                    .to_binary()
                    .cast(pa.binary())
                )
                texts = pc.if_else(chunk["ids"].is_valid(), texts, None)
                yield pa.record_batch({"doc_id": chunk["doc_id"], "text": texts})

    ids = F.transform(
        "token_ids", lambda token_id: F.coalesce(token_id.try_cast("int"), F.lit(-1))
    )
    return (
        encoded.select("doc_id", ids.alias("ids"))
        .mapInArrow(decode_batches, f"{_id_field(encoded)}, text binary")
        .withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))
    )


def _id_field(df: DataFrame) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}"
