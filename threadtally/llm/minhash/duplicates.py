"""Cluster near duplicates using LSH banding, b-bit similarity estimates and exact verification.

1. Sketch each text once. Among documents with identical shingle sets, only the first proceeds.
2. Bucket documents by band key. Verify each against one anchor: the first of its bucket leaders
   with a similar signature. This merges large groups of duplicates in linear time.
3. Split buckets that still contain several clusters into tiles of bounded size, and estimate the
   similarity of all cross-cluster pairs. Buckets are never truncated, so no candidate is lost.
4. Group the remaining candidates into panels (verification groups of bounded size) and compare
   their full shingle sets.

Tasks emit only spanning edges, never all pairs in a group, and texts are fetched only for documents
in a shared bucket. There are no false positives. The probability of missing a true edge is about
``FALSE_NEGATIVE_RATE`` at the similarity threshold, and far lower above it.

Edge cases: null, empty and blank texts have empty shingle sets and never match. Rows with a null id
never match either; they are kept with a null cluster id. Rows that share an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from threadtally.llm.arrays import RaggedArray, iter_text_chunks
from threadtally.llm.minhash.panels import (
    find_verified_edges,
    signature_matrix,
    suspects,
)
from threadtally.llm.minhash.signatures import MinHash
from threadtally.operators.graph.components import connected_components
from threadtally.operators.skew import salted_join
from threadtally.sources.scratch import ScratchSpace, materialize

# Approximate text size per block when splitting a group. A tile or panel holds at most two blocks.
BLOCK_BYTES = 2 * 2**20
# Shorter texts are weighted at this size, which bounds the number of documents per block.
MIN_DOC_WEIGHT_BYTES = 4096

_SKETCH_SCHEMA = (
    "doc_id long, weight int, n_shingles long, fingerprint binary, bands array<long>, "
    "signature binary"
)


def cluster_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return a materialized table of ``(doc_id, n_shingles, component_id, kept)`` for every row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        sketches = scratch.keep(_compute_sketches(texts, minhash))
        exact_duplicates = scratch.keep(_find_exact_duplicates(sketches, scratch))
        unique_sketches = sketches.join(exact_duplicates, "doc_id", "left_anti")
        members = scratch.keep(_find_shared_buckets(unique_sketches, scratch))
        member_ids = scratch.keep(members.select("doc_id").distinct())
        non_blank_texts = texts.where(F.col("text").rlike(r"\S"))
        texts = scratch.keep(
            non_blank_texts.join(member_ids, "doc_id", "left_semi").distinct()
        )
        signatures = sketches.where("n_shingles > 0").select(
            "doc_id", "weight", "signature"
        )
        signatures = scratch.keep(
            signatures.join(member_ids, "doc_id", "left_semi").distinct()
        )

        anchor_groups = _build_anchor_groups(members, signatures, minhash, scratch)
        anchor_edges = scratch.keep(_verify_candidates(anchor_groups, texts, minhash))
        signatures = _with_components(signatures, _compute_components(anchor_edges))
        candidates = _find_candidates(
            _build_comparison_tiles(members, signatures, scratch), minhash
        )
        panels = _build_comparison_tiles(candidates, signatures, scratch).selectExpr(
            "tile AS panel", "doc_id"
        )
        remaining_edges = scratch.keep(_verify_candidates(panels, texts, minhash))

        components = _compute_components(anchor_edges.union(remaining_edges))
        leader_components = components.withColumnRenamed("doc_id", "leader")
        duplicate_components = salted_join(
            exact_duplicates,
            leader_components,
            "leader",
            spread_by="doc_id",
            how="left",
        )
        components = components.union(
            duplicate_components.select("doc_id", F.coalesce("component", "leader"))
        )
        return materialize(
            _with_components(sketches, components).select(
                "doc_id",
                "n_shingles",
                F.col("component").alias("component_id"),
                F.col("component").eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per near-duplicate cluster, taken from the document with the smallest id."""
    duplicate_ids = materialize(
        cluster_near_duplicates(docs, minhash)
        .groupBy("doc_id", "kept")
        .count()
        .where(F.isnotnull("doc_id") & (~F.col("kept") | (F.col("count") > 1)))
    )
    multi_row_ids = duplicate_ids.where("kept")
    unique_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    if multi_row_ids.isEmpty():
        return unique_docs
    multi_row_docs = docs.join(
        multi_row_ids, docs["doc_id"] == multi_row_ids["doc_id"], "left_semi"
    )
    canonical_row = F.min_by(F.struct("*"), F.xxhash64("text")).alias("row")
    return unique_docs.union(
        multi_row_docs.groupBy("doc_id").agg(canonical_row).select("row.*")
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = minhash.shingle_sets(chunk["text"])
            minima = minhash.minima(shingle_sets)
            bands = minhash.band_keys(minima).view(np.int64)
            n_bands = np.full(len(bands), bands.shape[1])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "weight": chunk["weight"],
                    "n_shingles": shingle_sets.sizes,
                    "fingerprint": [
                        xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "bands": RaggedArray.of_sizes(bands.ravel(), n_bands).to_lists(),
                    "signature": [
                        signature.tobytes() for signature in minhash.signatures(minima)
                    ],
                }
            )

    weight = F.greatest(F.octet_length("text"), F.lit(MIN_DOC_WEIGHT_BYTES))
    return texts.withColumn("weight", weight).mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _with_leaders(rows: DataFrame, key: str, scratch: ScratchSpace) -> DataFrame:
    """Keep rows whose key is shared by several documents, adding the smallest id as ``leader``."""
    groups = rows.groupBy(key).agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    shared_keys = scratch.keep(groups.where("leader < last").drop("last"))
    return salted_join(rows, shared_keys, key, spread_by="doc_id")


def _find_exact_duplicates(sketches: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(doc_id, leader)`` where a smaller id has the same 128-bit shingle set hash."""
    fingerprints = sketches.where("n_shingles > 0").select(
        "doc_id", F.hex("fingerprint").alias("set")
    )
    duplicates = _with_leaders(fingerprints, "set", scratch).where("doc_id > leader")
    return duplicates.groupBy("doc_id").agg(F.min("leader").alias("leader"))


def _find_shared_buckets(sketches: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(bucket, doc_id, leader)``, dropping singleton buckets (the vast majority)."""
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    band_keys = valid_sketches.select(F.explode("bands").alias("bucket"), "doc_id")
    return _with_leaders(band_keys, "bucket", scratch)


def _build_anchor_groups(
    members: DataFrame, signatures: DataFrame, minhash: MinHash, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(panel, doc_id)``; each panel holds an anchor and a block of similar documents."""

    @F.arrow_udf("double")
    def estimate_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        matrices = (signature_matrix(side, minhash) for side in (left, right))
        return pa.array(minhash.estimate(*matrices))

    leaders = signatures.select(
        F.col("doc_id").alias("leader"), F.col("signature").alias("of_leader")
    )
    pairs = members.where("doc_id > leader").select("doc_id", "leader").distinct()
    pairs = scratch.keep(pairs.join(signatures, "doc_id"))
    assignments = scratch.keep(
        salted_join(pairs, leaders, "leader", spread_by="doc_id")
        .where(estimate_similarity("signature", "of_leader") >= minhash.least_estimate)
        .groupBy("doc_id", "weight")
        .agg(F.min("leader").alias("anchor"))
    )
    block_counts = assignments.groupBy("anchor").agg(
        _n_blocks(F.sum("weight")).alias("n_blocks")
    )
    return (
        salted_join(assignments, block_counts, "anchor", spread_by="doc_id")
        .select(
            F.xxhash64("anchor", _assign_block("n_blocks")).alias("panel"),
            F.explode(F.array("doc_id", "anchor")).alias("doc_id"),
        )
        .distinct()
    )


def _build_comparison_tiles(
    members: DataFrame, signatures: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Assign ``tile`` and ``side`` so that every cross-component pair in a bucket shares a tile.

    If a bucket exceeds one block, its last blocks are reserved for its largest component. These are
    never paired with each other, so a huge component with a few outliers takes linear time.
    """
    rows = scratch.keep(
        members.select("bucket", "doc_id").join(signatures, "doc_id").distinct()
    )
    reserved_weight = F.when(
        F.col("total") > BLOCK_BYTES, F.col("largest.weight")
    ).otherwise(0)
    unresolved_buckets = scratch.keep(
        rows.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.sum("weight").alias("total"),
            F.max(F.struct("weight", "component")).alias("largest"),
        )
        .where("total > largest.weight")
        .select(
            "bucket",
            F.col("largest.component").alias("largest"),
            _n_blocks(F.col("total") - reserved_weight).alias("n_open"),
            _n_blocks(reserved_weight).alias("n_settled"),
        )
    )

    in_reserved_block = (F.col("component") == F.col("largest")) & (
        F.col("n_settled") > 0
    )
    block = F.when(in_reserved_block, F.col("n_open") + _assign_block("n_settled"))
    n_paired_blocks = F.col("n_open") + F.when(in_reserved_block, 0).otherwise(
        F.col("n_settled")
    )
    # When a block is paired with itself, each document gets its own side.
    side = F.when(F.col("block") == F.col("partner"), F.col("doc_id")).otherwise(
        F.col("block")
    )
    tile = F.xxhash64(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        salted_join(rows, unresolved_buckets, "bucket", spread_by="doc_id")
        .withColumn("block", block.otherwise(_assign_block("n_open")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumns({"tile": tile, "side": side})
    )


def _find_candidates(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``(bucket, doc_id)`` for documents that pass the estimated similarity filter."""
    member = F.struct("doc_id", "side", "component", "largest", "signature")
    grouped_tiles = tiles.groupBy("tile").agg(F.collect_list(member).alias("members"))
    return grouped_tiles.mapInArrow(
        partial(suspects, minhash=minhash), "bucket long, doc_id long"
    )


def _verify_candidates(
    panels: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    return (
        panels.join(texts, "doc_id")
        .groupBy("panel")
        .applyInArrow(
            lambda panel: find_verified_edges(panel, minhash), "src long, dst long"
        )
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    """Return ``(doc_id, component)``, labelling each node with the smallest id in its component."""
    return connected_components(edges).selectExpr(
        "node AS doc_id", "component_id AS component"
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component``, defaulting to ``doc_id`` for documents missing from ``components``."""
    joined = rows.join(components, "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _n_blocks(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_BYTES)


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(n_blocks_col))
