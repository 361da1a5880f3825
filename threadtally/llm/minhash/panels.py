"""Per-task similarity estimation and exact verification for document groups of bounded size.

Pairs are only enumerated inside these functions, so output size is linear in the group size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa

from threadtally.llm.arrays import RaggedArray, split_batch, find_chain_ends, mix64
from threadtally.llm.minhash.signatures import MinHash

_MEMBER_BATCH_SIZE = 4096
_SHINGLE_BATCH_SIZE = 4096
_BRANCHING_FACTOR = 32


def signature_matrix(signatures: pa.Array, minhash: MinHash) -> np.ndarray:
    """Convert packed signatures to a matrix with one row of 64-bit words per signature."""
    words = np.frombuffer(RaggedArray.of_texts(signatures).values.tobytes(), np.uint64)
    return words.reshape(len(signatures), minhash.bits * minhash.n_hashes // 64)


def suspects(
    tiles: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    """Yield ``(bucket, doc_id)``, placing both documents of each candidate pair in one new bucket.

    A tile's ``members`` have the fields ``doc_id``, ``side``, ``component``, ``signature`` and
    ``largest``, the largest component in their bucket. Pairs involving that component are bucketed
    by its id, so a large cluster is compared with its neighbours once rather than once per band.
    Other pairs are bucketed by a hash of the ids of the documents they connect.
    """
    for batch in tiles:
        sizes = batch["members"].value_lengths().to_numpy()
        for chunk in split_batch(batch, sizes, _MEMBER_BATCH_SIZE):
            members = chunk["members"].flatten()
            doc_ids, component, largest = (
                members.field(name).to_numpy()
                for name in ("doc_id", "component", "largest")
            )
            pairs = _find_candidate_pairs(chunk["members"], minhash)
            involves_largest = (component == largest)[pairs].any(axis=0)
            roots = _connected_components(len(members), *pairs[:, ~involves_largest])
            bucket_keys = np.zeros(len(members), np.int64)
            np.add.at(
                bucket_keys, roots, mix64(~doc_ids.view(np.uint64)).view(np.int64)
            )
            for buckets, mask in (
                (largest, involves_largest),
                (bucket_keys[roots], ~involves_largest),
            ):
                endpoints = np.unique(pairs[:, mask])
                yield pa.record_batch(
                    {"bucket": buckets[endpoints], "doc_id": doc_ids[endpoints]}
                )


def find_verified_edges(panel: pa.Table, minhash: MinHash) -> pa.Table:
    """Return a ``(src, dst)`` spanning forest of the pairs verified by exact Jaccard similarity.

    The trees are shallow but have bounded degree, which keeps connected components efficient.
    """
    shingle_sets = minhash.shingle_sets(panel["text"].combine_chunks())
    intersection_sizes = _intersection_sizes(shingle_sets)
    union_sizes = shingle_sets.sizes[:, None] + shingle_sets.sizes - intersection_sizes
    roots = _connected_components(
        len(shingle_sets),
        *np.nonzero(100 * intersection_sizes >= minhash.percent * union_sizes),
    )

    order = np.argsort(roots, kind="stable")
    doc_ids = panel["doc_id"].to_numpy()[order]
    roots = roots[order]
    tree_starts = np.searchsorted(roots, roots)
    parents = doc_ids[
        tree_starts + (np.arange(len(shingle_sets)) - tree_starts) // _BRANCHING_FACTOR
    ]
    has_parent = doc_ids != parents
    return pa.table({"src": doc_ids[has_parent], "dst": parents[has_parent]})


def _find_candidate_pairs(tiles: pa.Array, minhash: MinHash) -> np.ndarray:
    """Return index pairs that differ in side and component and pass the similarity estimate cutoff.

    Each member is compared with the members at offsets 1, 2, ... after it within its tile.
    """
    members = tiles.flatten()
    sizes = tiles.value_lengths().to_numpy()
    side, component = (members.field(name).to_numpy() for name in ("side", "component"))
    signatures = signature_matrix(members.field("signature"), minhash)
    tile_end = np.repeat(np.cumsum(sizes), sizes)
    active, pairs = np.arange(len(members)), []
    for offset in count(1):
        active = active[active + offset < tile_end[active]]
        right = active + offset
        left = active[
            (side[active] != side[right]) & (component[active] != component[right])
        ]
        estimates = minhash.estimate(signatures[left], signatures[left + offset])
        left = left[estimates >= minhash.least_estimate]
        pairs.append([left, left + offset])
        if not len(active):
            return np.hstack(pairs)


def _intersection_sizes(shingle_sets: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes by matrix multiplication. The diagonal is not valid."""
    order = np.argsort(shingle_sets.values)
    shingles = shingle_sets.values[order]
    set_indices = shingle_sets.row_numbers()[order]
    equals_previous = np.concatenate([[False], shingles[1:] == shingles[:-1]])
    is_shared = equals_previous | np.roll(equals_previous, -1)
    set_indices = set_indices[is_shared]
    shingle_indices = np.cumsum(~equals_previous[is_shared]) - 1

    counts = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    split_points = np.flatnonzero(np.diff(shingle_indices // _SHINGLE_BATCH_SIZE)) + 1
    for rows, columns in zip(
        np.split(set_indices, split_points),
        np.split(shingle_indices % _SHINGLE_BATCH_SIZE, split_points),
    ):
        incidence = np.zeros(
            (len(shingle_sets), columns.max(initial=0) + 1), np.float32
        )
        incidence[rows, columns] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def _connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        roots = find_chain_ends(roots)
        left, right = roots[left], roots[right]
    return roots
