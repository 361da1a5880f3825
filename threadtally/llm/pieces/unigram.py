"""Unigram subword tokenizer: Viterbi encoding with byte fallback, and decoding."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from threadtally.llm.arrays import RaggedArray
from threadtally.llm.pieces.trie import DoubleArrayTrie

# SentencePiece conventions: the space marker, the decoded text of an unknown id, and the penalty
# subtracted from the minimum piece score for an out-of-vocabulary character.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
FALLBACK_PENALTY = 10.0

_SPACE = ord(" ")


class Piece(NamedTuple):
    """A vocabulary entry. ``kind`` is "normal", "byte", "control" or "unknown"."""

    text: str
    score: float
    kind: str = "normal"

    def surface(self) -> bytes:
        """Return the bytes this piece decodes to. Byte pieces have the form ``<0x0A>``."""
        if self.kind == "byte":
            return bytes.fromhex(self.text[3:5])
        special = {"control": "", "unknown": UNKNOWN_TEXT}
        return special.get(self.kind, self.text.replace(SPACE_MARKER, " ")).encode()


def read_pieces(model_proto: bytes) -> list[Piece]:
    """Read a SentencePiece model's vocabulary in id order, with log probabilities as scores.

    Unigram models already store log probabilities. BPE models store negated merge ranks, which are
    all integers. These are converted using Zipf's law (probability inversely proportional to rank).
    """
    processor = SentencePieceProcessor(model_proto=model_proto)
    ids = range(processor.get_piece_size())
    scores = np.array([processor.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, scores.round()):
        frequencies = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(frequencies / frequencies.sum())

    def get_kind(piece_id: int) -> str:
        if processor.is_byte(piece_id):
            return "byte"
        if processor.is_control(piece_id) or processor.is_unused(piece_id):
            return "control"
        return "unknown" if processor.is_unknown(piece_id) else "normal"

    return [
        Piece(processor.id_to_piece(i), float(np.float32(scores[i])), get_kind(i))
        for i in ids
    ]


class UnigramModel:
    """Lossless tokenizer that selects the segmentation with the highest total score.

    Input is not normalised. Encoding prepends a space and falls back to byte pieces for
    out-of-vocabulary characters and for a literal "▁", which would otherwise decode as a space.
    """

    def __init__(self, pieces: Sequence[Piece]):
        def build_vocab(kind: str) -> dict[bytes, int]:
            return {
                piece.surface(): i
                for i, piece in enumerate(pieces)
                if piece.kind == kind
            }

        vocab = build_vocab("normal")
        byte_vocab = build_vocab("byte")
        if len(byte_vocab) != 256:
            raise ValueError("byte fallback needs a piece for each of the 256 bytes")
        self.trie = DoubleArrayTrie(vocab)
        self.byte_ids = np.array(
            [byte_vocab[bytes([byte])] for byte in range(256)], np.int32
        )
        self.scores = np.array([piece.score for piece in pieces])
        # Apply the fallback score once per character: UTF-8 continuation bytes score 0.
        fallback_score = (
            self.scores[list(vocab.values())].min(initial=0) - FALLBACK_PENALTY
        )
        self.scores[self.byte_ids] = np.where(
            np.arange(256) >> 6 == 0b10, 0, fallback_score
        )
        surfaces = [piece.surface() for piece in pieces] + [UNKNOWN_TEXT.encode()]
        self.surfaces = RaggedArray.of_texts(pa.array(surfaces))
        self.adjoin_in_a_piece = np.zeros(256 * 256, bool)
        self.adjoin_in_a_piece[
            [a << 8 | b for key in vocab for a, b in pairwise(key)]
        ] = True

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each text's best segmentation.

        A byte pair that occurs in no piece forces a token boundary. The segments between these
        boundaries (mostly words) are independent, so each distinct segment is encoded only once.
        """
        is_nonempty = texts.sizes > 0
        data = np.insert(texts.values, texts.offsets[:-1][is_nonempty], _SPACE)
        text_offsets = RaggedArray.of_sizes(data, texts.sizes + is_nonempty).offsets
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.adjoin_in_a_piece[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = RaggedArray(data, boundaries).to_binary().dictionary_encode()
        best_paths = self._viterbi(RaggedArray.of_texts(segments.dictionary))
        ids = best_paths.take(segments.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, text_offsets)]
        )

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of ids to bytes, stripping the leading space added by ``encode``."""
        n_pieces = len(self.scores)
        is_known = (ids.values >= 0) & (ids.values < n_pieces)
        surfaces = self.surfaces.take(np.where(is_known, ids.values, n_pieces))
        texts = RaggedArray(surfaces.values, surfaces.offsets[ids.offsets])
        starts = texts.offsets[:-1]
        has_prefix = texts.sizes > 0
        has_prefix[has_prefix] = texts.values[starts[has_prefix]] == _SPACE
        trimmed = np.delete(texts.values, starts[has_prefix])
        return RaggedArray.of_sizes(trimmed, texts.sizes - has_prefix)

    def _viterbi(self, segments: RaggedArray) -> RaggedArray:
        """Find the best path through each segment, breaking ties by the longer final piece.

        The search is vectorized across segments and advances one byte position at a time.
        """
        segment_ids = segments.row_numbers()
        starts, lengths, ids = self._lattice(segments, segment_ids)
        # Each segment has a lattice node before every byte, plus an end node.
        node_offsets = segments.offsets + np.arange(len(segments) + 1)
        sources = starts + segment_ids[starts]
        depths = sources - node_offsets[segment_ids[starts]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        sources, ids = sources[order], ids[order]
        targets = sources + lengths[order]
        edge_scores = self.scores[ids]

        best = np.full(node_offsets[-1], -np.inf)
        best[node_offsets[:-1]] = 0
        for low, high in pairwise([0, *np.cumsum(np.bincount(depths)).tolist()]):
            np.maximum.at(
                best, targets[low:high], best[sources[low:high]] + edge_scores[low:high]
            )

        no_edge = len(ids)
        backpointers = np.full(len(best), no_edge)
        optimal_edges = np.flatnonzero(best[sources] + edge_scores == best[targets])
        np.minimum.at(backpointers, targets[optimal_edges], optimal_edges)
        selected_ids = np.full(len(best), -1, np.int32)
        edges = backpointers[node_offsets[1:] - 1]
        while len(edges := edges[edges != no_edge]):
            selected_ids[sources[edges]] = ids[edges]
            edges = backpointers[sources[edges]]
        path_nodes = np.flatnonzero(selected_ids >= 0)
        return RaggedArray(
            selected_ids[path_nodes], np.searchsorted(path_nodes, node_offsets)
        )

    def _lattice(
        self, segments: RaggedArray, segment_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return ``(starts, lengths, ids)`` for all matching pieces and byte fallbacks."""
        data = segments.values
        pos = np.arange(len(data))
        one_byte_ids = self.byte_ids[data]
        edges = [(pos, np.ones(len(data), np.int16), one_byte_ids)]
        for length, starts, ids in self.trie.matches(
            data, segments.offsets[segment_ids + 1] - pos
        ):
            if length == 1:
                one_byte_ids[starts] = ids
            else:
                edges.append((starts, np.full(len(starts), length, np.int16), ids))
        return tuple(map(np.concatenate, zip(*edges)))
