"""Vectorized tokenization and token hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from threadtally.llm.arrays import RaggedArray, mix64, concat_ranges

_GAP, _WORD, _SYMBOL = 0, 1, 2
_BYTES = [bytes([value]) for value in range(256)]
# Byte class lookup tables for the two tokenization modes.
_WHITESPACE_SPLIT_TABLE = bytes(_GAP if byte.isspace() else _WORD for byte in _BYTES)
_PUNCTUATION_SPLIT_TABLE = bytes(
    (
        _GAP
        if byte.isspace()
        else _WORD if byte.isalnum() or not byte.isascii() else _SYMBOL
    )
    for byte in _BYTES
)
# Mask n selects the first n bytes of a little-endian integer.
_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
# 2 ** 64 divided by the golden ratio: an odd multiplier with well-distributed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Tokens:
    """Token byte spans in ``data``. Text ``i`` has tokens ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> RaggedArray:
        """Compute a 64-bit hash of each full token, reading it in 8-byte blocks."""
        hashes = mix64(self._read(self.starts, self.lengths)) + self.lengths.astype(
            np.uint64
        )
        long_idx = np.flatnonzero(self.lengths > 8)
        n_tail = (self.lengths[long_idx] - 1) // 8
        token_idx = np.repeat(long_idx, n_tail)
        pos = 8 * concat_ranges(np.ones_like(n_tail), n_tail)
        tail_blocks = self._read(
            self.starts[token_idx] + pos, self.lengths[token_idx] - pos
        )
        np.add.at(
            hashes,
            token_idx,
            mix64(tail_blocks + _HASH_MULTIPLIER * pos.astype(np.uint64)),
        )
        return RaggedArray(mix64(hashes), self.offsets)

    def prefix_hashes(self, length: int) -> RaggedArray:
        """Hash the first ``length`` bytes (at most 8) of each token longer than ``length``."""
        long_idx = np.flatnonzero(self.lengths > length)
        prefixes = self._read(self.starts[long_idx], length)
        return RaggedArray(mix64(prefixes), np.searchsorted(long_idx, self.offsets))

    def _read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]


def split_on_whitespace(texts: pa.Array) -> Tokens:
    """Split each text on ASCII whitespace."""
    text_bytes = RaggedArray.of_texts(texts)
    return _tokenize_runs(
        text_bytes, _classify_bytes(text_bytes.values, _WHITESPACE_SPLIT_TABLE)
    )


def split_words(texts: pa.Array, keep_symbols: bool = False) -> Tokens:
    """Split each text into alphanumeric runs, plus punctuation runs if ``keep_symbols`` is set."""
    text_bytes = RaggedArray.of_texts(texts)
    data = text_bytes.values
    byte_classes = _classify_bytes(data, _PUNCTUATION_SPLIT_TABLE)
    # In UTF-8, Latin-1 symbols start with C2, and typographic quotes and dashes with E2 80.
    latin1 = np.flatnonzero(data[:-1] == 0xC2)
    punct = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    byte_classes[np.concatenate([latin1, latin1 + 1, punct, punct + 1, punct + 2])] = (
        _SYMBOL
    )
    return _tokenize_runs(
        text_bytes, byte_classes if keep_symbols else byte_classes == _WORD
    )


def ngram_hashes(
    tokens: RaggedArray, n: int, whole_if_shorter: bool = False
) -> RaggedArray:
    """Hash every window of ``n`` consecutive token hashes within each text."""
    sizes = tokens.sizes
    counts = np.maximum(sizes - n + 1, (sizes > 0) & whole_if_shorter)
    # Zero-pad each text so that a short text's only n-gram does not extend into the next text.
    padded = np.insert(tokens.values, np.repeat(tokens.offsets[1:], n - 1), 0)
    hashes = np.zeros(max(len(padded) - n + 1, 0), np.uint64)
    for offset in range(n):
        hashes = hashes * _HASH_MULTIPLIER + padded[offset : offset + len(hashes)]
    starts = tokens.offsets[:-1] + (n - 1) * np.arange(len(tokens))
    return RaggedArray.of_sizes(mix64(hashes[concat_ranges(starts, counts)]), counts)


def _classify_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def _tokenize_runs(texts: RaggedArray, byte_classes: np.ndarray) -> Tokens:
    """Split each text into maximal runs of the same byte class, dropping separators."""
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[texts.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    runs = np.flatnonzero(byte_classes[bounds[:-1]] != _GAP)
    starts = bounds[runs]
    padded = np.concatenate([texts.values, np.zeros(8, np.uint8)])
    return Tokens(
        padded,
        starts,
        bounds[runs + 1] - starts,
        np.searchsorted(starts, texts.offsets),
    )
