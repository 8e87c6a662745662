"""Byte-level prediction by partial matching (PPM method C, with exclusions) using a static model.

Each byte is encoded in the longest context in which it was observed. Every longer context emits an escape, whose
count is the number of distinct bytes seen in that context. Bytes excluded by an escape get zero probability in
shorter contexts.

A context tree node is a string of up to seven bytes packed into one integer: a leading 1 followed by the bytes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from aerolens.llm.arrays import to_python_list, sliding_uint64, flat_bytes

MAX_ORDER = 6

# This byte never occurs in UTF-8, so it can pad the context before the start of a text.
_START = 0xFF
_ROOT = 1


class NGrams(NamedTuple):
    """Dictionary-encoded byte n-grams: the distinct nodes, indices into them, and per-text offsets."""

    nodes: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def is_text(self) -> np.ndarray:
        """Boolean mask of the nodes that end in a text byte rather than padding."""
        return self.nodes & 0xFF != _START


def extract_ngrams(texts: pa.Array, order: int) -> NGrams:
    """Extract one n-gram per byte of ``texts``, with the preceding ``order`` bytes as context."""
    texts = texts.cast(pa.large_binary())
    padding = bytes([_START]) * order
    data = np.frombuffer(padding.join([b"", *to_python_list(texts), b""]), np.uint8)
    offsets = flat_bytes(texts)[1] + order * np.arange(len(texts) + 1)
    ngrams = pa.array(
        sliding_uint64(data, ">u8")[: offsets[-1]] >> 8 * (7 - order)
    ).dictionary_encode()
    return NGrams(
        suffix_nodes(ngrams.dictionary.to_numpy().astype(np.int64), order + 1),
        ngrams.indices.to_numpy(),
        offsets,
    )


def suffix_nodes(nodes: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Return the nodes representing the last ``length`` bytes of ``nodes``."""
    sentinel_bit = 1 << 8 * length
    return nodes & (sentinel_bit - 1) | sentinel_bit


class NGramCounts:
    """Accumulates n-gram frequencies as distinct ``nodes`` in ascending order and their ``counts``."""

    def __init__(self):
        self.nodes = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)

    def add(self, ngrams: NGrams) -> None:
        """Add a batch of n-grams to the running counts."""
        sort_idx = np.argsort(ngrams.nodes)
        sort_idx = sort_idx[ngrams.is_text[sort_idx]]
        nodes = ngrams.nodes[sort_idx]
        counts = np.bincount(ngrams.codes)[sort_idx]
        positions = np.searchsorted(self.nodes, nodes)
        # 0 is never a valid node, so this sentinel marks nodes that sort past the end as new.
        is_new = np.append(self.nodes, 0)[positions] != nodes
        self.counts[positions[~is_new]] += counts[~is_new]
        self.nodes = np.insert(self.nodes, positions[is_new], nodes[is_new])
        self.counts = np.insert(self.counts, positions[is_new], counts[is_new])


class ContextTree:
    """PPM model for one language. ``nodes`` must also contain each node with its first byte removed."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray):
        sort_idx = np.argsort(nodes)
        self._nodes = nodes[sort_idx]
        counts = counts[sort_idx]
        self._contexts, parent_idx, escape_counts = np.unique(
            self._nodes >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(parent_idx, counts) + escape_counts
        self._byte_bits = np.log2(totals[parent_idx] / counts)

        # After an escape, renormalize the shorter context to remove the probability mass of the excluded bytes.
        context_length = np.searchsorted(
            1 << 8 * np.arange(1, MAX_ORDER + 2), self._nodes >> 8, side="right"
        )
        suffix_idx = np.searchsorted(
            self._nodes, suffix_nodes(self._nodes, context_length)
        )
        excluded_probs = np.where(
            self._nodes >> 8 == _ROOT,
            1 / 256,
            counts[suffix_idx] / totals[parent_idx[suffix_idx]],
        )
        self._escape_bits = np.log2(
            totals / escape_counts * (1 - np.bincount(parent_idx, excluded_probs))
        )

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding ``order`` bytes."""
        bits = np.zeros(len(ngrams))
        pending_idx = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            nodes = suffix_nodes(ngrams[pending_idx], length)
            positions, node_found = _search_sorted(self._nodes, nodes)
            bits[pending_idx[node_found]] += self._byte_bits[positions[node_found]]
            pending_idx = pending_idx[~node_found]
            positions, context_found = _search_sorted(
                self._contexts, nodes[~node_found] >> 8
            )
            bits[pending_idx[context_found]] += self._escape_bits[
                positions[context_found]
            ]
        bits[pending_idx] += 8
        return bits


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return positions, sorted_values[positions] == keys
