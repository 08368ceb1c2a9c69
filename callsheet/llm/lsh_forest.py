"""MinHash signatures as a forest of prefix tries (Bawa, Condie and Ganesan, 2005).

In each tree a document's label is a short sequence of min-hashes. Two documents with Jaccard
similarity ``s`` agree on the first ``n`` of them with probability ``s ** n``, so more similar documents
share deeper nodes. A trie is stored as its sorted labels: a node is a run with a common prefix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from callsheet.llm.arrays import (
    GOLDEN_GAMMA,
    mix,
    lengths_to_offsets,
    sliding_fingerprints,
)
from callsheet.llm.texts import Texts, block_bounds
from callsheet.llm.words import Words

# Sized so that the shingles stay in the CPU cache while all the hash functions run over them.
_SHINGLES_PER_PASS = 2**16


@dataclass(frozen=True)
class LshForest:
    """An LSH forest that finds pairs with Jaccard similarity >= ``threshold`` with probability ``recall``."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999999
    trees: int = 48
    depth: int = 8
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.trees < 64 and self.shingle_words > 0
        ):
            raise ValueError(
                "A forest needs a threshold in (0, 1], 1 to 63 trees and words in a shingle"
            )
        if not self.prefix_lengths():
            raise ValueError(
                f"{self.trees} trees cannot reach recall {self.recall} at {self.threshold}"
            )

    def prefix_lengths(self) -> list[int]:
        """Return the prefix lengths, longest first, that meet the target recall for a pair at the threshold."""
        lengths = range(self.depth, 0, -1)
        return [
            n
            for n in lengths
            if 1 - (1 - self.threshold**n) ** self.trees >= self.recall
        ]

    def shingle_sets(self, texts: Texts) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than ``shingle_words`` words is treated as a single shingle.
        """
        words = Words.of(texts)
        hashes = words.hashes()
        shingles = sliding_fingerprints(hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.shingle_words:
                sets.append(sliding_fingerprints(hashes[start:end], end - start))
            else:
                doc_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
                sets.append(
                    doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
                )
        return sets

    def labels(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute ``depth`` min-hashes, truncated to 16 bits, per set and tree. Sets must be non-empty."""
        n_perm = self.trees * self.depth
        factors = (
            mix(
                (np.arange(n_perm, dtype=np.uint64) + self.seed * n_perm) * GOLDEN_GAMMA
            ).astype(np.uint32)
            | 1
        )
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        min_hashes = np.empty((n_perm, len(sets)), np.uint32)
        for start, end in block_bounds(sizes, _SHINGLES_PER_PASS):
            shingles = (np.concatenate(sets[start:end]) >> 32).astype(np.uint32) | 1
            offsets = lengths_to_offsets(sizes[start:end])[:-1]
            permuted = np.empty_like(shingles)
            for row, factor in zip(min_hashes, factors, strict=True):
                row[start:end] = np.minimum.reduceat(
                    np.multiply(shingles, factor, out=permuted), offsets
                )
        return (
            (min_hashes.T >> 1)
            .astype(np.uint16, order="C")
            .reshape(len(sets), self.trees, self.depth)
        )

    def node_keys(self, labels: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return a 64-bit node key per document and tree, derived from its first ``prefix_length`` hashes."""
        keys = np.arange(1, self.trees + 1, dtype=np.uint64)
        for level in range(prefix_length):
            keys = mix(keys * GOLDEN_GAMMA + labels[:, :, level])
        return keys.view(np.int64)

    def ascend(
        self, labels: np.ndarray, min_prefix_length: int
    ) -> Iterator[np.ndarray]:
        """Yield each document's node id in each tree, level by level from the leaves to ``min_prefix_length``."""
        tree_ids = np.broadcast_to(
            np.arange(self.trees, dtype=np.uint16), labels.shape[:2]
        )
        paths = np.dstack([tree_ids, labels]).reshape(-1, 1 + self.depth)
        order = np.lexsort(paths.T[::-1])
        common_prefix_lengths = (
            np.logical_and.accumulate(
                paths[order[1:]] == paths[order[:-1]], axis=1
            ).sum(axis=1)
            - 1
        )
        for prefix_length in range(self.depth, min_prefix_length - 1, -1):
            nodes = np.empty(len(paths), np.int32)
            nodes[order] = lengths_to_offsets(common_prefix_lengths < prefix_length)
            yield nodes.reshape(-1, self.trees)
