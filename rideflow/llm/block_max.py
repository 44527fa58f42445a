"""Inverted index for exact top-k dot product search that skips most postings.

Vectors are ordered so that similar ones are adjacent, then split into blocks. Each term's posting
list stores its maximum weight per block, which gives an upper bound on the block's scores. Blocks
are scored in descending order of that bound until none can improve the top k (Ding and Suel,
"Faster Top-k Document Retrieval Using Block-Max Indexes", 2011).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np

# Sparse vector mapping each term to a positive weight.
Vector = Mapping[str, float]


class BlockMaxIndex:
    def __init__(self, vectors: Sequence[Vector], block_size: int = 64):
        self._block_size = block_size
        self._blocks = -(-len(vectors) // block_size)
        entries = defaultdict(lambda: defaultdict(dict))
        for vector_id, vector in enumerate(vectors):
            block, offset = divmod(vector_id, block_size)
            for term, weight in vector.items():
                entries[term][block][offset] = weight
        self._postings = {
            term: {block: _as_arrays(weights) for block, weights in blocks.items()}
            for term, blocks in entries.items()
        }
        self._maxima = {
            term: _as_arrays(
                {block: max(weights.values()) for block, weights in blocks.items()}
            )
            for term, blocks in entries.items()
        }

    def nearest(self, query: Vector, k: int) -> list[tuple[int, float]]:
        """Return (index, score) for the top ``k`` vectors that share a term with the query.

        Ties are broken by lowest index.
        """
        query_terms = [
            (term, weight) for term, weight in query.items() if term in self._postings
        ]
        upper_bounds = np.zeros(self._blocks)
        for term, weight in query_terms:
            blocks, maxima = self._maxima[term]
            upper_bounds[blocks] += weight * maxima

        top_k, threshold = [], np.finfo(float).tiny
        for block in np.argsort(-upper_bounds, kind="stable").tolist():
            if upper_bounds[block] < threshold:
                break
            scores = np.zeros(self._block_size)
            for term, weight in query_terms:
                if postings := self._postings[term].get(block):
                    offsets, weights = postings
                    scores[offsets] += weight * weights
            hits = np.flatnonzero(scores >= threshold)
            top_k += zip(
                (block * self._block_size + hits).tolist(), scores[hits].tolist()
            )
            top_k = sorted(top_k, key=lambda hit: (-hit[1], hit[0]))[:k]
            if len(top_k) == k:
                threshold = top_k[-1][1]
        return top_k


def _as_arrays(weights: Mapping[int, float]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(list(weights)), np.array(list(weights.values()))
