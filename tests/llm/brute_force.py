"""Brute-force Python reference implementations of the operators, for small inputs."""

import base64
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import combinations

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from callsheet.llm.inputs import resolve_vocabulary_path
from callsheet.llm.pieces import SPLIT_PATTERN
from callsheet.llm.queries import RANKS_FILE, TOKENIZER_FILE


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def find_repeated_positions(sequences: Sequence[Sequence], n: int) -> list[np.ndarray]:
    """Return a mask per sequence of items covered by an n-gram that occurs at least twice in the input."""
    counts = Counter(
        items[i : i + n] for items in sequences for i in range(len(items) - n + 1)
    )
    masks = [np.zeros(len(items), bool) for items in sequences]
    for items, mask in zip(sequences, masks, strict=True):
        for i in range(len(items) - n + 1):
            if counts[items[i : i + n]] > 1:
                mask[i : i + n] = True
    return masks


def find_similar_pairs(
    texts: dict[int, str | None], threshold: float = 0.8
) -> list[tuple[int, int]]:
    """Return all ID pairs whose five-word shingle sets have Jaccard similarity of at least ``threshold``."""
    shingles = {
        doc_id: {tokens[i : i + 5] for i in range(max(1, len(tokens) - 4))}
        for doc_id, text in texts.items()
        if (tokens := words(text))
    }

    def jaccard(left: set, right: set) -> float:
        intersection_size = len(left & right)
        return intersection_size / (len(left) + len(right) - intersection_size)

    return [
        (a, b)
        for a, b in combinations(shingles, 2)
        if jaccard(shingles[a], shingles[b]) >= threshold
    ]


def classes(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to the smallest ID in its connected component and the node's degree."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = {}
    for min_id in sorted(nodes):
        stack = [min_id]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = min_id, len(neighbours[node])
                stack += neighbours[node]
    return components


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_vocabulary_path(TOKENIZER_FILE)))


def reference_token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


@cache
def library_encoding(name: str = RANKS_FILE) -> tiktoken.Encoding:
    entries = (
        line.rpartition(b" ")
        for line in resolve_vocabulary_path(name).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
