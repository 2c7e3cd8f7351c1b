"""Prefix filtering with token combinations (based on Wang et al., SIGMOD 2016).

Tokens are sorted by ascending frequency and bucketed into frequency classes. A class 1 token is a
signature on its own; a class k signature combines k tokens, since frequent tokens rarely co-occur
by chance. The first k - 1 tokens of a class produce no signature, so the prefix is extended until
more tokens have produced one than a matching set can be missing. This guarantees that two matching
sets both index their earliest shared combination.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np

from spokeflow.llm.jaccard.shingles import SimilarityConfig


def compute_signatures(
    shared_tokens: np.ndarray,
    frequencies: np.ndarray,
    size: int,
    similarity: SimilarityConfig,
    class_limits: Sequence[int],
) -> np.ndarray:
    """Return the distinct signatures of a set of `size` tokens.

    `shared_tokens` are those that also appear in other sets. Class k contains the tokens whose
    frequency exceeds only the first k - 1 `class_limits`.
    """
    num_required = similarity.slack(size) + 1 - (size - len(shared_tokens))
    if num_required <= 0:
        return np.zeros(0, np.int64)
    order = np.lexsort((shared_tokens, frequencies))
    tokens = shared_tokens[order].tolist()
    classes = (np.searchsorted(class_limits, frequencies[order]) + 1).tolist()

    # A pair uses the partitioning of its smaller set, so cover every smaller size that could match.
    min_bits, max_bits = (
        _partition_bits(n, similarity) for n in (size - similarity.slack(size), size)
    )
    signatures: set[int] = set()
    for bits in range(min_bits, max_bits + 1):
        if not _extend_prefix(tokens, classes, num_required, 1 << bits, signatures):
            # Matching sets can lack a shared combination only if both run out; use a plain prefix.
            signatures.update(tokens[:num_required])
    return np.fromiter(signatures, np.int64, len(signatures))


def _partition_bits(size: int, similarity: SimilarityConfig) -> int:
    """Return log2 of the number of token partitions for a set of this size.

    Tokens combine only within a partition, so scaling the partition count with the set size keeps
    the number of signatures linear.
    """
    return max(similarity.slack(size), 1).bit_length() - 1


def _extend_prefix(
    tokens: list[int],
    classes: list[int],
    num_required: int,
    num_partitions: int,
    signatures: set[int],
) -> bool:
    """Add signatures until `num_required` tokens have produced one; return False if too few do."""
    partitions = defaultdict(list)
    for token, arity in zip(tokens, classes):
        partition = partitions[arity, token % num_partitions]
        for other_tokens in combinations(partition, arity - 1):
            signature = token
            for other_token in other_tokens:
                signature ^= other_token
            signatures.add(signature)
        partition.append(token)
        num_required -= len(partition) >= arity
        if not num_required:
            return True
    return False
