"""Set similarity join that probes the prefix tree of one block with all sets of another.

Sorted sets with a common prefix share a path. The traversal tracks each candidate probe's overlap
with the current path, so the overlap is computed once for all sets in the subtree. A probe is
pruned from a subtree as soon as the remaining tokens on either side cannot reach the threshold,
and subtrees with no candidates are skipped.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import groupby

import numpy as np

_WORD_BITS = 6


class SetBlock:
    """Ordered token sets encoded with dense ids, excluding tokens that occur in only one set."""

    def __init__(
        self, tokens: np.ndarray, lengths: np.ndarray, sizes: np.ndarray
    ) -> None:
        """``tokens`` is a flat array with ``lengths[i]`` of each set i's ``sizes[i]`` tokens."""
        vocabulary, token_ids, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = (counts > 1)[token_ids]
        set_ids = np.repeat(np.arange(len(lengths)), lengths)[is_shared]
        token_ids = (np.cumsum(counts > 1) - 1)[token_ids[is_shared]]
        self.vocabulary = vocabulary[counts > 1]
        self.sizes = sizes
        self.lengths = np.bincount(set_ids, minlength=len(lengths))
        self.paths = np.split(token_ids, np.cumsum(self.lengths)[:-1])
        self.bits = np.zeros(
            (len(lengths), (len(self.vocabulary) >> _WORD_BITS) + 1), np.uint64
        )
        np.bitwise_or.at(
            self.bits, (set_ids, token_ids >> _WORD_BITS), _bit_mask(token_ids)
        )
        self._up_to_word = np.cumsum(
            np.bitwise_count(self.bits), axis=1, dtype=np.int32
        )

    def common(
        self, set_ids: np.ndarray, token_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bitset word indices of ``token_ids`` and each set's intersection bits."""
        words = token_ids >> _WORD_BITS
        word_starts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
        masks = np.bitwise_or.reduceat(_bit_mask(token_ids), word_starts)
        return (
            words[word_starts],
            self.bits[set_ids[:, None], words[word_starts]] & masks,
        )

    def remaining(self, set_ids: np.ndarray, token_id: int) -> np.ndarray:
        """Count the tokens after ``token_id`` in each set."""
        word, bit_offset = divmod(int(token_id), 1 << _WORD_BITS)
        remaining_in_word = np.bitwise_count(
            self.bits[set_ids, word] >> bit_offset >> 1
        )
        return (
            self.lengths[set_ids] - self._up_to_word[set_ids, word] + remaining_in_word
        )

    def first_common(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return the smallest original token that ``set_id`` shares with each of ``other_ids``."""
        words, intersection = self.common(other_ids, self.paths[set_id])
        first = (intersection != 0).argmax(axis=1)
        bits = intersection[np.arange(len(other_ids)), first]
        return self.vocabulary[
            (words[first] << _WORD_BITS) + np.bitwise_count(~bits & (bits - 1))
        ]


def find_similar_sets(
    block: SetBlock,
    indexed_ids: Sequence[int],
    probe_ids: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each matching indexed set with the higher-id probes that meet the Jaccard threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    paths, sizes = block.paths, block.sizes

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return overlap * (numerator + denominator) >= numerator * size_sum

    # Lexicographic order makes each tree node a contiguous slice, with sets that end there first.
    sorted_ids = sorted(indexed_ids, key=lambda i: paths[i].astype(">u4").tobytes())
    stack = [(sorted_ids, 0, probe_ids, np.zeros(len(probe_ids), np.int64))]
    while stack:
        members, depth, candidates, overlap = stack.pop()
        for _, branch in groupby(
            members, lambda i: paths[i][depth : depth + 1].tobytes()
        ):
            child = list(branch)
            first, last = paths[child[0]], paths[child[-1]]
            if len(first) == depth:
                for set_id in child:
                    matches = candidates[
                        (candidates > set_id)
                        & meets_threshold(overlap, sizes[set_id] + sizes[candidates])
                    ]
                    if len(matches):
                        yield set_id, matches
                continue
            end = _common_prefix_length(first, last, depth)
            _, intersection = block.common(candidates, first[depth:end])
            child_overlap = overlap + np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
            max_suffix_len = block.lengths[child].max() - end
            max_overlap = child_overlap + np.minimum(
                block.remaining(candidates, first[end - 1]), max_suffix_len
            )
            can_match = (candidates > min(child)) & meets_threshold(
                max_overlap, sizes[child].min() + sizes[candidates]
            )
            if can_match.any():
                stack.append(
                    (child, end, candidates[can_match], child_overlap[can_match])
                )


def _common_prefix_length(left: np.ndarray, right: np.ndarray, start: int) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[start:min_length] != right[start:min_length])
    return start + mismatches[0] if len(mismatches) else min_length


def _bit_mask(token_ids: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (token_ids & ((1 << _WORD_BITS) - 1)).astype(np.uint64)
