"""Unigram forward scores over a word trie, vectorized across the nodes at each depth.

Each distinct prefix is scored only once. See `llm.token_counts` for the full job.
"""

from collections.abc import Mapping

import numpy as np

from tabwright.llm.words import lengths_to_offsets, concat_ranges

# A path cost is packed into an int64: token count in these low bits, micro-nats in the high bits.
COUNT_BITS = 16
# Deeper levels have too few nodes to benefit from vectorization.
MAX_WORD_BYTES = 1024
CODE_POINT_BITS = 21
# The first code points that take one, two, three and four bytes in UTF-8.
UTF8_STARTS = np.array([0, 0x80, 0x800, 0x10000])
INFINITE_COST = np.iinfo(np.int64).max


class PieceTable:
    """Array-backed trie of pieces. State 0 is the root, and transition `n` leads to state `n + 1`.

    Supports words of up to `max_bytes` bytes, whose costs are guaranteed to fit in 64 bits.
    """

    def __init__(self, micro_nats: Mapping[str, int], byte_micro_nats: int):
        max_cost = max(map(abs, [byte_micro_nats, *micro_nats.values()])) + 1
        self.max_bytes = min(MAX_WORD_BYTES, (INFINITE_COST >> COUNT_BITS) // max_cost)
        self._byte_cost = (byte_micro_nats << COUNT_BITS) + 1
        states, transitions, costs = {"": 0}, [], []
        prefixes = {
            piece[: end + 1] for piece in micro_nats for end in range(len(piece))
        }
        for prefix in sorted(prefixes, key=lambda prefix: (len(prefix), prefix)):
            states[prefix] = len(states)
            transitions.append(states[prefix[:-1]] << CODE_POINT_BITS | ord(prefix[-1]))
            costs.append(
                (micro_nats[prefix] << COUNT_BITS) + 1
                if prefix in micro_nats
                else INFINITE_COST
            )
        self._steps = np.array([*transitions, INFINITE_COST])
        self._costs = np.array([*costs, INFINITE_COST])

    def best_splits(self, sorted_words: list[str]) -> np.ndarray:
        """Return the token count and cost in micro-nats of each word's best segmentation.

        The result has two rows: counts, then costs. Words must be non-empty.
        """
        code_points = np.frombuffer("".join(sorted_words).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, sorted_words), np.int64)
        offsets = lengths_to_offsets(lengths)
        word_scores = np.empty_like(lengths)
        word_ids = np.arange(len(lengths))
        nodes = np.zeros_like(lengths)
        scores = np.zeros(1, np.int64)
        partial_matches = np.zeros((3, 0), np.int64)
        for depth in range(lengths.max(initial=0)):
            next_chars = code_points[offsets[word_ids] + depth]
            is_new = np.diff(nodes << CODE_POINT_BITS | next_chars, prepend=-1) != 0
            scores, partial_matches = self._grow(
                scores, partial_matches, nodes[is_new], next_chars[is_new]
            )
            nodes = np.cumsum(is_new) - 1
            word_scores[word_ids] = scores[nodes]
            has_next_char = lengths[word_ids] > depth + 1
            word_ids = word_ids[has_next_char]
            nodes = nodes[has_next_char]
        return np.array([word_scores % (1 << COUNT_BITS), word_scores >> COUNT_BITS])

    def _grow(
        self,
        scores: np.ndarray,
        partial_matches: tuple,
        parents: np.ndarray,
        next_chars: np.ndarray,
    ) -> tuple[np.ndarray, tuple]:
        """Extend `parents` by one character and return the children's scores and partial matches.

        A partial piece match is (node, trie state, cost before the piece). Matches are sorted by node.
        """
        nodes, states, start_costs = partial_matches
        counts = np.bincount(nodes, minlength=len(scores))
        inherited = concat_ranges(lengths_to_offsets(counts)[parents], counts[parents])
        children = np.arange(len(parents))
        parent_scores = scores[parents]
        nodes = np.concatenate([children, children.repeat(counts[parents])])
        states = np.concatenate([np.zeros_like(children), states[inherited]])
        start_costs = np.concatenate([parent_scores, start_costs[inherited]])

        lookup_keys = states << CODE_POINT_BITS | next_chars[nodes]
        transitions = self._steps.searchsorted(lookup_keys)
        has_transition = self._steps[transitions] == lookup_keys
        is_terminal = has_transition & (self._costs[transitions] != INFINITE_COST)
        # The first lookups are single characters; fall back to bytes for those that are not pieces.
        fallback_costs = parent_scores + self._byte_cost * UTF8_STARTS.searchsorted(
            next_chars, "right"
        )
        best = np.where(is_terminal[: len(children)], INFINITE_COST, fallback_costs)
        np.minimum.at(
            best,
            nodes[is_terminal],
            start_costs[is_terminal] + self._costs[transitions[is_terminal]],
        )
        matched = np.flatnonzero(has_transition)
        matched = matched[np.argsort(nodes[matched], kind="stable")]
        return best, (nodes[matched], transitions[matched] + 1, start_costs[matched])
