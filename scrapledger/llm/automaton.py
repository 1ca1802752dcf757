"""Compile byte-pair encoding (BPE) merges into a deterministic automaton (Berglund et al., 2024).

Transitions are labelled with tokens, and the automaton accepts exactly the token sequences that BPE
can produce. It starts as a single state with a self-loop for each symbol. Each merge of ``left``
and ``right`` is then applied in rank order:

- wherever a ``left`` transition is followed by a ``right`` transition, a new transition labelled
  with the merged token spans both;
- ``left`` transitions are redirected to a copy of their target that has no ``right`` transition.

All transitions with the same label therefore share a target, and a state is fully described by its
missing transitions. A state without ``right`` also never gains the tokens that later merges build
by extending ``right``. Labels are assigned so that those tokens form a contiguous range, which
compresses a table of billions of transitions to a few megabytes.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

Merge = tuple[int, int, int]


class Automaton(NamedTuple):
    """Transition tables, using only built-in types so that any process can unpickle them.

    Indexed by label: ``ids`` is the token id, ``lengths`` its length in symbols, ``gaps`` the
    sorted starts and ends of the label ranges missing from its target state, and ``shorter`` the
    longest label that is a proper suffix of it. The last entry of ``gaps`` is the start state.

    The other fields form an Aho-Corasick matcher for the labels ending at each position in a word:
    ``steps`` is the goto table from a node and a symbol to a node, ``fallbacks`` holds the failure
    link to the node of the longest proper suffix, and ``longest`` is the longest label ending at
    each node.
    """

    ids: list[int]
    lengths: list[int]
    gaps: list[array]
    shorter: list[int]
    steps: list[dict[int, int]]
    fallbacks: list[int]
    longest: list[int]

    def encode(self, symbols: Iterable[int]) -> list[int]:
        """Encode a word's symbol ids as the token ids along its unique accepted path.

        Every prefix also has a unique accepted path. Of the labels ending at a position, exactly
        one is a valid transition from the preceding state, so no backtracking is needed.
        """
        ids, lengths, gaps, suffix_labels, trie, failure_links, longest_match = self
        last_labels, node = [-1], 0
        for symbol in symbols:
            while symbol not in trie[node]:
                node = failure_links[node]
            node = trie[node][symbol]
            label = longest_match[node]
            while bisect_right(gaps[last_labels[-lengths[label]]], label) & 1:
                label = suffix_labels[label]
            last_labels.append(label)

        path, end = [], len(last_labels) - 1
        while end:
            path.append(ids[last_labels[end]])
            end -= lengths[last_labels[end]]
        return path[::-1]


def compile_merges(symbols: Sequence[int], merges: Sequence[Merge]) -> Automaton:
    """Build the automaton from base symbol ids and rank-ordered ``(left, right, merged)`` merges.

    As in any trained vocabulary, each merge must combine existing tokens into a new one.
    """
    token_symbols = {symbol: (symbol,) for symbol in symbols}
    for left, right, merged in merges:
        if (
            left not in token_symbols
            or right not in token_symbols
            or merged in token_symbols
        ):
            raise ValueError(
                f"the merge that makes token {merged} is out of order or repeated"
            )
        token_symbols[merged] = token_symbols[left] + token_symbols[right]

    labels, range_ends = _assign_labels(symbols, merges)
    start_state = array("H" if len(labels) < 2**16 else "I")
    targets = dict.fromkeys(symbols, start_state)
    for left, right, merged in merges:
        if (
            left in targets
            and right in targets
            and _has_transition(targets[left], labels[right])
        ):
            targets[merged] = targets[right]
            targets[left] = _remove_transitions(
                targets[left], labels[right], range_ends[right]
            )
        range_ends[left] = labels[merged]

    ids = sorted(labels, key=labels.get)
    lengths = [len(token_symbols[token]) for token in ids]
    gaps = [*(targets.get(token, start_state) for token in ids), start_state]
    patterns = {labels[token]: token_symbols[token] for token in targets}
    return Automaton(
        ids, lengths, gaps, *_build_label_lookup_tables(patterns, len(ids))
    )


def _assign_labels(
    symbols: Sequence[int], merges: Sequence[Merge]
) -> tuple[dict[int, int], dict[int, int]]:
    """Return each token's label and the end of its extensions' range; later merges sort first."""
    subtree_sizes = dict.fromkeys([*symbols, *(merged for _, _, merged in merges)], 1)
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    labels, free_range_ends, next_label = {}, {}, 0
    for symbol in symbols:
        labels[symbol] = next_label
        free_range_ends[symbol] = next_label = next_label + subtree_sizes[symbol]
    for left, _, merged in merges:
        free_range_ends[merged] = free_range_ends[left]
        labels[merged] = free_range_ends[left] = (
            free_range_ends[left] - subtree_sizes[merged]
        )
    return labels, {
        token: label + subtree_sizes[token] for token, label in labels.items()
    }


def _has_transition(gaps: array, label: int) -> bool:
    return not bisect_right(gaps, label) & 1


def _remove_transitions(gaps: array, start: int, end: int) -> array:
    """Return a copy of a state without the transitions for labels in ``[start, end)``."""
    low = bisect_left(gaps, start)
    high = bisect_right(gaps, end)
    new_bounds = [
        bound for bound, index in ((start, low), (end, high)) if not index & 1
    ]
    return gaps[:low] + array(gaps.typecode, new_bounds) + gaps[high:]


def _build_label_lookup_tables(
    patterns: Mapping[int, Sequence[int]], n_labels: int
) -> tuple[list, ...]:
    """Build the Aho-Corasick tables ``shorter``, ``steps``, ``fallbacks`` and ``longest``."""
    trie, label_by_node = [{}], {}
    for label, pattern in patterns.items():
        node = 0
        for symbol in pattern:
            node = trie[node].setdefault(symbol, len(trie))
            if node == len(trie):
                trie.append({})
        label_by_node[node] = label

    suffix_labels = [-1] * n_labels
    failure_links = [0] * len(trie)
    longest_match = [-1] * len(trie)
    bfs_queue = list(trie[0].values())
    for node in bfs_queue:
        suffix_label = longest_match[failure_links[node]]
        longest_match[node] = label_by_node.get(node, suffix_label)
        if node in label_by_node:
            suffix_labels[label_by_node[node]] = suffix_label
        for symbol, child in trie[node].items():
            suffix_node = failure_links[node]
            while symbol not in trie[suffix_node]:
                suffix_node = failure_links[suffix_node]
            failure_links[child] = trie[suffix_node][symbol]
            bfs_queue.append(child)
    return suffix_labels, trie, failure_links, longest_match
