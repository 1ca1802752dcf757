"""Bin packing over a length histogram, using the configuration linear program (LP).

A configuration is a list of lengths that fit into one sequence. The LP chooses how often to use
each configuration so that the demand for every length is covered with the fewest sequences. The
total token count is fixed, so this is equivalent to minimising padding.

The LP is solved by multiplicative weights. Each length has a weight, the exponential of its dual
price, and each configuration is used in proportion to the product of its lengths' weights and a
padding penalty. A knapsack recurrence prices all configurations at once. It takes a sum where the
standard recurrence takes a maximum, so each iteration updates every length rather than only those
in one configuration. Each weight is then multiplied by a power of its demand-to-coverage ratio.

Randomised rounding samples configurations from the fractional solution, longest lengths first
because they have the fewest packing options. The LP is then re-solved for the remaining demand, and
the last few sequences are filled by best fit. The cost depends on the capacity and the logarithm of
the number of pieces, so planning works on a bounded summary and never scans the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Configuration = tuple[int, ...]

# Weights need a wide exponent range to offset the penalty of a nearly empty sequence.
_FLOAT_DTYPE = np.longdouble
_MAX_EXPONENT = 0.3 * float(np.log(np.finfo(_FLOAT_DTYPE).max))
# Pairs of (LP penalty per padding token, multiplier applied to that penalty during rounding).
# Favouring exact fills works best when short pieces are plentiful, but wastes them when scarce.
_PENALTIES = ((1.5, 3), (1.5, 1), (0.3, 1))
# Stop trying lower penalties once a plan is within this fraction of the no-padding lower bound.
_TOLERANCE = 1e-4
_FIRST_ROUNDS, _LATER_ROUNDS = 24, 2
# Each rounding pass packs the longest pieces that make up this fraction of the remaining tokens.
_SHARE_PER_PASS = 0.15
_DRAWS_PER_PASS = 2048
_BEST_FIT_SEQUENCES = 3


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Return the number of sequences per configuration, giving every piece exactly one slot."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    lower_bound = -(-int(_tokens_by_length(demand).sum()) // capacity)
    plans = []
    for penalty, sharpness in _PENALTIES:
        plans.append(
            _round_solution(
                ConfigurationProgram(capacity, penalty, sharpness), demand.copy()
            )
        )
        if plans[-1].total() <= lower_bound * (1 + _TOLERANCE):
            break
    return dict(min(plans, key=Counter.total))


def _round_solution(
    program: ConfigurationProgram, demand: np.ndarray
) -> Counter[Configuration]:
    """Round the LP solution to an integer plan covering ``demand``, which is modified in place."""
    plan, rng = Counter(), np.random.default_rng(0)
    capacity = program.capacity
    n_iterations = _FIRST_ROUNDS
    if demand[capacity]:
        plan[(capacity,)], demand[capacity] = int(demand[capacity]), 0
    while _tokens_by_length(demand).sum() > _BEST_FIT_SEQUENCES * capacity:
        program.solve(demand, n_iterations)
        for first_length, batch_size in _select_longest_pieces(demand):
            if demand[first_length]:
                configuration = program.draw(first_length, demand, rng)
                length_counts = Counter(configuration).items()
                n_copies = int(
                    min(
                        batch_size,
                        *(demand[length] // n for length, n in length_counts),
                    )
                )
                plan[configuration] += n_copies
                np.subtract.at(demand, list(configuration), n_copies)
        n_iterations = _LATER_ROUNDS
    plan.update(best_fit(dict(enumerate(demand.tolist())), capacity))
    return plan


class ConfigurationProgram:
    """The configuration LP, with its fractional solution stored as one weight per length."""

    def __init__(self, capacity: int, penalty: float, sharpness: int):
        self.capacity = capacity
        self._sharpness = sharpness
        decay_rate = min(penalty, _MAX_EXPONENT / capacity)
        self._padding = np.exp(
            -decay_rate * np.arange(capacity + 1, dtype=_FLOAT_DTYPE)
        )
        self._weight_per_piece = None

    def solve(self, demand: np.ndarray, n_iterations: int) -> None:
        """Update the weights for ``demand``, warm-starting from the previous solution."""
        active_lengths = np.flatnonzero(demand)
        if self._weight_per_piece is None:
            self._weight_per_piece = np.full(
                self.capacity + 1, 1 / demand.sum(), _FLOAT_DTYPE
            )
        for _ in range(n_iterations):
            self._price(demand)
            coverage = self._cover()[active_lengths]
            # The solution's scale is arbitrary, so only the relative shortfall changes a weight.
            shortfall = demand[active_lengths] / coverage
            shortfall /= np.median(shortfall)
            self._weight_per_piece[active_lengths] *= np.sqrt(shortfall)
        self._price(demand)
        rounding_penalty = self._padding**self._sharpness
        self._completions = np.convolve(self._exact_fills, rounding_penalty)[
            : self.capacity + 1
        ]

    def draw(
        self, first_length: int, available: np.ndarray, rng: np.random.Generator
    ) -> Configuration:
        """Start from ``first_length`` and sample pieces by weight until no available piece fits."""
        lengths = [first_length]
        free_space = self.capacity - first_length
        unused = available[: free_space + 1].copy()
        unused[first_length : first_length + 1] -= 1
        while len(candidates := np.flatnonzero(unused[: free_space + 1])):
            weights = self._weight_per_piece[candidates] * unused[candidates]
            cum_weights = np.cumsum(
                weights * self._completions[free_space - candidates]
            )
            lengths.append(
                int(
                    candidates[
                        np.searchsorted(cum_weights, rng.random() * cum_weights[-1])
                    ]
                )
            )
            unused[lengths[-1]] -= 1
            free_space -= lengths[-1]
        return tuple(sorted(lengths, reverse=True))

    def _price(self, demand: np.ndarray) -> None:
        """Run the knapsack recurrence to get the total weight of all ways to fill each size."""
        self._weights = self._weight_per_piece * demand
        self._exact_fills = fills = np.ones(self.capacity + 1, _FLOAT_DTYPE)
        reversed_weights = self._weights[:0:-1].copy()
        for size in range(1, self.capacity + 1):
            fills[size] = fills[:size].dot(reversed_weights[-size:])
        self._completions = self._padding * np.cumsum(fills / self._padding)

    def _cover(self) -> np.ndarray:
        """Return each length's coverage, summed over all exact-fill prefixes and completions."""
        prefix_suffix_weights = np.convolve(self._exact_fills, self._completions)
        return self._weights * prefix_suffix_weights[self.capacity :: -1]


def best_fit(histogram: Mapping[int, int], capacity: int) -> dict[Configuration, int]:
    """Pack with best-fit decreasing, processing identical pieces and sequences in batches."""
    groups: list[tuple[int, Configuration, int]] = (
        []
    )  # sorted (free_space, lengths, n_sequences)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(groups, (length,))
            fits = index < len(groups)
            free_space, lengths, n_open = (
                groups.pop(index) if fits else (capacity, (), count)
            )
            per_sequence = min(free_space // length, count)
            n_filled = min(n_open, count // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if lengths and n_filled < n_open:
                insort(groups, (free_space, lengths, n_open - n_filled))
            count -= per_sequence * n_filled
    plan = Counter()
    for _, lengths, n_sequences in groups:
        plan[lengths] += n_sequences
    return dict(plan)


def _tokens_by_length(demand: np.ndarray) -> np.ndarray:
    return demand * np.arange(len(demand))


def _select_longest_pieces(demand: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield ``(length, batch_size)`` for one rounding pass; each batch samples one configuration."""
    token_budget = _SHARE_PER_PASS * _tokens_by_length(demand).sum()
    tokens_per_batch = token_budget / _DRAWS_PER_PASS
    for length in np.flatnonzero(demand)[::-1].tolist():
        while demand[length] and token_budget > 0:
            batch_size = min(int(demand[length]), int(tokens_per_batch // length) + 1)
            token_budget -= batch_size * length
            yield length, batch_size
