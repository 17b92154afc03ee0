"""Closed-form deficit round-robin scheduling (Shreedhar and Varghese, 1995) over token queues.

In each cycle, every queue in turn adds its quantum to its deficit and emits as many whole tokens as the deficit
allows. The fractional remainder carries over to the next cycle. Quanta change only when a queue is exhausted, so the
deficits at any cycle can be computed from a small table, and a task can start anywhere without replaying the schedule.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from footfall.llm.batches import concat_ranges

# Quanta and deficits use fixed-point arithmetic so that sums are exact.
_FRACTION_BITS = 24
ONE_TOKEN = 1 << _FRACTION_BITS


def allocate_quanta(
    backlog: Sequence[int], weights: Sequence[float], window: int
) -> list[int]:
    """Split ``window`` tokens by weight among the non-empty queues, with a minimum quantum of one token.

    Zero-weight queues get nothing until all others are empty, then split the window in proportion to their backlog.
    """
    shares = [
        Fraction(weight) if pending else 0 for pending, weight in zip(backlog, weights)
    ]
    shares = shares if any(shares) else list(backlog)
    total = sum(shares)
    return [
        max(ONE_TOKEN, window * ONE_TOKEN * share // total) if share else 0
        for share in shares
    ]


class Schedule:
    """Maps each token of each queue to its position in the interleaved output stream."""

    def __init__(self, totals: Sequence[int], weights: Sequence[float], window: int):
        first_cycles = [0]
        credits = [[0] * len(totals)]
        quanta = []
        while any(
            backlog := [
                max(0, total - credit // ONE_TOKEN)
                for total, credit in zip(totals, credits[-1])
            ]
        ):
            quanta.append(allocate_quanta(backlog, weights, window))
            queues = list(zip(totals, credits[-1], quanta[-1]))
            cycles = math.ceil(
                min(
                    Fraction(total * ONE_TOKEN - credit, quantum)
                    for total, credit, quantum in queues
                    if quantum
                )
            )
            credits.append([credit + cycles * quantum for _, credit, quantum in queues])
            first_cycles.append(first_cycles[-1] + cycles)
        self._totals = np.array(totals)
        self._first_cycles = np.array(first_cycles)
        self._credits = _split_fixed_point(credits)
        self._quanta = _split_fixed_point([*quanta, [0] * len(totals)])

    def turns(
        self, queues: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split non-empty token ranges of the queues into chunks that are contiguous in the output stream.

        Returns three arrays with one entry per chunk, in order: input range index, stream position and length.
        """
        first = self._cycle_of(queues, starts)
        last = self._cycle_of(queues, starts + lengths - 1)
        range_idx = np.repeat(np.arange(len(queues)), last - first + 1)
        cycles = concat_ranges(first, last - first + 1)
        source_queues = queues[range_idx]
        low = np.maximum(self._sent(source_queues, cycles), starts[range_idx])
        high = np.minimum(
            self._sent(source_queues, cycles + 1), (starts + lengths)[range_idx]
        )
        positions = low.copy()
        for queue in range(len(self._totals)):
            positions += np.where(
                source_queues == queue,
                0,
                self._sent(queue, cycles + (queue < source_queues)),
            )
        sizes = high - low
        chunk_starts = np.flatnonzero(
            np.r_[True, (np.diff(range_idx) != 0) | (np.diff(positions) != sizes[:-1])]
        )
        return (
            range_idx[chunk_starts],
            positions[chunk_starts],
            np.add.reduceat(sizes, chunk_starts),
        )

    def _sent(self, queues: np.ndarray | int, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted before the given cycle."""
        phase = np.searchsorted(self._first_cycles, cycles, "right") - 1
        elapsed = cycles - self._first_cycles[phase]
        whole, fraction = (
            self._credits[:, phase, queues] + elapsed * self._quanta[:, phase, queues]
        )
        return np.minimum(self._totals[queues], whole + (fraction >> _FRACTION_BITS))

    def _cycle_of(self, queues: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        """Binary search for the cycle in which each queue emits the token at the given index."""
        cycles = np.zeros(len(token_indices), np.int64)
        for bit in reversed(range(int(self._first_cycles[-1]).bit_length())):
            candidates = cycles + (1 << bit)
            cycles = np.where(
                self._sent(queues, candidates) <= token_indices, candidates, cycles
            )
        return cycles


def _split_fixed_point(table: list[list[int]]) -> np.ndarray:
    """Split fixed-point values into integer and fractional parts to avoid int64 overflow when multiplying."""
    return np.array(
        [[divmod(value, ONE_TOKEN) for value in row] for row in table], np.int64
    ).transpose(2, 0, 1)
