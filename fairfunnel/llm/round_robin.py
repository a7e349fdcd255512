"""Deficit round-robin over token queues. The state at any round can be computed without replaying earlier rounds.

In each round, every queue is credited with its quantum: its share of one window. It then sends as many whole packets
as its deficit covers and carries over the remainder. Once a queue is exhausted, its share goes to the other queues.
Within each phase between two such events the quanta are constant, so cumulative credit is linear in the round number.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import count

import numpy as np

# Fixed-point scale: quanta and deficits are integers in units of 1 / UNIT tokens.
UNIT = 1 << 14


def compute_quanta(
    weights: Sequence[float], active: Sequence[bool], window: int
) -> list[int]:
    """Return each active queue's share of a window, rounded up to prevent starvation."""
    shares = [
        Fraction(weight) if is_active else 0
        for weight, is_active in zip(weights, active, strict=True)
    ]
    total_weight = sum(shares) or 1
    return [-(-share * window * UNIT // total_weight) for share in shares]


class RoundRobinScheduler:
    """A deficit round-robin scheduler for queues with token counts ``sizes`` and positive ``weights``."""

    def __init__(
        self,
        sizes: Sequence[int],
        weights: Sequence[float],
        window: int,
        packet_size: int = 1,
    ):
        self.sizes = np.array(sizes, np.int64)
        self.window = window
        self.packet = packet_size
        phase_starts = [0]
        credits = [np.zeros_like(self.sizes)]
        phase_quanta = []
        while True:
            credit_needed = self.sizes * UNIT - credits[-1]
            active = credit_needed > 0
            phase_quanta.append(
                np.array(compute_quanta(weights, active, window), np.int64)
            )
            if not active.any():
                break
            phase_length = (-(-credit_needed[active] // phase_quanta[-1][active])).min()
            phase_starts.append(phase_starts[-1] + int(phase_length))
            credits.append(credits[-1] + phase_length * phase_quanta[-1])
        self.n_rounds = phase_starts[-1]
        self._first_rounds, self._credits, self._quanta = map(
            np.array, (phase_starts, credits, phase_quanta)
        )

    def _phase(self, rounds: np.ndarray | int) -> np.ndarray:
        return np.searchsorted(self._first_rounds, rounds, "right") - 1

    def _credit(self, rounds: np.ndarray | int, queues: np.ndarray) -> np.ndarray:
        phase = self._phase(rounds)
        return (
            self._credits[phase, queues]
            + (rounds - self._first_rounds[phase]) * self._quanta[phase, queues]
        )

    def _affordable(self, credit: np.ndarray, n_queued: np.ndarray) -> np.ndarray:
        """Return how many tokens ``credit`` covers in whole packets. A queue's last packet may be partial."""
        return np.where(
            credit >= n_queued * UNIT,
            n_queued,
            credit // (UNIT * self.packet) * self.packet,
        )

    def sent_before(
        self, rounds: np.ndarray | int, queues: np.ndarray | None = None
    ) -> np.ndarray:
        """Return how many tokens each of ``queues`` (all by default) has sent before the given rounds."""
        queues = np.arange(len(self.sizes)) if queues is None else queues
        return self._affordable(self._credit(rounds, queues), self.sizes[queues])

    def round_of(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the round in which the token at each queue offset is sent."""
        rounds = np.zeros(len(queues), np.int64)
        for bit in reversed(range(self.n_rounds.bit_length())):
            rounds += (self.sent_before(rounds + (1 << bit), queues) <= offsets).astype(
                np.int64
            ) << bit
        return rounds

    def serve_from(self, first_round: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Resume at ``first_round`` with the carried-over deficits, and yield queue heads and tokens sent per round."""
        heads = self.sent_before(first_round)
        deficits = self._credit(first_round, np.arange(len(heads))) - heads * UNIT
        for current_round in count(first_round):
            deficits += self._quanta[self._phase(current_round)]
            sent = self._affordable(deficits, self.sizes - heads)
            yield heads, sent
            heads = heads + sent
            deficits = deficits - sent * UNIT
