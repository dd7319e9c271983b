"""The generalised pigeonhole principle for Hamming search (Qin et al., 2018).

Split 64 bits into m parts and assign each part a threshold of at least -1. If the thresholds sum to
``distance - m + 1``, two fingerprints within ``distance`` are within the threshold in some part.
Thresholds are chosen per fingerprint to minimise the expected number of candidates: a part with a
very frequent value is skipped, and another part is probed with a higher threshold instead.
"""

from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wreckon.llm.frames import sum_batch_counts

BITS = 64

# Shuffling and sorting one probe costs about as much as verifying this many candidates.
PROBE_COST = 32

# Value frequencies are counted per segment of a part. Segments are assumed to be independent.
_SEGMENT_BITS = 12


@dataclass(frozen=True)
class ProbePlan:
    """The bit positions of each part, with per-segment Hamming distance distributions.

    ``nearby[part][segment][e, value]`` is the fraction of fingerprints that differ from ``value``
    in exactly ``e`` of the segment's bits.
    """

    distance: int
    size: int
    parts: list[np.ndarray]
    nearby: list[list[np.ndarray]]

    @classmethod
    def fit(cls, fingerprints: DataFrame, distance: int) -> "ProbePlan":
        """Fit a plan to the bit correlations and value counts of a one-column fingerprint table."""
        cooccurrences = sum_batch_counts(
            fingerprints, _count_bit_cooccurrences, (BITS + 1) ** 2
        ).reshape(BITS + 1, -1)
        corpus_size = int(cooccurrences[-1, -1])
        parts = group_correlated_bits(
            cooccurrences, _choose_part_count(corpus_size, distance)
        )
        segments = [segment for part in parts for segment in _split_into_segments(part)]

        def count_values(batch: pa.Array) -> np.ndarray:
            values = (
                _extract_segment_value(batch.to_numpy(), segment)
                for segment in segments
            )
            return np.concatenate(
                [np.bincount(v, minlength=2**_SEGMENT_BITS) for v in values]
            )

        counts = sum_batch_counts(
            fingerprints, count_values, len(segments) << _SEGMENT_BITS
        )
        frequencies = iter(counts.reshape(len(segments), -1) / max(corpus_size, 1))
        distance_tables = [
            [
                _build_distance_table(next(frequencies), len(segment), distance)
                for segment in _split_into_segments(part)
            ]
            for part in parts
        ]
        return cls(distance, corpus_size, parts, distance_tables)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the lowest-cost valid thresholds: one row per part, one column per fingerprint."""
        return allocate_thresholds(
            [
                self._costs(fingerprints, part_index)
                for part_index in range(len(self.parts))
            ]
        )

    def _costs(self, fingerprints: np.ndarray, part_index: int) -> np.ndarray:
        """Estimate a part's probe and verification cost, with threshold ``t`` in row ``t + 1``."""
        distance_pmf = np.eye(self.distance + 1, 1) * np.ones(len(fingerprints))
        for segment, table in zip(
            _split_into_segments(self.parts[part_index]), self.nearby[part_index]
        ):
            segment_pmf = table[:, _extract_segment_value(fingerprints, segment)]
            distance_pmf = np.array(
                [
                    (distance_pmf[: e + 1] * segment_pmf[e::-1]).sum(0)
                    for e in range(len(distance_pmf))
                ]
            )
        probe_counts = [
            [comb(len(self.parts[part_index]), num_flips)]
            for num_flips in range(self.distance + 1)
        ]
        costs = np.cumsum(
            self.size * distance_pmf + PROBE_COST * np.array(probe_counts, float),
            axis=0,
        )
        return np.pad(costs, ((1, 0), (0, 0)))


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Find the lowest-cost thresholds by dynamic programming.

    ``costs[part][t + 1, query]`` is the cost of threshold ``t``.
    """
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        options = [
            min_costs[budget::-1] + part_costs[: budget + 1]
            for budget in range(len(part_costs))
        ]
        min_costs = np.array([option.min(axis=0) for option in options])
        choices.append(np.array([option.argmin(axis=0) for option in options]))
    query_indices = np.arange(min_costs.shape[1])
    remaining_budget = np.full(len(query_indices), len(min_costs) - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining_budget, query_indices])
        remaining_budget = remaining_budget - allocations[-1]
    return np.array([remaining_budget, *reversed(allocations)]) - 1


def group_correlated_bits(
    cooccurrences: np.ndarray, num_parts: int
) -> list[np.ndarray]:
    """Split the bits into evenly sized parts, greedily adding the most correlated bit to each.

    Near-constant bits count as correlated with each other. This concentrates redundant bits in a
    few parts that can be skipped and keeps the other parts selective.
    """
    joint_probs = cooccurrences[:BITS, :BITS] / max(cooccurrences[-1, -1], 1)
    marginal_probs = np.diag(joint_probs)
    affinity = np.abs(
        4 * joint_probs - 2 * marginal_probs - 2 * marginal_probs[:, None] + 1
    )
    unassigned, parts = list(range(BITS)), []
    for part_size in map(len, np.array_split(unassigned, num_parts)):
        part = []
        while len(part) < part_size:
            part.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, part or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        parts.append(np.array(part))
    return parts


def build_bitmask(bits) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return int(np.uint64(sum(1 << int(bit) for bit in bits)).view(np.int64))


def enumerate_flip_masks(bits: np.ndarray, threshold: int) -> np.ndarray:
    """Return all masks that flip between 1 and ``threshold`` of the given ``bits``."""
    subsets = (
        subset
        for num_flips in range(1, threshold + 1)
        for subset in combinations(bits, num_flips)
    )
    return np.array([build_bitmask(subset) for subset in subsets], np.int64)


def _choose_part_count(corpus_size: int, distance: int) -> int:
    """Return the number of parts with the lowest estimated cost.

    Larger corpora need longer parts, and therefore fewer parts with higher thresholds.
    """

    def estimate_cost(num_parts: int) -> float:
        bits_per_part = BITS // num_parts
        budgets = map(len, np.array_split(range(distance + 1), num_parts))
        num_probes = sum(
            comb(bits_per_part, num_flips)
            for budget in budgets
            for num_flips in range(budget)
        )
        return num_probes * (PROBE_COST + corpus_size / 2**bits_per_part)

    return min(range(1, distance + 2), key=estimate_cost)


def _count_bit_cooccurrences(batch: pa.Array) -> np.ndarray:
    """Count how often each pair of bits is set together. An extra always-set bit counts rows."""
    bits = np.ones((len(batch), BITS + 1))
    bits[:, :BITS] = batch.to_numpy()[:, None] >> np.arange(BITS) & 1
    return (bits.T @ bits).astype(np.int64).ravel()


def _split_into_segments(part: np.ndarray) -> list[np.ndarray]:
    return np.array_split(part, ceil(len(part) / _SEGMENT_BITS))


def _extract_segment_value(fingerprints: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return (fingerprints[:, None] >> segment & 1) @ (1 << np.arange(len(segment)))


def _build_distance_table(
    frequencies: np.ndarray, num_bits: int, distance: int
) -> np.ndarray:
    table = np.zeros((distance + 1, 2**num_bits))
    table[0] = frequencies[: 2**num_bits]
    for bit in range(num_bits):
        table[1:] += table[:-1, np.arange(2**num_bits) ^ 1 << bit]
    return table
