"""Weak supervision: estimate the accuracy of labeling functions (LFs) from their agreement alone.

Each LF votes good (1) or bad (-1), or abstains (0). Votes are assumed to be conditionally
independent given the true class, and correct with probability equal to the LF's accuracy.
Abstentions carry no information. Rows with identical votes are interchangeable, so Spark counts
the vote patterns in a single pass and expectation-maximization runs on those counts.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from wreckon.functions.sql import aggregate, array, case

# Caps the number of vote patterns collected to the driver, regardless of row count.
MAX_PATTERNS = 2**20

# Estimates are smoothed toward this prior accuracy, with a pseudo-count equal to a fraction of the
# LF's vote count plus a constant. Otherwise, LFs that always agree would reach perfect accuracy.
_BELIEF = 0.75
_BELIEF_SHARE = 0.1
_BELIEF_VOTES = 4


@dataclass(frozen=True)
class LabelingFunction:
    """SQL predicates for voting bad or good. ``bad`` takes precedence, and null counts as false."""

    bad: str | None = None
    good: str | None = None

    @property
    def votes(self) -> dict[str, str]:
        """Mapping from each predicate to its vote as a SQL literal."""
        return {
            predicate: vote
            for predicate, vote in ((self.bad, "-1Y"), (self.good, "1Y"))
            if predicate
        }


def build_votes_sql(lfs: Mapping[str, LabelingFunction]) -> str:
    """Build a SQL array expression containing each labeling function's vote for a row."""
    if np.prod([len(lf.votes) + 1.0 for lf in lfs.values()]) > MAX_PATTERNS:
        raise ValueError(f"the labellers can vote in more than {MAX_PATTERNS} patterns")
    return array(case(lf.votes, "0Y") for lf in lfs.values())


@dataclass(frozen=True)
class LabelModel:
    """Estimated accuracy of each labeling function, keyed by name in ``votes`` array order."""

    accuracies: dict[str, float]

    @classmethod
    def fit(
        cls, votes_df: DataFrame, lfs: Mapping[str, LabelingFunction]
    ) -> "LabelModel":
        """Estimate accuracies from the ``votes`` column, falling back to the prior for empty input."""
        pattern_counts = aggregate(votes_df, ["votes"], n="count(*)").toArrow()
        votes = (
            pattern_counts["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(lfs))
        )
        order = np.lexsort(votes.T)
        accuracies = estimate_accuracies(
            votes[order], pattern_counts["n"].to_numpy()[order]
        )
        return cls(dict(zip(lfs, accuracies.tolist())))

    def posterior(self) -> str:
        """Return a SQL expression for P(good | ``votes``), which is 0.5 if all LFs abstain."""
        weights = _log_odds(np.array([*self.accuracies.values()])).tolist()
        logit_expr = " + ".join(
            f"votes[{i}] * {weight}D" for i, weight in enumerate(weights)
        )
        return f"1 / (1 + exp(-({logit_expr})))"


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 500
) -> np.ndarray:
    """Run expectation-maximization on the distinct patterns in ``votes``, weighted by ``counts``.

    Accuracies are clipped to at least 0.5 (chance level), which also prevents label switching.
    """
    good_votes, bad_votes = votes > 0, votes < 0
    vote_counts = counts @ (good_votes | bad_votes)
    pseudo_counts = _BELIEF_SHARE * vote_counts + _BELIEF_VOTES
    accuracies = np.full(votes.shape[1], _BELIEF)
    for _ in range(max_iter):
        prob_good = 1 / (1 + np.exp(-(votes @ _log_odds(accuracies))))
        expected_correct = (counts * prob_good) @ good_votes + (
            counts * (1 - prob_good)
        ) @ bad_votes
        previous = accuracies
        accuracies = np.maximum(
            (expected_correct + _BELIEF * pseudo_counts)
            / (vote_counts + pseudo_counts),
            0.5,
        )
        if np.abs(accuracies - previous).max() < 1e-9:
            break
    return accuracies


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
