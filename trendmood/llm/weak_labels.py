"""Weak supervision using overlapping heuristic labeling functions of unknown accuracy.

Accuracies are estimated from agreement between the functions, following Dawid and Skene, "Maximum Likelihood
Estimation of Observer Error-Rates Using the EM Algorithm", 1979.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Priors, which apply until the observed votes outweigh them: most texts are good, and a labeling function rarely
# rejects a good text but detects only some kinds of junk.
_PRIOR_VOTES = 20
_PRIOR_GOOD_SHARE = 0.85
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_JUNK = 0.4
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelingFunction:
    """Votes junk when ``signal`` is at or beyond the ``junk_from`` threshold, and good at or beyond ``good_from``.

    Abstains when the signal is between the thresholds or missing.
    """

    signal: str
    good_from: float
    junk_from: float

    def vote(self, values: np.ndarray) -> np.ndarray:
        junk_score = (values - self.good_from) / (self.junk_from - self.good_from)
        return np.select([junk_score <= 0, junk_score >= 1], [GOOD, JUNK], ABSTAIN)


# Several functions cover each kind of junk: noise and markup, excessive capitalization, keyword lists, and repetition.
LABELING_FUNCTIONS = (
    LabelingFunction("letters", good_from=0.9, junk_from=0.75),
    LabelingFunction("capitals", good_from=0.15, junk_from=0.4),
    LabelingFunction("symbols", good_from=0.02, junk_from=0.06),
    LabelingFunction("doubled_marks", good_from=0.02, junk_from=0.08),
    LabelingFunction("marked_words", good_from=0.3, junk_from=0.48),
    LabelingFunction("loose_marks", good_from=0.05, junk_from=0.2),
    LabelingFunction("running_words", good_from=0.5, junk_from=0.25),
    LabelingFunction("short_words", good_from=0.15, junk_from=0.05),
    LabelingFunction("stutters", good_from=0.1, junk_from=0.3),
    LabelingFunction("commonest_word", good_from=0.15, junk_from=0.3),
    LabelingFunction("distinct_words", good_from=0.35, junk_from=0.2),
    LabelingFunction("single_words", good_from=0.25, junk_from=0.1),
    LabelingFunction("distinct_pairs", good_from=0.7, junk_from=0.4),
)


def apply_labeling_functions(
    signals: dict[str, np.ndarray], lfs: Sequence[LabelingFunction]
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeling function."""
    return np.stack([lf.vote(signals[lf.signal]) for lf in lfs], axis=1).astype(np.int8)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts, and each labeling function's accuracy on good and junk texts when not abstaining."""

    good_share: float
    on_good: np.ndarray
    on_junk: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximization on the distinct rows of ``votes``, weighted by their text ``counts``."""
        n_lfs = votes.shape[1]
        model = cls(
            _PRIOR_GOOD_SHARE,
            np.full(n_lfs, _PRIOR_ON_GOOD),
            np.full(n_lfs, _PRIOR_ON_JUNK),
        )

        def estimate_rate(
            successes: np.ndarray, trials: np.ndarray, prior: float
        ) -> np.ndarray:
            return (successes + _PRIOR_VOTES * prior) / (trials + _PRIOR_VOTES)

        for _ in range(_MAX_ITERATIONS):
            posterior = model.posterior(votes)
            good_counts = counts * posterior
            junk_counts = counts * (1 - posterior)
            good_accuracy = estimate_rate(
                good_counts @ (votes == GOOD),
                good_counts @ (votes != ABSTAIN),
                _PRIOR_ON_GOOD,
            )
            junk_accuracy = estimate_rate(
                junk_counts @ (votes == JUNK),
                junk_counts @ (votes != ABSTAIN),
                _PRIOR_ON_JUNK,
            )
            # Constrain each labeling function to be no worse than chance, to prevent label switching.
            model = cls(
                estimate_rate(good_counts.sum(), counts.sum(), _PRIOR_GOOD_SHARE),
                good_accuracy,
                np.maximum(junk_accuracy, 1 - good_accuracy),
            )
            if np.abs(model.posterior(votes) - posterior).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each text is good. Abstentions contribute no evidence."""
        log_odds = np.log(self.good_share / (1 - self.good_share))
        log_odds = log_odds + (votes == GOOD) @ np.log(
            self.on_good / (1 - self.on_junk)
        )
        return sigmoid(
            log_odds + (votes == JUNK) @ np.log((1 - self.on_good) / self.on_junk)
        )
