"""Label model that estimates rule accuracies from votes alone (Dawid and Skene, 1979; Ratner et al., 2016).

Each document has a latent label, good or bad. Each rule either abstains or votes, and its votes are correct with a
rule-specific accuracy, independently of the other rules. Expectation-maximisation finds the accuracies that best explain
the observed agreement and disagreement between rules.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# The prior gives each rule 7 correct votes out of 10. This breaks label symmetry, fixing which class is the good one.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.7, 10
# Rules are never fully independent, so clip accuracies to stop a seemingly perfect rule from outweighing several others.
_ACCURACY_RANGE = (0.5, 0.99)


@dataclass(frozen=True)
class LabelModel:
    """The class prior (fraction of good documents) and per-rule accuracies."""

    good_share: float
    accuracies: tuple[float, ...]

    @property
    def prior_log_odds(self) -> float:
        return float(_logit(self.good_share))

    @property
    def vote_weights(self) -> list[float]:
        """The weight of each rule's vote in the log odds that a document is good."""
        return _logit(np.array(self.accuracies)).tolist()

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        return 1 / (1 + np.exp(-self.prior_log_odds - votes @ self.vote_weights))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 1000
) -> LabelModel:
    """Fit the model by EM on distinct rows of ``votes`` (one column per rule), weighted by their document ``counts``."""
    model = LabelModel(0.5, (_PRIOR_ACCURACY,) * votes.shape[1])
    votes_cast = counts @ (votes != ABSTAIN)
    for _ in range(max_iter):
        expected_good = counts * model.posterior(votes)
        expected_correct = expected_good @ (votes == GOOD) + (
            counts - expected_good
        ) @ (votes == BAD)
        accuracies = np.clip(
            (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES)
            / (votes_cast + _PRIOR_VOTES),
            *_ACCURACY_RANGE,
        )
        previous = model
        model = LabelModel(
            float((expected_good.sum() + 1) / (counts.sum() + 2)),
            tuple(accuracies.tolist()),
        )
        if np.allclose(
            [previous.good_share, *previous.accuracies],
            [model.good_share, *model.accuracies],
            0,
            1e-10,
        ):
            break
    return model


def _logit(probability: float | np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
