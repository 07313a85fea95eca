"""A binary linear-chain conditional random field (CRF), vectorised across sequences."""

from dataclasses import dataclass

import numpy as np

from streamgauge.llm.fitting import minimise, sigmoid


@dataclass(frozen=True)
class ChainModel:
    """A CRF that scores `features @ weights` per label 1 and `coupling` per equal adjacent pair.

    Sequence `c` consists of feature rows `bounds[c]:bounds[c + 1]` and may be empty.
    """

    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 for each row."""
        unary = features @ self.weights
        forward, backward = self._messages(unary, offsets)
        return sigmoid(unary + forward + backward)

    def fitted(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        l2_reg: float = 0.1,
    ) -> "ChainModel":
        """Fit a new model by maximum likelihood, with L2 regularisation towards this model."""
        prior = np.append(self.weights, self.coupling)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = ChainModel(params[:-1], params[-1]).loss(
                features, offsets, labels
            )
            delta = params - prior
            return loss + l2_reg * delta @ delta / 2, gradient + l2_reg * delta

        best_params = minimise(objective, prior)
        return ChainModel(best_params[:-1], best_params[-1])

    def loss(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (weights first, then coupling)."""
        unary = features @ self.weights
        forward, backward = self._messages(unary, offsets)
        is_last = np.zeros(len(unary), bool)
        is_last[offsets[offsets > 0] - 1] = True
        edges = np.flatnonzero(~is_last)
        left = (unary + forward)[edges]
        right = (unary + backward)[edges + 1]
        equal_log_odds = (
            self.coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        n_equal = np.count_nonzero(labels[edges] == labels[edges + 1])
        log_partition = np.logaddexp(
            unary + forward, np.where(is_last, 0, self.coupling)
        ).sum()
        weight_gradient = (sigmoid(unary + forward + backward) - labels) @ features
        return (
            log_partition - unary @ labels - self.coupling * n_equal,
            np.append(weight_gradient, sigmoid(equal_log_odds).sum() - n_equal),
        )

    def _messages(self, unary: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the forward and backward messages for each row, as log-odds.

        Each step advances both passes for all unfinished sequences.
        """
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        endpoints = np.stack((offsets[:-1], offsets[1:] - 1))[:, longest_first]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
        messages = np.zeros((2, len(unary)))
        direction = np.array([[0], [1]])
        stride = np.array([[1], [-1]])
        for step, n_active in enumerate(active_counts[1:-1]):
            rows = endpoints[:, :n_active] + stride * step
            belief = unary[rows] + messages[direction, rows]
            positive_score = np.logaddexp(belief + self.coupling, 0)
            outgoing = positive_score - np.logaddexp(belief, self.coupling)
            messages[direction, rows + stride] = outgoing
        return messages
