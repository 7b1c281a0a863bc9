"""A feed-forward network that predicts a masked word's class from its left and right context."""

from dataclasses import dataclass

import numpy as np

from tidebook.llm.learning import (
    Shapes,
    embedding_gradient,
    flatten,
    unflatten_parameters,
)


@dataclass(frozen=True)
class WindowNetwork:
    """Embeddings of ``radius`` context words per side, one ReLU hidden layer, and a softmax over the classes."""

    n_inputs: int
    n_classes: int
    radius: int = 2
    embedding: int = 16
    hidden: int = 32

    @property
    def _shapes(self) -> Shapes:
        input_dim = 2 * self.radius * self.embedding
        return [
            (self.n_inputs, self.embedding),
            (self.hidden, input_dim),
            (self.hidden, 1),
            (self.n_classes, self.hidden),
            (self.n_classes, 1),
        ]

    def initial(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return random initial parameters that predict the class priors for any context."""
        rng = np.random.default_rng(seed)
        embedding_shape, hidden_shape, hidden_bias_shape, output_shape, _ = self._shapes
        return flatten(
            rng.normal(0, 0.1, embedding_shape),
            rng.normal(0, np.sqrt(2 / hidden_shape[1]), hidden_shape),
            np.full(hidden_bias_shape, 0.1),
            np.zeros(output_shape),
            np.log(class_priors),
        )

    def log_probabilities(
        self, parameters: np.ndarray, contexts: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target class given its row of context ids."""
        return self.log_softmax(self.forward(parameters, contexts)[2], classes)

    @staticmethod
    def log_softmax(logits: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the log-probability of each column's target class. Overwrites ``logits`` in place."""
        target_logits = logits[classes, np.arange(len(classes))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def gradient(
        self, parameters: np.ndarray, contexts: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood."""
        return self.backward(
            parameters, contexts, classes, self.forward(parameters, contexts)
        )[0]

    def backward(
        self,
        parameters: np.ndarray,
        contexts: np.ndarray,
        classes: np.ndarray,
        activations: tuple[np.ndarray, ...],
        grad_hidden: np.ndarray | float = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients with respect to the parameters and the embedded contexts.

        ``grad_hidden`` is the gradient of any auxiliary loss with respect to the hidden activations.
        """
        embeddings, hidden_weights, _, output_weights, _ = unflatten_parameters(
            parameters, self._shapes
        )
        embedded, hidden, logits = activations
        grad_logits = np.exp(logits, out=logits)
        grad_logits /= grad_logits.sum(axis=0)
        grad_logits[classes, np.arange(len(classes))] -= 1
        grad_logits /= len(classes)
        grad_hidden = (grad_hidden + output_weights.T @ grad_logits) * (hidden > 0)
        grad_embedded = grad_hidden.T @ hidden_weights
        gradient = flatten(
            embedding_gradient(embeddings, contexts, grad_embedded),
            grad_hidden @ embedded,
            grad_hidden.sum(axis=1),
            grad_logits @ hidden.T,
            grad_logits.sum(axis=1),
        )
        return gradient, grad_embedded

    def forward(
        self,
        parameters: np.ndarray,
        contexts: np.ndarray,
        extra_embeddings: np.ndarray | float = 0,
    ) -> tuple[np.ndarray, ...]:
        """Return the embedded contexts (with ``extra_embeddings`` added), the hidden activations and the logits.

        Hidden activations and logits have one column per example, so the softmax vectorizes over long rows.
        """
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            unflatten_parameters(parameters, self._shapes)
        )
        embedded = (embeddings.take(contexts, axis=0) + extra_embeddings).reshape(
            len(contexts), hidden_weights.shape[1]
        )
        hidden = np.maximum(hidden_weights @ embedded.T + hidden_bias, 0)
        logits = output_weights @ hidden
        logits += output_bias
        logits -= logits.max(axis=0)
        return embedded, hidden, logits
