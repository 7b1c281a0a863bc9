"""A window network that distinguishes individual words, both in the context and within the predicted class.

Each context word adds the embedding of its hashed spelling to its input. Words within a class are
predicted by a hierarchical softmax: they are hashed to the leaves of a binary tree, and the hidden layer
adjusts the count-based log-odds of each branch (Morin and Bengio, "Hierarchical probabilistic neural
network language model", 2005).
"""

from typing import NamedTuple

import numpy as np

from tidebook.llm.learning import Adam, RowAdagrad, unflatten_parameters, sigmoid
from tidebook.llm.window_network import WindowNetwork


class Masked(NamedTuple):
    """Masked-word examples: context ids, context spelling ids, target class, and leaf (-1 for a single-word class)."""

    contexts: np.ndarray
    spellings: np.ndarray
    classes: np.ndarray
    leaves: np.ndarray

    def batches(self, size: int) -> list["Masked"]:
        """Split the examples into consecutive batches of at most ``size``."""
        return [
            Masked(*[array[start : start + size] for array in self])
            for start in range(0, len(self.classes), size)
        ]


class WordNetwork(NamedTuple):
    """A window network with a hierarchical softmax over the words of each class.

    ``odds`` holds each node's count-based log-odds of branching right. Node ``i`` has children 2i and 2i + 1.
    """

    window: WindowNetwork
    odds: np.ndarray
    depth: int

    @classmethod
    def over(
        cls, window: WindowNetwork, leaf_counts: np.ndarray, depth: int
    ) -> "WordNetwork":
        """Build a network with one tree per ``2 ** depth`` leaves. Leaf counts must be positive."""
        log_odds = np.zeros(len(leaf_counts), np.float32)
        counts = leaf_counts
        for _ in range(depth):
            log_odds[len(counts) // 2 : len(counts)] = np.log(
                counts[1::2] / counts[::2]
            )
            counts = counts[::2] + counts[1::2]
        return cls(window, log_odds, depth)

    def initial(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that predict the unigram distribution for any context."""
        n_extra_parameters = len(self.odds) * (
            self.window.embedding + self.window.hidden
        )
        return np.pad(self.window.initial(class_priors, seed), (0, n_extra_parameters))

    def split(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Return views of the window network's parameters, the spelling embeddings and the node vectors."""
        shapes = [
            (len(self.odds), width)
            for width in (self.window.embedding, self.window.hidden)
        ]
        return unflatten_parameters(
            parameters,
            [(len(parameters) - sum(rows * width for rows, width in shapes),), *shapes],
        )

    def log_gains(self, parameters: np.ndarray, examples: Masked) -> np.ndarray:
        """Return each word's log-probability minus the log of its relative frequency within its class."""
        dense_params, spelling_embeddings, node_vectors = self.split(parameters)
        _, hidden, logits = self.window.forward(
            dense_params,
            examples.contexts,
            spelling_embeddings.take(examples.spellings, axis=0),
        )
        gains = self.window.log_softmax(logits, examples.classes)
        tree_rows, nodes, branches = self._paths(examples.leaves)
        logit_offsets = np.einsum(
            "dwh,wh->dw", node_vectors.take(nodes, axis=0), hidden.T[tree_rows]
        )
        signs = 1 - 2 * branches
        log_odds = self.odds[nodes]
        gains[tree_rows] += (
            _softplus(signs * log_odds) - _softplus(signs * (log_odds + logit_offsets))
        ).sum(axis=0)
        return gains

    def learn(
        self,
        parameters: np.ndarray,
        examples: Masked,
        optimizers: tuple[Adam, RowAdagrad, RowAdagrad],
    ) -> None:
        """Run one training step. Each optimizer updates one of the three parameter groups from :meth:`split`."""
        dense_params, spelling_embeddings, node_vectors = self.split(parameters)
        activations = self.window.forward(
            dense_params,
            examples.contexts,
            spelling_embeddings.take(examples.spellings, axis=0),
        )
        tree_rows, nodes, branches = self._paths(examples.leaves)
        path_vectors = node_vectors.take(nodes, axis=0)
        hidden = activations[1].T[tree_rows]
        grad_offsets = (
            sigmoid(self.odds[nodes] + np.einsum("dwh,wh->dw", path_vectors, hidden))
            - branches
        )
        grad_hidden = np.zeros_like(activations[1])
        grad_hidden[:, tree_rows] = np.einsum(
            "dw,dwh->wh", grad_offsets, path_vectors
        ).T / len(examples.classes)
        gradient, grad_embedded = self.window.backward(
            dense_params, examples.contexts, examples.classes, activations, grad_hidden
        )
        optimizers[0].step(gradient)
        optimizers[1].step(
            examples.spellings.ravel(),
            grad_embedded.reshape(-1, self.window.embedding),
            len(examples.classes),
        )
        optimizers[2].step(nodes, hidden, grad_offsets)

    def _paths(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of examples with a leaf, their ancestors (one column each) and branches (1 for right)."""
        tree_rows = np.flatnonzero(leaves >= 0)
        child_nodes = (len(self.odds) + leaves[tree_rows]) >> np.arange(self.depth)[
            :, None
        ]
        return tree_rows, child_nodes >> 1, (child_nodes & 1).astype(np.float32)


def _softplus(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, 0) + np.log(1 + np.exp(-np.abs(values)))
