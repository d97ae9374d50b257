"""A small GRU language model over token slots, with a class-factored softmax output layer.

Slot 0 marks the end of a document and resets the hidden state. Text is batched into parallel
sequences. Arrays have shape (step, feature, batch), so that every gate is one contiguous block.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, replace
from types import SimpleNamespace

import numpy as np

from marketmill.llm.batches import (
    sizes_to_offsets,
    sizes_to_group_ids,
    sizes_to_positions,
)
from marketmill.llm.slot_trees import SlotTrees

END_SLOT = 0

# A larger batch (more lanes) is faster per token; a smaller one gives short inputs enough updates.
MAX_LANES, MIN_UPDATES = 256, 64

# Adam's moment decay rates (beta1, beta2), and the epsilon that prevents division by zero.
MOMENTUM, SMOOTHING, EPSILON = 0.9, 0.99, 1e-5

# Parameters that grow with the vocabulary. Each batch reads and updates only some of their
# rows. They are stored at the end of the weight vector.
SPARSE_PARAMETERS = ("embedding", "to_turn")


@dataclass(frozen=True)
class GRUNetwork:
    """The GRU architecture. Weights are passed as one flat vector, which is easy to average.

    A slot is predicted as one of ``classes`` and then as one of that class's ``members``. When
    several slots share a (class, member) cell, a hierarchical softmax over ``trees`` picks one.
    Backpropagation is truncated to ``window`` steps; the hidden state carries over without limit.
    """

    hidden: int = 12
    classes: int = 20
    members: int = 20
    window: int = 20
    trees: SlotTrees | None = None

    @property
    def slots(self) -> int:
        return self.classes * self.members + (self.trees.nodes if self.trees else 0)

    def widened(self, slot_counts: np.ndarray) -> GRUNetwork:
        """Return a copy with one slot per count. Requires at least as many slots as cells."""
        return replace(
            self, trees=SlotTrees.balanced(slot_counts, self.classes * self.members)
        )

    def initial_weights(self, slot_counts: np.ndarray, seed: int) -> np.ndarray:
        """Initialize weights so that each slot's probability is proportional to its count."""
        weights = np.zeros(sum(map(math.prod, self._shapes().values())), np.float32)
        params = self._parts(weights)
        rng = np.random.default_rng(seed)
        params.embedding[:] = rng.normal(0, 0.5, params.embedding.shape)
        for matrix in (params.from_input, params.from_state):
            matrix[:] = rng.normal(0, self.hidden**-0.5, matrix.shape)
        # Spread the update gate biases over time scales from one step to about fifty.
        params.gate_bias[: self.hidden, 0] = np.linspace(-2, 4, self.hidden)
        if self.trees:
            nodes, branches, depths = self.trees.paths(np.arange(self.slots))
            log_counts = np.log(
                np.bincount(2 * nodes + branches, np.repeat(slot_counts, depths))
            )
            params.to_turn[:, -1] = log_counts[1::2] - log_counts[::2]
            slot_counts = np.bincount(self.trees.cells, slot_counts)
        cell_counts = slot_counts.reshape(self.classes, self.members, 1)
        params.class_bias[:] = np.log(cell_counts.sum(axis=1) / cell_counts.sum())
        params.member_bias[:] = np.log(
            cell_counts / cell_counts.sum(axis=1, keepdims=True)
        )
        return weights

    def log_likelihoods(
        self, weights: np.ndarray, slots: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each document's natural log probability. No document is split across sequences."""
        batch_size = int(np.clip(len(slots) // lengths.max(), 1, MAX_LANES))
        heap = [(0, seq) for seq in range(batch_size)]
        starts = np.empty(len(lengths), np.int64)
        for doc_idx in np.argsort(-lengths, kind="stable"):
            seq_len, seq = heap[0]
            heapq.heapreplace(heap, (seq_len + int(lengths[doc_idx]), seq))
            starts[doc_idx] = seq_len * batch_size + seq
        indices = np.repeat(starts, lengths) + batch_size * sizes_to_positions(lengths)
        packed = np.full((max(heap)[0] + 1, batch_size), END_SLOT, slots.dtype)
        packed[1:].reshape(-1)[indices] = slots

        params = self._parts(weights)
        state = np.zeros((self.hidden, batch_size), weights.dtype)
        log_probs = []
        steps = self.window * (MAX_LANES // batch_size)
        for start in range(0, len(packed) - 1, steps):
            batch = packed[start : start + steps + 1]
            states, _ = self._run(params, batch[:-1], state)
            log_probs.append(self._predict(params, states, batch[1:].ravel())[0])
            state = states[-1]
        return np.bincount(
            sizes_to_group_ids(lengths),
            np.concatenate(log_probs)[indices],
            len(lengths),
        )

    def gradient(
        self, weights: np.ndarray, batch: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the mean loss of predicting each row of ``batch`` from the preceding rows.

        Returns the loss, its gradient (truncated at the start of the batch) and the final state.
        """
        loss, dense_grad, sparse_grads, state = self.sparse_gradient(
            weights, batch, state
        )
        gradient = np.zeros_like(weights)
        gradient[: len(dense_grad)] = dense_grad
        for table, (rows, row_grads) in zip(self.tables(gradient), sparse_grads):
            table[rows] = row_grads
        return loss, gradient, state

    def tables(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return the ``SPARSE_PARAMETERS`` as views into ``weights``."""
        params = self._parts(weights)
        return [getattr(params, name) for name in SPARSE_PARAMETERS]

    def sparse_gradient(
        self, weights: np.ndarray, batch: np.ndarray, state: np.ndarray
    ):
        """Compute ``gradient`` in sparse form, so cost scales with the batch, not the vocabulary.

        Returns the loss, the gradient of the dense parameters, a (row indices, row gradients)
        pair for each sparse parameter, and the final state.
        """
        size = self.hidden
        params = self._parts(weights)
        inputs = batch[:-1]
        shapes = {
            name: shape
            for name, shape in self._shapes().items()
            if name not in SPARSE_PARAMETERS
        }
        dense_grad = np.zeros(sum(map(math.prod, shapes.values())), weights.dtype)
        grads = _unflatten_weights(dense_grad, shapes)
        grads.to_turn = np.empty(0, np.intp), np.empty((size + 1, 0), weights.dtype)
        states, tape = self._run(params, inputs, state)
        log_probs, d_states = self._predict(params, states, batch[1:].ravel(), grads)

        d_gates = np.empty((len(inputs), 3 * size, batch.shape[1]), weights.dtype)
        d_next = 0
        for step in reversed(range(len(inputs))):
            carry_mask, prev_state, update, reset, state_proj, candidate = tape[step]
            d_state = d_states[step] + d_next
            d_step_gates = d_gates[step]
            d_carry = d_state * update
            d_candidate = d_state - d_carry
            d_step_gates[:size] = d_candidate * update * (prev_state - candidate)
            d_step_gates[2 * size :] = d_candidate * (1 - candidate * candidate)
            d_state_proj = d_step_gates[2 * size :] * reset
            d_step_gates[size : 2 * size] = d_state_proj * state_proj * (1 - reset)
            d_recurrent = np.concatenate([d_step_gates[: 2 * size], d_state_proj])
            grads.from_state += d_recurrent @ prev_state.T
            d_next = (d_carry + params.from_state.T @ d_recurrent) * carry_mask

        grads.gate_bias[:, 0] = d_gates.sum(axis=0).sum(axis=1)
        grads.from_input[:] = (d_gates @ params.embedding.take(inputs, axis=0)).sum(
            axis=0
        )
        d_embedded = (
            (params.from_input.T @ d_gates).transpose(1, 0, 2).reshape(size, -1)
        )
        grads.embedding = inputs.ravel(), d_embedded
        summed = (_sum_by_row(*getattr(grads, name)) for name in SPARSE_PARAMETERS)
        sparse_grads = [(rows, sums / inputs.size) for rows, sums in summed]
        return (
            -float(log_probs.mean()),
            dense_grad / inputs.size,
            sparse_grads,
            states[-1],
        )

    def _run(self, params: SimpleNamespace, inputs: np.ndarray, state: np.ndarray):
        """Run the forward pass, returning each step's state and activations for backpropagation."""
        size, tape = self.hidden, []
        input_proj = params.from_input @ params.embedding.take(
            inputs, axis=0
        ).transpose(0, 2, 1)
        input_proj += params.gate_bias
        states = np.empty((len(inputs), *state.shape), state.dtype)
        for step, carry_mask in enumerate((inputs != END_SLOT).astype(state.dtype)):
            prev_state = state * carry_mask
            recurrent = params.from_state @ prev_state
            gates = (
                0.5
                * np.tanh(0.5 * (input_proj[step, : 2 * size] + recurrent[: 2 * size]))
                + 0.5
            )
            update = gates[:size]
            reset = gates[size:]
            state_proj = recurrent[2 * size :]
            candidate = np.tanh(input_proj[step, 2 * size :] + reset * state_proj)
            state = np.add(
                candidate, update * (prev_state - candidate), out=states[step]
            )
            tape.append((carry_mask, prev_state, update, reset, state_proj, candidate))
        return states, tape

    def _predict(self, params, states: np.ndarray, targets: np.ndarray, grads=None):
        """Return target log probabilities. Given ``grads``, fill it and return state gradients too."""
        cells = self.trees.cells.take(targets) if self.trees else targets
        order = np.argsort(cells, kind="stable")
        classes, members = np.divmod(cells[order], self.members)
        bounds = np.searchsorted(classes, np.arange(self.classes + 1)).tolist()
        class_spans = [(c, slice(*bounds[c : c + 2])) for c in range(self.classes)]
        hidden = states.transpose(0, 2, 1).reshape(-1, self.hidden).take(order, axis=0)

        class_logits = params.to_class @ hidden.T
        class_logits += params.class_bias
        member_logits = np.empty((self.members, len(order)), states.dtype)
        for c, span in class_spans:
            np.add(
                params.to_member[c] @ hidden[span].T,
                params.member_bias[c],
                out=member_logits[:, span],
            )
        log_probs = np.empty(len(order), states.dtype)
        training = grads is not None
        log_probs[order] = _log_softmax(class_logits, classes, training) + _log_softmax(
            member_logits, members, training
        )
        d_hidden_tree = 0
        if self.trees:
            tree_log_probs, d_hidden_tree = self._descend(
                params, hidden, targets[order], grads
            )
            log_probs[order] += tree_log_probs
        if not training:
            return log_probs, None

        grads.to_class[:], grads.class_bias[:, 0] = (
            class_logits @ hidden,
            class_logits.sum(axis=1),
        )
        d_hidden = class_logits.T @ params.to_class + d_hidden_tree
        for c, span in class_spans:
            errors = member_logits[:, span]
            grads.to_member[c], grads.member_bias[c, :, 0] = errors @ hidden[
                span
            ], errors.sum(1)
            d_hidden[span] += errors.T @ params.to_member[c]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        d_states = d_hidden.take(inverse_order, axis=0).reshape(
            len(states), -1, self.hidden
        )
        return log_probs, d_states.transpose(0, 2, 1).copy()

    def _descend(self, params, hidden: np.ndarray, targets: np.ndarray, grads):
        """Like ``_predict``, for the hierarchical softmax over the slots in each target's cell."""
        nodes, branches, depths = self.trees.paths(targets)
        target_idx = sizes_to_group_ids(depths)
        signs = (2 * branches - 1).astype(hidden.dtype)
        # A node's last weight is its bias.
        features = np.column_stack([hidden, np.ones(len(hidden), hidden.dtype)]).take(
            target_idx, axis=0
        )
        node_weights = params.to_turn.take(nodes, axis=0)
        margins = signs * np.einsum("ij,ij->i", features, node_weights)
        branch_log_probs = np.minimum(margins, 0) - np.log(1 + np.exp(-np.abs(margins)))
        log_probs = np.bincount(target_idx, branch_log_probs, len(hidden))
        if grads is None:
            return log_probs, None

        errors = signs * (np.exp(branch_log_probs) - 1)
        grads.to_turn = nodes, np.multiply(features.T, errors, order="C")
        d_hidden = np.zeros_like(hidden)
        in_tree = np.flatnonzero(depths)
        node_weights *= errors[:, None]
        d_hidden[in_tree] = np.add.reduceat(
            node_weights, sizes_to_offsets(depths)[in_tree]
        )[:, :-1]
        return log_probs, d_hidden

    def _shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "from_input": (3 * self.hidden, self.hidden),
            "from_state": (3 * self.hidden, self.hidden),
            "gate_bias": (3 * self.hidden, 1),
            "to_class": (self.classes, self.hidden),
            "class_bias": (self.classes, 1),
            "to_member": (self.classes, self.members, self.hidden),
            "member_bias": (self.classes, self.members, 1),
            "embedding": (self.slots, self.hidden),
            "to_turn": (self.slots - self.classes * self.members, self.hidden + 1),
        }

    def _parts(self, weights: np.ndarray) -> SimpleNamespace:
        """Return named parameter views into the flat weight vector."""
        return _unflatten_weights(weights, self._shapes())


class Trainer:
    """Trains on one partition of text using truncated backpropagation through time and Adam.

    Sparse rows update only when a batch uses them, so they get no momentum and one scale per row.
    """

    def __init__(self, network: GRUNetwork, weights: np.ndarray, learning_rate: float):
        self.weights, self.tokens = weights.copy(), 0
        self._network = network
        self._rate = learning_rate
        self._updates = 0
        self._tables = network.tables(self.weights)
        self._row_squares = [
            np.zeros(len(table), weights.dtype) for table in self._tables
        ]
        self._dense = self.weights[: -sum(table.size for table in self._tables)]
        self._mean, self._square = np.zeros_like(self._dense), np.zeros_like(
            self._dense
        )

    def learn(self, slots: np.ndarray) -> None:
        """Train for one pass over the slots of whole documents, wrapping around at the end."""
        window = self._network.window
        batch_size = int(np.clip(len(slots) // (window * MIN_UPDATES), 1, MAX_LANES))
        steps = -(-len(slots) // batch_size)
        starts = steps * np.arange(batch_size) - 1
        state = np.zeros((self._network.hidden, batch_size), self.weights.dtype)
        for window_start in range(0, steps, window):
            rows = np.arange(window_start, min(window_start + window, steps) + 1)
            batch = slots.take(starts + rows[:, None], mode="wrap")
            _, dense_grad, sparse_grads, state = self._network.sparse_gradient(
                self.weights, batch, state
            )
            self._step(dense_grad)
            self._step_rows(sparse_grads)
        self.tokens += len(slots)

    def _step(self, gradient: np.ndarray) -> None:
        self._updates += 1
        self._mean += (1 - MOMENTUM) * (gradient - self._mean)
        self._square += (1 - SMOOTHING) * (gradient * gradient - self._square)
        denom = np.sqrt(self._square / (1 - SMOOTHING**self._updates)) + EPSILON
        self._dense -= self._rate / (1 - MOMENTUM**self._updates) * self._mean / denom

    def _step_rows(self, sparse_grads: list[tuple[np.ndarray, np.ndarray]]) -> None:
        for table, squares, (rows, row_grads) in zip(
            self._tables, self._row_squares, sparse_grads
        ):
            mean_sq = np.einsum("ij,ij->i", row_grads, row_grads) / table.shape[1]
            squares[rows] = mean_sq = (
                SMOOTHING * squares.take(rows) + (1 - SMOOTHING) * mean_sq
            )
            denom = np.sqrt(mean_sq / (1 - SMOOTHING**self._updates)) + EPSILON
            table[rows] = (
                table.take(rows, axis=0) - (self._rate / denom)[:, None] * row_grads
            )


def _unflatten_weights(
    flat: np.ndarray, shapes: dict[str, tuple[int, ...]]
) -> SimpleNamespace:
    chunks = np.split(
        flat, sizes_to_offsets(list(map(math.prod, shapes.values())))[1:-1]
    )
    return SimpleNamespace(**{n: p.reshape(shapes[n]) for n, p in zip(shapes, chunks)})


def _sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``rows`` and, for each, the sum of its columns in ``values``."""
    unique_rows, inverse = np.unique(rows, return_inverse=True)
    sums = np.empty((len(values), len(unique_rows)), values.dtype)
    for feature, feature_values in enumerate(values):
        sums[feature] = np.bincount(inverse, feature_values)
    return unique_rows, sums.T.copy()


def _log_softmax(logits: np.ndarray, targets: np.ndarray, training: bool) -> np.ndarray:
    """Return the log probability of the target row in each column.

    Overwrites ``logits``. When ``training``, it then holds the negative log-likelihood gradient.
    """
    flat_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(flat_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if training:
        logits *= 1 / sum_exp
        logits.reshape(-1)[flat_indices] -= 1
    return target_logits - np.log(sum_exp)
